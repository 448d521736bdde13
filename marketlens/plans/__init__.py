"""Jobs: read the raw tables from a folder, run operators, optionally write tables.

Every job here takes ``(spark, data_dir)`` plus keyword parameters and
returns a DataFrame; jobs that persist tables also take ``out_dir`` (by
default a fresh folder under the session's shared checkpoint folder).
"""
