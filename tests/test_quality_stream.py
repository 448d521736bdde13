import json
import tempfile

import pytest
from marketlens.operators import upload as U
from marketlens.sources import RAW_SCHEMAS, read_upload_csv
from marketlens.streaming import orders as ST


def test_order_twice_in_a_batch(spark, tmp_path):
    rows = [("a", "c1", status, "2021-01-01 10:00:00", None, None, None, None) for status in ("created", "shipped")]
    spark.createDataFrame(rows, RAW_SCHEMAS["shop_orders"]).coalesce(1).write.parquet(f"{tmp_path}/source")
    ST.start_order_ingest(spark, *(f"{tmp_path}/{x}" for x in ("source", "table", "quarantine", "checkpoint"))).awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/table").count() == 2
    assert [r["order_status"] for r in ST.ingested_orders(spark, f"{tmp_path}/table").collect()] == ["shipped"]


def test_order_ingest_restart(spark):
    base = tempfile.mkdtemp(prefix="marketlens-stream-test-")
    src = f"{base}/source"
    rows = [
        ("a", "c1", "DELIVERED", "2021-01-01 10:00:00", None, None, None, "2021-01-09 00:00:00"),
        ("b", "c2", "shipped", "not a time", None, None, None, "2021-01-09 00:00:00"),
        (None, "c3", "shipped", "2021-01-02 10:00:00", None, None, None, "2021-01-09 00:00:00"),
    ]
    later = [("a", "c1", "delivered", "2021-01-01 10:00:00", "2021-01-01 11:00:00", None, None,
              "2021-01-09 00:00:00"),
             ("c", "c4", "created", "2021-01-03 10:00:00", None, None, None, "2021-01-09 00:00:00")]
    schema = RAW_SCHEMAS["shop_orders"]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
    args = (spark, src, f"{base}/t", f"{base}/q", f"{base}/ck")
    ST.start_order_ingest(*args).awaitTermination()
    spark.createDataFrame(later, schema).coalesce(1).write.mode("append").parquet(src)
    ST.start_order_ingest(*args).awaitTermination()
    ST.start_order_ingest(*args).awaitTermination()  # nothing new: no duplicates
    got = {r["order_id"]: r for r in ST.ingested_orders(spark, f"{base}/t").collect()}
    assert set(got) == {"a", "c"}
    assert got["a"]["order_approved_at"] is not None and got["a"]["order_status"] == "delivered"
    q = ST.quarantined_orders(spark, f"{base}/q").collect()
    assert sorted(r["reason"] for r in q) == ["null_order_id", "unparsable_purchase_time"]


def test_upload_is_profiled_in_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(U, "PROFILED_ROWS", 100)
    path = tmp_path / "upload.csv"
    path.write_text("Customer ID,note\n" + "".join(f'{i},{"" if i % 4 else chr(34) + "two" + chr(10) + "lines" + chr(34)}\n' for i in range(1, 1001)))
    upload = read_upload_csv(spark, str(path))
    assert upload.rdd.getNumPartitions() == 1
    parts = U.numbered_rows(upload).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(parts) == 1000 and max(parts) < 200
    got = {r.column_name: r for r in U.upload_profile(upload).collect()}
    assert (got["Customer ID"].non_null, got["Customer ID"].distinct_count, got["Customer ID"].sample_value) == (1000, 1000, "1")
    assert (got["note"].non_null, got["note"].null_pct, got["note"].distinct_count, got["note"].sample_value) == (250, 75.0, 1, "two\nlines")
