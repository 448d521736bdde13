"""Raw export schemas and readers.

Each raw table is read with a declared schema: identifiers and times stay
text (times are parsed later with a strict pattern so bad values become
null instead of failing the job), counts are integers and money is double.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

log = logging.getLogger(__name__)

S, I, L, D, DT = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ),
    "shop_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", D),
        ("product_description_lenght", D), ("product_photos_qty", D), ("product_weight_g", D),
        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D),
    ),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
    "category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
    "campaigns": _schema(
        ("campaign_id", S), ("campaign_name", S), ("channel", S), ("campaign_type", S),
        ("start_date", DT), ("end_date", DT), ("budget_brl", D), ("spend_brl", D),
        ("impressions", L), ("clicks", L), ("conversions", L), ("attributed_revenue_brl", D),
    ),
    "funnel_days": _schema(
        ("date", DT), ("sessions", L), ("product_views", L), ("add_to_cart", L),
        ("checkout_started", L), ("purchases", L),
    ),
}

# Tables the star-schema build can do without: their columns become typed nulls.
OPTIONAL_TABLES = ("order_payments", "order_reviews", "order_items", "category_translation")


def _path(data_dir: str, name: str, fmt: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


#: Tables with line breaks inside fields. A file of theirs is read by one task; those of others are split.
MULTI_LINE = ("order_reviews",)


def read_raw_table(
    spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet"
) -> DataFrame:
    """Read one raw table with its declared schema.

    ``fmt`` is ``parquet`` or ``csv``; CSV exports are read with a header,
    quoted fields (those of reviews may hold line breaks) and doubled
    quotes as escapes. A byte-order mark at the start of a CSV is dropped
    by the reader.
    """
    schema = RAW_SCHEMAS[name]
    reader = spark.read.schema(schema)
    path = _path(data_dir, name, fmt)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return (
            reader.option("header", True)
            .option("multiLine", name in MULTI_LINE)
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .csv(path)
        )
    raise ValueError(f"unsupported raw format {fmt!r}")


@dataclass
class RawTables:
    """The raw tables of one export; a missing optional table is ``None``."""

    tables: dict[str, DataFrame | None] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame | None:
        return self.tables.get(name)

    def get(self, name: str) -> DataFrame | None:
        return self.tables.get(name)

    def require(self, name: str) -> DataFrame:
        df = self.tables.get(name)
        if df is None:
            raise FileNotFoundError(f"required raw table {name!r} is missing")
        return df


def read_raw_tables(
    spark: SparkSession,
    data_dir: str,
    names: tuple[str, ...] | list[str] = tuple(RAW_SCHEMAS),
    fmt: str = "parquet",
) -> RawTables:
    """Read several raw tables; a table that cannot be found is logged and set to ``None``."""
    out: dict[str, DataFrame | None] = {}
    for name in names:
        try:
            df = read_raw_table(spark, data_dir, name, fmt)
            df.schema  # resolves the path now so a missing file surfaces here
            out[name] = df
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise  # a damaged table must not pass for a missing one
            log.warning("raw table %s not readable, skipped: %s", name, str(exc).splitlines()[0])
            out[name] = None
    return RawTables(out)


def read_upload_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a user-supplied CSV with a header and inferred column types."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )
