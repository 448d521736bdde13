from datetime import datetime

from marketlens.functions.columns import parse_time
from marketlens.operators.catalog import feature_availability


def test_a_missing_column_changes_the_status(spark):
    items = spark.createDataFrame([("o", 1, 5.0, 1.0)], "order_id string, order_item_id int, price double, freight_value double")
    status = {r.feature: r for r in feature_availability(spark, {"order_items": items, "products": None}).collect()}
    assert status["freight share"].status == "available" and status["product weight"].status == "missing"
    fewer = {r.feature: r for r in feature_availability(spark, {"order_items": items.drop("price")}).collect()}
    assert fewer["freight share"].status == "partial" and fewer["freight share"].lacking == ["order_items.price"]


def test_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:  # 00:15 doesn't exist on that day in that zone
        rows = spark.createDataFrame([("2018-11-04 00:15:00",), ("2018-13-04 00:15:00",), ("04/11/2018 00:15",), (None,)], "t string").select(parse_time("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] for r in rows] == [datetime(2018, 11, 4, 0, 15), None, None, None]
