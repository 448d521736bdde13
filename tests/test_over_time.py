"""Segments, models and forecasts at several points in time, and shipping lanes."""

import numpy as np
import pytest
from marketlens.operators import rfm, shipping
from marketlens.operators.etl import build_dim_products
from marketlens.operators.stats import rank_within
from marketlens.sources import RAW_SCHEMAS


def test_rank_within_groups(spark):
    rows = [(g, v, i) for i, (g, v) in enumerate([("a", 3), ("b", 1), ("a", 1), ("a", 3), ("b", 0), ("c", 5)])]
    got = rank_within(spark.createDataFrame(rows, "g string, v int, id int"), "g", ["v", "id"]).collect()
    assert {(r.id, r.rank, r.group_size) for r in got} == {(0, 2, 3), (1, 2, 2), (2, 1, 3), (3, 3, 3), (4, 1, 2), (5, 1, 1)}


def test_category_of_a_product_with_two_rows_is_that_of_the_dimension(spark):
    rows = [("p1", None, 1.0), ("p1", "cama", 2.0), ("p2", "cama", 1.0), ("p3", "outra", 1.0)]
    products = spark.createDataFrame([(i, c, *[n] * 7) for i, c, n in rows], RAW_SCHEMAS["products"])
    names = spark.createDataFrame([("cama", "bed")], "product_category_name string, product_category_name_english string")
    own = {r.product_id: r.category_en for r in rfm.english_category_by_product(products, names).collect()}
    assert own == {r.product_id: r.product_category_en for r in build_dim_products(products, names).collect()} == {"p1": None, "p2": "bed", "p3": None}


def test_lanes_with_padded_unknown_and_shared_postcodes(spark):
    # all rows made up for the test
    facts = spark.createDataFrame([("o1", "delivered", 4, True), ("o2", "delivered", None, False), ("o3", "shipped", 1, False), ("o4", "delivered", 6, False)], "order_id string, order_status string, delivery_days int, is_late_delivery boolean")
    orders = spark.createDataFrame([("o1", "c1"), ("o2", "c2"), ("o3", "c1"), ("o4", "gone")], "order_id string, customer_id string")
    items = spark.createDataFrame([("o1", "s1", 5.0), ("o1", "s1", 7.0), ("o1", "s2", 1.0), ("o2", "s1", 2.0), ("o2", "no", 9.0), ("o4", "s1", 1.0)], "order_id string, seller_id string, freight_value double")
    customers = spark.createDataFrame([("c1", "1001 ", "sp"), ("c2", "99999", " SP")], "customer_id string, customer_zip_code_prefix string, customer_state string")
    sellers = spark.createDataFrame([("s1", "20000", "RJ"), ("s2", "01001", "SP")], "seller_id string, seller_zip_code_prefix string, seller_state string")
    points = [("01001", -23.0, -46.0), ("1001", -23.0, -46.0), ("01001", -25.0, -46.0), ("01001", 40.0, 10.0), ("20000", -23.0, -43.0), ("20000", -23.0, -43.0)]
    places = spark.createDataFrame(points, "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double")
    got = {(r.seller_state, r.customer_state): r for r in shipping.shipping_lanes(facts, orders, items, customers, sellers, places).collect()}
    far = got["RJ", "SP"]
    half = np.sin(np.radians(3) / 2) * np.cos(np.radians(23))
    assert len(got) == 2 and (far.shipments, far.located_shipments, far.avg_freight_brl, far.avg_delivery_days, far.late_delivery_rate) == (2, 1, 7.0, 4.0, 0.5)
    assert far.median_distance_km == pytest.approx(2 * 6371 * np.arcsin(half)) and got["SP", "SP"].median_distance_km == 0
