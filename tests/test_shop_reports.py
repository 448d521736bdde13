"""Payments, margins, repeat purchases, recommendations, web sessions and reviews on small made-up tables."""

from datetime import datetime, timedelta

import pytest

from marketlens.operators import buying, finance, reviews, sessions

ORDERS = "order_id string, customer_id string, order_status string, order_purchase_timestamp string"


def test_payment_differences(spark):
    orders = spark.createDataFrame([(o, "c", " Delivered", "2024-01-01 00:00:00") for o in ("even", "less", "more", "unpaid", "empty")], ORDERS)
    items = spark.createDataFrame([("even", 10.0, 1.0), ("less", 10.0, 1.0), ("more", 5.0, None), ("unpaid", 2.0, 0.0), ("lost", 1.0, 0.0)],
                                  "order_id string, price double, freight_value double")
    payments = spark.createDataFrame([("even", 12.0), ("even", -1.0), ("less", 10.99), ("more", 6.0), ("empty", 3.0)], "order_id string, payment_value double")
    got = {r.order_id: (r.order_status, r.difference_brl, r.issue) for r in finance.payment_differences(orders, items, payments).collect()}
    assert got == {"less": ("delivered", -0.01, "underpaid"), "more": ("delivered", 1.0, "overpaid"), "unpaid": ("delivered", -2.0, "no_payment"),
                   "empty": ("delivered", 3.0, "no_items"), "lost": (None, -1.0, "unknown_order")}


def test_latest_booking_decides_the_margin(spark):
    orders = spark.createDataFrame([("a", "c", "delivered", "2024-01-31 23:00:00"), ("b", "c", "delivered", "never")], ORDERS)
    items = spark.createDataFrame([("a", 1, "p", 10.0), ("a", 2, "p", 20.0), ("a", 3, None, 5.0), ("b", 1, "p", 9.0)],
                                  "order_id string, order_item_id int, product_id string, price double")
    costs = spark.createDataFrame([(1, "a", 1, 4.0, 1.0), (2, "a", 1, 6.0, None), (3, "a", 2, 7.0, 0.0), (4, "a", 2, None, None)],
                                  "cost_id long, order_id string, order_item_id int, unit_cost_brl double, discount_brl double")
    got = {tuple(r)[1:] for r in finance.gross_margins(orders, items, costs, spark.createDataFrame([("p", "toys")], "product_id string, category string")).collect()}
    assert got == {("toys", 2, 30.0, 1, 10.0, 6.0, 4.0, 40.0), ("unknown", 1, 5.0, 0, 0.0, 0.0, 0.0, None)}


def test_repurchase_curve(spark):
    day = datetime(2024, 1, 1)
    bought = [("a", 0), ("a", 0), ("b", 0), ("b", 5), ("b", 9), ("c", 1), ("d", 7)]
    facts = spark.createDataFrame([(f"o{i}", p, "delivered", day + timedelta(d)) for i, (p, d) in enumerate(bought)],
                                  "order_id string, customer_unique_id string, order_status string, order_purchase_timestamp timestamp_ntz")
    got = [tuple(r) for r in buying.repurchase_curve(facts).orderBy("days").collect()]
    # a returns at once, b after 5 days; d has waited 2 days and c 8.
    assert got == [(0, 4, 1, pytest.approx(0.75)), (5, 2, 1, pytest.approx(0.375))]


def test_sessions_end_after_long_pauses(spark):
    start = datetime(2024, 1, 1, 23, 45)
    minutes = [0, 30, 60, 90.5, 90.5]
    rows = [(i, 1, start + timedelta(minutes=m), kind, 2.0) for i, (m, kind) in enumerate(zip(minutes, ["view", "purchase", None, "purchase", "Purchase"]))]
    events = spark.createDataFrame([*rows, rows[0], (9, None, start, "view", 1.0), (10, 2, None, "view", 1.0)],
                                   "event_id long, user_id long, ts timestamp_ntz, event_type string, value double")
    usable, rest = sessions.usable_events(events)
    got = sorted(tuple(r) for r in sessions.web_sessions(usable).collect())
    last = start + timedelta(minutes=90.5)
    assert got == [(1, start, start + timedelta(minutes=60), 3600.0, 3, 1, 2.0), (1, last, last, 0.0, 2, 1, 2.0)]
    assert sorted(r.event_id for r in rest.collect()) == [9, 10]


def test_complaint_terms(spark):
    said = [("a", 1, "BROKEN, broken!"), ("a", 5, "fine\n"), ("b", 2, "broken 123"), ("a", 1, "5!"), ("a", 2, None)]
    items = spark.createDataFrame([("a", "p"), ("a", "p")], "order_id string, product_id string")
    got = reviews.complaint_terms(spark.createDataFrame(said, "order_id string, review_score int, review_comment_message string"), items,
                                  spark.createDataFrame([("p", "toys")], "product_id string, category string")).collect()
    assert {tuple(r) for r in got} == {("toys", "broken", 1, 0, 1.5 * 1.5 / (0.5 * 0.5)), ("unknown", "broken", 1, 0, 1.5 * 0.5 / (0.5 * 0.5))}
