from datetime import date, datetime

from marketlens.operators import etl as E
from tests import fixtures as fx


def _fact(spark):
    return E.build_fact_orders(fx.orders(spark), fx.customers(spark), fx.payments(spark),
                               fx.reviews(spark), fx.items(spark))


def test_payments_by_order(spark):
    got = {r["order_id"]: r for r in E.payments_by_order(fx.payments(spark)).collect()}
    assert got["o1"]["total_payment_brl"] == 200.0
    assert got["o1"]["payment_type"] == "credit_card"
    assert got["o1"]["payment_installments"] == 3
    assert got["o4"]["total_payment_brl"] == 0.0
    assert got["o4"]["payment_type"] is None


def test_first_review_tie_and_unparsed(spark):
    got = {r["order_id"]: r["review_score"] for r in E.first_review_by_order(fx.reviews(spark)).collect()}
    assert got == {"o1": 3, "o2": 1}


def test_items_by_order_unclipped(spark):
    got = {r["order_id"]: r for r in E.items_by_order(fx.items(spark)).collect()}
    assert got["o1"]["item_count"] == 2 and got["o1"]["item_total_brl"] == 200.0
    assert got["o2"]["freight_total_brl"] == -1.0


def test_fact_orders(spark):
    f = _fact(spark)
    assert f.columns == list(E.FACT_ORDERS_COLUMNS)
    got = {r["order_id"]: r for r in f.collect()}
    assert len(got) == 7
    o1 = got["o1"]
    assert o1["customer_unique_id"] == "p1"
    assert o1["delivery_days"] == 10 and o1["delay_days"] == -5 and o1["is_late_delivery"] is False
    assert o1["approval_hours"] == 2.0
    assert o1["purchase_date"] == date(2017, 1, 1)
    assert got["o2"]["order_status"] == "delivered"
    assert got["o2"]["delay_days"] == 0 and got["o2"]["is_late_delivery"] is False
    assert got["o4"]["delivery_days"] == 0 and got["o4"]["total_payment_brl"] == 0.0
    assert got["o7"]["delivery_days"] == 365 and got["o7"]["is_late_delivery"] is True
    assert got["o5"]["customer_unique_id"] is None
    assert got["o3"]["is_late_delivery"] is False and got["o3"]["delivery_days"] is None
    assert got["o6"]["order_purchase_timestamp"] is None
    assert got["o3"]["item_count"] is None


def test_fact_orders_without_optional_tables(spark):
    f = E.build_fact_orders(fx.orders(spark), fx.customers(spark), None, None, None)
    row = f.where("order_id = 'o1'").first()
    assert row["total_payment_brl"] is None and row["review_score"] is None and row["item_count"] is None
    assert dict(f.dtypes)["item_count"] == "bigint"


def test_fact_order_items(spark):
    got = {(r["order_id"], r["order_item_id"]): r for r in E.build_fact_order_items(fx.items(spark)).collect()}
    assert len(got) == 4
    assert got[("o2", 1)]["freight_value_brl"] == 0.0
    assert got[("o7", 1)]["shipping_limit_date"] is None
    assert got[("o1", 1)]["shipping_limit_date"] == datetime(2017, 1, 3)


def test_dim_customers(spark):
    d = {r["customer_unique_id"]: r for r in E.build_dim_customers(fx.customers(spark), _fact(spark)).collect()}
    assert set(d) == {"p1", "p2", "p3", "p4"}
    assert d["p1"]["customer_state"] == "SP" and d["p1"]["customer_city"] == "Sao Paulo"
    assert d["p1"]["total_orders"] == 3 and d["p1"]["total_spend_brl"] == 450.0
    assert d["p2"]["customer_city"] == "Mopasa D'Oeste" and d["p2"]["total_orders"] == 0
    assert d["p2"]["total_spend_brl"] == 0.0 and d["p2"]["first_order_date"] is None
    assert d["p3"]["customer_city"] == "Campo Monu-Mirim" and d["p3"]["customer_state"] == "MG"


def test_dim_products_median_fill(spark):
    d = {r["product_id"]: r for r in E.build_dim_products(fx.products(spark), fx.translation(spark)).collect()}
    assert len(d) == 3
    assert d["pr1"]["product_category_en"] == "bed_bath_table"
    assert d["pr3"]["product_category_en"] is None
    assert d["pr2"]["product_category_name"] is None
    assert d["pr2"]["product_name_length"] == 20.0  # median of 10 and 30
    assert d["pr3"]["product_weight_g"] == 400.0   # median of 500 and 300
    assert d["pr2"]["product_width_cm"] == 20.0


def test_dim_date_ceiling(spark):
    rows = E.build_dim_date(fx.orders(spark)).orderBy("date_id").collect()
    assert rows[0]["date_id"] == date(2017, 1, 1)
    assert rows[-1]["date_id"] == date(2017, 2, 4)  # last purchase 2017-02-03 23:59:59 rounds up
    first = rows[0]
    assert first["day_of_week"] == 6 and first["is_weekend"] and first["day_name"] == "Sunday"
    assert first["month_name"] == "January" and first["week_of_year"] == 52 and first["quarter"] == 1
