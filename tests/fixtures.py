"""Small hand-built raw tables with the awkward cases (all values made up for the tests)."""

from marketlens.sources import RAW_SCHEMAS


def orders(spark):
    rows = [
        # delivered in 10 days, 5 days early
        ("o1", "c1", "delivered", "2017-01-01 10:00:00", "2017-01-01 12:00:00", None,
         "2017-01-11 10:00:00", "2017-01-16 00:00:00"),
        # delivered 7 hours after the estimate: not late (delay floors to 0)
        ("o2", "c2", " Delivered ", "2017-01-05 09:00:00", None, None, "2017-01-20 07:00:00", "2017-01-20 00:00:00"),
        ("o3", "c3", "canceled", "2017-01-07 00:00:00", None, None, None, "2017-02-01 00:00:00"),
        # delivered before the purchase (clipped to 0) and without approval
        ("o4", "c1", "delivered", "2017-02-01 10:00:00", None, None, "2017-01-31 10:00:00", "2017-02-10 00:00:00"),
        ("o5", None, "shipped", "2017-02-03 23:59:59", None, None, None, "2017-02-20 00:00:00"),
        ("o6", "c4", "delivered", "0000-00-00 00:00:00", None, None, None, "2017-03-01 00:00:00"),
        # delivered more than a year later (clipped to 365)
        ("o7", "c5", "delivered", "2017-01-02 00:00:00", None, None, "2018-03-01 00:00:00", "2017-02-01 00:00:00"),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["shop_orders"])


def customers(spark):
    rows = [
        ("c1", "p1", "01001", "sao paulo", "sp"),
        ("c2", "p1", "01001", "SAO PAULO ", "SP"),
        ("c3", "p2", "9999", "mopasa d'oeste", "rj"),
        ("c4", "p3", "12345", "campo monu-mirim", " mg"),
        ("c5", "p4", "54321", "x", "BA"),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["shop_customers"])


def payments(spark):
    rows = [
        ("o1", 1, "credit_card", 3, 150.0),
        ("o1", 2, "voucher", 1, 50.0),        # split payment: total 200, tied mode -> credit_card
        ("o2", 1, "boleto", 1, 250.0),
        ("o3", 1, "voucher", 1, 50.0),
        ("o4", 1, None, 1, -10.0),             # negative total -> 0, only null type -> null
        ("o7", 1, "debit_card", 2, 80.0),
        ("o7", 2, "debit_card", 1, 20.0),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["order_payments"])


def reviews(spark):
    rows = [
        ("r2", "o1", 5, None, None, "2017-01-12 00:00:00", "2017-01-13 00:00:00"),
        ("r1", "o1", 3, None, None, "2017-01-12 00:00:00", "2017-01-13 00:00:00"),  # same day, smaller id wins
        ("r3", "o2", 4, None, "ok", "bad date", "2017-01-21 00:00:00"),
        ("r4", "o2", 1, None, None, "2017-01-22 00:00:00", "2017-01-23 00:00:00"),  # parsed beats unparsed
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["order_reviews"])


def items(spark):
    rows = [
        ("o1", 1, "pr1", "s1", "2017-01-03 00:00:00", 100.0, 10.0),
        ("o1", 2, "pr1", "s1", "2017-01-03 00:00:00", 100.0, 10.0),
        ("o2", 1, "pr2", "s2", "2017-01-07 00:00:00", 0.0, -1.0),
        ("o7", 1, "pr9", "s2", "not a date", 90.0, 10.0),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["order_items"])


def products(spark):
    rows = [
        ("pr1", "cama_mesa_banho", 10.0, 100.0, 1.0, 500.0, 10.0, 10.0, 10.0),
        ("pr1", "cama_mesa_banho", 10.0, 100.0, 2.0, 500.0, 10.0, 10.0, 10.0),
        ("pr2", None, None, None, None, 300.0, 20.0, 20.0, None),
        ("pr3", "sem_traducao", 30.0, 300.0, 3.0, None, 30.0, 30.0, 30.0),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["products"])


def translation(spark):
    rows = [("cama_mesa_banho", "bed_bath_table"), ("beleza_saude", "health_beauty")]
    return spark.createDataFrame(rows, RAW_SCHEMAS["category_translation"])
