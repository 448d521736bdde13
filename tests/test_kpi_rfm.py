import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from marketlens.operators import rfm as R
from marketlens.operators.stats import bucket_by_edges, exact_quantiles, global_rank, quintile_of_rank

KPI_SCHEMA = ("order_id string, customer_unique_id string, order_status string, total_payment_brl double, "
              "order_purchase_timestamp timestamp_ntz, delivery_days int, delay_days int, review_score int")


def _kpi_fact(spark):
    t = datetime(2017, 1, 1)
    rows = [
        ("a", "u1", "delivered", 100.0, t, 5, -2, 5),
        ("b", "u2", "delivered", 200.0, t + timedelta(days=40), 10, 1, 4),
        ("c", "u3", "delivered", 150.0, t + timedelta(days=70), 8, 0, None),
        ("d", "u1", "canceled", 50.0, t + timedelta(days=71), None, None, 1),
    ]
    return spark.createDataFrame(rows, KPI_SCHEMA)


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(7)
    rows = [(g, float(rng.randint(0, 30))) for g in "abc" for _ in range(rng.randint(1, 40))]
    rows.append(("a", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "p95": 0.95}).collect()}
    for g in "abc":
        vals = [v for k, v in rows if k == g and v is not None]
        for name, p in (("q1", 0.25), ("med", 0.5), ("p95", 0.95)):
            assert got[g][name] == pytest.approx(float(np.quantile(vals, p)))
        assert got[g]["n"] == len(vals)


def test_global_rank_is_a_total_order(spark):
    rng = random.Random(3)
    rows = [(f"id{i:04d}", rng.randint(1, 4)) for i in range(500)]  # heavy ties
    df = spark.createDataFrame(rows, "id string, v int")
    ranked = global_rank(df, [F.col("v"), F.col("id")], "r", num_partitions=7).collect()
    expected = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda x: (x[1], x[0])))}
    assert {r["id"]: r["r"] for r in ranked} == expected


def _pandas_like_qcut_of_rank(r, n):
    edges = [1 + k * (n - 1) / 5 for k in range(6)]
    for k in range(1, 6):
        if r <= edges[k] + 1e-9:
            return k
    return 5


@pytest.mark.parametrize("n", [1, 2, 5, 7, 11, 23, 101])
def test_quintile_of_rank(spark, n):
    df = spark.range(1, n + 1).withColumnRenamed("id", "r")
    got = {r["r"]: r["q"] for r in df.select("r", quintile_of_rank("r", F.lit(n)).alias("q")).collect()}
    assert got == {r: _pandas_like_qcut_of_rank(r, n) for r in range(1, n + 1)}


def test_bucket_by_coinciding_edges(spark):
    edges = F.array(*[F.lit(x) for x in (1.0, 1.0, 1.0, 5.0, 9.0, 9.0)])
    df = spark.createDataFrame([(1.0,), (3.0,), (5.0,), (6.0,), (9.0,)], "v double")
    # (1,5] is bucket 3 and (5,9] bucket 4; a value on coinciding edges takes the lowest bucket.
    assert [r[0] for r in df.select(bucket_by_edges("v", edges)).collect()] == [1, 3, 3, 4, 4]


def test_rfm_scores_and_segments(spark):
    t = datetime(2017, 1, 1)
    rows = []
    for c in range(5):
        for k in range(c + 1):
            rows.append((f"o{c}{k}", f"u{c}", "delivered", 10.0 * (c + 1), t + timedelta(days=7 * (k + 4 * c)),
                         None, None, None))
    rows.append(("x", None, "delivered", 99.0, t, None, None, None))
    rows.append(("y", "u9", "canceled", 99.0, t, None, None, None))
    fact = spark.createDataFrame(rows, KPI_SCHEMA)
    rfm = R.rfm_segmentation(fact)
    got = {r["customer_unique_id"]: r for r in rfm.collect()}
    assert set(got) == {"u0", "u1", "u2", "u3", "u4"}
    for r in got.values():
        assert 1 <= r["recency_score"] <= 5 and 1 <= r["frequency_score"] <= 5 and 1 <= r["monetary_score"] <= 5
        assert r["rfm_score"] == r["recency_score"] + r["frequency_score"] + r["monetary_score"]
        assert r["rfm_segment"] is not None
    assert got["u4"]["frequency"] == 5 and got["u4"]["rfm_segment"] == "Champions"
    assert got["u4"]["recency_days"] == 1
    assert [got[f"u{c}"]["frequency_score"] for c in range(5)] == [1, 2, 3, 4, 5]


def test_segment_order_keeps_at_risk_first(spark):
    df = spark.createDataFrame([(1, 5, 5)], "r int, f int, m int")
    assert df.select(R.segment_ten(F.col("r"), F.col("f"), F.col("m"))).first()[0] == "At Risk"
    assert df.select(R.segment_seven(F.col("r"), F.col("f"), F.col("m"))).first()[0] == "At Risk"


def test_gmv_plan_reads_only_what_it_needs(spark, tiny_dir, capsys):
    from marketlens.plans import kpis

    kpis.total_gmv(spark, tiny_dir).explain()
    plan = capsys.readouterr().out
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    # Review and item summaries and the person lookup are unused here, so the optimiser drops them.
    assert len(scans) == 2
    assert any("shop_orders" in s and "ReadSchema: struct<order_id:string,order_status:string>" in s for s in scans)
    assert any("order_payments" in s and "ReadSchema: struct<order_id:string,payment_value:double>" in s for s in scans)
