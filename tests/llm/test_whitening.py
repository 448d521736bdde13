"""Whitening against a singular value decomposition of the whole table."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm.whitening import fit_whitening, identity_error, usable, whiten


def _frame(spark, x, kind="double"):
    return spark.createDataFrame([(i, v.tolist(), "kept") for i, v in enumerate(x)], f"vec_id long, embedding array<{kind}>, whitened string")


@pytest.mark.parametrize("kind", ["double", "long"])
def test_components_far_from_the_origin(spark, kind):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(300, 9)) @ rng.normal(size=(9, 9)) * [1000, 100, 1000, 10, 1000, 50, 1000, 3000, 5]) + 1e9
    x = x.astype(int) if kind == "long" else x
    rows = _frame(spark, x, kind)
    fitted = fit_whitening(rows)
    size, turn = np.linalg.svd(x - x.mean(0), full_matrices=False)[1:]
    assert fitted.n == 300 and fitted.sums == x.sum(0).tolist()
    assert fitted.variances == pytest.approx(size**2 / 300, rel=1e-9) and fitted.total == pytest.approx(x.var(0).sum())
    assert np.abs((fitted.components * turn).sum(1)) == pytest.approx(np.ones(9), abs=1e-12)
    out = whiten(rows, fitted, 4)
    assert out.columns == rows.columns and identity_error(out) < 1e-9
    got = np.array([r.whitened for r in out.orderBy("vec_id").collect()])
    want = (x - x.mean(0)) @ fitted.components[:4].T / np.sqrt(fitted.variances[:4])
    assert np.abs(got - want).max() < 1e-6


def test_dependent_and_constant_dimensions(spark):
    x = np.random.default_rng(2).normal(size=(50, 6))
    x[:, 2], x[:, 3], x[:, 5] = x[:, 0] + x[:, 1], 7.0, x[:, 4]
    fitted = fit_whitening(_frame(spark, x))
    assert len(fitted.variances) == 3 and identity_error(whiten(_frame(spark, x), fitted)) < 1e-9


def test_rows_without_variance_or_without_numbers(spark):
    same = _frame(spark, np.ones((4, 3)))
    fitted = fit_whitening(same)
    assert not len(fitted.variances) and [r.whitened for r in whiten(same, fitted).collect()] == [[]] * 4
    assert fit_whitening(same.limit(0)) is None and whiten(same.limit(0), fitted).count() == 0
    odd = spark.createDataFrame([(1, None), (2, []), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("-inf"), 1.0]), (6, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert [r.vec_id for r in usable(odd, "embedding").collect()] == [6]
    with pytest.raises(ValueError):
        fit_whitening(odd.where("vec_id = 6").union(odd.where("vec_id = 6").withColumn("embedding", F.array(F.lit(1.0).cast("float")))))
