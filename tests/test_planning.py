"""Fitted weights against a fine grid, and credit moved off chosen channels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from touchcredit.jobs import analysis
from touchcredit.operators import planning

GRID = np.array([(a, b, 200 - a - b) for a in range(201) for b in range(201 - a)]) / 200


@pytest.mark.parametrize("seed", range(20))
def test_weights_are_the_best_of_a_grid(seed):
    random = np.random.default_rng(seed)
    parts = random.random((30, 3))
    if seed % 4 == 0:
        parts[:, 2] = parts[:, 0]  # two components alike: the even split is wanted
    target = parts @ random.normal(0.3, 0.5, 3)
    found = planning.best_weights(parts.T @ parts / 30, parts.T @ target / 30)
    error = lambda w: ((parts @ w - target) ** 2).mean()
    assert found.min() >= 0 and abs(found.sum() - 1) < 1e-9
    assert error(found) <= min(map(error, GRID)) + 1e-9
    if seed % 4 == 0:
        assert abs(found[0] - found[2]) < 1e-6


def test_fitted_weights_are_no_worse_than_equal_ones(spark):
    fit = analysis.fit_scorer_weights(spark, data_dir("sf0.01")).first()
    assert fit.pairs > 0 and fit.rmse <= fit.rmse_equal and abs(fit.wi + fit.wh + fit.wc - 1) < 1e-9
    scores = analysis.native_scores(spark, data_dir("sf0.001"))
    own = scores.select(F.col("conversion_id").alias("conv_id"), "session_id", F.col("closer").alias("ihc"))
    fit = planning.fit_scorer_weights(scores, own).first()
    assert abs(fit.wc - 1) < 1e-6 and fit.rmse < 1e-6
    assert tuple(planning.fit_scorer_weights(scores, own.limit(0)).first()) == (0, None, None, None, None, None)


def test_moved_credit_keeps_the_totals(spark):
    folder = data_dir("sf0.01")
    sums = [F.sum(c).alias(c) for c in ("cost", "ihc", "ihc_revenue")]
    moved = analysis.redistributed_report(spark, folder, ["direct", "Email"])
    assert np.allclose(moved.agg(*sums).first(), analysis.report_kpis(spark, folder).agg(*sums).first())
    assert moved.where("channel_name = 'Direct'").agg(F.sum("ihc")).first()[0] < 50
