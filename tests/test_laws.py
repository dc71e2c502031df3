"""Laws that results must keep where no single answer is fixed, checked on
the smallest test tables against NumPy or brute force."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from errorscope.operators import clustering
from errorscope.operators.features import NUMERIC_FEATURES
from errorscope.operators import neighbours as missing_neighbours
from errorscope.operators.neighbours import nearest_neighbours
from errorscope.plans import (
    distributions,
    features,
    imputation,
    linear,
    metrics,
    pages,
    segments,
)
from errorscope.plans.context import AuditContext


@pytest.fixture(scope="module")
def scored_pdf(spark, small_dir):
    return AuditContext(spark, small_dir).scored.toPandas()


def test_kmeans_assignment_laws(spark, small_dir):
    ctx = AuditContext(spark, small_dir)
    seg = segments.build_segments(ctx)
    rows = seg.standardised.join(seg.assignment, "row_id").toPandas()
    x = rows[list(NUMERIC_FEATURES)].to_numpy()
    assert set(rows.cluster) == {0, 1}
    centres = np.array([x[rows.cluster == c].mean(axis=0) for c in (0, 1)])
    assert np.allclose(centres, np.array(seg.centres), atol=1e-9)
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    nearest = np.where(d[:, 1] < d[:, 0], 1, 0)
    assert (nearest == rows.cluster.to_numpy()).all()
    again = segments.build_segments(AuditContext(spark, small_dir)).assignment.toPandas()
    assert again.sort_values("row_id").cluster.tolist() == rows.sort_values("row_id").cluster.tolist()


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(0, 1, (40, 2)), rng.normal(4, 1, (25, 2)), [[10.0, 10.0]]])
    labels = np.array([0] * 40 + [1] * 25 + [2])
    df = spark.createDataFrame([(i, int(c), float(a), float(b)) for i, (c, (a, b)) in enumerate(zip(labels, x))],
                               "row_id long, cluster int, f1 double, f2 double")
    got = {r.row_id: r.silhouette for r in clustering.silhouettes(df, ["f1", "f2"], 3).collect()}
    dist = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            assert got[i] == 0.0
            continue
        a = dist[i, own].sum() / (own.sum() - 1)
        b = min(dist[i, labels == c].mean() for c in set(labels) if c != labels[i])
        assert got[i] == pytest.approx((b - a) / max(a, b), abs=1e-9)


def test_silhouettes_of_copies_are_equal_under_several_clusterings(spark):
    rng = np.random.default_rng(6)
    x = np.repeat(rng.normal(0, 1, (60, 2)), 3, axis=0)
    two, three = (x[:, 0] > 0).astype(int), np.digitize(x[:, 1], [-0.5, 0.5])
    df = spark.createDataFrame([(i, int(a), int(b), *map(float, v)) for i, (a, b, v) in enumerate(zip(two, three, x))],
                               "row_id long, two int, three int, f1 double, f2 double")
    got = clustering.silhouettes_of(df, ["f1", "f2"], {"two": 2, "three": 3}).orderBy("row_id").toPandas()
    dist = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    for name, labels in (("two", two), ("three", three)):
        values = [r["silhouette"] for r in got[name]]
        for i in range(len(x)):
            a = dist[i, labels == labels[i]].sum() / ((labels == labels[i]).sum() - 1)
            b = min(dist[i, labels == c].mean() for c in set(labels) - {labels[i]})
            assert values[i] == pytest.approx((b - a) / max(a, b), abs=1e-9)
        assert values[0::3] == values[1::3] == values[2::3]


def test_kmeans_from_several_starts_is_as_from_each(spark):
    rng = np.random.default_rng(7)
    df = spark.createDataFrame([tuple(map(float, v)) for v in rng.normal(0, 1, (200, 2))], "f1 double, f2 double")
    starts = [[[-1.0, 0.0], [1.0, 0.0]], [[0.0, -1.0], [0.0, 1.0], [1.0, 1.0]]]
    together = clustering.lloyd_together(df, ["f1", "f2"], starts)
    for start, (centres, wss, rounds) in zip(starts, together):
        alone = clustering.lloyd(df, ["f1", "f2"], start)
        assert np.allclose(centres, alone[0]) and wss == pytest.approx(alone[1]) and rounds == alone[2]


def test_pca_components_are_centred_and_uncorrelated(spark, small_dir):
    pcs = segments.pca_projection(spark, small_dir).toPandas()
    assert abs(pcs.pc1.mean()) < 1e-9 and abs(pcs.pc2.mean()) < 1e-9
    assert abs(np.cov(pcs.pc1, pcs.pc2, bias=True)[0, 1]) < 1e-9
    assert pcs.pc1.var() >= pcs.pc2.var()


def _leaf_game(leaf, tree, x, subset):
    """v · Π_{j∈S} o_j · Π_{j∉S} p_j for one leaf (path-dependent game)."""
    result = leaf.value
    for k, f in enumerate(leaf.features):
        if f in subset:
            edges = [(n, left) for n, kk, left in leaf.edges if kk == k]
            ok = all((x[tree.feature[n]] <= tree.threshold[n]) == left for n, left in edges)
            result *= 1.0 if ok else 0.0
        else:
            result *= leaf.cover_ratio[k]
    return result


def _brute_shapley(x, trees, n_features):
    def value(subset):
        return sum(t.weight * _leaf_game(leaf, t, x, subset) for t in trees for leaf in t.leaves)

    phi = np.zeros(n_features)
    for i in range(n_features):
        others = [j for j in range(n_features) if j != i]
        for r in range(len(others) + 1):
            for s in itertools.combinations(others, r):
                w = math.factorial(len(s)) * math.factorial(n_features - len(s) - 1) / math.factorial(n_features)
                phi[i] += w * (value(set(s) | {i}) - value(set(s)))
    return phi, value(set())


def test_residual_trends_match_numpy(spark, small_dir, scored_pdf):
    got = {(r.column_name, r.degree): r.coefficient for r in distributions.residual_trends(spark, small_dir).collect()}
    for c in NUMERIC_FEATURES:
        x = scored_pdf[c].to_numpy(dtype=float)
        z = (x - x.mean()) / x.std()
        coef = np.linalg.lstsq(np.vander(z, 6, increasing=True), scored_pdf.res.to_numpy(), rcond=None)[0]
        for d in range(6):
            assert got[(c, d)] == pytest.approx(coef[d], rel=1e-6, abs=1e-9)


def test_linear_attributions_add_up_to_scores(spark, small_dir):
    attr = linear.linear_attributions(spark, small_dir)
    sums = attr.groupBy("model_name", "row_id").agg((F.first("base_value") + F.sum("contribution")).alias("s"))
    preds = linear.linear_model_predictions(spark, small_dir)
    logit = F.when(F.col("model_name") == "emission_logit", F.log(F.col("prediction") / (1 - F.col("prediction"))))
    j = sums.join(preds, ["model_name", "row_id"]).select(F.abs(F.col("s") - F.coalesce(logit, F.col("prediction"))).alias("d"))
    assert j.agg(F.max("d")).first()[0] < 1e-8


def test_waterfall_ends_at_prediction(spark, small_dir):
    steps = linear.explain_rows_linear(spark, small_dir).toPandas()
    last = steps.sort_values("step").groupby("row_id").tail(1).set_index("row_id")
    preds = linear.linear_model_predictions(spark, small_dir).filter(F.col("model_name") == "fleet_ridge").toPandas()
    preds = preds.set_index("row_id").prediction
    assert np.allclose(last.end.to_numpy(), preds.loc[last.index].to_numpy(), atol=1e-9)


def test_every_row_is_explained(spark, small_dir, monkeypatch):
    monkeypatch.setattr(pages, "SURROGATE_TREES", 5)
    steps = pages.row_explanation_page(spark, small_dir).toPandas()
    ctx = AuditContext(spark, small_dir)
    rows = ctx.clean_features.join(ctx.audited_predictions.where("prediction IS NOT NULL"), "row_id").select("row_id", "split", "prediction")
    rows = rows.toPandas().set_index("row_id")
    assert set(steps.row_id) == set(rows.index) and not steps.duplicated(["row_id", "feature"]).any()
    assert np.ptp(steps[steps.step == 1].start) < 1e-9
    last = steps.sort_values("step").groupby("row_id").last().join(rows.split)
    assert (last.prediction == rows.prediction.reindex(last.index)).all()
    train = last[last.split == "train"]
    assert ((train.end - train.prediction) ** 2).mean() < train.prediction.var(ddof=0)


def test_imputation_ends_when_the_fills_stop_changing(spark):
    """Two columns that are missing together and follow each other closely settle slowly."""
    rng = np.random.default_rng(0)
    a, noise, more = rng.normal(size=(3, 300))
    b = a + noise
    rows = [(i, float(a[i]), *((None, None) if i % 3 else (float(b[i]), float(b[i] + more[i] / 2)))) for i in range(300)]
    table = spark.createDataFrame(rows, "row_id long, a double, b double, c double")
    with pytest.raises(ValueError, match="after 2 rounds"):
        imputation.iterative_fill(table, ["a", "b", "c"], max_iter=2)
    filled = imputation.iterative_fill(table, ["a", "b", "c"]).toPandas()
    seen = filled[filled.n_filled == 0]
    fit = np.polyfit(seen.a, seen.b, 1)  # where both settle, each follows from `a` alone
    gaps = filled[filled.n_filled > 0]
    assert gaps.b.to_numpy() == pytest.approx(np.polyval(fit, gaps.a), abs=0.05)


def test_bootstrap_rounds_sum_to_test_size(spark, small_dir):
    counts = features.bootstrap_sample(spark, small_dir).groupBy("round").agg(F.sum("times").alias("t")).toPandas()
    n = AuditContext(spark, small_dir).scored.filter(F.col("split") == "test").count()
    assert len(counts) == 200 and (counts.t == n).all()


def test_approximate_counts_within_tolerance(spark, small_dir):
    approx = metrics.approx_vehicles_scored(spark, small_dir)
    log = AuditContext(spark, small_dir).tables.log
    from errorscope.functions.ranking import utc_date
    exact = log.groupBy("model_name", F.trunc(utc_date(F.col("scored_at")), "month").alias("month")).agg(
        F.count_distinct("row_id").alias("exact"))
    rel = approx.join(exact, ["model_name", "month"]).select(
        (F.abs(F.col("approx_vehicles") - F.col("exact")) / F.col("exact")).alias("r")).toPandas().r
    assert (rel <= 0.05).all() and (rel <= 0.02).mean() >= 0.95


def test_neighbours_of_rows_with_holes_in_many_cells_and_copies(spark, monkeypatch):
    """Cells of 20 donors, a quarter of which are copies of one row: every donor is stored once."""
    monkeypatch.setattr(missing_neighbours, "CELL_DONORS", 20)
    rng = np.random.default_rng(7)
    x = rng.normal(0, [30.0, 10.0, 3.0], (600, 3)).round(1)
    x[:150] = x[0]
    x[450:, 1] = np.nan
    x[590:, 2] = np.nan
    df = spark.createDataFrame([(i, *[None if np.isnan(v) else float(v) for v in r]) for i, r in enumerate(x)], "id long, a double, b double, c double")
    holes = df.filter("b IS NULL").withColumnRenamed("id", "qid").withColumn("target", F.lit("b"))
    donors = df.withColumnRenamed("id", "pid")
    cells = missing_neighbours._cells(donors.withColumn("dmask", missing_neighbours._mask(["a", "b", "c"])), ["a", "b", "c"])
    assert len(cells) == 3 and isinstance(cells[7], tuple)
    got = nearest_neighbours(holes, donors, ["a", "b", "c"], 4, target="target").toPandas()
    for i in range(450, 600):
        both = ~np.isnan(x[i]) & ~np.isnan(x[:450])
        dist = np.sqrt(3 / both.sum(axis=1) * np.where(both, (x[:450] - x[i]) ** 2, 0.0).sum(axis=1))
        mine = got[got.qid == i].sort_values("nn_rank")
        assert mine.pid.tolist() == np.lexsort((np.arange(450), dist))[:4].tolist()


def test_nearest_neighbours_with_missing_values_match_brute_force(spark):
    rng = np.random.default_rng(2)
    n = 150
    x = np.column_stack([rng.normal(0, 50, n).round(), rng.normal(0, 1, n), rng.integers(0, 3, n)]).astype(float)
    x[rng.random(x.shape) < 0.15] = np.nan
    rows = [(i, *[None if np.isnan(v) else float(v) for v in x[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    got = nearest_neighbours(df.withColumnRenamed("id", "qid"), df.withColumnRenamed("id", "pid"), ["a", "b", "c"], 3)
    got = got.toPandas()

    def dist(i, j):
        s = ~np.isnan(x[i]) & ~np.isnan(x[j])
        return math.inf if not s.any() else math.sqrt(3 / s.sum() * ((x[i, s] - x[j, s]) ** 2).sum())

    for i in range(n):
        expect = [j for _, j in sorted((dist(i, j), j) for j in range(n) if j != i)[:3]]
        assert got[got.qid == i].sort_values("nn_rank").pid.tolist() == expect


def test_log_check_spreads_its_rows_over_more_tasks_as_the_log_grows(spark, small_dir, monkeypatch):
    from errorscope.plans import quality

    expect = quality.prediction_log_quality(spark, small_dir).orderBy("model_name").collect()
    monkeypatch.setattr(quality, "LOG_ROWS_PER_TASK", AuditContext(spark, small_dir).tables.log.count() / 37)
    spread = quality.prediction_log_quality(spark, small_dir)
    assert ", 37), REPARTITION_BY_NUM" in spread._jdf.queryExecution().executedPlan().toString()
    assert spread.orderBy("model_name").collect() == expect
