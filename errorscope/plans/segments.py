"""Where is the audited model wrong, in groups? Error segments: k-means over
the high-error rows, their centres, profiles, silhouettes and projection, and
whether a per-segment model would beat the best global one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from errorscope.functions.ranking import global_rank
from errorscope.operators import clustering
from errorscope.operators.features import NUMERIC_FEATURES
from errorscope.plans.context import AuditContext
from errorscope.plans.features import flag_rows
from errorscope.plans.leaderboard import leaderboard_frame, test_predictions
from errorscope.session import materialize

SEGMENTS = 2
SEED = 42
SWEEP = range(2, 8)


@dataclass
class Segments:
    ctx: AuditContext
    standardised: DataFrame  # row_id and the standardised features of the high-error rows
    assignment: DataFrame    # row_id, cluster, distance
    centres: list
    wss: float


def high_error_rows(ctx: AuditContext) -> DataFrame:
    flagged = flag_rows(ctx.scored).filter(F.col("is_high")).select("row_id")
    return ctx.scored.join(flagged, "row_id")


def build_segments(ctx: AuditContext, k: int = SEGMENTS) -> Segments:
    std = clustering.standardise(high_error_rows(ctx), NUMERIC_FEATURES)
    assigned, centres, wss = clustering.kmeans(std, NUMERIC_FEATURES, k, SEED)
    return Segments(ctx, assigned.drop("cluster", "distance"), assigned.select("row_id", "cluster", "distance"),
                    centres, wss)


def cluster_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two k-means segments of the high-error rows over standardised features."""
    return build_segments(AuditContext.of(spark, data_dir)).assignment


def write_cluster_assignment(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Writes the assignment that the segment jobs read."""
    path = f"{out_dir}/cluster_assignment"
    cluster_errors(spark, data_dir).write.mode("overwrite").parquet(path)
    return path


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre of each segment in original units."""
    seg = build_segments(AuditContext.of(spark, data_dir))
    rows = seg.assignment.join(seg.ctx.scored, "row_id")
    return rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f) for f in NUMERIC_FEATURES])


def cluster_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, share and mean errors of each segment."""
    seg = build_segments(AuditContext.of(spark, data_dir))
    rows = seg.assignment.join(seg.ctx.scored, "row_id")
    agg = rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.avg("abs_res").alias("mean_abs_res"),
                                      F.avg("mape").alias("mean_mape"))
    total = seg.assignment.count()
    return agg.select("cluster", "n", (F.col("n") / F.lit(total)).alias("share"), "mean_abs_res", "mean_mape")


def silhouette_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of every clustered row and its rank within the cluster."""
    seg = build_segments(AuditContext.of(spark, data_dir))
    rows = seg.standardised.join(seg.assignment.select("row_id", "cluster"), "row_id")
    sil = materialize(clustering.silhouettes(rows, NUMERIC_FEATURES, SEGMENTS))
    ranked = global_rank(sil, ["cluster"], "silhouette", [F.col("row_id")], descending=True, name="rank_in_cluster")
    return ranked.select("row_id", "cluster", "a", "b", "silhouette", F.col("rank_in_cluster").cast("long"))


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-error rows on their first two principal components."""
    ctx = AuditContext.of(spark, data_dir)
    std = clustering.standardise(high_error_rows(ctx), NUMERIC_FEATURES)
    means, comps = clustering.principal_components(std, NUMERIC_FEATURES, 2)
    pcs = []
    for r in range(2):
        e = F.lit(0.0)
        for j, f in enumerate(NUMERIC_FEATURES):
            e = e + (F.col(f) - float(means[j])) * float(comps[r, j])
        pcs.append(e.alias(f"pc{r + 1}"))
    return std.select("row_id", *pcs)


def unclustered_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows of the scored table in no error segment."""
    ctx = AuditContext.of(spark, data_dir)
    clustered = flag_rows(ctx.scored).filter(F.col("is_high")).select("row_id")
    test = ctx.scored.filter(F.col("split") == "test")
    return test.join(clustered, "row_id", "left_anti").select("row_id", "y", "prediction", "abs_res")


def _segment_scores(seg: Segments) -> DataFrame:
    ctx = seg.ctx
    pairs = test_predictions(ctx)
    tests = seg.assignment.select("row_id", "cluster").join(
        ctx.scored.filter(F.col("split") == "test").select("row_id"), "row_id")
    sizes = tests.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    err = F.abs(F.col("y") - F.col("prediction")) / F.abs(F.col("y"))
    per = pairs.join(tests, "row_id").groupBy("cluster", "model_name").agg(
        F.avg(F.when(F.col("y") != 0, err)).alias("mape"), F.count(F.lit(1)).alias("n_eval"))
    w = Window.partitionBy("cluster").orderBy(F.col("mape").asc_nulls_last(), F.col("model_name"))
    best = per.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return sizes.join(best, "cluster").select("cluster", "n", F.col("model_name").alias("best_model"), "mape",
                                              "n_eval")


def segment_best_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's best logged model by MAPE on its test rows."""
    seg = build_segments(AuditContext.of(spark, data_dir))
    return _segment_scores(seg).drop("n_eval")


def blended_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size-weighted MAPE: the best global model off-segment, each segment's
    best model on it; weights are the rows each part evaluated."""
    ctx = AuditContext.of(spark, data_dir)
    seg = build_segments(ctx)
    pairs = test_predictions(ctx)
    board = leaderboard_frame(pairs)
    best = board.filter(F.col("rank") == 1).select("model_name")
    clustered = seg.assignment.select("row_id")
    off = pairs.join(F.broadcast(best), "model_name").join(clustered, "row_id", "left_anti")
    err = F.abs(F.col("y") - F.col("prediction")) / F.abs(F.col("y"))
    glob = off.groupBy("model_name").agg(F.avg(F.when(F.col("y") != 0, err)).alias("global_mape"),
                                         F.count(F.lit(1)).alias("n"))
    parts = _segment_scores(seg).select(F.col("n_eval").alias("n"), "mape")
    g = glob.first()
    part_rows = [(r.n, r.mape) for r in parts.collect()]  # one row per segment
    if g is not None:
        part_rows.append((g.n, g.global_mape))
    weighted = [(n, m) for n, m in part_rows if m is not None]
    n_total = sum(n for n, _ in weighted)
    blended = sum(n * m for n, m in weighted) / n_total if n_total else None
    row = (g.model_name if g else None, g.global_mape if g else None, n_total, blended)
    return spark.createDataFrame([row], "global_model string, global_mape double, n_total bigint, blended_mape double")


def cluster_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares and mean silhouette for k = 2..7."""
    ctx = AuditContext.of(spark, data_dir)
    std = clustering.standardise(high_error_rows(ctx), NUMERIC_FEATURES)
    rows = materialize(std)
    seeds = clustering.seed_centres(rows, NUMERIC_FEATURES, max(SWEEP), SEED)  # the first k are those of k clusters
    fits = dict(zip(SWEEP, clustering.lloyd_together(rows, NUMERIC_FEATURES, [seeds[:k] for k in SWEEP])))
    assigned = rows.withColumns({f"k{k}": clustering.nearest(NUMERIC_FEATURES, fit[0]) for k, fit in fits.items()})
    means = clustering.silhouettes_of(assigned, NUMERIC_FEATURES, {f"k{k}": k for k in SWEEP}).agg(
        *[F.avg(f"k{k}.silhouette").alias(f"k{k}") for k in SWEEP]).first()
    out = [(k, wss, means[f"k{k}"]) for k, (_, wss, _) in fits.items()]
    return spark.createDataFrame(out, "k int, wss double, mean_silhouette double")
