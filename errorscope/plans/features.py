"""Feature preparation jobs over the scored table and the raw features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errorscope.functions.quantiles import exact_quantiles, quantile_map
from errorscope.operators import prep
from errorscope.operators.binning import bin_long
from errorscope.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from errorscope.operators.sampling import bootstrap_counts, keyed_split
from errorscope.functions.ranking import global_rank
from errorscope.plans.context import FEATURES_SQL, SCORED_SQL, AuditContext

SEED = 42
BIN_COLUMNS = ("displacement", "horsepower", "weight", "acceleration", "y", "prediction")


def select_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored table projected on the key and the columns declared numeric."""
    ctx = AuditContext.of(spark, data_dir)
    numeric = set(prep.role_columns(ctx.tables.roles, "numeric"))
    scored = ctx.scored
    return scored.select("row_id", *[c for c in scored.columns if c in numeric])


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted levels of every categorical feature, with counts."""
    ctx = AuditContext.of(spark, data_dir)
    cats = prep.role_columns(ctx.tables.roles, "categorical")
    return prep.category_domains(ctx.tables.features.distinct(), cats)


def conform_to_train_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with each categorical value kept only if training saw it."""
    scored = AuditContext.of(spark, data_dir).scored
    levels = prep.category_levels(scored.filter(F.col("split") == "train"), CATEGORICAL_FEATURES)
    test = scored.filter(F.col("split") == "test")
    kept = {c: F.when(F.col(c).isin(levels[c]), F.col(c)) for c in CATEGORICAL_FEATURES}
    out = test.select("row_id", *[v.alias(c) for c, v in kept.items()])
    unseen = sum(F.col(c).isNull().cast("int") for c in CATEGORICAL_FEATURES)
    return out.withColumn("n_unseen", unseen.cast("int"))


def _mode_levels(df: DataFrame, columns) -> dict:
    """Most frequent non-null level per column, the smallest on ties."""
    long = prep.long_values(df, columns, cast="long").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column_name").agg(F.max_by("value", F.struct("n", -F.col("value"))).alias("mode"))
    return {r.column_name: r.mode for r in best.collect()}


def impute_median_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing numerics filled with the median, categoricals with the mode."""
    feats = AuditContext.of(spark, data_dir).features.drop("hp_sentinel")
    return fill_median_mode(feats)


def fill_median_mode(feats: DataFrame, by=None) -> DataFrame:
    """Fills nulls of the seven features from the frame's own statistics."""
    med_long = prep.long_values(feats, NUMERIC_FEATURES).filter(F.col("value").isNotNull())
    medians = {r.column_name: r.q0 for r in quantile_map(med_long, "value", [0.5], ["column_name"]).collect()}
    modes = _mode_levels(feats, CATEGORICAL_FEATURES)
    filled = {}
    for c in NUMERIC_FEATURES:
        fill = medians.get(c)
        if c == "weight" and fill is not None:
            filled[c] = F.coalesce(F.col(c), F.lit(int(_floor_half_up(fill))).cast("long"))
        else:
            filled[c] = F.coalesce(F.col(c), F.lit(fill).cast("double"))
    for c in CATEGORICAL_FEATURES:
        filled[c] = F.coalesce(F.col(c), F.lit(modes.get(c)).cast("int"))
    n_filled = sum(F.col(c).isNull().cast("int") for c in (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES))
    order = ("cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year", "origin")
    return feats.select("row_id", *[filled[c].alias(c) for c in order], n_filled.cast("int").alias("n_filled"))


def _floor_half_up(v: float) -> float:
    import math
    return math.floor(v + 0.5)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numerics standardised with the training rows' mean and population sd."""
    scored = AuditContext.of(spark, data_dir).scored
    stats = prep.column_moments(scored.filter(F.col("split") == "train"), NUMERIC_FEATURES)
    return prep.standard_scale(scored, stats)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numerics centred on the training median and divided by the IQR."""
    scored = AuditContext.of(spark, data_dir).scored
    q = prep.column_quartiles(scored.filter(F.col("split") == "train"), NUMERIC_FEATURES)
    return prep.robust_scale(scored, {c: q[c] for c in NUMERIC_FEATURES})


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 indicators of the training levels of each categorical feature."""
    scored = AuditContext.of(spark, data_dir).scored
    levels = prep.category_levels(scored.filter(F.col("split") == "train"), CATEGORICAL_FEATURES)
    return prep.one_hot_long(scored, levels)


def fitted_encoder(ctx: AuditContext) -> prep.EncoderModel:
    train = ctx.scored.filter(F.col("split") == "train")
    return prep.fit_encoder(train, NUMERIC_FEATURES, CATEGORICAL_FEATURES)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows encoded by the encoder fitted on training rows, in long form."""
    ctx = AuditContext.of(spark, data_dir)
    return fitted_encoder(ctx).transform_long(ctx.scored)


def bin_equal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen right-closed bins per numeric column."""
    scored = AuditContext.of(spark, data_dir).scored
    return bin_long(scored, BIN_COLUMNS, 15).drop("n_bins")


def bin_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rice's-rule bin count per column, otherwise as bin_equal_width."""
    scored = AuditContext.of(spark, data_dir).scored
    return bin_long(scored, BIN_COLUMNS, None)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed-hash split of the scored rows, a quarter to test."""
    return keyed_split(AuditContext.of(spark, data_dir).scored, SEED, 0.25)


def bootstrap_sample(spark: SparkSession, data_dir: str, rounds: int = 200) -> DataFrame:
    """200 repeatable bootstrap samples of the test rows."""
    test = AuditContext.of(spark, data_dir).scored.filter(F.col("split") == "test").select("row_id")
    n = test.count()
    if n == 0:
        return spark.createDataFrame([], "round int, row_id bigint, times int")
    indexed = global_rank(test, [], "row_id").select("row_id", (F.col("rank") - 1).alias("idx"))
    return bootstrap_counts(indexed, n, rounds, SEED)


def flag_high_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at or above the 90th percentile of absolute error."""
    scored = AuditContext.of(spark, data_dir).scored
    return flag_rows(scored)


def flag_rows(scored: DataFrame) -> DataFrame:
    p90 = exact_quantiles(scored, "abs_res", [0.9]).first()
    p = p90.value if p90 is not None else None
    return scored.select(
        "row_id", "res", "abs_res", F.lit(p).cast("double").alias("p90"),
        (F.col("abs_res") >= F.lit(p)).alias("is_high"),
        (F.col("res") >= F.lit(p)).alias("is_high_under"),
    )


# Checks in DuckDB SQL.

SELECT_BY_ROLE_SQL = f"WITH {SCORED_SQL} SELECT row_id, displacement, horsepower, weight, acceleration FROM scored"

CATEGORY_DOMAINS_SQL = """WITH f AS (SELECT DISTINCT * FROM car_features),
long AS (SELECT 'cylinders' AS column_name, cylinders::BIGINT AS level FROM f
         UNION ALL SELECT 'model_year', model_year FROM f UNION ALL SELECT 'origin', origin FROM f)
SELECT column_name, level, (row_number() OVER (PARTITION BY column_name ORDER BY level))::INTEGER AS level_index,
       n FROM (SELECT column_name, level, count(*) AS n FROM long WHERE level IS NOT NULL GROUP BY ALL)"""

CONFORM_TO_TRAIN_DOMAINS_SQL = f"""WITH {SCORED_SQL},
t AS (SELECT * FROM scored WHERE split = 'train'),
c AS (SELECT row_id,
        CASE WHEN cylinders IN (SELECT cylinders FROM t) THEN cylinders END AS cylinders,
        CASE WHEN model_year IN (SELECT model_year FROM t) THEN model_year END AS model_year,
        CASE WHEN origin IN (SELECT origin FROM t) THEN origin END AS origin
      FROM scored WHERE split = 'test')
SELECT *, ((cylinders IS NULL)::INT + (model_year IS NULL)::INT + (origin IS NULL)::INT) AS n_unseen FROM c"""

IMPUTE_MEDIAN_MODE_SQL = f"""WITH {FEATURES_SQL},
f AS (SELECT * FROM features_typed),
med AS (SELECT quantile_cont(displacement, 0.5) AS d, quantile_cont(horsepower, 0.5) AS h,
               quantile_cont(weight, 0.5) AS w, quantile_cont(acceleration, 0.5) AS a FROM f),
mc AS (SELECT cylinders AS v, count(*) AS n FROM f WHERE cylinders IS NOT NULL GROUP BY 1),
my AS (SELECT model_year AS v, count(*) AS n FROM f WHERE model_year IS NOT NULL GROUP BY 1),
mo AS (SELECT origin AS v, count(*) AS n FROM f WHERE origin IS NOT NULL GROUP BY 1),
modes AS (SELECT (SELECT v FROM mc ORDER BY n DESC, v LIMIT 1) AS c, (SELECT v FROM my ORDER BY n DESC, v LIMIT 1) AS y,
                 (SELECT v FROM mo ORDER BY n DESC, v LIMIT 1) AS o)
SELECT row_id, coalesce(cylinders, modes.c) AS cylinders, coalesce(displacement, med.d) AS displacement,
       coalesce(horsepower, med.h) AS horsepower, coalesce(weight, floor(med.w + 0.5)::BIGINT) AS weight,
       coalesce(acceleration, med.a) AS acceleration, coalesce(model_year, modes.y) AS model_year,
       coalesce(origin, modes.o) AS origin,
       ((cylinders IS NULL)::INT + (displacement IS NULL)::INT + (horsepower IS NULL)::INT + (weight IS NULL)::INT
        + (acceleration IS NULL)::INT + (model_year IS NULL)::INT + (origin IS NULL)::INT) AS n_filled
FROM f, med, modes"""

STANDARD_SCALE_SQL = f"""WITH {SCORED_SQL},
s AS (SELECT avg(displacement) AS md, coalesce(nullif(stddev_pop(displacement), 0), 1) AS sd,
             avg(horsepower) AS mh, coalesce(nullif(stddev_pop(horsepower), 0), 1) AS sh,
             avg(weight) AS mw, coalesce(nullif(stddev_pop(weight), 0), 1) AS sw,
             avg(acceleration) AS ma, coalesce(nullif(stddev_pop(acceleration), 0), 1) AS sa
      FROM scored WHERE split = 'train')
SELECT row_id, (displacement - md) / sd AS displacement, (horsepower - mh) / sh AS horsepower,
       (weight - mw) / sw AS weight, (acceleration - ma) / sa AS acceleration FROM scored, s"""

ROBUST_SCALE_SQL = f"""WITH {SCORED_SQL},
q AS (SELECT quantile_cont(displacement, [0.25, 0.5, 0.75]) AS d, quantile_cont(horsepower, [0.25, 0.5, 0.75]) AS h,
             quantile_cont(weight, [0.25, 0.5, 0.75]) AS w, quantile_cont(acceleration, [0.25, 0.5, 0.75]) AS a
      FROM scored WHERE split = 'train')
SELECT row_id,
  (displacement - d[2]) / coalesce(nullif(d[3] - d[1], 0), 1) AS displacement,
  (horsepower - h[2]) / coalesce(nullif(h[3] - h[1], 0), 1) AS horsepower,
  (weight - w[2]) / coalesce(nullif(w[3] - w[1], 0), 1) AS weight,
  (acceleration - a[2]) / coalesce(nullif(a[3] - a[1], 0), 1) AS acceleration
FROM scored, q"""

_LEVELS_SQL = f"""WITH {SCORED_SQL},
lv AS (SELECT DISTINCT 'cylinders' AS c, cylinders AS v FROM scored WHERE split = 'train'
       UNION SELECT DISTINCT 'model_year', model_year FROM scored WHERE split = 'train'
       UNION SELECT DISTINCT 'origin', origin FROM scored WHERE split = 'train'),
cnt AS (SELECT c, count(*) AS k, min(v) AS mn FROM lv GROUP BY c),
kept AS (SELECT lv.c, lv.v FROM lv JOIN cnt USING (c) WHERE NOT (cnt.k = 2 AND lv.v = cnt.mn))"""

ONE_HOT_ENCODE_SQL = f"""{_LEVELS_SQL}
SELECT s.row_id, kept.c || '_' || kept.v AS feature, kept.c AS source_column,
       (CASE WHEN (kept.c = 'cylinders' AND s.cylinders = kept.v) OR (kept.c = 'model_year' AND s.model_year = kept.v)
                  OR (kept.c = 'origin' AND s.origin = kept.v) THEN 1 ELSE 0 END)::INTEGER AS value
FROM scored s, kept"""

TRAIN_TEST_SPLIT_SQL = f"""WITH {SCORED_SQL},
u AS (SELECT row_id, ('0x' || substr(md5('42:' || row_id::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 AS u FROM scored),
r AS (SELECT *, row_number() OVER (ORDER BY u, row_id) AS rk, count(*) OVER () AS n FROM u)
SELECT row_id, u, CASE WHEN rk <= ceil(0.25 * n) THEN 'test' ELSE 'train' END AS part FROM r"""

FLAG_HIGH_ERROR_SQL = f"""WITH {SCORED_SQL},
p AS (SELECT quantile_cont(abs_res, 0.9) AS p90 FROM scored)
SELECT row_id, res, abs_res, p90, abs_res >= p90 AS is_high, res >= p90 AS is_high_under FROM scored, p"""

BOOTSTRAP_SAMPLE_SQL = f"""WITH {SCORED_SQL},
t AS (SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS idx, count(*) OVER () AS n FROM scored WHERE split = 'test'),
nn AS (SELECT max(n) AS n FROM t),
d AS (SELECT r.r AS round, floor((('0x' || substr(md5('42:' || r.r::VARCHAR || ':' || j.j::VARCHAR), 1, 13))::BIGINT
              / 4503599627370496.0) * nn.n)::BIGINT AS idx
      FROM nn, range(1, 201) r(r), range(0, (SELECT n FROM nn)) j(j))
SELECT round::INTEGER AS round, t.row_id, count(*)::INTEGER AS times FROM d JOIN t USING (idx) GROUP BY ALL"""

_BIN_LONG_SQL = f"""WITH {SCORED_SQL},
long AS (UNPIVOT (SELECT row_id, displacement, horsepower, weight::DOUBLE AS weight, acceleration, y, prediction FROM scored)
         ON displacement, horsepower, weight, acceleration, y, prediction INTO NAME column_name VALUE value),
r AS (SELECT column_name, min(value) AS mn, max(value) AS mx, count(value) AS cnt FROM long GROUP BY ALL),
k AS (SELECT *, {{k}} AS n_bins FROM r),
e AS (SELECT column_name, n_bins,
             CASE WHEN mn = mx THEN (CASE WHEN mn <> 0 THEN mn - 0.001 * abs(mn) ELSE -0.001 END) ELSE mn END AS start,
             CASE WHEN mn = mx THEN (CASE WHEN mx <> 0 THEN mx + 0.001 * abs(mx) ELSE 0.001 END) ELSE mx END AS stop,
             mn = mx AS flat FROM k),
w AS (SELECT *, (stop - start) / n_bins AS width,
             CASE WHEN flat THEN start ELSE start - (stop - start) * 0.001 END AS first_edge FROM e),
b AS (SELECT l.row_id, l.column_name, l.value, w.n_bins,
             (SELECT count(*) FROM range(1, w.n_bins) j(j) WHERE w.start + j * w.width < l.value)::INTEGER AS bin,
             w.start, w.width, w.first_edge FROM long l JOIN w USING (column_name))
SELECT row_id, column_name, value, n_bins::INTEGER AS n_bins, bin,
       CASE WHEN bin = 0 THEN first_edge ELSE start + bin * width END AS lo, start + (bin + 1) * width AS hi FROM b"""

BIN_EQUAL_WIDTH_SQL = ("SELECT row_id, column_name, value, bin, lo, hi FROM ("
                       + _BIN_LONG_SQL.replace("{k}", "15") + ")")

BIN_AUTO_SQL = _BIN_LONG_SQL.replace("{k}", "greatest(1, ceil(2 * pow(cnt, 1.0 / 3)))::INTEGER")

ENCODE_FEATURES_SQL = f"""{_LEVELS_SQL},
s AS (SELECT avg(displacement) AS md, coalesce(nullif(stddev_pop(displacement), 0), 1) AS sd,
             avg(horsepower) AS mh, coalesce(nullif(stddev_pop(horsepower), 0), 1) AS sh,
             avg(weight) AS mw, coalesce(nullif(stddev_pop(weight), 0), 1) AS sw,
             avg(acceleration) AS ma, coalesce(nullif(stddev_pop(acceleration), 0), 1) AS sa
      FROM scored WHERE split = 'train'),
num AS (SELECT row_id, 'displacement' AS feature, 'displacement' AS source_column, 1 AS position, (displacement - md) / sd AS value FROM scored, s
        UNION ALL SELECT row_id, 'horsepower', 'horsepower', 2, (horsepower - mh) / sh FROM scored, s
        UNION ALL SELECT row_id, 'weight', 'weight', 3, (weight - mw) / sw FROM scored, s
        UNION ALL SELECT row_id, 'acceleration', 'acceleration', 4, (acceleration - ma) / sa FROM scored, s),
ind AS (SELECT c, v, 4 + row_number() OVER (ORDER BY CASE c WHEN 'cylinders' THEN 1 WHEN 'model_year' THEN 2 ELSE 3 END, v) AS position
        FROM kept)
SELECT row_id, feature, source_column, position::INTEGER AS position, value FROM num
UNION ALL
SELECT s.row_id, ind.c || '_' || ind.v, ind.c, ind.position::INTEGER,
       (CASE WHEN (ind.c = 'cylinders' AND s.cylinders = ind.v) OR (ind.c = 'model_year' AND s.model_year = ind.v)
                  OR (ind.c = 'origin' AND s.origin = ind.v) THEN 1.0 ELSE 0.0 END)
FROM scored s, ind"""
