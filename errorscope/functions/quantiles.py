"""Exact percentiles with linear interpolation, computed without holding a
group's values in one place.

`F.percentile` keeps every distinct value of a group in one aggregation buffer,
which fails for a group of billions of rows. Here each distinct value gets its
rank range from the range-bucketed running count of `ranking.running_totals`;
only the values at the two ranks around each requested position are kept, and
the interpolation runs on those. Position p·(n − 1) (0-based) of the sorted values, as NumPy's
default `linear` method.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from errorscope.functions.ranking import running_totals
from errorscope.session import materialize


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    materialized: bool = True, count: str | None = None) -> DataFrame:
    """One row per group and probability: (*by, q, value, n).

    A row stands for as many equal values as its column `count` says, or for one.

    Values are first counted per (group, value) with partial aggregation, so
    repeated values cost nothing; ranks are running sums of those counts. The
    counted table is read by several branches, so by default it is computed
    once into the checkpoint folder.
    """
    by = list(by)
    keys = by or ["_all"]
    times = F.col(count) if count else F.lit(1)
    vals = df.select(*by, F.col(value).cast("double").alias("_x"), times.alias("_c")).filter(F.col("_x").isNotNull())
    if not by:
        vals = vals.withColumn("_all", F.lit(0))
    counted = vals.groupBy(*keys, "_x").agg(F.sum("_c").alias("_c"))
    if materialized:
        counted = materialize(counted)
    counts = counted.groupBy(*keys).agg(F.sum("_c").alias("n"))
    targets = counts.select(*keys, "n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("q"))
    pos = F.col("q") * (F.col("n") - 1)
    targets = targets.select(*keys, "n", "q",
                             (F.floor(pos) + 1).cast("long").alias("r_lo"),
                             (F.ceil(pos) + 1).cast("long").alias("r_hi"),
                             (pos - F.floor(pos)).alias("frac"))
    needed = targets.select(*keys, F.explode(F.array("r_lo", "r_hi")).alias("rank")).distinct()
    ranked = running_totals(counted, keys, "_x", {"c": F.col("_c")})
    # a counted value covers ranks cum_c − _c + 1 .. cum_c
    picked = ranked.join(needed, keys).filter(
        (F.col("rank") > F.col("cum_c") - F.col("_c")) & (F.col("rank") <= F.col("cum_c"))
    ).select(*keys, "rank", "_x")
    lo = picked.select(*keys, F.col("rank").alias("r_lo"), F.col("_x").alias("v_lo"))
    hi = picked.select(*keys, F.col("rank").alias("r_hi"), F.col("_x").alias("v_hi"))
    out = targets.join(lo, [*keys, "r_lo"]).join(hi, [*keys, "r_hi"])
    val = F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac")
    out = out.select(*keys, "q", val.alias("value"), F.col("n").cast("long").alias("n"))
    return out.drop("_all") if not by else out


def quantile_map(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                 materialized: bool = True, count: str | None = None) -> DataFrame:
    """As `exact_quantiles`, one row per group with a column `q<i>` per probability."""
    by = list(by)
    long = exact_quantiles(df, value, probs, by, materialized, count)
    aggs = [F.max(F.when(F.col("q") == float(p), F.col("value"))).alias(f"q{i}") for i, p in enumerate(probs)]
    if by:
        return long.groupBy(*by).agg(F.max("n").alias("n"), *aggs)
    return long.agg(F.max("n").alias("n"), *aggs)
