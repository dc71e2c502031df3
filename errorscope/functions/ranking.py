"""Running sums and ranks in a global order without a single-task window.

A window ordered over a whole group sends the group to one task. Here the
ordering column is first cut into equal-width value buckets per group; bucket
totals (one row per group and bucket) give each bucket its offset, and the
window runs inside each (group, bucket) only. A hot group is thereby spread
over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each value bucket should hold about this many rows; the count of buckets per
# group follows from the group's size.
ROWS_PER_BUCKET = 200_000


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _bucket(order_col: str, descending: bool) -> Column:
    v = F.col(order_col).cast("double")
    span = F.col("_mx") - F.col("_mn")
    nb = F.col("_nb")
    raw = F.when(span > 0, F.floor((v - F.col("_mn")) / span * nb)).otherwise(F.lit(0))
    b = F.least(raw, nb - 1).cast("int")
    return (nb - 1 - b) if descending else b


def running_totals(df: DataFrame, by: Sequence[str], order_col: str, sums: dict[str, Column],
                   descending: bool = False, tiebreak: Sequence[Column] = (),
                   rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Adds, per group `by`, inclusive running sums of each `sums` expression in
    the order of `order_col` (then `tiebreak`), named `cum_<name>`.

    Rows with a null `order_col` are dropped.
    """
    by = list(by)
    whole = not by
    if whole:
        df = df.withColumn("_all", F.lit(0))
        by = ["_all"]
    base = df.filter(F.col(order_col).isNotNull())
    base = base.withColumns({f"_v_{k}": v for k, v in sums.items()})
    ranges = base.groupBy(*by).agg(F.min(F.col(order_col).cast("double")).alias("_mn"),
                                   F.max(F.col(order_col).cast("double")).alias("_mx"),
                                   F.count(F.lit(1)).alias("_n"))
    ranges = ranges.withColumn("_nb", F.greatest(F.lit(1), F.ceil(F.col("_n") / rows_per_bucket)).cast("int")).drop("_n")
    keyed = base.join(F.broadcast(ranges), by)
    keyed = keyed.withColumn("_bucket", _bucket(order_col, descending)).drop("_mn", "_mx", "_nb")
    totals = keyed.groupBy(*by, "_bucket").agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in sums])
    w_off = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bucket", *[
        F.coalesce(F.sum(f"_t_{k}").over(w_off), F.lit(0)).alias(f"_o_{k}") for k in sums])
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w_in = (Window.partitionBy(*by, "_bucket").orderBy(order, *tiebreak)
            .rowsBetween(Window.unboundedPreceding, 0))
    out = keyed.join(offsets, [*by, "_bucket"])
    out = out.withColumns({f"cum_{k}": F.col(f"_o_{k}") + F.sum(f"_v_{k}").over(w_in) for k in sums})
    out = out.drop("_bucket", *[f"_v_{k}" for k in sums], *[f"_o_{k}" for k in sums])
    return out.drop("_all") if whole else out


def global_rank(df: DataFrame, by: Sequence[str], order_col: str, tiebreak: Sequence[Column] = (),
                descending: bool = False, name: str = "rank", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Row number (1-based) per group in the order of `order_col`, then `tiebreak`."""
    out = running_totals(df, by, order_col, {"_one": F.lit(1)}, descending, tiebreak, rows_per_bucket)
    return out.withColumnRenamed("cum__one", name)
