"""Feature preparation: roles, category domains, imputation, scaling,
indicator encoding and the fitted encoder.

Statistics are aggregated on Spark and only the bounded results (a mean and a
standard deviation per column, a level list per categorical column) reach the
driver, where they become literals of a single projection.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errorscope.functions.quantiles import quantile_map
from errorscope.sources.tables import collect_small

# Above this many levels a categorical column is treated by join, not by literal.
MAX_LITERAL_LEVELS = 10_000


def role_columns(roles: DataFrame, role: str) -> list[str]:
    """Column names with a declared role, in the role table's order of columns."""
    rows = collect_small(roles.select("column_name", "role"), "feature_roles")
    return [r.column_name for r in rows if r.role == role]


def long_values(df: DataFrame, columns: Sequence[str], key: str = "row_id", cast: str = "double") -> DataFrame:
    """(key, column_name, value) rows, one per row and column."""
    return df.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(cast).alias("value")) for c in columns
    ])).alias("_kv")).select(key, "_kv.*")


def category_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Sorted distinct non-null levels of each column (bounded per column)."""
    out = {}
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("level")) for c in columns
    ])).alias("_kv")).select("_kv.*").filter(F.col("level").isNotNull()).distinct()
    rows = collect_small(long, "category levels", MAX_LITERAL_LEVELS * max(1, len(columns)))
    for c in columns:
        out[c] = sorted(r.level for r in rows if r.column_name == c)
    return out


def category_domains(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, level, level_index, n): each distinct level with its rank
    in numeric order (1 = smallest) and the rows holding it."""
    from pyspark.sql import Window

    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("level")) for c in columns
    ])).alias("_kv")).select("_kv.*").filter(F.col("level").isNotNull())
    counts = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy("level")
    return counts.select("column_name", "level", F.row_number().over(w).cast("int").alias("level_index"), "n")


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """(mean, population sd) of each column; a zero sd becomes 1."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    out = {}
    for c in columns:
        sd = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"], 1.0 if (sd is None or sd == 0) else sd)
    return out


def column_quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float, float]]:
    """Exact P25, P50 and P75 of each column."""
    long = long_values(df, columns).filter(F.col("value").isNotNull())
    rows = quantile_map(long, "value", [0.25, 0.5, 0.75], ["column_name"]).collect()
    return {r.column_name: (r.q0, r.q1, r.q2) for r in rows}


def standard_scale(df: DataFrame, stats: dict[str, tuple[float, float]], keep: Sequence[str] = ("row_id",)) -> DataFrame:
    return df.select(*keep, *[((F.col(c) - m) / s).alias(c) for c, (m, s) in stats.items()])


def robust_scale(df: DataFrame, quartiles: dict[str, tuple[float, float, float]],
                 keep: Sequence[str] = ("row_id",)) -> DataFrame:
    cols = []
    for c, (q1, q2, q3) in quartiles.items():
        iqr = q3 - q1
        cols.append(((F.col(c) - q2) / (iqr if iqr != 0 else 1.0)).alias(c))
    return df.select(*keep, *cols)


def indicator_levels(levels: dict[str, list]) -> list[tuple[str, int]]:
    """(column, level) of every indicator: all sorted levels, except that a
    two-level column loses the smaller one."""
    out = []
    for c, lv in levels.items():
        kept = lv[1:] if len(lv) == 2 else lv
        out += [(c, v) for v in kept]
    return out


def one_hot_long(df: DataFrame, levels: dict[str, list], key: str = "row_id") -> DataFrame:
    """(key, feature, source_column, value) per row and indicator."""
    items = indicator_levels(levels)
    return df.select(key, F.explode(F.array(*[
        F.struct(F.lit(f"{c}_{v}").alias("feature"), F.lit(c).alias("source_column"),
                 F.when(F.col(c) == v, 1).otherwise(0).alias("value"))
        for c, v in items
    ])).alias("_kv")).select(key, "_kv.*")


@dataclass
class EncoderModel:
    """A fitted encoder: standardised numerics, then 0/1 indicators.

    `feature_names` lists encoded columns in order; `source_of` maps each to the
    column it came from.
    """

    numeric: dict[str, tuple[float, float]]
    levels: dict[str, list]
    feature_names: list[str] = field(default_factory=list)
    source_of: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if not self.feature_names:
            names = list(self.numeric)
            src = {c: c for c in self.numeric}
            for c, v in indicator_levels(self.levels):
                names.append(f"{c}_{v}")
                src[f"{c}_{v}"] = c
            self.feature_names, self.source_of = names, src

    def expressions(self) -> list:
        """One double Column per encoded feature, named after it."""
        cols = [((F.col(c) - m) / s).alias(c) for c, (m, s) in self.numeric.items()]
        cols += [F.when(F.col(c) == v, 1.0).otherwise(0.0).alias(f"{c}_{v}") for c, v in indicator_levels(self.levels)]
        return cols

    def transform(self, df: DataFrame, keep: Sequence[str] = ("row_id",)) -> DataFrame:
        """Wide encoded frame: kept columns, then one double per feature."""
        return df.select(*keep, *self.expressions())

    def transform_long(self, df: DataFrame, key: str = "row_id") -> DataFrame:
        """(key, feature, source_column, position, value) per row and feature."""
        wide = self.transform(df, [key])
        return wide.select(key, F.explode(F.array(*[
            F.struct(F.lit(n).alias("feature"), F.lit(self.source_of[n]).alias("source_column"),
                     F.lit(i + 1).alias("position"), F.col(f"`{n}`").alias("value"))
            for i, n in enumerate(self.feature_names)
        ])).alias("_kv")).select(key, "_kv.*")

    def to_json(self) -> str:
        return json.dumps({"numeric": self.numeric, "levels": self.levels})

    @classmethod
    def from_json(cls, text: str) -> "EncoderModel":
        d = json.loads(text)
        return cls({k: tuple(v) for k, v in d["numeric"].items()}, d["levels"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Stores the encoder as a one-row table, readable from any executor's filesystem."""
        spark.createDataFrame([(self.to_json(),)], "encoder string").coalesce(1).write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EncoderModel":
        return cls.from_json(spark.read.json(path).first().encoder)


def fit_encoder(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> EncoderModel:
    return EncoderModel(column_moments(train, numeric), category_levels(train, categorical))
