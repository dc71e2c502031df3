"""Readers for the audit tables.

Every table is parquet; Catalyst pushes filters and column selections into the
scan, so callers select and filter right after reading.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = (
    "car_features",
    "car_targets",
    "prediction_log",
    "csv_uploads",
    "model_registry",
    "linear_terms",
    "feature_roles",
)

# The registry, the coefficients and the role table are small and of fixed size;
# anything pulled from them to the driver is checked against this bound.
SMALL_TABLE_LIMIT = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def collect_small(df: DataFrame, what: str, limit: int = SMALL_TABLE_LIMIT) -> list:
    """Collect a table that is bounded by design, refusing one that is not."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is expected to be small")
    return rows


@dataclass
class AuditTables:
    """The raw tables of one data folder, read lazily."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def features(self) -> DataFrame:
        return self.table("car_features")

    @property
    def targets(self) -> DataFrame:
        return self.table("car_targets")

    @property
    def log(self) -> DataFrame:
        return self.table("prediction_log")

    @property
    def uploads(self) -> DataFrame:
        return self.table("csv_uploads")

    @property
    def registry(self) -> DataFrame:
        return self.table("model_registry")

    @property
    def terms(self) -> DataFrame:
        return self.table("linear_terms")

    @property
    def roles(self) -> DataFrame:
        return self.table("feature_roles")

    def model_names(self, task: str | None = None, audited: bool | None = None,
                    family: str | None = None) -> list[str]:
        """Registered model names, filtered by task, audit flag or family."""
        reg = self.registry
        if task is not None:
            reg = reg.filter(F.col("task") == task)
        if audited is not None:
            reg = reg.filter(F.col("audited") == F.lit(audited))
        if family is not None:
            reg = reg.filter(F.col("family") == family)
        rows = collect_small(reg.select("model_name"), "model_registry")
        return sorted(r.model_name for r in rows)

    def audited_model(self) -> str:
        names = self.model_names(audited=True)
        if len(names) != 1:
            raise ValueError(f"expected one audited model in the registry, found {names}")
        return names[0]
