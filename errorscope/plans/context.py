"""Shared building blocks of the audit jobs: current labels, current
predictions and the audited model's scored table, built once per job."""

from __future__ import annotations

import threading
from collections.abc import Callable, Hashable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errorscope.operators.features import MODEL_FEATURES, any_null, typed_features
from errorscope.operators.labels import current_labels
from errorscope.operators.predictions import current_predictions, select_log
from errorscope.operators.residuals import regression_residuals
from errorscope.session import materialize
from errorscope.sources.tables import AuditTables

SCORED_COLUMNS = (
    "row_id", "split", "cylinders", "displacement", "horsepower", "weight", "acceleration",
    "model_year", "origin", "y", "prediction", "res", "abs_res", "mape",
)


@dataclass
class AuditContext:
    """What the jobs over one data folder have in common.

    A job given a folder makes a context of its own. Jobs given the same context
    share its scored table, fitted models and experiment logs.
    """

    spark: SparkSession
    data_dir: str
    _made: dict = field(default_factory=dict, repr=False)
    _locks: dict = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, data: str | AuditContext) -> AuditContext:
        return data if isinstance(data, cls) else cls(spark, data)

    def once(self, key: Hashable, make: Callable):
        """The result of `make` under `key`, made by the first job that asks; others wait for it."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._made:
                self._made[key] = make()
            return self._made[key]

    @cached_property
    def tables(self) -> AuditTables:
        return AuditTables(self.spark, self.data_dir)

    @cached_property
    def audited_model(self) -> str:
        return self.tables.audited_model()

    @cached_property
    def labels(self) -> DataFrame:
        """Current label per row_id."""
        return current_labels(self.tables.targets)

    def predictions(self, models=None, run_no: int | None = 0, min_run_no: int | None = None,
                    keep_received: bool = False) -> DataFrame:
        """Current predictions of the given models and runs."""
        log = select_log(self.tables.log, models, run_no=run_no, min_run_no=min_run_no)
        return current_predictions(log, keep_received=keep_received)

    @cached_property
    def features(self) -> DataFrame:
        """Unique feature rows with horsepower parsed."""
        return typed_features(self.tables.features)

    @cached_property
    def clean_features(self) -> DataFrame:
        """Feature rows without the sentinel and without nulls."""
        return self.features.filter(~F.col("hp_sentinel") & ~any_null(MODEL_FEATURES)).drop("hp_sentinel")

    @cached_property
    def audited_predictions(self) -> DataFrame:
        return self.predictions([self.audited_model], run_no=0)

    @cached_property
    def scored_plan(self) -> DataFrame:
        """The audited model's scored table: clean features, current label and
        current prediction joined by row_id, with residuals (lazy plan)."""
        labels = self.labels.filter(F.col("mpg").isNotNull()).select("row_id", F.col("mpg").alias("y"))
        preds = self.audited_predictions.filter(F.col("prediction").isNotNull()).select("row_id", "prediction")
        joined = self.clean_features.join(labels, "row_id").join(preds, "row_id")
        return regression_residuals(joined).select(*SCORED_COLUMNS)

    @property
    def scored(self) -> DataFrame:
        """The scored table computed once into the checkpoint folder; reports
        read it in several passes, and the joins behind it run only once."""
        return self.once("scored", lambda: materialize(self.scored_plan))

    def scored_quarantine(self) -> DataFrame:
        """Feature rows left out of the scored table, each with the first reason
        that applies: sentinel, incomplete, no label, no prediction."""
        labels = self.labels.select("row_id", "mpg")
        preds = self.audited_predictions.select("row_id", "prediction")
        joined = self.features.join(labels, "row_id", "left").join(preds, "row_id", "left")
        reason = (
            F.when(F.col("hp_sentinel"), "sentinel")
            .when(any_null(MODEL_FEATURES), "incomplete")
            .when(F.col("mpg").isNull(), "no label")
            .when(F.col("prediction").isNull(), "no prediction")
        )
        return joined.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
            "row_id", "split", "reason")

    def orphan_keys(self) -> DataFrame:
        """Labels and audited predictions whose row_id has no feature row."""
        feats = self.features.select("row_id")
        lab = self.labels.select("row_id").join(feats, "row_id", "left_anti").withColumn("source", F.lit("label"))
        pred = (self.audited_predictions.select("row_id").join(feats, "row_id", "left_anti")
                .withColumn("source", F.lit("prediction")))
        return lab.unionByName(pred)

    def model_pairs(self, task: str, run_no: int = 0) -> DataFrame:
        """Current predictions of every registered model of a task joined to the
        current label by row_id; rows without a label are dropped."""
        models = self.tables.model_names(task=task)
        preds = self.predictions(models, run_no=run_no)
        return preds.join(self.labels, "row_id")


# SQL of the same building blocks, for checking results with DuckDB over views
# named after the tables. Each query's own check extends these.
CURRENT_LABELS_SQL = """
current_labels AS (
  SELECT row_id, mpg, high_emission, recorded_at, n_versions FROM (
    SELECT *, count(*) OVER (PARTITION BY row_id) AS n_versions,
           row_number() OVER (PARTITION BY row_id ORDER BY recorded_at DESC, (mpg IS NOT NULL) DESC,
                              mpg DESC, (high_emission IS NOT NULL) DESC, high_emission DESC) AS rn
    FROM (SELECT DISTINCT row_id, mpg, high_emission, recorded_at FROM car_targets))
  WHERE rn = 1)"""

CURRENT_PREDICTIONS_SQL = """
current_predictions AS (
  SELECT model_name, run_no, row_id, pred_id, prediction, scored_at, received_at, n_scores FROM (
    SELECT model_name, run_no, row_id, pred_id,
           CASE WHEN isnan(prediction) THEN NULL ELSE prediction END AS prediction, scored_at, received_at,
           count(*) OVER (PARTITION BY model_name, run_no, row_id) AS n_scores,
           row_number() OVER (PARTITION BY model_name, run_no, row_id ORDER BY scored_at DESC, pred_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM prediction_log))
  WHERE rn = 1)"""

FEATURES_SQL = """
features_typed AS (
  SELECT row_id, split, cylinders, displacement,
         CASE WHEN trim(hp_raw) = '?' THEN NULL ELSE TRY_CAST(trim(hp_raw) AS DOUBLE) END AS horsepower,
         coalesce(trim(hp_raw) = '?', false) AS hp_sentinel,
         weight, acceleration, model_year, origin
  FROM (SELECT DISTINCT row_id, split, cylinders, displacement, horsepower AS hp_raw, weight, acceleration,
                        model_year, origin FROM car_features))"""

SCORED_SQL = f"""{CURRENT_LABELS_SQL},{CURRENT_PREDICTIONS_SQL},{FEATURES_SQL},
scored AS (
  SELECT f.row_id, f.split, f.cylinders, f.displacement, f.horsepower, f.weight, f.acceleration,
         f.model_year, f.origin, l.mpg AS y, p.prediction,
         l.mpg - p.prediction AS res, abs(l.mpg - p.prediction) AS abs_res,
         CASE WHEN l.mpg <> 0 THEN abs((l.mpg - p.prediction) / l.mpg) END AS mape
  FROM features_typed f JOIN current_labels l USING (row_id) JOIN current_predictions p USING (row_id)
  WHERE NOT f.hp_sentinel AND f.cylinders IS NOT NULL AND f.displacement IS NOT NULL
    AND f.horsepower IS NOT NULL AND f.weight IS NOT NULL AND f.acceleration IS NOT NULL
    AND f.model_year IS NOT NULL AND f.origin IS NOT NULL
    AND l.mpg IS NOT NULL AND p.prediction IS NOT NULL AND p.run_no = 0
    AND p.model_name IN (SELECT model_name FROM model_registry WHERE audited))"""

PREPARE_SCORED_TABLE_SQL = f"WITH {SCORED_SQL} SELECT * FROM scored"

MODEL_PAIRS_SQL = """
model_pairs AS (
  SELECT p.model_name, p.row_id, p.prediction, l.mpg, l.high_emission, r.task
  FROM current_predictions p JOIN current_labels l USING (row_id)
  JOIN model_registry r USING (model_name)
  WHERE p.run_no = 0)"""
