"""Does a vehicle's free-text name, which no model sees, explain the errors?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errorscope.operators.features import unique_features
from errorscope.plans.context import SCORED_SQL, AuditContext
from errorscope.session import materialize

#: Stands for all rows among the words; no word is empty.
ALL_ROWS = ""


def word_moments(rows: DataFrame, text: str, value: str) -> DataFrame:
    """(word, n, mean, ss): rows whose text holds the word, the mean of their
    value and the sum of squares around it. The word '' stands for all rows."""
    words = F.array_distinct(F.split(F.lower(F.concat(F.lit(" "), text, F.lit(" "))), r"\s+"))
    return (rows.select(F.explode(words).alias("word"), F.col(value).alias("v")).groupBy("word")
            .agg(F.count("v").alias("n"), F.avg("v").alias("mean"), (F.var_pop("v") * F.count("v")).alias("ss")))


def name_word_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each word of the vehicles' names, the mean residual of the rows with
    it against those without, and Welch's t of the difference.

    The rows without a word are never gathered: their moments are those of all
    rows less those of the word.
    """
    ctx = AuditContext.of(spark, data_dir)
    names = unique_features(ctx.tables.features.where("car_name IS NOT NULL").select("row_id", "car_name"))
    moments = materialize(word_moments(ctx.scored.select("row_id", "res").join(names, "row_id"), "car_name", "res"))
    words = moments.where(F.col("word") != ALL_ROWS)
    whole = moments.where(F.col("word") == ALL_ROWS).first()
    if whole is None:
        return words.select("word", "n", F.col("mean").alias("mean_res"), F.lit(None).cast("double").alias("diff"),
                            F.lit(None).cast("double").alias("t"))
    n, rest = F.col("n"), whole["n"] - F.col("n")
    rest_mean = F.when(rest > 0, (whole["n"] * F.lit(whole["mean"]) - n * F.col("mean")) / rest)
    diff = F.col("mean") - rest_mean
    rest_ss = F.greatest(F.lit(0.0), whole["ss"] - F.col("ss") - diff * diff * n * rest / whole["n"])
    error = F.when((n > 1) & (rest > 1), F.sqrt(F.col("ss") / (n - 1) / n + rest_ss / (rest - 1) / rest))
    return words.select("word", "n", F.col("mean").alias("mean_res"), diff.alias("diff"),
                        F.when(error > 0, diff / error).alias("t"))


# Check in DuckDB SQL.

NAME_WORD_ERRORS_SQL = f"""WITH {SCORED_SQL},
named AS (SELECT s.row_id, s.res, f.car_name FROM scored s
          JOIN (SELECT DISTINCT row_id, car_name FROM car_features WHERE car_name IS NOT NULL) f USING (row_id)),
words AS (SELECT DISTINCT row_id, res, unnest(regexp_split_to_array(lower(car_name), '\\s+')) AS word FROM named),
listed AS (SELECT DISTINCT word FROM words WHERE word <> ''),
sides AS (SELECT l.word, n.res, EXISTS (SELECT 1 FROM words w WHERE w.word = l.word AND w.row_id = n.row_id) AS held
          FROM listed l CROSS JOIN named n),
m AS (SELECT word, count(*) FILTER (held) AS n, count(*) FILTER (NOT held) AS n2, avg(res) FILTER (held) AS mean_res,
             avg(res) FILTER (NOT held) AS m2, var_samp(res) FILTER (held) AS v1, var_samp(res) FILTER (NOT held) AS v2
      FROM sides GROUP BY word)
SELECT word, n, mean_res, mean_res - m2 AS diff,
       CASE WHEN v1 / n + v2 / n2 > 0 THEN (mean_res - m2) / sqrt(v1 / n + v2 / n2) END AS t FROM m"""
