"""Licence notices in documents, found by an exact set-similarity join.

A notice template is a list of words with a containment threshold. A block of a
text is any run of as many words as the template has; it matches when it holds
at least the threshold's share of the template's distinct words and the words
that name the licence: most notices differ from those of other licences only there.

Template words are ordered by how rare they are in the whole corpus. A block
that reaches the threshold must hold one of the template's first few words in
that order (its prefix), so only words around a prefix word are looked at: first
the whole neighbourhood, which bounds the containment of every block in it, then
the blocks themselves. Templates are few and travel with the plan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errorscope.llm.common import lower_ascii
from errorscope.sources.tables import read_table

#: Everything but digits, letters a to z and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """`threshold` 1 and `in_order` ask for the very words, one after another.
    Each of `names` is a word, or words in a row, that a block can't do without."""

    label: str
    text: str
    threshold: float = 0.8
    in_order: bool = False
    names: tuple[str, ...] = ()


#: Phrases that name a licence outright.
PHRASES = (
    Template("mit", "under the mit license", 1.0, True),
    Template("apache-2", "apache license version 2", 1.0, True),
    Template("cc-by-nc", "cc by nc", 1.0, True),
)

#: Notices that may be worded a little differently. "gnu general public" leaves out the Lesser and the Affero licence.
NOTICES = (
    Template("mit", "released under the mit license", names=("mit",)),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             names=("this", "software")),
    Template("apache-2", "licensed under the apache license version 2 0", names=("apache", "2")),
    Template("cc-by-nc", "licensed under cc by nc 4 0", names=("nc",)),
    Template("gpl-3", "licensed under the gnu general public license version 3", names=("gnu general public", "3")),
    Template("gpl-3", "licensed under the gnu general public license v3", names=("gnu general public", "v3")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", names=("mozilla", "2")),
)

LICENSE_PHRASES_SQL = r"""
WITH texts AS (
  SELECT doc_id, list_filter(string_split_regex(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[\x00-\x2F\x3A-\x60\x7B-\x7F]+'), lambda w: w <> '') AS words
  FROM documents
), phrases(label, phrase) AS (
  VALUES ('mit', ['under', 'the', 'mit', 'license']), ('apache-2', ['apache', 'license', 'version', '2']),
         ('cc-by-nc', ['cc', 'by', 'nc'])
), places AS (
  SELECT doc_id, label, unnest(list_filter(range(len(words)), lambda i: words[i + 1:i + len(phrase)] = phrase)) AS start
  FROM texts, phrases
), found AS (
  SELECT doc_id, count(*) AS n_base, min(start) AS first_word, max(start) AS last_word,
         string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
  FROM places GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(base_labels, '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id)
"""


def document_words(docs: DataFrame) -> DataFrame:
    """(doc_id, words) of every document; a null text has no words."""
    split = F.split(lower_ascii(F.coalesce("text", F.lit(""))), SEPARATORS, -1)
    return docs.select("doc_id", F.filter(split, lambda w: w != "").alias("words"))


def prefix_index(words: DataFrame, templates: tuple[Template, ...]) -> list[tuple]:
    """One row (token, template columns) for each prefix word of each template,
    with the words of a template in order of their count in the corpus."""
    vocabulary = sorted({w for t in templates for w in t.text.split()})
    counts = (words.select(F.explode(F.filter("words", lambda w: w.isin(vocabulary))).alias("word"))
              .groupBy("word").count())
    n = {r["word"]: r["count"] for r in counts.collect()}
    rows = []
    for t in templates:
        tokens = t.text.split()
        rare_first = sorted(set(tokens), key=lambda w: (n.get(w, 0), w))
        need = math.ceil(t.threshold * len(rare_first) - 1e-9)
        for w in rare_first[:len(rare_first) - need + 1]:
            rows.append((w, t.label, t.in_order, tokens, rare_first, need, tokens.index(w), list(t.names)))
    return rows


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """Every place that matches a template, and one row of nulls for a document without any.

    Returns (doc_id, n_words, label, in_order, start, containment): `start` is
    the first word of the phrase or of the best block, counted from 0. A block
    is reported once for each of the template's prefix words in it.
    """
    spark = docs.sparkSession
    words = document_words(docs)
    index = prefix_index(words, templates)
    prefixes = sorted({row[0] for row in index})
    reach = max(len(t.text.split()) for t in templates)
    table = spark.createDataFrame(index, "token string, label string, in_order boolean, phrase array<string>, "
                                         "tokens array<string>, need int, offset int, names array<string>")
    at = F.filter(F.transform("words", lambda w, i: F.when(w.isin(prefixes), i)), lambda i: i.isNotNull())
    low = lambda i: F.greatest(i - reach + 1, F.lit(0))
    around = F.transform("at", lambda i: F.struct(
        F.get("words", i).alias("token"), i.alias("pos"), low(i).alias("low"),
        F.slice("words", low(i) + 1, F.lit(2 * reach - 1)).alias("near")))
    hits = (words.withColumn("at", at)
            .select("doc_id", F.size("words").cast("long").alias("n_words"), around.alias("hits"))
            .select("doc_id", "n_words", F.explode_outer("hits").alias("hit"))
            .select("doc_id", "n_words", "hit.*"))
    size = F.size("phrase")
    overlap = lambda block: F.size(F.array_intersect(F.col("tokens"), block))
    spaced = lambda part: F.concat(F.lit(" "), part, F.lit(" "))
    named = lambda block: F.forall("names", lambda n: F.contains(spaced(F.array_join(block, " ")), spaced(n)))
    block = lambda s: F.slice("near", s - F.col("low") + 1, size)
    blocks = F.transform(
        F.filter(F.sequence(F.greatest(F.col("pos") - size + 1, F.lit(0)), F.col("pos")), lambda s: named(block(s))),
        lambda s: F.struct(overlap(block(s)).alias("shared"), (-s).alias("back")))
    begin = F.col("pos") - F.col("offset")
    as_written = (begin >= 0) & (F.slice("near", F.greatest(begin - F.col("low"), F.lit(0)) + 1, size) == F.col("phrase"))
    best = (F.when(F.col("in_order"), F.when(as_written, F.struct(F.size("tokens").alias("shared"), (-begin).alias("back"))))
            .when(overlap(F.col("near")) >= F.col("need"), F.array_max(blocks)))
    found = hits.join(F.broadcast(table), "token", "left").withColumn("best", best)
    hit = F.col("best.shared") >= F.col("need")
    return found.select(
        "doc_id", "n_words", F.when(hit, F.col("label")).alias("label"), F.when(hit, F.col("in_order")).alias("in_order"),
        F.when(hit, -F.col("best.back")).cast("long").alias("start"),
        F.when(hit, F.col("best.shared") / F.size("tokens")).alias("containment"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of each document: how many, where, which, and how sure."""
    found = find_licenses(read_table(spark, data_dir, "documents"))
    phrase = F.when(F.col("in_order"), F.col("start"))
    joined = lambda c: F.array_join(F.sort_array(F.collect_set(c)), ",")
    return found.groupBy("doc_id").agg(
        F.first("n_words").alias("n_words"), F.count(phrase).alias("n_base"),
        F.min(phrase).alias("first_word"), F.max(phrase).alias("last_word"),
        joined(F.when(F.col("in_order"), F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"),
        F.coalesce(F.max("containment"), F.lit(0.0)).alias("score"))
