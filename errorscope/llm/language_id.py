"""Language identification by prediction by partial matching.

For each language a tree of byte contexts of up to four bytes is counted once
and then frozen. The cost of a byte in a language is its exact code length: from
the longest context that was followed by it, plus the escapes from every longer
one. A text is in the language that codes it in the fewest bits. Contexts start
afresh at each space, so a word always costs the same and every worker remembers
the words it has met.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from errorscope.sources.tables import read_table

UNDETERMINED = "und"

#: Longest context in bytes.
ORDER = 4

#: The trees are fitted on about this many whole documents of each language.
TRAIN_DOCS = 400

#: Words that a worker remembers before it starts afresh.
REMEMBERED = 500_000


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all ids, kept out of training."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def word_bytes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the words, each word behind `ORDER` zero bytes and a space, and where the words start."""
    lead = b"\0" * ORDER + b" "
    data = np.frombuffer(lead + lead.join(words) if words else b"", np.uint8)
    starts = np.cumsum([0, *(len(w) + len(lead) for w in words)])[:-1]
    return data, starts


def windows(data: np.ndarray, length: int) -> np.ndarray:
    """The last `length` bytes up to each position, as one integer, without the zero bytes before a word."""
    out = np.zeros(len(data), np.int64)
    for back in range(length):
        out[back:] |= data[:len(data) - back].astype(np.int64) << (8 * back)
    return out


def tally(values: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, sorted, and how often each occurs when every entry stands for so many."""
    distinct, at = np.unique(values, return_inverse=True)
    return distinct, np.bincount(at, times, len(distinct))


class ContextTrees:
    """Code lengths in bits of every known string of one to ORDER + 1 bytes, a column per language."""

    def __init__(self, samples: Mapping[str, list[bytes] | Counter[bytes]]):
        """`samples` has the texts of each language, or its words with their counts."""
        self.languages = sorted(samples)
        data = {}
        for lang in self.languages:
            words: Counter[bytes] = Counter()
            for text, n in Counter(samples[lang]).items():
                for word in text.split(b" "):
                    words[word] += n
            found, starts = word_bytes(list(words))
            data[lang] = found, np.repeat(np.array(list(words.values()), np.int64), np.diff([*starts, len(found)]))
        self.known: list[np.ndarray] = []  # by context length: sorted strings of context and byte
        self.bits: list[np.ndarray] = []
        self.contexts: list[np.ndarray] = []  # by length: sorted contexts
        self.escapes: list[np.ndarray] = []
        for k in range(ORDER + 1 if samples else 0):
            grams = {lang: tally(windows(d, k + 1)[d > 0], times[d > 0]) for lang, (d, times) in data.items()}
            known = np.unique(np.concatenate([g for g, _ in grams.values()]))
            contexts = np.unique(known >> 8)
            n = np.zeros((len(known), len(grams)))
            for j, (g, c) in enumerate(grams.values()):
                n[np.searchsorted(known, g), j] = c
            at = np.searchsorted(contexts, known >> 8)
            total, distinct = np.zeros((2, len(contexts), len(grams)))
            np.add.at(total, at, n)
            np.add.at(distinct, at, n > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, -np.log2(distinct / (total + distinct)), 0.0)
                seen = -np.log2(n / (total + distinct)[at])
            shorter = self._look_up(known & ((1 << 8 * k) - 1), k - 1)
            self.contexts.append(contexts)
            self.escapes.append(escape)
            self.known.append(known)
            self.bits.append(np.where(n > 0, seen, escape[at] + shorter))

    def _look_up(self, grams: np.ndarray, k: int) -> np.ndarray:
        """Bits of the last byte of each string after its context of k bytes."""
        out = np.zeros((len(grams), len(self.languages)))
        rest = np.arange(len(grams))
        while k >= 0 and len(rest):
            g = grams[rest] & ((1 << 8 * (k + 1)) - 1)
            at = np.minimum(np.searchsorted(self.known[k], g), len(self.known[k]) - 1)
            hit = self.known[k][at] == g
            out[rest[hit]] += self.bits[k][at[hit]]
            rest, g = rest[~hit], g[~hit] >> 8
            at = np.minimum(np.searchsorted(self.contexts[k], g), len(self.contexts[k]) - 1)
            out[rest] += np.where((self.contexts[k][at] == g)[:, None], self.escapes[k][at], 0.0)
            k -= 1
        out[rest] += 8.0  # a byte never seen
        return out

    def word_bits(self, words: list[bytes]) -> np.ndarray:
        """Code length of each word in each language."""
        data, starts = word_bytes(words)
        bits = self._look_up(windows(data, ORDER + 1), ORDER)
        bits[data == 0] = 0.0
        return np.add.reduceat(bits, starts, axis=0)


def fit(labelled: DataFrame) -> ContextTrees:
    """Trees from a bounded sample of (doc_id, text, lang): for each language the
    documents whose hashed ids fall under a threshold set by its row count. Their
    words are counted in Spark, so long texts count in full."""
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    samples: dict[str, Counter[bytes]] = {}
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    share = F.coalesce(*[F.when(F.col("lang") == lang, TRAIN_DOCS / n) for lang, n in counts.items()], F.lit(0.0))
    chosen = usable.where(draw < share).select("lang", F.explode(F.split("text", " ", -1)).alias("word"))
    for lang, word, n in chosen.groupBy("lang", "word").count().collect():
        samples.setdefault(lang, Counter())[word.encode()] = n
    return ContextTrees(samples)


def has_letter() -> Column:
    """Whether `text` has a letter of any script; false for a null text."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, trees: ContextTrees, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns `keep`, lang_pred and score for each whole text.

    `score` is the predicted language's probability when each language is as
    likely beforehand and a word counts as one observation. A text that is null
    or has no letter, and any text when no language was learned, is 'und' with
    score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        number: dict[bytes, int] = {}
        bits = np.zeros((0, len(trees.languages)))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [(t or b"").split(b" ") for t in part.column(part.num_columns - 2).cast(pa.binary()).to_pylist()]
                if len(number) > REMEMBERED:
                    number, bits = {}, bits[:0]
                new = list({w for words in texts for w in words if w not in number})
                if new and trees.languages:
                    number.update(zip(new, range(len(number), len(number) + len(new)), strict=True))
                    bits = np.concatenate([bits, trees.word_bits(new)])
                lang, score = [], []
                for words, letters in zip(texts, part.column(part.num_columns - 1).to_pylist(), strict=True):
                    if not letters or not trees.languages:
                        lang.append(UNDETERMINED)
                        score.append(0.0)
                        continue
                    total = bits[np.fromiter(map(number.__getitem__, words), np.int64, len(words))].sum(axis=0)
                    best = int(total.argmin())
                    lang.append(trees.languages[best])
                    score.append(float(1 / np.exp2((total[best] - total) / len(words)).sum()))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(keep)], pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                    [*keep, "lang_pred", "score"])

    texts = docs.select(*keep, F.col("text").alias("_text"), has_letter().alias("_letters"))
    return texts.mapInArrow(run, StructType([*[texts.schema[c] for c in keep], StructField("lang_pred", StringType()),
                                             StructField("score", DoubleType())]))


def in_languages(docs: DataFrame, trees: ContextTrees, languages: Sequence[str] | None = None) -> DataFrame:
    """The documents, all columns but any `lang_pred` and `score`, that are in one of `languages`, by default any
    learned one; `lang` then holds the predicted language.

    Null texts and texts without a letter are in no language. Where no language
    was learned, every other document stays as it is.
    """
    if not trees.languages:
        return docs.where(has_letter())
    others = [c for c in docs.columns if c not in ("lang", "lang_pred", "score")]
    found = identify(docs, trees, others)
    found = found.where(F.col("lang_pred") != UNDETERMINED if languages is None else F.col("lang_pred").isin(list(languages)))
    return found.select(*[F.col("lang_pred").alias("lang") if c == "lang" else c for c in docs.columns if c in ("lang", *others)])


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = identify(docs, fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
