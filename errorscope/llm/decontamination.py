"""Benchmark passages in training documents, found with an FM-index per shard.

A shard is a run of documents within one task. Words that no benchmark item has
can't be part of a match, so only stretches of item words that are long enough
for the shortest window are indexed. All windows of the items are then searched
backwards at once through the ranks of a wavelet matrix, and their places come
from sampled suffix positions. The cost of a search does not depend on how often
a window occurs.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from errorscope.llm.common import cut_lineage
from errorscope.sources.tables import read_table

WINDOW = 10

#: Words indexed at a time, and item words searched for in one pass over the documents.
SHARD_WORDS = 1_000_000
ITEM_WORDS = 1_000_000

#: Every so many positions of a shard one is kept to locate matches.
SAMPLED = 8

#: Digits, letters and bytes beyond ASCII make words; A to Z in lower case; the rest separates.
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]")
WORD_BYTES = bytes(b if _WORDS.match(bytes([b])) else 32 for b in bytes(range(256)).lower())


#: The same words in a text that is not yet in bytes or lower case.
ITEM_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def split_words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class Vocabulary(dict):
    """Numbers from 2 on for item words; any other word is 1, and 0 ends a shard."""

    def __missing__(self, word: bytes) -> int:
        return 1


@dataclass
class Windows:
    """The distinct windows of some items, right-aligned and filled up with -1."""

    numbers: Vocabulary
    words: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]

    @classmethod
    def of(cls, items: list[tuple[str, bytes]], width: int) -> Windows:
        numbers, found = Vocabulary(), {}
        for item, text in items:
            ids = [numbers.setdefault(w, len(numbers) + 2) for w in split_words(text)]
            for i in range(max(len(ids) - width, 0) + 1 if ids else 0):
                found.setdefault(tuple(ids[i:i + width]), set()).add(item)
        words = np.full((len(found), width), -1, np.int32)
        for row, window in zip(words, found, strict=True):
            row[width - len(window):] = window
        return cls(numbers, words, np.array([len(w) for w in found], np.int64), [sorted(x) for x in found.values()])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by doubling the length they are sorted by. The last symbol is unique."""
    rank, step = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        key = rank * (len(text) + 1)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) > 0)])
        if rank.max() == len(text) - 1:
            return order
        step *= 2


class FmIndex:
    """Counts and finds word sequences in a text of word numbers that ends with its only 0."""

    def __init__(self, text: np.ndarray):
        suffixes = suffix_array(text)
        last = text[suffixes - 1]
        self.first_row = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.last = last
        self.sampled = suffixes % SAMPLED == 0
        self.positions = suffixes[self.sampled]
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = last >> bit & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, before, len(text) - int(before[-1])))
            last = np.concatenate([last[ones == 0], last[ones == 1]])

    def step_back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """First row of the symbol plus its count among the last symbols before `row`."""
        low, high = np.zeros_like(row), row
        for bit, ones, zeros in self.levels:
            one = symbol >> bit & 1 == 1
            low = np.where(one, zeros + ones[low], low - ones[low])
            high = np.where(one, zeros + ones[high], high - ones[high])
        return self.first_row[symbol] + high - low

    def search(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows (from, to) whose suffixes begin with each window."""
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(self.last))
        for column in windows.T[::-1]:
            at = np.flatnonzero((column >= 0) & (low < high))
            at, gone = at[column[at] < len(self.first_row) - 1], at[column[at] >= len(self.first_row) - 1]
            high[gone] = low[gone]
            low[at], high[at] = self.step_back(column[at], low[at]), self.step_back(column[at], high[at])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the rows' suffixes."""
        out, rest, walked = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(rest):
            known = self.sampled[rows]
            out[rest[known]] = self.positions[self.sample_rank[rows[known]]] + walked
            rest, rows = rest[~known], rows[~known]
            rows = self.step_back(self.last[rows], rows)
            walked += 1
        return out


def match_shard(texts: list[np.ndarray], windows: Windows) -> dict[int, tuple[list[tuple[int, int]], set[str]]]:
    """For each text with a match: its merged spans (first word, word after the last) and the items found."""
    shortest = int(windows.lengths.min())
    words = np.concatenate([x for text in texts for x in (text, [1])] + [np.array([0])]).astype(np.int64)
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], words > 1, [0]])))
    runs = edges.reshape(-1, 2)
    runs = runs[runs[:, 1] - runs[:, 0] >= shortest]
    if not len(runs):
        return {}
    length = runs[:, 1] - runs[:, 0] + 1  # with the separator behind the run
    place = np.repeat(runs[:, 0] - np.cumsum(length) + length, length) + np.arange(length.sum())
    index = FmIndex(np.concatenate([np.where(words[place] > 0, words[place], 1), [0]]))
    low, high = index.search(windows.words)
    n = high - low
    hit = np.repeat(np.arange(len(n)), n)
    if not len(hit):
        return {}
    rows = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    first = place[index.locate(rows)]
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, first, 1)
    np.add.at(covered, first + windows.lengths[hit], -1)
    spans = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(covered) > 0, [0]]))).reshape(-1, 2)
    out: dict[int, tuple[list, set]] = {}
    for text, (a, b) in zip((np.searchsorted(starts, spans[:, 0], "right") - 1).tolist(), spans.tolist(), strict=True):
        out.setdefault(text, ([], set()))[0].append((a - int(starts[text]), b - int(starts[text])))
    of_text = np.searchsorted(starts, first, "right") - 1
    for text, window in np.unique(np.stack([of_text, hit], axis=1), axis=0).tolist():
        out[text][1].update(windows.items[window])
    return out


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def item_blocks(benchmark: DataFrame, width: int) -> Iterator[Windows]:
    """The benchmark's windows in blocks of about ITEM_WORDS words.

    Spark deals the items out evenly, a task builds the windows of each block, and
    the blocks wait in the shared folder. The driver holds one of them at a time.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text IS NOT NULL")
    n_words = items.agg(F.sum(F.regexp_count("text", F.lit(ITEM_WORD)))).first()[0] or 0

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = [(item, text.encode()) for batch in batches for item, text in zip(*batch.to_pydict().values(), strict=True)]
        if block:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(Windows.of(block, width))], pa.binary())], ["windows"])

    blocks = cut_lineage(items.repartition(max(1, ceil(n_words / ITEM_WORDS))).mapInArrow(build, "windows binary"))
    yield from (pickle.loads(row["windows"]) for row in blocks.toLocalIterator())


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, spans, items) for each document.

    A window is `width` consecutive words of an item, or all words of a shorter
    one. `spans` holds the word ranges (first, past) that lie in any occurrence
    of a window, merged; `items` the ids of the items with such windows. Items
    go out in blocks of bounded size, each a pass over the texts. Null texts
    have no words, and null or wordless items match nothing.
    """
    span = StructType([StructField("first", LongType()), StructField("past", LongType())])
    added = StructType([StructField("n_words", LongType()), StructField("spans", ArrayType(span)),
                        StructField("items", ArrayType(StringType()))])
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast(added["spans"].dataType).alias("spans"),
                        F.array().cast("array<string>").alias("items"))
    result = StructType([found.schema["doc_id"], *added])
    with_text = StructType([*result, found.schema["text"]])
    types = [pa.int64(), pa.list_(pa.struct([("first", pa.int64()), ("past", pa.int64())])), pa.list_(pa.string())]

    def search(shared, names: list[str]):
        def finish(batch: pa.RecordBatch, texts: list[np.ndarray]) -> pa.RecordBatch:
            windows = shared.value
            spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            for row, (more, ids) in (match_shard(texts, windows) if len(windows.words) else {}).items():
                spans[row] = merge_spans([*((s["first"], s["past"]) for s in spans[row]), *more])
                items[row] = sorted({*items[row], *ids})
            spans = [[s if isinstance(s, dict) else {"first": s[0], "past": s[1]} for s in x] for x in spans]
            columns = [pa.array(x, t) for x, t in zip(([len(t) for t in texts], spans, items), types, strict=True)]
            done = dict(zip(with_text.names, [batch.column("doc_id"), *columns, batch.column("text")], strict=True))
            return pa.RecordBatch.from_arrays([done[name] for name in names], names)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            number = shared.value.numbers.__getitem__
            for batch in batches:
                texts, start, n = [], 0, 0
                for end, text in enumerate(batch.column("text").cast(pa.binary()), 1):
                    words = split_words(text.as_py() or b"")
                    texts.append(np.fromiter(map(number, words), np.int32, len(words)))
                    n += len(words)
                    if n >= SHARD_WORDS or end == batch.num_rows:
                        yield finish(batch.slice(start, end - start), texts)
                        texts, start, n = [], end, 0
        return run

    blocks = item_blocks(benchmark, width)
    windows = next(blocks, None) or Windows.of([], width)
    while windows:
        following = next(blocks, None)
        schema = with_text if following else result  # another pass needs the texts again
        found = found.mapInArrow(search(docs.sparkSession.sparkContext.broadcast(windows), schema.names), schema)
        windows = following
    return found


def clean_documents(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """The documents, all columns, without those that hold a benchmark passage.

    Null texts hold none and stay; of repeated rows all go or all stay.
    """
    leaks = find_passages(docs, benchmark, width).where(F.size("spans") > 0).select("doc_id")
    return docs.join(leaks, docs["doc_id"] == leaks["doc_id"], "left_anti")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from how many items."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["past"] - s["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
