"""Finds passages that repeat themselves: a list of words said over and over.

A run of period q is a stretch of words in which words q apart are identical,
long enough to hold the period several times. Every word of a run therefore
occurs that often within it. So the words that are too rare in a text split it
into segments, words that are too rare in a segment split that again, and so on
until nothing changes. Only what is left is scanned, lag by lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from errorscope.llm.common import slices_by_size

#: A run has at least this many words and this many periods.
MIN_LENGTH = 6
MIN_REPEATS = 4

#: Offsets within a period that are compared before a stretch is measured.
COMPARED = 16


def frequent_segments(word: np.ndarray, doc: np.ndarray, min_length: int, min_repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, segment): the places of words that may belong to a run, with a number for each segment.

    Within its segment, every word left occurs at least `min_repeats` times.
    """
    n_words = int(word.max(initial=0)) + 1
    open_at, segment = np.arange(len(word)), doc.astype(np.int64)
    stable: list[np.ndarray] = []
    while len(open_at):
        begins = np.flatnonzero(np.diff(segment, prepend=-1) != 0)
        lengths = np.diff(begins, append=len(segment))
        _, which, n = np.unique(segment * n_words + word[open_at], return_inverse=True, return_counts=True)
        frequent = n[which] >= min_repeats
        settled = np.logical_and.reduceat(frequent, begins) & (lengths >= min_length)
        if settled.any():
            stable += np.split(open_at[np.repeat(settled, lengths)], np.cumsum(lengths[settled])[:-1])
        left = frequent & np.repeat(~settled & (lengths >= min_length), lengths)
        open_at, segment = open_at[left], segment[left]
        cut = (np.diff(open_at, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0)
        segment = np.cumsum(cut)
    stable.sort(key=len, reverse=True)
    return (np.concatenate([np.zeros(0, np.int64), *stable]), np.repeat(np.arange(len(stable)), [len(s) for s in stable]))


def equal_for(same: np.ndarray, other: np.ndarray) -> int:
    """How many first elements of two arrays of one length are equal."""
    done, size = 0, 64
    while done < len(same):
        differs = same[done:done + size] != other[done:done + size]
        if differs.any():
            return done + int(differs.argmax())
        done, size = done + size, 2 * size
    return len(same)


def lag_scan(word: np.ndarray, segment: np.ndarray, min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in segments that are laid end to end, the longest first.

    A run of period q holds `min_repeats` places whose number is a multiple of
    q, all with one word. So lag q compares every q-th place only, and a whole
    scan costs about n log n comparisons. Lags ascend: a stretch met again at a
    multiple of its period is known already.
    """
    lengths = np.bincount(segment)
    word = word + (int(word.max(initial=0)) + 1) * segment.astype(np.int64)  # no word is in two segments
    known_until, known_period = np.zeros(len(word), np.int64), np.ones(len(word), np.int64)
    runs, found, in_reach = [], set(), len(word)
    longest, n_segments = int(lengths.max(initial=0)), len(lengths)
    for q in range(1, longest // min_repeats + 1):
        while lengths[n_segments - 1] < q * min_repeats:
            n_segments -= 1
            in_reach -= int(lengths[n_segments])
        sampled = word[:in_reach:q]
        equal = sampled[1:] == sampled[:-1]
        chain = equal[:len(equal) - min_repeats + 2].copy()
        for k in range(1, min_repeats - 1):
            chain &= equal[k:len(equal) - min_repeats + 2 + k]
        at = np.flatnonzero(chain) * q
        if not len(at):
            continue
        at = at[(known_until[at] <= at + (min_repeats - 1) * q) | (q % known_period[at] != 0)]
        for d in range(1, min(q, COMPARED)):
            at = at[(word[at + d] == word[at + d + q])]
        until = 0
        for x in at.tolist():
            if x < until:
                continue
            start = x - equal_for(word[:x][::-1], word[q:x + q][::-1])
            until = x + equal_for(word[x:len(word) - q], word[x + q:])  # the first place that differs from the one a lag on
            end = until + q
            if end - start >= max(min_length, min_repeats * q) and (start, end) not in found:
                found.add((start, end))
                runs.append((start, end - start, q))
                further = known_until[start:end] < end
                known_until[start:end][further], known_period[start:end][further] = end, q
    return runs


def collapse_repeats(docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for each document.

    Words are what ASCII white space separates. `runs` holds (start, length,
    period) of every run, by start and then period, words counted from 0.
    `collapsed` has the words that remain, joined by single spaces, when each run
    keeps its first period only. Null, empty and blank texts have no words, no
    runs and an empty `collapsed`; repeated rows are each reported. Runs may
    overlap. Texts are handled whole, several at a time up to a size in bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices_by_size(batches, "text"):
            split = pc.ascii_split_whitespace(pc.fill_null(part.column("text"), ""))
            doc, words = pc.list_parent_indices(split).to_numpy(), pc.list_flatten(split)
            real = pc.not_equal(words, "")
            doc, words = doc[real.to_numpy(zero_copy_only=False)], words.filter(real)
            code = words.dictionary_encode().indices.to_numpy()
            ends = np.searchsorted(doc, np.arange(part.num_rows + 1))
            place, segment = frequent_segments(code, doc, min_length, min_repeats)
            kept, runs = np.ones(len(doc), bool), []
            for start, length, period in lag_scan(code[place], segment, min_length, min_repeats):
                first = int(place[start])
                kept[first + period:first + length] = False
                runs.append((int(doc[first]), first - int(ends[doc[first]]), length, period))
            runs.sort(key=lambda r: (r[0], r[1], r[3]))
            found = np.array(runs, np.int64).reshape(-1, 4)
            structs = pa.StructArray.from_arrays([pa.array(found[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
            where = np.searchsorted(found[:, 0], np.arange(part.num_rows + 1))
            left = np.append(0, np.cumsum(kept))[ends]
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept))), " ")
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(ends), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(where, pa.int32()), structs), texts],
                ["doc_id", "n_words", "runs", "collapsed"])

    texts = docs.select("doc_id", "text")
    runs = F.array(F.struct(*[F.lit(0).cast("long").alias(c) for c in ("start", "length", "period")]))
    array_type = docs.select(runs.alias("runs")).schema["runs"].dataType
    return texts.mapInArrow(run, StructType([texts.schema["doc_id"], StructField("n_words", LongType()),
                                             StructField("runs", array_type), StructField("collapsed", StringType())]))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest
    period. Documents without a run have nulls there.
    """
    def line(r: Column) -> Column:
        return F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))

    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("finer"))))
    found = collapse_repeats(docs).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.finer")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        length.alias("length"), period.alias("period"), F.expr("1000 * longest.length div -longest.finer").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
