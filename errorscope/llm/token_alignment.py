"""Aligns the tokens that two tokenizers make of the same text.

Both sides are laid out by byte offsets. Each token start looks up the token of
the other side that covers it, by a backward as-of join within its document; the
two directions together give every overlap. Where a token starts exactly where
the covering one does, both sides have a common boundary, and a new group
begins. Within a group each token of one side is linked with each of the other.

How many documents link a pair of ids is counted over the whole corpus. The
frequent pairs go to every worker as a bounded table; the others are joined.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from errorscope.llm.byte_bpe import SPLIT_PATTERN
from errorscope.llm.common import cut_lineage, slices_by_size
from errorscope.llm.token_counts import pretokens
from errorscope.sources.tables import read_table

#: Pairs of ids in the table that every worker gets.
FREQUENT_PAIRS = 1 << 20

#: Words whose pieces a worker remembers.
REMEMBERED_WORDS = 1 << 20

#: Bytes of text aligned at a time.
ALIGNED_AT_A_TIME = 2_000_000

#: Bits of a token's start that hold its byte offset.
OFFSET_BITS = 40

#: The bits of a token's id where another number stands above it.
ID_MASK = (1 << 32) - 1

#: After an id: more ids of its side, the other side, the next group, or the end of the document.
SEPARATORS = ",", "|", ";", ""

LINKED = ["n_a", "n_b", "n_groups", "n_links"]


class ByteLevel:
    """Byte-level BPE by the vocabulary of a `tokenizers` file; special tokens in a text are plain text."""

    def __init__(self, file: bytes):
        described = json.loads(file)
        special = {t["id"] for t in described["added_tokens"]}
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves; the others follow from 256 on
        byte_of = {chr(b): b for b in shown}
        byte_of.update({chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))})
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in described["model"]["vocab"].items() if i not in special}
        self.encode = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        token_of = {i: token for token, i in ranks.items()}
        self.bytes_of = pa.array([token_of.get(i, b"") for i in range(max(token_of) + 1)])

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self.encode(" " + text), np.int32) for text in texts]


class Pieces(dict):
    """SentencePiece ids (as 32-bit integers) by pre-token."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        shown = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        if any("▁" in piece.lstrip("▁") for piece in shown):
            raise ValueError("the model has pieces that join words, so words can't be encoded one by one")
        self.bytes_of = pa.array([bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                                  for i, piece in enumerate(shown)])

    def learn(self, pieces: set[str]) -> None:
        """Adds the pre-tokens that are new."""
        if len(self) + len(pieces) > REMEMBERED_WORDS:
            self.clear()
        new = list(pieces - self.keys() - {""})
        self.update((piece, array("i", ids).tobytes()) for piece, ids in zip(new, self.model.encode(new, num_threads=1), strict=True))
        # An empty pre-token is a single space, which the library drops unless a word precedes it.
        self[""] = array("i", self.model.encode("a ")[len(self.model.encode("a")):]).tobytes()

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        words = [pretokens(text) for text in texts]
        self.learn(set().union(*words))
        return [np.frombuffer(b"".join(map(self.__getitem__, w)), np.int32) for w in words]


@lru_cache(maxsize=1)
def tokenizers_of(first: bytes, second: bytes) -> tuple[ByteLevel, Pieces]:
    """Both tokenizers, kept by a worker from task to task."""
    return ByteLevel(first), Pieces(second)


def spelled(texts: list[str], ids: list[np.ndarray], tokenizer: ByteLevel | Pieces) -> list[bool]:
    """Whether the bytes of each text's tokens are a space and the text."""
    ends = np.cumsum([0, *map(len, ids)])
    data = tokenizer.bytes_of.take(pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
    offsets = np.frombuffer(data.buffers()[1], np.int32, len(data) + 1)[ends].tolist()
    content = data.buffers()[2].to_pybytes() if len(data) else b""
    return [content[s:e] == b" " + text.encode() for text, s, e in zip(texts, offsets, offsets[1:], strict=False)]


def layout(ids: list[np.ndarray], tokenizer: ByteLevel | Pieces, doc: np.ndarray) -> pd.DataFrame:
    """One row per token: document, id, and its start, in which the document's number precedes the byte offset."""
    of, docs = np.concatenate([np.zeros(0, np.int32), *ids]).astype(np.int64), np.repeat(doc, [len(i) for i in ids])
    lengths = pc.binary_length(tokenizer.bytes_of).to_numpy().astype(np.int64)[of]
    return pd.DataFrame({"doc": docs, "id": of, "start": docs << OFFSET_BITS | np.cumsum(lengths) - lengths})


def group_numbers(tokens: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """Number of each token's group: a new one begins where the covering token of the other side starts too."""
    covering = pd.merge_asof(tokens[["start"]], pd.DataFrame({"start": others["start"], "covers": others["start"]}), on="start")
    return np.cumsum(covering["covers"].to_numpy() == tokens["start"].to_numpy()) - 1


def linked_pairs(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc, pair, times): how often each document links each pair of ids, a pair being a · 2³² + b.

    Equal ids of a group are counted before the two sides meet, so a long group
    costs its distinct ids only.
    """
    ids_a, times_a = np.unique(a["group"].to_numpy() << 32 | a["id"].to_numpy(), return_counts=True)
    ids_b, times_b = np.unique(b["group"].to_numpy() << 32 | b["id"].to_numpy(), return_counts=True)
    partners = np.bincount(ids_b >> 32)
    n, first = partners[ids_a >> 32], (np.cumsum(partners) - partners)[ids_a >> 32]
    left = np.repeat(np.arange(len(ids_a)), n)
    right = np.arange(len(left)) + np.repeat(first - np.cumsum(n) + n, n)
    doc = a["doc"].to_numpy()[np.diff(a["group"], prepend=-1) != 0][ids_a[left] >> 32]
    width_a, width_b = (int(side["id"].to_numpy().max(initial=0)) + 1 for side in (a, b))
    code, which = np.unique((doc * width_a + (ids_a[left] & ID_MASK)) * width_b + (ids_b[right] & ID_MASK), return_inverse=True)
    times = np.bincount(which, times_a[left] * times_b[right]).astype(np.int64)
    return code // width_b // width_a, code // width_b % width_a << 32 | code % width_b, times


def spelled_groups(a: pd.DataFrame, b: pd.DataFrame, n_docs: int, written: pa.Array) -> pa.Array:
    """`a1,a2|b1;a3|b2,b3` for each document: the ids of its groups in order.

    `written` holds every id followed by each of the SEPARATORS.
    """
    code = np.empty(len(a) + len(b), np.int64)
    in_a, in_b = np.bincount(a["group"]), np.bincount(b["group"])
    at_a = np.arange(len(a)) + (np.cumsum(in_b) - in_b)[a["group"]]
    at_b = np.arange(len(b)) + np.cumsum(in_a)[b["group"]]
    last_a, last_b = (np.diff(side["group"], append=-1) != 0 for side in (a, b))
    ends_doc = np.diff(b["doc"], append=-1) != 0
    code[at_a] = len(SEPARATORS) * a["id"] + np.where(last_a, 1, 0)
    code[at_b] = len(SEPARATORS) * b["id"] + np.where(ends_doc, 3, np.where(last_b, 2, 0))
    text = written.take(pa.array(code))
    offsets = np.frombuffer(text.buffers()[1], np.int32, len(text) + 1)
    ends = np.searchsorted(a["doc"], np.arange(n_docs + 1)) + np.searchsorted(b["doc"], np.arange(n_docs + 1))
    return pa.StringArray.from_buffers(n_docs, pa.py_buffer(offsets[ends]), text.buffers()[2])


def align_tokens(docs: DataFrame, first_path: str | None = None, second_path: str | None = None) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups, pairs, times) for each document.

    `groups` spells the ids of both sides, such as `5,6|7;8|9`. `pairs` and
    `times` hold each linked pair of ids once, as a · 2³² + b, and how often it
    is linked, both as little-endian integers. The tokenizer files lie on the
    driver; by default they are the 50k byte-level vocabulary and the 32k piece
    model of the folder TOKENIZER_DIR. Null and empty texts, and texts that
    either side's tokens don't spell, have no tokens: zeros and empty values.
    Repeated rows are each aligned.
    """
    files = []
    for path, usual in (first_path, "byte_bpe_50k.json"), (second_path, "piece_bpe_32k.model"):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], usual), "rb") as f:  # a vocabulary has a fixed size
            files.append(f.read())
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = tokenizers_of(*shared.value)
        written = pa.array([f"{i}{c}" for i in range(max(len(first.bytes_of), len(second.bytes_of))) for c in SEPARATORS])
        for part in slices_by_size(batches, "text", ALIGNED_AT_A_TIME):
            n, texts = part.num_rows, part.column("text").to_pylist()
            doc = np.flatnonzero([bool(text) for text in texts])
            texts = [texts[i] for i in doc]
            ids_a, ids_b = first.ids(texts), second.ids(texts)
            whole = np.flatnonzero(np.logical_and(spelled(texts, ids_a, first), spelled(texts, ids_b, second)))
            a, b = (layout([ids[i] for i in whole], tokenizer, doc[whole]) for ids, tokenizer in ((ids_a, first), (ids_b, second)))
            a["group"], b["group"] = group_numbers(a, b), group_numbers(b, a)
            of, pairs, times = linked_pairs(a, b)
            begins = a["doc"].to_numpy()[np.diff(a["group"], prepend=-1) != 0]
            counts = [np.bincount(x, minlength=n) for x in (a["doc"], b["doc"], begins)] + [np.bincount(of, times, n)]
            ends = np.searchsorted(of, np.arange(n + 1)).tolist()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *[pa.array(c.astype(np.int64)) for c in counts], spelled_groups(a, b, n, written),
                 *[pa.array([x[s:e].tobytes() for s, e in zip(ends, ends[1:], strict=False)], pa.binary()) for x in (pairs, times)]],
                ["doc_id", *LINKED, "groups", "pairs", "times"])

    texts = docs.select("doc_id", "text")
    return texts.mapInArrow(run, StructType([texts.schema["doc_id"], *[StructField(c, LongType()) for c in LINKED],
                                             StructField("groups", StringType()), StructField("pairs", BinaryType()),
                                             StructField("times", BinaryType())]))


def corpus_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n_docs, is_best): the documents that link each pair of ids, and whether no other pair of its first id is in more.

    Each task adds up its own documents before anything is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(np.frombuffer(b"".join(batch.column("pairs").to_pylist()), np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    counts = cut_lineage(aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n_docs")))
    of = F.shiftright("pair", 32).alias("a")
    most = counts.groupBy(of).agg(F.max("n_docs").alias("most")).withColumnRenamed("a", "of")
    return cut_lineage(counts.select("*", of).join(most, F.col("a") == F.col("of"))
                       .select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("is_best")))


def frequent_pairs(counts: DataFrame, limit: int) -> tuple[int, list[np.ndarray]]:
    """The least count of which `limit` pairs at most are, and the columns of those pairs, sorted by pair."""
    size = F.floor(F.log2("n_docs") * 8).alias("size")  # so there are a few hundred sizes at most
    sizes = counts.groupBy(size).agg(F.count("*").alias("n"), F.min("n_docs").alias("least")).orderBy(F.desc("size")).collect()
    total, least = 0, (sizes[0]["least"] if sizes else 0) + (1 << 62)
    for row in sizes:
        total += row["n"]
        if total > limit:
            break
        least = row["least"]
    table = counts.where(F.col("n_docs") >= least).toArrow()
    order = np.argsort(table.column("pair").to_numpy())
    return least, [table.column(c).to_numpy()[order] for c in ("pair", "n_docs", "is_best")]


def link_support(aligned: DataFrame, limit: int = FREQUENT_PAIRS) -> DataFrame:
    """Adds to each aligned document `n_best`, its links whose pair is the most common of its first id, and `count_sum`.

    `count_sum` adds up, over all links, the documents that link the same ids.
    At most `limit` pairs are sent to every worker; links of rarer ones are
    joined, and none of these is in many documents.
    """
    rows = cut_lineage(aligned.withColumn("_row", F.monotonically_increasing_id()))
    counts = corpus_counts(rows)
    least, table = frequent_pairs(counts, limit)
    shared = aligned.sparkSession.sparkContext.broadcast(table)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n_docs, is_best = shared.value
        for batch in batches:
            lengths = pc.binary_length(batch.column("pairs")).to_numpy() // 8
            row = np.repeat(np.arange(batch.num_rows), lengths)
            pairs, times = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.int64) for c in ("pairs", "times"))
            at = np.searchsorted(known, pairs)
            at[at == len(known)] = 0
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            sums = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            np.add.at(sums[0], row[found], times[found] * is_best[at[found]])
            np.add.at(sums[1], row[found], times[found] * n_docs[at[found]])
            rare = pa.StructArray.from_arrays([pa.array(pairs[~found]), pa.array(times[~found])], ["pair", "times"])
            ends = np.append(0, np.cumsum(np.bincount(row[~found], minlength=batch.num_rows)))
            yield pa.RecordBatch.from_arrays([batch.column("_row"), *map(pa.array, sums), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare)],
                                             ["_row", "n_best", "count_sum", "rare"])

    partly = rows.select("_row", "pairs", "times").mapInArrow(
        look_up, "_row long, n_best long, count_sum long, rare array<struct<pair long, times long>>")
    partly = cut_lineage(partly)
    others = (partly.select("_row", F.inline("rare")).join(counts.where(F.col("n_docs") < least), "pair")
              .select("_row", F.when(F.col("is_best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("n_docs")).alias("count_sum")))
    sums = (partly.select("_row", "n_best", "count_sum").union(others)
            .groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return rows.drop("n_best", "count_sum").join(sums, "_row").drop("_row")


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, groups and links of each document under two tokenizers, how common its links are, and a digest of its groups."""
    aligned = align_tokens(read_table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return link_support(aligned.select("doc_id", *LINKED, "pairs", "times", digest.alias("groups_sha256"))).select(
        "doc_id", *LINKED, "n_best", "count_sum", "groups_sha256")
