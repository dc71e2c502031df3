"""Byte-level BPE: texts to token ids and back.

A text is cut into pre-tokens by a split pattern, and each pre-token is merged
on its own: the adjacent pair of tokens with the lowest rank, the leftmost of
equals, becomes one token until no pair has a rank. Pairs wait in a queue of
buckets, one per rank, under a two-level bitmap of the ranks in use, so the next
pair is found by two find-first-set steps whatever the length of the pre-token.
Many pre-tokens go through one queue together, as their merges are independent.
"""

from __future__ import annotations

import os
from array import array
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from errorscope.sources.tables import read_table

#: Split pattern that belongs to the rank files.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pre-tokens that a worker remembers before it starts afresh.
CACHED_PRETOKENS = 1_000_000

#: Documents whose tokens are held at a time.
ROWS_AT_A_TIME = 250

#: New pre-tokens are merged together up to about this size.
BYTES_AT_A_TIME = 1_000_000

#: A byte that no UTF-8 text holds.
SEPARATOR = b"\xff"


def byte_ranks(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of single bytes, 0 where there is none, and of pairs of bytes, -1 where there is none."""
    single, double = np.zeros(256, np.int64), np.full((256, 256), -1)
    for a in range(256):
        single[a] = ranks.get(bytes([a]), 0)
        double[a] = [ranks.get(bytes([a, b]), -1) for b in range(256)]
    return single, double


def merge_all(pieces: list[bytes], ranks: dict[bytes, int], first_ranks: tuple[np.ndarray, np.ndarray]) -> list[bytes]:
    """Token ids (as 32-bit integers) of each pre-token.

    All pre-tokens share one queue. Between them stands `SEPARATOR`, which no
    token of `ranks` holds, so none is merged with its neighbour. `first_ranks`
    are the `byte_ranks` of `ranks`.
    """
    text, rank_of = SEPARATOR + SEPARATOR.join(pieces) + SEPARATOR, ranks.get
    after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))  # starts of the neighbouring tokens
    single, double = first_ranks
    data = np.frombuffer(text, np.uint8)
    ids = single[data].tolist()  # of the token that starts here; -1 inside a token
    of_pair = np.append(double[data[:-1], data[1:]], -1)
    pair_rank = of_pair.tolist()  # of the token that starts here with the next one
    places = np.flatnonzero(of_pair >= 0)
    places = places[np.argsort(of_pair[places], kind="stable")]
    used, begins = np.unique(of_pair[places], return_index=True)
    buckets = dict(zip(used.tolist(), (part.tolist() for part in np.split(places, begins[1:])), strict=False))
    groups, bits = 0, {}
    for r in buckets:
        bits[r >> 8] = bits.get(r >> 8, 0) | 1 << (r & 255)
        groups |= 1 << (r >> 8)
    while groups:
        group = (groups & -groups).bit_length() - 1
        used = bits[group]
        rank = least = group << 8 | (used & -used).bit_length() - 1
        places = buckets[rank]
        places.sort(reverse=True)
        while places and least == rank:  # a new pair of lower rank comes before the rest of the bucket
            i = places.pop()
            if pair_rank[i] != rank:  # stale: one of its tokens has been merged since
                continue
            gone, left = after[i], before[i]
            after[i] = end = after[gone]
            before[end] = i
            ids[i], ids[gone], pair_rank[gone] = rank, -1, -1
            pair_rank[i] = right_rank = rank_of(text[i:after[end]])
            pair_rank[left] = left_rank = rank_of(text[left:end])
            for place, r in (i, right_rank), (left, left_rank):
                if r is not None:
                    if r in buckets:
                        buckets[r].append(place)
                    else:
                        buckets[r] = [place]
                        bits[r >> 8] = bits.get(r >> 8, 0) | 1 << (r & 255)
                        groups |= 1 << (r >> 8)
                        least = min(least, r)
        if not places:
            del buckets[rank]
            bits[group] ^= 1 << (rank & 255)
            if not bits[group]:
                groups ^= 1 << group
    found = np.array(ids, np.int32)
    tokens_before = 4 * np.cumsum(found >= 0)
    data = found[found >= 0].tobytes()
    ends = np.cumsum([len(piece) + 1 for piece in pieces])  # each at the separator after its pre-token
    starts = tokens_before[np.append(0, ends[:-1])]
    return [data[a:b] for a, b in zip(starts.tolist(), (tokens_before[ends] - 4).tolist(), strict=True)]


class Pretokens(dict):
    """Token ids (as 32-bit integers) by pre-token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = {token: rank for token, rank in ranks.items() if SEPARATOR not in token}
        self.first_ranks = byte_ranks(self.ranks)

    def learn(self, pieces: set[str]) -> None:
        """Adds the pre-tokens that are new."""
        new = pieces - self.keys()
        if len(self) + len(new) > CACHED_PRETOKENS:
            self.clear()
            new = pieces
        names, waiting, size = [], [], 0
        for piece in new:
            data = piece.encode()
            whole = self.ranks.get(data)
            if whole is not None:
                self[piece] = array("i", [whole]).tobytes()
                continue
            names.append(piece)
            waiting.append(data)
            size += len(data)
            if size >= BYTES_AT_A_TIME:
                self.update(zip(names, merge_all(waiting, self.ranks, self.first_ranks), strict=True))
                names, waiting, size = [], [], 0
        if waiting:
            self.update(zip(names, merge_all(waiting, self.ranks, self.first_ranks), strict=True))


@lru_cache(maxsize=2)
def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks from a file of lines `base64-token rank`."""
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


@lru_cache(maxsize=1)
def pretokens_of(lines: bytes) -> Pretokens:
    """The pre-tokens that this worker has met under a rank file, in this task or before."""
    return Pretokens(read_ranks(lines))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
            yield batch.slice(start, ROWS_AT_A_TIME)


def _ranks_of(df: DataFrame, ranks_path: str | None):
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:  # a vocabulary has a fixed size
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, ids) with the token ids of each whole text.

    Null and empty texts give an empty array; repeated rows are encoded each.
    `ranks_path` is a rank file on the driver; by default the 50k byte-level
    vocabulary of the folder TOKENIZER_DIR.
    """
    shared = _ranks_of(docs, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
                              .replace(r"\S", r"\P{White_Space}")).findall
        known = pretokens_of(shared.value)
        for part in _slices(batches):
            pieces = [split(text or "") for text in part.column("text").to_pylist()]
            known.learn(set().union(*pieces))
            ids = [b"".join(map(known.__getitem__, p)) for p in pieces]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), tokens], ["doc_id", "ids"])

    texts = docs.select("doc_id", "text")
    return texts.mapInArrow(run, StructType([texts.schema["doc_id"], StructField("ids", ArrayType(IntegerType()))]))


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Adds `content`, the bytes that the token ids of column `ids` stand for. Null ids give no bytes."""
    shared = _ranks_of(encoded, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: data for data, rank in read_ranks(shared.value).items()}
        tokens = pa.array([token.get(rank, b"") for rank in range(max(token) + 1)])
        for part in _slices(batches):
            ids = part.column("ids")
            ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)))
            found = tokens.take(pc.list_flatten(ids))  # the bytes of all tokens lie one after the other
            starts = np.frombuffer(found.buffers()[1], np.int32, len(found) + 1)[ends]
            content = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(starts), found.buffers()[2]])
            yield pa.RecordBatch.from_arrays([*part.columns, content], [*part.schema.names, "content"])

    fields = [f for f in encoded.schema.fields if f.name != "content"]
    return encoded.select(*[f.name for f in fields]).mapInArrow(
        run, StructType([*fields, StructField("content", BinaryType())]))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the text decoded from them."""
    both = decode(encode(read_table(spark, data_dir, "documents")))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("content", 256).alias("decoded_sha256"))
