"""Token counts under a SentencePiece BPE model, without keeping tokens.

Pieces of such a model begin at a space or lie within a word, so a text's count
is the sum over its pre-tokens: words with the spaces before them. Most words of
a corpus are few. One pass finds them; their lengths go to every worker as a
bounded table, and each worker encodes and remembers the others it meets. No
pre-token is shuffled but the frequent ones of each task.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from errorscope.sources.tables import read_table

MAX_TOKENS = 4096

#: Pre-tokens in the shared table, and the most that a worker remembers besides.
FREQUENT = 1 << 16
REMEMBERED = 1 << 19

#: A task counts about this many distinct pre-tokens at a time and reports its most frequent.
COUNTED = 1 << 18
REPORTED = 1 << 14


def pretokens(text: str) -> list[str]:
    """The text cut before every run of spaces, without the first space of each.

    The model puts a space in front of a text, and reads U+2581 as a space.
    """
    text = text.replace("▁", " ")
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [piece[1:] for piece in re.findall(" +[^ ]*", " " + text)]
    return text.split(" ")


class Remembered(dict):
    """Number of tokens by pre-token, encoded when first met."""

    def __init__(self, model: bytes):
        self.encode = SentencePieceProcessor(model_proto=model).encode

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        # An empty pre-token is a single space, which the library drops unless a word precedes it.
        n = len(self.encode(piece)) if piece else len(self.encode("a ")) - len(self.encode("a"))
        self[piece] = n
        return n


@lru_cache(maxsize=1)
def remembered(model: bytes) -> Remembered:
    """What this worker has encoded under a model, in this task or before."""
    return Remembered(model)


class Frequent(dict):
    """The shared table; other pre-tokens come from the worker's memory."""

    rest: Remembered

    def __missing__(self, piece: str) -> int:
        return self.rest[piece]


def frequent_pretokens(docs: DataFrame, n: int = FREQUENT) -> list[str]:
    """About the `n` most frequent pre-tokens of all texts; what is missed only costs time."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(pretokens(text.as_py() or ""))
                if len(seen) > COUNTED:
                    seen = Counter(dict(seen.most_common(COUNTED // 4)))
        top = [x for x in seen.most_common(REPORTED) if x[1] > 1]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()),
                                          pa.array([c for _, c in top], pa.int64())], ["piece", "n"])

    counts = docs.select("text").mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return [r["piece"] for r in counts.orderBy(F.desc("n"), "piece").limit(n).collect()]


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, n_tokens) of each whole text, as the library counts it without begin and end tokens.

    Null and empty texts have none. `model_path` is a SentencePiece model on the
    driver; by default the 32k piece model of the folder TOKENIZER_DIR. Models
    with pieces that run across a word's end are refused.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    pieces = SentencePieceProcessor(model_proto=model)
    if any("▁" in pieces.id_to_piece(i).lstrip("▁") for i in range(pieces.get_piece_size())):
        raise ValueError("the model has pieces that join words, so words can't be counted one by one")
    lengths = remembered(model)
    shared = docs.sparkSession.sparkContext.broadcast((model, {p: lengths[p] for p in frequent_pretokens(docs)}))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, table = shared.value
        lengths = Frequent(table)
        lengths.rest = remembered(model)
        length = lengths.__getitem__
        for batch in batches:
            n = [sum(map(length, pretokens(text.as_py() or ""))) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), batch.column("n_bytes")],
                                             ["doc_id", "n_tokens", "n_bytes"])

    texts = docs.select("doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    return texts.mapInArrow(count, StructType([texts.schema["doc_id"], StructField("n_tokens", LongType()),
                                               StructField("n_bytes", LongType())]))


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for a context of 4,096 tokens."""
    counted = count_tokens(read_table(spark, data_dir, "documents"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))
