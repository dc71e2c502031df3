"""Text quality by attention over passages (multiple-instance learning).

Only whole documents carry labels, though a few passages may decide them. Every
passage is encoded from its pieces of words and its kinds of characters, gated
attention weighs the passages of a document, and the weighted sum is scored.
Encoder, attention and score are learned together from the documents' labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from errorscope.llm.language_id import held_out
from errorscope.sources.tables import read_table

PASSAGE_BYTES = 512

#: The model is fitted on about this many labelled documents of each class, and of
#: a longer one on this many passages, spread evenly over the whole text.
TRAIN_DOCS = 1_500
TRAIN_PASSAGES = 64

#: Passages encoded at a time, so that a very long text needs no more memory.
BLOCK = 1_024

HIDDEN, GATE = 32, 16
STEPS, BATCH, RATE = 600, 64, 0.01

#: Every four bytes in a row, in lower case, are hashed into 2 ** PIECE_BITS pieces.
#: Their weights start at 0 and shrink a little with each step.
PIECE_BITS = 10
SHRINK = 0.01

#: Kinds of bytes: every ASCII punctuation mark is its own, then digits, capitals, small letters, beyond ASCII, controls.
KINDS = np.full(256, 0, np.int64)
for _first, _last, _kind in ((48, 57, 1), (65, 90, 2), (97, 122, 3), (128, 255, 4)):
    KINDS[_first:_last + 1] = _kind
_marks = [b for b in range(9, 127) if KINDS[b] == 0 and (b == 10 or b >= 32)]
KINDS[_marks] = np.arange(5, 5 + len(_marks))
N_KINDS = 5 + len(_marks)
GENERAL = N_KINDS + 25 + 1  # single kinds, pairs of the five general kinds, length
WIDTH = GENERAL + (1 << PIECE_BITS)


def pieces_of(text: bytes) -> np.ndarray:
    """The hash of the four bytes that start at each byte of the text, the last three excepted."""
    fours = np.ndarray(max(0, len(text) - 3), "<u4", text.lower(), strides=(1,)) if len(text) > 3 else np.zeros(0, np.uint32)
    return (fours * np.uint32(2654435761)) >> np.uint32(32 - PIECE_BITS)


def encode_passages(text: bytes) -> np.ndarray:
    """One row of features for each passage of the text: how often each kind of
    byte occurs, how general kinds follow each other, the passage's length, and
    how often each hashed piece occurs."""
    kinds = KINDS[np.frombuffer(text or b" ", np.uint8)]
    passage = np.arange(len(kinds)) // PASSAGE_BYTES
    n = passage[-1] + 1
    single = np.bincount(passage * N_KINDS + kinds, minlength=n * N_KINDS).reshape(n, N_KINDS)
    broad = np.where(kinds < 5, kinds, 0)
    pairs = np.bincount(passage[1:] * 25 + broad[:-1] * 5 + broad[1:], minlength=n * 25).reshape(n, 25)
    found = pieces_of(text)
    pieces = np.bincount((passage[:len(found)] << PIECE_BITS) + found, minlength=n << PIECE_BITS).reshape(n, -1)
    length = single.sum(axis=1, keepdims=True).astype(np.float32)
    return np.hstack([np.sqrt(single / length), np.sqrt(pairs / length), length / PASSAGE_BYTES,
                      np.sqrt(pieces.astype(np.float32) / length)]).astype(np.float32)


def blocks(text: bytes) -> Iterator[bytes]:
    """The text in parts of BLOCK passages; an empty one is a blank part."""
    size = BLOCK * PASSAGE_BYTES
    for start in range(0, max(1, len(text)), size):
        yield text[start:start + size]


def training_passages(text: bytes) -> np.ndarray:
    """Features of all passages of the text or of TRAIN_PASSAGES spread evenly over it."""
    starts = np.arange(0, max(1, len(text)), PASSAGE_BYTES)
    if len(starts) > TRAIN_PASSAGES:
        starts = starts[np.linspace(0, len(starts) - 1, TRAIN_PASSAGES).astype(int)]
        return np.concatenate([encode_passages(text[s:s + PASSAGE_BYTES]) for s in starts])
    return encode_passages(text)


@dataclass
class PassageAttention:
    """h = tanh(x W + b); weight = softmax(u . (tanh(h V) * sigmoid(h G))); score = sigmoid(sum(weight h) . c + d)."""

    params: dict[str, np.ndarray]
    centre: np.ndarray
    spread: np.ndarray

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.centre) / self.spread @ self.params["W"] + self.params["b"])

    def score(self, text: bytes) -> float:
        """The probability of label 1 for a whole text."""
        h = np.concatenate([self.hidden(encode_passages(part)) for part in blocks(text)])
        return float(self.attend(h, np.zeros(len(h), np.int64), 1)["y"][0])

    def forward(self, x: np.ndarray, doc: np.ndarray, n: int) -> dict[str, np.ndarray]:
        return {"x": (x - self.centre) / self.spread, **self.attend(self.hidden(x), doc, n)}

    def attend(self, h: np.ndarray, doc: np.ndarray, n: int) -> dict[str, np.ndarray]:
        """`doc` numbers each passage's document from 0 to n - 1, in order; each has a passage."""
        p = self.params
        t, g = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-h @ p["G"]))
        starts = np.searchsorted(doc, np.arange(n))
        e = (t * g) @ p["u"]
        e = np.exp(e - np.maximum.reduceat(e, starts)[doc])
        a = e / np.add.reduceat(e, starts)[doc]
        z = np.add.reduceat(a[:, None] * h, starts, axis=0)
        y = 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["d"], -30, 30)))
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "y": y, "starts": starts}

    def gradients(self, x: np.ndarray, doc: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        p, f = self.params, self.forward(x, doc, len(labels))
        x, h, t, g, a = (f[k] for k in "xhtga")
        dy = (f["y"] - labels) / len(labels)
        dz = np.outer(dy, p["c"])[doc]
        da = (dz * h).sum(axis=1)
        de = a * (da - np.add.reduceat(a * da, f["starts"])[doc])
        dt, dg = np.outer(de, p["u"]) * g * (1 - t * t), np.outer(de, p["u"]) * t * g * (1 - g)
        dh = (a[:, None] * dz + dt @ p["V"].T + dg @ p["G"].T) * (1 - h * h)
        return {"W": x.T @ dh, "b": dh.sum(axis=0), "V": h.T @ dt, "G": h.T @ dg, "u": (t * g).T @ de,
                "c": f["z"].T @ dy, "d": dy.sum(keepdims=True)}


def fit(passages: list[np.ndarray], labels: list[int]) -> PassageAttention:
    """Fits by Adam on documents drawn evenly from both classes."""
    rng = np.random.default_rng(0)
    n = sum(map(len, passages))
    centre = sum(p.sum(axis=0, dtype=np.float64) for p in passages) / n
    spread = np.sqrt(sum(((p - centre) ** 2).sum(axis=0) for p in passages) / n) + 1e-2
    shapes = {"W": (WIDTH, HIDDEN), "b": HIDDEN, "V": (HIDDEN, GATE), "G": (HIDDEN, GATE), "u": GATE, "c": HIDDEN, "d": 1}
    params = {k: rng.normal(0, 0.2, shape) for k, shape in shapes.items()}
    params["W"][GENERAL:] = 0
    model = PassageAttention(params, centre.astype(np.float32), spread.astype(np.float32))
    target = np.array(labels)
    classes = [np.flatnonzero(target == c) for c in (0, 1)]
    mean = {k: np.zeros_like(v) for k, v in params.items()}
    square = {k: np.zeros_like(v) for k, v in params.items()}
    for step in range(1, STEPS + 1):
        chosen = np.concatenate([rng.choice(c, BATCH // 2) for c in classes if len(c)])
        doc = np.repeat(np.arange(len(chosen)), [len(passages[i]) for i in chosen])
        grads = model.gradients(np.concatenate([passages[i] for i in chosen]), doc, target[chosen])
        for k, g in grads.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g * g
            params[k] -= RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
        params["W"][GENERAL:] *= 1 - SHRINK
    return model


def fit_on_sample(docs: DataFrame, labels: DataFrame) -> PassageAttention | None:
    """The model from a bounded sample of `labels` (doc_id, quality): for each class
    the ids whose hashes fall under a threshold set by its row count. Only the
    sample travels to the texts, and only features of their passages come back. None when no document is labelled."""
    usable = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
    counts = {r["quality"]: r["count"] for r in usable.groupBy("quality").count().collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.coalesce(*[F.when(F.col("quality") == q, TRAIN_DOCS / n) for q, n in counts.items()])
    chosen = F.broadcast(usable.where(draw < share))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = [training_passages(t.as_py() or b"").astype(np.float16).tobytes() for t in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(passages, pa.binary())], ["quality", "passages"])

    texts = docs.join(chosen, "doc_id").select("quality", "text")
    rows = texts.mapInArrow(encode, StructType([texts.schema["quality"], StructField("passages", BinaryType())])).collect()
    return fit([np.frombuffer(r["passages"], np.float16).reshape(-1, WIDTH) for r in rows], [r["quality"] for r in rows]) if rows else None


def score_quality(docs: DataFrame, model: PassageAttention | None) -> DataFrame:
    """(doc_id, score) for each whole text: the probability of label 1.

    Null and empty texts are scored as one blank passage; without a model every
    score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = [0.5 if model is None else model.score(t.as_py() or b"") for t in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    texts = docs.select("doc_id", "text")
    return texts.mapInArrow(run, StructType([texts.schema["doc_id"], StructField("score", DoubleType())]))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out()).select("doc_id", "quality")
    scored = score_quality(docs, fit_on_sample(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
