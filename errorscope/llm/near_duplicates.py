"""Near duplicates: documents whose sets of five-word shingles have a Jaccard
similarity of 0.8 or more, joined into groups.

Documents with equal sets are represented by one of them. Representatives are
partitioned into families of roughly similar documents by small sketches. Within
a family the documents form groups, and a matrix of groups and tokens holds each
group's union of tokens. The overlap of a document with that union bounds its
overlap with every member, so only groups that reach the required overlap are
opened and compared exactly. A family returns links that span its components,
never all similar pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from errorscope.llm.common import cut_lineage, look_up, with_group_totals
from errorscope.llm.components import connected_components
from errorscope.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

#: Two sets of similarity s share any one min-hash with probability s. Who shares
#: fewer than `SHARED_HASHES` with others is similar to none; a pair of the least
#: similarity fails this with probability 2e-7.
MIN_HASHES = 16
SHARED_HASHES = 4

#: A signature has one byte of the least token in each of so many ranges of hashes.
#: Documents of one family agree in half of them; similar ones in about 80 percent.
SIGNATURE_BYTES = 64
FAMILY_PERCENT = 50

#: Documents of a large group are compared in tiles of two parts of about this
#: size. Signatures are far smaller than texts, so their parts hold more.
PART_DOCS = 512
PART_SIGNATURES = 1024

#: Tokens per block of the matrices.
BLOCK_TOKENS = 8192

#: Words whose hashes a worker remembers before it starts afresh.
REMEMBERED = 1_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACES = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
_RANGES = np.arange(SIGNATURE_BYTES, dtype=np.uint64) * np.uint64(2**64 // SIGNATURE_BYTES)
_SEEDS = np.arange(1, MIN_HASHES + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = h = xxh3_64_intdigest(word)
        return h


def shingles(text: bytes | None, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles: A to Z in lower case, words between ASCII white space.

    Fewer than five words are one shingle; no words are none.
    """
    words = (text or b"").lower().split()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(h))
    if not width:
        return h
    total = np.full(len(h) - width + 1, width, np.uint64)
    for place in range(width):
        total += mix(h[place:len(h) - width + 1 + place] * _PLACES[place])
    return np.unique(mix(total))


def signature(tokens: np.ndarray) -> bytes:
    """The lowest byte of the least token in each range of hashes, from 1 on; 0 for an empty range."""
    first = np.searchsorted(tokens, _RANGES)
    filled = first < np.append(first[1:], len(tokens))
    out = np.zeros(SIGNATURE_BYTES, np.uint8)
    out[filled] = tokens[first[filled]] % np.uint64(255) + np.uint64(1)
    return out.tobytes()


def shingle_sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, digest, min_hashes, signature) of each document's set; the digest has 128 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, digests, minima, signatures = [], [], [], []
            for text in batch.column("text").cast(pa.binary()):
                tokens = shingles(text.as_py(), hashes)
                sizes.append(len(tokens))
                digests.append(xxh3_128_digest(tokens))
                minima.append([int(mix(tokens ^ seed).min().view(np.int64)) for seed in _SEEDS] if len(tokens) else [])
                signatures.append(signature(tokens))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(minima, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "digest", "min_hashes", "signature"])

    texts = docs.select("doc_id", "text")
    return texts.mapInArrow(run, StructType([
        texts.schema["doc_id"], StructField("n_shingles", LongType()), StructField("digest", BinaryType()),
        StructField("min_hashes", ArrayType(LongType())), StructField("signature", BinaryType())]))


def component_links(similar: np.ndarray) -> list[tuple[int, int]]:
    """Links (first member, member) of the components of a symmetric matrix."""
    links, rest = [], np.ones(len(similar), bool)
    for i in range(len(similar)):
        if rest[i]:
            reached = front = np.arange(len(similar)) == i
            while front.any():
                front = similar[front].any(axis=0) & ~reached
                reached = reached | front
            rest &= ~reached
            links += [(i, int(j)) for j in np.flatnonzero(reached) if j != i]
    return links


def family_links(signatures: list[bytes]) -> list[tuple[int, int]]:
    """Links that join documents whose signatures agree well enough."""
    columns = np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, SIGNATURE_BYTES).T
    equal, filled = np.zeros((2, len(signatures), len(signatures)), np.uint8)
    for c in columns:
        either = (c[:, None] | c[None, :]) > 0
        filled += either
        equal += either & (c[:, None] == c[None, :])
    return component_links(equal * 100.0 >= filled * float(FAMILY_PERCENT))


def spanning_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links (first member, member) of the components of similar sets, by position."""
    sizes = np.array([len(s) for s in sets])
    doc = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    doc, column = doc[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    # A token of one document adds to no overlap; who has too many of them is similar to none.
    able = 100 * np.bincount(doc, minlength=len(sets)) >= SIMILARITY_PERCENT * sizes
    doc, column = doc[able[doc]], column[able[doc]]
    if not len(doc):
        return []
    # A group: the documents with the same lowest shared token. Rows of the matrices follow the groups.
    members, first = np.unique(doc, return_index=True)
    group = np.unique(column[first], return_inverse=True)[1]
    order = np.argsort(group, kind="stable")
    members, group = members[order], group[order]
    starts = np.searchsorted(group, np.arange(group[-1] + 1))
    row = np.empty(len(sets), np.int64)
    row[members] = np.arange(len(members))
    by_column = np.argsort(column, kind="stable")
    at, column = row[doc[by_column]], column[by_column]

    def blocks() -> Iterator[np.ndarray]:
        for low in range(0, int(column[-1]) + 1, BLOCK_TOKENS):
            a, b = np.searchsorted(column, [low, low + BLOCK_TOKENS])
            if a < b:
                block = np.zeros((len(members), min(BLOCK_TOKENS, int(column[-1]) + 1 - low)), np.float32)
                block[at[a:b], column[a:b] - low] = 1
                yield block

    n = sizes[members]
    bound = sum(block @ np.maximum.reduceat(block, starts, axis=0).T for block in blocks())
    opened = [np.flatnonzero(100 * bound[:, g] >= SIMILARITY_PERCENT * n) for g in range(len(starts))]
    common = np.zeros((len(members), len(members)), np.float32)
    ends = [*starts[1:], len(members)]
    for block in blocks():
        for asking, a, b in zip(opened, starts, ends, strict=True):
            if len(asking) > 1 or b - a > 1:
                common[asking, a:b] += block[asking] @ block[a:b].T
    similar = 100 * common >= SIMILARITY_PERCENT * (n[:, None] + n[None, :] - common)
    similar |= similar.T
    return [(int(members[i]), int(members[j])) for i, j in component_links(similar)]


def in_tiles(members: DataFrame, part_docs: int) -> DataFrame:
    """Adds `tile` to rows with doc_id, group and n, the group's size: rows of one tile are
    compared with each other. Large groups are cut into parts, and every two parts make a tile."""
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    others = F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("part"))
    return (members.withColumn("parts", F.ceil(F.col("n") / part_docs).cast("int")).withColumn("part", part)
            .withColumn("other", F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(others)))
            .withColumn("tile", F.xxhash64("group", F.least("part", "other"), F.greatest("part", "other")))
            .drop("group", "n", "parts", "part", "other"))


def links_within_tiles(rows: DataFrame, column: str, read, find) -> DataFrame:
    """Links (a, b) between doc_ids that `find` sees among the values of each tile.
    `read` makes a function that prepares a value, once for each task. Values come by doc_id,
    so tiles that share documents mostly link them to the same one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepare, tile, ids, values = read(), None, [], []

        def links() -> pa.RecordBatch:
            found = find(values) if len(values) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([ids[x] for x, _ in found], pa.int64()),
                                               pa.array([ids[y] for _, y in found], pa.int64())], ["a", "b"])

        for batch in batches:
            for t, doc, value in zip(batch.column("tile").to_pylist(), batch.column("doc_id").to_pylist(),
                                     batch.column(column).cast(pa.binary()), strict=True):
                if t != tile:
                    if len(ids) > 1:
                        yield links()
                    tile, ids, values = t, [], []
                ids.append(doc)
                values.append(prepare(value.as_py()))
        yield links()

    return rows.select("tile", "doc_id", column).repartition("tile").sortWithinPartitions("tile", "doc_id").mapInArrow(run, "a long, b long")


def families(sketches: DataFrame) -> DataFrame:
    """(id, component) of the documents that are roughly similar to others.

    Documents with one min-hash in common are compared by signature. Many may
    share a passage and nothing else: they have few min-hashes in common with
    anybody and leave first. Equal neighbourhoods count once.
    """
    def shared(rows: DataFrame) -> DataFrame:
        return with_group_totals(
            rows, ["no", "value"], "doc_id", [F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("ids")],
            [F.sum("n").alias("n"), F.bit_xor("ids").alias("ids")]).where("n > 1")

    rows = shared(sketches.select("doc_id", F.posexplode("min_hashes").alias("no", "value")))
    able = (rows.groupBy("doc_id").agg(F.collect_list(F.struct("no", "value")).alias("hashes"))
            .where(F.size("hashes") >= SHARED_HASHES).select("doc_id", F.inline("hashes")))
    once = (shared(cut_lineage(able)).groupBy("doc_id", "n", "ids").agg(F.min(F.struct("no", "value")).alias("key"))
            .select("doc_id", "n", F.xxhash64("key.no", "key.value").alias("group")))
    near = in_tiles(once, PART_SIGNATURES).join(sketches.select("doc_id", "signature"), "doc_id")
    return connected_components(links_within_tiles(near, "signature", lambda: lambda value: value, family_links))


def similar_links(docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links (a, b) that join all similar documents among those of `sketches`."""
    members = with_group_totals(families(sketches).select(F.col("id").alias("doc_id"), F.col("component").alias("group")),
                                ["group"], "doc_id", [F.count("*").alias("n")], [F.sum("n").alias("n")])
    texts = in_tiles(members, PART_DOCS).join(docs.select("doc_id", "text"), "doc_id")

    def read():
        hashes = WordHashes()
        return lambda text: shingles(text, hashes)

    return links_within_tiles(texts, "text", read, spanning_links)


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each document; `component_id` is the
    smallest doc_id that similarity links reach from it, its own included.

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows with a null doc_id are left out; ids are 64-bit integers and unique.
    """
    docs = docs.where("doc_id IS NOT NULL")
    sketches = cut_lineage(shingle_sketches(docs))
    copies = cut_lineage(with_group_totals(
        sketches.where("n_shingles > 0").select("doc_id", "digest"), ["digest"], "doc_id",
        [F.min("doc_id").alias("least")], [F.min("least").alias("copy_of")]).select("doc_id", "copy_of"))
    distinct = sketches.join(copies.where("doc_id = copy_of").select("doc_id"), "doc_id", "left_semi")
    components = connected_components(similar_links(docs, distinct))
    grouped = look_up(copies, "copy_of", components.withColumnRenamed("id", "linked"), "linked", "doc_id")
    grouped = grouped.select("doc_id", F.coalesce("component", "copy_of").alias("component_id"))
    return sketches.select("doc_id", "n_shingles").join(grouped, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents, all columns, without those that are near duplicates of one with a smaller id."""
    others = duplicate_groups(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(others, docs["doc_id"] == others["doc_id"], "left_anti")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))
