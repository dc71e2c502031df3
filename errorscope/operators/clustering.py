"""k-means segments, silhouettes and principal components on Spark.

k-means here is Lloyd's algorithm over a DataFrame: every iteration is one
pass whose tasks return sums by cluster (k × p numbers) to the driver.
Initial centres come from k-means++ seeding in which the weighted draw is a
keyed hash of the row id, so the result does not depend on how rows are
partitioned, and the iterations run until no row changes its cluster, so every
row sits with its nearest centre and every centre is the mean of its rows.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from errorscope.functions.hashing import keyed_uniform
from errorscope.session import materialize, sized_for_fits

PASS_SCHEMA = pa.schema([("fit", pa.int32()), ("c", pa.int32()), ("n", pa.float64()), ("moved", pa.float64()),
                         ("wss", pa.float64()), ("x", pa.list_(pa.float64()))])

# Points of a tile of the silhouettes: a pair of tiles is a task's work of about a second.
TILE_POINTS = 16_384

# Points whose distances are worked out together: few enough for a processor's cache.
BLOCK = (64, 512)


def _sq_dist(features: Sequence[str], centre: Sequence[float]) -> Column:
    total = F.lit(0.0)
    for f, c in zip(features, centre):
        d = F.col(f) - F.lit(float(c))
        total = total + d * d
    return total


def nearest(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre; ties go to the lower index."""
    best_idx = F.lit(0)
    best = _sq_dist(features, centres[0])
    for i in range(1, len(centres)):
        d = _sq_dist(features, centres[i])
        best_idx = F.when(d < best, F.lit(i)).otherwise(best_idx)
        best = F.least(best, d)
    return best_idx


def seed_centres(df: DataFrame, features: Sequence[str], k: int, seed: int, key: str = "row_id") -> list[list[float]]:
    """k-means++ seeding: each next centre is drawn with probability ∝ D², the
    draw being the row minimising −ln(u)/D² with u a keyed hash."""
    u = keyed_uniform("kmeans", seed, F.col(key))
    first = df.orderBy(u, F.col(key)).select(*features).first()
    centres = [[float(first[f]) for f in features]]
    while len(centres) < k:
        d2 = F.least(*[_sq_dist(features, c) for c in centres]) if len(centres) > 1 else _sq_dist(features, centres[0])
        score = F.when(d2 > 0, -F.log(F.greatest(u, F.lit(1e-300))) / d2)
        row = df.filter(d2 > 0).orderBy(score, F.col(key)).select(*features).first()
        if row is None:
            break
        centres.append([float(row[f]) for f in features])
    return centres


def lloyd(df: DataFrame, features: Sequence[str], centres: list[list[float]]):
    """Iterates assignment and mean updates until no row changes its cluster.
    Returns (centres, within-cluster sum of squares, iterations)."""
    return lloyd_together(df, features, [centres])[0]


def _nearest_rows(x: np.ndarray, centres: Sequence[Sequence[float]]) -> tuple[np.ndarray, np.ndarray]:
    """As `nearest`, for the rows of an array; also their squared distances."""
    d = np.zeros((len(centres), len(x)))
    for i, centre in enumerate(centres):
        for j, c in enumerate(centre):
            d[i] += (x[:, j] - c) ** 2
    best = d.argmin(axis=0)
    return best, d[best, np.arange(len(x))]


def lloyd_together(df: DataFrame, features: Sequence[str], starts: Sequence[list[list[float]]]) -> list[tuple]:
    """`lloyd` from several sets of centres, which share each pass over the rows."""
    rows = sized_for_fits(df.select(*[F.col(f).cast("double").alias(f) for f in features]))
    before, now = [None] * len(starts), [[list(c) for c in start] for start in starts]
    found = [None] * len(starts)
    for it in itertools.count(1):
        open_fits = [(i, now[i], before[i]) for i in range(len(starts)) if found[i] is None]
        if not open_fits:
            return found

        def sums(batches: Iterator[pa.RecordBatch], open_fits=open_fits) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                for i, centres, last in open_fits:
                    own, d2 = _nearest_rows(x, centres)
                    moved = np.ones(len(x)) if last is None else own != _nearest_rows(x, last)[0]
                    for c in np.unique(own):
                        at = own == c
                        table = [[i], [c], [at.sum()], [moved[at].sum()], [d2[at].sum()], [x[at].sum(axis=0)]]
                        yield pa.RecordBatch.from_pandas(pd.DataFrame(dict(zip(["fit", "c", "n", "moved", "wss", "x"], table))),
                                                         schema=PASS_SCHEMA)

        totals: dict = {}
        for r in rows.mapInArrow(sums, "fit int, c int, n double, moved double, wss double, x array<double>").collect():
            totals[r.fit, r.c] = totals.get((r.fit, r.c), 0.0) + np.array([r.n, r.moved, r.wss, *r.x])
        for i, centres, _ in open_fits:
            own = {c: t for (fit, c), t in totals.items() if fit == i}
            if not any(t[1] for t in own.values()):
                found[i] = (centres, float(sum(t[2] for t in own.values())), it)
                continue
            before[i], now[i] = centres, [(own[c][3:] / own[c][0]).tolist() if c in own else centre
                                          for c, centre in enumerate(centres)]


def standardise(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """Each feature as (x − mean)/population sd over these rows, sd 0 → 1."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    st = df.agg(*aggs).first()
    cols = []
    for f in features:
        sd = st[f"s_{f}"]
        cols.append(((F.col(f) - F.lit(st[f"m_{f}"])) / F.lit(sd if sd else 1.0)).alias(f))
    return df.select(*keep, *cols)


def kmeans(df: DataFrame, features: Sequence[str], k: int, seed: int = 42, key: str = "row_id"):
    """(assignment frame with `cluster` and `distance`, centres, wss)."""
    rows = materialize(df.select(key, *features))
    centres, wss, _ = lloyd(rows, features, seed_centres(rows, features, k, seed, key))
    assign = nearest(features, centres)
    dist = F.lit(0.0)
    out = rows.withColumn("cluster", assign.cast("int"))
    for i, c in enumerate(centres):
        dist = F.when(F.col("cluster") == i, F.sqrt(_sq_dist(features, c))).otherwise(dist)
    return out.withColumn("distance", dist), centres, wss


def _distance_sums(xa: np.ndarray, xb: np.ndarray, wa: np.ndarray, wb: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the Euclidean distances from each point of `xa` to all of `xb` weighted by `wb`, and the other way round.

    Squared distances come from one matrix product per block, |x|² − 2xy + |y|²;
    those of close points, where the difference cancels, are worked out directly.
    """
    left = np.column_stack([-2 * xa, (xa * xa).sum(axis=1), np.ones(len(xa))])
    right = np.vstack([xb.T, np.ones(len(xb)), (xb * xb).sum(axis=1)])
    near = 1e-5 * (left[:, -2].max() + right[-1].max())
    to_b, to_a = np.zeros((len(xa), wb.shape[1])), np.zeros((len(xb), wa.shape[1]))
    for r in range(0, len(xa), BLOCK[0]):
        rows = slice(r, r + BLOCK[0])
        for c in range(0, len(xb), BLOCK[1]):
            cols = slice(c, c + BLOCK[1])
            d = left[rows] @ right[:, cols]
            if d.min() <= near:
                i, j = np.nonzero(d <= near)
                d[i, j] = ((xa[r + i] - xb[c + j]) ** 2).sum(axis=1)
            np.sqrt(d, out=d)
            to_b[rows] += d @ wb[cols]
            to_a[cols] += d.T @ wa[rows]
    return to_b, to_a


def _cluster_distances(points: DataFrame, features: Sequence[str], clusterings: dict[str, int]) -> DataFrame:
    """Adds `sums` to distinct points that stand for `n` rows each: per clustering
    and cluster, the sum of Euclidean distances from the point to the cluster's rows.

    The mean distance has no summary shortcut, so every pair of points is visited
    once. Points are packed into tiles, and each task reduces a pair of tiles to
    sums per point, so no pair is ever a row of its own.
    """
    p, names = len(features), list(clusterings)
    cores = points.sparkSession.sparkContext.defaultParallelism
    n_tiles = max(math.ceil(points.count() / TILE_POINTS), math.ceil(3 * math.sqrt(cores)))
    tiles = materialize(points.groupBy(F.pmod(F.xxhash64(*features), F.lit(n_tiles)).cast("int").alias("tile")).agg(
        F.flatten(F.collect_list(F.array(*[F.col(c).cast("double") for c in (*features, "n", *names)]))).alias("x")))

    def unpack(x) -> tuple[np.ndarray, np.ndarray]:
        table = np.asarray(x, dtype=float).reshape(-1, p + 1 + len(names))
        weights = [np.where(table[:, p + 1 + i, None] == np.arange(k), table[:, p, None], 0.0)
                   for i, k in enumerate(clusterings.values())]
        return np.ascontiguousarray(table[:, :p]), np.hstack(weights)

    def add_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                a, b = batch.column("a")[i].as_py(), batch.column("b")[i].as_py()
                (xa, wa), (xb, wb) = (unpack(batch.column(c)[i].values) for c in ("xa", "xb"))
                to_b, to_a = _distance_sums(xa, xb, wa, wb)
                found = [(a, to_b)] if a == b else [(a, to_b), (b, to_a)]
                for tile, sums in found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([tile], pa.int32()), pa.ListArray.from_arrays([0, sums.size], pa.array(sums.ravel()))],
                        ["tile", "sums"])

    def total(parts: pd.DataFrame, tile: pd.DataFrame) -> pd.DataFrame:
        table = np.asarray(tile.x[0], dtype=float).reshape(-1, p + 1 + len(names))
        sums = np.zeros(len(table) * sum(clusterings.values()))
        for part in parts.sums:
            sums += part
        out = pd.DataFrame(table, columns=[*features, "n", *names]).drop(columns="n")
        return out.astype(dict.fromkeys(names, "int32")).assign(sums=list(sums.reshape(len(table), -1)))

    # Tile a meets the next half of the tiles, in a ring: each pair of tiles once, and equally many for each tile.
    partner = F.explode(F.sequence(F.lit(0), F.lit(n_tiles // 2)))
    ring = tiles.select(F.col("tile").alias("a"), partner.alias("step")).filter(
        (F.col("step") * 2 != n_tiles) | (F.col("a") < F.col("step")))
    ring = ring.withColumn("b", (F.col("a") + F.col("step")) % n_tiles)
    n_pairs = n_tiles * (n_tiles + 1) // 2
    pairs = ring.join(tiles.select(F.col("tile").alias("a"), F.col("x").alias("xa")), "a").join(
        tiles.select(F.col("tile").alias("b"), F.col("x").alias("xb")), "b").select("a", "b", "xa", "xb")
    sums = pairs.repartition(n_pairs).mapInArrow(add_pairs, "tile int, sums array<double>")
    schema = ", ".join([*[f"`{f}` double" for f in features], *[f"`{c}` int" for c in names], "sums array<double>"])
    return sums.groupBy("tile").cogroup(tiles.groupBy("tile")).applyInPandas(total, schema)


def silhouettes_of(assigned: DataFrame, features: Sequence[str], clusterings: dict[str, int],
                   key: str = "row_id") -> DataFrame:
    """Exact silhouettes of every row under several clusterings at once, which share
    the distances. `clusterings` names each column of cluster numbers and how many
    clusters it has; the result has row_id and a column per clustering: cluster, a, b, silhouette.

    a = mean distance to the other rows of its cluster, b = the smallest mean
    distance to another cluster, s = (b − a)/max(a, b), 0 for a singleton cluster.
    Rows with equal features have equal silhouettes.
    """
    names = list(clusterings)
    rows = materialize(assigned.select(F.col(key).alias("row_id"), *[F.col(c).cast("int").alias(c) for c in names],
                                       *[F.col(f).cast("double").alias(f) for f in features]))
    sizes = {c: {r[c]: r["count"] for r in rows.groupBy(c).count().collect()} for c in names}
    points = materialize(rows.groupBy(*features, *names).agg(F.count(F.lit(1)).alias("n")))
    joined = rows.join(_cluster_distances(points, features, clusterings), [*features, *names])
    out, at = [], 0
    for name, k in clusterings.items():
        own, others = F.lit(0.0), []
        several = F.col(name).isin([c for c, n in sizes[name].items() if n > 1])
        for c, n in sizes[name].items():
            distance = F.col("sums")[at + c]
            own = F.when(F.col(name) == c, distance / max(n - 1, 1)).otherwise(own)
            others.append(F.when(F.col(name) != c, distance / n))
        a = F.when(several, own).otherwise(F.lit(0.0))
        b = F.least(*others) if len(others) > 1 else F.lit(None).cast("double")
        s = F.when(several & (F.greatest(a, b) > 0), (b - a) / F.greatest(a, b)).otherwise(F.lit(0.0))
        out.append(F.struct(F.col(name).alias("cluster"), a.alias("a"), b.alias("b"), s.alias("silhouette")).alias(name))
        at += k
    return joined.select("row_id", *out)


def silhouettes(assigned: DataFrame, features: Sequence[str], k: int, key: str = "row_id") -> DataFrame:
    """(row_id, cluster, a, b, silhouette) of every row under its column `cluster`, as in `silhouettes_of`."""
    return silhouettes_of(assigned, features, {"cluster": k}, key).select("row_id", "cluster.*")


def principal_components(df: DataFrame, features: Sequence[str], n_components: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """(means, components) of the population covariance matrix, each component
    signed so that its entry of largest magnitude is positive."""
    p = len(features)
    aggs = [F.avg(f).alias(f"m{i}") for i, f in enumerate(features)]
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.covar_pop(features[i], features[j]).alias(f"c{i}_{j}"))
    row = df.agg(*aggs).first()
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:n_components]
    comps = vecs[:, order].T
    for r in range(comps.shape[0]):
        if comps[r, np.argmax(np.abs(comps[r]))] < 0:
            comps[r] = -comps[r]
    means = np.array([row[f"m{i}"] for i in range(p)])
    return means, comps
