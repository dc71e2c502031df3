"""Exact k-nearest-neighbour search among rows with missing values, for tables
too large to compare every pair.

Distance is the nan-Euclidean one: √(p/s · Σ d²) over the s coordinates that
both rows have; rows sharing no coordinate rank last; ties go to the smaller
id. Donors that have the same coordinates are cut into cells of about equally
many, and each donor is stored once. A query first looks in one cell, then in
the others that reach into the ball that its k-th neighbour there spans; a
coordinate that it lacks keeps it out of no cell. Only the neighbours found in a
cell leave it, never the pairs that were compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from errorscope.operators.neighbour_cells import BLOCK_DISTANCES, CELL_DONORS, SAMPLE_DONORS, Cells, _cut, _reached
from errorscope.session import materialize

# Queries whose cells are looked up together: one may have to visit every cell.
BLOCK_QUERIES = 256


def _mask(features: Sequence[str]) -> Column:
    m = F.lit(0)
    for j, f in enumerate(features):
        m = m + F.when(F.col(f).isNotNull(), F.lit(1 << j)).otherwise(F.lit(0))
    return m


def _cells(donors: DataFrame, features: Sequence[str]) -> dict[int, Cells]:
    """The cells of the donors by the coordinates they have, those of most donors first."""
    counts = {r["dmask"]: r["n"] for r in donors.groupBy("dmask").agg(F.count("*").alias("n")).collect()}
    sample = donors.sample(min(1.0, SAMPLE_DONORS / max(sum(counts.values()), 1)), seed=1).select("dmask", *features).toPandas()
    cells, after = {}, 0
    for mask, n in sorted(counts.items(), key=lambda item: (-item[1], item[0])):
        x = np.nan_to_num(sample.loc[sample["dmask"] == mask, list(features)].to_numpy(float))
        cells[mask], after = _cut(x, math.ceil(n / CELL_DONORS), after)
    return cells


def _visits(queries: pd.DataFrame, cells: dict[int, Cells], features: Sequence[str], first: bool) -> pd.DataFrame:
    """Each query with the cell to look in first, or with every other cell within its `_radius`."""
    x, mask, goal = queries[list(features)].to_numpy(float), queries["qmask"].to_numpy(), queries["_goal"].to_numpy()
    found, waiting = [], np.ones(len(queries), bool)
    for has, tree in cells.items():
        shared = sum((mask & has) >> j & 1 for j in range(len(features)))
        at = np.flatnonzero(waiting & (shared > 0) & ((goal < 0) | (has >> np.maximum(goal, 0) & 1 == 1)))
        if first:
            waiting[at] = False
        radius = np.full(len(at), -1.0) if first else queries["_radius"].to_numpy()[at] / np.sqrt(len(features) / shared[at])
        row, cell = _reached(tree, x[at], radius)
        found.append(queries.iloc[at[row]].assign(_cell=cell))
    visits = pd.concat(found) if found else queries.iloc[:0].assign(_cell=0)
    return visits if first else visits[visits["_cell"] != visits["_own"]]


def _closest(queries: pd.DataFrame, donors: pd.DataFrame, features: Sequence[str], equal_on: Sequence[str], k: int) -> pd.DataFrame:
    """(_point, _goal, dist, _donor) of the k nearest donors of each query within a cell and its `_radius`."""
    xq, xd = (t[list(features)].to_numpy(float) for t in (queries, donors))
    ids, radius, out = donors["_donor"].to_numpy(), queries["_radius"].to_numpy(float), []
    known, held = ~np.isnan(xq), np.flatnonzero(~np.isnan(xd[:1]).any(axis=0))
    xq, step = np.nan_to_num(xq), max(1, BLOCK_DISTANCES // max(len(donors), 1))
    for start in range(0, len(queries) if len(donors) else 0, step):
        rows = slice(start, start + step)
        square = np.zeros((len(xq[rows]), len(xd)))
        for j in held:
            part = (xq[rows, j, None] - xd[None, :, j]) ** 2
            part[~known[rows, j]] = 0.0
            square += part
        square *= len(features) / known[rows][:, held].sum(axis=1)[:, None]
        for c in equal_on:
            square[queries[c].to_numpy()[rows, None] != donors[c].to_numpy()[None, :]] = np.inf
        limit = np.partition(square, k - 1, axis=1)[:, k - 1] if len(xd) > k else np.full(len(square), np.inf)
        i, j = np.nonzero((square <= limit[:, None] * (1 + 1e-12)) & (square < np.inf))
        dist = np.sqrt(square[i, j])
        order = np.lexsort((ids[j], dist, i))
        i, j, dist = i[order], j[order], dist[order]
        kept = (np.arange(len(i)) - np.searchsorted(i, i) < k) & (dist <= radius[start + i])
        at = start + i[kept]
        out.append(pd.DataFrame({"_point": queries["_point"].to_numpy()[at], "_goal": queries["_goal"].to_numpy()[at],
                                 "dist": dist[kept], "_donor": ids[j[kept]]}))
    return pd.concat(out) if out else pd.DataFrame({"_point": [], "_goal": [], "dist": [], "_donor": []})


def nearest_neighbours(queries: DataFrame, donors: DataFrame, features: Sequence[str], k: int,
                       target: str | None = None, qid: str = "qid", pid: str = "pid",
                       equal_on: Sequence[str] = ()) -> DataFrame:
    """(qid, [target], pid, dist, nn_rank) for the k nearest donors of each query.

    `queries` has `qid`, the feature columns and optionally `target`, the name
    of a feature the donor must have; `donors` has `pid` and the features.
    Query and donor ids share one id space: a row is never its own neighbour.
    With `equal_on`, only donors equal to the query on those columns count.
    """
    eq, feats = list(equal_on), list(features)
    group = [qid] + ([target] if target else [])
    numbers = [F.col(f).cast("double").alias(f) for f in feats]
    goal = F.coalesce(*[F.when(F.col(target) == f, j) for j, f in enumerate(feats)]) if target else F.lit(-1)
    # Equal queries are searched once, and only the k + 1 smallest ids of equal donors can be anyone's neighbours.
    alike = Window.partitionBy(*feats, *eq)
    q = materialize(queries.select(*group, *numbers, *eq, _mask(feats).alias("qmask"), goal.alias("_goal")).dropna(subset=eq or [qid])
                    .withColumn("_point", F.min(qid).over(Window.partitionBy(*feats, *eq, "_goal"))))
    d = materialize(donors.select(pid, *numbers, *eq, _mask(feats).alias("dmask")).dropna(subset=eq or [pid])
                    .withColumn("_copy", F.row_number().over(alike.orderBy(pid))).filter(F.col("_copy") <= k + 1).drop("_copy"))
    cells = _cells(d, feats)
    n_tasks = max(4 * q.sparkSession.sparkContext.defaultParallelism, d.count() // (8 * CELL_DONORS))

    def schema(rows: DataFrame) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields) + ", _cell int"

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, cell = np.nan_to_num(batch[feats].to_numpy(float)), np.zeros(len(batch), int)
            for has, tree in cells.items():
                at = np.flatnonzero(batch["dmask"] == has)
                row, found = _reached(tree, x[at], np.full(len(at), -1.0))
                cell[at[row]] = found
            yield batch.assign(_cell=cell)

    def visiting(rows: DataFrame, first: bool) -> DataFrame:
        def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), BLOCK_QUERIES):
                    yield _visits(batch.iloc[start:start + BLOCK_QUERIES], cells, feats, first)

        return rows.mapInPandas(visit, schema(rows))

    def search(rows: DataFrame) -> DataFrame:
        sides = [side.repartition(n_tasks, "_cell").groupBy("_cell") for side in (rows, placed)]
        return materialize(sides[0].cogroup(sides[1]).applyInPandas(
            lambda a, b: _closest(a, b, feats, eq, k + 1), "_point long, _goal int, dist double, _donor long"))

    named = d.withColumnRenamed(pid, "_donor")
    placed = materialize(named.mapInPandas(place, schema(named)))
    points = q.filter(F.col(qid) == F.col("_point")).select("_point", "_goal", "qmask", *feats, *eq, F.lit(float("inf")).alias("_radius"))
    own = materialize(visiting(points, True))
    near = search(own)
    reach = near.groupBy("_point", "_goal").agg(F.count("*").alias("_found"), F.max("dist").alias("_far"))
    wide = own.withColumnRenamed("_cell", "_own").join(reach, ["_point", "_goal"], "left").withColumn(
        "_radius", F.when(F.col("_found") > k, F.col("_far")).otherwise(float("inf"))).drop("_found", "_far")
    found = near.unionByName(search(visiting(wide, False)))
    lists = found.groupBy("_point", "_goal").agg(F.slice(F.sort_array(F.collect_list(F.struct("dist", "_donor"))), 1, k + 1).alias("_near"))
    others = F.slice(F.filter("_near", lambda x: x["_donor"] != F.col(qid)), 1, k)
    listed = materialize(q.join(lists, ["_point", "_goal"], "left").withColumn("_near", F.coalesce(others, F.array().cast(lists.schema["_near"].dataType))))
    top = listed.select(*group, F.posexplode("_near").alias("_at", "_x")).select(
        *group, F.col("_x._donor").alias(pid), "_x.dist", (F.col("_at") + 1).alias("nn_rank"))
    short = listed.filter(F.size("_near") < k)
    return top if eq or short.isEmpty() else top.unionByName(_fill_disjoint(short, d, top, feats, k, target, group, qid, pid))


def _fill_disjoint(short: DataFrame, d: DataFrame, top: DataFrame, feats, k, target, group, qid, pid) -> DataFrame:
    """Queries with fewer than k sharing donors take donors that share no
    coordinate, by smaller id, ranked after the sharing ones. At most k + 1
    such ids per (pattern, target) are needed, so they are fetched as literals."""
    have = top.join(short.select(*group), group, "left_semi").groupBy(*group).agg(F.count(F.lit(1)).alias("c"))
    need = short.join(have, group, "left").select(*group, "qmask", F.coalesce("c", F.lit(0)).alias("c"))
    pool = d.select(pid, "dmask", *[F.col(f).alias(f"_d{j}") for j, f in enumerate(feats)])
    masks = [r.qmask for r in need.select("qmask").distinct().collect()]
    parts = []
    for a in masks:
        pool_a = pool.filter(F.col("dmask").bitwiseAND(F.lit(a)) == 0)
        rows = need.filter(F.col("qmask") == a)
        targets = list(enumerate(feats)) if target else [(None, None)]
        for j, f in targets:
            cand = pool_a.filter(F.col(f"_d{j}").isNotNull()) if f else pool_a
            ids = [r[pid] for r in cand.orderBy(pid).limit(k + 1).select(pid).collect()]
            if not ids:
                continue
            sel = rows.filter(F.col(target) == f) if f else rows
            parts.append(sel.withColumn(pid, F.explode(F.array(*[F.lit(i) for i in ids]))))
    if not parts:
        return top.limit(0).select(*group, pid, "dist", "nn_rank")
    allp = parts[0]
    for x in parts[1:]:
        allp = allp.unionByName(x)
    allp = allp.filter(F.col(qid) != F.col(pid))
    w = Window.partitionBy(*group).orderBy(pid)
    ranked = allp.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= F.lit(k) - F.col("c"))
    return ranked.select(*group, pid, F.lit(None).cast("double").alias("dist"),
                         (F.col("c") + F.col("_r")).cast("int").alias("nn_rank"))
