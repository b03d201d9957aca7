"""Link vectors of high cosine similarity by a dual traversal of cover trees, exactly.

Vectors go to the nearest of a few pivots, which makes regions with known covering radii. A region is cut
into blocks that fit a task, and each block becomes a cover tree: nested levels of centres with halving
radii. Pairs of regions whose covering radii keep them apart never meet. For every other pair of blocks one
task walks down both trees: a pair of nodes is dropped when their radii show that no link is possible, and
counted as a whole when they show that all their vectors are linked. Only single vectors on the border are
compared one by one, in double precision. Links are counted, not written out.

Vectors that all lie far from each other leave little to drop: each block then meets all others, and both
time and shuffled rows grow with the square of the number of vectors divided by the size of a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.flat import checkpointed
from tabforge.llm.similarity_join import _roots, connected
from tabforge.llm.vector_codes import usable

BLOCK_ROWS = 32_768
RADII = (0.4, 0.2, 0.1, 0.05)
SLACK = 1e-7  # for rounding in distances; pairs within it are settled by their cosine
PAIRS = 50_000  # node pairs looked at together


def units(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as rows of length one; scaled by their largest component first, so that no square overflows."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def net(x: np.ndarray, radius: float) -> np.ndarray:
    """For each row the row that is its centre: centres lie further apart than the radius, members about within it."""
    least, size = 1 - radius ** 2 / 2, 0
    centre, chosen, rows = np.full(len(x), -1), np.empty(len(x), np.int64), np.empty_like(x)
    for at in range(0, len(x), 512):
        block = x[at: at + 512]
        if size:
            near = block @ rows[:size].T
            best = near.argmax(axis=1)
            centre[at: at + 512] = np.where(near[np.arange(len(block)), best] >= least, chosen[best], -1)
        left = np.flatnonzero(centre[at: at + 512] < 0)
        near = block[left] @ block[left].T >= least
        free = np.ones(len(left), bool)
        for i in range(len(left)):
            if free[i]:
                mine = near[i] & free
                mine[i] = True
                centre[at + left[mine]] = chosen[size] = at + left[i]
                rows[size] = block[left[i]]
                size += 1
                free &= ~mine
    return centre


def arrange(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows in which every node is one range that its centre leads, and the level from which each row is a centre."""
    x = x.astype(np.float32)
    order, top = [], np.full(len(x), len(RADII))
    waiting = [(np.arange(len(x)), 0)]
    while waiting:
        rows, level = waiting.pop()
        if level == len(RADII) or len(rows) == 1:
            order.append(rows)
            continue
        centre = net(x[rows], RADII[level])
        by = np.argsort(centre, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(centre[by]) != 0))
        top[rows[by[first]]] = np.minimum(top[rows[by[first]]], level)
        size = np.diff(np.append(first, len(rows)))
        # a run of single nodes needs no further levels; its rows keep their order between the larger nodes
        cuts = np.flatnonzero((size > 1) | np.append(True, size[:-1] > 1))
        parts = [(rows[by[first[c]: (first[d] if d < len(first) else len(rows))]], len(RADII) if size[c] == 1 else level + 1)
                 for c, d in zip(cuts, np.append(cuts[1:], len(first)))]
        waiting += parts[::-1]
    return np.concatenate(order), top


@dataclass
class Tree:
    """Nodes of all levels as ranges of rows; the first ones are the top level, the last ones single rows."""
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    children: np.ndarray
    tops: int

    @classmethod
    def of(cls, x: np.ndarray, top: np.ndarray) -> Tree:
        starts = [np.flatnonzero(top <= level) for level in range(len(RADII))] + [np.arange(len(x))]
        offset = np.cumsum([0, *map(len, starts)])
        sizes = [np.diff(np.append(s, len(x))) for s in starts]
        radii, child, children = [], [], []
        for i, (s, size) in enumerate(zip(starts, sizes)):
            far = np.linalg.norm(x - x[np.repeat(s, size)], axis=1)
            radii.append(np.maximum.reduceat(far, s))
            below = starts[min(i + 1, len(RADII))]
            a, b = np.searchsorted(below, s), np.searchsorted(below, s + size)
            child.append(offset[min(i + 1, len(RADII))] + a)
            children.append(b - a)
        return cls(*map(np.concatenate, (starts, sizes, radii, child, children)), len(starts[0]))


def near_tops(x: np.ndarray, a: Tree, y: np.ndarray, b: Tree, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of top nodes whose radii allow a link. Nodes of similar radius share a product of matrices and its bound."""
    sides = [(np.argsort(t.radius[:t.tops], kind="stable"), t, v.astype(np.float32)) for t, v in ((a, x), (b, y))]
    (rows, _, x32), (columns, _, y32) = sides
    for i in range(0, len(rows), 2048):
        left = rows[i: i + 2048]
        for j in range(0, len(columns), 2048):
            right = columns[j: j + 2048]
            far = min(reach + a.radius[left[-1]] + b.radius[right[-1]], 2)
            p, q = np.nonzero(x32[a.start[left]] @ y32[b.start[right]].T >= 1 - far ** 2 / 2 - 1e-5)
            yield left[p], right[q]


def links(x: np.ndarray, a: Tree, y: np.ndarray, b: Tree, least: float, join) -> tuple[np.ndarray, np.ndarray]:
    """How many rows of the other side each row of x and of y is linked with; join(rows of x, rows of y) gets linked pairs of nodes' first rows."""
    reach = math.sqrt(2 - 2 * least)
    counts = [np.zeros(len(x) + 1, np.int64), np.zeros(len(y) + 1, np.int64)]
    for pairs in near_tops(x, a, y, b, reach):
        waiting = [pairs]
        while waiting:
            p, q = waiting.pop()
            if len(p) > PAIRS:
                waiting += [(p[k: k + PAIRS], q[k: k + PAIRS]) for k in range(0, len(p), PAIRS)]
                continue
            cosine = np.einsum("ij,ij->i", x[a.start[p]], y[b.start[q]])
            far, wide = np.sqrt(np.maximum(2 - 2 * cosine, 0)), a.radius[p] + b.radius[q]
            single = wide == 0
            linked = np.where(single, cosine >= least, far + wide <= reach - SLACK)
            for count, own, mine, other, theirs in ((counts[0], a, p[linked], b, q[linked]), (counts[1], b, q[linked], a, p[linked])):
                np.add.at(count, own.start[mine], other.size[theirs])
                np.subtract.at(count, own.start[mine] + own.size[mine], other.size[theirs])
            join(p[linked], q[linked])
            further = ~single & ~linked & (far <= reach + wide + SLACK)
            p, q = p[further], q[further]
            of_a = a.radius[p] >= b.radius[q]
            for tree, mine, theirs, flip in ((a, p[of_a], q[of_a], False), (b, q[~of_a], p[~of_a], True)):
                for k in range(0, len(mine), 1024):
                    n = tree.children[mine[k: k + 1024]]
                    below = np.repeat(tree.child[mine[k: k + 1024]] - np.cumsum(n) + n, n) + np.arange(n.sum())
                    rest = np.repeat(theirs[k: k + 1024], n)
                    if len(below):
                        waiting.append((rest, below) if flip else (below, rest))
    return np.cumsum(counts[0])[:-1], np.cumsum(counts[1])[:-1]


def _plant(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """The rows of a block in the order of its tree."""
    order, top = arrange(units(table.column("vector")))
    table = table.take(pa.array(order))
    return table.append_column("place", pa.array(np.arange(len(order), dtype=np.int32))).append_column("top", pa.array(top[order].astype(np.int32)))


def _meet(least: float):
    """Of a pair of blocks, how many links each row has, and a row that it is connected with."""
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("place", "ascending")]).combine_chunks()
        block, x, top = table.column("block").to_numpy(), units(table.column("vector")), table.column("top").to_numpy()
        cut = np.searchsorted(block, key[1].as_py()) if key[0] != key[1] else 0
        sides = [slice(0, cut or len(x)), slice(cut, len(x))]
        trees = [Tree.of(x[s], top[s]) for s in sides]
        root, whole = np.arange(len(x)), np.zeros(len(x) + 1, np.int64)

        def join(p: np.ndarray, q: np.ndarray) -> None:
            nonlocal root
            for tree, nodes, offset in ((trees[0], p, 0), (trees[1], q, cut)):  # all rows of a linked node are connected
                np.add.at(whole, offset + tree.start[nodes], 1)
                np.subtract.at(whole, offset + tree.start[nodes] + tree.size[nodes] - 1, 1)
            a, b = trees[0].start[p], cut + trees[1].start[q]
            new = root[a] != root[b]
            if new.any():
                root = _roots(len(x), np.concatenate([np.arange(len(x)), a[new]]), np.concatenate([root, b[new]]))

        left, right = links(x[sides[0]], trees[0], x[sides[1]], trees[1], least, join)
        found = np.concatenate([left, right]) if cut else left - 1  # each row met itself
        joined = np.flatnonzero(np.cumsum(whole)[:-1] > 0)
        root = _roots(len(x), np.concatenate([np.arange(len(x)), joined]), np.concatenate([root, joined + 1]))
        ids = table.column("id")
        some = pa.array(np.flatnonzero(found > 0))
        return pa.table({"id": ids.take(some), "to": ids.take(pa.array(root)).take(some), "links": pa.array(found).take(some)})
    return run


def _nearest_pivot(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = units(batch.column("vector")) @ pivots.T
            best = near.argmax(axis=1)
            far = np.sqrt(np.maximum(2 - 2 * near[np.arange(len(best)), best], 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best.astype(np.int32)), pa.array(far)], names=["id", "vector", "region", "far"])
    return run


def near_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9) -> DataFrame:
    """(id, n_links, component_id) of every row: how many other vectors have a cosine of `least` or more with
    its own, and the smallest id that such links lead to, its own included.

    Vectors that are null, empty or zero or hold a null or non-finite component have no links; nor have those whose length is not the
    largest one. Ids must be distinct integers; other columns are ignored.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    good = rows.where(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    total = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("size")).first()
    if total is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    good = good.where(F.size("vector") == total["size"])
    wanted = math.ceil(total["count"] / BLOCK_ROWS)
    pivots = units(pa.array([r["vector"] for r in good.orderBy(F.xxhash64("id"), "id").limit(wanted).collect()]))
    kind = good.schema["vector"].dataType.simpleString()
    placed = good.mapInArrow(_nearest_pivot(pivots), f"id long, vector {kind}, region int, far double")
    regions = placed.groupBy("region").agg(F.count("*").alias("n"), F.max("far").alias("radius")).orderBy("region").collect()

    # a large region is dealt over several blocks by a hash of the id
    blocks, first = [], {}
    for r in regions:
        first[r["region"]] = (len(blocks), math.ceil(r["n"] / BLOCK_ROWS))
        blocks += [r] * first[r["region"]][1]
    centres, radius = pivots[[r["region"] for r in blocks]], np.array([r["radius"] for r in blocks])
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0)) > math.sqrt(2 - 2 * least) + radius[:, None] + radius + SLACK
    partners = good.sparkSession.createDataFrame([(i, np.flatnonzero(~a).tolist()) for i, a in enumerate(apart)], "block int, others array<int>")
    start = good.sparkSession.createDataFrame([(r, a, n) for r, (a, n) in first.items()], "region int, first int, splits int")

    dealt = placed.join(F.broadcast(start), "region").select("id", "vector", (F.col("first") + F.pmod(F.xxhash64("id", F.lit(5)), "splits")).cast("int").alias("block"))
    planted = dealt.groupBy("block").applyInArrow(_plant, f"id long, vector {kind}, block int, place int, top int")
    pairs = planted.join(F.broadcast(partners), "block").select("*", F.explode("others").alias("other")).drop("others")
    met = pairs.select("*", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")).drop("other")
    found = checkpointed(met.groupBy("a", "b").applyInArrow(_meet(least), "id long, to long, links long"))
    groups = connected(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    counted = found.groupBy("id").agg(F.sum("links").alias("links")).join(groups, "id", "left")
    return rows.select("id").join(counted, "id", "left").select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                                                               F.coalesce("class", "id").alias("component_id"))
