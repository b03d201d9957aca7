"""Join near-duplicate texts by the Jaccard similarity of their word n-grams.

Each text gets a MinHash signature of one byte per hash function. Texts with
the same n-gram set are one class from the start, so copies are never paired.
Class representatives that share a band of the signature are compared a few
hash functions at a time; a pair is dropped as soon as the posterior probability
that its similarity reaches the threshold falls below the tolerance. The pairs
that remain are not written out: each task keeps a spanning forest of them, and
the connected texts are then verified exactly on their n-gram sets.

Large groups are cut into blocks, and each pair of blocks is a task of its own.
Comparing all different texts of one group takes time with the square of their
number; the rows that are shuffled or returned do not.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.flat import Words, checkpointed, mix, signed, slices

N_GRAM = 5
THRESHOLD = 0.8
TOLERANCE = 1e-4
BANDS, BAND_ROWS = 20, 4
STEP = 16  # hash functions compared at a time
BLOCK_ROWS = 4096
BLOCK_GRAMS = 2_000_000


def gram_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, sorted within it, and the text of each; a shorter text is one n-gram."""
    grams, within = words.grams(n)
    doc = words.doc[: len(grams)][within]
    short = np.flatnonzero((words.counts() > 0) & (words.counts() < n))
    whole = words.span_hash(words.first_word[short], words.first_word[short + 1])
    grams, doc = np.concatenate([grams[within], whole]), np.concatenate([doc, short])
    order = np.lexsort((grams, doc))
    grams, doc = grams[order], doc[order]
    new = np.append(True, (grams[1:] != grams[:-1]) | (doc[1:] != doc[:-1]))[: len(grams)]
    return grams[new], doc[new]


def _signatures(n: int, hashes: int):
    factors = mix(np.arange(1, hashes + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = Words(part.column("text"))
            grams, doc = gram_sets(words, n)
            if not len(grams):
                continue
            first = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
            least = np.empty((len(first), hashes), np.uint32)
            for j, factor in enumerate(factors):
                least[:, j] = np.minimum.reduceat(((grams * factor) >> np.uint64(32)).astype(np.uint32), first)
            signature = (mix(least.astype(np.uint64)) & np.uint64(255)).astype(np.uint8)
            bands = least.reshape(len(first), -1, BAND_ROWS).astype(np.uint64)
            keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
            for j in range(BAND_ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, j])
            sums = [np.add.reduceat(mix(grams + np.uint64(seed)), first) for seed in (1, 2)]
            size = np.diff(np.append(first, len(grams)))
            offsets = pa.array(np.arange(len(first) + 1, dtype=np.int32) * bands.shape[1])
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(doc[first])), signed(sums[0]), signed(sums[1]), pa.array(size.astype(np.int64)),
                 pa.array([x.tobytes() for x in signature], pa.binary()), pa.ListArray.from_arrays(offsets, signed(keys.ravel()))],
                names=["id", "s1", "s2", "n_grams", "signature", "bands"])
    return run


@cache
def least_matches(hashes: int, threshold: float, tolerance: float) -> tuple[tuple[int, int], ...]:
    """(compared, fewest matches to go on): posterior over similarity from a uniform prior."""
    grid = (np.arange(1000) + 0.5) / 1000
    match = grid + (1 - grid) / 256  # one-byte values also agree by chance
    out = []
    for n in range(STEP, hashes + 1, STEP):
        for m in range(n + 1):
            weight = comb(n, m) * match ** m * (1 - match) ** (n - m)
            if weight[grid >= threshold].sum() >= tolerance * weight.sum():
                out.append((n, m))
                break
    return tuple(out)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each connected set of 0..n-1."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _likely_links(hashes: int, threshold: float, tolerance: float):
    """Of a pair of blocks, a spanning forest of the pairs that pass every step of comparison."""
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids = table.column("id").combine_chunks()
        block = table.column("block").to_numpy()
        x = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(ids), hashes)
        first, second = key[1].as_py(), key[2].as_py()
        left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
        root = np.arange(len(ids))
        for at in range(0, len(left), 64):
            rows = left[at: at + 64]
            same = np.zeros((len(rows), len(right)), np.int16)
            for j in range(STEP):
                same += x[rows, j][:, None] == x[right, j]
            a, b = np.nonzero(same >= least_matches(hashes, threshold, tolerance)[0][1])
            matches, a, b = same[a, b], rows[a], right[b]
            keep = root[a] != root[b]  # what is connected already needs no second link
            matches, a, b = matches[keep], a[keep], b[keep]
            for n, least in least_matches(hashes, threshold, tolerance)[1:]:
                matches = matches + (x[a, n - STEP: n] == x[b, n - STEP: n]).sum(axis=1)
                keep = matches >= least
                matches, a, b = matches[keep], a[keep], b[keep]
            if len(a):
                root = _roots(len(ids), np.concatenate([np.arange(len(ids)), a]), np.concatenate([root, b]))
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": ids.take(pa.array(root[linked])), "b": ids.take(pa.array(linked))})
    return run


def _exact_links(n: int, threshold: float):
    """Of a pair of blocks, how many links each text has, and a spanning forest of them."""
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, block = table.column("id").combine_chunks(), table.column("block").to_numpy()
        copies = table.column("copies").to_numpy()
        first, second = key[1].as_py(), key[2].as_py()
        lists = table.column("grams").combine_chunks()
        grams = lists.flatten().to_numpy()
        size = np.diff(lists.offsets.to_numpy())
        doc = np.repeat(np.arange(len(ids)), size)
        order = np.argsort(grams, kind="stable")
        new = np.append(True, np.diff(grams[order]) != 0)
        column = np.cumsum(new) - 1
        shared = np.bincount(column)[column] > 1  # an n-gram of one text adds to no intersection
        doc, column = doc[order][shared], column[shared]
        column = np.unique(column, return_inverse=True)[1]
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        sides = [np.flatnonzero(block == first), np.flatnonzero(block == second)]
        edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + 4097, 4096))
        place = np.empty(len(ids), np.int64)
        for i in range(0, len(sides[0]), 512):
            for j in range(i if first == second else 0, len(sides[1]), 512):
                left, right = sides[0][i: i + 512], sides[1][j: j + 512]
                both = np.zeros((len(left), len(right)), np.float32)
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    part = []
                    for side in (left, right):
                        place[:] = -1
                        place[side] = np.arange(len(side))
                        at = place[doc[a:b]]
                        one = np.zeros((len(side), 4096), np.float32)
                        one[at[at >= 0], column[a:b][at >= 0] - 4096 * k] = 1
                        part.append(one)
                    both += part[0] @ part[1].T
                near = both >= threshold * (size[left][:, None] + size[right] - both) - 1e-3
                if first == second and i == j:
                    near &= ~np.eye(len(left), dtype=bool)
                links[left] += near @ copies[right]
                if not (first == second and i == j):
                    links[right] += near.T @ copies[left]
                a, b = np.nonzero(near)
                root = _roots(len(ids), np.concatenate([np.arange(len(ids)), left[a]]), np.concatenate([root, right[b]]))
        return pa.table({"id": ids, "to": ids.take(pa.array(root)), "links": links})
    return run


def connected(edges: DataFrame) -> DataFrame:
    """(id, class) of every id in the edges (a, b); class is the smallest id connected with it.

    Each turn hands every id the smallest class among its neighbours and then that class's own class, so
    long chains shorten by more than half a turn. Every turn is checkpointed.
    """
    both = checkpointed(edges.where("a != b").select("a", "b").union(edges.where("a != b").select(F.col("b"), F.col("a"))).distinct())
    label = checkpointed(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("class")))
    while True:
        near = both.join(label, F.col("b") == F.col("id")).groupBy(F.col("a").alias("id")).agg(F.min("class").alias("near"))
        step = label.join(near, "id").select("id", F.col("class").alias("old"), F.least("class", "near").alias("class"))
        up = label.select(F.col("id").alias("class"), F.col("class").alias("above"))
        step = checkpointed(step.join(up, "class", "left").select("id", "old", F.coalesce("above", "class").alias("class")))
        label = step.select("id", "class")
        if step.where(F.col("old") != F.col("class")).isEmpty():
            return label


def _block_pairs(members: DataFrame, group: str, blocks) -> DataFrame:
    """Each row once for every pair of blocks of its group that its own block is in: columns block, first and second."""
    own = members.withColumn("blocks", blocks).withColumn("block", F.expr("int(pmod(xxhash64(id, 7), blocks))"))
    other = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)))
    return other.select("*", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")).drop("other", "blocks")


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = N_GRAM,
                  threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per id: id, class_id (smallest id linked with it, directly or through others), n_links, n_words_grams.

    Two texts are linked if the Jaccard similarity of their sets of n-word sequences reaches the threshold.
    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased; a text of fewer than n
    words is one sequence. n_links counts the other rows that a row is linked with, copies included. Texts
    without words (null or empty) are linked with nothing and are their own class. Rows with a null id are left
    out. Rows that repeat an id count as copies of that text; the id is returned once, with its smallest class.
    Ids must be integers. Other columns are ignored.
    """
    hashes = BANDS * BAND_ROWS
    source = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed_docs = checkpointed(source.mapInArrow(_signatures(n, hashes), "id long, s1 long, s2 long, n_grams long, signature binary, bands array<long>"))
    classes = (signed_docs.groupBy("s1", "s2").agg(F.min("id").alias("rep"), F.count("*").alias("copies")))
    member = signed_docs.select("id", "s1", "s2")
    reps = signed_docs.join(classes.select("s1", "s2", F.col("rep").alias("id"), "copies"), ["s1", "s2", "id"]).dropDuplicates(["s1", "s2"])
    reps = checkpointed(reps.select("id", "copies", "n_grams", "signature", "bands"))

    banded = reps.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = banded.join(shared, "band").join(reps.select("id", "signature"), "id")
    blocked = _block_pairs(members, "band", F.ceil(F.col("size") / BLOCK_ROWS)).select("band", "first", "second", "id", "signature", "block")
    likely = blocked.groupBy("band", "first", "second").applyInArrow(_likely_links(hashes, threshold, tolerance), "a long, b long")
    groups = connected(likely)

    group_size = groups.join(reps.select("id", "copies", "n_grams"), "id")
    volume = group_size.groupBy("class").agg(F.sum("n_grams").alias("volume"))
    group_size = group_size.join(volume, "class").select("id", "class", "copies", "volume")
    texts = source.join(group_size, "id").dropDuplicates(["id"])
    sets = texts.mapInArrow(_gram_rows(n), "id long, class long, copies long, volume long, grams array<long>")
    blocked = _block_pairs(sets, "class", F.ceil(F.col("volume") / BLOCK_GRAMS)).select("class", "first", "second", "id", "copies", "grams", "block")
    found = checkpointed(blocked.groupBy("class", "first", "second").applyInArrow(_exact_links(n, threshold), "id long, to long, links long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    final = connected(found.select(F.col("id").alias("a"), F.col("to").alias("b")))

    of_rep = (classes.join(links.withColumnRenamed("id", "rep"), "rep", "left")
              .join(final.withColumnRenamed("id", "rep"), "rep", "left")
              .select("s1", "s2", F.coalesce("class", "rep").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    of_text = member.join(of_rep, ["s1", "s2"]).groupBy("id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    return (source.select("id").distinct().join(of_text, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def _gram_rows(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            grams, doc = gram_sets(Words(part.column("text")), n)
            offsets = np.searchsorted(doc, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("id", "class", "copies", "volume")),
                                              pa.ListArray.from_arrays(pa.array(offsets), signed(grams))],
                                             names=["id", "class", "copies", "volume", "grams"])
    return run
