"""Compress vectors to short codes by product quantisation with exact integer arithmetic.

A vector's components become integers and are cut into parts; each part is replaced by the number of the
nearest entry in the codebook of its position. Codebooks are fitted by Lloyd's rounds over resident members:
every part lies with the owner of its (position, entry, salt), owners sum up their members to renew the
entries, and only parts whose nearest entry changes move to another owner. Salts split entries that hold
many parts. The driver holds codebooks only: entries times components of a vector.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.flat import checkpointed
from tabforge.session import ensure_checkpoint_dir

SCALE = 256
MEMBERS = 1_000_000  # of one position and salt at most, on average
MEMBER_SCHEMA = "position int, entry int, salt int, part binary"


@dataclass(frozen=True)
class Codebooks:
    """`entries[position, entry]` holds integer components."""
    entries: np.ndarray

    def digest(self) -> str:
        """sha256 of all components in order, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable(vector: Column) -> Column:
    """Vectors whose components are all there and finite."""
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def scaled_parts(vectors: pa.ListArray, parts: int) -> np.ndarray:
    """Integers floor(256 * x) of equally long vectors as (vector, position, component), kept so small that distances fit 64 bits."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    x = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(float)).reshape(len(vectors), parts, -1)
    most = math.isqrt(2 ** 57 // x.shape[2])
    return np.clip(x, -most, most).astype(np.int64)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part, the first of equal ones, and the squared distance."""
    found, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for at in range(0, len(parts), 8192):
        block = parts[at: at + 8192]
        far = np.zeros((len(block), len(entries)), np.int64)
        for x, e in zip(block.T, entries.T):
            far += (x[:, None] - e) ** 2
        found[at: at + 8192] = far.argmin(axis=1)
        distance[at: at + 8192] = far.min(axis=1)
    return found, distance


def pack(parts: np.ndarray) -> pa.Array:
    """Two bytes for each component where all fit, else eight."""
    small = not len(parts) or np.abs(parts).max() < 2 ** 15
    data = np.ascontiguousarray(parts, np.int16 if small else np.int64)
    size = data.shape[1] * data.itemsize
    return pa.BinaryArray.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(np.arange(0, size * len(data) + 1, size, dtype=np.int32)), pa.py_buffer(data)])


def unpack(column: pa.Array, width: int) -> np.ndarray:
    out = np.empty((len(column), width), np.int64)
    values = column.to_pylist()
    size = np.array([len(v) for v in values])
    for kind in (np.int16, np.int64):
        at = np.flatnonzero(size == width * np.dtype(kind).itemsize)
        out[at] = np.frombuffer(b"".join(values[i] for i in at), kind).reshape(-1, width)
    return out


def _deal(books: Codebooks):
    """Each part with its first entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = scaled_parts(batch.column("vector"), len(books.entries))
            for position, entries in enumerate(books.entries):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), position, np.int32)), pa.array(nearest(x[:, position], entries)[0].astype(np.int32)),
                                                  batch.column("salt"), pack(x[:, position])], names=["position", "entry", "salt", "part"])
    return run


def _reassign(books: Codebooks):
    """Members with their nearest entry now, and whether that makes them move."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, old = batch.column("position").to_numpy(), batch.column("entry").to_numpy()
            x, new = unpack(batch.column("part"), books.entries.shape[2]), np.empty(len(old), np.int32)
            for p in np.unique(position):
                new[position == p] = nearest(x[position == p], books.entries[p])[0]
            yield pa.RecordBatch.from_arrays([batch.column("position"), pa.array(new), batch.column("salt"), batch.column("part"), pa.array(new != old)],
                                             names=["position", "entry", "salt", "part", "moves"])
    return run


def _sums(shape: tuple[int, int, int]):
    """Sum and number of the members that a task holds, for each of their entries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            at = batch.column("position").to_numpy(), batch.column("entry").to_numpy()
            np.add.at(total, at, unpack(batch.column("part"), shape[2]))
            np.add.at(n, at, 1)
        position, entry = np.nonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(position.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(n[position, entry]),
                                          pa.array(list(total[position, entry]), pa.list_(pa.int64()))], names=["position", "entry", "n", "total"])
    return run


def renewed(members: DataFrame, books: Codebooks) -> Codebooks:
    """Entries at the floor of their members' mean; an entry without members stays."""
    held = members.select("position", "entry", "part").mapInArrow(_sums(books.entries.shape), "position int, entry int, n long, total array<long>")
    each = held.select("position", "entry", "n", F.posexplode("total").alias("i", "x"))
    entries = books.entries.copy()
    for r in each.groupBy("position", "entry", "i").agg(F.sum("x").alias("x"), F.sum("n").alias("n")).toLocalIterator():
        entries[r["position"], r["entry"], r["i"]] = r["x"] // r["n"]
    return Codebooks(entries)


def _vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return df.where(usable(F.col(vector_col))).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))


def fit_codebooks(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 16, size: int = 64, rounds: int = 2) -> Codebooks | None:
    """Codebooks of `size` entries for each of `parts` positions; None without a usable vector.

    They start as the vectors with the smallest ids (of equal ids, the smaller vector) and are renewed `rounds` times. A vector
    that is null or holds a null or non-finite component, or whose length isn't that of the first, is left out.
    The length must be a multiple of `parts`. Other columns are ignored.
    """
    vectors = _vectors(df, id_col, vector_col)
    seeds = [r["vector"] for r in vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(size).collect()]
    if not seeds:
        return None
    if len(seeds[0]) % parts:
        raise ValueError(f"vectors of {len(seeds[0])} components can't be cut into {parts} equal parts")
    seeds = [s for s in seeds if len(s) == len(seeds[0])]
    books = Codebooks(scaled_parts(pa.array(seeds), parts).transpose(1, 0, 2).copy())
    vectors = vectors.where(F.size("vector") == len(seeds[0]))
    salts = math.ceil(vectors.count() / MEMBERS)
    salted = vectors.select("vector", F.pmod(F.xxhash64("id", F.lit(3)), F.lit(salts)).cast("int").alias("salt"))
    owner = ["position", "entry", "salt"]
    members = salted.mapInArrow(_deal(books), MEMBER_SCHEMA).repartition(*owner)
    folder = f"{ensure_checkpoint_dir(df.sparkSession)}/members-{uuid.uuid4().hex}"
    for turn in range(rounds):
        if turn + 1 < rounds:  # read again by the next round; a lost executor finds them there
            members.write.parquet(f"{folder}/{turn}")
            members = df.sparkSession.read.parquet(f"{folder}/{turn}")
        books = renewed(members, books)
        if turn + 1 < rounds:
            now = members.mapInArrow(_reassign(books), MEMBER_SCHEMA + ", moves boolean")
            members = now.where("not moves").drop("moves").union(now.where("moves").drop("moves").repartition(*owner))
    return books


def _encode(books: Codebooks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = scaled_parts(batch.column("vector"), len(books.entries))
            found = [nearest(x[:, p], e) for p, e in enumerate(books.entries)]
            codes = np.column_stack([f for f, _ in found]).astype(np.uint8 if books.entries.shape[1] <= 256 else ">u2")
            error = np.sum([d for _, d in found], axis=0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                                             names=["row", "code", "error"])
    return run


def encode_vectors(df: DataFrame, books: Codebooks, id_col: str = "vec_id", vector_col: str = "embedding", keep: str = "label") -> DataFrame:
    """(id, keep, code, error) of every vector that codebooks can be fitted on.

    `code` holds the entry number of each part, one byte each (two above 256 entries); `error` is the squared distance.
    """
    fits = usable(F.col(vector_col)) & (F.size(vector_col) == books.entries[:, 0].size)
    rows = df.where(fits).select(F.struct(id_col, keep).alias("row"), F.col(vector_col).cast("array<double>").alias("vector"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_encode(books), f"row {kind}, code binary, error long").select("row.*", "code", "error")


def with_group_error(coded: DataFrame, group: str = "label", small: int = 10_000) -> DataFrame:
    """Add group_error: the error summed over rows of equal `group`, nulls together. Up to `small` groups are broadcast."""
    coded = checkpointed(coded)
    totals = coded.groupBy(F.col(group).alias("_group")).agg(F.sum("error").alias("group_error"))
    few = totals.limit(small + 1).count() <= small
    return coded.join(F.broadcast(totals) if few else totals, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")
