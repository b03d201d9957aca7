"""Remove long word sequences that occur more than once in a corpus.

The text is read as a sparse de Bruijn graph. Nodes are word k-mers; of all
k-mers only those are kept that have the smallest hash of some window, so every
window of `window` words holds a node, the same one wherever the window occurs.
Edges are the words from one node to the next. Spark counts nodes and edges over
the whole corpus. Where every occurrence of a repeated node is followed by the
same edge, and the next node occurs equally often, the path does not branch, and
such edges compact into one long repeated span without comparing their words
again. Only windows that reach over the end of a compacted path are compared
one by one, by a 128-bit hash, and the source coordinates (document, word) of
those that recur are joined back to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.flat import NO_HASH, NON_SPACE, Words, signed, sliding, slices

WINDOW_WORDS = 35
NODE_WORDS = 16


def _windows(words: Words, window: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each k-mer, smallest of each window (0 where it leaves a text), and whether a k-mer is a node."""
    kmers, within = words.grams(k)
    kmers = np.where(within, kmers, NO_HASH)
    width = window - k + 1
    least = sliding(np.minimum, kmers, width)
    if not len(least):
        return kmers, least, np.zeros(len(kmers), bool)
    least = np.where(words.doc[window - 1:] == words.doc[: len(least)], least, np.uint64(0))
    edge = np.zeros(width - 1, np.uint64)
    return kmers, least, sliding(np.maximum, np.concatenate([edge, least, edge]), width) == kmers


def _nodes(window: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = Words(part.column("text"), NON_SPACE, lower=False)
            kmers, _, is_node = _windows(words, window, k)
            at = np.flatnonzero(is_node)
            if not len(at):
                continue
            doc = words.doc[at]
            after = np.append(at[1:], 0)
            last = np.append(doc[1:] != doc[:-1], True)
            stop = np.where(last, at, after) + k
            path = np.where(last, np.uint64(0), words.span_hash(at, stop))
            first = words.first_word[doc]
            yield pa.RecordBatch.from_arrays(
                [part.column("row").take(pa.array(doc)), signed(kmers[at]), signed(path),
                 pa.array((at - first).astype(np.int32)), pa.array((stop - first).astype(np.int32))],
                names=["row", "node", "path", "start", "stop"])
    return run


def _spans(part: pa.RecordBatch, words: Words, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeated nodes of a slice (word index), and start and stop of each compacted path."""
    lists = part.column("nodes").fill_null([])
    flat = lists.flatten()
    doc = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    get = lambda name: flat.field(name).to_numpy(zero_copy_only=False)
    start = get("start") + words.first_word[doc]
    order = np.argsort(start, kind="stable")
    start, doc = start[order], doc[order]
    stop = (get("stop").astype(np.int64) + words.first_word[doc[np.argsort(order, kind="stable")]])[order] if len(order) else start
    plain, seen = get("plain")[order].astype(bool), get("seen")[order]
    if not len(start):
        return start, start, start
    linked = plain[:-1] & (seen[:-1] == seen[1:]) & (stop[:-1] == start[1:] + k) & (doc[:-1] == doc[1:])
    heads = np.flatnonzero(np.append(True, ~linked))
    tails = np.append(heads[1:], len(start)) - 1
    return start, start[heads], start[tails] + k


def _marks(size: int, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """True from each start to its stop, exclusive."""
    steps = np.bincount(start, minlength=size + 1)[: size + 1] - np.bincount(stop, minlength=size + 1)[: size + 1]
    return np.cumsum(steps)[:size] > 0


def _settled(words: Words, start: np.ndarray, stop: np.ndarray, window: int) -> np.ndarray:
    """Windows that lie within a compacted path."""
    long = stop - start >= window
    return _marks(len(words.hash), start[long], stop[long] - window + 1)


def _open_windows(window: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = Words(part.column("text"), NON_SPACE, lower=False)
            kmers, least, _ = _windows(words, window, k)
            repeated, start, stop = _spans(part, words, k)
            if not len(repeated) or not len(least):
                continue
            known = np.full(len(kmers), NO_HASH)
            known[repeated] = kmers[repeated]
            ask = (sliding(np.minimum, known, window - k + 1) == least) & (least > 0)
            at = np.flatnonzero(ask & ~_settled(words, start, stop, window)[: len(ask)])
            if not len(at):
                continue
            doc = words.doc[at]
            yield pa.RecordBatch.from_arrays(
                [part.column("row").take(pa.array(doc)), signed(words.grams(window)[0][at]),
                 signed(words.grams(window, seed=1)[0][at]), pa.array((at - words.first_word[doc]).astype(np.int32))],
                names=["row", "h1", "h2", "start"])
    return run


def _kept(window: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = Words(part.column("text"), NON_SPACE, lower=False)
            _, start, stop = _spans(part, words, k)
            long = stop - start >= window
            lists = part.column("starts").fill_null([])
            doc = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
            more = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + words.first_word[doc]
            gone = _marks(len(words.hash), np.concatenate([start[long], more]), np.concatenate([stop[long], more + window]))
            before = np.append(0, np.cumsum(gone))
            removed = before[words.first_word[1:]] - before[words.first_word[:-1]]
            texts = []
            body = words.data.tobytes()
            for i, n in enumerate(removed):
                a, b = words.first_word[i], words.first_word[i + 1]
                if n:
                    own = a + np.flatnonzero(~gone[a:b])
                    texts.append(b" ".join([body[x:y] for x, y in zip(words.start[own].tolist(), words.end[own].tolist())]))
                else:
                    texts.append(b" ".join(body[words.offsets[i]: words.offsets[i + 1]].split()))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(words.counts().astype(np.int64)), pa.array(removed.astype(np.int64)),
                 pa.array(texts, pa.binary()).cast(pa.string())], names=["id", "n_words", "n_removed", "kept_text"])
    return run


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window: int = WINDOW_WORDS, k: int = NODE_WORDS) -> DataFrame:
    """One row per input row: id, n_words, n_removed and kept_text (the kept words joined by one space).

    Words are what white space separates, compared as they are. A word goes if some window of `window`
    words over it also starts elsewhere, in the same text or another. Null texts have no words; texts
    shorter than a window keep all of theirs; rows that repeat an id are rows of their own, so their
    long passages repeat; null ids are kept. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("row", F.xxhash64("id", "text"))
    id_type = source.schema["id"].dataType.simpleString()
    nodes = source.select("row", "text").mapInArrow(_nodes(window, k), "row long, node long, path long, start int, stop int")
    repeated = (nodes.groupBy("node").agg(F.count("*").alias("seen"), F.min("path").alias("lo"), F.max("path").alias("hi"))
                .where("seen > 1").select("node", "seen", (F.col("lo") == F.col("hi")).alias("plain")))
    hits = (nodes.join(repeated, "node").groupBy("row")
            .agg(F.collect_set(F.struct("start", "stop", "plain", "seen")).alias("nodes")))
    marked = source.join(hits, "row", "left")
    # the id goes along so that both uses of the texts share one shuffle
    windows = (marked.select("id", "row", F.when(F.col("nodes").isNotNull(), F.col("text")).alias("text"), "nodes")
               .mapInArrow(_open_windows(window, k), "row long, h1 long, h2 long, start int"))
    again = windows.groupBy("h1", "h2").agg(F.count("*").alias("seen")).where("seen > 1").select("h1", "h2")
    starts = windows.join(again, ["h1", "h2"]).groupBy("row").agg(F.collect_set("start").alias("starts"))
    return (marked.join(starts, "row", "left").select("id", "text", "nodes", "starts")
            .mapInArrow(_kept(window, k), f"id {id_type}, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_col))
