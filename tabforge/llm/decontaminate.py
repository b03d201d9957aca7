"""Find benchmark items inside training texts, also edited or paraphrased ones.

Seeds are two or three neighbouring words of an item. In a text, one other word may
stand between them. An edit destroys a known number of seeds at a known cost to the
score, so a passage that reaches the score limit holds at least one of the item's
rarest seeds; how many to search follows from the limit and the item's length. Common
phrases are thus left out where that loses nothing. Passages that share a searched seed
are aligned with the item word by word (Smith-Waterman), and the score is the aligned
share of the item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.llm.flat import WORD_BASE, Words, checkpointed, mix, signed, slices

# Where the words of a seed may stand in a text, by the number of its words; first without words between them.
PLACES = {2: ((0, 1), (0, 2)), 3: ((0, 1, 2), (0, 1, 3), (0, 2, 3), (0, 2, 4))}
MIN_WORDS = 4
MISS = 0.5  # cost of a replaced, added or left-out word; an equal word gives 1
MIN_SCORE = 0.6
FILTER_BITS = 26
CELLS = 1 << 20  # of the alignments computed at a time


def lost_seeds(n_words: np.ndarray, length: int, min_score: float) -> np.ndarray:
    """Most seeds of an item that edits can destroy while its score stays at `min_score` or more.

    A replaced or left-out word costs 1 + MISS and destroys `length` seeds, two words added in one place cost
    2 * MISS and destroy length - 1, and a word cut off at either end costs 1 and destroys one.
    """
    worst = max(length / (1 + MISS), (length - 1) / (2 * MISS), 1)
    return np.floor((1 - min_score) * n_words * worst + 1e-9).astype(np.int64)


def _seeds(words: Words, places: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the words at `places` from each word on, and whether they lie in one text."""
    n = max(0, len(words.hash) - places[-1])
    seed = np.zeros(n, np.uint64)
    for place in places:
        seed = mix(seed * np.uint64(WORD_BASE) + words.hash[place: place + n])
    return seed, words.doc[places[-1]:] == words.doc[:n]


def _item_seeds(min_score: float):
    """All seeds of each item, and how many of the rarest must be searched."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = Words(part.column("text"))
            size = words.counts()
            long = size - 2 - lost_seeds(size, 3, min_score) > 0  # one seed of three words is left at least
            for length, chosen in ((2, ~long & (size >= MIN_WORDS)), (3, long & (size >= MIN_WORDS))):
                seed, within = _seeds(words, PLACES[length][0])
                at = np.flatnonzero(within & chosen[words.doc[: len(seed)]])
                doc = words.doc[at]
                yield pa.RecordBatch.from_arrays(
                    [part.column("item").take(pa.array(doc)), signed(seed[at]), pa.array(size[doc]), pa.array(np.full(len(at), length)),
                     pa.array(lost_seeds(size[doc], length, min_score) + 1)], names=["item", "seed", "n_words", "length", "searched"])
    return run


def _filter(seeds: DataFrame) -> np.ndarray:
    """One bit for each value of a seed's lowest bits: 8 MB, however large the benchmark."""
    slot = F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1)
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    for word, mask in seeds.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(seed & 63)))")).toLocalIterator():
        bits[word] = np.uint64(mask & 0xFFFFFFFFFFFFFFFF)
    return bits


def _places_of_seeds(words: Words, bits: np.ndarray, lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Word and hash of each seed that passes the filter."""
    found = []
    for places in (x for length in lengths for x in PLACES[length]):
        seed, within = _seeds(words, places)
        slot = seed & np.uint64((1 << FILTER_BITS) - 1)
        at = np.flatnonzero(within & ((bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1)).astype(bool))
        found.append((at, seed[at]))
    at, seed = zip(*found)
    return np.concatenate(at), np.concatenate(seed)


def _seed_counts(bits: np.ndarray, lengths: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            seed, n = np.unique(_places_of_seeds(Words(part.column("text")), bits, lengths)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([signed(seed), pa.array(n)], names=["seed", "n"])
    return run


def _passages(bits: np.ndarray, lengths: list[int], longest: int):
    """Overlapping passages with the seeds in them; a stretch of `longest` words lies whole in one of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = Words(part.column("text"))
            at, seed = _places_of_seeds(words, bits, lengths)
            if not len(at):
                continue
            doc = words.doc[at]
            block = (at - words.first_word[doc]) // longest
            doc, block, seed = (np.concatenate(x) for x in ((doc, doc[block > 0]), (block, block[block > 0] - 1), (seed, seed[block > 0])))
            order = np.lexsort((seed, block, doc))
            doc, block, seed = doc[order], block[order], seed[order]
            new = np.append(True, (np.diff(doc) != 0) | (np.diff(block) != 0) | (seed[1:] != seed[:-1]))
            doc, block, seed = doc[new], block[new], seed[new]
            first = np.flatnonzero(np.append(True, (np.diff(doc) != 0) | (np.diff(block) != 0)))
            doc, block = doc[first], block[first]
            begin = words.first_word[doc] + block * longest
            end = np.minimum(begin + 2 * longest, words.first_word[doc + 1])
            body = words.data.tobytes()
            text = [body[a:b] for a, b in zip(words.start[begin].tolist(), words.end[end - 1].tolist())]
            offsets = pa.array(np.append(first, len(seed)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column("row").take(pa.array(doc)), part.column("id").take(pa.array(doc)), pa.array(block.astype(np.int32)),
                 pa.array(text, pa.binary()).cast(pa.string()), pa.ListArray.from_arrays(offsets, signed(seed))],
                names=["row", "id", "block", "passage", "seeds"])
    return run


def _padded(words: Words) -> tuple[np.ndarray, np.ndarray]:
    size = words.counts()
    out = np.zeros((words.n, max(1, size.max(initial=0))), np.uint64)
    out[words.doc, np.arange(len(words.hash)) - words.first_word[words.doc]] = words.hash
    return out, size


def align(items: pa.Array, passages: pa.Array) -> np.ndarray:
    """Best local alignment of each item with its passage, as a share of the item's words."""
    (item, size), (passage, _) = _padded(Words(items)), _padded(Words(passages))
    cost = MISS * np.arange(passage.shape[1] + 1, dtype=np.float32)
    row, best = np.zeros((len(item), passage.shape[1] + 1), np.float32), np.zeros(len(item), np.float32)
    for i in range(item.shape[1]):
        there = i < size
        equal = (passage == item[:, i: i + 1]) & there[:, None]
        new = np.maximum(row - np.float32(MISS), 0)
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + np.where(equal, np.float32(1), np.float32(-MISS)))
        row = np.maximum.accumulate(new + cost, axis=1) - cost  # words added in the passage
        best = np.where(there, np.maximum(best, row.max(axis=1)), best)
    return best / np.maximum(size, 1)


def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of like size are aligned together, so that short ones are not padded to the longest."""
    for batch in batches:
        size = pc.binary_length(batch.column("passage")).to_numpy(zero_copy_only=False)
        order = np.argsort(size, kind="stable")
        at = 0
        while at < len(order):
            # a passage has no more words than half its bytes, rounded up
            fit = np.arange(1, len(order) - at + 1) * (size[order[at:]] // 2 + 1) <= CELLS
            part = batch.take(pa.array(order[at: at + max(1, int(fit.sum()))]))
            score = align(part.column("item_text"), part.column("passage")).astype(np.float64)
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("item"), pa.array(score)], names=["id", "item", "score"])
            at += part.num_rows


def leaked_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """One row per text id and benchmark item found in it: id, item, score (0 to 1, the aligned share of the item).

    Every text and item whose best alignment reaches `min_score`, 0.6 at least, is found. Words are runs of ASCII
    letters, digits and non-ASCII characters, A-Z lower-cased. Items under four words cannot be told from ordinary
    text and are left out, as are null texts on either side. Equal items are each returned; repeated rows and null
    ids give one row per id and item. Other columns are ignored.
    """
    if min_score < 0.6:
        raise ValueError("below a score of 0.6, short items may keep no seed to find them by")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    source = source.withColumn("row", F.xxhash64("id", "text"))
    kind, item_kind = source.schema["id"].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    same = items.groupBy("text").agg(F.xxhash64("text").alias("item"))
    seeds = checkpointed(same.select("item", "text").mapInArrow(_item_seeds(min_score), "item long, seed long, n_words long, length long, searched long"))
    longest, lengths = seeds.agg(F.max("n_words"), F.collect_set("length")).first()
    empty = source.sparkSession.createDataFrame([], f"id {kind}, item {item_kind}, score double")
    if longest is None:
        return empty.toDF(id_col, item_col, "score")
    lengths = sorted(lengths)
    counts = source.select("text").mapInArrow(_seed_counts(_filter(seeds), lengths), "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
    rarest = F.row_number().over(Window.partitionBy("item").orderBy(F.coalesce("n", F.lit(0)), "seed"))
    searched = checkpointed(seeds.join(counts, "seed", "left").withColumn("rank", rarest).where("rank <= searched").select("seed", "item").distinct())
    reach = max(16, int(longest * (1 + (1 - min_score) / MISS)) + 1)  # words of the longest alignment, with all that may be added
    passages = checkpointed(source.mapInArrow(_passages(_filter(searched), lengths, reach), f"row long, id {kind}, block int, passage string, seeds array<long>"))
    found = passages.select("row", "block", F.explode("seeds").alias("seed"))
    pairs = found.join(searched, "seed").select("row", "block", "item").distinct()
    texts = same.select("item", F.col("text").alias("item_text"))
    scored = (pairs.join(passages.drop("seeds").dropDuplicates(["row", "block"]), ["row", "block"]).join(texts, "item")
              .select("id", "item", "item_text", "passage").mapInArrow(_scores, f"id {kind}, item long, score double"))
    best = scored.where(F.col("score") >= min_score).groupBy("id", "item").agg(F.max("score").alias("score"))
    names = items.select(F.col("item").alias("name"), F.xxhash64("text").alias("item"))
    return best.join(names, "item").select(F.col("id").alias(id_col), F.col("name").alias(item_col), "score")
