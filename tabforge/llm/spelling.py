"""Group spelling variants: words of a corpus that differ by one letter, and the form that each is a variant of.

Near words are found through an index of variable-length grams. A gram starts at every position of a
word (with marks for its start and end) and grows until few words hold it, it reaches a longest size or the
word ends; frequent short grams never become index entries where a longer one can. How a gram grows depends
on its own characters only, so one edit changes no gram but those that cover it. Each word is indexed by its
rarest grams, as many as it takes for no position to lie in all of them. Of two near words, one of these
grams stays whole and is an entry of both, since the order of rareness is the same for all words. It stands
at the same place or one further. Pairs that share an entry are verified.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.flat import Words, checkpointed, slices

LONGEST = 5  # characters of a gram; in a word of so many letters or more, every edit leaves a gram untouched
FREQUENT = 300  # a gram is frequent if more than one word in so many holds it; bounds the gram dictionary, too
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), 0xC3]] = True
CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    CRC = np.where(CRC & 1, (CRC >> 1) ^ np.uint32(0xEDB88320), CRC >> 1)


def letter_bytes(data: np.ndarray) -> np.ndarray:
    """Bytes of the letters A-Z, a-z and U+00C0 to U+00FF in UTF-8 text."""
    inside = LETTERS[data]
    inside[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0xC0)
    return inside


def keyed_crc(words: Words, keys: list) -> np.ndarray:
    """crc32 of '<key of the text>:<word>' for every word."""
    state = np.array([zlib.crc32(f"{k}:".encode()) for k in keys], np.uint32)[words.doc] ^ np.uint32(0xFFFFFFFF)
    size = words.end - words.start
    order = np.argsort(-size, kind="stable")
    longer = len(size) - np.searchsorted(np.sort(size), np.arange(65), "right")  # words of more than j bytes
    start, crc = words.start[order], state[order]
    for j in range(64):
        part = crc[: longer[j]]
        crc[: longer[j]] = CRC[(part ^ words.data[start[: longer[j]] + j]) & 255] ^ (part >> np.uint32(8))
    for i in range(longer[64]):
        rest = words.data[start[i] + 64: words.end[order[i]]].tobytes()
        crc[i] = zlib.crc32(rest, int(crc[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    state[order] = crc
    return state ^ np.uint32(0xFFFFFFFF)


def _count(misprints: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = Words(part.column("text"), letter_bytes)
            usual = np.ones(len(words.start), bool)
            if misprints:
                crc = keyed_crc(words, part.column("id").to_pylist())
                usual = crc % misprints != 0
                cut = Counter()
                for i in np.flatnonzero(~usual):
                    word = words.text(i)
                    at = int(crc[i]) % len(word)
                    cut[word[:at] + word[at + 1:]] += 1
                yield pa.RecordBatch.from_arrays([pa.array(list(cut), pa.string()), pa.array(list(cut.values()), pa.int64())], names=["word", "n"])
            found = np.flatnonzero(usual)
            _, first, n = np.unique(words.hash[found], return_index=True, return_counts=True)
            start, size = words.start[found[first]], (words.end - words.start)[found[first]]
            ends = np.append(0, np.cumsum(size))
            text = words.data[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
            strings = pa.StringArray.from_buffers(len(size), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text.tobytes()))
            yield pa.RecordBatch.from_arrays([strings, pa.array(n)], names=["word", "n"])
    return run


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", misprints: int | None = None) -> DataFrame:
    """(word, n) of all runs of letters (A-Z, a-z, U+00C0 to U+00FF), A-Z lower-cased.

    `misprints` plants errors to find again: where it divides the crc32 of '<id>:<word>', the word loses the
    letter at that crc modulo its length. A null id is written None there.
    """
    source = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(_count(misprints), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = Counter()
        for word in batch.column("word").to_pylist():
            word = f"^{word}$"
            found.update({word[p: p + k] for k in range(2, LONGEST) for p in range(len(word) - k + 1)})
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["gram", "n"])


def split_grams(word: str, frequent: dict[str, int]) -> list[tuple[str, int]]:
    """(gram, position) from every position of the marked word: the shortest one that isn't frequent."""
    word, grams = f"^{word}$", []
    for p in range(len(word) - 1):
        end = p + 2
        while end < len(word) and end - p < LONGEST and word[p:end] in frequent:
            end += 1
        grams.append((word[p:end], p))
    return grams


def entries(word: str, frequent: dict[str, int]) -> list[tuple[str, int]]:
    """The rarest grams of a word, as many as it takes for no single edit to change them all."""
    grams = split_grams(word, frequent)
    grams.sort(key=lambda g: (frequent.get(g[0], 0), len(g[0]), g))
    first, last = 1, len(word)  # letters that all grams so far cover
    for i, (gram, p) in enumerate(grams):
        first, last = max(first, p), min(last, p + len(gram) - 1)
        if first > last:
            return grams[: i + 1]
    return grams


def _index(frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for word in batch.column("word").to_pylist():
                letters = 0
                for c in word:
                    letters |= 1 << (ord(c) % 63)
                found += [(word, letters, g, p, len(word)) for g, p in entries(word, frequent.value)]
            columns = zip(*found) if found else [[]] * 5
            kinds = (pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["word", "letters", "gram", "at", "size"])
    return run


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct words that one inserted, deleted or replaced character tells apart, each once.

    Words must have LONGEST characters or more. The frequent grams go to every task: they are at most
    FREQUENT times the mean length of a word for each gram length.
    """
    total = words.count()
    counts = words.mapInArrow(_gram_counts, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    frequent = {r["gram"]: r["n"] for r in counts.where(F.col("n") > total / FREQUENT).toLocalIterator()}
    index = checkpointed(words.select("word").mapInArrow(_index(words.sparkSession.sparkContext.broadcast(frequent)),
                                                         "word string, letters long, gram string, at int, size int"))
    key = lambda size, at: F.xxhash64("gram", size, at)
    same, at, longer = F.col("size"), F.col("at"), F.col("size") + 1
    left = index.select(F.col("word").alias("a"), F.col("letters").alias("letters_a"), same.alias("size_a"),
                        F.explode(F.array(key(same, at), key(longer, at), key(longer, at + 1))).alias("key"))
    right = index.select(F.col("word").alias("b"), F.col("letters").alias("letters_b"), same.alias("size_b"), key(same, at).alias("key"))
    pairs = left.join(right, "key").where((F.col("size_a") < F.col("size_b")) | (F.col("a") < F.col("b")))
    pairs = pairs.where(F.bit_count(F.col("letters_a").bitwiseXOR(F.col("letters_b"))) <= 2)  # one edit changes two letters at most
    return pairs.where(F.levenshtein("a", "b", 1) == 1).select("a", "b").distinct()


def spelling_variants(counts: DataFrame, min_size: int = LONGEST, min_n: int = 3, factor: int = 2) -> DataFrame:
    """(word, n, form, form_n, n_near, root) of all words (word, n) of min_size characters and min_n occurrences or more.

    A word's form is its near word with the largest n (ties: first in code-point order), if that is at least
    `factor` times its own n, else null; root follows the forms to the last one, and is the word itself without
    a form. n_near counts the near words. Words must be distinct; other columns are ignored.
    """
    if min_size < LONGEST or factor < 2:
        raise ValueError(f"words need {LONGEST} characters, and forms twice the occurrences")
    words = checkpointed(counts.where((F.char_length("word") >= min_size) & (F.col("n") >= min_n)).select("word", "n"))
    pairs = checkpointed(near_words(words))
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    sized = both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = sized.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best"))
    table = words.join(best, "word", "left")
    own: Column = -F.col("best.less") >= factor * F.col("n")
    table = checkpointed(table.select("word", "n", F.when(own, F.col("best.near")).alias("form"), F.when(own, -F.col("best.less")).alias("form_n"),
                                      F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")))
    # n at least doubles with each step, so a way has at most log2(largest n) steps; every turn doubles what is followed
    roots = table.where("form is not null").select("word", F.col("form").alias("root"))
    steps = (words.agg(F.max("n")).first()[0] or 1).bit_length()
    for _ in range(steps.bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = checkpointed(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return table.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
