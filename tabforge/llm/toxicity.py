"""Toxicity scores from a gapped string kernel and a linear support vector machine.

Two strings are alike if they share letter subsequences; a subsequence counts less
the further its letters are spread, so "m.o-ron" stays close to "moron". The
kernel is approximated on landmark strings (Nystroem). Because the kernel is a
sum over subsequences, the trained machine folds into one table with a weight for
every subsequence, and scoring a word reads that table a few dozen times.

Labels belong to whole texts, but a text is toxic for a few of its words. From the
labelled texts, the words that never occur in clean ones and together explain the
most toxic ones are the positive examples; the other words of clean texts are the
negative ones. A text scores as its worst word does.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.flat import NON_SPACE, Words, slices

ORDER = 4  # letters of a subsequence
SPREAD = 6  # and the most places that it may span
DECAY = 0.7  # weight of each skipped place
LANDMARKS = 256  # half of them toxic
NARROW, WIDTH = 12, 24  # strings over WIDTH letters are read in overlapping parts
CLASSES = 32
GAP = 31
NEGATIVES = 4_000  # clean words to start from, and hardest ones added in each round
MINING_ROUNDS = 3
SURE_TEXTS = 4  # toxic texts that make a word a positive example if no clean text has it
TRAIN_TEXTS = 1500  # of each label, at most
TRAIN_CHARS = 2500  # and no longer than this
CUT = 0.7

# Letters are 0..25, digits 26, second bytes of accented letters 27..30; all else is skipped.
CODES = np.full(256, GAP, np.uint8)
CODES[97:123] = np.arange(26)
CODES[48:58] = 26
CODES[128:192] = 27 + np.arange(64) % 4

LETTERS = CODES != GAP
LETTERS[65:91] = True
OFFSETS = [c for c in combinations(range(1, SPREAD), ORDER - 1)]


def strings(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Letter codes of the different strings of a slice; for each use of one, its text and the string's row.

    Strings are white-space separated words, and runs of single characters ("m o r o n") as a whole.
    """
    start, end, doc = words.start, words.end, words.doc
    if not len(start):
        return
    _, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
    single = np.append(np.append(False, (end - start == 1)), False)
    opens, closes = np.flatnonzero(~single[:-1] & single[1:]), np.flatnonzero(single[:-1] & ~single[1:]) - 1
    run = closes - opens >= ORDER - 1
    opens, closes = opens[run], closes[run]
    codes = CODES[words.data]
    letter = codes != GAP
    at = np.append(0, np.cumsum(letter))
    codes = np.append(codes[letter], np.full(WIDTH, GAP, np.uint8))
    a, b = at[np.concatenate([start[first], start[opens]])], at[np.concatenate([end[first], end[closes]])]
    which, doc = np.concatenate([which, np.arange(len(first), len(a))]), np.concatenate([doc, doc[opens]])
    size = b - a
    for low, width in ((ORDER, NARROW), (NARROW + 1, WIDTH)):
        rows = np.flatnonzero((size >= low) & ((size <= width) | (width == WIDTH)))
        if not len(rows):
            continue
        parts = np.maximum(1, -(-(size[rows] - width) // (WIDTH // 2)) + 1)
        owner = np.repeat(rows, parts)
        begin = a[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * (WIDTH // 2)
        place = begin[:, None] + np.arange(width)
        own = np.where(place < b[owner][:, None], codes[np.minimum(place, len(codes) - 1)], np.uint8(GAP))
        head = np.full(len(a), -1)
        head[rows] = np.cumsum(parts) - parts
        used = head[which] >= 0
        count = np.zeros(len(a), np.int64)
        count[rows] = np.arange(len(rows))
        yield own, np.cumsum(parts) - parts, np.stack([doc[used], count[which[used]]])


def subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern of gaps, the subsequence from every place (as a number), whether it is whole, and its weight."""
    width = codes.shape[1]
    padded = np.pad(codes, ((0, 0), (0, SPREAD)), constant_values=GAP)
    there = padded != GAP
    padded = padded.astype(np.int32)
    for offsets in OFFSETS:
        key, whole = padded[:, :width], there[:, :width]
        for o in offsets:
            key, whole = (key << 5) | padded[:, o: o + width], whole & there[:, o: o + width]
        yield key, whole, DECAY ** (offsets[-1] - ORDER + 1)


@dataclass
class Kernel:
    """A trained machine: a weight for every subsequence."""

    table: np.ndarray  # by subsequence, 0 where a letter is missing
    bias: float = 0.0
    cut: float = 0.0
    slope: float = 1.0

    def words(self, codes: np.ndarray) -> np.ndarray:
        total, norm = np.zeros(len(codes), np.float32), np.full(len(codes), 1e-9, np.float32)
        for key, whole, weight in subsequences(codes):
            total += np.float32(weight) * self.table[key].sum(axis=1)
            norm += np.float32(weight * weight) * whole.sum(axis=1)
        return total / np.sqrt(norm) + np.float32(self.bias)

    def texts(self, words: Words) -> np.ndarray:
        """The worst word's value of each text; the lowest value, -1.5, where there is none."""
        out = np.full(words.n, -1.5)
        for codes, heads, (doc, row) in strings(words):
            np.maximum.at(out, doc, np.maximum.reduceat(self.words(codes), heads)[row])
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        value = self.texts(Words(texts, NON_SPACE, hashed=LETTERS))
        return 1 / (1 + np.exp(-np.clip(self.slope * (value - self.cut), -30, 30) - np.log(CUT / (1 - CUT))))


def _features(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalised subsequence weights as (row, subsequence, weight)."""
    row, key, weight = [], [], []
    for keys, whole, w in subsequences(codes):
        r, c = np.nonzero(whole)
        row.append(r), key.append(keys[r, c]), weight.append(np.full(len(r), w))
    row, key, weight = map(np.concatenate, (row, key, weight))
    norm = np.sqrt(np.bincount(row, weight ** 2, minlength=len(codes)) + 1e-9)
    return row, key, weight / norm[row]


def _word_codes(words: list[str]) -> np.ndarray:
    out = np.full((len(words), WIDTH), GAP, np.uint8)
    for i, w in enumerate(words):
        own = CODES[list(w.encode())]
        own = own[own != GAP][:WIDTH]
        out[i, : len(own)] = own
    return out


# Lower-cases A-Z and drops what the kernel skips, so that a word is the same before a comma.
LETTERS_ONLY = {c: None for c in range(33, 128) if not chr(c).isalnum()} | {c: c + 32 for c in range(65, 91)}


def _fit(positive: dict[str, int], negative: list[str]) -> Kernel:
    """A support vector machine on Nystroem features of single words, folded into a table."""
    words = [*positive, *negative]
    y = np.where(np.arange(len(words)) < len(positive), 1.0, -1.0)
    share = np.concatenate([np.array(list(positive.values()), float), np.ones(len(negative))])
    cost = np.where(y > 0, share / share[y > 0].sum(), 10 / len(negative)) * 1000
    marks = [*list(positive)[: LANDMARKS // 2], *negative[-(LANDMARKS // 2):]]
    row, key, weight = _features(_word_codes(marks))
    used, column = np.unique(key, return_inverse=True)
    mark = np.zeros((len(used) + 1, len(marks)))
    np.add.at(mark, (column, row), weight)
    place = np.full(CLASSES ** ORDER, len(used), np.int64)
    place[used] = np.arange(len(used))
    similar = np.zeros((len(words), len(marks)))
    codes = _word_codes(words)
    for at in range(0, len(words), 250):
        row, key, weight = _features(codes[at: at + 250])
        hit = np.flatnonzero(place[key] < len(used))
        hit = hit[np.argsort(row[hit], kind="stable")]
        if len(hit):
            first = np.flatnonzero(np.append(True, np.diff(row[hit]) != 0))
            similar[at + row[hit[first]]] = np.add.reduceat(weight[hit, None] * mark[place[key[hit]]], first)
    value, vector = np.linalg.eigh(mark.T @ mark)
    root = vector[:, value > 1e-6] / np.sqrt(value[value > 1e-6])
    x = np.column_stack([similar @ root, np.ones(len(words))])
    solution, active = np.zeros(x.shape[1]), np.ones(len(words), bool)
    for _ in range(50):  # Newton steps for the squared hinge loss
        xa = x[active] * cost[active, None]
        solution = np.linalg.solve(xa.T @ x[active] + np.eye(x.shape[1]) * 0.1, xa.T @ y[active])
        now = y * (x @ solution) < 1
        if (now == active).all():
            break
        active = now
    table = np.zeros(CLASSES ** ORDER, np.float32)
    table[used] = mark[:-1] @ (root @ solution[:-1])
    return Kernel(table, float(solution[-1]))


def _different(sets: list[set[str]]) -> list[set[str]]:
    """The word sets without near copies of earlier ones, whose common words would all look toxic."""
    seen: dict[tuple[int, int], list[int]] = {}
    out = []
    for i, s in enumerate(sets):
        marks = [(seed, min((crc32(w.encode(), seed) for w in s), default=0)) for seed in range(6)]
        if max(Counter(j for m in marks for j in seen.get(m, [])).values(), default=0) < 3:
            out.append(s)
            for m in marks:
                seen.setdefault(m, []).append(i)
    return out


def train(texts: list[str], toxic: np.ndarray) -> Kernel:
    """Fit the machine on labelled texts; toxic holds 0 or 1 for each."""
    sets = [set(t.translate(LETTERS_ONLY).split()) for t in texts]
    clean = Counter(w for s, y in zip(sets, toxic) if not y for w in s)
    left = [{w for w in s if w not in clean and len(w) >= ORDER} for s in _different([s for s, y in zip(sets, toxic) if y])]
    counts = Counter(w for s in left for w in s)
    surely = max(SURE_TEXTS, round(len(left) * 0.01))
    positive = {w: n for w, n in counts.items() if n >= surely}
    left = [s for s in left if not s & positive.keys()]
    counts = Counter(w for s in left for w in s)
    while counts:  # the word that explains most of the toxic texts that no word explains yet
        word, n = max(counts.items(), key=lambda x: (x[1], x[0]))
        if n < max(3, surely // 2):
            break
        positive[word] = n
        for s in [s for s in left if word in s]:
            counts.subtract(s)
        left = [s for s in left if word not in s]
        counts = +counts
    if not positive or not clean:
        return Kernel(np.zeros(CLASSES ** ORDER, np.float32), bias=-1.0)
    positive = dict(sorted(positive.items(), key=lambda x: (-x[1], x[0])))  # the first ones are landmarks; sets have no fixed order
    known = sorted(clean, key=lambda w: (-clean[w], w))
    codes = _word_codes(known)
    negative = np.arange(min(len(known), NEGATIVES))
    for _ in range(MINING_ROUNDS):
        machine = _fit(positive, [known[i] for i in negative])
        value = np.concatenate([machine.words(codes[i: i + 10_000]) for i in range(0, len(codes), 10_000)])
        worst = np.argsort(-value, kind="stable")[:NEGATIVES]
        negative = np.union1d(negative, worst)
    value = np.concatenate([machine.texts(Words(pa.array(texts[i: i + 200]), NON_SPACE, hashed=LETTERS)) for i in range(0, len(texts), 200)])
    machine.cut, machine.slope = _cut(value, np.asarray(toxic, bool))
    return machine


def _cut(value: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """The middle of the widest gap among the cuts with the fewest errors, and a slope that fits the gap."""
    order = np.argsort(value)
    v, y = value[order], toxic[order]
    errors = np.append(0, np.cumsum(y)) + (~y).sum() - np.append(0, np.cumsum(~y))
    edges = np.concatenate([[v[0] - 1], v, [v[-1] + 1]])
    gap = np.where(errors == errors.min(), np.diff(edges), -1)
    i = int(np.argmax(gap))
    return float((edges[i] + edges[i + 1]) / 2), float(4 / max(gap[i], 0.2))


def _score(machine: Kernel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(machine.scores(part.column("text")))], names=["id", "score"])
    return run


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 texts: int = TRAIN_TEXTS, chars: int = TRAIN_CHARS) -> Kernel:
    """Train on labelled texts: `texts` of each label at most, picked by a hash of the text, none over `chars` characters.

    The sample is bounded so that it fits on one machine. Rows without a text or a label are not used. Without
    toxic or without clean examples, every text scores low.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text").between(1, chars))
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)").dropDuplicates(["id"])
    known = source.join(marks, "id").select("text", "label", F.xxhash64("text").alias("order")).dropDuplicates(["text", "label"])
    rows = [r for y in (0, 1) for r in known.where(F.col("label") == y).orderBy("order", "text").limit(texts).collect()]
    return train([r.text for r in rows], np.array([r.label for r in rows], int))


def score_toxicity(docs: DataFrame, machine: Kernel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, score (0 to 1, higher for toxic) and predicted (1 from a score of 0.7).

    Whole texts are scored. Null and empty texts score low, equal texts equally; null ids stay. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(_score(machine), f"id {kind}, score double")
            .select(F.col("id").alias(id_col), "score", (F.col("score") >= CUT).cast("int").alias("predicted")))
