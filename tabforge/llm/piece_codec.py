"""Encode texts into the pieces of a SentencePiece BPE model, and back, in vectorised rounds.

No piece holds a space mark after another character, so words are independent.
The new words of a slice become one flat array of symbols. In each round every
word finds its best-ranked neighbouring pair by a segmented minimum, merges it
from the left, and the array is compacted; words without a pair leave it. Words
met before in a task come from a bounded cache.

Where a merged piece can take part in a better-ranked merge, only its leftmost
place is merged in that round, so the order of merges, and with it the result,
is that of the one-at-a-time algorithm.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.flat import slices

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
RAW = 1 << 21  # symbols from here on are characters that are no pieces, by code point
NONE = np.int64(1 << 40)
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
CACHED_WORDS = 400_000


def gather(flat: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The variable-length entries `index` of a flat table one after another, and their lengths."""
    size = offsets[index + 1] - offsets[index]
    ends = np.cumsum(size)
    return flat[np.repeat(offsets[index] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)], size


def _table(entries: list) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([np.asarray(e) for e in entries]), np.append(0, np.cumsum([len(e) for e in entries])).astype(np.int64)


class PieceCodec:
    """BPE pieces with byte fallback; a space mark is put before each text, and white space is kept."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.end_id = model.eos_id()
        names = [model.id_to_piece(i) for i in range(size)]
        plain = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)) for i in range(size)]
        pieces = {w: i for i, w in enumerate(names) if plain[i]}
        if any(SPACE in w.lstrip(SPACE) for w in pieces):
            raise ValueError("a piece reaches over the start of a word; this codec merges words on their own")
        scores = np.array([-model.get_score(i) for i in range(size)])
        rank = np.unique(scores, return_inverse=True)[1]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        symbol = lambda w: pieces.get(w, RAW + ord(w) if len(w) == 1 else None)
        pairs, self.repeatable, near = {}, np.ones(size, bool), set()
        for w, i in pieces.items():
            for cut in range(1, len(w)):
                near.add(ord(w[cut - 1]) << 21 | ord(w[cut]))
                left, right = symbol(w[:cut]), symbol(w[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
                    for part in (left, right):
                        if part < RAW and rank[i] <= rank[part]:
                            self.repeatable[part] = False
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_piece = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.pair_rank = rank[self.pair_piece] << np.int64(21) | self.pair_piece
        self.neighbours = np.array(sorted(near), np.int64)
        self.of_char = np.arange(0x110000, dtype=np.int64) + RAW
        for w, i in pieces.items():
            if len(w) == 1:
                self.of_char[ord(w)] = i
        text = [w.replace(SPACE, " ").encode() if plain[i] else bytes([int(w[1:-1], 16)]) if model.is_byte(i) else b"" for i, w in enumerate(names)]
        if model.unk_id() >= 0:
            text[model.unk_id()] = " ⁇ ".encode()
        self.piece_bytes = _table([np.frombuffer(t, np.uint8) for t in text])
        self.begins_with_space = np.array([plain[i] and w.startswith(SPACE) for i, w in enumerate(names)])
        self._clear()

    def _clear(self) -> None:
        self.index: dict[str, int] = {}
        self.flat, self.offsets = np.array([self.end_id], np.int64), np.array([0, 1], np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and piece of each merged pair in one number; NONE if they don't merge."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_rank[at], NONE)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of words (with their space marks), flat, and the number of each."""
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        key = chars[:-1] << 21 | chars[1:]
        at = np.minimum(np.searchsorted(self.neighbours, key), len(self.neighbours) - 1)
        joined = np.append((self.neighbours[at] == key) & (word[1:] == word[:-1]), False)
        part = np.cumsum(np.append(True, ~joined[:-1])) - 1  # no piece reaches over these parts' ends
        symbols, order = self.of_char[chars], np.arange(len(chars))
        ranks = np.full(len(chars), NONE)
        inner = np.flatnonzero(joined)
        ranks[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        done = []
        while len(symbols):
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            size = np.diff(np.append(first, len(symbols)))
            best = np.minimum.reduceat(ranks, first)
            ready = np.repeat(best == NONE, size)
            if ready.any():
                done.append((order[ready], symbols[ready]))
                left = ~ready
                symbols, order, ranks, part = symbols[left], order[left], ranks[left], part[left]
                if not len(symbols):
                    break
                size, best = size[best != NONE], best[best != NONE]
            at = np.flatnonzero(ranks == np.repeat(best, size))
            run = np.append(True, np.diff(at) != 1)
            place = np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]
            leftmost = np.append(True, part[at][1:] != part[at][:-1])
            piece = ranks[at] & np.int64(RAW - 1)
            take = np.where(self.repeatable[piece], place % 2 == 0, leftmost)
            at, piece = at[take], piece[take]
            symbols[at] = piece
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            now = (np.cumsum(keep) - 1)[at]
            symbols, order, ranks, part = symbols[keep], order[keep], ranks[keep], part[keep]
            ranks[now] = NONE
            touched = np.concatenate([now, now[now > 0] - 1])
            touched = touched[touched + 1 < len(part)]
            touched = touched[part[touched] == part[touched + 1]]
            ranks[touched] = self._ranks(symbols[touched], symbols[touched + 1])
        order = np.concatenate([o for o, _ in done]) if done else np.zeros(0, np.int64)
        symbols = np.concatenate([s for _, s in done]) if done else order
        sort = np.argsort(order, kind="stable")
        symbols, word = symbols[sort], word[order[sort]]
        raw = np.flatnonzero(symbols >= RAW)
        if len(raw):
            text = [self.byte_ids[list(chr(c - RAW).encode("utf-8", "surrogatepass"))] for c in symbols[raw].tolist()]
            size = np.ones(len(symbols), np.int64)
            size[raw] = [len(t) for t in text]
            places = np.repeat(size > 1, size) | np.repeat(symbols >= RAW, size)
            symbols, word = np.repeat(symbols, size), np.repeat(word, size)
            symbols[places] = np.concatenate(text)
        return symbols, np.bincount(word, minlength=len(words))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, flat, each text closed by the end id, and the number of each."""
        if len(self.index) > CACHED_WORDS:
            self._clear()
        split = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = list({w for words in split for w in words if w not in self.index})
        if new:
            ids, size = self.merge(new)
            self.index.update(zip(new, range(len(self.offsets) - 1, len(self.offsets) - 1 + len(new))))
            self.flat = np.concatenate([self.flat, ids])
            self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(size)])
        get = self.index.__getitem__
        at = np.array([i for words in split for i in (*map(get, words), 0)], np.int64)
        ids, size = gather(self.flat, self.offsets, at)
        ends = np.cumsum([len(words) + 1 for words in split]) if split else []
        total = np.append(0, np.cumsum(size))[np.append(0, ends).astype(np.int64)]
        return ids, np.diff(total)

    def decode(self, ids: np.ndarray, size: np.ndarray) -> list[bytes]:
        """UTF-8 text of each run of ids: pieces joined, without the mark put before the text."""
        data, lengths = gather(*self.piece_bytes, ids)
        ends = np.append(0, np.cumsum(size))
        cut = np.append(0, np.cumsum(lengths))[ends]
        has = size > 0
        skip = np.zeros(len(size), np.int64)
        skip[has] = self.begins_with_space[ids[ends[:-1][has]]]
        body = data.tobytes()
        return [body[a:b] for a, b in zip((cut[:-1] + skip).tolist(), cut[1:].tolist())]


@cache
def codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def _round_trip(model_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_file)
        for part in slices(batches, "text"):
            ids, size = own.encode(part.column("text").to_pylist())
            texts = own.decode(ids, size)
            offsets = pa.array(np.append(0, np.cumsum(size)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32))), pa.array(texts, pa.binary()).cast(pa.string())],
                names=["id", "ids", "decoded"])
    return run


def default_model() -> str:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model_file: str | None = None) -> DataFrame:
    """One row per input row: id, ids (array<int>, closed by the end id) and decoded (the text that the ids give back).

    Whole texts are encoded, without sampling. A null or empty text gives the end id alone and decodes to an
    empty text. Repeated rows and null ids stay as they are; other columns are ignored. The model file must be
    at the same path on every executor.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(_round_trip(model_file or default_model()), f"id {kind}, ids array<int>, decoded string")
            .withColumnRenamed("id", id_col))
