"""Find licence wording by matching marked-up templates.

A template is plain wording with marks: [words] may be left out, and {n} stands for
up to n words of any kind, such as a version or a holder's name. Each template is
compiled to an automaton over words. A text is accepted where all mandatory words
stand exactly as written.

Templates begin with two mandatory words, whose hashes find the places where their
automata start.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.flat import Words, slices

# Short phrases that name a licence: label, wording.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)
# Notices and the openings of whole licence texts: label, template.
NOTICES = (
    ("apache-notice", "licensed under the apache license version {3}"),
    ("bsd-text", "redistribution and use in source and binary forms with or without modification are permitted [provided that the following conditions are met]"),
    ("cc-notice", "licensed under [a] [the] [creative commons] cc by [nc] [sa] [nd] {2}"),
    ("gpl-notice", "licensed under the [terms of the] [gnu] general public license [as published by the free software foundation] [either] version {1}"),
    ("gpl-notice", "free software you can redistribute it and or modify it under the terms of the gnu [lesser] [affero] general public license"),
    ("mit-notice", "released under the mit license"),
    ("mit-notice", "licensed under the mit license"),
    ("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-notice", "subject to the terms of the mozilla public license [v] {2}"),
)


@dataclass(frozen=True)
class Automaton:
    """States in a row: state i goes on by its word (None: any word), or skips to a later state at no cost."""

    label: str
    words: tuple[str | None, ...]
    skips: tuple[tuple[int, ...], ...]
    mandatory: int

    def reach(self, states: set[int]) -> set[int]:
        todo, out = list(states), set()
        while todo:
            s = todo.pop()
            if s not in out:
                out.add(s)
                todo += self.skips[s] if s < len(self.skips) else ()
        return out

    def longest(self, word_at, start: int, stop: int) -> int | None:
        """End of the longest accepted run of words from start on, or None."""
        states, best = self.reach({0}), None
        for i in range(start, stop + 1):
            if len(self.words) in states:
                best = i
            if i == stop or not states:
                break
            word = word_at(i)
            states = self.reach({s + 1 for s in states if s < len(self.words) and self.words[s] in (None, word)})
        return best


def compile_template(label: str, template: str) -> Automaton:
    words: list[str | None] = []
    skips: list[tuple[int, ...]] = []
    mandatory = 0
    for optional, most, plain in re.findall(r"\[([^\]]*)\]|\{(\d+)\}|([^\s\[\]{}]+)", template):
        part = optional.split() if optional else [None] * int(most) if most else [plain]
        end = len(words) + len(part)
        for i, word in enumerate(part):
            words.append(word)
            skips.append((end,) if most or (optional and i == 0) else ())
        mandatory += bool(plain)
    if len(words) < 2 or None in words[:2] or skips[0] or skips[1]:
        raise ValueError(f"a template must begin with two mandatory words: {template!r}")
    return Automaton(label, tuple(words), tuple(skips), mandatory)


def _matches(automata: list[Automaton]):
    heads = Words(pa.array([" ".join(a.words[:2]) for a in automata])).hash.reshape(-1, 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = Words(part.column("text"))
            found = []
            same = words.doc[1:] == words.doc[:-1]
            for k, (first, second) in enumerate(heads):
                at = np.flatnonzero(words.hash == first)
                at = at[at < len(same)]
                for i in at[same[at] & (words.hash[np.minimum(at + 1, len(words.hash) - 1)] == second)].tolist():
                    doc = words.doc[i]
                    end = automata[k].longest(words.text, i, words.first_word[doc + 1])
                    if end is not None:
                        found.append((doc, i - words.first_word[doc], end - words.first_word[doc], k))
            found = np.array(sorted(found), np.int64).reshape(-1, 4)
            offsets = pa.array(np.searchsorted(found[:, 0], np.arange(part.num_rows + 1)).astype(np.int32))
            places = pa.StructArray.from_arrays(
                [pa.array([automata[k].label for k in found[:, 3]], pa.string()), pa.array(found[:, 3].astype(np.int32)),
                 pa.array(found[:, 1]), pa.array(found[:, 2]), pa.array([automata[k].mandatory for k in found[:, 3]], pa.int32())],
                names=["label", "template", "start", "stop", "mandatory"])
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(words.counts().astype(np.int64)), pa.ListArray.from_arrays(offsets, places)],
                                             names=["id", "n_words", "matches"])
    return run


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: tuple[tuple[str, str], ...] = PHRASES + NOTICES) -> DataFrame:
    """One row per input row: id, n_words and matches, an array of (label, template number, start, stop, mandatory words).

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased, counted from 0. Each place
    where a template begins is matched once, as far as it goes. Null and empty texts have no words and no matches;
    repeated rows and null ids stay. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    automata = [compile_template(*t) for t in templates]
    return (source.mapInArrow(_matches(automata), f"id {kind}, n_words long, matches array<struct<label: string, template: int, start: long, stop: long, mandatory: int>>")
            .withColumnRenamed("id", id_col))
