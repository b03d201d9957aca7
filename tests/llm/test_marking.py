"""Exact copies, shards, boilerplate, urls, licences, leaks and toxicity on small rows, against plain Python."""
import hashlib
import os
import random
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import pytest

from corpus_pipeline import drop_boilerplate, drop_near_duplicates
from tabforge.llm import exact_dedup
from tabforge.llm.decontaminate import leaked_items
from tabforge.llm.exact_dedup import mark_copies
from tabforge.llm.license_scan import compile_template, scan_licenses
from tabforge.llm.line_dedup import remove_boilerplate
from tabforge.llm.sharding import place, shard_texts
from tabforge.llm.toxicity import fit_toxicity, score_toxicity
from tabforge.llm.url_rules import judge_urls

TEXTS = [None, "", "a", "a", "A", "a ", "b\nc", "é", "é", "long " * 3000] + [f"t{i % 37}" for i in range(200)]


def texts(spark, rows=TEXTS):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, size string").repartition(3)


@pytest.mark.parametrize("bits", [7, 26])
def test_exact_copies(spark, monkeypatch, bits):
    monkeypatch.setattr(exact_dedup, "FILTER_BITS", bits)
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[t or ""].append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    got = mark_copies(texts(spark)).collect()
    assert len(got) == len(want) and {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want
    assert mark_copies(texts(spark).limit(0)).count() == 0


def test_shards(spark):
    got = shard_texts(texts(spark), 5).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(TEXTS)))
    where, slots, load = defaultdict(set), defaultdict(list), Counter()
    for r in got:
        t = TEXTS[r.doc_id] or ""
        assert (r.size, r.text_crc32) == (len(t.encode()) + 8, zlib.crc32(t.encode()))
        where[t].add(r.shard)
        slots[r.shard].append(r.slot)
        load[r.shard] += r.size
    assert all(len(s) == 1 for s in where.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    rest = sorted(load.values())[:-1]  # one text is larger than all others together
    assert max(rest) - min(rest) <= 5 * 11
    assert place([(1, 5), (2, 4), (3, 3), (4, 3)], 2) == {1: 0, 2: 1, 3: 1, 4: 0}
    assert shard_texts(texts(spark).limit(0), 5).count() == 0


def test_boilerplate(spark):
    rows = [(i, f"own {i}\n shared \nfew" if i < 9 else f"own {i}\nshared\r\n\nonly here", f"site{i % 12}", i) for i in range(30)]
    rows += [(40, None, "a", 1), (41, "", None, 1), (None, "shared", None, 1)] + [(50, "one site", "s", 1)] * 40
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, line int")
    got = {(r.doc_id, r.line): r.text for r in remove_boilerplate(df).collect()}
    assert got[(0, 0)] == "own 0\nfew" and got[(20, 20)] == "own 20\n"
    assert got[(40, 1)] is None and got[(41, 1)] == "" and got[(None, 1)] == "" and got[(50, 1)] == "one site"
    assert remove_boilerplate(df).count() == len(rows) and remove_boilerplate(df).columns == df.columns


def test_copies_on_many_sites_keep_one_text(spark):
    r = random.Random(2)
    story = "\n".join(" ".join("".join(r.choice("abcdefg") for _ in range(5)) for _ in range(9)) for _ in range(6))
    rows = [(i, story + "\nfooter", f"site{i}") for i in range(15)] + [(i, f"own text {i}\nfooter", f"site{i}") for i in range(20, 32)]
    rows += [(40 + i, f"page {i // 2}\nmenu", f"mirror{i % 2}") for i in range(24)]  # each page on the same two sites
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    lines = drop_boilerplate(spark, df, "").localCheckpoint()
    text = {x.doc_id: x.text for x in lines.collect()}
    assert all(text[i] == story for i in range(15)) and text[20] == "own text 20" and text[40] == "page 0\nmenu"
    assert [x.doc_id for x in drop_near_duplicates(spark, lines, "").where("doc_id < 20").collect()] == [0]


def test_edited_copies_on_many_sites_keep_one_text(spark):
    """A made-up text with one line changed in each copy, under a footer that other pages share."""
    r = random.Random(6)
    line = lambda: " ".join("".join(r.choice("abcdefg") for _ in range(5)) for _ in range(9))
    story = [line() for _ in range(30)]
    copies = ["\n".join([*story[:i], line(), *story[i + 1:]]) for i in range(20)]
    rows = [(i, x + "\nfooter", f"site{i}") for i, x in enumerate(copies)] + [(i, f"{line()}\nfooter", f"site{i}") for i in range(30, 42)]
    rows += [(None, None, None), (50, "", "x"), (51, "footer", None), (52, " ".join(line() for _ in range(3000)) + "\nfooter", "y")]
    lines = drop_boilerplate(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").cache()
    text = {x.doc_id: x.text for x in lines.collect()}
    assert [text[i] for i in range(20)] == copies and "footer" not in text[30] + text[51] + text[52]
    assert [x.text for x in drop_near_duplicates(spark, lines, "").where("doc_id < 20").collect()] == copies[:1]
    assert drop_boilerplate(spark, lines.limit(0), "").count() == 0


def test_listed_and_mined_urls(spark):
    urls = [None, "", "no scheme", "http://A.Org/x?y", "https://example.org/es/1", "https://www.example.org/en/12", "https://example.org/en/2", "http://x.com/fr/", "http://x.com/de/#f",
            "http://notexample.org/es/", "http://org", "ftp://é.net//a://b"] + [f"http://h{i}.example.org/es/{i}" for i in range(50)] + ["http://a.net/es/1", "http://a.net/en/1"]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert len(got) == len(urls)
    for i, u in enumerate(urls):
        parts = urlsplit(u) if u and "://" in u else None
        assert (got[i].host, got[i].path) == ((parts.netloc.lower(), parts.path) if parts else ("", ""))
    assert [got[i].rule for i in range(3, 12)] == ["org/", "example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/", "org/", None, None]
    assert [got[i].verdict for i in range(3, 9)] == ["allow", "block", "block", "allow", "allow", "block"]
    assert got[0].verdict == "allow" and got[len(urls) - 1].verdict == "allow"
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_license_templates(spark):
    rows = [None, "", "CC-BY cc by", "All rights reserved.", "All rights were reserved", "Licensed under the Apache License, Version 2.0 (x)", "cc", "by cc", "general public license general public License",
            "Licensed under the GNU General Public License, version 3."]
    got = {r.doc_id: (r.n_words, {(m.label, m.start, m.stop) for m in r.matches}) for r in scan_licenses(texts(spark, rows)).collect()}
    assert got[0] == got[1] == (0, set()) and got[2] == (4, {("cc-by", 0, 2), ("cc-by", 2, 4)})
    assert got[3] == (3, {("reserved", 0, 3)}) and got[4][1] == set() and got[5] == (9, {("apache-notice", 0, 9)})
    assert got[6][1] == got[7][1] == set() and got[8][1] == {("gpl", 0, 3), ("gpl", 3, 6)} and ("gpl-notice", 0, 9) in got[9][1]
    with pytest.raises(ValueError):
        compile_template("x", "[a] b c")


def test_leaks(spark):
    r = random.Random(1)
    word = lambda: "".join(r.choice("abcdefg") for _ in range(5))
    items = [" ".join(word() for _ in range(n)) for n in (8, 20, 45, 20)] + [None, "", "two words", "one common phrase " + " ".join(word() for _ in range(12))]
    noise = lambda n: " ".join(word() for _ in range(n))
    edited = items[2].split()
    for i in range(4, 45, 6):
        edited[i] = word()
    del edited[20]
    docs = [noise(50), noise(300) + " " + items[0] + ". " + noise(5), items[1].upper(), " ".join(edited) + " " + noise(90), None, "", "one common phrase " + noise(30), items[3] + " " + items[7], "two words"]
    bench = spark.createDataFrame([(i + 100, t) for i, t in enumerate(items)] + [(200, items[1])], "item_id long, text string")
    got = {(x.doc_id, x.item_id): x.score for x in leaked_items(texts(spark, docs), bench).collect()}
    assert set(got) == {(1, 100), (2, 101), (2, 200), (3, 102), (7, 103), (7, 107)} and got[(1, 100)] == 1 and got[(3, 102)] < 0.9
    assert leaked_items(texts(spark, docs), bench.limit(0)).count() == 0 and leaked_items(texts(spark, docs).limit(0), bench).count() == 0


@pytest.mark.parametrize("every", [5, 7])
def test_leaks_in_repeated_edited_copies(spark, every):
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcdefg") for _ in range(5))
    item = [word() for _ in range(40)]
    edited = " ".join(word() if i % every == every - 1 else w for i, w in enumerate(item))
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = leaked_items(texts(spark, [" ".join(item)] + [edited] * 12 + [word()]), bench).collect()
    assert sorted(x.doc_id for x in got) == list(range(13))


def best_alignment(item, text):
    """Score of the best local alignment, cell by cell."""
    best, above = 0.0, [0.0] * (len(text) + 1)
    for a in item:
        row = [0.0]
        for j, b in enumerate(text):
            row.append(max(0.0, above[j] + (1 if a == b else -0.5), above[j + 1] - 0.5, row[j] - 0.5))
        above, best = row, max(best, *row)
    return best / len(item)


def test_leaks_equal_alignment_of_all_pairs(spark):
    """Made-up items, edited in all ways up to and beyond the limit, in texts full of the items' common phrase."""
    r = random.Random(8)
    word = lambda: "".join(r.choice("abcdefg") for _ in range(4))
    phrase = ["which", "of", "the", "following"]
    items = [(phrase if n > 14 else []) + [word() for _ in range(n)] for n in (4, 5, 7, 9, 12, 15, 20, 40, 76)]
    texts_ = [phrase + [word() for _ in range(20)] for _ in range(60)]
    for item in items:
        for every in (2, 3, 4, 5):
            swap = [word() if i % every == every - 1 else w for i, w in enumerate(item)]
            drop = [w for i, w in enumerate(item) if i % every != every - 1]
            more = [x for i, w in enumerate(item) for x in ([w, word()] if i % every == every - 1 else [w])]
            double = [x for i, w in enumerate(item) for x in ([w, word(), word()] if i % every == every - 1 else [w])]
            texts_ += [[word() for _ in range(r.choice([0, 3, 150]))] + x + [word() for _ in range(9)] for x in (swap, drop, more, double)]
        for _ in range(12):
            texts_.append([x for w in item for x in r.choice([[w]] * 7 + [[], [word()], [w, word()], [word(), w]])] + [word()])
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    got = {(x.doc_id, x.item_id): round(x.score, 4) for x in leaked_items(texts(spark, [" ".join(x) for x in texts_]), bench).collect()}
    want = {(i, j): round(s, 4) for i, t in enumerate(texts_) for j, item in enumerate(items) if (s := best_alignment(item, t)) >= 0.6}
    assert got == want and len(want) > 100 and sum(s < 0.7 for s in want.values()) > 10
    with pytest.raises(ValueError):
        leaked_items(texts(spark, ["a"]), bench, min_score=0.5)


def test_toxicity(spark):
    """Made-up insults in made-up prose; held-out texts also have them spelt with gaps."""
    r = random.Random(2)
    prose = lambda: " ".join("".join(r.choice(["ta", "re", "lo", "ni", "su"]) for _ in range(r.randint(1, 4))) for _ in range(30))
    bad = ["grumpf", "zwackel", "blorkish"]
    rows = [(i, prose() + (f" {r.choice(bad)}, " if i % 4 == 0 else " ") + prose(), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([x[:2] for x in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(x[0], x[2]) for x in rows[:250]] + [(999, None)], "doc_id long, toxic int")
    machine = fit_toxicity(docs, labels)
    got = {x.doc_id: x.predicted for x in score_toxicity(docs, machine).collect()}
    assert sum(got[i] == y for i, _, y in rows[250:]) >= 148
    more = spark.createDataFrame([(0, None), (1, ""), (2, "so Zwac-kel!"), (3, "g r u m p f"), (None, "talo")], "doc_id long, text string")
    assert {x.doc_id: x.predicted for x in score_toxicity(more, machine).collect()} == {0: 0, 1: 0, 2: 1, 3: 1, None: 0}
    assert {x.predicted for x in score_toxicity(more, fit_toxicity(docs, labels.limit(0))).collect()} == {0}


def test_toxicity_training_repeats():
    """The same texts give the same machine in every process; the insults are made up."""
    code = """
import random, zlib
import numpy as np
from tabforge.llm.toxicity import train
r = random.Random(3)
word = lambda: "".join(r.choice("bdgklmnorstu") for _ in range(7))
bad, good = [word() for _ in range(90)], [word() for _ in range(300)]
texts = [" ".join(r.choices(good, k=20) + (r.choices(bad, k=4) if i % 2 else [])) for i in range(1080)]
machine = train(texts, np.arange(1080) % 2)
print(zlib.crc32(machine.table.tobytes()), machine.cut)
"""
    run = lambda seed: subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True, timeout=300,
                                      env=os.environ | {"PYTHONHASHSEED": seed, "PYTHONPATH": os.pathsep.join(sys.path)}).stdout
    assert run("1") == run("2") == run("3") != ""
