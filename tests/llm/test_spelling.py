"""Spelling variants on small rows, against plain Python over all pairs of words."""
import random
import re
import zlib
from collections import Counter

from tabforge.llm.spelling import count_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_counts(rows, misprints=None) -> Counter:
    found = Counter()
    for key, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{key}:{run}".encode())
            if misprints and h % misprints == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            found[run] += 1
    return found


def plain_variants(counts: Counter) -> dict:
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}
    out = {}
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out[w] = (n, form.get(w), words.get(form.get(w)), len(near[w]), root)
    return out


def made_up_rows():
    """Invented words of few syllables with edits, so that many are near each other; odd texts among them."""
    rng = random.Random(5)
    stems = ["".join(rng.choice(["ba", "co", "ti", "on", "é", "Le", "ß"]) for _ in range(rng.randint(2, 6))) for _ in range(60)]
    rows = []
    for i in range(400):
        words = []
        for _ in range(30):
            w = stems[min(int(rng.expovariate(0.1)), 59)]
            at = rng.randrange(len(w))
            words.append(rng.choice([w, w, w, w[:at] + w[at + 1:], w[:at] + "x" + w[at:], w[:at] + "ö" + w[at + 1:]]))
        rows.append((i, rng.choice([" ", "-", "1", "ƀ", "中", "×"]).join(words)))
    return rows + [(400, None), (401, ""), (402, "Ã\u0080ÀÿÀ a"), (403, "abcde " * 20000), (404, "q" * 5000), (405, "abcdé ABCDE İstanbul")]


def test_variants_equal_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n", "'x' as word").repartition(5)
    for misprints in (None, 7):
        counts = plain_counts(rows, misprints)
        counted = count_words(docs, misprints=misprints)
        assert {r.word: r.n for r in counted.collect() if r.word} == {w: n for w, n in counts.items() if w}
        got = spelling_variants(counted).collect()
        want = plain_variants(counts)
        assert len(got) == len(want) > 200
        assert {r.word: (r.n, r.form, r.form_n, r.n_near, r.root) for r in got} == want
    assert sum(v[1] is not None for v in want.values()) > 50


def test_no_words(spark):
    assert spelling_variants(count_words(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
