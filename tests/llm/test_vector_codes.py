"""Vector codes on small rows, against plain Python integers."""
import math
import random

from tabforge.llm import vector_codes
from tabforge.llm.vector_codes import encode_vectors, fit_codebooks, with_group_error

SCHEMA = "vec_id long, embedding array<float>, label int, error string, salt int"


def rows():
    rng = random.Random(3)
    centres = [[rng.uniform(-1, 1) for _ in range(32)] for _ in range(9)]
    made = [(i, [x + rng.gauss(0, 0.2) for x in centres[i % 9 if i % 3 else 0]], rng.choice([None, 1, 2]), "x", 1) for i in range(50, 900)]
    odd = [None, [], [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [-1 / 512] * 32, [500.0] * 32]
    return made + [(i, v, 7, None, None) for i, v in enumerate(odd)] + [(1000 + i, made[5][1], 3, "", 0) for i in range(300)] + [(5000, [0.0] * 16, 1, "", 0)]


def plain(made, parts=16, size=64, rounds=2):
    import struct
    single = lambda x: struct.unpack("f", struct.pack("f", x))[0]
    kept = sorted((r[0], [math.floor(256 * single(x)) for x in r[1]]) for r in made if r[1] and len(r[1]) == 32 and all(x is not None and math.isfinite(x) for x in r[1]))
    w = 32 // parts
    cut = {i: [tuple(v[p * w: p * w + w]) for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:size]] for p in range(parts)]
    near = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p in range(parts):
            members = [[] for _ in books[p]]
            for v in cut.values():
                members[near(v[p], books[p])[1]].append(v[p])
            books[p] = [tuple(sum(c) // len(m) for c in zip(*m)) if m else e for m, e in zip(members, books[p])]
    return books, {i: [near(x, b) for x, b in zip(v, books)] for i, v in cut.items()}


def test_codes_equal_plain_integers(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "MEMBERS", 300)
    df = spark.createDataFrame(rows(), SCHEMA).repartition(4)
    made = [r for r in rows() if r[1] != [0.0] * 16]
    books, want = plain(made)
    found = fit_codebooks(df)
    assert [[tuple(e) for e in b] for b in found.entries.tolist()] == books
    got = with_group_error(encode_vectors(df.drop("error", "salt"), found)).collect()
    assert {r.vec_id: (list(r.code), r.error) for r in got} == {i: ([k for _, k in v], sum(d for d, _ in v)) for i, v in want.items()}
    assert len(got) == len(want)
    for label in (None, 1, 3):
        same = [r for r in got if r.label == label]
        assert {r.group_error for r in same} == {sum(r.error for r in same)}


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame(rows()[:1], SCHEMA)
    books = fit_codebooks(df)
    assert books.entries.shape == (16, 1, 2) and encode_vectors(df, books).first().error == 0
    assert fit_codebooks(df.limit(0)) is None
    assert fit_codebooks(df.selectExpr("vec_id", "cast(null as array<float>) as embedding")) is None
