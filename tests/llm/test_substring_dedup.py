import random

from tabforge.llm.substring_dedup import remove_repeated_spans


def brute(texts, window):
    words = [(t or "").split() for t in texts]
    seen = {}
    for w in words:
        for i in range(len(w) - window + 1):
            seen[tuple(w[i:i + window])] = seen.get(tuple(w[i:i + window]), 0) + 1
    out = []
    for w in words:
        gone = [any(seen[tuple(w[i:i + window])] > 1 for i in range(max(0, j - window + 1), min(j, len(w) - window) + 1)) for j in range(len(w))]
        out.append((len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    return out


def made_up_texts(seed, window):
    """Random words with shared passages of many lengths, copies, repeats inside a text, and odd rows."""
    r = random.Random(seed)
    word = lambda: r.choice("ab cd é fgh i jk lmn o p q r s t u vv".split())
    shared = [[word() for _ in range(r.randint(window - 3, window * 3))] for _ in range(12)]
    texts = [None, "", " \n\t", "one", " ".join(["same"] * (window + 5))]
    for _ in range(60):
        parts = []
        for _ in range(r.randint(1, 5)):
            piece = r.choice(shared)
            cut = r.randint(0, len(piece) // 3)
            parts += piece[cut:] if r.random() < 0.5 else [word() + str(r.randint(0, 50)) for _ in range(r.randint(1, 40))]
        texts.append(r.choice([" ", "\n", "  "]).join(parts))
    return texts + texts[10:14] + [texts[20] + " end"] * 3


def test_equals_brute_force(spark):
    for seed, window, k in ((1, 12, 4), (2, 35, 8), (3, 9, 3)):
        texts = made_up_texts(seed, window)
        df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, nodes string").repartition(5)
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_spans(df, window=window, k=k).collect()}
        want = dict(enumerate(brute(texts, window)))
        assert got == want


def test_repeated_and_null_ids_and_empty_table(spark):
    long = " ".join(f"w{i}" for i in range(40))
    df = spark.createDataFrame([(1, long), (1, long), (None, "a b"), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeated_spans(df).collect())
    assert got == [(0, 0, 0), (0, 2, 0), (1, 40, 40), (1, 40, 40)]
    assert remove_repeated_spans(df.limit(0)).count() == 0
