import random
import re

from tabforge.llm.similarity_join import similar_texts


def gram_set(text):
    w = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def brute(texts):
    sets = [gram_set(t) for t in texts]
    n = len(sets)
    near = [[j for j in range(n) if j != i and sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(n)]
    cls = list(range(n))
    for _ in range(n):
        cls = [min([cls[i], *(cls[j] for j in near[i])]) for i in range(n)]
    return {i: (cls[i], len(near[i])) for i in range(n)}


def test_equals_brute_force(spark):
    r = random.Random(5)
    texts = [None, "", "one two", "One, two!", "é è", " . "]
    for _ in range(25):
        base = [f"w{r.randint(0, 300)}" for _ in range(r.randint(6, 400))]
        texts.append(" ".join(base))
        for _ in range(r.choice([0, 1, 2, 12])):
            copy = list(base)
            for _ in range(r.randint(0, max(1, len(base) // 40))):
                copy[r.randrange(len(copy))] = "x" + str(r.randint(0, 9))
            texts.append(" ".join(copy))
    df = spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts)], "doc_id long, text string, class string").repartition(4)
    got = {x.doc_id: (x.class_id, x.n_links) for x in similar_texts(df).collect()}
    assert got == brute(texts)


def test_blocks_of_large_groups(spark, monkeypatch):
    import tabforge.llm.similarity_join as m
    monkeypatch.setattr(m, "BLOCK_ROWS", 7)
    monkeypatch.setattr(m, "BLOCK_GRAMS", 900)
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join([*base, *["end"] * (i % 9), str(i)]) for i in range(40)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {x.doc_id: (x.class_id, x.n_links) for x in similar_texts(df).collect()} == brute(texts)


def test_empty_table_and_repeated_ids(spark):
    df = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, None)], "doc_id long, text string")
    assert {tuple(r) for r in similar_texts(df).collect()} == {(1, 1, 1), (2, 2, 0)}
    assert similar_texts(df.limit(0)).count() == 0
