import random

import pytest
from sentencepiece import SentencePieceProcessor

from tabforge.llm.piece_codec import codec, default_model, encode_texts


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model())


def odd_texts():
    """Made-up texts: scripts, spaces, controls, space marks, characters outside the vocabulary, long words."""
    r = random.Random(3)
    texts = ["", " ", "  a", "a  ", "\n", "▁x ▁▁", "a b", "\U0001f600 ok", "\u0000\u0001", "<s></s><0x41><unk>", "aaaaaaaaaaaaaaaaa",
             "ab" * 3000, "x" * 5000, " " * 70 + "y", "\tfoo\r\nbar", "�", "é", "ﬁ"]
    letters = ["abcdefghijklmnopqrstuvwxyz ", "ab ", "the ing on er  ", "éèçñüß 中文字абвא", "{}()[]=;:,./\\\"'0123456789 \n\t"]
    for _ in range(1500):
        pool = r.choice(letters) if r.random() < 0.8 else "".join(letters)
        texts.append("".join(r.choice(pool) for _ in range(r.randint(1, 120))))
    return texts


def test_same_ids_and_texts_as_the_library(library):
    own, texts = codec(default_model()), odd_texts()
    ids, size = own.encode(texts)
    decoded, at = own.decode(ids, size), 0
    for text, n, back in zip(texts, size, decoded):
        want = library.encode(text, add_eos=True)
        assert ids[at: at + n].tolist() == want, repr(text)
        assert back.decode() == library.decode(want), repr(text)
        at += n


def test_rows_and_nulls(spark, library):
    texts = [None, "", "hello world", "hello world"]
    df = spark.createDataFrame([(7, t, 1) for t in texts], "doc_id long, text string, ids int")
    got = [(r.ids, r.decoded) for r in encode_texts(df).collect()]
    assert sorted(got) == sorted((library.encode(t or "", add_eos=True), t or "") for t in texts)
    assert encode_texts(df.limit(0)).count() == 0
