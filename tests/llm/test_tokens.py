import random
import struct

import pytest
import sentencepiece

from churnkit.llm import pieces
from churnkit.llm.pieces import PieceModel
from churnkit.llm.tokens import count_tokens, decode_texts, encode_texts, read_model
from churnkit.spec import read_table


def as_unigram(model):
    """A small unigram model: some pieces of the given one, with scores like log probabilities."""
    def field(number, value):
        return bytes([number << 3 | 2, len(value)]) + value

    given, rng, out = PieceModel(model), random.Random(1), []
    for i, text in enumerate(given.texts):
        kind = 2 if i == 0 else 3 if i in given.special else 6 if i in given.bytes else 1
        if kind != 1 or i < 3000 or len(text) == 1:
            score = 0.0 if kind != 1 else -rng.choice([2, 2.5, 3, 4]) - 9 * (len(text) == 1)
            out.append(field(1, field(1, text.encode()) + b"\x15" + struct.pack("<f", score) + bytes([24, kind])))
    settings = [field(number, value) for number, value in ((2, b"\x18\x01\x98\x02\x01"), (3, b"\x18\x01\x20\x00\x28\x01"))]
    return b"".join(out + settings)


def odd_texts():
    rng = random.Random(4)
    parts = ["the", "ing", " ", "  ", "\n", "\t", "é", "ß", "日本", "😀", "\x00", "a", "tion", ".", "123", "▁", "Hello", "        ", "ñ", "xq"]
    yield from ["", " ", "a" * 5000, "ab" * 3000, "é" * 2000, " " * 700, "😀" * 300, "the" * 2000]
    for _ in range(1500):
        yield "".join(rng.choice(parts) for _ in range(rng.randrange(1, 60)))


@pytest.mark.parametrize("change", [lambda m: m, as_unigram], ids=["bpe", "unigram"])
def test_ids_equal_the_tokenizer(change, spark, sf001):
    model = change(read_model())
    pieces, tokenizer = PieceModel(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [*odd_texts(), *(r.text for r in read_table(spark, sf001, "documents").collect())]
    for text in texts:
        want = tokenizer.encode(text)
        assert pieces.encode(text) == want, text[:80]
        assert pieces.count(text) == len(want)
        assert pieces.decode(want) == tokenizer.decode(want)


def test_tables(spark):
    schema, model = "doc_id long, text string, ids string", read_model()
    rows = [(1, None, "x"), (2, "", "x"), (3, "Hello  wörld 😀\n", "x"), (3, "Hello  wörld 😀\n", "x"), (4, "a▁b", "x")]
    docs = spark.createDataFrame(rows, schema)
    encoded = encode_texts(docs, model)
    assert {(r.doc_id, r.restored) for r in encoded.collect()} == {(1, True), (2, True), (3, True), (4, False)}
    assert sorted(map(tuple, decode_texts(encoded, model).collect())) == [(1, ""), (2, ""), *[(3, rows[2][1])] * 2, (4, "a b")]
    counts = sorted(map(tuple, count_tokens(docs, model).collect()))
    assert counts == sorted((r.doc_id, len(r.ids)) for r in encoded.collect())
    assert encode_texts(spark.createDataFrame([], schema), model).collect() == []


def test_words_not_met_again_are_forgotten(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 50)
    model = pieces.PieceModel(read_model())
    for i in range(1000):
        text = f"the number{i} of word{i}"
        assert model.encode(text) == model.tokenizer.encode(text)
        assert len(model.words) + len(model.older_words) <= 100
    assert "▁the" in model.words | model.older_words
