import random
import re
import time

from churnkit.llm.personal_data import find_spans, luhn, personal_spans, redact, redacted

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain(text):
    """The base kinds by their plain patterns."""
    count = lambda m: len(re.sub("[^0-9]", "", m[0]))
    out = [("email", *m.span()) for m in re.finditer(EMAIL, text)]
    out += [("ip", *m.span()) for m in re.finditer(IP, text) if max(map(int, m[0].split("."))) <= 255]
    out += [("card", *m.span()) for m in re.finditer(CARD, text) if 13 <= count(m) <= 19 and luhn(re.sub("[^0-9]", "", m[0]))]
    return out + [("phone", *m.span()) for m in re.finditer(PHONE, text) if 9 <= count(m) <= 15]


def test_base_kinds_equal_the_plain_patterns():
    rng = random.Random(2)
    # Made-up fragments, not real contacts or cards.
    parts = ["a@b.c", "@", "x.y+z@", "b-c.de", ".", "-", " ", "+", "1", "23", "255", "256", "4111 1111 1111 1111", "(", ")", "é", "٣", "0", "@a..b", "12.", "+49 30"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 14)))
        assert [s[:3] for s in find_spans(text) if s.kind not in ("iban", "number")] == plain(text), text


def test_checksums_and_context():
    # Published example numbers, not real accounts.
    assert [s.kind for s in find_spans("IBAN GB82 WEST 1234 5698 7654 32 ok")] == ["iban"]
    assert find_spans("GB83 WEST 1234 5698 7654 32") == []
    assert [s.kind for s in find_spans("please call 555 123 4567 now")] == ["number"]
    assert find_spans("order 555 123 4567 now") == []
    assert redact("mail a@b.org, 10.0.0.1") == "mail <email>, <ip>"


def test_long_texts_take_linear_time():
    start = time.process_time()
    for unit in ("a", "1", "1.", "+1", "@", "a@", "+(", "AB12", "1 ", "a.", "+1("):
        find_spans(unit * (400_000 // len(unit)))
    assert time.process_time() - start < 20


def test_tables(spark):
    schema = "doc_id long, text string, spans long"
    rows = [(1, None, 5), (2, "", None), (3, "mail a@b.org", 1), (3, "mail a@b.org", 1)]
    out = [tuple(r)[:5] + (r.spans,) for r in personal_spans(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(out) == [(1, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, ""), *[(3, 1, 0, 0, 0, "email:5:12")] * 2]
    clean = redacted(spark.createDataFrame(rows, schema))
    assert sorted(clean.collect(), key=str) == sorted([(1, None, 5), (2, "", None), *[(3, "mail <email>", 1)] * 2], key=str)
    assert personal_spans(spark.createDataFrame([], schema)).collect() == []
