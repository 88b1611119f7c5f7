import random
import re
from collections import defaultdict
from itertools import permutations

from churnkit.llm.filter_audit import audit_filters

DOCS = "doc_id long, text string, lang string, kept string, part int"
LABELS = "doc_id long, quality int, toxic int, text string"


def failures(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search(r"[#$%&*|]", text),
        "E": doc_id is not None and any(r[0] is not None and r[0] < doc_id and (r[1] or "") == text for r in rows),
    }
    return {f for f, fails in found.items() if fails}


def brute_force(rows, labels):
    good, toxic = ({r[0] for r in labels if r[k] == 1} for k in (1, 2))
    out = {}
    for part in {r[2] or "" for r in rows}:
        docs = [(r[0], failures(r[0], r[1] or "", rows)) for r in rows if (r[2] or "") == part]
        shapley = defaultdict(int)
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                failing = sum(f in d[1] for d in docs)
                left = [d for d in left if f not in d[1]]
                shapley[f] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), failing - len(gone), sum(d[1] == {f} for d in docs), sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone),
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def test_audit_equals_brute_force(spark):
    rng = random.Random(11)
    words = [f"word{k}" for k in range(300)]
    texts = [None, "", "a b", "ABC def", "50 % off", "\x0b\x0c"]
    for _ in range(60):
        text = " ".join(rng.choices(words[: rng.choice([40, 300])], k=rng.choice([5, 99, 100, 130])))
        texts += [text, text.upper() if rng.random() < 0.3 else text + rng.choice(["", " #", "\n|"])]
    rows = [(k, rng.choice(texts), rng.choice(["en", "de", None, ""]), "x", 1) for k in range(300)]
    rows += [rows[5], rows[5], (None, texts[7], "en", "x", 1), (None, texts[7], "en", "x", 1)]
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1]), "x") for k in range(0, 300, 2)] + [(2, 1, 1, "x"), (None, 1, 1, "x")]
    found = audit_filters(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    want = brute_force(rows, [r for r in labels if r[0] is not None])
    assert len(found) == len(want) == 3 * 600
    assert {tuple(r[:3]): list(r[3:]) for r in found} == want


def test_empty_table(spark):
    assert audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).collect() == []
