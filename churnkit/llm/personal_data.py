"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Base kinds, leftmost and non-overlapping per kind: ``email``; ``ip`` (four
parts of at most 255); ``card`` (13 to 19 digits that pass Luhn's checksum);
``phone`` (a plus sign, 9 to 15 digits). A proposal that fails its check is
dropped. Two further kinds are reported only above ``MIN_SCORE``: ``iban``
(mod-97 checksum) and ``number`` (an identity or local phone number without a
checksum, which needs a word such as "passport" or "call" nearby).

Offsets count code points; ends are exclusive. Every pattern runs in time
linear in the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from churnkit.spec import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = BASE_KINDS + ("iban", "number")

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_NUMBER = re.compile(r"(?<![\w+.-])[0-9](?:[ -]?[0-9]){6,11}(?![\w-]|\.[0-9])")

#: Words that raise the score of a span up to CONTEXT characters before it.
CONTEXT_WORDS = {
    "iban": re.compile(r"(?i)\b(?:iban|account|bank|konto|compte|cuenta)\b"),
    "number": re.compile(r"(?i)\b(?:ssn|passport|call|phone|tel|mobile|telefon|téléphone|teléfono)\b"),
}
CONTEXT = 40
#: Score of a confirmed span without context, by kind; context adds CONTEXT_BONUS.
BASE_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.8, "iban": 0.8, "number": 0.2}
CONTEXT_BONUS, MIN_SCORE = 0.4, 0.5


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is right by Luhn's checksum."""
    doubled = "0246813579"
    return sum(int(doubled[int(d)]) if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an account number's two check digits are right."""
    compact = iban.replace(" ", "")
    return 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Works outwards from each @ sign; a search from the left would try every start of a long word."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        else:
            end = max(end, at + 1)
        at = text.find("@", max(end, at + 1))


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        yield from (("email", *span) for span in _emails(text))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        if mod97(m[0]):
            yield "iban", *m.span()
    for m in _NUMBER.finditer(text):
        yield "number", *m.span()


def find_spans(text: str | None) -> list[Span]:
    """All spans of a text by kind, then start. A null text has none."""
    base: list[Span] = []
    for kind, start, end in _proposals(text or ""):
        words = CONTEXT_WORDS.get(kind)
        near = words is not None and words.search(text, max(0, start - CONTEXT), start) is not None
        score = min(1.0, BASE_SCORE[kind] + CONTEXT_BONUS * near)
        if kind in BASE_KINDS or score >= MIN_SCORE and not any(s.start < end and start < s.end for s in base):
            base.append(Span(kind, start, end, score))
    return base


def redact(text: str | None) -> str | None:
    """The text with each personal span replaced by its kind in angle brackets."""
    out, end = [], 0
    for span in sorted(find_spans(text), key=lambda s: (s.start, -s.end)):
        if span.start >= end:
            out += [text[end : span.start], f"<{span.kind}>"]
        end = max(end, span.end)
    return "".join(out) + text[end:] if out else text


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


SPANS_SCHEMA = (
    "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, scores array<double>"
)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_spans(t.as_py()) for t in batch["text"]]
        base = [[s for s in spans if s.kind in BASE_KINDS] for spans in found]
        counts = {f"n_{kind}": pa.array([sum(s.kind == kind for s in spans) for spans in base], pa.int64()) for kind in BASE_KINDS}
        yield pa.record_batch({
            "doc_id": batch["doc_id"].cast(pa.int64()), **counts,
            "base_sha256": pa.array([hashlib.sha256(_listed(spans).encode()).hexdigest() for spans in base], pa.string()),
            "spans": pa.array([_listed(spans) for spans in found], pa.string()),
            "scores": pa.array([[s.score for s in spans] for spans in found], pa.list_(pa.float64())),
        })


def personal_spans(docs: DataFrame) -> DataFrame:
    """One row per document: counts and digest of the base kinds, all spans, their scores.

    Needs ``doc_id`` and ``text``; other columns are ignored. Null and empty
    texts have no spans.
    """
    return docs.select("doc_id", "text").mapInArrow(_report, SPANS_SCHEMA)


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced and every other column kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k = batch.schema.get_field_index("text")
            texts = pa.array([redact(t.as_py()) for t in batch["text"]], batch.schema.field(k).type)
            yield batch.set_column(k, batch.schema.field(k), texts)

    return docs.mapInArrow(run, docs.schema)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in the documents table."""
    return personal_spans(read_table(spark, root, "documents"))
