"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its distinct words and their first four to six bytes (for
inflected forms), hashed into 2**BITS buckets. The machine adds a weight per
term and one per pair of terms, the latter as the product of two short learned
vectors. So a word that is harmless alone can count beside another, which
additive weights can't express.

Training reads a bounded sample of labelled documents and keeps the buckets
that tell the classes apart best. Scoring is one pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.shingles import distinct, mix, utf8
from churnkit.spec import read_table

BITS = 20
#: Labelled documents per class that training reads at most.
SAMPLE_PER_CLASS = 10_000
#: Buckets that get weights.
KEPT_TERMS = 4096
FACTORS = 4
PREFIXES = (4, 5, 6)
_WORD_BYTES = 24  # a longer word counts by its first bytes

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


def terms(data: np.ndarray) -> np.ndarray:
    """The distinct term buckets of one text given as UTF-8 bytes."""
    edge = np.flatnonzero(np.diff(_LETTER[data], prepend=False, append=False))
    start, size = edge[::2], edge[1::2] - edge[::2]
    state, out = np.zeros(len(start), dtype=np.uint64), []
    for k in range(min(_WORD_BYTES, int(size.max(initial=0)))):
        alive = np.flatnonzero(size > k)
        state[alive] = (state[alive] + _LOWER[data[start[alive] + k]] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        if k + 1 in PREFIXES:
            out.append(mix(state[size > k + 1] + np.uint64(k)))
    out.append(mix(state))
    return distinct((np.concatenate(out) >> np.uint64(64 - BITS)).astype(np.int32))


@dataclass
class FactorizationMachine:
    """Weights of ``kept`` buckets; ``place`` maps a bucket to its weights or to the last, zero row."""

    place: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def probability(self, buckets: np.ndarray) -> float:
        rows = self.place[buckets]
        vectors = self.factors[rows]
        pairs = ((vectors.sum(axis=0) ** 2).sum() - (vectors**2).sum()) / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.linear[rows].sum() + pairs, -30, 30))))


def fit(rows: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, kept: np.ndarray, rounds: int = 200) -> FactorizationMachine:
    """Logistic loss with weight decay, minimized by Adam over all rows at once."""
    place = np.full(1 << BITS, len(kept), dtype=np.int32)
    place[kept] = np.arange(len(kept))
    found = [place[r][place[r] < len(kept)] for r in rows]
    column = np.concatenate([*found, np.empty(0, np.int32)])
    row = np.repeat(np.arange(len(rows)), [len(f) for f in found])
    add_rows = lambda values: np.bincount(row, values, len(rows))
    add_terms = lambda values: np.bincount(column, values, len(kept) + 1)
    state = np.zeros((len(kept) + 1, FACTORS + 1))
    state[:-1, 1:] = np.random.default_rng(1).normal(0, 0.05, (len(kept), FACTORS))
    share = weights / weights.sum()
    rate = np.clip((labels * share).sum(), 1e-6, 1 - 1e-6)
    bias, first, second = np.log(rate / (1 - rate)), np.zeros_like(state), np.zeros_like(state)
    for step in range(1, rounds + 1):
        vectors = state[column]
        sums = [add_rows(vectors[:, f]) for f in range(FACTORS + 1)]
        squares = add_rows((vectors[:, 1:] ** 2).sum(axis=1))
        raw = bias + sums[0] + (sum(s**2 for s in sums[1:]) - squares) / 2
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels) * share
        each = error[row]
        slope = np.stack([add_terms(each)] + [add_terms(each * (sums[f][row] - vectors[:, f])) for f in range(1, FACTORS + 1)], axis=1)
        slope += 2e-6 * state
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        state -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        state[-1] = 0
        bias -= 0.5 * error.sum()
    return FactorizationMachine(place, float(bias), state[:, 0].copy(), state[:, 1:].copy())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << BITS), dtype=np.int64)
    for batch in batches:
        for text, toxic in zip(utf8(batch["text"]), batch["toxic"].to_pylist()):
            counts[toxic, terms(text)] += 1
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch({"term": used, "clean": counts[0, used], "toxic": counts[1, used]})


def _kept_terms(kept: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.intersect1d(terms(t), kept, assume_unique=True) for t in utf8(batch["text"])]
            yield pa.record_batch({"toxic": batch["toxic"].cast(pa.int32()), "terms": pa.array(rows, pa.list_(pa.int32()))})

    return run


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> FactorizationMachine:
    """Fits on up to ``per_class`` documents of each label, weighted to the classes' real shares.

    Labels other than 0 and 1 are skipped. Without labels every text scores 0.5.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    parts = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    chosen = F.broadcast(parts[0].unionByName(parts[1]))  # at most 2 * per_class rows
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic")
    counts = sample.mapInArrow(_count_terms, "term long, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    sizes = {k: max(1, min(per_class, totals.get(k, 0))) for k in (0, 1)}
    gap = F.col("toxic") / sizes[1] - F.col("clean") / sizes[0]
    told = F.abs(gap) / F.sqrt((F.col("toxic") + F.col("clean") + 1) / (sizes[0] + sizes[1]))
    best = counts.where("toxic + clean >= 3").orderBy(told.desc(), "term").limit(KEPT_TERMS).select("term").collect()
    kept = np.sort(np.array([r["term"] for r in best], dtype=np.int32))
    rows = sample.mapInArrow(_kept_terms(kept), "toxic int, terms array<int>").toArrow()
    toxic = rows["toxic"].to_numpy().astype(float)
    if not len(toxic):
        return FactorizationMachine(np.zeros(1 << BITS, np.int32), 0.0, np.zeros(1), np.zeros((1, FACTORS)))
    weights = np.where(toxic == 1, totals.get(1, 0) / sizes[1], totals.get(0, 0) / sizes[0])
    return fit([np.array(r, dtype=np.int32) for r in rows["terms"].to_pylist()], toxic, weights, kept)


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """(doc_id, score) per row: the probability that the text is toxic. A null text counts as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.probability(terms(t)) for t in utf8(batch["text"])]
            yield pa.record_batch({"doc_id": batch["doc_id"].cast(pa.int64()), "score": pa.array(scores, pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: one in five, by its id's CRC-32."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out labels."""
    docs = read_table(spark, root, "documents")
    model = train(docs, read_table(spark, root, "labels").where(~held_out()))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score 0.5 or more."""
    model = train(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.probability(terms(t)) < 0.5 for t in utf8(batch["text"])], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
