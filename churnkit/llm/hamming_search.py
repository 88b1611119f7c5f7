"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Each vector becomes a code of the signs of its components. A code is cut into
segments and indexed under each segment's value. A search probes the values
within a growing radius of the query's segments. A code within distance
``segments * radius + s`` of the query must agree with it within ``radius`` on
one of the segments tried so far, so the search ends, provably complete, as
soon as the k-th best verified distance is no larger than that.

The index lies in blocks over the cluster; queries travel to it in blocks of
bounded size. Equal codes of an index block are held once, with the k smallest
ids, so a vector with very many copies costs no more than another.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.spec import read_table

#: Queries sent to the tasks at once, and codes indexed together, on average and at most.
QUERY_BLOCK, INDEX_BLOCK = 1 << 15, 1 << 17


def codes(vectors: list, size: int) -> np.ndarray:
    """Sign bits of vectors, one row of 0 and 1 each; missing components count as 0."""
    bits = np.zeros((len(vectors), size), dtype=np.uint8)
    for k, vector in enumerate(vectors):
        values = np.asarray(vector, dtype=float)[:size]
        bits[k, : len(values)] = values > 0
    return bits


def _words(bits: np.ndarray) -> np.ndarray:
    """Codes packed into 64-bit words."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


@lru_cache(maxsize=256)
def _flips(width: int, radius: int) -> np.ndarray:
    """All values of ``width`` bits with exactly ``radius`` ones."""
    return np.array([sum(1 << b for b in ones) for ones in combinations(range(width), radius)], dtype=np.int64)


class CodeIndex:
    """Multi-index hash tables over some codes and their ids."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray, k: int):
        order = np.argsort(ids, kind="stable")
        self.ids, self.k = ids[order], k
        words, owner, self.copies = np.unique(_words(bits[order]), axis=0, return_inverse=True, return_counts=True)
        self.words, size = words, bits.shape[1]
        self.members = np.argsort(owner.ravel(), kind="stable")  # by code, then id
        self.first = np.concatenate(([0], np.cumsum(self.copies)))
        distinct_bits = bits[order][self.members[self.first[:-1]]]
        width = int(np.clip(np.log2(max(2, len(words))), 4, 16))
        cuts = np.linspace(0, size, max(1, round(size / width)) + 1).astype(int)
        self.tables = []
        for low, high in zip(cuts[:-1], cuts[1:]):
            values = self.segment(distinct_bits, low, high)
            starts = np.concatenate(([0], np.cumsum(np.bincount(values, minlength=1 << (high - low)))))
            self.tables.append((low, high, np.argsort(values, kind="stable"), starts))

    @staticmethod
    def segment(bits: np.ndarray, low: int, high: int) -> np.ndarray:
        return bits[:, low:high].astype(np.int64) @ (1 << np.arange(high - low, dtype=np.int64))

    def search(self, bits: np.ndarray) -> list[tuple[int, int]]:
        """The k nearest (distance, id), ties by id."""
        word = _words(bits[None])[0]
        seen = np.zeros(len(self.words), dtype=bool)
        reached = np.zeros(len(bits) + 1, dtype=np.int64)  # ids verified at each distance
        codes_found, distances = [], []
        values = [int(self.segment(bits[None], low, high)[0]) for low, high, _, _ in self.tables]
        for radius in range(max(high - low for low, high, _, _ in self.tables) + 1):
            for s, (low, high, order, starts) in enumerate(self.tables):
                near = _flips(high - low, radius) ^ values[s]
                begin, count = starts[near], starts[near + 1] - starts[near]
                begin, count = begin[count > 0], count[count > 0]
                place = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
                new = order[place]
                new = new[~seen[new]]
                seen[new] = True
                distance = np.bitwise_count(self.words[new] ^ word).sum(axis=1).astype(np.int64)
                np.add.at(reached, distance, self.copies[new])
                codes_found.append(new)
                distances.append(distance)
                covered = len(self.tables) * radius + s
                if reached[: covered + 1].sum() >= self.k:
                    return self._best(np.concatenate(codes_found), np.concatenate(distances))
        return self._best(np.concatenate(codes_found), np.concatenate(distances))

    def _best(self, found: np.ndarray, distance: np.ndarray) -> list[tuple[int, int]]:
        kth = np.sort(np.repeat(distance, np.minimum(self.copies[found], self.k)))[: self.k]
        close = distance <= kth[-1] if len(kth) else np.zeros(0, dtype=bool)
        best = [
            (int(d), int(i))
            for c, d in zip(found[close], distance[close])
            for i in self.ids[self.members[self.first[c] : min(self.first[c + 1], self.first[c] + self.k)]]
        ]
        return sorted(best)[: self.k]


def _search(query_ids: np.ndarray, query_bits: np.ndarray, k: int):
    size = query_bits.shape[1]

    def answers(ids: list[np.ndarray], bits: list[np.ndarray]) -> pa.RecordBatch:
        index = CodeIndex(np.concatenate(ids), np.concatenate(bits), k)
        rows = [(int(q), i, d) for q, b in zip(query_ids, query_bits) for d, i in index.search(b)]
        return pa.record_batch({
            name: pa.array([r[n] for r in rows], kind)
            for n, (name, kind) in enumerate((("query_id", pa.int64()), ("vec_id", pa.int64()), ("distance", pa.int32())))
        })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, bits = [], []
        for batch in batches:
            ids.append(batch["vec_id"].to_numpy())
            bits.append(codes(batch["embedding"].to_pylist(), size))
            if sum(map(len, ids)) >= INDEX_BLOCK:
                yield answers(ids, bits)
                ids, bits = [], []
        if ids:
            yield answers(ids, bits)

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, distance): the k nearest codes of each query among all vectors.

    Both need ``vec_id`` and ``embedding``; extra columns are ignored. Distance is
    the number of components with another sign; ties go to the smaller id. A
    query that is itself among the vectors is found too, at distance 0. Rows
    with a null vector are left out.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("embedding is not null")
    queries = queries.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("embedding is not null")
    size, count = queries.agg(F.max(F.size("embedding")), F.count("*")).first()
    blocks = count // QUERY_BLOCK + 1
    spread = vectors.repartition("vec_id")
    parts = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        bits = codes(rows["embedding"].to_pylist(), size or 1)
        parts.append(spread.mapInArrow(_search(rows["vec_id"].to_numpy(), bits, k), "query_id long, vec_id long, distance int"))
    order = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    ranked = reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "distance")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest codes of every twentieth vector of the embeddings table."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
