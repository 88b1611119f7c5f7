"""Benchmark decontamination: test items that appear inside training documents.

A document is contaminated by an item when it holds at least ``percent`` / 100
of the item's distinct five-word shingles. An item is short and a document may
be very long, so their Jaccard similarity says little. The search therefore
partitions both sides by size:

* Documents of one size class and items of one size class use MinHash
  signatures with a common number of bins. The number grows with the ratio of
  the sizes, so that a contained item agrees with its document on about
  ``AGREEMENTS`` bins, however long the document is.
* A document that agrees with an item on any bin is checked exactly, shingle by
  shingle.

Items are taken in blocks of bounded size. A block's signatures travel to the
tasks that read the documents, so documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.shingles import shingle_set, utf8
from churnkit.spec import read_table

#: Bytes of item texts in one block, on average.
BLOCK_BYTES = 1 << 20
#: Bins on which a fully contained item is expected to agree. Missing an item
#: needs every one of them to disagree.
AGREEMENTS = 32


def _bins(document_class: int, item_class: int) -> int:
    """Log2 of the number of bins for two size classes (log2 of the set sizes)."""
    spare = max(0, 3 - item_class) * 3  # tiny items have few chances to agree
    return min(60, max(5, document_class + AGREEMENTS.bit_length() - item_class + spare))


def minima(values: np.ndarray, bins: int) -> np.ndarray:
    """The smallest hash in each non-empty bin of a sorted set (one-permutation MinHash)."""
    place = values >> np.uint64(64 - bins)
    return values[np.concatenate(([True], place[1:] != place[:-1]))]


class ItemBlock:
    """The shingle sets of some items, searchable by document size class."""

    def __init__(self, rows: list[tuple[int, str]]):
        self.items = [(item, shingle_set(np.frombuffer(text.encode(), np.uint8))) for item, text in rows if text]
        self.items = [(item, values) for item, values in self.items if len(values)]
        self.classes = defaultdict(list)
        for k, (_, values) in enumerate(self.items):
            self.classes[len(values).bit_length() - 1].append(k)
        self.tables: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def _table(self, document_class: int, item_class: int) -> tuple[np.ndarray, np.ndarray]:
        key = document_class, item_class
        if key not in self.tables:
            signed = [(k, minima(self.items[k][1], _bins(*key))) for k in self.classes[item_class]]
            values = np.concatenate([m for _, m in signed])
            order = np.argsort(values)
            self.tables[key] = values[order], np.concatenate([np.full(len(m), k) for k, m in signed])[order]
        return self.tables[key]

    def search(self, document: np.ndarray, percent: int) -> Iterator[tuple[int, int, int]]:
        """(item, shared shingles, item shingles) for each item the document contains."""
        if not len(document):
            return
        size = len(document).bit_length()
        for item_class in list(self.classes):
            table, owner = self._table(size, item_class)
            signature = minima(document, _bins(size, item_class))
            low, high = np.searchsorted(table, signature), np.searchsorted(table, signature, side="right")
            hit = np.flatnonzero(high > low)
            for k in sorted({int(o) for a, b in zip(low[hit], high[hit]) for o in owner[a:b]}):
                item, values = self.items[k]
                place = np.minimum(np.searchsorted(document, values), len(document) - 1)
                shared = int((document[place] == values).sum())
                if 100 * shared >= percent * len(values):
                    yield item, shared, len(values)


def _search(block_rows: list[tuple[int, str]], percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = ItemBlock(block_rows)
        for batch in batches:
            found = [
                (doc, *match)
                for doc, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"]))
                for match in block.search(shingle_set(text), percent)
            ]
            columns = zip(*found) if found else [[]] * 4
            names = ["doc_id", "item_id", "n_shared", "n_item"]
            yield pa.record_batch({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})

    return run


def contaminated(docs: DataFrame, items: DataFrame, percent: int = 80, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document and test item it contains.

    Needs ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``items``; other columns are ignored. Returns doc_id, item_id, n_shared,
    n_item (distinct shingles). Null and empty texts match nothing. An item
    under five words is found only where it is the whole document. Repeated
    items are reported each.
    """
    docs = docs.select("doc_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    placed = items.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block")).where("text is not null")
    schema = "doc_id long, item_id long, n_shared long, n_item long"
    parts = []
    for k in range(blocks):
        rows = [(r["item_id"], r["text"]) for r in placed.where(F.col("block") == k).collect()]
        parts.append(docs.mapInArrow(_search(rows, percent), schema))
    return reduce(DataFrame.unionByName, parts)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found inside the documents table."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def without_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a test item."""
    return docs.join(contaminated(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
