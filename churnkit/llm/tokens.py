"""Token counts, encoding and decoding of text columns with a SentencePiece model."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from churnkit.llm.pieces import piece_model
from churnkit.spec import read_table

MODEL_FILE = "piece_bpe_32k.model"
#: Encoded texts given back at once.
ROWS_AT_ONCE = 200


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes, by default ``MODEL_FILE`` in the folder that TOKENIZER_DIR names.

    The driver reads it once and tasks get the bytes, so executors need no copy.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)).read_bytes()


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_tokens) per row, over whole texts. Null and empty texts have no tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in batches:
            counts = [pieces.count(t.as_py() or "") for t in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"].cast(pa.int64()), "n_tokens": pa.array(counts, pa.int64())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long")


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids, restored) per row, over whole texts.

    ``restored`` tells whether decoding the ids gives the text back; it is false
    only for texts that hold the tokenizer's own space sign, which decodes to a
    space. A null text counts as an empty one and has no ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                rows, restored = [], []
                for value in part["text"]:
                    text = value.as_py() or ""
                    ids = pieces.encode(text)
                    rows.append(np.array(ids, dtype=np.int32))
                    restored.append(pieces.decode(ids) == text)
                sizes = np.array([len(r) for r in rows])
                offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": part["doc_id"].cast(pa.int64()), "n_tokens": pa.array(sizes, pa.int64()),
                    "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows))), "restored": pa.array(restored),
                })

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids array<int>, restored boolean")


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, text) from rows of (doc_id, ids). Null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in batches:
            texts = [pieces.decode(ids.as_py() or []) for ids in batch["ids"]]
            yield pa.record_batch({"doc_id": batch["doc_id"].cast(pa.int64()), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of each document."""
    return count_tokens(read_table(spark, root, "documents"), read_model())


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of each document."""
    return encode_texts(read_table(spark, root, "documents"), read_model())
