"""Removal of byte strings that already occur in an earlier document.

A byte goes when a ``DEPTH``-byte string that covers it also starts in a
document with a smaller id. To find these strings, the suffixes of all texts are
radix-sorted, most significant digit first, and only as deep as ``DEPTH`` bytes;
groups of equal suffixes are then exactly the repeated strings. A suffix leaves
the sort as soon as its group is settled, so most never reach the last pass:

1. The leading digit is the least hash among the ``GRAM``-byte strings inside
   the suffix's first ``DEPTH`` bytes. Neighbouring suffixes mostly share it, so
   a run of them moves as one block: about one row per 19 bytes.
2. The next digit is the hash of the whole block. If an earlier document has the
   same block, all of its suffixes repeat. A block alone under its leading
   digit has no repeats.
3. The last digit, all ``DEPTH`` bytes, is needed only where different blocks
   share a leading digit: at the edges of repeated passages. Equal suffixes
   share that digit too, so the bytes of such blocks move once, by the leading
   digit, and become single suffixes only inside the task that sorts them.

Each pass is read in order with constant memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.shingles import _DOWN, _UP, mix, utf8
from churnkit.session import keep
from churnkit.spec import read_table

DEPTH, GRAM = 50, 16
_STEP = 1 << 16  # suffixes hashed at once
_RAW = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_NO_ID = -(1 << 63)
BLOCKS = "digit long, block long, doc_id long, start long, size int"
_DIGIT_BITS = 40
#: Ranges of the leading digit per shuffle partition; blocks of one range travel packed.
_RANGES = 8
_TOGETHER = 1 << 17  # blocks packed at once
_MASK_BITS = 63  # neighbouring suffixes that travel as bits of one number


def _sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_RAW[data] * _UP[: len(data)], out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    return mix((sums[end] - sums[start]) * _DOWN[: len(sums)][start])


def _blocks(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(digit, block hash, first suffix, number of suffixes) of a text's blocks."""
    for at in range(0, len(data) - DEPTH + 1, _STEP):
        part = data[at : at + _STEP + DEPTH - 1]
        sums = _sums(part)
        least = _hashes(sums, slice(None, -GRAM), slice(GRAM, None))
        span, want = 1, DEPTH - GRAM + 1
        while span < want:
            step = min(span, want - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        size = np.diff(np.append(first, len(least)))
        # Least hashes crowd near zero; mixed again, they fill all ranges evenly.
        # Fewer bits move less; the block's own hash covers its digit, so 96 bits decide.
        yield mix(least[first]) >> np.uint64(64 - _DIGIT_BITS), _hashes(sums, first, first + size + DEPTH - 1) >> np.uint64(8), first + at, size


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Blocks of all texts, one column each, about _TOGETHER at a time: (digit, block, doc_id, start, size)."""
    found, count = [], 0
    for batch in batches:
        for doc, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"])):
            for digit, block, start, size in _blocks(text):
                found.append(np.stack([digit.view(np.int64), block.view(np.int64), np.full(len(start), doc), start, size]))
                count += len(start)
                if count >= _TOGETHER:
                    yield np.concatenate(found, axis=1)
                    found, count = [], 0
    if found:
        yield np.concatenate(found, axis=1)


def _pack_blocks(ranges: int):
    """Blocks in order of their digits, packed by digit range: a third of the size that rows take."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _split(batches):
            rows = rows[:, np.argsort(rows[0])]
            place = rows[0] * ranges >> _DIGIT_BITS
            first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
            packed = []
            for part in np.split(rows, first[1:], axis=1):
                part[0, 1:] = np.diff(part[0])
                # Bytes of equal weight side by side, so that the empty ones compress away.
                planes = np.ascontiguousarray(part).view(np.uint8).reshape(len(part), -1, 8).transpose(0, 2, 1)
                packed.append(zstandard.compress(planes.tobytes(), 1))
            yield pa.record_batch({"place": place[first], "blocks": pa.array(packed, pa.binary())})

    return run


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch["blocks"]:
            planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(5, 8, -1).transpose(0, 2, 1)
            digit, block, doc, start, size = np.ascontiguousarray(planes).view(np.int64)[..., 0]
            yield pa.record_batch({"digit": np.cumsum(digit), "block": block, "doc_id": doc, "start": start, "size": size.astype(np.int32)})


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated blocks (``repeated``) and those that need the last pass, from rows sorted by (digit, block, doc_id).

    Blocks of the first document that has them are held back until their digit
    shows another block: at most one document's rows.
    """
    digit, block, first_doc, several = None, None, 0, False
    held: list[pa.RecordBatch] = []

    def tagged(rows: pa.RecordBatch, repeated: bool) -> pa.RecordBatch:
        return rows.select(["digit", "doc_id", "start", "size"]).append_column("repeated", pa.array(np.full(len(rows), repeated)))

    for batch in batches:
        if not len(batch):
            continue
        digits, blocks, docs = (batch[c].to_numpy() for c in ("digit", "block", "doc_id"))
        new_digit = np.concatenate(([digits[0] != digit], digits[1:] != digits[:-1]))
        new_block = new_digit | np.concatenate(([blocks[0] != block], blocks[1:] != blocks[:-1]))
        first = np.concatenate(([first_doc], docs[new_block]))[np.cumsum(new_block)]
        repeated = docs > first
        group = np.cumsum(new_digit)
        kinds = np.bincount(group, new_block)
        kinds[0] += 1 + several  # blocks seen before under the digit that goes on
        many = kinds[group] > 1
        if held and kinds[0] > 1:
            yield from (tagged(h, False) for h in held)
        if kinds[0] > 1 or group[-1]:
            held = []
        yield tagged(batch.filter(pa.array(repeated)), True)
        yield tagged(batch.filter(pa.array(~repeated & many)), False)
        digit, block, first_doc, several = digits[-1], blocks[-1], first[-1], bool(many[-1])
        if not several:
            held.append(batch.filter(pa.array(~repeated & (group == group[-1]))))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that the suffixes of each open block cover."""
    for batch in batches:
        for doc, packed, spans in zip(batch["doc_id"].to_pylist(), batch["packed"], batch["spans"]):
            data = zstandard.decompress(packed.as_py())
            digit, start, size = (spans.values.field(k) for k in range(3))
            covered = [data[a : a + n + DEPTH - 1] for a, n in zip(start.to_pylist(), size.to_pylist())]
            yield pa.record_batch({"digit": digit, "doc_id": np.full(len(covered), doc), "start": start, "covered": pa.array(covered, pa.binary())})


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes that an earlier document has, from rows sorted by (suffix, doc_id)."""
    suffix, first_doc = None, 0
    for batch in batches:
        if len(batch):
            suffixes, docs = batch["suffix"].to_numpy(), batch["doc_id"].to_numpy()
            new = np.concatenate(([suffixes[0] != suffix], suffixes[1:] != suffixes[:-1]))
            first = np.concatenate(([first_doc], docs[new]))[np.cumsum(new)]
            suffix, first_doc = suffixes[-1], first[-1]
            yield batch.select(["doc_id", "start"]).filter(pa.array(docs > first))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [zstandard.compress(t, 3) for t in utf8(batch["text"])]
        yield pa.record_batch({"doc_id": batch["doc_id"], "packed": pa.array(packed, pa.binary())})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, runs = [], [], []
        for packed, spans in zip(batch["packed"], batch["spans"]):
            data = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8)
            gone = np.zeros(len(data) + 1, dtype=np.int64)
            if spans.is_valid:
                start, size, single = (spans.values.field(k).to_numpy() for k in range(3))
                row, place = np.nonzero(single[:, None] >> np.arange(_MASK_BITS) & 1)
                start = np.concatenate([start[single == 0], start[row] + place])
                size = np.concatenate([size[single == 0], np.ones_like(place)])
                np.add.at(gone, start, 1)
                np.add.at(gone, start + size + DEPTH - 1, -1)
            gone = np.cumsum(gone)[:-1] > 0
            kept.append(data[~gone].tobytes())
            removed.append(int(gone.sum()))
            runs.append(int((np.diff(gone, prepend=False) & gone).sum()))
        sizes = [len(k) + r for k, r in zip(kept, removed)]
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary()),
        })


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) per row; ``kept`` are the remaining bytes.

    Needs unique integer ``doc_id`` and ``text``; other columns are ignored.
    Strings never cross documents and are judged on the input, so removal does not
    depend on order. The first of equal texts stays whole. A null text counts
    as an empty one, a null id as the smallest. Cuts may split a multi-byte character, so ``kept`` is binary.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    moved = docs.mapInArrow(_pack_blocks(partitions * _RANGES), "place long, blocks binary").repartition(partitions, "place")
    ordered = moved.mapInArrow(_unpack_blocks, BLOCKS).sortWithinPartitions("digit", "block", "doc_id")
    settled = keep(ordered.mapInArrow(_settle, "digit long, doc_id long, start long, size int, repeated boolean"), "repeated-blocks")

    # Both joins read this one exchange of the texts: an id that can't be null needs no filter before the inner one.
    texts = docs.mapInArrow(_pack, "doc_id long not null, packed binary").repartition(partitions, "doc_id")
    by_doc = lambda rows, *columns: rows.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("spans"))
    edges = texts.join(by_doc(settled.where("not repeated"), "digit", "start", "size"), "doc_id").select("doc_id", "packed", "spans")
    covered = edges.mapInArrow(_cut, "digit long, doc_id long, start long, covered binary").repartition(partitions, "digit")
    places = covered.select("doc_id", "start", "covered", F.explode(F.sequence(F.lit(0), F.length("covered") - DEPTH)).alias("at"))
    suffixes = places.select(
        F.xxhash64(F.substring("covered", F.col("at") + 1, DEPTH)).alias("suffix"), "doc_id", (F.col("start") + F.col("at")).alias("start")
    )
    later = suffixes.sortWithinPartitions("suffix", "doc_id").mapInArrow(_later, "doc_id long, start long")
    masks = later.groupBy("doc_id", (F.col("start") - F.col("start") % _MASK_BITS).alias("low")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(start % {_MASK_BITS} as int))")).alias("single")
    )
    repeated = settled.where("repeated").select("doc_id", "start", "size", F.lit(0).cast("long").alias("single")).unionByName(
        masks.select("doc_id", F.col("low").alias("start"), F.lit(0).alias("size"), "single")
    )
    return texts.join(by_doc(repeated, "start", "size", "single"), "doc_id", "left").select("doc_id", "packed", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    ).withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the strings that earlier ones have."""
    left = remove_repeats(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
