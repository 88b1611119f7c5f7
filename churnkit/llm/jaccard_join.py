"""Exact n-gram Jaccard self-join with PartEnum signatures.

Two documents link when the Jaccard similarity of their word-shingle sets is
at least ``percent`` / 100. The join finds every link without comparing all
pairs:

1. **Equal-size bands.** Sets are put in bands of similar size. Linked sets lie
   in one band or in neighbouring ones, so a set near the lower end of the next
   band also takes part there. Within a band, linked sets differ in at most
   ``k`` elements, a bound that follows from the sizes.
2. **Signatures.** The 64-bit feature domain is cut into parts of three cells each.
   Sets that differ in at most ``k`` elements have a part with at most one
   difference among any ``k // 2 + 1`` of them, so they agree on two of its three
   cells. Every pair of cells of a part is one signature. Parts with two empty cells
   don't count towards the number needed; a set that runs out of parts also signs
   with another arrangement of the domain.
3. **Candidates.** One shuffle brings equal signatures together. Small groups
   give all their pairs. A large group (near copies, or texts that share a
   passage) gives links to its first member only.
4. **Exact check** of each candidate pair on the real sets, then connected
   components. A large group whose members ended in one component is done.
5. **Centres.** A first member is an arbitrary near copy, too far from some of the
   others. The text that most open groups share is the one with the fewest edits of its
   own, so members outside its component are compared with it.
6. **Open groups.** Members of the groups still open are matched once more, by
   their rarest shingles and their sizes, and only across components. How rare the
   first common shingle is bounds the overlap, so near copies just under the threshold,
   whose own edits are rare, give hardly any pairs.

Exact copies share one representative before anything is compared.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.components import connected_components
from churnkit.llm.shingles import WIDTH, mix, shingle_set, utf8
from churnkit.session import keep
from churnkit.spec import read_table

#: Width ratio of a size band, and spare parts per needed part. They set the
#: number of signatures, never the result.
BAND_RATIO, SPARE = 1.6, 0.05
#: Groups of equal signatures up to this size give all their pairs at once.
SMALL_GROUP = 8
#: Ranges whose element counts rule out most pairs before their texts are compared.
OUTLINE = 64
#: Signatures that a task holds before it passes them on; one text may go beyond.
SIGNATURES_AT_ONCE = 1 << 17
#: Sets remembered per task, so that copies do not send their signatures again.
REMEMBERED = 1 << 18


def _band_edges() -> list[int]:
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_RATIO)))
    return edges


_EDGES = _band_edges()


def set_key(values: np.ndarray) -> int:
    """A signed 64-bit key of a whole set; equal sets have equal keys."""
    total = int(np.add.reduce(mix(values ^ np.uint64(0x5851F42D4C957F2D)))) + len(values)
    return int(mix(np.array([total & (1 << 64) - 1], dtype=np.uint64)).view(np.int64)[0])


def signatures(values: np.ndarray, percent: int, seed: int = 0) -> np.ndarray:
    """PartEnum signatures of a sorted set, as signed 64-bit values.

    Any two different sets with a Jaccard similarity of at least ``percent`` /
    100 have one in common, for every ``seed``.
    """
    n, out = len(values), []
    own = bisect_right(_EDGES, n) - 1
    for band in (own, own + 1):
        low, high = _EDGES[band], _EDGES[band + 1] - 1
        largest = min(high, 100 * n // percent)  # partner in this band
        differing = (n + largest) * (100 - percent) // (100 + percent)
        if largest < low or not differing:
            continue
        needed = differing // 2 + 1
        most = high * (100 - percent) // (100 + percent) + 1  # needed by the largest sets of the band
        parts = most + int(SPARE * most) + 2
        turn = seed * 64
        while True:
            arranged = values if not turn else np.sort(mix(values + np.uint64(turn * 0x9E3779B97F4A7C15 & (1 << 64) - 1)))
            place = ((arranged >> np.uint64(32)) * np.uint64(3 * parts)) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
            cells = np.zeros(3 * parts, dtype=np.uint64)
            cells[place[first]] = np.add.reduceat(mix(arranged), first)
            cells = cells.reshape(parts, 3)
            full = np.flatnonzero((cells != 0).sum(axis=1) > 1)
            enough = len(full) >= needed
            cells = cells[: full[needed - 1] + 1] if enough else cells
            following = np.roll(cells, -1, axis=1)
            name = np.arange(cells.size, dtype=np.uint64).reshape(cells.shape) + np.uint64((band << 40) + (turn << 48))
            out.append(mix(cells + mix(following + mix(name)))[(cells != 0) | (following != 0)])
            if enough:
                break
            turn += 1
    return np.concatenate(out).view(np.int64) if out else np.empty(0, dtype=np.int64)


def outline(values: np.ndarray) -> bytes:
    """How many elements lie in each of OUTLINE ranges of the domain, 255 at most."""
    return np.minimum(np.bincount(values >> np.uint64(58), minlength=OUTLINE), 255).astype(np.uint8).tobytes()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed texts, which travel in half the space, with the keys and outlines of their sets."""
    for batch in batches:
        texts = utf8(batch["text"])
        sets = [shingle_set(t) for t in texts]
        yield pa.record_batch({
            "id": batch["id"], "member": pa.array([set_key(s) for s in sets], pa.int64()),
            "text": pa.array([zstandard.compress(t, 3) for t in texts], pa.binary()),
            "outline": pa.array([outline(s) for s in sets], pa.binary()),
        })


def _unpack(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(text.as_py()), np.uint8)


def _describe(ids: str, text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t) for t in utf8(batch[text])]
            yield pa.record_batch({
                ids: batch[ids].cast(pa.int64()),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "member": pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
            })

    return run


def _sign(text: str, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        found, owner, held = [], [], 0
        for batch in batches:
            for t in utf8(batch[text]):
                values = shingle_set(t)
                if len(values) and (key := set_key(values)) not in seen:
                    if len(seen) < REMEMBERED:
                        seen.add(key)
                    found.append(signatures(values, percent))
                    owner.append(np.full(len(found[-1]), key))
                    held += len(found[-1])
                if held >= SIGNATURES_AT_ONCE:
                    yield pa.record_batch({"signature": np.concatenate(found), "member": np.concatenate(owner)})
                    found, owner, held = [], [], 0
        if found:
            yield pa.record_batch({"signature": np.concatenate(found), "member": np.concatenate(owner)})

    return run


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for member, text in zip(batch["member"].to_numpy(), batch["text"]):
            values = shingle_set(_unpack(text)).view(np.int64)
            yield pa.record_batch({"signature": values, "member": np.full(len(values), member)})


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """(signature, member, size, first member) of distinct rows sorted by (signature, member).

    A small group comes in one piece. A large one may come in several and has the
    size SMALL_GROUP + 1. Holds at most one small group between batches.
    """
    held = np.empty((2, 0), dtype=np.int64)
    open_group, hub = None, 0  # the large group that the last rows belonged to

    def whole(rows: np.ndarray) -> tuple[np.ndarray, ...]:
        start = np.flatnonzero(np.concatenate(([True], rows[0, 1:] != rows[0, :-1])))
        size = np.diff(np.append(start, rows.shape[1]))
        return *rows, np.repeat(np.minimum(size, SMALL_GROUP + 1), size), np.repeat(rows[1, start], size)

    for batch in batches:
        rows = np.stack([batch["signature"].to_numpy(), batch["member"].to_numpy()])
        if open_group is not None:
            same = int(np.searchsorted(rows[0], open_group, side="right"))
            if same:
                yield *rows[:, :same], np.full(same, SMALL_GROUP + 1), np.full(same, hub)
            if same == rows.shape[1]:
                continue
            rows, open_group = rows[:, same:], None
        rows = np.concatenate([held, rows], axis=1)
        new = np.ones(rows.shape[1], dtype=bool)
        new[1:] = (rows[:, 1:] != rows[:, :-1]).any(axis=0)
        rows = rows[:, new]
        last = int(np.searchsorted(rows[0], rows[0, -1]))
        if rows.shape[1] - last > SMALL_GROUP:
            open_group, hub, last = rows[0, -1], rows[1, last], rows.shape[1]
        held = rows[:, last:]
        if last:
            yield whole(rows[:, :last])
    if held.shape[1]:
        yield whole(held)


def _pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs: (a, b, null) in a small group, (first, b, signature) for each member of a large one."""
    for group, member, size, first in _grouped(batches):
        left, right = [member[:0]], [member[:0]]
        for step in range(1, SMALL_GROUP):
            both = np.flatnonzero((group[step:] == group[:-step]) & (size[step:] <= SMALL_GROUP))
            left.append(member[both])
            right.append(member[both + step])
        couples = np.unique(np.stack([np.concatenate(left), np.concatenate(right)]), axis=1)
        yield _pairs_batch(couples[0], couples[1], None)
        large = size > SMALL_GROUP
        yield _pairs_batch(first[large], member[large], group[large])


def _pairs_batch(a: np.ndarray, b: np.ndarray, group: np.ndarray | None) -> pa.RecordBatch:
    groups = pa.nulls(len(a), pa.int64()) if group is None else pa.array(group)
    return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "signature": groups})


def _possible(percent: int):
    """Pairs whose outlines differ by no more than linked sets can."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch[f"outline_{e}"].to_pylist()), np.uint8).reshape(-1, OUTLINE).astype(int) for e in "ab")
            total = batch["n_a"].to_numpy() + batch["n_b"].to_numpy()
            apart = np.maximum(np.abs(left - right).sum(axis=1), np.abs(batch["n_a"].to_numpy() - batch["n_b"].to_numpy()))
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * apart <= (100 - percent) * total))

    return run


def _verify(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, values = None, None  # rows come sorted by the left text
        for batch in batches:
            linked = []
            for a, left, right in zip(batch["a"].to_pylist(), batch["left"], batch["right"]):
                if a != last:
                    last, values = a, shingle_set(_unpack(left))
                other = shingle_set(_unpack(right))
                both = len(np.intersect1d(values, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(values) + len(other) - both))
            yield pa.record_batch({"a": batch["a"], "b": batch["b"]}).filter(pa.array(linked, pa.bool_()))

    return run


def _candidates(signed: DataFrame) -> DataFrame:
    grouped = signed.repartition("signature").sortWithinPartitions("signature", "member")
    return keep(grouped.mapInArrow(_pair_up, "a long, b long, signature long"), "jaccard-candidates")


def jaccard_components(docs: DataFrame, ids: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Each document's shingle count and component.

    Returns ``ids``, ``n_shingles``, ``component_id`` (the smallest id reachable
    by links, its own included) for every row of ``docs``. Ids are integers; they may
    repeat, and a null id counts as the largest. Null and empty texts have no shingles, link with nothing
    and form their own component. Texts under five words link with their
    copies. Columns besides ``ids`` and ``text`` are ignored.
    """
    docs = docs.select(F.col(ids).cast("long").alias("id"), F.col(text).alias("text"))
    described = keep(docs.mapInArrow(_describe("id", "text"), "id long, n_shingles long, member long"), "jaccard-sets")
    first = described.where("member is not null").groupBy("member").agg(F.min("id").alias("id"), F.max("n_shingles").alias("n"))

    found = _candidates(docs.select("text").mapInArrow(_sign("text", percent), "signature long, member long"))
    wanted = found.select(F.explode(F.array("a", "b")).alias("member")).distinct().join(first, "member")
    packed = docs.mapInArrow(_pack, "id long, member long, text binary, outline binary")
    same = packed["id"].eqNullSafe(wanted["id"]) & (packed["member"] == wanted["member"])
    texts = keep(packed.join(wanted, same).select(packed["member"], "text", "n", "outline"), "jaccard-texts")
    links = _linked(found, texts, percent)
    labels = connected_components(links, "a", "b")
    unsolved = _open_groups(found.where("signature is not null").select("signature", F.col("b").alias("member")), labels)
    if not unsolved.isEmpty():
        links = links.unionByName(_linked(_to_centres(unsolved), texts, percent))
        labels = connected_components(links, "a", "b")
        unsolved = _open_groups(unsolved.select("signature", "member"), labels)
    if not unsolved.isEmpty():
        members = keep(unsolved.select("member", "component").distinct().join(texts, "member"), "jaccard-open")
        links = links.unionByName(_linked(_across(members, percent), texts, percent))
        labels = connected_components(links, "a", "b")

    smallest = (
        first.join(labels.withColumnRenamed("node", "member"), "member", "left")
        .select("member", "id", F.coalesce("component", "member").alias("component"))
    )
    roots = smallest.groupBy("component").agg(F.min("id").alias("component_id"))
    of_set = smallest.join(roots, "component").select("member", "component_id")
    return described.join(of_set, "member", "left").select(
        F.col("id").alias(ids), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def _linked(found: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The candidate pairs that the exact check confirms."""
    pairs = found.where("a != b").select("a", "b").distinct()
    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("member").alias(end), F.col("n").alias(f"n_{end}"), F.col("outline").alias(f"outline_{end}")), end)
    compared = (
        pairs.mapInArrow(_possible(percent), "a long, b long")
        .join(texts.select(F.col("member").alias("a"), F.col("text").alias("left")), "a")
        .join(texts.select(F.col("member").alias("b"), F.col("text").alias("right")), "b")
        .select("a", "b", "left", "right")
    )
    return keep(compared.mapInArrow(_verify(percent), "a long, b long"), "jaccard-links")


def _open_groups(members: DataFrame, labels: DataFrame) -> DataFrame:
    """(signature, member, component) of those groups of (signature, member) that span several components."""
    placed = keep(
        members.join(labels.withColumnRenamed("node", "member"), "member", "left")
        .select("signature", "member", F.coalesce("component", "member").alias("component")),
        "jaccard-groups",
    )
    spread = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.join(spread, "signature").select("signature", "member", "component")


def _to_centres(unsolved: DataFrame) -> DataFrame:
    """(centre, member) pairs in different components: a group's centre is its member that most open groups share."""
    shared = unsolved.groupBy("member").agg(F.count("*").alias("groups"))
    centre = F.max(F.struct("groups", "member", "component")).alias("centre")
    centres = unsolved.join(shared, "member").groupBy("signature").agg(centre)
    return (
        unsolved.join(centres, "signature").where("component != centre.component")
        .select(F.col("centre.member").alias("a"), F.col("member").alias("b")).distinct()
    )


def _across(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of members in different components that may link, by their rarest common shingle.

    All shingles are ordered from rare to frequent. If a set's first common shingle
    with a partner is at place ``i``, they share at most ``n - i``, which limits the
    partner's size. A shingle whose limit is below the smallest possible partner is
    not matched. Of a shingle's members, those outside its largest component meet the
    others; copies inside that component never meet each other.
    """
    elements = members.select("member", "text").mapInArrow(_elements, "signature long, member long")
    shared = elements.join(elements.groupBy("signature").agg(F.count("*").alias("owners")).where("owners > 1"), "signature")
    ordered = shared.groupBy("member").agg(F.array_sort(F.collect_list(F.struct("owners", "signature"))).alias("shared"))
    placed = ordered.join(members.select("member", "component", "n"), "member").select(
        "member", "component", "n", F.size("shared").alias("several"), F.posexplode("shared").alias("at", "element")
    )
    left = F.col("several") - F.col("at")  # shingles of one owner come first and match nothing
    limit = F.floor(left * (100 + percent) / percent) - F.col("n")
    posted = keep(
        placed.select("element.signature", "member", "component", "n", limit.alias("limit")).where(F.col("limit") * 100 >= F.col("n") * percent),
        "jaccard-rare",
    )
    sizes = posted.groupBy("signature", "component").agg(F.count("*").alias("size"))
    mixed = sizes.groupBy("signature").agg(F.max(F.struct("size", "component")).alias("top"), F.count("*").alias("kinds")).where("kinds > 1")
    met = posted.join(mixed.select("signature", F.col("top.component").alias("main")), "signature")
    outside = met.where("component != main").select(
        "signature", F.col("member").alias("a"), F.col("component").alias("component_a"), F.col("n").alias("n_a"), F.col("limit").alias("limit_a")
    )
    return (
        outside.join(met, "signature")
        .where("component != component_a and n <= limit_a and n_a <= limit and (component = main or a < member)")
        .select("a", F.col("member").alias("b"))
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents table: one row per document."""
    return jaccard_components(read_table(spark, root, "documents", ["doc_id", "text"]))
