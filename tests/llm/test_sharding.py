import random
import zlib

from churnkit.llm.sharding import SLOTS, rebalance, shard_documents
from churnkit.session import new_work_dir

SCHEMA = "doc_id long, text string, shard string"


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(6)
    texts = [None, "", "é" * 50] + ["copy of one text"] * 900 + ["x" * rng.randrange(1, 400) + str(i) for i in range(2000)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    folder = new_work_dir(spark, "test-shards")
    found = shard_documents(spark.createDataFrame(rows, SCHEMA), folder, shards=8).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    load = [0] * 8
    for r in found:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        load[r.shard] += r.size
    for shard in range(8):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    assert max(load) - min(load) < 0.01 * sum(load)

    more = rows + [(10_000 + i, "y" * 300 + str(i), "") for i in range(300)]
    again = shard_documents(spark.createDataFrame(more, SCHEMA), folder, shards=8).collect()
    before = {r.doc_id: r.shard for r in found}
    assert {r.map_version for r in again} == {2}
    assert sum(before.get(r.doc_id, r.shard) != r.shard for r in again) < 0.1 * len(again)


def test_rebalancing_fills_a_new_shard():
    sizes = {slot: 10 + slot % 7 for slot in range(SLOTS)}
    old = {slot: slot % 4 for slot in range(SLOTS)}
    new = rebalance(old, sizes, 5)
    assert sum(new[s] not in (old[s], 4) for s in old) < 10  # the last bytes even out among the others
    load = [sum(sizes[s] for s in new if new[s] == k) for k in range(5)]
    assert max(load) - min(load) <= 16


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], SCHEMA), new_work_dir(spark, "test-shards")).collect() == []
