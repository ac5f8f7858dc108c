import zlib
from collections import Counter, defaultdict

import pytest
from corpus import DOCS, documents, prose

from tidewater.llm.sharding import shard_documents


def least_capacity(sizes, shards):
    """The smallest capacity by trying them one by one."""
    capacity = max(sizes)
    while True:
        used, room = 1, capacity
        for s in sizes:
            if s > room:
                used, room = used + 1, capacity
            room -= s
        if used <= shards:
            return capacity
        capacity += 1


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_smallest_largest_shard_with_whole_groups(spark, shards):
    rows = [(i, prose(i % 23, 1 + i * 7 % 40)) for i in range(60)] + [(i, "copy " * 30) for i in range(60, 90)]
    rows += [(90, None), (91, ""), (None, "é"), (92, "x" * 3000)]
    got = shard_documents(documents(spark, rows), shards).collect()
    assert len(got) == len(rows) and {r.law for r in got} == {"bytes"}
    text = {i: t or "" for i, t in rows}
    groups, places = defaultdict(set), defaultdict(list)
    for r in got:
        assert r.size == len(text[r.doc_id].encode()) + 1 and r.text_crc32 == zlib.crc32(text[r.doc_id].encode())
        groups[text[r.doc_id]].add(r.shard)
        places[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in groups.values()) and set(places) <= set(range(shards))
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    import hashlib
    sizes = Counter()
    for _, t in rows:
        sizes[hashlib.sha256((t or "").encode()).digest()] += len((t or "").encode()) + 1
    loads = Counter()
    for r in got:
        loads[r.shard] += r.size
    assert max(loads.values()) <= least_capacity([sizes[k] for k in sorted(sizes)], shards)


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], DOCS)).count() == 0
