"""Groups of accounts that share retweets, against comparing every two of them."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from post_reference import decode
from tidewater.operators import overlap
from tidewater.operators.overlap import overlapping_owners
from tidewater.plans import posts
from tidewater.schemas import post_schema


def brute(rows):
    sets, near = defaultdict(set), defaultdict(set)
    for owner, item in rows:
        if owner is not None and item is not None:
            sets[owner].add(item)
    for a, b in combinations(sets, 2):
        if len(sets[a] & sets[b]) > 1:
            near[a].add(b)
            near[b].add(a)
    found = {}
    for start in near:
        group, todo = {start}, [start]
        while todo:
            new = near[todo.pop()] - group
            group |= new
            todo += new
        found[start] = (min(group), len(group), len(near[start]))
    return found


def as_dict(df):
    rows = df.collect()
    found = {r[0]: (r.group_id, r.members, r.linked) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("seed", range(3))
def test_groups_equal_comparing_all_pairs(spark, seed):
    """Made-up owners: most pick a few items, favouring common ones; a crowd has one and the same set."""
    rng = random.Random(seed)
    rows = [(o, int(40 * rng.random() ** (seed + 1))) for o in range(60) for _ in range(rng.randint(0, 5))]
    rows += [(o, i) for o in range(100, 130) for i in (200, 201, 202)] + [(99, 201), (99, 202), (98, 202), (98, 0)]
    rows += rows[:20] + [(None, 1), (5, None)]
    expected = brute(rows)
    assert as_dict(overlapping_owners(spark.createDataFrame(rows, "owner long, item long"))) == expected


def test_second_item_is_the_commonest_of_one_set_only(spark):
    rows = [(1, 10), (1, 11), (2, 10), (2, 11), (2, 12), (3, 11), (3, 12), (4, 12), (5, 12), (6, 12)]
    assert as_dict(overlapping_owners(spark.createDataFrame(rows, "owner long, item long"))) == brute(rows)


def test_nobody_is_linked(spark):
    for rows in ([], [(1, 1), (2, 1), (3, 2)]):
        assert not overlapping_owners(spark.createDataFrame(rows, "owner long, item long")).collect()


def test_accounts_equal_reading_every_post(spark, sf001):
    log = spark.read.parquet(f"{sf001}/tweet_log.parquet").orderBy("timestamp", "partition", "offset").collect()
    current = {}
    for r in log:
        post, problem = decode(r.value, post_schema())
        if not problem and post["id"] is not None:
            current[post["id"]] = ((post["user"] or {}).get("id"), (post["retweeted_status"] or {}).get("id"))
    assert as_dict(posts.coordinated_accounts(spark, sf001)) == brute(current.values())


def test_items_most_owners_share_without_a_row_per_pair(spark):
    """Owners with many items each, ties, repeated rows and nulls."""
    draw = random.Random(5)
    rows = [(f"o{o}", f"i{i}") for o in range(30) for i in draw.sample(range(300), draw.choice([1, 5, 60, 300]))]
    shared = defaultdict(lambda: defaultdict(int))
    by_owner = defaultdict(set)
    for owner, item in rows:
        by_owner[owner].add(item)
    for items in by_owner.values():
        for a in items:
            for b in items - {a}:
                shared[a][b] += 1
    want = {(a, n + 1): (b, c) for a, of in shared.items() for n, (b, c) in enumerate(sorted(of.items(), key=lambda x: (-x[1], x[0]))[:3])}
    members = spark.createDataFrame(rows + rows[:50] + [(None, "i1"), ("o1", None), ("alone", "only")], "owner string, item string")
    found = overlap.most_shared(members, 3)
    assert {(r.item, r.rank): (r.other_item, r.owners) for r in found.collect()} == want
    # Pairs are added up inside the tasks, not exchanged.
    assert "FlatMapGroupsInArrow" in found._jdf.queryExecution().optimizedPlan().toString()
    assert overlap.most_shared(members.where("false"), 3).count() == 0
