"""Shards: sizes, slots and how many groups stay whole."""

from collections import defaultdict

from contrail.llm.sharding import assign_shards, grant


def test_sizes_are_even_and_groups_whole(spark):
    rows = [(i, f"single {i}", 0) for i in range(700)]
    rows += [(1000 + i, f"pair {i // 3}", 0) for i in range(300)] + [(2000 + i, "hot", 0) for i in range(500)]
    rows += [(3000, None, 0), (3001, None, 0), (0, "single 0", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(3)
    got = assign_shards(df, "text").collect()
    shards, groups = defaultdict(list), defaultdict(set)
    for r in got:
        shards[r.shard].append(r.slot)
        groups[r.text].add(r.shard)
    assert sorted((r.doc_id, r.text) for r in got if r.text) == sorted((r[0], r[1]) for r in rows if r[1])
    assert len(shards) == 16 and max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    # The large group needs several shards and nearly all rows without links to make room.
    assert sum(len(groups[f"pair {i}"]) > 1 for i in range(100)) <= 5
    assert len(groups["hot"]) <= 8


def test_few_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a")], "doc_id long, text string")
    assert sorted(r.slot for r in assign_shards(df, "text", 4).collect()) == [0, 0]
    assert assign_shards(df.limit(0), "text").count() == 0


def test_quotas_keep_sizes():
    wanted, free = [[0, 9, 0], [1, 0, 0], [0, 7, 0]], [5, 3, 0]
    moves, fill = grant(wanted, free)
    for b in range(3):
        flow = lambda m: sum(m[a][b] for a in range(3)) - sum(m[b])
        assert flow(moves) + flow(fill) == 0 and sum(fill[b]) <= free[b]
    assert sum(map(sum, moves)) == 5


def test_layout_of_the_input_changes_nothing(spark):
    rows = [(i, f"text {i // 2 if i < 400 else i}") for i in range(1000)] + [(2000 + i, "x" * 20000) for i in range(3)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    places = lambda d: sorted((r.doc_id, r.shard, r.slot) for r in assign_shards(d, "text").select("doc_id", "shard", "slot").collect())
    first = places(df.repartition(2))
    assert first == places(df.repartition(7, "text")) == places(df.orderBy("text"))


def test_equals_a_plain_count_of_cut_groups(spark):
    """No shard boundary cuts a group that would fit, beyond what equal sizes force."""
    rows = [(i, f"group {i % 50}") for i in range(1000)] + [(1000 + i, f"single {i}") for i in range(600)]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), "text", 8).collect()
    shards = defaultdict(set)
    for r in got:
        shards[r.text].add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) == 0
