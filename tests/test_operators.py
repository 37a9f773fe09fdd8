"""Table operators on small rows built here, odd rows included."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.operators import aggregates as agg
from logtally.operators import joins, ranking, transforms

# A repeated row, an unknown department, none at all, and a department without staff.
EMPLOYEE_ROWS = [(7, "Ida"), (8, "Noor"), (12, "Pavel"), (None, "Quinn"), (7, "Ida")]
DEPARTMENT_ROWS = [(7, "Archive"), (8, "Kitchen"), (9, "Garage")]


def frames(spark):
    e = spark.createDataFrame(EMPLOYEE_ROWS, "dept_id int, name string")
    d = spark.createDataFrame(DEPARTMENT_ROWS, "dept_id int, dept_name string")
    return e, d


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_joins_are_bags_and_null_matches_nothing(spark):
    e, d = frames(spark)
    inner = rows(joins.join_inner(e, d, "dept_id"), "dept_id", "name", "dept_name")
    assert inner == sorted([(7, "Ida", "Archive")] * 2 + [(8, "Noor", "Kitchen")], key=repr)
    left = joins.join_left(e, d, "dept_id")
    assert left.count() == 5 and left.where(F.col("dept_name").isNull()).count() == 2
    right = rows(joins.join_right(e, d, "dept_id"), "dept_id", "name", "dept_name")
    assert (9, None, "Garage") in right and len(right) == 4


@settings(max_examples=15, deadline=None)
@given(
    values=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-50, 50)), max_size=60),
    parts=st.integers(1, 6),
)
def test_custom_combiner_matches_native_aggregate(spark, values, parts):
    df = spark.createDataFrame(values, "k string, v long").repartition(parts)
    native = dict(rows(df.groupBy("k").agg(F.sum("v").alias("s")), "k", "s"))
    custom = agg.aggregate_by_key_custom(df, ["k"], "v", 0, lambda s, v: s + v, lambda a, b: a + b, T.LongType())
    assert dict(rows(custom, "k", "state")) == native
    total = agg.aggregate_by_key_custom(df, [], "v", 0, lambda s, v: s + v, lambda a, b: a + b, T.LongType())
    assert total.first()["state"] == sum(v for _, v in values)


def test_group_values_keeps_repeats_in_order(spark):
    df = spark.createDataFrame([(1, 3), (1, 1), (1, 3), (2, 5), (2, None)], "k int, v int")
    got = dict(rows(agg.group_values(df, ["k"], "v", "vs"), "k", "vs"))
    assert got == {1: [1, 3, 3], 2: [5]}


def test_count_matching_observes_the_same_pass(spark):
    df = spark.createDataFrame([("a",), ("!",), ("#",)], "t string")
    observed, obs = agg.count_matching(df, "symbols", F.col("t").isin("!", "#"))
    observed.groupBy("t").count().collect()
    assert obs.get["symbols"] == 2


def test_filters_and_lookup(spark):
    df = spark.createDataFrame([("a",), (".",), ("+",), ("!",), (None,)], "t string")
    assert rows(transforms.drop_tokens(df, "t", [".", "+"]), "t") == [("!",), ("a",)]
    assert rows(transforms.filter_by_lookup(df, "t", ["!", "."]), "t") == [("+",), ("a",), (None,)]
    lookup = spark.createDataFrame([("!",)], "s string")
    assert rows(transforms.filter_by_lookup(df, "t", lookup, "s", keep_matches=True), "t") == [("!",)]


def test_top_k_breaks_ties_by_key_at_any_partitioning(spark):
    data = [("w%02d" % i, 5 if i < 6 else 1) for i in range(12)]
    for parts in (1, 3, 8):
        df = spark.createDataFrame(data, "word string, n long").repartition(parts)
        top = ranking.top_k(df, 3, [F.col("n").desc(), F.col("word")])
        assert [tuple(r) for r in top.orderBy("rank").collect()] == [(1, "w00", 5), (2, "w01", 5), (3, "w02", 5)]


def test_map_partitions_pays_setup_once_per_partition(spark):
    import pyarrow as pa

    def tag(batches):
        setup = {"opened": 1}
        for batch in batches:
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([setup["opened"]] * n, pa.int64())], ["id", "opened"]
            )

    df = spark.range(50).repartition(4)
    out = transforms.map_partitions(df, tag, "id long, opened long")
    assert sorted(r.id for r in out.collect()) == list(range(50))
    assert {r.opened for r in out.collect()} == {1}


def test_projections_and_flat_map(spark):
    df = spark.createDataFrame([("hello", 4), ("her", 3)], "word string, n long")
    assert rows(transforms.swap_pair(df, "word", "n"), "n", "word") == [(3, "her"), (4, "hello")]
    doubled = transforms.map_values(df, "n", F.col("n") * 2)
    assert rows(doubled, "word", "n") == [("hello", 8), ("her", 6)]
    lists = spark.createDataFrame([(1, [3, 4]), (2, [])], "k int, vs array<int>")
    assert rows(lists.select("k", transforms.sum_array("vs").alias("s")), "k", "s") == [(1, 7), (2, 0)]
    flat = transforms.flat_map(lists, F.col("vs"), "v", keep=["k"], position="i")
    assert rows(flat, "k", "i", "v") == [(1, 0, 3), (1, 1, 4)]
    projected = transforms.project(df, F.upper("word").alias("w"))
    assert rows(projected, "w") == [("HELLO",), ("HER",)]


def test_sorts(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5)], "word string, n long")
    by_n = ranking.sort_by(df, F.col("n"), ascending=False, tie_break=["word"])
    assert [r.word for r in by_n.collect()] == ["c", "a", "b"]
    by_key = ranking.sort_by_key(df, "word", ascending=False)
    assert [r.word for r in ranking.take_first(by_key, 2).collect()] == ["c", "b"]


def test_side_effects_run_on_executors(spark, tmp_path):
    import json
    import os
    from contextlib import contextmanager

    from logtally.sinks.side_effects import for_each_partition, for_each_row

    folder = str(tmp_path)

    def write_row(row):
        with open(os.path.join(folder, f"row-{row.id}.json"), "w") as fh:
            json.dump(row.asDict(), fh)

    for_each_row(spark.range(5), write_row)
    assert sorted(os.listdir(folder)) == [f"row-{i}.json" for i in range(5)]

    @contextmanager
    def opened():
        from pyspark import TaskContext

        path = os.path.join(folder, f"part-{TaskContext.get().partitionId()}.txt")
        with open(path, "w") as fh:
            yield fh

    def write_batch(fh, batch):
        fh.write("".join(f"{r.id}\n" for r in batch))

    for_each_partition(spark.range(0, 20, 1, 3), opened, write_batch, batch_size=4)
    parts = [p for p in os.listdir(folder) if p.startswith("part-")]
    assert len(parts) == 3
    ids = sorted(int(x) for p in parts for x in open(os.path.join(folder, p)).read().split())
    assert ids == list(range(20))


def test_current_rating_store_merges_batches_in_any_order(spark, tmp_path):
    from logtally.plans import ratings as rt

    rows = [(1, 10, 3.0, 100), (1, 10, 4.0, 200), (1, 10, 2.0, 200), (2, 10, 5.0, 50), (2, 11, 1.0, 70),
            (2, 11, 1.0, 70)]
    schema = rt.CurrentRatingStore.SCHEMA
    expected = {(1, 10, 4.0, 200), (2, 10, 5.0, 50), (2, 11, 1.0, 70)}
    one = rt.CurrentRatingStore(spark, str(tmp_path / "one"))
    assert {tuple(r) for r in one.upsert(spark.createDataFrame(rows, schema)).collect()} == expected
    split = rt.CurrentRatingStore(spark, str(tmp_path / "split"))
    for part in (rows[3:], rows[:2], rows[2:3], rows[:2]):
        table = split.upsert(spark.createDataFrame(part, schema))
    assert {tuple(r) for r in table.collect()} == expected
    split.compact()
    split.upsert(spark.createDataFrame([(3, 12, 2.5, 10)], schema))
    assert {tuple(r) for r in split.read().collect()} == expected | {(3, 12, 2.5, 10)}


def test_folds_on_an_empty_table(spark):
    from logtally.plans import ratings as rt

    empty = spark.createDataFrame([], rt.CurrentRatingStore.SCHEMA)
    assert rt.ratings_sum(empty).first()["total"] == 0.0
    assert rt.latest_rating_time(empty).first()["latest"] is None
    assert rt.rating_rows_fold(empty).first()["rows"] == 0
    assert tuple(rt.ratings_mean(empty).first()) == (0, 0.0, None)


def test_id_gaps_between_blocks_of_every_level(spark):
    import random

    from logtally.plans import students

    rng = random.Random(3)
    ids = sorted(set(rng.randrange(0, 1 << 40) for _ in range(300)) | set(range(70_000, 70_050)) | {5, 6, 8, -3, -(1 << 50), 1 << 62})
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    expected = [(a + 1, b - 1, b - a - 1) for a, b in zip(ids, ids[1:]) if b - a > 1]
    assert sorted(tuple(r) for r in students.id_gaps(df.union(df)).collect()) == expected
    assert students.id_gaps(df.limit(0)).count() == 0


def test_fold_by_key_gives_zero_for_keys_without_values(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", None)], "k string, v int")
    got = agg.fold_by_key(df, ["k"], F.sum("v"), 0, "total").collect()
    assert sorted(map(tuple, got)) == [("a", 3), ("b", 0)]
