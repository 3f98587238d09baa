"""Operators on small rows built here, including the odd cases the stored tables rarely reach."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.text import integer_text, space_tokens
from rivulet.functions.times import wall_clock_ts
from rivulet.operators import aggregates as agg
from rivulet.operators import joins, ordering, sampling, sets, transforms, windows, words
from rivulet.sources import files


def _ints(spark, values, name="value"):
    return spark.createDataFrame([(v,) for v in values], f"{name} int")


def test_tokens_follow_single_space_split(spark):
    lines = ["a b", "", "   ", " a  b ", "a\tb c", "x　y  "]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [r[0] for r in df.select(space_tokens("value")).collect()]
    assert got == [["a", "b"], [""], [], ["", "a", "", "b"], ["a\tb", "c"], ["x　y"]]


def test_word_count_counts_the_empty_token(spark):
    df = spark.createDataFrame([("hello world",), ("",), ("hello  ",)], "value string")
    got = {r.word: r.n for r in words.word_count(df).collect()}
    assert got == {"hello": 2, "world": 1, "": 1}


def test_expand_range_is_empty_when_start_passes_stop(spark):
    df = spark.createDataFrame([(1, 3), (2, 5), (3, 6), (4, None)], "key int, age int")
    got = [r.value for r in transforms.expand_range(df, "age", 5).collect()]
    assert sorted(got) == [3, 4, 5, 5]


def test_three_subtracts_differ(spark):
    a, b = _ints(spark, [4, 4, 6, 6]), _ints(spark, [6])
    assert sorted(r[0] for r in sets.subtract_all_copies(a, b).collect()) == [4, 4]
    assert sorted(r[0] for r in sets.except_distinct(a, b).collect()) == [4]
    assert sorted(r[0] for r in sets.except_all(a, b).collect()) == [4, 4, 6]


def test_subtract_removes_null_when_right_holds_null(spark):
    a = spark.createDataFrame([("x",), (None,), ("y",)], "name string")
    b = spark.createDataFrame([(None,)], "name string")
    assert sorted(r[0] for r in sets.subtract_all_copies(a, b).collect()) == ["x", "y"]


def test_bag_operations_on_the_recorded_bags(spark):
    a, b = _ints(spark, [1, 2, 3, 3]), _ints(spark, [3, 7, 8])
    assert sorted(r[0] for r in sets.union_all(a, b).collect()) == [1, 2, 3, 3, 3, 7, 8]
    assert [r[0] for r in sets.intersect_distinct(a, b).collect()] == [3]
    assert sorted(r[0] for r in sets.subtract_all_copies(a, b).collect()) == [1, 2]


def test_pair_joins_and_cogroup(spark):
    p = spark.createDataFrame([(1, 2), (3, 4), (3, 6), (3, 8)], "key int, v int")
    q = spark.createDataFrame([(2, 7), (3, 9)], "key int, w int")
    inner = sorted(tuple(r) for r in joins.join_by_key(p, q, "key").collect())
    assert inner == [(3, 4, 9), (3, 6, 9), (3, 8, 9)]
    left = sorted(tuple(r) for r in joins.join_by_key(p, q, "key", "left").collect())
    assert left == [(1, 2, None), (3, 4, 9), (3, 6, 9), (3, 8, 9)]
    anti = [tuple(r) for r in joins.anti_join_by_key(p, q, "key").collect()]
    assert anti == [(1, 2)]
    co = {r.key: (r.vs, r.ws) for r in joins.cogroup_lists(p, q, "key", "v", "w", "vs", "ws").collect()}
    assert co == {1: ([2], []), 2: ([], [7]), 3: ([4, 6, 8], [9])}


def test_group_values_keeps_nulls_first_and_repeats(spark):
    df = spark.createDataFrame([("a", 2.0), ("a", None), ("a", 1.0), ("a", 2.0), (None, 5.0)], "name string, score double")
    got = {r.name: r.scores for r in agg.group_values(df, "name", "score", "scores").collect()}
    assert got == {"a": [None, 1.0, 2.0, 2.0], None: [5.0]}


def test_fold_adds_the_start_value_per_partition_and_once_more(spark):
    c = _ints(spark, [3, 10, 5, 7, 5])
    assert agg.fold_all(c, "value", 1, partitions=4).first().total == 35
    assert agg.fold_all(c, "value", 2, partitions=4).first().total == 40
    assert agg.fold_all(c, "value", 2).first().total == 32


def test_trail_matches_the_combiner_format(spark):
    rows = [("k", 1, "success"), ("k", 2, "fail"), ("k", 3, "request"), ("j", 1, None), ("one", 5, "ok")]
    df = spark.createDataFrame(rows, "name string, t int, status string")
    out = agg.concat_by_key(df, "name", "status", ["t"], F.floor(F.col("t") / 2))
    got = {r.name: (r.trail, r.n) for r in out.collect()}
    assert got == {"k": ("success_@fail@request", 3), "j": ("null_", 1), "one": ("ok_", 1)}


def test_last_by_key_takes_the_latest(spark):
    df = spark.createDataFrame([(1, 2, 0), (3, 4, 0), (3, 6, 1), (3, 8, 2)], "key int, v int, t int")
    got = {r.key: r.v for r in agg.last_by_key(df, "key", ["v"], ["t"]).collect()}
    assert got == {1: 2, 3: 8}


def test_top_and_bottom_keep_duplicates(spark):
    c = _ints(spark, [3, 10, 5, 7, 5])
    top = ordering.top_k(c, [F.col("value").desc()], 3)
    assert [(r.pos, r.value) for r in top.orderBy("pos").collect()] == [(1, 10), (2, 7), (3, 5)]
    bottom = ordering.top_k(c, [F.col("value").asc()], 3)
    assert [r.value for r in bottom.orderBy("pos").collect()] == [3, 5, 5]


def test_sort_with_position_numbers_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    got = ordering.sort_with_position(df, [F.col("v").desc()]).collect()
    assert sorted((r.pos, r.v) for r in got) == [(i + 1, 4999 - i) for i in range(5000)]


def test_conform_fails_on_a_missing_column(spark):
    df = spark.createDataFrame([("a", 1, 20)], "name string, student_no bigint, age bigint")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("no", T.LongType()), T.StructField("class", T.StringType())])
    with pytest.raises(ValueError, match="class"):
        transforms.conform(df, schema, {"no": "student_no"})


def test_integer_text_trims_and_rejects_junk(spark):
    df = spark.createDataFrame([("3",), ("03",), ("3 ",), ("n/a",), (None,), ("3.0",)], "c string")
    assert [r[0] for r in df.select(integer_text("c")).collect()] == [3, 3, 3, None, None, None]


def test_wall_clock_times(spark):
    texts = ["2024-03-01 10:00:00", "2024-03-01 10:00:00.5", "2024/03/01 10:00:00", "2024-02-30 10:00:00", "--", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(wall_clock_ts("t").isNotNull()).collect()]
    assert got == [True, True, False, False, False, False]
    exact = [r[0] for r in df.select(wall_clock_ts("t", fraction=False).isNotNull()).collect()]
    assert exact == [True, False, False, False, False, False]


def test_wall_clock_times_are_exact_instants_whatever_follows_them(spark):
    texts = ["2024-02-29 23:59:59.000001", "2024-03-01 10:00:00.5", "0001-01-01 00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(F.unix_micros(wall_clock_ts("t"))).collect()] == [
        1709251199000001, 1709287200500000, -62135596800000000,
    ]
    ends = ["\n", "\r\n", ".5\n", " ", "Z", "+01:00", ".", ".1234567"]
    wrong = [f"2024-03-01 10:00:00{end}" for end in ends] + ["2024-03-01 24:00:00", "2024-03-01 10:00:60", "2024-00-01 10:00:00"]
    df = spark.createDataFrame([(t,) for t in wrong], "t string")
    for fraction in (True, False):
        assert df.where(wall_clock_ts("t", fraction).isNotNull()).count() == 0


def test_samples_are_repeatable_and_bounded(spark):
    df = spark.range(0, 20000).select(F.col("id"), (F.col("id") % 3).alias("g"))
    first = sampling.sample_fraction(df, 0.5, 7, ["id"])
    n = first.count()
    assert abs(n - 10000) <= 4 * math.sqrt(0.25 * 20000)
    assert sorted(r.id for r in first.collect()) == sorted(r.id for r in sampling.sample_fraction(df, 0.5, 7, ["id"]).collect())
    picked = sampling.sample_n(df, 50, 7, ["id"]).collect()
    assert len(picked) == 50 and len({r.id for r in picked}) == 50
    assert sampling.sample_n(df.limit(10), 50, 7, ["id"]).count() == 10


def test_replay_drops_rows_of_closed_windows(spark):
    # Windows of a minute, 20 s of patience. Batch 2 starts with the watermark at 06:15:30, so the window that
    # ended at 06:15:00 is closed and the one ending at 06:16:00 still takes rows.
    events = [("kim", "06:15:50", "07"), ("kim", "06:14:58", "08"), ("kim", "06:15:02", "08"), ("lea", "06:15:31", "09")]
    df = spark.createDataFrame(events, "name string, time string, hour string").select(
        "name",
        wall_clock_ts(F.concat(F.lit("2023-11-20 "), "time")).alias("event_ts"),
        wall_clock_ts(F.concat(F.lit("2023-11-20 "), "hour", F.lit(":05:00"))).alias("arrival_ts"),
    )
    got = windows.replay_watermark_counts(df, "event_ts", "arrival_ts", "name", "1 minute", 20).collect()
    assert sorted((r.name, r.window_start.strftime("%H:%M"), r.n) for r in got) == [("kim", "06:15", 2), ("lea", "06:15", 1)]


def test_tokens_before_a_final_line_terminator_stay(spark):
    df = spark.createDataFrame([("a  \r",), ("b \n",), ("c  ",)], "value string")
    assert [r[0] for r in df.select(space_tokens("value")).collect()] == [["a", "", "\r"], ["b", "\n"], ["c"]]


def test_integer_text_takes_any_number_of_digits(spark):
    df = spark.createDataFrame([("0000000003",), (" 00000000000012 ",), ("99999999999",)], "c string")
    assert [r[0] for r in df.select(integer_text("c")).collect()] == [3, 12, None]


def test_file_samples_do_not_depend_on_splits(spark, sf_mid):
    def drawn():
        table = spark.read.parquet(f"{sf_mid}/exam_scores.parquet")
        half = sampling.sample_fraction(table, 0.5, 3)
        return sorted(map(str, sampling.sample_n(table, 50, 3).collect())), half.groupBy("subject").count().orderBy("subject").collect()

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    whole = drawn()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        assert drawn() == whole and len(whole[0]) == 50
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_text_lines_round_trip_with_numbers(spark, scratch):
    rows = [(f"f{i % 3}", i, "" if i % 5 == 0 else f" line {i} ") for i in range(60)]
    df = spark.createDataFrame(rows, "file_name string, line_id long, value string")
    files.write_text_groups(df, f"{scratch}/t", "file_name", [F.col("line_id")])
    back = files.read_text_lines(spark, f"{scratch}/t", group="file_name")
    got = sorted((r.file, r.line_no, r.value) for r in back.collect())
    want = []
    for f in ("f0", "f1", "f2"):
        vals = [v for name, _, v in rows if name == f]
        want += [(f, k + 1, v) for k, v in enumerate(vals)]
    assert got == sorted(want)


def test_sort_with_position_splits_one_hot_value(spark):
    # A third of the rows share one sort value; positions stay exact.
    df = spark.range(0, 3000, numPartitions=6).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("v"))
    got = sorted((r.pos, r.v) for r in ordering.sort_with_position(df, [F.col("v").asc()]).collect())
    values = sorted(7 if i % 3 == 0 else i for i in range(3000))
    assert got == [(i + 1, v) for i, v in enumerate(values)]


def _split_like_word_count(line: str) -> list[str]:
    """Split on single spaces, dropping trailing empty tokens; an empty line is one empty token."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokens_match_a_plain_split_on_random_lines(spark):
    import random

    rng = random.Random(11)
    alphabet = [" ", " ", "a", "b", "\t", "　", ",", "É"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(2000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = {r.i: r.t for r in df.select("i", space_tokens("value").alias("t")).collect()}
    assert all(got[i] == _split_like_word_count(v) for i, v in enumerate(lines))


def test_trails_match_a_direct_build_on_random_rows(spark):
    import random

    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), t, rng.choice(["success", "fail", None, "ok "])) for t in rng.sample(range(10000), 600)]
    df = spark.createDataFrame(rows, "name string, t int, status string")
    for width in (1, 7, 100000):
        out = agg.concat_by_key(df, "name", "status", ["t"], F.floor(F.col("t") / width))
        got = {r.name: (r.trail, r.n) for r in out.collect()}
        want = {}
        for name in {r[0] for r in rows}:
            statuses = ["null" if s is None else s for _, _, s in sorted(r for r in rows if r[0] == name)]
            want[name] = (statuses[0] + "_" + "".join("@" + s for s in statuses[1:]), len(statuses))
        assert got == want
