"""File readers and writers on small files written by the tests."""

from __future__ import annotations

from pyspark.sql import functions as F
from rivulet.sources import files
from rivulet.sources.tables import SCORE_SCHEMA


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_with_inferred_types(spark, scratch):
    _write(f"{scratch}/s.csv", "name,subject,score\ndxd,chinese,85.5\nlh,math,92\n")
    df = files.read_csv(spark, f"{scratch}/s.csv")
    assert dict(df.dtypes) == {"name": "string", "subject": "string", "score": "double"}
    assert sorted(tuple(r) for r in df.collect()) == [("dxd", "chinese", 85.5), ("lh", "math", 92.0)]


def test_csv_to_parquet_quarantines_lines_that_do_not_fit(spark, scratch):
    # Made-up score lines; the second one is deliberately damaged.
    _write(f"{scratch}/s.csv", "name,subject,score\na,math,92\nb,math,eighty\nc,english,85.5\n")
    table = files.csv_to_parquet(spark, f"{scratch}/s.csv", f"{scratch}/table", SCORE_SCHEMA, f"{scratch}/quarantine")
    assert sorted(tuple(r) for r in table.collect()) == [("a", "math", 92.0), ("c", "english", 85.5)]
    bad = spark.read.parquet(f"{scratch}/quarantine").select(files.CORRUPT).collect()
    assert [r[0] for r in bad] == ["b,math,eighty"]


def test_json_lines_widen_mixed_numbers_and_sort_columns(spark, scratch):
    _write(f"{scratch}/s.json", '{"name":"a","score":92,"subject":"math"}\n{"name":"b","score":85.5}\n')
    df = files.read_json_lines(spark, f"{scratch}/s.json")
    assert df.columns == ["name", "score", "subject"]
    assert dict(df.dtypes)["score"] == "double"
    assert sorted((r.name, r.score, r.subject) for r in df.collect()) == [("a", 92.0, "math"), ("b", 85.5, None)]


def test_append_matches_columns_by_name(spark, scratch):
    base = spark.createDataFrame([("a", "math", 1.0)], SCORE_SCHEMA)
    files.write_scores(base, f"{scratch}/t")
    offered = spark.createDataFrame([(2.0, "english", "b")], "score double, subject string, name string")
    files.append_by_name(offered, f"{scratch}/t", SCORE_SCHEMA)
    got = sorted(tuple(r) for r in files.read_scores(spark, f"{scratch}/t").collect())
    assert got == [("a", "math", 1.0), ("b", "english", 2.0)]


def test_dynamic_partition_overwrite_keeps_other_partitions(spark, scratch):
    rows = [("a", "math", 1.0), ("b", "english", 2.0), ("c", None, 3.0), ("d", " english", 4.0)]
    files.write_partitioned(spark.createDataFrame(rows, SCORE_SCHEMA), f"{scratch}/p", "subject")
    files.write_partitioned(spark.createDataFrame([("e", "math", 5.0)], SCORE_SCHEMA), f"{scratch}/p", "subject")
    back = files.read_partitioned(spark, f"{scratch}/p", "name string, score double, subject string")
    got = sorted(((r.name, r.subject, r.score) for r in back.collect()), key=str)
    assert got == sorted([("b", "english", 2.0), ("c", None, 3.0), ("d", " english", 4.0), ("e", "math", 5.0)], key=str)


def test_replicate_repeats_every_row(spark):
    df = spark.createDataFrame([("a", "m", 1.0), ("a", "m", 1.0), (None, None, None)], SCORE_SCHEMA)
    assert files.replicate(df, 10).count() == 30


def test_line_numbers_hold_when_a_file_is_read_in_many_splits(spark, scratch):
    lines = [f"line {i:05d} " + "x" * (i % 37) for i in range(4000)] + ["", "  ", "tail"]
    _write(f"{scratch}/big.txt", "\n".join(lines) + "\n")
    key = "spark.sql.files.maxPartitionBytes"
    previous = spark.conf.get(key)
    spark.conf.set(key, "4096")
    try:
        back = files.read_text_lines(spark, f"{scratch}/big.txt")
        raw = spark.read.text(f"{scratch}/big.txt")
        splits = raw.select("_metadata.file_block_start").distinct().count()
        got = sorted((r.line_no, r.value) for r in back.collect())
    finally:
        spark.conf.set(key, previous)
    assert splits > 1
    assert got == [(i + 1, v) for i, v in enumerate(lines)]


def test_csv_lookup_matches_the_name_exactly(spark, scratch):
    # Made-up score rows with look-alike names.
    _write(f"{scratch}/s.csv", 'name,subject,score\nqinrui,math,90\n"qinrui ",math,80\nQINRUI,math,70\n,math,60\nqinrui,english,\n')
    from rivulet.plans.scores import lookup_in_csv

    got = sorted((r.name, r.subject, r.score) for r in lookup_in_csv(spark, f"{scratch}/s.csv").collect())
    assert got == [("qinrui", "english", None), ("qinrui", "math", 90.0)]


def test_rewriting_a_group_replaces_only_its_folder(spark, scratch):
    first = spark.createDataFrame([("g1", 1, "a"), ("g1", 2, "b"), ("g2", 3, "c")], "grp string, line_id long, value string")
    files.write_text_groups(first, f"{scratch}/t", "grp", [F.col("line_id")])
    retry = spark.createDataFrame([("g1", 1, "a"), ("g1", 2, "b")], "grp string, line_id long, value string")
    files.write_text_groups(retry, f"{scratch}/t", "grp", [F.col("line_id")])
    back = files.read_text_lines(spark, f"{scratch}/t", group="grp")
    assert sorted((r.file, r.line_no, r.value) for r in back.collect()) == [("g1", 1, "a"), ("g1", 2, "b"), ("g2", 1, "c")]


def test_text_groups_read_back_unchanged_from_one_file_each(spark, scratch):
    # Made-up lines; group names hold characters that a folder name cannot.
    rows = [("a/b: 1%", 1, "x\ry"), ("a/b: 1%", 2, ""), ("é=[^]", 3, "  "), (None, 4, "日本"), ("_h", 5, "z")]
    df = spark.createDataFrame(rows, "grp string, line_id long, value string")
    files.write_text_groups(df, f"{scratch}/t", "grp", [F.col("line_id")])
    for _ in range(2):
        back = files.read_text_groups(df, f"{scratch}/t", "grp")
        assert sorted(map(tuple, back.collect()), key=str) == sorted(((g, v) for g, _, v in rows), key=str)
        assert {r.grp for r in spark.read.schema("value string, grp string").text(f"{scratch}/t").collect()} == {r[0] for r in rows}
        # The second round reads folders that were written anew over the first ones.
        files.write_text_groups(df, f"{scratch}/t", "grp", [F.col("line_id")])
