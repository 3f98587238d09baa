"""Small cases with answers worked out by hand, each built for one rule of the reports and stream metrics."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rivulet.operators import aggregates as agg
from rivulet.operators import windows, words
from rivulet.plans import feeds
from rivulet.plans.loans import frequency, phone_calendar_day
from rivulet.plans.logins import per_batch_login_sql
from rivulet.streaming import jobs


def test_means_skip_nulls_but_keep_their_groups(spark):
    rows = [("art", 10.0), ("art", None), ("art", 40.0), ("music", None), (None, 7.0)]
    df = spark.createDataFrame(rows, "subject string, score double")
    assert {r.subject: r.mean for r in agg.avg_by_key(df, "subject", "score").collect()} == {"art": 25.0, "music": None, None: 7.0}


def test_an_arrival_on_a_border_belongs_to_the_later_windows(spark):
    # 40-second windows every 20 seconds: an arrival at :20 is in the windows from :00 and from :20.
    df = spark.createDataFrame([("kim", "20"), ("kim", "59")], "name string, s string")
    df = df.select("name", F.to_timestamp(F.concat(F.lit("2023-11-20 05:00:"), "s")).alias("arrival_ts"))
    out = windows.window_counts(df, "arrival_ts", "name", "40 seconds", "20 seconds").collect()
    assert sorted((r.window_start.strftime("%M:%S"), r.n) for r in out) == [("00:00", 1), ("00:20", 2), ("00:40", 1)]


def test_per_batch_sql_keeps_batches_apart(spark):
    df = spark.createDataFrame([(1, "lea"), (2, "lea"), (2, "lea"), (2, "tom")], "batch_time int, name string")
    assert sorted(tuple(r) for r in per_batch_login_sql(df).select("batch_time", "name", "n").collect()) == [
        (1, "lea", 1), (2, "lea", 2), (2, "tom", 1)
    ]


def test_phone_metrics_cut_at_seconds_and_days(spark):
    # Made-up applications around midnight: one phone on both sides of it, twice in its last second.
    times = ["2023-11-20 23:59:59", "2023-11-20 23:59:59", "2023-11-21 00:00:00"]
    df = spark.createDataFrame([(str(i), "u", "555", t) for i, t in enumerate(times)], "appl_id string, user_id string, phone_no string, appl_time string")
    assert sorted(r.opt_times for r in frequency(df, ["phone_no"]).collect()) == [1, 2]
    assert sorted((str(r.day), r.opt_times) for r in phone_calendar_day(df).collect()) == [("2023-11-20", 2), ("2023-11-21", 1)]


def test_each_batch_counts_words_per_batch(spark, scratch):
    landing = f"{scratch}/lines"
    os.makedirs(landing)
    stream = spark.readStream.format("text").load(landing)
    run = jobs.each_batch(
        stream, lambda batch: words.word_count(batch.select("value")),
        f"{scratch}/out", f"{scratch}/ck", trigger={"processingTime": "100 milliseconds"},
    )
    q = run.queries[0]
    try:
        for n, text in enumerate(["tea milk tea tea\n", "milk\nmilk sugar\n"]):
            with open(f"{landing}/f{n}.txt", "w", encoding="utf-8") as fh:
                fh.write(text)
            q.processAllAvailable()
    finally:
        q.stop()
    got = spark.read.parquet(f"{scratch}/out").collect()
    assert sorted((r.batch_id, r.word, r.n) for r in got) == [(0, "milk", 1), (0, "tea", 3), (1, "milk", 2), (1, "sugar", 1)]


def test_streams_read_tables_stored_as_part_files(spark, sf_small, scratch):
    for table in ("logins", "loan_applications", "text_lines"):
        spark.read.parquet(f"{sf_small}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    for job in (
        feeds.running_login_count, feeds.running_login_sql, feeds.running_word_count, feeds.tumbling_login_count,
        feeds.sliding_login_count, feeds.login_window_grains, feeds.loan_phone_frequency, feeds.stream_parse_logins,
    ):
        assert job(spark, scratch).exceptAll(job(spark, sf_small)).count() == 0, job.__name__
