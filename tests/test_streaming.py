"""Live streaming jobs fed file by file from a folder built here."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rivulet.sources.tables import LOGIN_FEED_SCHEMA
from rivulet.streaming import jobs
from rivulet.streaming.sources import folder_stream

LOGIN_DDL = "login_id bigint, name string, time string, status string, arrival_ts timestamp"


def _land(spark, folder, n, rows):
    df = spark.createDataFrame(rows, "login_id bigint, name string, time string, status string, arrival string")
    df = df.select("login_id", "name", "time", "status", F.to_timestamp("arrival").alias("arrival_ts"))
    df.coalesce(1).write.parquet(f"{folder}/b{n:03d}")


def test_watermark_drops_rows_of_closed_windows_fed_step_by_step(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    stream = folder_stream(spark, landing, LOGIN_FEED_SCHEMA)
    parsed = jobs.parse_logins(stream, fraction=False)
    run = jobs.window_metric(
        parsed, "event_ts", ["name"], f"{scratch}/out", f"{scratch}/ck", "30 seconds",
        watermark="10 seconds", mode="update", trigger={"processingTime": "100 milliseconds"},
    )
    q = run.queries[0]
    try:
        # After the first row the watermark is 21:07:05, which closes the window 21:06:30 to 21:07:00 only.
        for n, (name, time) in enumerate([("ida", "21:07:15"), ("ida", "21:06:41"), ("tom", "21:07:01"), ("tom", "21:07:29")]):
            _land(spark, landing, n, [(n, name, f"2023-11-20 {time}", "success", "2023-11-20 22:00:00")])
            q.processAllAvailable()
    finally:
        q.stop()
    final = run.result(spark).collect()
    assert sorted((r.window_start.strftime("%H:%M:%S"), r.name, r.n) for r in final) == [("21:07:00", "ida", 1), ("21:07:00", "tom", 2)]


def test_running_count_does_not_depend_on_batching(spark, scratch):
    rows = [(i, name, "2024-03-01 10:00:00", "success", "2024-03-01 10:00:00") for i, name in enumerate("aabcabbcd")]
    results = []
    for cut in (1, 3, 9):
        landing = f"{scratch}/landing{cut}"
        for n in range(0, len(rows), cut):
            _land(spark, landing, n, rows[n : n + cut])
        stream = folder_stream(spark, landing, LOGIN_FEED_SCHEMA, max_files=1)
        run = jobs.running_counts(stream, ["name"], f"{scratch}/out{cut}", f"{scratch}/ck{cut}").wait(600)
        results.append(sorted((r.name, r.n) for r in run.result(spark).collect()))
    assert results[0] == results[1] == results[2] == [("a", 3), ("b", 3), ("c", 2), ("d", 1)]


def test_complete_results_keep_the_newest_only(spark, scratch):
    for n in range(7):
        _land(spark, f"{scratch}/landing", n, [(n, "a" if n % 2 else "a ", "t", "s", "2024-03-01 10:00:00")])
    stream = folder_stream(spark, f"{scratch}/landing", LOGIN_FEED_SCHEMA, max_files=1)
    run = jobs.running_counts(stream, ["name"], f"{scratch}/out", f"{scratch}/ck").wait(600)
    assert sorted(os.listdir(f"{scratch}/out")) == [f"batch_id={n}" for n in range(2, 7)]
    assert sorted((r.name, r.n) for r in run.result(spark).collect()) == [("a", 3), ("a ", 4)]


def test_update_mode_emits_only_changed_rows(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, 0, [(1, "a", "t", "s", "2024-03-01 10:00:00"), (2, "a", "t", "s", "2024-03-01 10:00:00"), (3, "b", "t", "s", "2024-03-01 10:00:00")])
    _land(spark, landing, 1, [(4, "a", "t", "s", "2024-03-01 10:00:00"), (5, "c", "t", "s", "2024-03-01 10:00:00")])
    for path, stamp in ((f"{landing}/b000", 1_000_000), (f"{landing}/b001", 2_000_000)):
        for f in os.listdir(path):
            os.utime(f"{path}/{f}", (stamp, stamp))
    streams = {m: folder_stream(spark, landing, LOGIN_FEED_SCHEMA, max_files=1) for m in ("update", "complete")}
    runs = jobs.output_modes(streams, ["name"], f"{scratch}/out", f"{scratch}/ck")
    got = {}
    for mode, run in runs.items():
        run.wait(600)
        got[mode] = sorted((r.batch_id, r.name, r.n) for r in jobs.batch_rows(spark, run).collect())
    assert got["update"] == [(0, "a", 2), (0, "b", 1), (1, "a", 3), (1, "c", 1)]
    assert got["complete"] == [(0, "a", 2), (0, "b", 1), (1, "a", 3), (1, "b", 1), (1, "c", 1)]


def test_watermark_in_sql_on_the_same_column_drops_the_late_row(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    parsed = jobs.parse_logins(folder_stream(spark, landing, LOGIN_FEED_SCHEMA), fraction=False)
    run = jobs.window_metric_sql(
        parsed, "late_logins", f"{scratch}/out", f"{scratch}/ck", "30 seconds",
        watermark="10 seconds", mode="update", trigger={"processingTime": "100 milliseconds"},
    )
    q = run.queries[0]
    try:
        # After the first row the watermark is 21:07:05, which closes the window 21:06:30 to 21:07:00 only.
        for n, (name, time) in enumerate([("ida", "21:07:15"), ("ida", "21:06:41"), ("tom", "21:07:01"), ("tom", "21:07:29")]):
            _land(spark, landing, n, [(n, name, f"2023-11-20 {time}", "success", "2023-11-20 22:00:00")])
            q.processAllAvailable()
    finally:
        q.stop()
    final = run.result(spark).collect()
    assert sorted((r.window_start.strftime("%H:%M:%S"), r.name, r.n) for r in final) == [("21:07:00", "ida", 1), ("21:07:00", "tom", 2)]


def test_arrival_windows_count_every_row_in_two_windows(spark, scratch):
    rows = [(i, name, "t", "s", "2024-03-01 10:00:00") for i, name in enumerate("aabcd")]
    _land(spark, f"{scratch}/landing", 0, rows)
    stream = folder_stream(spark, f"{scratch}/landing", LOGIN_FEED_SCHEMA)
    run = jobs.arrival_window_counts(stream, ["name"], f"{scratch}/out", f"{scratch}/ck").wait(600)
    got = {}
    for r in run.result(spark).collect():
        got[r.name] = got.get(r.name, 0) + r.n
    assert got == {"a": 4, "b": 2, "c": 2, "d": 2}


def test_text_lines_pass_through_unchanged(spark, scratch):
    from rivulet.streaming.sources import line_stream

    landing = f"{scratch}/lines"
    os.makedirs(landing)
    with open(f"{landing}/a.txt", "w", encoding="utf-8") as fh:
        fh.write("first line\n\n  spaced  \n")
    run = jobs.passthrough(line_stream(spark, "text", path=landing), f"{scratch}/out", f"{scratch}/ck").wait(600)
    assert sorted(r.value for r in run.result(spark).collect()) == ["", "  spaced  ", "first line"]


def test_per_batch_sql_inside_each_micro_batch(spark, scratch):
    from rivulet.plans.logins import per_batch_login_sql

    landing = f"{scratch}/landing"
    _land(spark, landing, 0, [(1, "a", "t", "s", "2024-03-01 10:00:00"), (2, "a", "t", "s", "2024-03-01 10:00:00")])
    _land(spark, landing, 1, [(3, "b", "t", "s", "2024-03-01 10:00:00")])
    for n, stamp in ((0, 1_000_000), (1, 2_000_000)):
        for f in os.listdir(f"{landing}/b{n:03d}"):
            os.utime(f"{landing}/b{n:03d}/{f}", (stamp, stamp))
    stream = folder_stream(spark, landing, LOGIN_FEED_SCHEMA, max_files=1)
    run = jobs.each_batch(stream, per_batch_login_sql, f"{scratch}/out", f"{scratch}/ck").wait(600)
    got = sorted((r.batch_id, r.name, r.n) for r in spark.read.parquet(run.out).collect())
    assert got == [(0, "a", 2), (1, "b", 1)]


def test_waiting_files_meet_the_watermark_of_all_batches_before(spark, scratch):
    """All files wait before the job starts; each is a micro-batch, and the job stops half-way."""
    times = ["21:07:15", "21:06:41", "21:07:01", "21:09:00", "21:07:29"]
    for n, time in enumerate(times):
        _land(spark, f"{scratch}/landing", n, [(n, "ida", f"2023-11-20 {time}", "success", "2023-11-20 22:00:00")])
        for f in os.listdir(f"{scratch}/landing/b{n:03d}"):
            os.utime(f"{scratch}/landing/b{n:03d}/{f}", (1_000_000 + n, 1_000_000 + n))
        if n in (2, 4):
            parsed = jobs.parse_logins(folder_stream(spark, f"{scratch}/landing", LOGIN_FEED_SCHEMA, max_files=1), fraction=False)
            run = jobs.window_metric(parsed, "event_ts", ["name"], f"{scratch}/out", f"{scratch}/ck", "30 seconds", watermark="10 seconds").wait(600)
    assert sorted((r.window_start.strftime("%H:%M:%S"), r.n) for r in run.result(spark).collect()) == [("21:07:00", 2), ("21:09:00", 1)]


def _minutes(run, spark):
    return sorted((r.window_start.strftime("%H:%M:%S"), r.n) for r in run.result(spark).collect())


def _kept(run):
    return sum(s["numRowsTotal"] for s in run.queries[0].lastProgress["stateOperators"])


def test_sliding_windows_keep_an_event_once(spark, scratch):
    _land(spark, f"{scratch}/landing", 0, [(1, "ida", "2023-11-20 21:07:15", "success", "2023-11-20 22:00:00")])
    parsed = jobs.parse_logins(folder_stream(spark, f"{scratch}/landing", LOGIN_FEED_SCHEMA))
    even, uneven = (
        jobs.window_metric(parsed, "event_ts", ["name"], f"{scratch}/{size}", f"{scratch}/ck{size}", f"{size} seconds", "10 seconds", mode="complete").wait(600)
        for size in (30, 15)
    )
    assert _minutes(even, spark) == [("21:06:50", 1), ("21:07:00", 1), ("21:07:10", 1)] and _kept(even) == 1
    assert _minutes(uneven, spark) == [("21:07:10", 1)]


def test_grains_need_no_state(spark, scratch):
    _land(spark, f"{scratch}/landing", 0, [(1, "ida", "2023-11-20 21:07:15", "success", "2023-11-20 22:00:00")])
    parsed = jobs.parse_logins(folder_stream(spark, f"{scratch}/landing", LOGIN_FEED_SCHEMA))
    run = jobs.grain_metric(parsed, {"minute": 60, "hour": 3600}, f"{scratch}/out", f"{scratch}/ck").wait(600)
    assert _minutes(run, spark) == [("21:00:00", 1), ("21:07:00", 1)] and _kept(run) == 0


def test_latest_rows_are_found_without_sorting(spark, scratch):
    _land(spark, f"{scratch}/landing", 0, [(1, "ida", "2023-11-20 21:07:15", "success", "2023-11-20 22:00:00")])
    parsed = jobs.parse_logins(folder_stream(spark, f"{scratch}/landing", LOGIN_FEED_SCHEMA))
    run = jobs.window_metric(parsed, "event_ts", ["name"], f"{scratch}/out", f"{scratch}/ck", "30 seconds").wait(600)
    assert "SortAggregate" not in run.result(spark)._jdf.queryExecution().executedPlan().toString()


def test_counts_go_on_when_the_state_is_not_counted(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    parsed = jobs.parse_logins(folder_stream(spark, f"{scratch}/landing", LOGIN_FEED_SCHEMA))
    for n, count_state in enumerate([False, False, True]):
        _land(spark, f"{scratch}/landing", n, [(n, name, "2023-11-20 21:07:15", "success", "2023-11-20 22:00:00") for name in ("ida", None)])
        run = jobs.window_metric(parsed, "event_ts", ["name"], f"{scratch}/out", f"{scratch}/ck", "30 seconds", count_state=count_state).wait(600)
        assert count_state or _kept(run) == 0
    assert sorted((r.name or "", r.n) for r in run.result(spark).collect()) == [("", 3), ("ida", 3)]


def test_rows_of_a_single_batch_are_read_without_a_shuffle(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    parsed = jobs.parse_logins(folder_stream(spark, f"{scratch}/landing", LOGIN_FEED_SCHEMA))
    for n in range(2):
        _land(spark, f"{scratch}/landing", n, [(n, name, "2023-11-20 21:07:15", "fail", "2023-11-20 22:00:00") for name in ("ida", None, "tom")[n:]])
        run = jobs.window_metric(parsed, "event_ts", ["name"], f"{scratch}/out", f"{scratch}/ck", "30 seconds").wait(600)
        result = run.result(spark)
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert ("Exchange" in plan) == (n > 0) and "SortAggregate" not in plan
        assert sorted((r.name or "", r.n) for r in result.collect()) == [("", n + 1), ("ida", 1), ("tom", n + 1)]
