"""Loading landed files once across runs, and live metrics whose batches arrive in pieces."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rivulet.plans import logins
from rivulet.sources.tables import LOGIN_FEED_SCHEMA
from rivulet.streaming import jobs, runner
from rivulet.streaming.sources import folder_stream

# Made-up landed files: good and bad lines of each format.
FILES = {
    "scores_a.txt": ["li,math,90", "li,math,90", "short,line", ""],
    "scores_b.csv": ["name,subject,score", "wu,art,7.5", "", "wu,art,seven"],
    "scores_c.json": ['{"name":"an","subject":"math","score":5}', '{"name":"an"', " "],
    "students_d.json": ['{"no":1,"name":"li"}'],
    "other_scores_e.txt": ["no,math,1"],
}
GOOD = [
    ("scores_a.txt", "li", "math", 90.0), ("scores_a.txt", "li", "math", 90.0),
    ("scores_b.csv", "wu", "art", 7.5), ("scores_c.json", "an", "math", 5.0),
]
BAD = [("scores_a.txt", ""), ("scores_a.txt", "short,line"), ("scores_b.csv", "wu,art,seven"), ("scores_c.json", '{"name":"an"')]


def _landed(spark, names):
    rows = [(100 * i + k, n, k, v) for i, (n, lines) in enumerate(FILES.items()) if n in names for k, v in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, value string")


def _land(spark, folder, rows):
    df = spark.createDataFrame(rows, "login_id bigint, name string, status string, arrival string")
    arrival = F.to_timestamp("arrival").alias("arrival_ts")
    df.select("login_id", "name", F.lit("t").alias("time"), "status", arrival).coalesce(1).write.mode("append").parquet(folder)


def test_live_metrics_count_pieces_once_across_stops_and_retries(spark, scratch):
    at = "2024-03-01 10:00:0"
    pieces = [
        [(1, "a", "success", at + "1"), (2, "a", "fail", at + "2"), (3, None, "success", at + "3")],
        [(4, "a", "success", at + "9"), (4, "a", "success", at + "9"), (5, "a", "fail", "2024-03-01 10:00:10")],
    ]

    def run():
        stream = folder_stream(spark, f"{scratch}/landing", LOGIN_FEED_SCHEMA)
        return jobs.batch_sums(stream, logins.login_metrics, logins.METRIC_KEYS, f"{scratch}/out", f"{scratch}/ck").wait(600)

    for piece in pieces:
        _land(spark, f"{scratch}/landing", piece)
        live = run()
    # The last micro-batch is taken back as if the job had died before noting its end; it then runs again.
    for name in os.listdir(f"{scratch}/ck/commits"):
        if name.strip(".crc").strip(".") == "1":
            os.remove(f"{scratch}/ck/commits/{name}")
    live = run()
    got = {(r.batch_time.strftime("%H:%M:%S"), r.name): (r.n, r.n_success) for r in live.result(spark).collect()}
    assert got == {("10:00:10", "a"): (4, 3), ("10:00:10", None): (1, 1), ("10:00:20", "a"): (1, 0)}


def test_a_running_count_can_be_read_while_a_batch_is_written(spark, scratch):
    _land(spark, f"{scratch}/landing", [(1, "a", "s", "2024-03-01 10:00:01")])
    stream = folder_stream(spark, f"{scratch}/landing", LOGIN_FEED_SCHEMA)
    run = jobs.running_counts(stream, ["name"], f"{scratch}/out", f"{scratch}/ck").wait(600)
    # What a write leaves on its way: a folder without the mark of a finished write.
    os.makedirs(f"{scratch}/out/{runner.BATCH_ID}=1/_temporary/0")
    assert [(r.name, r.n) for r in run.result(spark).collect()] == [("a", 1)]
