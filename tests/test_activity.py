"""Spells of activity and trailing counts against plain Python, with one key that holds most rows and events on the edges."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from rivulet.operators import activity
from rivulet.plans import feeds, loans
from rivulet.streaming import jobs
from tests.conftest import data_root
from tests.oracle import assert_same_bag, duck

START = dt.datetime(2024, 3, 1, 23, 0)


def _events(n, seed, step):
    rng = random.Random(seed)
    rows = [(rng.choice(["hot", "hot", "hot", "b", None]), rng.choice(["x", "y", "z", None]), rng.randrange(400) * step) for _ in range(n)]
    return [(k, m, START + dt.timedelta(seconds=s)) for k, m, s in rows] + [("hot", "x", None)]


def test_spells_end_after_a_longer_silence_only(spark):
    rows = _events(150, 3, 30) + [("edge", "x", START + dt.timedelta(seconds=s, microseconds=us)) for s, us in [(0, 0), (60, 0), (120, 1), (180, 1)]]
    df = spark.createDataFrame(rows, "key string, member string, at timestamp")
    got = activity.spells(activity.slots(df, ["key"], "at", 60), ["key"], 60).collect()
    want = []
    for key in {k for k, _, _ in rows}:
        times = sorted(t for k, _, t in rows if k == key and t)
        first = times[0]
        for before, now in zip(times, [*times[1:], None]):
            if now is None or now - before > dt.timedelta(seconds=60):
                want.append((key, first, before))
                first = now
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert sum(k == "edge" for k, _, _ in want) == 2


def test_trailing_counts_exclude_the_start_of_the_span(spark):
    rows = _events(300, 5, 15)
    df = spark.createDataFrame(rows, "key string, member string, at timestamp")
    got = activity.trailing_counts(df, "key", "at", {"short": 60, "long": 900}, ("members", "member", 900), cell_seconds=120).collect()
    assert {(r.key, r["at"]) for r in got} == {(k, t) for k, _, t in rows if k and t} and len(got) == len({(r.key, r["at"]) for r in got})
    for r in got:
        ages = [((r["at"] - t).total_seconds(), m) for k, m, t in rows if k == r.key and t]
        assert r.short == sum(0 <= age < 60 for age, _ in ages)
        assert r.long == sum(0 <= age < 900 for age, _ in ages)
        assert r.members == len({m for age, m in ages if 0 <= age < 900 and m})
    assert activity.trailing_counts(df.limit(0), "key", "at", {"short": 60}).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(loans.loan_velocity, loans.LOAN_VELOCITY_SQL), (feeds.login_sessions, feeds.LOGIN_SESSIONS_SQL)])
def test_stored_feeds_match_sql(spark, tables, job, sql):
    data_dir = f"{data_root()}/{tables}"
    assert_same_bag(job(spark, data_dir), duck(data_dir), sql)


def test_a_late_event_joins_two_sessions_after_a_restart(spark, scratch):
    def land(number, *times):
        rows = [("ann", f"2024-03-01 {time}", "success") for time in times]
        spark.createDataFrame(rows, "name string, time string, status string").selectExpr(
            "0L login_id", "*", "timestamp'2024-03-01' arrival_ts"
        ).write.parquet(f"{scratch}/feed/{number}")

    def run():
        schema = "login_id bigint, name string, time string, status string, arrival_ts timestamp"
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/feed")
        parts = jobs.session_parts(jobs.parse_logins(stream), 1800, f"{scratch}/out", f"{scratch}/checkpoint").wait().result(spark)
        return sorted((r.session_start.strftime("%H:%M"), r.n) for r in jobs.sessions(parts, 1800).collect())

    land(1, "10:00:00", "10:50:00", "12:00:00")
    assert run() == [("10:00", 1), ("10:50", 1), ("12:00", 1)]
    land(2, "10:25:00")
    assert run() == [("10:00", 3), ("12:00", 1)]
