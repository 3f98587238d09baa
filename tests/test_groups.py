"""Rings of applicants, runs and ranks in groups of any size, against plain Python, with one key that holds most rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rivulet.operators import split_groups
from rivulet.plans import loans, logins


def _rings(pairs):
    """Merge the applicants of each phone number until nothing changes."""
    ring = {u: u for u, _ in pairs if u is not None}
    phones = {}
    for user, phone in pairs:
        phone = (phone or "").replace(" ", "").replace("-", "").removeprefix("+86")
        if user is not None and phone:
            phones.setdefault(phone, set()).add(user)
    changed = True
    while changed:
        changed = False
        for users in phones.values():
            least = min(ring[u] for u in users)
            for u in users:
                changed |= ring[u] != least
                ring[u] = least
    sizes = {}
    for root in ring.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {u: (root, sizes[root]) for u, root in ring.items()}


def test_rings_follow_chains_and_a_number_shared_by_very_many(spark):
    rng = random.Random(9)
    pairs = [(f"u{i}", "+86 139-0000-0000") for i in range(1500)] + [("u7", "13900000000"), (None, "1"), ("lone", None), ("lone", " - ")]
    pairs += [(f"chain{i:03d}", f"{i // 2 * 2 if side else (i + 1) // 2 * 2 + 1}") for i in range(60) for side in (0, 1)]
    pairs += [(f"é{rng.randrange(80)}", f"+86{rng.randrange(100, 170)}") for _ in range(90)]
    got = loans.applicant_rings(spark.createDataFrame(pairs * 2, "user_id string, phone_no string")).collect()
    assert len(got) == len({u for u, _ in pairs if u is not None})
    assert {r.user_id: (r.ring_id, r.ring_size) for r in got} == _rings(pairs)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_rings_of_the_stored_applications(spark, tables):
    from tests.conftest import data_root

    rows = spark.read.parquet(f"{data_root()}/{tables}/loan_applications.parquet").select("user_id", "phone_no").collect()
    got = loans.loan_applicant_rings(spark, f"{data_root()}/{tables}").collect()
    assert {r.user_id: (r.ring_id, r.ring_size) for r in got} == _rings([tuple(r) for r in rows])


def test_running_sums_and_ranks_do_not_depend_on_the_cells(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["hot", "hot", "hot", "b", None]), rng.randrange(100), i, rng.randrange(3)) for i in range(400)]
    df = spark.createDataFrame(rows, "key string, at int, id int, amount int")
    sums = split_groups.running_sum(df, ["key"], F.floor(F.col("at") / 7), ["at", "id"], F.col("amount"), "total").collect()
    ranks = split_groups.rank_highest(df, ["key"], "at", F.floor(F.col("at") / 7)).collect()
    assert len(sums) == len(ranks) == len(rows)
    for r in sums:
        assert r.total == sum(n for k, at, i, n in rows if k == r.key and (at, i) <= (r.at, r.id))
    for r in ranks:
        assert r.rank == 1 + sum(k == r.key and at > r.at for k, at, _, _ in rows)
    assert split_groups.running_sum(df.limit(0), ["key"], F.col("at"), ["at"], F.col("amount"), "total").count() == 0


def test_running_sums_shuffle_the_rows_once(spark):
    df = spark.range(100).selectExpr("id % 3 AS key", "id AS at")
    summed = split_groups.running_sum(df, ["key"], F.floor(F.col("at") / 7), ["at"], F.col("at"), "total")
    assert len(summed.collect()) == 100
    assert "ReusedExchange" in summed._jdf.queryExecution().executedPlan().toString()


def test_only_the_first_delivery_of_a_login_counts_in_a_run(spark):
    # Made-up logins: a name, then its events as login id, minute of arrival, time and status.
    feed = {
        "ida": [(1, 1, "10:00:00", "fail"), (1, 2, "10:00:00", "success"), (2, 2, "11:30:00", " FAIL "), (3, 3, "12:00:00", "request")],
        "tom": [(4, 1, "10:00:00", "fail"), (5, 2, "10:30", "success"), (5, 3, "10:30:00", "success"), (6, 4, "11:00:00", "fail")],
        "ann": [(7, 1, "10:00:00", None), (7, 2, "10:00:00", "fail"), (8, 1, None, "fail"), (8, 2, "10:00:00", "fail")],
        None: [(9, 1, "10:00:00", "fail"), (10, 2, "10:00:00", "success"), (11, 3, "10:00:00", "fail")],
    }
    rows = [(i, f"2024-03-01 13:{at:02d}:00", name, time and f"2024-03-01 {time}", s) for name, events in feed.items() for i, at, time, s in events]
    df = spark.createDataFrame(rows, "login_id long, arrival string, name string, time string, status string")
    runs = logins.fail_runs(df.withColumn("arrival_ts", F.to_timestamp("arrival"))).collect()
    found = {r.name: (r.fails, f"{r.first_fail:%H:%M}", f"{r.last_fail:%H:%M}") for r in runs}
    assert found == {"ida": (2, "10:00", "11:30"), "tom": (2, "10:00", "11:00"), None: (1, "10:00", "10:00")}
