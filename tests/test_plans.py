"""Physical plans: filters reach the scan, unused columns are not read, partitions are pruned, top-k
needs no full sort, and no job evaluates Python per row."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from rivulet.plans import loans, logins, scores, text


def formatted(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_filters_reach_the_parquet_scan(spark, sf_small):
    plan = formatted(scores.large_filtered_count_by_name(spark, sf_small))
    assert "PushedFilters: [IsNotNull(score), GreaterThan(score,1.0)]" in plan
    assert "ReadSchema: struct<name:string,score:double>" in plan
    lookup = formatted(scores.large_score_lookup(spark, sf_small))
    assert "EqualTo(name,qinrui)" in lookup


def test_row_count_reads_no_columns(spark, sf_small):
    assert "ReadSchema: struct<>" in formatted(scores.large_score_count(spark, sf_small))


def test_top_k_without_a_full_sort(spark, sf_small):
    plan = formatted(scores.large_top_scores(spark, sf_small))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange rangepartitioning" not in plan


def test_application_velocity_shuffles_once_for_each_key(spark):
    rows = spark.createDataFrame([("1", "2024-03-01 10:00:00", "ann", "555")], "appl_id string, appl_time string, user_id string, phone_no string")
    plan = formatted(loans.application_velocity(rows))
    # Copies of an application, phone numbers and applicants.
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 3


def test_sliding_arrival_windows_are_not_grouped_before_the_shuffle(spark, sf_small):
    for job in (logins.batch_sliding_login_count, logins.batch_window_distinct_users):
        tree = formatted(job(spark, sf_small)).partition("\n(1)")[0]
        assert "Expand" in tree and "HashAggregate" not in tree[tree.rindex("Exchange") :]


def test_event_times_are_read_without_a_formatter(spark, sf_small):
    assert "gettimestamp" not in formatted(logins.tumbling_login_count_batch(spark, sf_small))
