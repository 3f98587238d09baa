"""Streaming jobs over the stored feeds give the same final result as SQL over the tables."""

from __future__ import annotations

import pytest

from rivulet.plans import feeds, loans, logins, text
from tests.oracle import assert_same_bag, duck

CASES = [
    (feeds.stream_parse_logins, feeds.STREAM_PARSE_LOGINS_SQL),
    (feeds.running_login_count, feeds.RUNNING_LOGIN_COUNT_SQL),
    (feeds.running_login_sql, feeds.RUNNING_LOGIN_COUNT_SQL),
    (feeds.running_word_count, text.WORD_COUNT_SQL),
    (feeds.tumbling_login_count, logins.TUMBLING_LOGIN_COUNT_SQL),
    (feeds.tumbling_login_sql, logins.TUMBLING_LOGIN_COUNT_SQL),
    (feeds.sliding_login_count, feeds.SLIDING_LOGIN_COUNT_SQL),
    (feeds.login_window_grains, feeds.LOGIN_WINDOW_GRAINS_SQL),
    (feeds.login_fan_out, logins.TUMBLING_LOGIN_COUNT_SQL),
    (feeds.loan_phone_frequency, loans.LOAN_PHONE_FREQUENCY_SQL),
    (feeds.loan_user_phone_frequency, loans.LOAN_USER_PHONE_FREQUENCY_SQL),
    (feeds.loan_phone_calendar_day_stream, loans.LOAN_PHONE_CALENDAR_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stream_job_matches_sql(spark, job, sql, tables):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{tables}"
    assert_same_bag(job(spark, data_dir), duck(data_dir), sql)
