"""Streaming jobs over the stored feeds: the login, loan and text tables read as streams.

Each job reads its table with the file stream source, runs the metric as a Structured Streaming query
with its own checkpoint, waits for the available input, and returns the metric's final value read back
from the sink. Outputs and checkpoints live under a fresh folder of the shared checkpoint root. When new
files are added to a watched folder, running the same query again from its checkpoint picks up only them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.plans.loans import phone_calendar_day, with_application_time
from rivulet.session import new_run_dir
from rivulet.sources.tables import LOAN_SCHEMA, LOGIN_FEED_SCHEMA, LOGINS, LOANS, TEXT
from rivulet.streaming import jobs
from rivulet.streaming.sources import table_stream

TEXT_FEED_SCHEMA = "line_id bigint, file_name string, value string, arrival_ts timestamp"

# Window lengths of the login grains, in seconds.
LOGIN_GRAINS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def _logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, LOGINS, LOGIN_FEED_SCHEMA)


def _run(spark: SparkSession, job: str) -> tuple[str, str]:
    root = new_run_dir(spark, job)
    return f"{root}/out", f"{root}/checkpoint"


def stream_parse_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login events typed with their event time; unreadable times are flagged and quarantined."""
    out, ck = _run(spark, "stream_parse_logins")
    run = jobs.checked_logins(_logins(spark, data_dir), out, ck).wait()
    return run.result(spark).select("login_id", "name", "status", "time", "event_ts", "arrival_ts", "ok")


def running_login_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of logins per name over the whole stream, every status counted."""
    out, ck = _run(spark, "running_login_count")
    return jobs.running_counts(_logins(spark, data_dir), ["name"], out, ck).wait().result(spark)


def running_login_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running login count per name, as SQL over the stream registered as a view."""
    out, ck = _run(spark, "running_login_sql")
    return jobs.running_counts_sql(_logins(spark, data_dir), "login_stream", out, ck).wait().result(spark)


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word count over the text stream."""
    out, ck = _run(spark, "running_word_count")
    lines = table_stream(spark, data_dir, TEXT, TEXT_FEED_SCHEMA)
    return jobs.running_word_count(lines, out, ck).wait().result(spark)


def tumbling_login_count(spark: SparkSession, data_dir: str, size: str = "30 seconds") -> DataFrame:
    """Logins per name in tumbling event-time windows, changed rows emitted each batch."""
    out, ck = _run(spark, "tumbling_login_count")
    parsed = jobs.parse_logins(_logins(spark, data_dir))
    # The job ends with its input, so nobody watches how its state grows.
    run = jobs.window_metric(parsed, "event_ts", ["name"], out, ck, size, mode="update", count_state=False)
    return run.wait().result(spark)


def tumbling_login_sql(spark: SparkSession, data_dir: str, size: str = "30 seconds") -> DataFrame:
    """The tumbling login count written as SQL over a view of the stream, complete result each batch."""
    out, ck = _run(spark, "tumbling_login_sql")
    parsed = jobs.parse_logins(_logins(spark, data_dir))
    return jobs.window_metric_sql(parsed, "login_events", out, ck, size).wait().result(spark)


def sliding_login_count(spark: SparkSession, data_dir: str, size: str = "30 seconds", slide: str = "10 seconds") -> DataFrame:
    """Logins per name in sliding event-time windows; each event lands in size/slide windows."""
    out, ck = _run(spark, "sliding_login_count")
    parsed = jobs.parse_logins(_logins(spark, data_dir))
    run = jobs.window_metric(parsed, "event_ts", ["name"], out, ck, size, slide, mode="complete")
    return run.wait().result(spark)


def login_window_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins per name at second, minute, hour and day windows, one labelled result."""
    out, ck = _run(spark, "login_window_grains")
    parsed = jobs.parse_logins(_logins(spark, data_dir))
    return jobs.grain_metric(parsed, LOGIN_GRAINS, out, ck).wait().result(spark)


def login_fan_out(spark: SparkSession, data_dir: str, size: str = "30 seconds") -> DataFrame:
    """One login stream feeding a windowed count and a raw copy at once; returns the windowed count."""
    root = new_run_dir(spark, "login_fan_out")
    windowed, raw = jobs.fan_out(_logins(spark, data_dir), f"{root}/windowed", f"{root}/raw", f"{root}/checkpoints", size)
    windowed.wait()
    raw.wait()
    return windowed.result(spark)


def login_sessions(spark: SparkSession, data_dir: str, silence: int = 1800) -> DataFrame:
    """Sessions of each login name, which end after ``silence`` seconds without an event.

    Every row with a readable time counts, however late it comes, so a late event can join two sessions.
    """
    out, ck = _run(spark, "login_sessions")
    parts = jobs.session_parts(jobs.parse_logins(_logins(spark, data_dir)), silence, out, ck).wait().result(spark)
    return jobs.sessions(parts, silence)


def _loan_frequency(spark: SparkSession, data_dir: str, keys: list[str], job: str, size: str) -> DataFrame:
    out, ck = _run(spark, job)
    loans = with_application_time(table_stream(spark, data_dir, LOANS, LOAN_SCHEMA))
    run = jobs.window_metric(loans, "appl_ts", keys, out, ck, size, mode="update", name="opt_times")
    return run.wait().result(spark)


def loan_phone_frequency(spark: SparkSession, data_dir: str, size: str = "1 second") -> DataFrame:
    """Loan applications per phone number in windows of application time, changed rows each batch."""
    return _loan_frequency(spark, data_dir, ["phone_no"], "loan_phone_frequency", size)


def loan_phone_calendar_day_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan applications per phone number and calendar day, kept up to date as the feed streams.

    A calendar day is a derived key without a watermark, so its state is never freed; a long-running
    deployment counts watermarked windows instead and rolls them up to days.
    """
    out, ck = _run(spark, "loan_phone_calendar_day_stream")
    loans = table_stream(spark, data_dir, LOANS, LOAN_SCHEMA)
    return jobs.metric(phone_calendar_day(loans), out, ck, "update", ["day", "phone_no"]).wait().result(spark)


def loan_user_phone_frequency(spark: SparkSession, data_dir: str, size: str = "1 second") -> DataFrame:
    """Loan applications per applicant and phone number in windows of application time."""
    return _loan_frequency(spark, data_dir, ["user_id", "phone_no"], "loan_user_phone_frequency", size)


# -- SQL stating the final results ----------------------------------------------------------------

_EVENT_TS_SQL = r"""CASE WHEN regexp_matches(time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
     THEN timezone('UTC', try_strptime(time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f'])) END"""

STREAM_PARSE_LOGINS_SQL = f"""
SELECT login_id, name, status, time, {_EVENT_TS_SQL} AS event_ts, arrival_ts, ({_EVENT_TS_SQL}) IS NOT NULL AS ok
FROM logins
"""

LOGIN_SESSIONS_SQL = f"""
SELECT name, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n, count(*) FILTER (WHERE status = 'success') AS n_success
FROM (SELECT *, count(*) FILTER (WHERE ts > before + INTERVAL 30 MINUTE) OVER (PARTITION BY name ORDER BY ts) AS session
      FROM (SELECT *, lag(ts) OVER (PARTITION BY name ORDER BY ts) AS before
            FROM (SELECT name, status, {_EVENT_TS_SQL} AS ts FROM logins) WHERE ts IS NOT NULL))
GROUP BY name, session
"""

RUNNING_LOGIN_COUNT_SQL = "SELECT name, count(*) AS n FROM logins GROUP BY name"

SLIDING_LOGIN_COUNT_SQL = f"""
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, name, count(*) AS n FROM (
  SELECT time_bucket(INTERVAL 10 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') - INTERVAL 10 SECOND * k AS window_start, name
  FROM (SELECT name, {_EVENT_TS_SQL} AS ts FROM logins) CROSS JOIN (VALUES (0), (1), (2)) s(k)
  WHERE ts IS NOT NULL)
GROUP BY 1, 2, 3
"""

LOGIN_WINDOW_GRAINS_SQL = f"""
SELECT grain, window_start, window_start + secs * INTERVAL 1 SECOND AS window_end, name, count(*) AS n FROM (
  SELECT g.grain, g.secs, name,
         time_bucket(g.secs * INTERVAL 1 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start
  FROM (SELECT name, {_EVENT_TS_SQL} AS ts FROM logins)
  CROSS JOIN (VALUES ('second', 1), ('minute', 60), ('hour', 3600), ('day', 86400)) g(grain, secs)
  WHERE ts IS NOT NULL)
GROUP BY grain, window_start, secs, name
"""
