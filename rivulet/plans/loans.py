"""Loan-application frequency metrics: applications per phone number (and applicant) per time bucket.

Application time is UTC wall-clock text; unreadable times are left out. Phone numbers and applicant ids
are exact text, so ``+86`` prefixes, dashes and empty strings are distinct keys and null is one group.
Every delivered row counts, including an application sent twice. The fraud signals (rings and velocity) instead
compare bare phone numbers, and velocity counts an application once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.times import wall_clock_date, wall_clock_ts
from rivulet.operators.activity import with_trailing_counts
from rivulet.operators.graph import connected_components
from rivulet.operators.split_groups import with_group_size
from rivulet.operators.windows import bucket_counts, window_counts
from rivulet.session import checkpoint_root
from rivulet.sources.tables import LOANS, read_table

_APPL_TS_SQL = r"""CASE WHEN regexp_matches(appl_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
     THEN timezone('UTC', try_strptime(appl_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f'])) END"""


def _loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOANS)


def with_application_time(loans: DataFrame) -> DataFrame:
    """Loan rows with ``appl_ts`` (null when the time text is unreadable)."""
    return loans.withColumn("appl_ts", wall_clock_ts("appl_time"))


def frequency(loans: DataFrame, keys: list[str], size: str = "1 second") -> DataFrame:
    """Applications per key and window of application time, counted as ``opt_times``.

    Works on a static table or a stream; the window size is a parameter.
    """
    timed = with_application_time(loans).where(F.col("appl_ts").isNotNull())
    return window_counts(timed, "appl_ts", keys, size, name="opt_times")


LOAN_PHONE_CALENDAR_DAY_SQL = f"""
SELECT CAST(ts AS DATE) AS day, phone_no, count(*) AS opt_times
FROM (SELECT phone_no, CAST(timezone('UTC', {_APPL_TS_SQL}) AS TIMESTAMP) AS ts FROM loan_applications)
WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def phone_calendar_day(loans: DataFrame) -> DataFrame:
    """Applications per phone number and calendar day of the application time (static or stream)."""
    return bucket_counts(loans, wall_clock_date("appl_time"), "day", "phone_no", name="opt_times")


def loan_phone_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications per phone number and calendar day of the application time."""
    return phone_calendar_day(_loans(spark, data_dir))


LOAN_PHONE_FREQUENCY_SQL = f"""
SELECT time_bucket(INTERVAL 1 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 1 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 1 SECOND AS window_end,
       phone_no, count(*) AS opt_times
FROM (SELECT phone_no, {_APPL_TS_SQL} AS ts FROM loan_applications)
WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""

LOAN_USER_PHONE_FREQUENCY_SQL = f"""
SELECT time_bucket(INTERVAL 1 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 1 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 1 SECOND AS window_end,
       user_id, phone_no, count(*) AS opt_times
FROM (SELECT user_id, phone_no, {_APPL_TS_SQL} AS ts FROM loan_applications)
WHERE ts IS NOT NULL GROUP BY 1, 2, 3, 4
"""


LOAN_BURST_USERS_SQL = f"""
SELECT user_id, count(*) AS burst_seconds, CAST(sum(opt_times) AS BIGINT) AS burst_applications,
       count(DISTINCT phone_no) AS phones
FROM (SELECT user_id, phone_no, time_bucket(INTERVAL 1 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS w,
             count(*) AS opt_times
      FROM (SELECT user_id, phone_no, {_APPL_TS_SQL} AS ts FROM loan_applications)
      WHERE ts IS NOT NULL GROUP BY 1, 2, 3)
WHERE opt_times >= 2
GROUP BY user_id
"""


def loan_burst_users(spark: SparkSession, data_dir: str, size: str = "1 second", at_least: int = 2) -> DataFrame:
    """Applicants who apply again with the same phone within one window: a fraud signal.

    Built on the per-applicant-and-phone frequency: ``burst_seconds`` counts the windows with at least
    ``at_least`` applications, ``burst_applications`` the applications in them and ``phones`` the distinct
    phone numbers involved. Applicants without a burst are absent.
    """
    per_window = frequency(_loans(spark, data_dir), ["user_id", "phone_no"], size)
    bursts = per_window.where(F.col("opt_times") >= at_least)
    return bursts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("burst_seconds"),
        F.sum("opt_times").alias("burst_applications"),
        F.count_distinct("phone_no").alias("phones"),
    )


def bare_phone(phone: str) -> Column:
    """A phone number without spaces, dashes and a leading ``+86``; null where nothing is left."""
    digits = F.regexp_replace(F.regexp_replace(phone, "[ -]", ""), r"^\+86", "")
    return F.when(digits != "", digits)


def applicant_rings(loans: DataFrame) -> DataFrame:
    """Groups of applicants linked, directly or through others, by shared phone numbers.

    One row per ``user_id``: ``ring_id``, the smallest user_id of the ring, and ``ring_size``. Each number links its
    applicants to the smallest of them only, so a number shared by very many gives one link for each. Rows without a
    user_id are left out; an applicant without links is a ring of one.
    """
    checkpoint_root(loans.sparkSession)
    used = loans.where("user_id is not null").select("user_id", bare_phone("phone_no").alias("phone")).distinct().checkpoint()
    least = used.where("phone is not null").groupBy("phone").agg(F.min("user_id").alias("least"), F.count(F.lit(1)).alias("n"))
    links = used.join(least.where("n > 1").drop("n"), "phone").where("user_id <> least")
    rings = connected_components(links, "user_id", "least").withColumnRenamed("node", "user_id")
    members = used.select("user_id").distinct().join(rings, "user_id", "left")
    members = members.select("user_id", F.coalesce("component", "user_id").alias("ring_id")).checkpoint()
    return with_group_size(members, "ring_id", "ring_size")


def loan_applicant_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of applicants who share phone numbers: a fraud signal."""
    return applicant_rings(_loans(spark, data_dir).select("user_id", "phone_no"))


#: Spans before an application in which others are counted, in seconds.
VELOCITY_SPANS = {"minute": 60, "hour": 3600, "day": 86400}

LOAN_VELOCITY_SQL = f"""
WITH applications AS (
  SELECT appl_id, user_id, ts, nullif(regexp_replace(regexp_replace(phone_no, '[ -]', '', 'g'), '^\\+86', ''), '') AS phone
  FROM (SELECT DISTINCT appl_id, user_id, phone_no, {_APPL_TS_SQL} AS ts FROM loan_applications)
  WHERE ts IS NOT NULL)
SELECT appl_id, ts AS appl_ts,
       CASE WHEN phone IS NOT NULL THEN count(*) OVER phone_minute END AS phone_minute,
       CASE WHEN phone IS NOT NULL THEN count(*) OVER phone_hour END AS phone_hour,
       CASE WHEN phone IS NOT NULL THEN count(*) OVER phone_day END AS phone_day,
       CASE WHEN user_id IS NOT NULL THEN count(*) OVER user_minute END AS user_minute,
       CASE WHEN user_id IS NOT NULL THEN count(*) OVER user_hour END AS user_hour,
       CASE WHEN user_id IS NOT NULL THEN count(*) OVER user_day END AS user_day,
       CASE WHEN phone IS NOT NULL THEN count(DISTINCT user_id) OVER phone_day END AS phone_users_day
FROM applications
WINDOW phone_minute AS (PARTITION BY phone ORDER BY ts RANGE BETWEEN INTERVAL 59999999 MICROSECOND PRECEDING AND CURRENT ROW),
       phone_hour AS (PARTITION BY phone ORDER BY ts RANGE BETWEEN INTERVAL 3599999999 MICROSECOND PRECEDING AND CURRENT ROW),
       phone_day AS (PARTITION BY phone ORDER BY ts RANGE BETWEEN INTERVAL 86399999999 MICROSECOND PRECEDING AND CURRENT ROW),
       user_minute AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN INTERVAL 59999999 MICROSECOND PRECEDING AND CURRENT ROW),
       user_hour AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN INTERVAL 3599999999 MICROSECOND PRECEDING AND CURRENT ROW),
       user_day AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN INTERVAL 86399999999 MICROSECOND PRECEDING AND CURRENT ROW)
"""


def application_velocity(loans: DataFrame) -> DataFrame:
    """How often the phone number and the applicant of each application applied in the minute, hour and day before it.

    One row per ``appl_id`` with a readable time. Each application counts itself and others of the same instant; a span
    excludes its start. ``phone_users_day`` counts the distinct applicants behind ``phone_day``. Where the phone number
    or the applicant is missing, the columns about it are null.
    """
    timed = with_application_time(loans.dropDuplicates(["appl_id"])).where("appl_ts is not null")
    timed = timed.select("appl_id", "appl_ts", "user_id", bare_phone("phone_no").alias("phone"))
    phone_spans = {f"phone_{span}": seconds for span, seconds in VELOCITY_SPANS.items()}
    user_spans = {f"user_{span}": seconds for span, seconds in VELOCITY_SPANS.items()}
    by_phone = with_trailing_counts(timed, "phone", "appl_ts", phone_spans, ("phone_users_day", "user_id", VELOCITY_SPANS["day"]))
    scored = with_trailing_counts(by_phone.drop("phone"), "user_id", "appl_ts", user_spans)
    return scored.select("appl_id", "appl_ts", *phone_spans, *user_spans, "phone_users_day")


def loan_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every application scored by how often its phone number and its applicant applied shortly before."""
    return application_velocity(_loans(spark, data_dir).select("appl_id", "appl_time", "user_id", "phone_no"))
