"""Batch jobs over the login feed: keyed trails and latest values, arrival batches and calendar counts.

Arrival batches are epoch-aligned intervals of ``arrival_ts``: the feed as a clock-driven stream would
have cut it. Grouping on the batch (or on a sliding window of arrival time) gives each batch's result
for the whole history in one distributed job. Names and statuses are exact text; a null name is a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.times import epoch_floor, month_start, wall_clock_ts
from rivulet.operators import aggregates as agg
from rivulet.operators import ordering, transforms
from rivulet.operators.split_groups import running_sum
from rivulet.operators.windows import batch_end, batch_start, bucket_counts, replay_watermark_counts, sliding_counts, window_counts
from rivulet.sources.tables import LOGINS, read_table

ARRIVAL_BATCH = "10 seconds"
ARRIVAL_ORDER = ["arrival_ts", "login_id"]


def _logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOGINS)


LOGIN_STATUS_TRAIL_SQL = """
SELECT name,
       first(coalesce(status, 'null') ORDER BY arrival_ts, login_id) || '_' ||
       coalesce(string_agg('@' || coalesce(status, 'null'), '' ORDER BY arrival_ts, login_id)
                FILTER (WHERE rn > 1), '') AS trail,
       count(*) AS n
FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY arrival_ts, login_id) AS rn FROM logins)
GROUP BY name
"""


def login_status_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name, its statuses in arrival order: first status, ``_``, then ``@`` and each later one.

    Each (name, arrival minute) part is built on its own and the parts are joined in minute order, so
    the service account that logs in all day is spread over many tasks and no task sorts more than one
    minute of one name's events.
    """
    minute = F.window("arrival_ts", "1 minute").start
    return agg.concat_by_key(_logins(spark, data_dir), "name", "status", ARRIVAL_ORDER, minute)


LAST_LOGIN_STATUS_SQL = """
SELECT name, first(status ORDER BY arrival_ts DESC, login_id DESC) AS status, max(arrival_ts) AS arrival_ts
FROM logins GROUP BY name
"""


def last_login_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status per name, the latest arrival winning (then the greatest login id)."""
    return agg.last_by_key(_logins(spark, data_dir), "name", ["status", "arrival_ts"], ARRIVAL_ORDER)


FIRST_LOGINS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY arrival_ts, login_id) AS INTEGER) AS pos,
       login_id, name, time, status, arrival_ts
FROM logins ORDER BY arrival_ts, login_id LIMIT 20
"""


def first_logins(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first 20 login events in arrival order."""
    order = [F.col("arrival_ts").asc(), F.col("login_id").asc()]
    df = _logins(spark, data_dir).select("login_id", "name", "time", "status", "arrival_ts")
    return ordering.take_first(df, order, n)


KEY_LOGINS_BY_NAME_SQL = "SELECT name AS key, 1 AS value FROM logins"


def key_logins_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every login keyed by its name with a count of one."""
    return transforms.key_by(_logins(spark, data_dir), "name", F.lit(1))


# The login statuses and their numeric codes.
STATUS_LABELS = [("success", 1), ("fail", 2), ("request", 3)]

LITERAL_STATUS_LABELS_SQL = """
SELECT l.status, l.status_code, count(g.status) AS n
FROM (VALUES ('success', 1), ('fail', 2), ('request', 3)) l(status, status_code)
LEFT JOIN logins g ON g.status = l.status
GROUP BY l.status, l.status_code
"""


def literal_status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """A literal table of statuses and codes, with the number of logins carrying each status.

    Logins are counted per status first (map-side combined), and only those counts meet the literal
    table, so no per-event row is joined.
    """
    labels = spark.createDataFrame(STATUS_LABELS, "status string, status_code int")
    per_status = agg.count_by_key(_logins(spark, data_dir).where(F.col("status").isNotNull()), "status")
    joined = labels.join(per_status, "status", "left")
    return joined.select("status", "status_code", F.coalesce("n", F.lit(0)).alias("n"))


LOGIN_CALENDAR_MONTH_SQL = r"""
SELECT date_trunc('month', ts)::DATE AS month, name, count(*) AS n
FROM (SELECT name, CASE WHEN regexp_matches(time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                        THEN try_strptime(time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) END AS ts
      FROM logins)
WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def login_calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins per name and calendar month of the event time."""
    return bucket_counts(_logins(spark, data_dir), month_start("time"), "month", "name").select("month", "name", "n")


# -- arrival batches ----------------------------------------------------------------------------

BATCH_SUCCESS_COUNT_SQL = """
SELECT time_bucket(INTERVAL 10 SECOND, arrival_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS batch_start,
       name, count(*) AS n
FROM logins WHERE status = 'success' GROUP BY 1, 2
"""


def batch_success_count(spark: SparkSession, data_dir: str, interval: str = ARRIVAL_BATCH) -> DataFrame:
    """Successful logins per name within each arrival batch."""
    ok = _logins(spark, data_dir).where(F.col("status") == "success")
    return bucket_counts(ok, batch_start("arrival_ts", interval), "batch_start", "name")


BATCH_LOGIN_SQL_SQL = """
SELECT time_bucket(INTERVAL 10 SECOND, arrival_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 10 SECOND AS batch_time,
       name, count(*) AS n
FROM logins GROUP BY 1, 2
"""

PER_BATCH_COUNT_SQL = "SELECT batch_time, name, count(*) AS n FROM {view} GROUP BY batch_time, name"


def per_batch_login_sql(batch: DataFrame, view: str = "login_batch") -> DataFrame:
    """The per-batch SQL count: ``batch`` carries ``batch_time`` and is queried as a named view.

    Works on a whole history labelled by batch, or on one micro-batch inside ``foreachBatch``.
    """
    batch.createOrReplaceTempView(view)
    return batch.sparkSession.sql(PER_BATCH_COUNT_SQL.format(view=view))


def batch_login_sql(spark: SparkSession, data_dir: str, interval: str = ARRIVAL_BATCH) -> DataFrame:
    """Logins per name in each arrival batch, labelled with the batch's closing time, run as SQL."""
    labelled = _logins(spark, data_dir).select(F.window("arrival_ts", interval).end.alias("batch_time"), "name")
    return per_batch_login_sql(labelled)


BATCH_SLIDING_LOGIN_COUNT_SQL = """
SELECT window_end, name, count(*) AS n FROM (
  SELECT time_bucket(INTERVAL 10 SECOND, arrival_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 10 SECOND * k AS window_end, name
  FROM logins CROSS JOIN (VALUES (1), (2)) s(k))
GROUP BY 1, 2
"""


def batch_sliding_login_count(spark: SparkSession, data_dir: str, size: str = "20 seconds", slide: str = ARRIVAL_BATCH) -> DataFrame:
    """Every ``slide``, logins per name over the last ``size`` of arrivals."""
    counted = sliding_counts(_logins(spark, data_dir), "arrival_ts", "name", size, slide)
    return counted.select("window_end", "name", "n")


BATCH_WINDOW_DISTINCT_USERS_SQL = """
SELECT window_end, count(DISTINCT name) AS users, count(*) AS rows FROM (
  SELECT time_bucket(INTERVAL 10 SECOND, arrival_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 10 SECOND * k AS window_end, name
  FROM logins CROSS JOIN (VALUES (1), (2)) s(k))
GROUP BY 1
"""


def batch_window_distinct_users(spark: SparkSession, data_dir: str, size: str = "20 seconds", slide: str = ARRIVAL_BATCH) -> DataFrame:
    """Every ``slide``, distinct login names and rows over the last ``size`` of arrivals.

    Rows are first reduced to one per (window, name) with its row count, so the distinct count is a
    plain count over an already grouped table.
    """
    per_name = sliding_counts(_logins(spark, data_dir), "arrival_ts", "name", size, slide)
    return per_name.groupBy("window_end").agg(
        F.count("name").alias("users"), F.sum("n").alias("rows")
    )


# -- live metrics and runs ----------------------------------------------------------------------

LOGIN_METRICS_SQL = """
SELECT time_bucket(INTERVAL 10 SECOND, arrival_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 10 SECOND AS batch_time,
       name, count(*) AS n, count(*) FILTER (WHERE status = 'success') AS n_success
FROM logins GROUP BY 1, 2
"""
METRIC_KEYS = ["batch_time", "name"]


def login_metrics(logins: DataFrame, interval: str = ARRIVAL_BATCH) -> DataFrame:
    """Logins and successful logins per name in each arrival batch, labelled with the batch's closing time."""
    success = F.when(F.col("status") == "success", 1)
    return logins.groupBy(batch_end("arrival_ts", interval).alias("batch_time"), "name").agg(
        F.count(F.lit(1)).alias("n"), F.count(success).alias("n_success")
    )


LOGIN_FAIL_RUNS_SQL = r"""
WITH events AS (
  SELECT login_id, name, lower(trim(status, ' ')) AS status,
         CASE WHEN regexp_matches(time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
              THEN timezone('UTC', try_strptime(time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f'])) END AS ts
  FROM logins QUALIFY row_number() OVER (PARTITION BY login_id ORDER BY arrival_ts) = 1),
numbered AS (
  SELECT *, count(*) FILTER (WHERE status = 'success') OVER (PARTITION BY name ORDER BY ts, login_id ROWS UNBOUNDED PRECEDING) AS run
  FROM events WHERE ts IS NOT NULL),
runs AS (
  SELECT name, run, count(*) AS fails, min(ts) AS first_fail, max(ts) AS last_fail
  FROM numbered WHERE status = 'fail' GROUP BY name, run)
SELECT name, fails, first_fail, last_fail
FROM runs QUALIFY row_number() OVER (PARTITION BY name ORDER BY fails DESC, run) = 1
"""


def fail_runs(logins: DataFrame, cell_seconds: int = 3600) -> DataFrame:
    """Each name's longest series of failed logins without a success in between, the earliest of equally long ones.

    Of an event delivered several times the first delivery counts. Events are ordered by event time, then login_id;
    those without a readable time are left out, and statuses are compared without case and outer spaces. A run is
    known by the number of successes before it, which is summed hour by hour, so a busy name is spread over tasks.
    Returns name, fails, first_fail and last_fail; names that never failed are absent.
    """
    read = logins.select(
        "login_id", "arrival_ts", "name", wall_clock_ts("time").alias("event_ts"), F.lower(F.trim("status")).alias("status")
    )
    # A first delivery that tells nothing hides later ones all the same, so it is kept as null until it is known to be first.
    telling = F.col("event_ts").isNotNull() & F.col("status").isin("fail", "success")
    success = (F.col("status") == "success").cast("int").alias("success")
    event = F.when(telling, F.struct("name", "event_ts", success))
    first = read.groupBy("login_id").agg(F.min_by(event, "arrival_ts").alias("event")).where("event is not null")
    events = first.select("login_id", "event.*")
    numbered = running_sum(events, ["name"], epoch_floor("event_ts", cell_seconds), ["event_ts", "login_id"], F.col("success"), "run")
    runs = numbered.where("success = 0").groupBy("name", "run").agg(
        F.count(F.lit(1)).alias("fails"), F.min("event_ts").alias("first_fail"), F.max("event_ts").alias("last_fail")
    )
    longest = F.min(F.struct((-F.col("fails")).alias("order"), "run", "fails", "first_fail", "last_fail")).alias("best")
    return runs.groupBy("name").agg(longest).select("name", "best.fails", "best.first_fail", "best.last_fail")


def login_fail_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest run of failed logins of each name, to spot password guessing."""
    return fail_runs(_logins(spark, data_dir))


# -- event-time replays -------------------------------------------------------------------------


def parsed_logins(spark: SparkSession, data_dir: str, fraction: bool = True) -> DataFrame:
    """Logins with ``event_ts`` read from the time text (null when unreadable)."""
    df = _logins(spark, data_dir)
    return df.withColumn("event_ts", wall_clock_ts("time", fraction))


TUMBLING_LOGIN_COUNT_SQL = r"""
SELECT time_bucket(INTERVAL 30 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 30 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 30 SECOND AS window_end,
       name, count(*) AS n
FROM (SELECT name, CASE WHEN regexp_matches(time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                        THEN timezone('UTC', try_strptime(time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f'])) END AS ts
      FROM logins)
WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""


def tumbling_login_count_batch(spark: SparkSession, data_dir: str, size: str = "30 seconds") -> DataFrame:
    """Logins per name in tumbling event-time windows, over the stored feed."""
    parsed = parsed_logins(spark, data_dir).where(F.col("event_ts").isNotNull())
    return window_counts(parsed, "event_ts", "name", size)


WATERMARK_LOGIN_COUNT_SQL = r"""
WITH rows AS (
  SELECT name, ts, time_bucket(INTERVAL 1 HOUR, arrival_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS batch,
         time_bucket(INTERVAL 30 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start
  FROM (SELECT name, arrival_ts, CASE WHEN regexp_matches(time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
                                      THEN timezone('UTC', try_strptime(time, '%Y-%m-%d %H:%M:%S')) END AS ts FROM logins)
  WHERE ts IS NOT NULL),
marks AS (
  SELECT batch, max(mx) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS mark
  FROM (SELECT batch, max(ts) AS mx FROM rows GROUP BY batch))
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, name, count(*) AS n
FROM rows JOIN marks USING (batch)
WHERE mark IS NULL OR window_start + INTERVAL 30 SECOND > mark
GROUP BY 1, 2, 3
"""


def watermark_login_count(spark: SparkSession, data_dir: str, size: str = "30 seconds", delay_seconds: int = 10) -> DataFrame:
    """Watermarked 30-second login counts of the feed replayed in one-hour arrival batches.

    Event times must be exact ``yyyy-MM-dd HH:mm:ss``. The watermark in force for a batch is the
    largest event time of the earlier batches minus the allowed lateness; rows whose window has closed
    are dropped. The live form of this metric is ``streaming.jobs.window_metric``.
    """
    parsed = parsed_logins(spark, data_dir, fraction=False)
    return replay_watermark_counts(parsed, "event_ts", "arrival_ts", "name", size, delay_seconds)


def watermark_login_sql(spark: SparkSession, data_dir: str, size: str = "30 seconds", delay_seconds: int = 10) -> DataFrame:
    """The watermarked replay, with the window and count written in SQL on the watermarked column.

    The per-batch watermark is attached to every row (the running maximum of earlier batches); SQL then
    keeps the rows whose window ends after it and counts per window and name.
    """
    parsed = parsed_logins(spark, data_dir, fraction=False).where(F.col("event_ts").isNotNull())
    rows = parsed.select("name", "event_ts", F.window("arrival_ts", "1 hour").start.alias("batch"))
    rows.createOrReplaceTempView("login_events")
    return spark.sql(
        f"""
        WITH marks AS (
          SELECT batch,
                 max(batch_max) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   - make_dt_interval(0, 0, 0, {delay_seconds}) AS mark
          FROM (SELECT batch, max(event_ts) AS batch_max FROM login_events GROUP BY batch)),
        kept AS (
          SELECT e.name, window(e.event_ts, '{size}') AS w
          FROM login_events e JOIN marks m ON e.batch = m.batch
          WHERE m.mark IS NULL OR window(e.event_ts, '{size}').end > m.mark)
        SELECT w.start AS window_start, w.end AS window_end, name, count(*) AS n
        FROM kept GROUP BY w, name
        """
    )
