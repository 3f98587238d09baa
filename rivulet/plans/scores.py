"""Jobs over the exam score table: totals, keyed aggregates, sorts, samples, set operations and reports.

Every job takes ``(spark, data_dir)``, reads ``exam_scores`` from ``data_dir`` and returns a lazy
DataFrame. Names and subjects are compared as exact text (case and spaces matter) and a null value is a
group of its own. The ``*_SQL`` constants state the same results in plain SQL over a view named
``exam_scores``; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import aggregates as agg
from rivulet.operators import ordering, sampling, sets
from rivulet.sources.tables import SCORES, read_table

SAMPLE_SEED = 20240301
LOOKUP_NAME = "qinrui"


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORES)


# -- whole-table reductions ---------------------------------------------------------------------

SCORE_SUM_SQL = "SELECT sum(score) AS total FROM exam_scores"


def score_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all non-null scores."""
    return agg.reduce_all(_scores(spark, data_dir), "score")


SCORE_FOLD_SQL = "SELECT coalesce(sum(score), 0) + 2.0 * (4 + 1) AS total FROM exam_scores"


def score_fold(spark: SparkSession, data_dir: str, zero: float = 2.0, partitions: int = 4) -> DataFrame:
    """Fold of the scores from ``zero``, added once per partition and once more."""
    return agg.fold_all(_scores(spark, data_dir), "score", zero, partitions)


SCORE_SUM_AND_COUNT_SQL = (
    "SELECT sum(score) AS total, count(*) AS n, count(score) AS n_scored FROM exam_scores"
)


def score_sum_and_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, row count and count of scores in one pass."""
    return agg.aggregate_all(_scores(spark, data_dir), "score")


LARGE_SCORE_COUNT_SQL = "SELECT count(*) AS n FROM exam_scores"


def large_score_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the score table; the scan reads no column data."""
    return agg.count_rows(_scores(spark, data_dir))


# -- keyed aggregates ---------------------------------------------------------------------------

SUM_SCORE_BY_NAME_SQL = "SELECT name, sum(score) AS total FROM exam_scores GROUP BY name"


def sum_score_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the non-null scores of each name."""
    return agg.sum_by_key(_scores(spark, data_dir), "name", "score")


MEAN_SCORE_BY_NAME_SQL = (
    "SELECT name, sum(score) / count(score) AS mean, count(score) AS n_scored FROM exam_scores GROUP BY name"
)


def mean_score_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the non-null scores of each name, with how many scores it is over."""
    return agg.avg_by_key(_scores(spark, data_dir), "name", "score")


SCORES_BY_NAME_SQL = (
    "SELECT name, list(score ORDER BY score ASC NULLS FIRST) AS scores FROM exam_scores GROUP BY name"
)


def scores_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score of each name as one ascending list, nulls first."""
    return agg.group_values(_scores(spark, data_dir), "name", "score", "scores")


LARGE_COUNT_BY_NAME_SQL = "SELECT name, count(*) AS n FROM exam_scores GROUP BY name"


def large_count_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per name, repeats and null scores included."""
    return agg.count_by_key(_scores(spark, data_dir), "name")


LARGE_FILTERED_COUNT_BY_NAME_SQL = (
    "SELECT name, count(*) AS n FROM exam_scores WHERE score > 1 GROUP BY name"
)


def large_filtered_count_by_name(spark: SparkSession, data_dir: str, threshold: float = 1.0) -> DataFrame:
    """Rows per name with a score above ``threshold``; the filter is pushed into the Parquet scan."""
    return agg.count_filtered_by_key(_scores(spark, data_dir), "name", F.col("score") > threshold)


COUNT_SCORE_VALUES_SQL = "SELECT score, count(*) AS n FROM exam_scores GROUP BY score"


def count_score_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each score value occurs; null is a value of its own."""
    return agg.count_by_value(_scores(spark, data_dir).select("score"))


DISTINCT_SCORES_SQL = "SELECT DISTINCT name, subject, score FROM exam_scores"


def distinct_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (name, subject, score) once; null equals null."""
    return _scores(spark, data_dir).distinct()


# -- projections and row maps -------------------------------------------------------------------

PROJECT_SCORES_SQL = "SELECT name, score FROM exam_scores"


def project_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and score of every row; only those two columns are read."""
    return _scores(spark, data_dir).select("name", "score")


MAP_SCORES_SQL = (
    "SELECT name, subject, score, score + 1 AS plus_one, score * 3 AS times_three FROM exam_scores"
)


def map_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with score + 1 and score * 3 added."""
    s = F.col("score")
    return _scores(spark, data_dir).select("name", "subject", "score", (s + 1).alias("plus_one"), (s * 3).alias("times_three"))


BUMP_SCORES_BY_NAME_SQL = "SELECT name AS key, score + 1 AS value FROM exam_scores"


def bump_scores_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """(name, score) pairs with the value changed to score + 1."""
    return _scores(spark, data_dir).select(F.col("name").alias("key"), (F.col("score") + 1).alias("value"))


SCORE_NAMES_SQL = "SELECT name FROM exam_scores"


def score_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key of every (name, score) pair."""
    return _scores(spark, data_dir).select("name")


SCORE_VALUES_SQL = "SELECT score FROM exam_scores"


def score_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value of every (name, score) pair."""
    return _scores(spark, data_dir).select("score")


FILTER_SCORES_SQL = "SELECT name, subject, score FROM exam_scores WHERE subject = 'math' AND score > 90"


def filter_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Math scores above 90; both predicates reach the Parquet scan."""
    return _scores(spark, data_dir).where((F.col("subject") == "math") & (F.col("score") > 90))


LARGE_SCORE_LOOKUP_SQL = "SELECT name, subject, score FROM exam_scores WHERE name = 'qinrui'"


def large_score_lookup(spark: SparkSession, data_dir: str, name: str = LOOKUP_NAME) -> DataFrame:
    """Every row of one student name; row groups without the name are skipped by Parquet statistics."""
    return _scores(spark, data_dir).where(F.col("name") == F.lit(name))


def lookup_in_csv(spark: SparkSession, csv_path: str, name: str = LOOKUP_NAME) -> DataFrame:
    """Every row of one student name from a score table stored as CSV files with a header.

    The column types are inferred from the data (one extra pass over the files); the filter then applies
    to each row as it is parsed.
    """
    from rivulet.sources.files import read_csv

    return read_csv(spark, csv_path).where(F.col("name") == F.lit(name)).select("name", "subject", "score")


# -- sorts and top-k ----------------------------------------------------------------------------

SORT_SCORES_SQL = """
SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, name ASC NULLS LAST, subject ASC NULLS LAST) AS pos,
       name, subject, score
FROM exam_scores
"""


def sort_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole table by score (highest first), then name and subject, numbered from 1."""
    order = [F.col("score").desc_nulls_last(), F.col("name").asc_nulls_last(), F.col("subject").asc_nulls_last()]
    return ordering.sort_with_position(_scores(spark, data_dir), order)


SORT_BY_NAME_SQL = """
SELECT row_number() OVER (ORDER BY name DESC NULLS LAST, score ASC NULLS LAST) AS pos, name, score
FROM exam_scores
"""


def sort_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """(name, score) pairs by name, descending; equal names are ordered by score to fix positions."""
    pairs = _scores(spark, data_dir).select("name", "score")
    return ordering.sort_with_position(pairs, [F.col("name").desc_nulls_last(), F.col("score").asc_nulls_last()])


BOTTOM_SCORES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY score, name NULLS LAST, subject NULLS LAST) AS INTEGER) AS pos,
       name, subject, score
FROM exam_scores WHERE score IS NOT NULL
ORDER BY score, name NULLS LAST, subject NULLS LAST LIMIT 10
"""


def bottom_scores(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten smallest scores with their rows, ascending; ties broken by name, then subject."""
    order = [F.col("score").asc(), F.col("name").asc_nulls_last(), F.col("subject").asc_nulls_last()]
    return ordering.top_k(_scores(spark, data_dir).where(F.col("score").isNotNull()), order, k)


LARGE_TOP_SCORES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, name NULLS LAST, subject NULLS LAST) AS INTEGER) AS rank,
       name, subject, score
FROM exam_scores
ORDER BY score DESC NULLS LAST, name NULLS LAST, subject NULLS LAST LIMIT 20
"""


def large_top_scores(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The 20 highest-scoring rows, numbered by rank; nulls come last."""
    order = [F.col("score").desc_nulls_last(), F.col("name").asc_nulls_last(), F.col("subject").asc_nulls_last()]
    return ordering.top_k(_scores(spark, data_dir), order, k, pos="rank")


# -- samples ------------------------------------------------------------------------------------


def sample_scores_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable Bernoulli sample: each row kept independently with probability ``fraction``."""
    return sampling.sample_fraction(_scores(spark, data_dir), fraction, seed)


def sample_scores_n(spark: SparkSession, data_dir: str, n: int = 50, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly ``n`` rows drawn uniformly without replacement, repeatable with the seed."""
    return sampling.sample_n(_scores(spark, data_dir), n, seed)


# -- bags of names ------------------------------------------------------------------------------


def _names_of(scores: DataFrame, subject: str) -> DataFrame:
    return scores.where(F.col("subject") == subject).select("name")


NAMES_UNION_ALL_SQL = """
SELECT name FROM exam_scores WHERE subject = 'math'
UNION ALL
SELECT name FROM exam_scores WHERE subject = 'english'
"""


def names_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of math rows and of English rows as one bag."""
    s = _scores(spark, data_dir)
    return sets.union_all(_names_of(s, "math"), _names_of(s, "english"))


NAMES_INTERSECT_SQL = """
SELECT name FROM exam_scores WHERE subject = 'math'
INTERSECT
SELECT name FROM exam_scores WHERE subject = 'english'
"""


def names_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names present among both math and English rows; null equals null."""
    s = _scores(spark, data_dir)
    return sets.intersect_distinct(_names_of(s, "math"), _names_of(s, "english"))


NAMES_SUBTRACT_SQL = """
SELECT a.name FROM exam_scores a
WHERE a.subject = 'math'
  AND NOT EXISTS (SELECT 1 FROM exam_scores b WHERE b.subject = 'english' AND b.name IS NOT DISTINCT FROM a.name)
"""


def names_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Math-row names, every copy removed of each name found among English rows."""
    s = _scores(spark, data_dir)
    return sets.subtract_all_copies(_names_of(s, "math"), _names_of(s, "english"))


# -- SQL reports --------------------------------------------------------------------------------

SUBJECT_STATS_SQL = """
SELECT subject, count(*) AS n, count(score) AS n_scored, min(score) AS low, max(score) AS high,
       sum(score) / count(score) AS mean
FROM exam_scores GROUP BY subject
"""


def subject_stats_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, low, high and mean per subject, as SQL text over a session view of the score table."""
    _scores(spark, data_dir).createOrReplaceTempView("exam_scores")
    return spark.sql(
        """
        SELECT subject, count(*) AS n, count(score) AS n_scored,
               min(score) AS low, max(score) AS high, avg(score) AS mean
        FROM exam_scores GROUP BY subject
        """
    )


SUBJECT_MEAN_REPORT_SQL = """
SELECT subject, sum(score) / count(score) AS avg_score, count(score) AS n_scores
FROM exam_scores GROUP BY subject
ORDER BY avg_score DESC NULLS LAST, subject ASC NULLS LAST
"""


def subject_mean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per subject, highest first, from SQL over a named view."""
    _scores(spark, data_dir).createOrReplaceTempView("exam_scores")
    return spark.sql(
        """
        SELECT subject, avg(score) AS avg_score, count(score) AS n_scores
        FROM exam_scores GROUP BY subject
        ORDER BY avg_score DESC NULLS LAST, subject ASC NULLS LAST
        """
    )


SCORES_GLOBAL_VIEW_SQL = "SELECT subject, count(*) AS n FROM exam_scores GROUP BY subject"


def scores_global_view(spark: SparkSession, data_dir: str, view: str = "shared_exam_scores") -> DataFrame:
    """Share the score table application-wide and count rows per subject from a second session."""
    _scores(spark, data_dir).createOrReplaceGlobalTempView(view)
    other = spark.newSession()
    db = spark.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return other.sql(f"SELECT subject, count(*) AS n FROM {db}.{view} GROUP BY subject")
