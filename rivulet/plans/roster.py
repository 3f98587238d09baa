"""Jobs that combine exam scores with the class roster.

Names join as exact text and a null name matches nothing. A roster name held by two students matches
both. Where only totals per student or class are needed, scores are aggregated per name before the join,
so the shuffle carries one row per (name, subject) instead of one per exam.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import integer_text
from rivulet.operators import joins, transforms
from rivulet.operators.split_groups import rank_highest
from rivulet.session import new_run_dir
from rivulet.sources import files
from rivulet.sources.tables import SCORES, STUDENT_SCHEMA, STUDENTS, read_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORES)


def _students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STUDENTS)


PAIR_COLUMNS = ["name", "subject", "score", "student_no", "class"]

SCORES_JOIN_STUDENTS_SQL = """
SELECT e.name, e.subject, e.score, s.student_no, s.class
FROM exam_scores e JOIN students s ON e.name = s.name
"""


def scores_join_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (score row, roster row) pair with the same name."""
    roster = _students(spark, data_dir).select("name", "student_no", "class")
    return joins.join_by_key(_scores(spark, data_dir), roster, "name", "inner").select(*PAIR_COLUMNS)


SCORES_LEFT_JOIN_STUDENTS_SQL = """
SELECT e.name, e.subject, e.score, s.student_no, s.class
FROM exam_scores e LEFT JOIN students s ON e.name = s.name
"""


def scores_left_join_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching pairs plus every score row without a roster match."""
    roster = _students(spark, data_dir).select("name", "student_no", "class")
    return joins.join_by_key(_scores(spark, data_dir), roster, "name", "left").select(*PAIR_COLUMNS)


SCORES_RIGHT_JOIN_STUDENTS_SQL = """
SELECT s.name, e.subject, e.score, s.student_no, s.class
FROM exam_scores e RIGHT JOIN students s ON e.name = s.name
"""


def scores_right_join_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching pairs plus every roster student without scores; name is always the student's."""
    # An inner join and the rest apart: Spark splits a very busy name in an inner join, not in a right one.
    roster = _students(spark, data_dir).select("name", "student_no", "class")
    scores = _scores(spark, data_dir)
    pairs = joins.join_by_key(scores, roster, "name", "inner").select(*PAIR_COLUMNS)
    rest = joins.anti_join_by_key(roster, scores.select("name").distinct(), "name")
    return pairs.unionByName(rest, allowMissingColumns=True)


SCORES_WITHOUT_ROSTER_SQL = """
SELECT e.name, e.subject, e.score FROM exam_scores e
WHERE NOT EXISTS (SELECT 1 FROM students s WHERE s.name = e.name)
"""


def scores_without_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rows whose name is on no roster row; null names stay."""
    return joins.anti_join_by_key(_scores(spark, data_dir), _students(spark, data_dir), "name")


STUDENTS_BY_SUBJECT_SQL = """
SELECT s.student_no, s.name, x.subject
FROM students s CROSS JOIN (SELECT DISTINCT subject FROM exam_scores WHERE subject IS NOT NULL) x
"""


def students_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every roster row paired with every subject that occurs in the score table."""
    roster = _students(spark, data_dir).select("student_no", "name")
    return joins.cross_with_values(roster, _scores(spark, data_dir), "subject")


COGROUP_SCORES_STUDENTS_SQL = """
WITH k AS (SELECT name FROM exam_scores UNION SELECT name FROM students)
SELECT k.name,
       coalesce((SELECT list(e.score ORDER BY e.score ASC NULLS FIRST) FROM exam_scores e
                 WHERE e.name IS NOT DISTINCT FROM k.name), []) AS scores,
       coalesce((SELECT list(s.student_no ORDER BY s.student_no) FROM students s
                 WHERE s.name IS NOT DISTINCT FROM k.name), []) AS student_nos
FROM k
"""


def cogroup_scores_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each name on either side, its scores and its roster student numbers, both ascending."""
    return joins.cogroup_lists(
        _scores(spark, data_dir), _students(spark, data_dir), "name", "score", "student_no", "scores", "student_nos"
    )


def _roster_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    students = _students(spark, data_dir)
    return students.select("name", integer_text("class").alias("class_no")).where(F.col("class_no").isNotNull())


CLASS_SUBJECT_MEANS_SQL = """
SELECT TRY_CAST(trim(s.class) AS INTEGER) AS class_no, e.subject, count(*) AS n,
       sum(e.score) / count(e.score) AS mean
FROM exam_scores e JOIN students s ON e.name = s.name
WHERE TRY_CAST(trim(s.class) AS INTEGER) IS NOT NULL
GROUP BY 1, 2
"""


def class_subject_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per class and subject over (score row, student) pairs.

    Scores are first summed per (name, subject), so the join sees one row per pair of those instead of
    one per exam; the class totals are sums of the partial sums.
    """
    partial = _scores(spark, data_dir).groupBy("name", "subject").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("score").alias("_scored"), F.sum("score").alias("_sum")
    )
    paired = partial.join(_roster_classes(spark, data_dir), "name")
    return paired.groupBy("class_no", "subject").agg(
        F.sum("_rows").alias("n"), F.try_divide(F.sum("_sum"), F.sum("_scored")).alias("mean")
    )


STUDENT_SCORE_TOTALS_SQL = """
SELECT s.student_no, s.name, s.class, count(e.score) AS n_scores, sum(e.score) AS total
FROM students s JOIN exam_scores e ON e.name = s.name
GROUP BY s.student_no, s.name, s.age, s.class
"""


def student_score_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score card per roster student with at least one score row: class, count of scores and total."""
    per_name = _scores(spark, data_dir).groupBy("name").agg(
        F.count("score").alias("n_scores"), F.sum("score").alias("total")
    )
    roster = _students(spark, data_dir).select("student_no", "name", "class")
    return roster.join(per_name, "name").select("student_no", "name", "class", "n_scores", "total")


EXPORT_COLUMNS = ["name", "class", "no", "subject", "score"]
EXPORT_SCHEMA = "name string, class string, no bigint, subject string, score double"

CLASS_SCORES_EXPORT_SQL = """
SELECT s.name, s.class, s.student_no AS no, e.subject, e.score
FROM exam_scores e JOIN students s ON e.name = s.name
CROSS JOIN (VALUES (1), (2)) runs(r)
WHERE TRY_CAST(trim(s.class) AS INTEGER) = 3
"""


def class_scores(spark: SparkSession, data_dir: str, class_no: int = 3) -> DataFrame:
    """Scores of the students in one class, as (name, class, no, subject, score).

    The class filter applies to the roster before the join, and only the output columns are projected,
    so the join never produces two ``name`` columns.
    """
    roster = _students(spark, data_dir).where(integer_text("class") == class_no)
    roster = roster.select("name", "class", F.col("student_no").alias("no"))
    return _scores(spark, data_dir).join(roster, "name").select(*EXPORT_COLUMNS)


def export_class_scores(spark: SparkSession, data_dir: str, out_dir: str, class_no: int = 3) -> None:
    """Append one class's scores as JSON Lines to ``out_dir``."""
    files.append_json(class_scores(spark, data_dir, class_no), out_dir)


def class_scores_export(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Run the class-3 export ``runs`` times into one folder and read the folder back."""
    out_dir = new_run_dir(spark, "class_scores_export")
    for _ in range(runs):
        export_class_scores(spark, data_dir, out_dir)
    return spark.read.schema(EXPORT_SCHEMA).json(out_dir)


CONFORM_STUDENTS_SQL = "SELECT name, student_no AS no, age, class FROM students"


def conform_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster bound to the student record (name, no, age, class) by column name."""
    return transforms.conform(_students(spark, data_dir), STUDENT_SCHEMA, {"no": "student_no"})


EXPAND_AGES_SQL = "SELECT unnest(range(age, 21)) AS value FROM students WHERE age <= 20"


def expand_ages(spark: SparkSession, data_dir: str, upto: int = 20) -> DataFrame:
    """Every age expanded into the run of whole numbers from it up to ``upto``."""
    return transforms.expand_range(_students(spark, data_dir), "age", upto)


EXPAND_VALUES_BY_STUDENT_SQL = (
    "SELECT student_no AS key, unnest(range(age, 21)) AS value FROM students WHERE age <= 20"
)


def expand_values_by_student(spark: SparkSession, data_dir: str, upto: int = 20) -> DataFrame:
    """(student_no, age) pairs expanded to one pair per number from the age up to ``upto``."""
    out = transforms.expand_range(_students(spark, data_dir), "age", upto, keep=["student_no"])
    return out.select(F.col("student_no").alias("key"), "value")


CLASS_RANK_LIST_SQL = """
WITH means AS (
  SELECT name, count(*) AS n_scores, sum(score) / count(*) AS mean FROM exam_scores WHERE score BETWEEN 0 AND 100 GROUP BY name),
listed AS (
  SELECT DISTINCT TRY_CAST(trim(class) AS INTEGER) AS class_no, student_no, name
  FROM students WHERE TRY_CAST(trim(class) AS INTEGER) IS NOT NULL)
SELECT class_no, student_no, name, n_scores, mean, rank() OVER (PARTITION BY class_no ORDER BY mean DESC) AS rank
FROM listed JOIN means USING (name)
"""


def class_rank_list(spark: SparkSession, data_dir: str, lowest: float = 0, highest: float = 100) -> DataFrame:
    """The students of each class ranked by their mean score; equal means share a rank and the next one is skipped.

    Only scores from ``lowest`` to ``highest`` count, as others stand for absence or typing errors; students without
    any are not listed. Scores are averaged per name before the roster joins them, and a class is ranked in ranges of
    the mean, so neither a busy name nor a large class passes through one task.
    """
    per_name = _scores(spark, data_dir).where(F.col("score").between(lowest, highest)).groupBy("name").agg(
        F.count(F.lit(1)).alias("n_scores"), (F.sum("score") / F.count(F.lit(1))).alias("mean")
    )
    students = _students(spark, data_dir).select(integer_text("class").cast("int").alias("class_no"), "student_no", "name")
    listed = students.where("class_no is not null").distinct().join(per_name, "name")
    columns = listed.select("class_no", "student_no", "name", "n_scores", "mean")
    return rank_highest(columns, ["class_no"], "mean", F.floor(F.col("mean") * 10))
