"""Data quality checks and student identity resolution for the stored grades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laurel.analytics import identity, quality
from laurel.queries.ranking import FOLDED_TERM_KEY_SQL, KEYED_GRADES_SQL, TERM_KEY_SQL
from laurel.schema import GRADE_FIELDS, Field
from laurel.sources.datasets import read_dataset, read_grades

_CLASS_SQL = "year, semester, class_code, course_id"


def _column_profile_sql(field: Field) -> str:
    name = field.name
    value_expr, default = (
        (f"length({name})", "''") if field.type == "string" else (name, "0")
    )
    return f"""
    SELECT year, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER ({name} = {default}) AS default_count, count(DISTINCT {name}) AS distinct_count,
           min({value_expr})::DOUBLE AS min_value, max({value_expr})::DOUBLE AS max_value, avg({value_expr}) AS mean_value
    FROM grades GROUP BY year"""


GRADE_PROFILE_SQL = " UNION ALL ".join(
    _column_profile_sql(field) for field in GRADE_FIELDS if field.name != "year"
)


def grade_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every grade column per school year to detect nulls, default values and range drift."""
    return quality.profile_columns(read_grades(spark, data_dir))


CATALOG_MISMATCHES_SQL = """
SELECT course_id, subject_id, problem, count(*) AS row_count, count(DISTINCT student_id) AS students,
       min(year) AS first_year, max(year) AS last_year
FROM (
    SELECT g.*, unnest([
        CASE WHEN s.subject_id IS NULL THEN 'unknown_subject' END,
        CASE WHEN upper(rtrim(g.subject_name, ' ')) <> upper(rtrim(s.subject_name, ' ')) THEN 'name_differs' END,
        CASE WHEN g.credit_hours <> s.credit_hours THEN 'hours_differ' END]) AS problem
    FROM grades g LEFT JOIN subjects s ON g.subject_id = s.subject_id
) WHERE problem IS NOT NULL GROUP BY ALL
"""


def catalog_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check grade rows against the subject catalog for unknown subjects and mismatched names or credit hours."""
    return quality.find_catalog_mismatches(
        read_grades(spark, data_dir), read_dataset(spark, data_dir, "subjects")
    )


MISSING_SUBJECTS_SQL = f"""
WITH taken AS (
    SELECT DISTINCT {FOLDED_TERM_KEY_SQL}, subject_id, eligible FROM {KEYED_GRADES_SQL} WHERE student_id <> 0
), members AS (
    SELECT {TERM_KEY_SQL}, list(subject_id) AS subjects, count(*) OVER (PARTITION BY {_CLASS_SQL}) AS class_size
    FROM taken GROUP BY {TERM_KEY_SQL}
), offered AS (SELECT {_CLASS_SQL}, subject_id, count(*) AS takers FROM taken WHERE eligible GROUP BY ALL)
SELECT {TERM_KEY_SQL}, subject_id, takers, class_size FROM members JOIN offered USING ({_CLASS_SQL})
WHERE 2 * takers > class_size AND NOT list_contains(subjects, subject_id)
"""


def missing_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students missing a subject that most of their class takes, which leaves their average incomplete."""
    return quality.find_missing_subjects(read_grades(spark, data_dir))


UNRANKED_TERMS_SQL = f"""
SELECT {FOLDED_TERM_KEY_SQL}, CASE WHEN semester IN (1, 2) THEN 'only_excluded' ELSE 'bad_semester' END AS reason,
       count(*) AS row_count, sum(credit_hours)::BIGINT AS total_hours,
       student_id IN (SELECT student_id FROM {KEYED_GRADES_SQL} WHERE eligible) AS ranked_elsewhere
FROM {KEYED_GRADES_SQL} GROUP BY student_id, year, semester, class_key, course_id HAVING NOT bool_or(eligible)
"""


def unranked_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the student terms excluded from the ranking, with the reason."""
    return quality.find_unranked_terms(read_grades(spark, data_dir))


MARK_OUTLIERS_SQL = f"""
WITH marked AS (SELECT * FROM {KEYED_GRADES_SQL} WHERE mark IS NOT NULL),
quartiles AS (
    SELECT subject_id, year, semester, count(*) AS group_rows,
           list_sort(list(mark))[(group_rows + 3) // 4] AS q1, list_sort(list(mark))[(3 * group_rows + 3) // 4] AS q3
    FROM marked GROUP BY subject_id, year, semester
)
SELECT row_id, student_id, subject_id, year, semester, mark, q1, q3, group_rows,
       CASE WHEN mark < q1 THEN 'low' ELSE 'high' END AS side
FROM marked JOIN quartiles USING (subject_id, year, semester)
WHERE 2 * greatest(round(q1 * 1e6) - millionths, millionths - round(q3 * 1e6)) > 3 * (round(q3 * 1e6) - round(q1 * 1e6))
"""


def mark_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier marks per subject and term using the 1.5 * IQR rule."""
    return quality.find_mark_outliers(read_grades(spark, data_dir))


IDENTICAL_MARKS_SQL = f"""
SELECT {TERM_KEY_SQL}, len(record)::INT AS pair_count,
       count(*) OVER same AS group_size, min(student_id) OVER same AS first_student_id
FROM (
    SELECT {FOLDED_TERM_KEY_SQL}, list_sort(list(DISTINCT (subject_id, mark))) AS record
    FROM {KEYED_GRADES_SQL} WHERE eligible AND student_id <> 0 AND mark > 0 GROUP BY ALL
) WHERE len(record) >= 3
WINDOW same AS (PARTITION BY {_CLASS_SQL}, record) QUALIFY group_size > 1
"""


def identical_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find classmates with identical marks in every subject, which suggests copied rows or group marking."""
    return quality.find_identical_marks(read_grades(spark, data_dir))


# DuckDB's edit distance counts bytes, so names are compared around their first differing character instead.
SIMILAR_STUDENT_NAMES_SQL = r"""
WITH named AS (
    SELECT DISTINCT course_id, student_id,
           regexp_replace(trim(upper(strip_accents(student_name)), ' '), ' +', ' ', 'g') AS name
    FROM grades WHERE student_id <> 0 AND name <> ''
), candidates AS (
    SELECT a.course_id, a.student_id AS student_a, b.student_id AS student_b, a.name AS x, b.name AS y,
           list_position([x[i] = y[i] FOR i IN range(1, length(x) + 2)], false) AS at_index
    FROM named a JOIN named b ON a.course_id = b.course_id AND a.student_id < b.student_id
    WHERE abs(length(a.name) - length(b.name)) <= 1
      AND (left(a.name, 3) = left(b.name, 3) OR right(a.name, 3) = right(b.name, 3) OR length(a.name) < 8)
)
SELECT student_a, student_b, min((x <> y)::INT) AS distance, min(course_id) AS course_id
FROM candidates
WHERE x = y OR x[at_index + 1:] IN (y[at_index + 1:], y[at_index:]) OR x[at_index:] = y[at_index + 1:]
GROUP BY ALL
"""


def similar_student_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match names within each course to find student IDs that may belong to the same person."""
    return identity.find_similar_students(read_grades(spark, data_dir))


STUDENT_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([student_a, student_b]) AS one, unnest([student_b, student_a]) AS other
    FROM ({SIMILAR_STUDENT_NAMES_SQL})
), reach(student_id, reached) AS (
    SELECT DISTINCT student_id, student_id FROM grades WHERE student_id <> 0
    UNION
    SELECT student_id, other FROM reach JOIN links ON reached = one
)
SELECT student_id, min(reached) AS person_id, count(*) AS cluster_size FROM reach GROUP BY student_id
"""


def student_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster student IDs that likely belong to one person, using connected components of fuzzy name matches."""
    return identity.build_identity_clusters(read_grades(spark, data_dir))


NAME_CONFLICTS_SQL = f"""
WITH spelled AS (SELECT student_id, name_key, count(*) AS n FROM {KEYED_GRADES_SQL} WHERE student_id <> 0 GROUP BY ALL),
splits AS (
    SELECT student_id FROM {KEYED_GRADES_SQL} WHERE eligible
    GROUP BY student_id, year, semester, course_id, class_key HAVING count(DISTINCT name_key) > 1
)
SELECT student_id, list(name_key ORDER BY name_key) AS spellings,
       first(name_key ORDER BY name_key = '', n DESC, name_key) AS preferred_name,
       (sum(n) - max(n) FILTER (name_key <> ''))::BIGINT AS other_rows,
       (SELECT count(*) FROM splits WHERE splits.student_id = spelled.student_id) AS split_terms
FROM spelled GROUP BY student_id HAVING count(*) > 1
"""


def name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students with conflicting name spellings, which split their average, and suggest a canonical name."""
    return identity.find_name_conflicts(read_grades(spark, data_dir))
