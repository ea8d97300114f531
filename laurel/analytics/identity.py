"""Student entity resolution: find ids with multiple names, and names with multiple ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.functions.merit import is_eligible
from laurel.functions.text import normalize_key_columns, normalize_name
from laurel.operators.components import find_component_roots
from laurel.operators.joins import join_group_aggregates
from laurel.rules import DEFAULT_RULES, MeritRules
from laurel.schema import RANKING_KEY, TERM_KEY
from laurel.scratch import stage
from laurel.session import task_count

# Students with a very common name are salted into blocks of about this size.
STUDENTS_PER_BLOCK = 512

_NO_DELETION = 0


def find_name_conflicts(
    grades: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Return students with multiple name spellings, the most frequent one, and how many ranked terms they split."""
    name = F.col("student_name")
    row_count = F.col("rows")
    term_spellings = stage(
        grades.where(F.col("student_id") != 0)
        .groupBy(*normalize_key_columns(RANKING_KEY))
        .agg(F.count("*").alias("rows"), F.bool_or(is_eligible(rules)).alias("ranked"))
    )
    most_frequent = F.min(F.when(name != "", F.struct(-row_count, name, row_count)))
    conflicts = (
        term_spellings.groupBy("student_id", "student_name")
        .agg(F.sum(row_count).alias("rows"))
        .groupBy("student_id")
        .agg(
            F.sort_array(F.collect_list(name)).alias("spellings"),
            most_frequent["student_name"].alias("preferred_name"),
            (F.sum(row_count) - most_frequent["rows"]).alias("other_rows"),
        )
        .where(F.size("spellings") > 1)
    )
    split_counts = (
        term_spellings.groupBy(TERM_KEY)
        .agg((F.count_if("ranked") > 1).alias("is_split"))
        .groupBy("student_id")
        .agg(F.count_if("is_split").alias("split_terms"))
    )
    return conflicts.join(split_counts, "student_id")


def find_similar_students(grades: DataFrame) -> DataFrame:
    """Return all pairs of student ids in the same course whose normalized names are within edit distance 1.

    Distinct names are matched first, and only the matches are expanded to students. The work is therefore
    bounded by the input size plus the output size, and the pairs for a common name are spread across many tasks.
    """
    student_names = _get_student_names(grades)
    names = _get_distinct_names(student_names)
    name_struct = F.struct(*names.columns)
    exact_matches = names.where(F.col("students") > 1).select(
        name_struct.alias("a"), name_struct.alias("b")
    )

    left_id = F.col("one")
    right_id = F.col("other")
    is_same_name = F.col("a.name_id") == F.col("b.name_id")
    return (
        _expand_to_student_pairs(
            _find_similar_names(names).union(exact_matches), student_names, names
        )
        .where((left_id < right_id) | ((left_id > right_id) & ~is_same_name))
        .groupBy(
            F.least(left_id, right_id).alias("student_a"),
            F.greatest(left_id, right_id).alias("student_b"),
        )
        .agg(
            F.min((~is_same_name).cast("int")).alias("distance"),
            F.min("a.course_id").alias("course_id"),
        )
    )


def build_identity_clusters(grades: DataFrame) -> DataFrame:
    """Return the smallest id and the size of each student's connected component under `find_similar_students`.

    Students are linked through the smallest student id for each name, so a shared name needs one edge per
    student rather than one per pair.
    """
    student_names = _get_student_names(grades)
    names = _get_distinct_names(student_names)
    exact_matches = join_group_aggregates(
        student_names, names.where(F.col("students") > 1), ["name", "course_id"]
    )
    fuzzy_matches = _find_similar_names(names).select(
        F.col("a.first_student").alias("one"), F.col("b.first_student").alias("other")
    )
    roots = find_component_roots(
        fuzzy_matches.union(exact_matches.select("student_id", "first_student"))
    ).toDF("student_id", "person_id")

    cluster_sizes = roots.groupBy("person_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    assignments = (
        student_names.select("student_id")
        .distinct()
        .join(roots, "student_id", "left")
        .withColumn("person_id", F.coalesce("person_id", "student_id"))
    )
    return join_group_aggregates(
        assignments, cluster_sizes, ["person_id"], "left"
    ).fillna({"cluster_size": 1})


def _get_student_names(grades: DataFrame) -> DataFrame:
    """Return each student's distinct normalized names per course."""
    raw_names = (
        grades.where(F.col("student_id") != 0)
        .select("course_id", "student_id", "student_name")
        .distinct()
    )
    return stage(
        raw_names.select(
            "course_id", "student_id", normalize_name("student_name").alias("name")
        ).distinct()
    )


def _get_distinct_names(student_names: DataFrame) -> DataFrame:
    """Return one row per course and non-empty normalized name."""
    return stage(
        student_names.where(F.col("name") != "")
        .groupBy("course_id", "name")
        .agg(F.count("*").alias("students"), F.min("student_id").alias("first_student"))
        .withColumn("name_id", F.monotonically_increasing_id())
    )


def _find_similar_names(names: DataFrame) -> DataFrame:
    """Return every pair of names ``a`` and ``b`` in the same course with an edit distance of exactly 1.

    Such names become equal when one character is deleted from the longer, or from the same position in
    both. Each bucket of equal deletion variants is bounded by name length and alphabet size, not course size.
    """
    deleted_pos = F.col("deleted")
    variant = F.when(deleted_pos == _NO_DELETION, F.col("name")).otherwise(
        F.overlay("name", F.lit(""), deleted_pos, 1)
    )
    variants = names.withColumn(
        "deleted", F.explode(F.sequence(F.lit(_NO_DELETION), F.length("name")))
    ).select(F.xxhash64("course_id", variant), "name_id", "deleted")
    is_substitution = (F.col("deleted_a") == F.col("deleted_b")) & (
        F.col("id_a") < F.col("id_b")
    )
    is_insertion = (F.col("deleted_a") == _NO_DELETION) & (
        F.col("deleted_b") != _NO_DELETION
    )
    candidates = (
        variants.toDF("bucket", "id_a", "deleted_a")
        .join(variants.toDF("bucket", "id_b", "deleted_b").hint("merge"), "bucket")
        .where(is_substitution | is_insertion)
        .select("id_a", "id_b")
        .distinct()
    )
    names_by_id = names.select("name_id", F.struct(*names.columns))
    return (
        candidates.join(names_by_id.toDF("id_a", "a"), "id_a")
        .join(names_by_id.toDF("id_b", "b"), "id_b")
        .where(
            (F.col("a.course_id") == F.col("b.course_id"))
            & (F.levenshtein("a.name", "b.name") == 1)
        )
        .select("a", "b")
    )


def _expand_to_student_pairs(
    matches: DataFrame, student_names: DataFrame, names: DataFrame
) -> DataFrame:
    """Expand matched names to student pairs, where ``one`` has name ``a`` and ``other`` has name ``b``.

    Both joins are salted by block, so no join key matches more than about `STUDENTS_PER_BLOCK` students.
    """

    def count_blocks(count_column: str) -> Column:
        return F.ceil(F.col(count_column) / STUDENTS_PER_BLOCK)

    def explode_blocks(df: DataFrame, side: str) -> DataFrame:
        with_name_id = df.withColumn(f"name_{side}", F.col(f"{side}.name_id"))
        return with_name_id.withColumn(
            f"block_{side}",
            F.explode(F.sequence(F.lit(0), count_blocks(f"{side}.students") - 1)),
        )

    salted_students = join_group_aggregates(
        student_names, names, ["name", "course_id"]
    ).select(
        "name_id",
        F.pmod(F.xxhash64("student_id"), count_blocks("students")),
        "student_id",
    )
    with_left_student = explode_blocks(matches, "a").join(
        salted_students.toDF("name_a", "block_a", "one"), ["name_a", "block_a"]
    )
    # Fix the partition count, because adaptive query execution would derive it from this join's small input.
    repartitioned = explode_blocks(with_left_student, "b").repartition(
        task_count(matches.sparkSession), "name_b", "block_b"
    )
    return repartitioned.join(
        salted_students.toDF("name_b", "block_b", "other"), ["name_b", "block_b"]
    )
