"""Data quality checks for defects in stored grades that would distort the ranking."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.functions.digest import group_digest
from laurel.functions.exact import to_millionths
from laurel.functions.merit import is_eligible, term_mark
from laurel.functions.text import normalize_text, normalize_key_columns
from laurel.operators.cleaning import DEFAULTS
from laurel.operators.joins import join_group_aggregates
from laurel.operators.ordering import exact_quantiles
from laurel.operators.ranking import select_eligible_marks
from laurel.rules import DEFAULT_RULES, MeritRules
from laurel.schema import CLASS_KEY, GRADE_FIELDS, GRADE_KEY, TERM_KEY
from laurel.scratch import stage
from laurel.session import small_tasks


def profile_columns(grades: DataFrame) -> DataFrame:
    """Profile each column by school year: null, loader default and distinct counts, plus min, max and mean.

    Strings are measured by length. Values are first aggregated into per-year histograms, so the exact distinct
    counts cost no more than the other metrics.
    """
    value = F.col("value")
    row_count = F.col("count")
    size = F.col("size")
    histograms = []
    for types in (("int", "bigint"), ("double",), ("string",)):
        columns = [
            field.name
            for field in GRADE_FIELDS
            if field.type in types and field.name != "year"
        ]
        numeric_value = F.length(value) if "string" in types else value
        histograms.append(
            grades.unpivot("year", columns, "column_name", "value")
            .groupBy("year", "column_name", "value")
            .count()
            .withColumns(
                {
                    "size": numeric_value.cast("double"),
                    "is_default": value == DEFAULTS[columns[0]],
                }
            )
            .drop("value")
        )
    return (
        reduce(DataFrame.unionByName, histograms)
        .groupBy("year", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(size.isNull(), row_count).otherwise(0)).alias("null_count"),
            F.sum(F.when(F.col("is_default"), row_count).otherwise(0)).alias(
                "default_count"
            ),
            F.count(size).alias("distinct_count"),
            F.min(size).alias("min_value"),
            F.max(size).alias("max_value"),
            (
                F.sum(size * row_count) / F.sum(F.when(size.isNotNull(), row_count))
            ).alias("mean_value"),
        )
    )


def find_catalog_mismatches(grades: DataFrame, subjects: DataFrame) -> DataFrame:
    """Summarize, by course and subject, rows whose subject is not in the catalog or has a different name or hours."""
    catalog = subjects.select(
        "subject_id",
        normalize_text("subject_name").alias("listed_name"),
        F.col("credit_hours").alias("listed_hours"),
    )
    mismatch_flags = [
        F.col("listed_name").isNull().alias("unknown_subject"),
        (normalize_text("subject_name") != F.col("listed_name")).alias("name_differs"),
        (F.col("credit_hours") != F.col("listed_hours")).alias("hours_differ"),
    ]
    return (
        grades.join(catalog, "subject_id", "left")
        .unpivot(
            ["course_id", "subject_id", "student_id", "year"],
            mismatch_flags,
            "problem",
            "found",
        )
        .where("found")
        .groupBy("course_id", "subject_id", "problem")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("student_id").alias("students"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def find_missing_subjects(
    grades: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Return students with no row for an eligible subject that more than half of their class takes.

    Only subjects taken by a majority of the class are checked, so there are fewer than two candidates
    per grade row.
    """
    student_subjects = stage(
        grades.where(F.col("student_id") != 0)
        .select(*normalize_key_columns(GRADE_KEY))
        .distinct()
    )
    class_members = student_subjects.select(TERM_KEY).distinct()
    class_sizes = class_members.groupBy(CLASS_KEY).agg(F.count("*").alias("class_size"))
    subject_counts = (
        student_subjects.where(is_eligible(rules))
        .groupBy(*CLASS_KEY, "subject_id")
        .agg(F.count("*").alias("takers"))
    )

    enrolled_count = F.col("takers")
    class_size = F.col("class_size")
    incomplete = join_group_aggregates(subject_counts, class_sizes, CLASS_KEY).where(
        (2 * enrolled_count > class_size) & (enrolled_count < class_size)
    )
    expected = join_group_aggregates(class_members, incomplete, CLASS_KEY)
    return expected.join(student_subjects, GRADE_KEY, "left_anti").select(
        *GRADE_KEY, "takers", "class_size"
    )


def find_unranked_terms(
    grades: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Return unranked student terms, with the reason and whether the student is ranked in another term."""
    unranked = (
        grades.groupBy(*normalize_key_columns(TERM_KEY))
        .agg(
            F.bool_or(is_eligible(rules)).alias("ranked"),
            F.count("*").alias("row_count"),
            F.sum("credit_hours").alias("total_hours"),
        )
        .where(~F.col("ranked"))
    )
    students = grades.groupBy("student_id").agg(
        F.bool_or(is_eligible(rules)).alias("ranked_elsewhere")
    )
    reason = (
        F.when(F.col("semester").isin(1, 2), "only_excluded")
        .otherwise("bad_semester")
        .alias("reason")
    )
    return join_group_aggregates(unranked, students, ["student_id"]).select(
        *TERM_KEY, reason, "row_count", "total_hours", "ranked_elsewhere"
    )


def find_mark_outliers(grades: DataFrame) -> DataFrame:
    """Return marks more than 1.5 interquartile ranges (IQR) outside the quartiles of their subject and term."""
    group_key = ["subject_id", "year", "semester"]
    marks = grades.select(
        "row_id", "student_id", *group_key, term_mark().alias("mark")
    ).dropna(subset="mark")
    positions = {
        "q1": lambda size: F.ceil(size / 4),
        "q3": lambda size: F.ceil(3 * size / 4),
    }
    quartiles = exact_quantiles(
        marks.groupBy(*group_key, "mark").count(), group_key, "mark", positions
    )

    # Marks are integer millionths, so flooring the margin does not affect any comparison.
    mark, q1, q3 = (to_millionths(F.col(name)) for name in ("mark", "q1", "q3"))
    margin = F.floor((q3 - q1) * 3 / 2)
    bounds = stage(
        quartiles.withColumns({"lowest": q1 - margin, "highest": q3 + margin})
    )
    # Marks too large for fixed point are compared as doubles, divided by 8 to avoid overflow.
    scaled_mark, scaled_q1, scaled_q3 = (
        F.col(name) / 8 for name in ("mark", "q1", "q3")
    )
    is_low = F.coalesce(
        mark < F.col("lowest"), scaled_q1 - scaled_mark > 1.5 * (scaled_q3 - scaled_q1)
    )
    is_high = F.coalesce(
        mark > F.col("highest"), scaled_mark - scaled_q3 > 1.5 * (scaled_q3 - scaled_q1)
    )
    side = F.when(is_low, "low").when(is_high, "high")
    return (
        join_group_aggregates(marks, bounds, group_key)
        .select(
            *marks.columns,
            "q1",
            "q3",
            F.col("total").alias("group_rows"),
            side.alias("side"),
        )
        .dropna(subset="side")
    )


def find_identical_marks(
    grades: DataFrame, rules: MeritRules = DEFAULT_RULES, min_marks: int = 3
) -> DataFrame:
    """Return classmates who have the same set of at least ``min_marks`` positive subject marks.

    Records are grouped by fingerprint to avoid pairwise comparisons.
    """
    fingerprints = (
        select_eligible_marks(grades, rules)
        .where((F.col("student_id") != 0) & (F.col("mark") > 0))
        .select(*normalize_key_columns(GRADE_KEY), "mark")
        .distinct()
        .groupBy(TERM_KEY)
        .agg(
            F.count("*").cast("int").alias("pair_count"),
            group_digest("subject_id", "mark").alias("record"),
        )
        .where(F.col("pair_count") >= min_marks)
    )
    with small_tasks(grades):
        fingerprints = stage(fingerprints)
    duplicate_groups = (
        fingerprints.groupBy(*CLASS_KEY, "record")
        .agg(
            F.count("*").alias("group_size"),
            F.min("student_id").alias("first_student_id"),
        )
        .where(F.col("group_size") > 1)
    )
    return join_group_aggregates(
        fingerprints, duplicate_groups, ["record", *CLASS_KEY]
    ).drop("record")
