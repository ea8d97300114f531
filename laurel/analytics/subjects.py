"""Subject analytics: pass rates, mark distributions, correlations and subjects frequently failed together."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laurel.functions.merit import is_usable
from laurel.functions.text import has_outcome
from laurel.operators.baskets import find_co_occurrences, filter_frequent_subjects
from laurel.operators.joins import join_group_aggregates
from laurel.operators.ordering import exact_quantiles
from laurel.schema import MARK_COLUMNS
from laurel.scratch import stage

_SUBJECT_PAIR_KEY = ["subject_a", "subject_b"]


def filter_valid_ids(grades: DataFrame) -> DataFrame:
    """Drop rows with a blank student or subject ID (stored as 0)."""
    return grades.where((F.col("student_id") != 0) & (F.col("subject_id") != 0))


def compute_subject_statistics(grades: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute the pass rate, resit count, and mean and exact median final mark per subject and year.

    The mean and median only include rows with a passed or failed outcome.
    """
    group_cols = ["subject_id", "year"]
    flagged = grades.withColumns(
        {"passed": has_outcome("passed"), "failed": has_outcome("failed")}
    )
    flagged = flagged.withColumn(
        "final", F.when(F.col("passed") | F.col("failed"), F.col("final_avg"))
    )
    pass_count = F.count_if("passed")
    fail_count = F.count_if("failed")
    totals = flagged.groupBy(group_cols).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("student_id").alias("students"),
        pass_count.alias("passed"),
        fail_count.alias("failed"),
        F.try_divide(pass_count, pass_count + fail_count).alias("pass_rate"),
        F.count_if(F.col("final_exam") > 0).alias("resits"),
        F.avg("final").alias("mean_final"),
    )
    median_positions = {
        "lower": lambda size: F.ceil(size / 2),
        "upper": lambda size: F.floor(size / 2) + 1,
    }
    medians = exact_quantiles(
        flagged.dropna(subset="final").groupBy(*group_cols, "final").count(),
        group_cols,
        "final",
        median_positions,
    )
    median = (F.col("lower") / 2 + F.col("upper") / 2).alias("median_final")
    return (
        totals.join(medians, group_cols, "left")
        .join(subjects, "subject_id", "left")
        .select(*group_cols, "subject_name", *totals.columns[len(group_cols) :], median)
    )


def build_mark_histograms(grades: DataFrame) -> DataFrame:
    """Count rows in ten-point bins per course and mark column, with separate bins for null, zero and invalid values."""
    value, bin_index = F.col("value"), F.col("tens")
    valid_bin = F.when(value == 0, 0).when(
        is_usable("value"), F.greatest(F.ceil(value / 10), F.lit(1))
    )
    label = (
        F.when(bin_index.isNull(), "null")
        .when(bin_index < 0, "invalid")
        .when(bin_index == 0, "zero")
    )
    course_row_count = F.sum("count").over(Window.partitionBy("course_id", "mark_name"))
    return (
        grades.unpivot("course_id", MARK_COLUMNS, "mark_name", "value")
        .groupBy(
            "course_id",
            "mark_name",
            valid_bin.when(value.isNotNull(), -1).alias("tens"),
        )
        .count()
        .select(
            "course_id",
            "mark_name",
            label.otherwise((bin_index * 10).cast("string")).alias("band"),
            F.col("count").alias("row_count"),
            (F.col("count") / course_row_count).alias("share"),
        )
    )


def compute_subject_correlations(
    grades: DataFrame, min_students: int = 10
) -> DataFrame:
    """Compute the Pearson correlation of final marks for each subject pair with at least ``min_students`` in common.

    Uses the most recently loaded usable mark for each student and subject.
    """
    latest_marks = stage(
        filter_valid_ids(grades)
        .where(is_usable("final_avg"))
        .groupBy("student_id", "subject_id")
        .agg(F.max_by("final_avg", "row_id").alias("value"))
    )
    correlation = F.try_divide(
        F.covar_pop("value_a", "value_b"),
        F.stddev_pop("value_a") * F.stddev_pop("value_b"),
    )
    both_have_variance = (F.min("value_a") < F.max("value_a")) & (
        F.min("value_b") < F.max("value_b")
    )
    return (
        find_co_occurrences(filter_frequent_subjects(latest_marks, min_students))
        .groupBy(_SUBJECT_PAIR_KEY)
        .agg(
            F.count("*").alias("students"),
            F.avg("value_a").alias("mean_a"),
            F.avg("value_b").alias("mean_b"),
            F.when(both_have_variance, correlation).alias("correlation"),
        )
        .where(F.col("students") >= min_students)
    )


def find_frequent_failure_sets(
    grades: DataFrame, min_students: int = 3, support_divisor: int = 500
) -> DataFrame:
    """Find pairs and triples of subjects frequently failed by the same students, and compute their lift.

    An itemset is frequent if its support is at least ``min_students`` and at least ``1 / support_divisor`` of
    all students with a failure. As in Apriori, pairs are built only from frequent subjects, and triples only
    from frequent pairs.
    """
    failed_grades = filter_valid_ids(grades).where(has_outcome("failed"))
    failures = stage(failed_grades.select("student_id", "subject_id").distinct())
    num_failing_students = failures.select("student_id").distinct().count()
    min_support = max(min_students, math.ceil(num_failing_students / support_divisor))
    support = F.count("*").alias("students")
    is_frequent = F.col("students") >= min_support

    # An item's value is its relative support: the fraction of failing students who failed that subject.
    frequent_subjects = failures.groupBy("subject_id").agg(support).where(is_frequent)
    items = join_group_aggregates(
        failures, frequent_subjects, ["subject_id"]
    ).withColumn("value", F.col("students") / num_failing_students)
    pair_rows = find_co_occurrences(items)
    expected_support = F.max(F.col("value_a") * F.col("value_b"))
    pairs = stage(
        pair_rows.groupBy(_SUBJECT_PAIR_KEY)
        .agg(support, expected_support.alias("chance"))
        .where(is_frequent)
    )

    frequent_pair_rows = join_group_aggregates(
        pair_rows, pairs, _SUBJECT_PAIR_KEY, "left_semi"
    ).withColumnsRenamed(
        {
            "subject_a": "first_subject",
            "value_a": "first_value",
            "subject_b": "subject_id",
            "value_b": "value",
        }
    )
    triples = (
        find_co_occurrences(
            stage(frequent_pair_rows), by=["first_subject", "first_value"]
        )
        .groupBy("first_subject", *_SUBJECT_PAIR_KEY)
        .agg(support, (expected_support * F.max("first_value")).alias("chance"))
        .where(is_frequent)
        .toDF(*_SUBJECT_PAIR_KEY, "subject_c", "students", "chance")
    )
    lift = F.col("students") / num_failing_students / F.col("chance")
    return (
        triples.unionByName(pairs, allowMissingColumns=True)
        .withColumn("lift", lift)
        .drop("chance")
    )
