"""Compact summaries of a very large grade table: distinct-count sketches, quantiles and audit samples."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laurel.operators.joins import join_group_aggregates
from laurel.operators.ordering import exact_quantiles, with_running_total
from laurel.scratch import stage

SKETCH_DIMENSIONS = ["subject_id", "course_id", "year"]

# A sketch has 2^14 registers: 8 KB at most, for a standard error of about 0.8%.
SKETCH_PRECISION = 14

# Sampling hashes rows into 2^8 buckets so that whole buckets can be pruned before sorting.
_SAMPLE_BUCKET_BITS = 8


def student_sketches(grades: DataFrame) -> DataFrame:
    """Compute the exact row count and a HyperLogLog sketch of student IDs per subject, course and year.

    Sketches are mergeable, so results for new grade rows can be appended to an existing sketch table.
    """
    sketch = F.hll_sketch_agg("student_id", SKETCH_PRECISION).alias("sketch")
    valid_grades = grades.where(F.col("student_id") != 0)
    return valid_grades.groupBy(SKETCH_DIMENSIONS).agg(
        F.count("*").alias("row_count"), sketch
    )


def estimate_distinct_students(sketches: DataFrame) -> DataFrame:
    """Aggregate `student_sketches` into row counts and estimated distinct students for every subset of dimensions."""
    estimated_students = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
        "students"
    )
    return sketches.cube(SKETCH_DIMENSIONS).agg(
        F.sum("row_count").alias("row_count"), estimated_students
    )


def compute_mark_quantiles(
    grades: DataFrame,
    mark_cols: Iterable[str] = ("term1_avg", "final_avg"),
    percentiles: Iterable[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Compute percentiles of each of ``mark_cols`` per subject and school-wide (with a null ``subject_id``).

    Marks have low cardinality, so a histogram is smaller and faster than a quantile sketch, and gives
    exact results.
    """

    def percentile_position(percentile: int, size: Column) -> Column:
        return F.ceil(size * percentile / 100)

    subject_rollup = F.explode(F.array("subject_id", F.lit(None)))
    histogram = (
        grades.unpivot("subject_id", list(mark_cols), "mark_name", "mark")
        .dropna(subset="mark")
        .groupBy("mark_name", "subject_id", "mark")
        .count()
        .withColumn("subject_id", subject_rollup)
    )
    positions = {
        f"p{percentile}": partial(percentile_position, percentile)
        for percentile in percentiles
    }
    quantiles = exact_quantiles(
        histogram, ["mark_name", "subject_id"], "mark", positions
    )
    return quantiles.withColumnRenamed("total", "marks")


def stratified_sample(
    grades: DataFrame, downsample_factor: int = 50, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(row count / downsample_factor)`` rows per course and year, with sampling weights.

    Rows with the lowest hash of the seed and row ID are selected, so the sample does not depend on input
    order or partitioning. Row counts per hash bucket determine exactly which buckets contribute to the
    sample, and only their rows are sorted.
    """
    stratum_cols = ["course_id", "year"]
    row_hash = F.xxhash64(F.lit(seed).cast("bigint"), "row_id")
    bucketed = grades.withColumns(
        {"draw": row_hash, "bucket": F.shiftright(row_hash, 64 - _SAMPLE_BUCKET_BITS)}
    )

    stratum_window = Window.partitionBy(stratum_cols)
    sample_size = F.ceil(F.col("stratum_rows") / downsample_factor)
    rows_before = F.sum("count").over(stratum_window.orderBy("bucket")) - F.col("count")
    strata = stage(
        bucketed.groupBy(*stratum_cols, "bucket")
        .count()
        .withColumns(
            {
                "stratum_rows": F.sum("count").over(stratum_window),
                "rows_before": rows_before,
            }
        )
        .where(F.col("rows_before") < sample_size)
        .groupBy(*stratum_cols, "stratum_rows")
        .agg(F.max("bucket").alias("last_bucket"))
    )
    candidates = join_group_aggregates(bucketed, strata, stratum_cols).where(
        F.col("bucket") <= F.col("last_bucket")
    )
    return (
        with_running_total(candidates, stratum_cols, ["draw", "row_id"])
        .where(F.col("running") <= sample_size)
        .select(
            *grades.columns,
            "stratum_rows",
            (F.col("stratum_rows") / sample_size).alias("weight"),
        )
    )
