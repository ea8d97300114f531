import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from laurel.analytics.summaries import (
    estimate_distinct_students,
    stratified_sample,
    student_sketches,
)
from laurel.operators import baskets
from laurel.queries import subjects
from laurel.sources.datasets import read_grades
from tests.builders import collect_sorted_tuples
from tests.comparison import assert_same_rows, connect_duckdb


def test_student_estimates_are_close_and_row_counts_exact(spark, large_data):
    exact_counts = connect_duckdb(large_data).sql(
        """
        SELECT subject_id, course_id, year, count(*), count(DISTINCT student_id)
        FROM grades WHERE student_id <> 0 GROUP BY CUBE (subject_id, course_id, year)"""
    )
    expected = {row[:3]: row[3:] for row in exact_counts.fetchall()}
    estimates = {
        row[:3]: row[3:]
        for row in subjects.approx_student_counts(spark, large_data).collect()
    }
    assert estimates.keys() == expected.keys()
    for group_key, (row_count, student_count) in expected.items():
        assert estimates[group_key] == (
            row_count,
            pytest.approx(student_count, rel=0.05, abs=2),
        )


def test_sketches_from_separate_loads_are_mergeable(spark, awkward_data):
    grades_df = read_grades(spark, awkward_data)
    partial_sketches_df = student_sketches(grades_df.where("row_id < 2000")).union(
        student_sketches(grades_df.where("row_id >= 2000"))
    )
    assert collect_sorted_tuples(
        estimate_distinct_students(partial_sketches_df)
    ) == collect_sorted_tuples(estimate_distinct_students(student_sketches(grades_df)))


def test_stratified_sample_has_exact_size_and_is_unbiased(spark, medium_data):
    sample_pdf = subjects.audit_sample(spark, medium_data).toPandas()
    grades_pdf = read_grades(spark, medium_data).toPandas()
    stratum_sizes = grades_pdf.groupby(["course_id", "year"]).size()
    assert (
        sample_pdf.groupby(["course_id", "year"]).row_id.nunique().to_dict()
        == (-(-stratum_sizes // 50)).to_dict()
    )
    assert sample_pdf.weight.sum() == pytest.approx(len(grades_pdf))
    even_id_fraction = sample_pdf.weight[sample_pdf.row_id % 2 == 0].sum() / len(
        grades_pdf
    )
    assert even_id_fraction == pytest.approx(
        (grades_pdf.row_id % 2 == 0).mean(), abs=4 * 0.5 / math.sqrt(len(sample_pdf))
    )


def test_stratified_sample_selects_lowest_hashes_regardless_of_partitioning(
    spark, awkward_data, as_on_a_cluster
):
    grades_df = read_grades(spark, awkward_data)
    stratum_window = Window.partitionBy("course_id", "year")
    hash_rank = F.row_number().over(
        stratum_window.orderBy(F.xxhash64(F.lit(7).cast("bigint"), "row_id"))
    )
    expected_df = grades_df.withColumn(
        "drawn", hash_rank <= F.ceil(F.count("*").over(stratum_window) / 3)
    ).where("drawn")
    assert collect_sorted_tuples(
        stratified_sample(grades_df.repartition(5), 3, seed=7), "row_id"
    ) == collect_sorted_tuples(expected_df, "row_id")
    assert collect_sorted_tuples(
        stratified_sample(grades_df, 3, seed=8), "row_id"
    ) != collect_sorted_tuples(expected_df, "row_id")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (subjects.subject_correlations, subjects.SUBJECT_CORRELATIONS_SQL),
        (subjects.frequent_failure_sets, subjects.FREQUENT_FAILURE_SETS_SQL),
    ],
    ids=["correlations", "failure sets"],
)
def test_tiling_large_baskets_preserves_results(
    spark, awkward_data, monkeypatch, query, sql
):
    monkeypatch.setattr(baskets, "LARGE_BASKET", 2)
    assert_same_rows(
        query(spark, awkward_data).toArrow(),
        connect_duckdb(awkward_data).sql(sql).to_arrow_table(),
    )
