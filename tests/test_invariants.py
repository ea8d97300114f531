"""Test invariants that must hold within and across reports for any input grades."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from laurel.analytics.corrections import get_awards_as_of
from laurel.queries import alternatives, awards, corrections, students, subjects
from laurel.schema import GRADE_COLUMNS
from tests.comparison import assert_same_rows


def student_terms(pdf: pd.DataFrame) -> set[tuple]:
    class_codes = pdf.class_code.str.upper().str.rstrip(" ")
    return set(zip(pdf.student_id, pdf.year, pdf.semester, pdf.course_id, class_codes))


def test_tied_averages_have_same_standing(spark, small_data):
    tie_groups = (
        alternatives.overall_standing(spark, small_data)
        .toPandas()
        .groupby(["year", "semester", "merit_avg"])
    )
    assert tie_groups.size().max() > 1
    assert (tie_groups[["standing", "percentile", "decile"]].nunique() == 1).all(
        axis=None
    )


def test_award_subtotals_equal_sum_of_detail_rows(spark, small_data):
    rollup_pdf = awards.award_rollup(spark, small_data).toPandas()
    group_keys = ["course_id", "series", "year"]
    assert (
        rollup_pdf.approved + rollup_pdf.denied + rollup_pdf.unscored
        == rollup_pdf.ranked_rows
    ).all()
    additive_columns = ["ranked_rows", "awards", "total_pct", "approved", "denied"]
    detail_pdf = rollup_pdf.dropna(subset=group_keys)
    assert 0 < len(detail_pdf) < len(rollup_pdf)
    for _, subtotal in rollup_pdf.drop(detail_pdf.index).iterrows():
        key_values = subtotal[group_keys].dropna()
        group_pdf = detail_pdf[(detail_pdf[key_values.index] == key_values).all(axis=1)]
        np.testing.assert_allclose(
            group_pdf[additive_columns].sum(), subtotal[additive_columns].astype(float)
        )


def test_current_versions_match_corrected_grades(spark, small_data):
    current_df = (
        corrections.grade_history(spark, small_data)
        .where("is_current")
        .select("row_id", *GRADE_COLUMNS)
    )
    assert_same_rows(
        current_df.toArrow(),
        corrections.grade_changes_merge(spark, small_data).toArrow(),
    )


def test_histogram_shares_sum_to_one(spark, small_data):
    bins_pdf = subjects.mark_histograms(spark, small_data).toPandas()
    assert set(bins_pdf.groupby(["course_id", "mark_name"]).share.sum().round(9)) == {1}


def test_pairs_within_frequent_triple_have_at_least_its_support(spark, medium_data):
    support = {
        row[:3]: row.students
        for row in subjects.frequent_failure_sets(spark, medium_data).collect()
    }
    triples = [itemset for itemset in support if None not in itemset]
    assert triples
    assert all(
        support[(*pair, None)] >= support[triple]
        for triple in triples
        for pair in combinations(triple, 2)
    )


def test_mark_quantiles_are_non_decreasing(spark, small_data):
    quantiles_pdf = (
        subjects.approx_mark_quantiles(spark, small_data)
        .toPandas()[["p10", "p50", "p90", "p99"]]
        .dropna()
    )
    assert np.diff(quantiles_pdf).min() >= 0
