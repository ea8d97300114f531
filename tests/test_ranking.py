from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from laurel.analytics.quality import find_mark_outliers
from laurel.functions.exact import to_millionths, rounded_ratio, weighted_millionths
from laurel.operators.ranking import (
    contributions,
    enrolment_hours,
    merit_ranking,
    compute_term_ranking,
)
from laurel.rules import MeritRules
from tests.builders import make_df, grade, collect_sorted_tuples

# Synthetic students. Columns: id, name, year, semester, class, course, subject, hours, term-1 and final average.
EXAMPLE_GRADES = [
    (1, "Ana", 2024, 1, "1A", 189, 100, 80, 90, 10),
    (1, "Ana", 2024, 1, "1A", 189, 101, 40, 96, 10),
    (1, "Ana", 2024, 1, "1A", 189, 448, 40, 0, 0),
    (2, "Bia", 2024, 1, "1B", 189, 100, 80, 92, 10),
    (2, "Bia", 2024, 1, "1B", 189, 2627, 40, 10, 10),
    (3, "Caio", 2024, 1, "1A", 189, 100, 80, 92, 10),
    (3, "Caio", 2024, 1, "1A", 189, 3528, 40, 10, 10),
    (3, "Caio", 2024, 1, "1A", 189, 441, 40, 10, 10),
    (4, "Davi", 2024, 1, "1A", 189, 100, 80, 77.5, 10),
    (5, "Eva", 2024, 1, "1B", 189, 100, 40, 77.5, 10),
    (6, "Fabio", 2024, 1, "1A", 189, 100, 80, 77.4, 10),
    (7, "Gil", 2024, 1, "1A", 189, 100, 80, 60, 10),
    (8, "Hugo", 2024, 2, "2A", 189, 2627, 40, 10, 70),
    (8, "Hugo", 2024, 2, "2A", 189, 3528, 80, 10, 85),
    (8, "Hugo", 2024, 2, "2A", 189, 441, 40, 10, 0),
    (8, "Hugo", 2024, 2, "2A", 189, 448, 40, 10, 0),
    (9, "Iara", 2024, 1, "1A", 200, 100, 40, 80, 10),
    (9, "Iara", 2024, 2, "1A", 200, 101, 80, 10, 70),
    (10, "Joel", 2023, 1, "1A", 200, 100, 40, 90, 10),
    (10, "Joel", 2023, 1, "1A", 200, 101, 40, None, 10),
    (11, "Kim", 2024, 0, "1A", 200, 100, 40, 99, 99),
    (12, "Lia", 2024, 1, "1A", 200, 448, 40, 99, 99),
    (13, "Mel", 2024, 1, "1A", 300, 100, 40, 80, 10),
    (13, "Mell", 2024, 1, "1A", 300, 101, 40, 60, 10),
    (14, "Noa", 2024, 1, "1A", 300, 100, 40, None, 10),
    (15, "Otto", 2024, 1, "1A", 400, 100, 40, 77.4496, 10),
    (16, "Pia", 2024, 1, "1A", 400, 100, 40, 77.4504, 10),
    (17, "Rui", 2024, 1, "2A", 400, 100, 40, 79.9, 10),
    (17, "RUI", 2024, 1, "2a", 400, 101, 40, 79.9, 10),
    (18, "Sol", 2024, 1, "2A", 400, 100, 40, 80.1, 10),
    (18, "Sol", 2024, 1, "2A", 400, 100, 40, 80.1, 10),
    (19, "Teo", 2024, 1, "2A", 400, 2627, 40, 99, 10),
    (19, "Teo", 2024, 2, "2A", 400, 100, 80, 10, 50),
]

# Expected ranking, calculated by hand.
EXAMPLE_RANKING = [
    (1, "Ana", 2024, 1, "1A", 189, 2, 92.0, 1, 23.33, 9.2),
    (2, "Bia", 2024, 1, "1B", 189, 1, 92.0, 1, 23.33, 9.2),
    (3, "Caio", 2024, 1, "1A", 189, 1, 92.0, 1, 23.33, 9.2),
    (4, "Davi", 2024, 1, "1A", 189, 1, 77.5, 2, 25.0, 8.0),
    (5, "Eva", 2024, 1, "1B", 189, 1, 77.5, 2, 25.0, 8.0),
    (6, "Fabio", 2024, 1, "1A", 189, 1, 77.4, 3, 30.0, 7.74),
    (7, "Gil", 2024, 1, "1A", 189, 1, 60.0, 4, None, 6.0),
    (8, "Hugo", 2024, 2, "2A", 189, 2, 80.0, 1, 70.0, 8.0),
    (9, "Iara", 2024, 1, "1A", 200, 1, 80.0, 2, 50.0, 8.0),
    (9, "Iara", 2024, 2, "1A", 200, 1, 140.0, 1, 70.0, 14.0),
    (10, "Joel", 2023, 1, "1A", 200, 2, 45.0, 3, 30.0, 4.5),
    (13, "Mel", 2024, 1, "1A", 300, 1, 40.0, 1, 70.0, 4.0),
    (13, "Mell", 2024, 1, "1A", 300, 1, 30.0, 2, 50.0, 3.0),
    (14, "Noa", 2024, 1, "1A", 300, 1, None, 3, 30.0, None),
    (15, "Otto", 2024, 1, "1A", 400, 1, 77.45, 1, 35.0, 7.74),
    (16, "Pia", 2024, 1, "1A", 400, 1, 77.45, 1, 35.0, 8.0),
    (17, "RUI", 2024, 1, "2A", 400, 2, 79.9, 2, 50.0, 8.0),
    (18, "Sol", 2024, 1, "2A", 400, 2, 80.1, 1, 70.0, 8.01),
    (19, "Teo", 2024, 2, "2A", 400, 1, 50.0, 3, 30.0, 5.0),
]


@pytest.fixture(scope="module")
def worked_grades(spark):
    columns = "student_id student_name year semester class_code course_id subject_id credit_hours term1_avg final_avg"
    rows = (
        grade(row_id, **dict(zip(columns.split(), values)))
        for row_id, values in enumerate(EXAMPLE_GRADES)
    )
    return make_df(spark, "grades", rows)


def round_half_away_from_zero(value: Fraction, scale: int) -> float:
    magnitude = int(abs(value) * 10**scale + Fraction(1, 2))
    return (magnitude if value >= 0 else -magnitude) / 10**scale


def test_ranking_matches_worked_example(worked_grades):
    assert collect_sorted_tuples(merit_ranking(worked_grades)) == EXAMPLE_RANKING


def test_ranking_is_independent_of_partitioning(worked_grades, as_on_a_cluster):
    assert (
        collect_sorted_tuples(merit_ranking(worked_grades.repartition(7)))
        == EXAMPLE_RANKING
    )


def test_scholarship_share_rounds_half_up(spark):
    rows = [
        grade(0, 99, student_id=99),
        *(grade(n, student_id=n) for n in range(1, 17)),
    ]
    shares_df = (
        merit_ranking(make_df(spark, "grades", rows))
        .select("merit_rank", "scholarship_pct")
        .distinct()
    )
    assert collect_sorted_tuples(shares_df) == [(1, 70.0), (2, 3.13)]


def test_ranking_applies_custom_rules(worked_grades):
    rules = MeritRules(
        pools=(100.0,), own_semester=True, per_term=True, raise_from=None
    )
    ranking_df = merit_ranking(worked_grades, rules).where("student_id IN (4, 9)")
    assert collect_sorted_tuples(
        ranking_df, "student_id", "merit_avg", "scholarship_pct", "access_score"
    ) == [
        (4, 77.5, None, 7.75),
        (9, 70.0, 100.0, 7.0),
        (9, 80.0, 100.0, 8.0),
    ]


@pytest.mark.parametrize("rules", [MeritRules(), MeritRules(own_semester=True)])
def test_contributions_sum_to_merit_averages(worked_grades, rules):
    group_keys = ["student_id", F.upper("student_name"), "semester"]
    totals_df = (
        contributions(worked_grades, rules)
        .groupBy(*group_keys)
        .agg(F.round(F.sum("contribution"), 3))
    )
    assert collect_sorted_tuples(totals_df) == collect_sorted_tuples(
        merit_ranking(worked_grades, rules).select(*group_keys, "merit_avg")
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_zero_credit_hours_divisor_raises_and_is_detectable_in_advance(
    spark, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    grades_df = make_df(
        spark, "grades", [grade(1, None, credit_hours=0), grade(2, semester=2)]
    )
    for job in (merit_ranking, contributions):
        with pytest.raises(
            Exception,
            match="zero credit hours: student 1, course 189, year 2024, class '1A'",
        ):
            job(grades_df).collect()
    assert collect_sorted_tuples(enrolment_hours(grades_df)) == [
        (1, 189, 2024, "1A", 0, 40, 0, True)
    ]
    assert collect_sorted_tuples(
        compute_term_ranking(grades_df), "semester", "merit_avg"
    ) == [(1, None), (2, 80.0)]


def test_nan_mark_is_treated_as_null(spark):
    ranking_df = merit_ranking(
        make_df(spark, "grades", [grade(1, float("nan")), grade(2, 10, student_id=2)])
    )
    assert collect_sorted_tuples(
        ranking_df, "student_id", "merit_avg", "merit_rank"
    ) == [(1, None, 2), (2, 10.0, 1)]


def test_ranking_handles_extreme_marks(spark):
    marks_by_student = {
        1: [8e21, 0],
        2: [1.7e308, 1.7e308],
        3: [5e25, -5e25, 90],
        4: [-1e300],
        5: [1e20, 1e20],
    }
    rows = [
        grade(0, mark, student_id=student_id)
        for student_id, marks in marks_by_student.items()
        for mark in marks
    ]
    assert collect_sorted_tuples(
        merit_ranking(make_df(spark, "grades", rows)), "merit_rank", "merit_avg"
    ) == [
        (1, pytest.approx(1.7e308)),
        (2, 4e21),
        (3, 1e20),
        (4, 30.0),
        (5, pytest.approx(-1e300)),
    ]


def test_outlier_detection_handles_extreme_marks(spark):
    marks_by_subject = {1: [-1e300, *[80] * 7], 2: [9e25, *[2e20] * 7]}
    rows = [
        grade(0, mark, subject_id=subject_id)
        for subject_id, marks in marks_by_subject.items()
        for mark in marks
    ]
    assert collect_sorted_tuples(
        find_mark_outliers(make_df(spark, "grades", rows)), "mark", "side"
    ) == [(-1e300, "low"), (9e25, "high")]


def test_to_millionths_rounds_half_up_at_all_magnitudes(spark):
    mark_strings = [
        f"{integer_part}.00000{suffix}"
        for integer_part in (0, 64, -64, 3999, 4000, 12345678)
        for suffix in (1, 14, 15, 25, 49)
    ]
    result_df = spark.createDataFrame(
        [(float(mark),) for mark in mark_strings], "mark double"
    ).select(to_millionths(F.col("mark")))
    assert [row[0] for row in result_df.collect()] == [
        Decimal(mark).scaleb(6).to_integral(ROUND_HALF_UP) for mark in mark_strings
    ]


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(-(10**14), 10**14)
            | st.integers(-2000, 2000).map(lambda n: n * 500),
            st.integers(-(2**31), 2**31 - 1) | st.just(1),
            st.integers(-(10**12), 10**12) | st.just(1),
        ),
        min_size=50,
    )
)
def test_division_is_exact_for_any_magnitude_and_sign(spark, cases):
    rows = [
        (millionths / 10**6, weight, divisor) for millionths, weight, divisor in cases
    ]
    ratio = rounded_ratio(
        weighted_millionths(F.col("mark"), F.col("weight")), F.col("divisor"), 3
    )
    results = (
        spark.createDataFrame(rows, "mark double, weight int, divisor bigint")
        .select(ratio)
        .collect()
    )
    assert [row[0] for row in results] == [
        (
            round_half_away_from_zero(Fraction(millionths * weight, divisor * 10**6), 3)
            if divisor
            else None
        )
        for millionths, weight, divisor in cases
    ]


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 30), st.sampled_from([None, 0, 60, 77.4, 77.5, 79.9, 90])
        ),
        min_size=1,
    )
)
def test_ranking_invariants(spark, marks):
    rows = [
        grade(n, mark, student_id=student_id, course_id=student_id % 2)
        for n, (student_id, mark) in enumerate(marks)
    ]
    shares_by_cohort = defaultdict(lambda: defaultdict(list))
    for row in merit_ranking(make_df(spark, "grades", rows)).collect():
        shares_by_cohort[row.course_id][row.merit_rank].append(row.scholarship_pct or 0)
        assert row.access_score is None or not 7.75 <= row.access_score < 8
    for shares_by_rank in shares_by_cohort.values():
        assert sorted(shares_by_rank) == list(range(1, len(shares_by_rank) + 1))
        for rank, shares in shares_by_rank.items():
            assert len(set(shares)) == 1
            assert sum(shares) == pytest.approx(
                {1: 70, 2: 50, 3: 30}.get(rank, 0), abs=0.00501 * len(shares)
            )
