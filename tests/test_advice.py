import pytest

from laurel.analytics.repairs import propose_repairs, compute_repair_impact
from laurel.analytics.what_if import compute_required_marks
from laurel.operators.ranking import merit_ranking
from tests.builders import make_df, grade, collect_sorted_tuples


def test_repairs_classify_data_entry_errors_and_report_award_impact(spark):
    rows = [
        grade(1, 90, term1_avg=9.0),
        grade(2, 80, student_id=2),
        grade(3, 70, student_id=3, course_id=5, term1_avg=700.0),
        grade(
            4,
            70,
            student_id=4,
            course_id=6,
            semester=2,
            final_exam=None,
            final_avg=None,
        ),
        grade(5, 70, student_id=5, course_id=7, term1_exam=0.0, term1_avg=5.0),
    ]
    grades = make_df(spark, "grades", rows)
    assert collect_sorted_tuples(
        propose_repairs(grades), "row_id", "defect", "proposed_mark"
    ) == [
        (1, "scale_of_ten", 90.0),
        (3, "lost_point", 70.0),
        (4, "blank", 70.0),
    ]
    changed_awards = compute_repair_impact(grades).where("old_pct <> new_pct")
    assert collect_sorted_tuples(
        changed_awards, "student_id", "old_pct", "new_pct"
    ) == [(1, 50.0, 70.0), (2, 70.0, 50.0)]


def test_required_marks_just_meet_access_and_award_thresholds(spark):
    peer_rows = [
        grade(10 + n, mark, student_id=10 + n) for n, mark in enumerate([95, 90, 85])
    ]

    def make_grades(pending_mark):
        pending_row = grade(
            2, pending_mark, subject_id=2, credit_hours=80, outcome="Enrolled "
        )
        return make_df(
            spark,
            "grades",
            [
                *peer_rows,
                grade(1, 70),
                pending_row,
                grade(3, 0, student_id=2, outcome="failed"),
            ],
        )

    ((access_mark, award_mark),) = collect_sorted_tuples(
        compute_required_marks(make_grades(None)), "for_access", "for_award"
    )
    assert (access_mark, award_mark) == pytest.approx((81.175, 92.49925))
    outcomes = [
        collect_sorted_tuples(
            merit_ranking(make_grades(mark)).where("student_id = 1"),
            "access_score",
            "scholarship_pct",
        )[0]
        for mark in (access_mark - 0.001, access_mark, award_mark)
    ]
    assert outcomes == [(7.74, None), (8.0, None), (8.5, 15.0)]


def test_required_mark_is_zero_for_award_holder_with_rounded_up_average(spark):
    peer_rows = [
        grade(10 + n, mark, student_id=10 + n) for n, mark in enumerate([95, 90])
    ]
    holder_rows = [
        grade(1, 100, credit_hours=80),
        grade(2, None, subject_id=2, outcome="enrolled"),
    ]
    assert collect_sorted_tuples(
        compute_required_marks(make_df(spark, "grades", peer_rows + holder_rows)),
        "merit_avg",
        "for_award",
    ) == [(66.667, 0.0)]


def test_proposed_repairs_are_valid_marks(spark):
    grades = make_df(
        spark, "grades", [grade(1, 100, term1_avg=10.1), grade(2, 78, term1_avg=7.77)]
    )
    assert collect_sorted_tuples(
        propose_repairs(grades), "row_id", "proposed_mark"
    ) == [(1, 100.0), (2, 77.7)]
