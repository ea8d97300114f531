from datetime import date, timedelta

import pytest
from laurel.operators.ranking import merit_ranking
from laurel.operators.versions import deduplicate
from laurel.plans.database import overwrite_grades
from laurel.plans.incremental import refresh_in_batches
from laurel.plans.merge import apply_changes, upsert_loads
from laurel.plans.refresh import ZeroHoursError, rebuild_ranking
from laurel.rules import MeritRules
from laurel.schema import RANKING_COLUMNS
from laurel.sources.datasets import read_changes, read_grades
from tests.builders import (
    START_TIME,
    make_change,
    make_df,
    grade,
    make_sheet_line,
    collect_sorted_tuples,
)
from tests.failures import Stopped, stop_before_publishing

MINUTES_PER_DAY = 24 * 60
BOUNDARIES = [date(2026, 1, 11), date(2026, 1, 12)]


@pytest.fixture
def stored(spark, school):
    rows = [
        grade(1, 90),
        grade(2, 80, student_id=2),
        grade(7, 70, student_id=3),
        grade(9, student_id=4, course_id=5),
    ]
    overwrite_grades(make_df(spark, "grades", rows), school.grades)
    return school


def assert_ranking_is_current(school):
    assert collect_sorted_tuples(
        school.ranking.read(), *RANKING_COLUMNS
    ) == collect_sorted_tuples(merit_ranking(school.grades.read()))


def test_upsert_loads_is_idempotent(spark, school):
    overwrite_grades(
        make_df(
            spark,
            "grades",
            [grade(3), grade(5, class_code="1a "), grade(6, subject_id=7)],
        ),
        school.grades,
    )
    sheet_rows = [
        make_sheet_line(
            1, 2, term1_avg="11", received_at=START_TIME + timedelta(hours=1)
        ),
        make_sheet_line(2, 2, term1_avg="22"),
        make_sheet_line(2, 3, term1_avg="33", student_id="2"),
    ]
    resent_rows = [{**row, "load_id": row["load_id"] + 10} for row in sheet_rows]
    for batch in (sheet_rows, sheet_rows, resent_rows):
        upsert_loads(make_df(spark, "sheet_rows", batch), school.grades)
        assert collect_sorted_tuples(school.grades.read(), "row_id", "term1_avg") == [
            (3, 11.0),
            (6, 80.0),
            (7, 33.0),
        ]


def test_stale_change_does_not_overwrite_newer_update_or_delete(spark, stored):
    newer_df = make_df(
        spark,
        "grade_changes",
        [make_change(5, 1, 10, "delete"), make_change(6, 2, 10, mark=11)],
    )
    older_df = make_df(
        spark,
        "grade_changes",
        [make_change(7, 1, 9, "insert"), make_change(4, 2, 10, mark=22)],
    )
    with stop_before_publishing(stored.grades), pytest.raises(Stopped):
        apply_changes(newer_df, stored.grades)
    assert stored.grades.read().count() == 4
    for batch_df in (newer_df, older_df, newer_df):
        apply_changes(batch_df, stored.grades)
        assert collect_sorted_tuples(stored.grades.read(), "row_id", "term1_avg") == [
            (2, 11.0),
            (7, 70.0),
            (9, 80.0),
        ]


def test_overwrite_grades_clears_earlier_corrections(spark, stored):
    apply_changes(
        make_df(spark, "grade_changes", [make_change(2, 1, 10, "delete")]),
        stored.grades,
    )
    overwrite_grades(make_df(spark, "grades", [grade(1)]), stored.grades)
    apply_changes(
        make_df(spark, "grade_changes", [make_change(1, 1, 0, mark=11)]), stored.grades
    )
    assert collect_sorted_tuples(stored.grades.read(), "row_id", "term1_avg") == [
        (1, 11.0)
    ]


def test_deduplication_is_idempotent(spark):
    rows = [
        grade(1),
        grade(2, final_exam=None),
        grade(3, subject_id=2),
        grade(4, subject_id=2),
    ]
    grades_df = make_df(spark, "grades", rows)
    deduplicated_df = deduplicate(grades_df)
    assert collect_sorted_tuples(
        deduplicated_df, "row_id", "copies", "conflicting"
    ) == [(2, 2, True), (4, 2, False)]
    assert collect_sorted_tuples(
        deduplicate(deduplicated_df.select(grades_df.columns)), "row_id", "copies"
    ) == [(2, 1), (4, 1)]


def test_incremental_refresh_resumes_and_preserves_unaffected_cohorts(spark, stored):
    rebuild_ranking(stored)
    unaffected_rows = collect_sorted_tuples(
        stored.ranking.read().where("course_id = 5")
    )
    changes = [
        make_change(1, 2, 0, "delete", student_id=2),
        make_change(2, 1, MINUTES_PER_DAY, course_id=300, mark=90),
        make_change(3, 2, -5, student_id=2, received_at=START_TIME + timedelta(days=5)),
    ]
    # Inject a failure after the second batch publishes its ranking but before it publishes its grades.
    with stop_before_publishing(stored.grades, after=1), pytest.raises(Stopped):
        refresh_in_batches(make_df(spark, "grade_changes", changes), stored, BOUNDARIES)
    assert collect_sorted_tuples(stored.grades.read(), "row_id", "course_id") == [
        (1, 189),
        (7, 189),
        (9, 5),
    ]

    # The first batch is already published, but a late-arriving change for that day is still applied.
    refresh_in_batches(
        make_df(spark, "grade_changes", [*changes, make_change(4, 7, 1, "delete")]),
        stored,
        BOUNDARIES,
    )
    ranking_df = stored.ranking.read()
    assert collect_sorted_tuples(
        ranking_df, "student_id", "course_id", "merit_rank"
    ) == [(1, 300, 1), (4, 5, 1)]
    assert collect_sorted_tuples(ranking_df.where("course_id = 5")) == unaffected_rows
    assert_ranking_is_current(stored)


def test_batch_causing_zero_hours_is_deferred_until_corrected(spark, stored):
    zero_hours_change = make_change(1, 1, 0, credit_hours=0)
    correction = make_change(2, 1, MINUTES_PER_DAY, mark=55)
    with pytest.raises(ZeroHoursError):
        refresh_in_batches(
            make_df(spark, "grade_changes", [zero_hours_change]), stored, BOUNDARIES[:1]
        )
    assert_ranking_is_current(stored)
    refresh_in_batches(
        make_df(spark, "grade_changes", [zero_hours_change, correction]),
        stored,
        BOUNDARIES[:1],
    )
    assert collect_sorted_tuples(stored.ranking.read(), "student_id", "merit_avg")[
        0
    ] == (1, 55.0)
    assert_ranking_is_current(stored)


def test_incremental_refresh_applies_custom_rules(spark, school, awkward_data):
    rules = MeritRules(
        pools=(100.0, 10.0), own_semester=True, per_term=True, fail_on_zero_hours=False
    )
    overwrite_grades(read_grades(spark, awkward_data), school.grades)
    refresh_in_batches(
        read_changes(spark, awkward_data).where("change_id < 40"), school, rules=rules
    )
    assert collect_sorted_tuples(
        school.ranking.read(), *RANKING_COLUMNS
    ) == collect_sorted_tuples(merit_ranking(school.grades.read(), rules))


def test_small_correction_has_low_write_amplification_in_both_tables(
    spark, school, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": 40,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rows = [grade(n, n % 100, student_id=n, course_id=n // 10) for n in range(2000)]
    overwrite_grades(
        make_df(spark, "grades", rows).repartitionByRange("row_id"), school.grades
    )
    refresh_in_batches(
        make_df(
            spark,
            "grade_changes",
            [make_change(1, 5, 0, student_id=5, course_id=0, mark=99)],
        ),
        school,
    )
    assert_ranking_is_current(school)
    for table in school:
        assert 2000 < spark.table(f"{table.name}_versions").count() < 2200
