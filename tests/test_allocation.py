from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from laurel.analytics.allocation import allocate_single_awards
from laurel.operators.ranking import merit_ranking
from laurel.sources.datasets import read_grades
from tests.builders import make_df, grade, collect_sorted_tuples


def reference_allocation(ranking):
    def cohort_key(row):
        return row.course_id, row.class_code[:1].strip(" ").upper()

    candidates = {row for row in ranking if row.student_id != 0}
    while True:
        cohort_ranks, awards_by_student = defaultdict(set), defaultdict(list)
        for row in candidates:
            cohort_ranks[cohort_key(row)].add(row.merit_rank)
        ranks = {
            row: sorted(cohort_ranks[cohort_key(row)]).index(row.merit_rank) + 1
            for row in candidates
        }
        awarded = [row for row in candidates if ranks[row] <= 3]
        awarded.sort(
            key=lambda r: (
                ranks[r],
                -r.year,
                -r.semester,
                r.course_id,
                r.class_code,
                r.student_name,
            )
        )
        for row in awarded:
            awards_by_student[row.student_id].append(row)
        if len(awards_by_student) == len(awarded):
            break
        candidates -= {row for rows in awards_by_student.values() for row in rows[1:]}

    tie_counts = Counter((cohort_key(row), ranks[row]) for row in awarded)
    shares = {
        rank_key: Decimal([70, 50, 30][rank_key[1] - 1]) / count
        for rank_key, count in tie_counts.items()
    }
    rounded = {
        rank_key: float(share.quantize(Decimal("0.01"), ROUND_HALF_UP))
        for rank_key, share in shares.items()
    }
    return sorted(
        (*r[:6], r.merit_avg, r.merit_rank, ranks[r], rounded[cohort_key(r), ranks[r]])
        for r in awarded
    )


@pytest.mark.parametrize(("data", "depth"), [("medium_data", 64), ("awkward_data", 2)])
def test_allocation_matches_reference(spark, request, data, depth):
    ranking = merit_ranking(read_grades(spark, request.getfixturevalue(data)))
    assert collect_sorted_tuples(
        allocate_single_awards(ranking, depth=depth)
    ) == reference_allocation(ranking.collect())


def test_provisional_award_is_dropped_when_student_moves_up_in_another_cohort(spark):
    marks = [(1, 1, 90), (1, 2, 90), (2, 1, 80), (2, 2, 80), (0, 2, 99)]
    rows = [
        grade(n, mark, student_id=student, course_id=course)
        for n, (student, course, mark) in enumerate(marks)
    ]
    rows += [
        grade(9, 70, student_id=3, course_id=2),
        grade(10, 60, student_id=3, course_id=1),
    ]
    ranking = merit_ranking(make_df(spark, "grades", rows))
    result = collect_sorted_tuples(allocate_single_awards(ranking))
    assert result == reference_allocation(ranking.collect())
    assert [row[0] for row in result] == [1, 2, 3]
