"""Synthetic datasets dense in edge cases: ties, duplicates, blanks, malformed values and inconsistent spellings."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from random import Random

from laurel.schema import GRADE_COLUMNS, MARK_COLUMNS
from tests.builders import (
    START_TIME,
    make_change,
    grade,
    grade_values,
    make_sheet_line,
    write_datasets,
)

_NAMES = [
    "Ana Lima",
    "ANA LIMA ",
    "Aná  Lima",
    "Aná Lima",
    "Ana Lina",
    "Ana Li",
    "Ana Lim",
    " Ana",
    "Жи",
    "Ж",
    "",
]
_CLASSES = ["1A", "1A", "1A", "1a ", "1B", "2A", "", " 1A", "dp", "DP", "1A "]
_MARKS = [
    None,
    0.0,
    80.0,
    80.0,
    80.0,
    70.0,
    70.1,
    77.45,
    77.4495,
    77.449999,
    100.0,
    -1.0,
    -0.0005,
    8.5,
    591.0,
    5000.5,
]
_CELLS = [
    None,
    "80.0",
    " 80 ",
    "+80",
    "0080",
    "8.0E+01",
    ".5",
    "5.",
    "77,5",
    "-",
    "7d",
    "NaN",
    "Infinity",
    "1e999",
    "",
]


def _random_grade_values(rng: Random) -> dict:
    student_id = rng.randrange(25)
    return grade_values(
        student_id=student_id,
        student_name=(
            rng.choice(_NAMES)
            if student_id % 3 == 0
            else f"{student_id:03} student {student_id**3}"
        ),
        year=rng.choice([0, 2021, 2023, 2024, 2024, 2024, 2025]),
        semester=rng.choice([0, 1, 1, 1, 2, 2, 3]),
        class_code=rng.choice(_CLASSES),
        course_id=rng.choice([0, 189, 189, 189, 200]),
        subject_id=rng.choice([0, 100, 101, 102, 103, 441, 448, 2627, 3528]),
        subject_name=rng.choice(["Subject", "SUBJECT  ", "Subjéct"]),
        credit_hours=rng.choice([20, 40, 40, 80, -7]),
        outcome=rng.choice(
            ["passed", "Passed", "failed", "FAILED ", " failed", "withdrawn", "", None]
        ),
        **{column: rng.choice(_MARKS) for column in MARK_COLUMNS},
    )


def _generate_grades(rng: Random) -> list[dict]:
    rows = [_random_grade_values(rng) for _ in range(1500)]
    rows += rng.sample(rows, 40)
    random_grades = [
        {"row_id": 3 * index, **values} for index, values in enumerate(rows, 1)
    ]
    classmates = [
        grade(
            10_000 + 10 * student_id + subject_id,
            student_id=student_id,
            course_id=300,
            subject_id=subject_id,
            student_name="Bo",
        )
        for student_id in range(50, 57)
        for subject_id in range(1, 5 - (student_id == 56))
    ]
    zero_hours = [
        grade(20_001, None, student_id=90, credit_hours=0, course_id=400),
        grade(20_002, student_id=91, subject_id=101),
        grade(20_003, student_id=91, semester=2, credit_hours=0),
        grade(20_004, student_id=92, subject_id=448),
    ]
    return random_grades + classmates + zero_hours


def _generate_changes(rng: Random) -> list[dict]:
    rows = []
    for change_id in rng.sample(range(1, 1000), 500):
        offset_minutes = rng.choice([0, 21 * 1440 + 1380, 49 * 1440]) + rng.choice(
            [0, 30, 60, 90.5, 121, 1439]
        )
        row_id = rng.choice([3, 3 * rng.randrange(1, 400), 5000 + rng.randrange(20)])
        op = rng.choice(["update", "insert", "delete", "DELETE"])
        row = make_change(
            change_id, row_id, offset_minutes, op, **_random_grade_values(rng)
        )
        row["editor_id"] = rng.choice([None, 1, 1, rng.randrange(2, 40)])
        row["received_at"] += timedelta(
            seconds=rng.choice([-0.5, 0, 59.9, 3600, 86400, 86400.000001, 40 * 86400])
        )
        rows.append(row)
    return rows + rng.sample(rows, 50)


def _generate_sheet_lines(rng: Random, grades: list[dict]) -> list[dict]:
    rows = []
    for load_id in range(1, 31):
        received_at = START_TIME + timedelta(days=rng.randrange(3))
        for line_no in range(2, rng.randrange(3, 16)):
            values = rng.choice([_random_grade_values(rng), rng.choice(grades[:100])])
            cells = {
                name: None if values[name] is None else str(values[name])
                for name in GRADE_COLUMNS
            }
            cells[
                rng.choice(["student_id", "class_code", "subject_id", *MARK_COLUMNS])
            ] = rng.choice(_CELLS)
            rows.append(
                make_sheet_line(load_id, line_no, received_at=received_at, **cells)
            )
    first_loads = [row for row in rows if row["load_id"] < 4]
    resent_rows = [
        {**row, "load_id": row["load_id"] + 40, "line_no": 99 - row["line_no"]}
        for row in first_loads
    ]
    boundary_rows = [
        make_sheet_line(50, 2, class_code="1A" + " " * 9),
        make_sheet_line(51, 2, student_id="2147483648"),
        make_sheet_line(51, 3),
        make_sheet_line(
            52,
            2,
            student_id="-2147483648.9",
            student_name="é" * 255,
            credit_hours="40.9",
        ),
        make_sheet_line(43, 2),
    ]
    return rows + resent_rows + boundary_rows


def _generate_rule_sets() -> list[dict]:
    setting_names = "pools excluded_semester1 excluded_semester2 own_semester per_term raise_from pass_mark".split()
    variants = [
        (
            [70.0, 50.0, 30.0],
            [448, 2627, 3528, 441],
            [448, 441],
            False,
            False,
            7.75,
            8.0,
        ),
        ([60.0, 12.5, 12.5, 0.005], [101, 101], [100], True, True, None, 7.0),
        ([], [], [], False, True, 9.0, 8.5),
        ([100.0], [101], [], False, False, 0.0, 7.745),
    ]
    return [
        {
            "rule_set_id": 10 * index,
            "rule_name": f"variant {index}",
            **dict(zip(setting_names, values)),
        }
        for index, values in enumerate(variants)
    ]


def write_edge_case_datasets(data_dir: Path, seed: int = 1) -> str:
    """Write the edge-case datasets, without workbooks, to ``data_dir`` and return its path."""
    rng = Random(seed)
    grades = _generate_grades(rng)
    subjects = [
        {"subject_id": subject_id, "subject_name": "subject ", "credit_hours": hours}
        for subject_id, hours in [(100, 40), (101, None), (448, 20), (999, 80)]
    ]
    return write_datasets(
        data_dir,
        grades=grades,
        grade_changes=_generate_changes(rng),
        sheet_rows=_generate_sheet_lines(rng, grades),
        subjects=subjects,
        rule_sets=_generate_rule_sets(),
    )
