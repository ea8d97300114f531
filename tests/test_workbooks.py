import csv
import os
from pathlib import Path

import pytest
from laurel.plans.intake import IngestionRun
from laurel.schema import GRADE_SHEET, SHEET_HEADERS
from laurel.streaming.grades import watch_workbooks
from tests.builders import grade_values, collect_sorted_tuples
from tests.comparison import connect_duckdb
from tests.failures import Stopped, stop_before_publishing
from tests.xls_files import build_grade_workbook, build_cell_records, build_workbook

VALID_WORKBOOK = build_grade_workbook(grade_values(90), grade_values(70, student_id=2))
WORKBOOK_FILES = {
    1: VALID_WORKBOOK,
    2: b"",
    3: VALID_WORKBOOK[:-600],
    4: build_grade_workbook(grade_values(), sheet="Other"),
    5: build_workbook(
        {
            GRADE_SHEET: build_cell_records(
                [
                    [
                        header
                        for header in SHEET_HEADERS.values()
                        if header not in ("RM", "CH")
                    ]
                ]
            )
        }
    ),
    6: build_grade_workbook(grade_values(), grade_values(class_code="12345678901")),
    7: build_grade_workbook(),
    8: build_grade_workbook(grade_values("7,5", student_id=3, outcome=None)),
    10: VALID_WORKBOOK,
}
EXPECTED_REJECTIONS = [
    (2, "unreadable", None, None),
    (3, "unreadable", None, None),
    (4, "no_sheet", None, None),
    (5, "no_header", "CH, RM", None),
    (6, "invalid", "class_code too_long", 3),
]


@pytest.fixture
def folder(tmp_path):
    input_dir = tmp_path / "grade sheets"
    input_dir.mkdir()
    for workbook_id, content in WORKBOOK_FILES.items():
        (input_dir / f"{workbook_id}.xls").write_bytes(content)
    (input_dir / "readme.txt").write_text("not a workbook")
    return input_dir


def test_watch_workbooks_ingests_each_file_exactly_once(school, folder, tmp_path):
    def run_stream():
        watch_workbooks(
            str(folder), school.grades, str(tmp_path / "position"), files_per_batch=5
        ).awaitTermination()

    with stop_before_publishing(school.grades, after=1), pytest.raises(
        Exception, match="Stopped"
    ):
        run_stream()
    run_stream()
    late_file = folder / "0.xls"
    late_file.write_bytes(VALID_WORKBOOK)
    os.utime(late_file, (1e9, 1e9))
    run_stream()

    loaded_rows = collect_sorted_tuples(school.grades.read(), "row_id", "workbook_id")
    assert sorted(workbook_id for _, workbook_id in loaded_rows) == [
        0,
        0,
        1,
        1,
        8,
        10,
        10,
    ]
    assert loaded_rows[-2:] == [(6, 0), (7, 0)]
    assert (
        collect_sorted_tuples(IngestionRun(school.grades, "workbook_id").rejections())
        == EXPECTED_REJECTIONS
    )
