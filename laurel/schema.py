"""Columns, keys and constraints of the grade and ranking tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition: name, Spark SQL type, NOT NULL constraint and maximum length in characters."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None


def names(fields: Iterable[Field]) -> list[str]:
    """Return the column names of ``fields``."""
    return [field.name for field in fields]


def to_ddl(fields: Iterable[Field]) -> str:
    """Format ``fields`` as a DDL schema string for DataFrame readers."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)


ROW_ID = Field("row_id", "bigint", required=True)
COURSE_ID = Field("course_id", "bigint", required=True)
_STUDENT_TERM_FIELDS = (
    Field("student_id", "bigint", required=True),
    Field("student_name", "string", required=True, max_length=255),
    Field("year", "int", required=True),
    Field("semester", "int", required=True),
    Field("class_code", "string", required=True, max_length=10),
)

MARK_COLUMNS = [
    "term1_coursework",
    "term1_exam",
    "term1_avg",
    "term2_coursework",
    "term2_exam",
    "term2_avg",
    "partial_avg",
    "final_exam",
    "final_avg",
]

GRADE_FIELDS = (
    *_STUDENT_TERM_FIELDS,
    COURSE_ID,
    Field("course_name", "string", required=True, max_length=255),
    Field("subject_id", "bigint", required=True),
    Field("subject_name", "string", required=True, max_length=255),
    Field("credit_hours", "int", required=True),
    *(Field(mark, "double") for mark in MARK_COLUMNS),
    Field("outcome", "string", max_length=30),
)
GRADE_COLUMNS = names(GRADE_FIELDS)
GRADE_TABLE = (ROW_ID, *GRADE_FIELDS)

# CDC metadata fields, which precede the grade columns in a change record.
CHANGE_FIELDS = (
    Field("change_id", "bigint", required=True),
    ROW_ID,
    Field("op", "string", required=True),
    Field("changed_at", "timestamp", required=True),
    Field("received_at", "timestamp", required=True),
    Field("editor_id", "bigint"),
)

# Initial schema of the ranking table; a migration appends the course_id column.
BASE_RANKING_TABLE = (
    ROW_ID,
    *_STUDENT_TERM_FIELDS,
    Field("subject_count", "int"),
    Field("merit_avg", "double"),
    Field("merit_rank", "int"),
    Field("scholarship_pct", "double"),
    Field("access_score", "double"),
)
RANKING_TABLE = (*BASE_RANKING_TABLE, COURSE_ID)

# String comparisons on these keys ignore case and trailing spaces.
CLASS_KEY = ["year", "semester", "class_code", "course_id"]
TERM_KEY = ["student_id", *CLASS_KEY]
GRADE_KEY = [*TERM_KEY, "subject_id"]
ENROLMENT_KEY = ["student_id", "course_id", "year", "class_code"]
RANKING_KEY = ["student_id", "student_name", *CLASS_KEY]
RANKING_COLUMNS = [
    *RANKING_KEY,
    "subject_count",
    "merit_avg",
    "merit_rank",
    "scholarship_pct",
    "access_score",
]

# Name of the grade sheet in a workbook, and the mapping from grade columns to sheet headers.
GRADE_SHEET = "Notas"
SHEET_HEADERS = {
    "student_id": "RM",
    "student_name": "Nome",
    "year": "Ano",
    "semester": "Semestre",
    "class_code": "Turma",
    "course_id": "CodigoCurso",
    "course_name": "NomeCurso",
    "subject_id": "CodigoDisciplina",
    "subject_name": "Disciplina",
    "credit_hours": "CH",
    "term1_coursework": "Nac1",
    "term1_exam": "PS1",
    "term1_avg": "Media1",
    "term2_coursework": "Nac2",
    "term2_exam": "PS2",
    "term2_avg": "Media2",
    "partial_avg": "MediaParcial",
    "final_exam": "NotaExame",
    "final_avg": "MediaFinal",
    "outcome": "Resultado",
}
