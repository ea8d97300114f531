"""Pre-ingestion checks for delivered workbooks and sheet loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.functions.digest import group_digest
from laurel.functions.text import normalize_key_columns
from laurel.operators.cleaning import clean, clean_with_counts, passes_blocking_rules
from laurel.operators.joins import join_group_aggregates
from laurel.schema import GRADE_COLUMNS, GRADE_KEY, GRADE_SHEET, MARK_COLUMNS
from laurel.scratch import stage
from laurel.sources.workbooks import HEADER_LINE, decode_workbooks

_RANKED_MARKS = ["term1_avg", "final_avg"]


def audit_workbooks(workbooks: DataFrame, sheet: str = GRADE_SHEET) -> DataFrame:
    """Report each workbook's validation status, errors and size, and the earlier workbook it duplicates, if any."""
    problem = F.col("problem")
    validation_results = (
        clean(decode_workbooks(workbooks, sheet))
        .groupBy("workbook_id")
        .agg(
            F.max("problem").alias("problem"),
            F.max("missing_headers").alias("missing_headers"),
            F.count_if(F.col("line_no") > HEADER_LINE).cast("int").alias("data_rows"),
            F.count_if(~passes_blocking_rules()).cast("int").alias("invalid_rows"),
        )
    )
    size = F.length("content").cast("bigint").alias("size_bytes")
    digest = F.sha2("content", 256).alias("digest")
    files = stage(workbooks.select("workbook_id", size, digest))
    originals = files.groupBy("digest").agg(F.min("workbook_id").alias("original"))
    return validation_results.join(
        join_group_aggregates(files, originals, ["digest"]), "workbook_id"
    ).select(
        "workbook_id",
        F.coalesce(
            problem, F.when(F.col("invalid_rows") > 0, "invalid").otherwise("ok")
        ).alias("status"),
        "missing_headers",
        *[
            F.when(problem.isNull(), F.col(name)).alias(name)
            for name in ("data_rows", "invalid_rows")
        ],
        "size_bytes",
        F.nullif("original", "workbook_id").alias("copy_of"),
    )


def reconcile_loads(lines: DataFrame, grades: DataFrame) -> DataFrame:
    """Report each sheet load's acceptance status, unparseable mark count and overlap with ``grades``.

    A line is known if its student, term, class and subject key is already stored, and changed if either of the
    two marks used for ranking differs from the latest stored row for that key. The lines are staged first so
    that a small delivery is broadcast, which avoids shuffling the stored grades.
    """
    marks = F.array(*_RANKED_MARKS).alias("marks")
    is_valid = passes_blocking_rules().alias("fits")
    cleaned = stage(
        clean_with_counts(lines, MARK_COLUMNS).select(
            "load_id", *normalize_key_columns(GRADE_KEY), marks, "junk_cells", is_valid
        )
    )
    latest_marks = F.array(
        *[F.max_by(F.zeroifnull(mark), "row_id") for mark in _RANKED_MARKS]
    )
    stored = (
        join_group_aggregates(
            grades.select("row_id", *normalize_key_columns(GRADE_KEY), *_RANKED_MARKS),
            cleaned,
            GRADE_KEY,
            "left_semi",
        )
        .groupBy(GRADE_KEY)
        .agg(latest_marks.alias("stored_marks"))
    )
    return (
        join_group_aggregates(cleaned, stored, GRADE_KEY, "left")
        .groupBy("load_id")
        .agg(
            F.count("*").alias("line_count"),
            F.bool_and("fits").alias("accepted"),
            F.sum("junk_cells").alias("lost_marks"),
            F.count("stored_marks").alias("known_lines"),
            F.count_if(F.col("marks") != F.col("stored_marks")).alias("changed_lines"),
        )
    )


def find_duplicate_loads(lines: DataFrame) -> DataFrame:
    """For each sheet load, return the number of loads with identical lines (in any order) and the first one's id."""
    content_digest = group_digest(*GRADE_COLUMNS).alias("content")
    loads = stage(
        lines.groupBy("load_id").agg(F.count("*").alias("line_count"), content_digest)
    )
    digest_groups = loads.groupBy("content").agg(
        F.count("*").alias("copies"), F.min("load_id").alias("first_load_id")
    )
    return join_group_aggregates(loads, digest_groups, ["content"]).drop("content")
