"""End-to-end pipeline from a folder of workbooks to the five reports."""

from __future__ import annotations

from pyspark.sql import SparkSession

from laurel.operators.reports import DEFAULT_COURSE, all_reports
from laurel.plans.database import reset_tables
from laurel.plans.load import load_workbooks
from laurel.plans.refresh import rebuild_ranking
from laurel.rules import DEFAULT_RULES, MeritRules
from laurel.schema import GRADE_SHEET
from laurel.sources.exports import export_csv
from laurel.sources.workbooks import read_workbook_folder


def workbooks_to_reports(
    spark: SparkSession,
    folder: str,
    database: str,
    output_dir: str,
    sheet: str = GRADE_SHEET,
    strict: bool = False,
    course_id: int = DEFAULT_COURSE,
    rules: MeritRules = DEFAULT_RULES,
) -> str:
    """Reset ``database``, load the workbooks in ``folder``, publish the ranking and export the reports.

    Every run starts from empty tables, so an interrupted run is safe to retry. Returns the new folder
    under ``output_dir`` that contains the five reports and the list of rejected workbooks.
    """
    workbooks = read_workbook_folder(spark, folder)
    school = reset_tables(spark, database)
    rejected = load_workbooks(workbooks, school.grades, sheet, strict)
    rebuild_ranking(school, rules)
    reports = all_reports(school.ranking.read(), course_id, rules.pass_mark)
    return export_csv({**reports, "rejected_workbooks": rejected}, output_dir)
