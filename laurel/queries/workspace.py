"""Scratch databases and directories for jobs that persist their results."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laurel.functions.time import utc_midnight_micros
from laurel.plans.database import School, overwrite_grades
from laurel.scratch import new_scratch_dir
from laurel.sources.datasets import read_dataset, read_grades
from laurel.sources.tables import Table, create_database
from laurel.sources.workbooks import write_workbook_folder

# Start dates of the second and third runs for jobs that load incrementally.
RUN_START_DATES = (date(2026, 2, 1), date(2026, 3, 1))


def run_number(received_at: Column) -> Column:
    """Return the 1-based number of the run that processes data received at ``received_at``."""
    run_started_flags = [
        (F.unix_micros(received_at) >= utc_midnight_micros(day)).cast("int")
        for day in RUN_START_DATES
    ]
    return sum(run_started_flags, F.lit(1))


def new_database(spark: SparkSession) -> str:
    """Create an empty database in the scratch directory and return its name."""
    name = f"laurel_{uuid.uuid4().hex}"
    create_database(spark, name, new_scratch_dir(spark, "database"))
    return name


def new_table(spark: SparkSession, name: str) -> Table:
    """Return a handle to a table in a new database, without creating the table."""
    return Table(spark, f"{new_database(spark)}.{name}")


def publish_and_read(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a new table and read it back."""
    table = new_table(df.sparkSession, name).create_like(df)
    table.replace(df)
    return table.read()


def read_repartitioned_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the grades for a copy job, repartitioning small inputs for parallelism."""
    return _repartition_if_small(
        read_grades(spark, data_dir), F.shiftright("row_id", 10)
    )


def create_school_with_grades(spark: SparkSession, data_dir: str) -> School:
    """Create a database and copy the grades from ``data_dir`` into its grade table."""
    school = School.of(spark, new_database(spark))
    overwrite_grades(read_repartitioned_grades(spark, data_dir), school.grades)
    return school


def read_archived_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived workbooks, repartitioning small inputs for parallelism."""
    return _repartition_if_small(
        read_dataset(spark, data_dir, "workbooks"), F.col("workbook_id")
    )


def unpack_workbooks(spark: SparkSession, data_dir: str) -> tuple[str, int]:
    """Extract the archived workbooks as .xls files and return the output directory and file count."""
    workbook_dir = new_scratch_dir(spark, "workbooks")
    return workbook_dir, write_workbook_folder(
        read_archived_workbooks(spark, data_dir), workbook_dir
    )


def _repartition_if_small(df: DataFrame, key: Column) -> DataFrame:
    """Repartition ``df`` by ``key`` if it has at most half as many partitions as cores; otherwise skip the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
