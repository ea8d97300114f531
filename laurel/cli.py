"""Load grades, publish the merit ranking and report on it."""

from __future__ import annotations

import importlib
import inspect
import json
import logging
import pkgutil
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurel import queries
from laurel.operators.reports import DEFAULT_COURSE, all_reports
from laurel.plans.database import School, reset_tables
from laurel.plans.end_to_end import workbooks_to_reports
from laurel.plans.external import (
    append_loads_to_database,
    load_workbooks_to_database,
    rebuild_database_ranking,
    reset_database_grades,
)
from laurel.plans.incremental import refresh_in_batches
from laurel.plans.load import append_loads, load_inbox, load_workbook_folder
from laurel.plans.merge import upsert_loads
from laurel.plans.refresh import rebuild_ranking
from laurel.plans.upkeep import run_maintenance
from laurel.plans.withdrawal import withdraw_loads
from laurel.rules import DEFAULT_RULES
from laurel.schema import GRADE_SHEET
from laurel.session import build_session, tune_for_small_files
from laurel.sources.datasets import SCHEMAS
from laurel.sources.exports import export_csv
from laurel.sources.jdbc import SqlDatabase
from laurel.sources.layout import LOOKUP_KEYS, Lookups
from laurel.sources.tables import RETENTION, Table
from laurel.streaming.grades import (
    follow_changes,
    follow_grades,
    require_all_published,
    watch_workbooks,
)
from laurel.streaming.monitors import raise_alerts, track_activity
from laurel.streaming.runner import file_stream_reader
from laurel.streaming.sessions import track_sessions

log = logging.getLogger(__name__)

_ARGUMENTS = {
    "folder": {"help": "folder of .xls workbooks"},
    "grades": {"help": "Parquet grade rows"},
    "lines": {"help": "Parquet sheet lines"},
    "changes": {"help": "Parquet grade corrections"},
    "database": {"help": "database with the tables grades and ranking"},
    "table": {"help": "grade table, such as school.grades"},
    "output": {"help": "folder to write to"},
    "checkpoint": {"help": "folder in which the stream keeps its position"},
    "monitor": {
        "choices": ["change_activity", "edit_sessions", "mark_alerts"],
        "help": "table to keep",
    },
    "url": {"help": "JDBC address"},
    "load_ids": {"type": int, "nargs": "+", "help": "loads to withdraw"},
    "key": {"choices": LOOKUP_KEYS, "help": "column to look in"},
    "value": {"help": "value to look for"},
    "name": {"help": "one of the jobs listed below"},
    "data_dir": {"help": "folder of Parquet datasets"},
    "--sheet": {"default": GRADE_SHEET, "help": "name of the grade sheet"},
    "--strict": {"action": "store_true", "help": "also reject junk in numeric columns"},
    "--course": {
        "type": int,
        "default": DEFAULT_COURSE,
        "help": "course of the single-course listing",
    },
    "--pass-mark": {
        "type": float,
        "default": DEFAULT_RULES.pass_mark,
        "help": "score needed for access",
    },
    "--interval": {"help": "keep running and look this often, such as '1 minute'"},
    "--boundaries": {
        "type": date.fromisoformat,
        "nargs": "*",
        "default": [],
        "help": "days that end a batch",
    },
    "--credentials": {
        "type": Path,
        "help": "JSON file of connection properties, such as user and password",
    },
    "--ranking": {"default": "ranking", "help": "name of the ranking table"},
    "--retain-hours": {
        "type": float,
        "default": RETENTION / timedelta(hours=1),
        "help": "how long replaced versions stay",
    },
    "--output": {
        "help": "new folder for the result as Parquet; without it, the first rows are shown"
    },
}


def _run(spark: SparkSession, args: Namespace) -> None:
    """Reset the tables, load the workbooks, publish the ranking and export the reports."""
    print(
        workbooks_to_reports(
            spark,
            args.folder,
            args.database,
            args.output,
            args.sheet,
            args.strict,
            args.course,
        )
    )


def _reset(spark: SparkSession, args: Namespace) -> None:
    """Create the database if it does not exist and recreate empty grade and ranking tables."""
    reset_tables(spark, args.database)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Append workbooks to a grade table, skipping those already loaded."""
    load_workbook_folder(
        args.folder, Table(spark, args.table), args.sheet, args.strict
    ).show(truncate=False)


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Load workbooks as they arrive in a folder."""
    grades = Table(spark, args.table)
    with tune_for_small_files(spark):
        watch_workbooks(
            args.folder, grades, args.checkpoint, args.interval, args.sheet, args.strict
        ).awaitTermination()


def _append(spark: SparkSession, args: Namespace) -> None:
    """Append sheet loads to a grade table."""
    append_loads(
        _read_dataset(spark, "sheet_rows", args.lines),
        Table(spark, args.table),
        args.strict,
    ).show(truncate=False)


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert sheet loads into a grade table, keyed on student, term, class and subject."""
    upsert_loads(
        _read_dataset(spark, "sheet_rows", args.lines),
        Table(spark, args.table),
        args.strict,
    ).show(truncate=False)


def _send(spark: SparkSession, args: Namespace) -> None:
    """Append sheet loads to a table in an external SQL database."""
    sheet_rows = _read_dataset(spark, "sheet_rows", args.lines)
    append_loads_to_database(
        sheet_rows, _open_sql_database(spark, args), args.table, args.strict
    ).show(truncate=False)


def _sql_reset(spark: SparkSession, args: Namespace) -> None:
    """Drop and recreate the grade table in an external SQL database."""
    reset_database_grades(_open_sql_database(spark, args), args.table)


def _sql_load(spark: SparkSession, args: Namespace) -> None:
    """Append workbooks to the grade table in an external SQL database."""
    rejected = load_workbooks_to_database(
        args.folder,
        _open_sql_database(spark, args),
        args.table,
        args.sheet,
        args.strict,
    )
    rejected.show(truncate=False)


def _sql_rank(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the ranking table in an external SQL database and export its five reports."""
    reports = rebuild_database_ranking(
        _open_sql_database(spark, args), args.table, args.ranking, args.course
    )
    print(export_csv(reports, args.output))


def _inbox(spark: SparkSession, args: Namespace) -> None:
    """Append new workbooks from an inbox where file names are reused, and report each file's status."""
    _write_or_show(
        load_inbox(args.folder, Table(spark, args.table), args.sheet, args.strict),
        args.output,
    )


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Remove appended loads from the grade table and republish the ranking."""
    loads = spark.sql("VALUES 0").select(
        F.explode(F.lit(args.load_ids)).alias("load_id")
    )
    withdraw_loads(loads, School.of(spark, args.database)).show(len(args.load_ids))


def _upkeep(spark: SparkSession, args: Namespace) -> None:
    """Compact the tables and print the SQL to drop expired and failed versions from earlier runs."""
    for name, result in run_maintenance(
        School.of(spark, args.database), timedelta(hours=args.retain_hours)
    ).items():
        print(
            f"-- {name}: {result.files_before} files before, {result.files_after} after"
        )
        for statement in result.left_to_drop:
            print(f"{statement};")


def _rank(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the ranking table from the grade table."""
    rebuild_ranking(School.of(spark, args.database))


def _correct(spark: SparkSession, args: Namespace) -> None:
    """Apply corrections to the grade table and incrementally refresh the ranking."""
    refresh_in_batches(
        _read_dataset(spark, "grade_changes", args.changes),
        School.of(spark, args.database),
        args.boundaries,
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Export the five ranking reports as CSV."""
    ranking = School.of(spark, args.database).ranking.read()
    print(export_csv(all_reports(ranking, args.course, args.pass_mark), args.output))


def _cluster(spark: SparkSession, args: Namespace) -> None:
    """Refresh the lookup indexes (clustered copies) of the grade and ranking tables."""
    for table in School.of(spark, args.database):
        Lookups(table).refresh()


def _lookup(spark: SparkSession, args: Namespace) -> None:
    """Look up rows by student, course, subject or class."""
    _write_or_show(
        Lookups(Table(spark, args.table)).lookup(args.key, args.value), args.output
    )


def _follow_grades(spark: SparkSession, args: Namespace) -> None:
    """Update a database's ranking as grade files arrive in a folder."""
    ranking = School.of(spark, args.database).ranking
    follow_grades(
        _read_stream(spark, "grades", args.grades),
        ranking,
        args.checkpoint,
        args.interval,
    ).awaitTermination()
    require_all_published(ranking)


def _follow_changes(spark: SparkSession, args: Namespace) -> None:
    """Merge corrections into a grade table as they arrive in a folder."""
    changes = _read_stream(spark, "grade_changes", args.changes)
    follow_changes(
        changes, Table(spark, args.table), args.checkpoint, args.interval
    ).awaitTermination()


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Update a table of daily activity, edit sessions or mark alerts as corrections arrive in a folder."""
    school = School.of(spark, args.database)
    changes = _read_stream(spark, "grade_changes", args.changes)
    table = Table(spark, f"{args.database}.{args.monitor}")
    if args.monitor == "mark_alerts":
        start_stream = partial(
            raise_alerts, changes, school.grades.read(), school.ranking.read()
        )
    else:
        start_stream = partial(
            track_activity if args.monitor == "change_activity" else track_sessions,
            changes,
        )
    start_stream(table, args.checkpoint, args.interval).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run any job by name on a folder of datasets."""
    jobs = find_queries()
    if args.name not in jobs:
        raise ValueError(
            f"Unknown query {args.name}. Choose from: {', '.join(sorted(jobs))}"
        )
    _write_or_show(jobs[args.name](spark, args.data_dir), args.output)


_COMMANDS = {
    "run": (_run, "folder database output --sheet --strict --course"),
    "reset": (_reset, "database"),
    "load": (_load, "folder table --sheet --strict"),
    "watch": (_watch, "folder table checkpoint --interval --sheet --strict"),
    "append": (_append, "lines table --strict"),
    "upsert": (_upsert, "lines table --strict"),
    "send": (_send, "lines url table --credentials --strict"),
    "inbox": (_inbox, "folder table --sheet --strict --output"),
    "withdraw": (_withdraw, "database load_ids"),
    "sql-reset": (_sql_reset, "url table --credentials"),
    "sql-load": (_sql_load, "folder url table --credentials --sheet --strict"),
    "sql-rank": (_sql_rank, "url table output --credentials --ranking --course"),
    "upkeep": (_upkeep, "database --retain-hours"),
    "rank": (_rank, "database"),
    "correct": (_correct, "changes database --boundaries"),
    "report": (_report, "database output --course --pass-mark"),
    "cluster": (_cluster, "database"),
    "lookup": (_lookup, "table key value --output"),
    "follow-grades": (_follow_grades, "grades database checkpoint --interval"),
    "follow-changes": (_follow_changes, "changes table checkpoint --interval"),
    "monitor": (_monitor, "monitor changes database checkpoint --interval"),
    "query": (_query, "name data_dir --output"),
}


def _read_dataset(spark: SparkSession, dataset: str, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[dataset]).parquet(path)


def _open_sql_database(spark: SparkSession, args: Namespace) -> SqlDatabase:
    return SqlDatabase(
        spark,
        args.url,
        json.loads(args.credentials.read_text()) if args.credentials else {},
    )


def _read_stream(spark: SparkSession, dataset: str, path: str) -> DataFrame:
    return file_stream_reader(spark, SCHEMAS[dataset]).parquet(path)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the job functions in `laurel.queries` and return them keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name != "workspace":
            module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if (
                    function.__module__ == module.__name__
                    and "data_dir" in inspect.signature(function).parameters
                ):
                    jobs[name] = function
    return jobs


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="laurel", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="command")
    for name, (action, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(action=action)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    jobs = sorted(find_queries().items())
    subparsers.choices["query"].epilog = "\n".join(
        f"{name:28} {job.__doc__}" for name, job in jobs
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status. Tables persist in the Hive metastore between runs."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        # The query command skips the metastore because its scratch databases do not need to persist.
        spark = SparkSession.getActiveSession() or build_session(
            metastore=args.command != "query"
        )
        args.action(spark, args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0
