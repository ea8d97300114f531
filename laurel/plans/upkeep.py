"""Table maintenance to limit the growth of a database's storage and metadata."""

from __future__ import annotations

from datetime import timedelta
from typing import NamedTuple

from laurel.plans.database import School
from laurel.sources.tables import RETENTION, Table


class MaintenanceResult(NamedTuple):
    """Maintenance summary for one table. ``left_to_drop`` is the return value of `Table.expire`."""

    files_before: int
    files_after: int
    stored_rows: int
    left_to_drop: list[str]


def run_maintenance(
    school: School, retention: timedelta = RETENTION
) -> dict[str, MaintenanceResult]:
    """Compact the grade, ranking and companion tables, and expire versions superseded at least ``retention`` ago.

    Data is unchanged, readers always see a consistent snapshot, and an interrupted run is safe to retry. Must not
    run concurrently with another writer. Versions written by other processes are reported but not removed.
    """
    return {
        table.name: _maintain_table(table, retention)
        for table in (*school, *school.companions())
        if table.exists()
    }


def _maintain_table(table: Table, retention: timedelta) -> MaintenanceResult:
    files_before, _ = table.footprint()
    if table.needs_compaction():
        table.compact(files_before)
    left_to_drop = table.expire(retention)
    return MaintenanceResult(files_before, *table.footprint(), left_to_drop)
