"""Journals stored in companion tables and committed atomically with a write to the main table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.schema import Field
from laurel.sources.tables import Table


class Journal:
    """The journal ``name`` of ``table``, opened for its next ``run``.

    A run first writes its entries, tagged with its run number, then writes the table's rows along with `progress`.
    Entries are committed only once the table records that number, so a run interrupted at any point is safe to retry.
    """

    def __init__(self, table: Table, name: str, fields: Sequence[Field]):
        self._table, self._name = table, name
        self._entries = table.companion(name).create([*fields, Field("run", "bigint")])
        self.run = (table.progress(name) or 0) + 1
        self.progress = {name: self.run}

    def committed(self) -> DataFrame:
        """Return the entries of all committed runs."""
        return self._entries.read().where(
            F.col("run") <= (self._table.progress(self._name) or 0)
        )

    def write(self, entries: DataFrame) -> None:
        """Write this run's entries, replacing any left by an interrupted attempt."""
        run_column = F.lit(self.run).cast("bigint").alias("run")
        run_entries = entries.select("*", run_column)
        if self.run == 1:
            self._entries.replace(run_entries)
        elif self._entries.progress(self._name) == self.run:
            self._entries.merge(
                run_entries,
                entries.sparkSession.range(1).select(run_column),
                self.progress,
            )
        else:
            self._entries.append(run_entries, self.progress)
