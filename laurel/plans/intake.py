"""Ingestion log of a grade table's accepted and rejected deliveries (workbooks or sheet loads)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.operators.admission import VERDICT
from laurel.operators.joins import join_group_aggregates
from laurel.operators.versions import get_latest_rows
from laurel.plans.database import INGESTION_LOG_TABLES
from laurel.plans.journal import Journal
from laurel.schema import GRADE_TABLE, Field, names
from laurel.sources.tables import Table

APPEND, UPSERT = "append", "upsert"

_LOG_ENTRY_FIELDS = (
    *VERDICT,
    Field("mode", "string"),
    Field("path", "string"),
    Field("digest", "string"),
)


def prepare_for_ingestion(grades: Table, id_column: str) -> None:
    """Ensure that ``grades`` exists and has lineage columns for the delivery id (``id_column``) and line number."""
    grades.create(GRADE_TABLE).add_columns(
        Field(id_column, "bigint"), Field("line_no", "int")
    )


class IngestionRun(Journal):
    """A run that ingests deliveries, identified by ``id_column``, into ``grades`` using the given write ``mode``.

    A delivery stays marked as ingested even if its rows are later corrected or withdrawn.
    """

    def __init__(self, grades: Table, id_column: str, mode: str = APPEND):
        prepare_for_ingestion(grades, id_column)
        super().__init__(
            grades,
            INGESTION_LOG_TABLES[id_column],
            [Field(id_column, "bigint"), *_LOG_ENTRY_FIELDS],
        )
        self._delivery, self._mode = id_column, mode

    def stored(self) -> DataFrame:
        """Return the log entries of ingested deliveries to skip. An appended delivery can still be upserted."""
        return self.committed().where(
            F.col("reason").isNull() & F.col("mode").isin(self._mode, UPSERT)
        )

    def pending(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to deliveries that are not yet `stored`. Previously rejected deliveries are retried."""
        if self.run == 1:
            return df
        return join_group_aggregates(
            df, self.stored().select(self._delivery), [self._delivery], "left_anti"
        )

    def record(self, validation_results: DataFrame) -> None:
        """Log each delivery in this run with its validation result (the `VERDICT` fields)."""
        self.write(validation_results.withColumn("mode", F.lit(self._mode)))

    def rejections(self) -> DataFrame:
        """Return the deliveries, across all runs, whose latest attempt was rejected, with the reasons."""
        latest_entries = get_latest_rows(
            self.committed().select(self._delivery, "run", *names(VERDICT)),
            [self._delivery],
            ["run"],
        )
        return latest_entries.dropna(subset="reason").drop("run")
