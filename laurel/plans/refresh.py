"""Publishing the ranking: a full rebuild, or a revision of the cohorts that something has touched."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.functions.merit import ZERO_HOURS_ERROR
from laurel.functions.text import series
from laurel.operators.joins import join_group_aggregates, split_by_candidate_keys
from laurel.operators.ordering import with_row_id
from laurel.operators.ranking import (
    NORMALIZED_ENROLMENT_KEY,
    merit_ranking_with_row_id,
    rank_averages,
    with_class_key,
)
from laurel.plans.database import COURSE_BUCKETING, STREAMED_TOTALS, School, next_row_id
from laurel.rules import DEFAULT_RULES, MeritRules
from laurel.schema import COURSE_ID, RANKING_TABLE
from laurel.scratch import scratch_scope, stage, stage_with_metrics
from laurel.sources.tables import Table

# From this share of moved rows on, hiding their old versions costs each reader more than one new copy of the table.
_FULL_REWRITE_THRESHOLD = 0.25


class RefreshError(RuntimeError):
    """The ranking could not be published. Readers still see the earlier one; the cause is chained."""


class ZeroHoursError(RefreshError):
    """An enrolment has marks but no credit hours to divide them by."""


def rebuild_ranking(school: School, rules: MeritRules = DEFAULT_RULES) -> None:
    """Rebuild a database's ranking table from its grade table."""
    refresh_ranking(school.grades.read(), school.ranking, rules)


def refresh_ranking(
    grades: DataFrame, ranking: Table, rules: MeritRules = DEFAULT_RULES
) -> None:
    """Replace the table ``ranking`` by the merit ranking of ``grades``, its rows numbered from 1."""
    with _publish_context(ranking):
        ranking.replace(merit_ranking_with_row_id(grades, rules), gather=False)


def update_ranking_incrementally(
    ranking: Table,
    enrolments: DataFrame,
    averages: DataFrame,
    rules: MeritRules = DEFAULT_RULES,
    streamed: bool = False,
) -> None:
    """Replace the rows of ``enrolments`` by ``averages``, and rank only their cohorts again.

    Other rows of those cohorts keep their average and row id; the new rows continue the ids. Only rows that are new
    or whose rank or share moves are written, unless they replace so much of the table that one whole version is
    cheaper. The table remembers whether its last revision was ``streamed``.
    """
    # An enrolment spans both semesters, so it touches the cohorts of both even where they are ranked apart.
    cohort = [name for name in rules.cohort if name != "semester"]
    standing = F.struct("merit_rank", "scholarship_pct")
    progress = {STREAMED_TOTALS: int(streamed)}
    with _publish_context(ranking):
        cohorts = stage(
            enrolments.withColumn("series", series("class_key"))
            .select(cohort)
            .distinct()
        )
        revised = with_row_id(averages, start=next_row_id(ranking))
        published = with_class_key(ranking.matching(cohorts)).withColumn(
            "series", series()
        )
        doubtful, others = split_by_candidate_keys(
            stage(join_group_aggregates(published, cohorts, cohort, "left_semi")),
            enrolments,
            NORMALIZED_ENROLMENT_KEY,
        )
        touched = (
            enrolments.select(NORMALIZED_ENROLMENT_KEY)
            .distinct()
            .withColumn("outdated", F.lit(True))
        )
        doubtful = stage(
            join_group_aggregates(doubtful, touched, NORMALIZED_ENROLMENT_KEY, "left")
        )
        rivals = others.unionByName(
            doubtful.where(F.isnull("outdated")).drop("outdated")
        )
        rivals = rivals.select(*revised.columns, standing.alias("before"))
        has_moved = ~standing.eqNullSafe(F.col("before"))
        ranked, counted = stage_with_metrics(
            rank_averages(revised.unionByName(rivals, allowMissingColumns=True), rules),
            moved=F.count_if(has_moved & F.isnotnull("before")),
        )
        if (
            counted["moved"]
            and counted["moved"] >= _FULL_REWRITE_THRESHOLD * ranking.read().count()
        ):
            elsewhere = join_group_aggregates(
                ranking.read().withColumn("series", series()),
                cohorts,
                cohort,
                "left_anti",
            )
            ranking.replace(
                ranked.unionByName(elsewhere, allowMissingColumns=True),
                progress,
                gather=False,
            )
        else:
            moved = ranked.where(has_moved)
            outdated = doubtful.where("outdated")
            replaced = (
                moved.dropna(subset="before")
                .select("row_id")
                .union(outdated.select("row_id"))
            )
            ranking.merge(moved, replaced, progress)


@contextmanager
def refresh_errors(table_name: str) -> Iterator[None]:
    """Clear the block's scratch tables, and report a failure in it as a `RefreshError`."""
    try:
        with scratch_scope():
            yield
    except (PySparkException, Py4JJavaError) as error:
        kind = ZeroHoursError if ZERO_HOURS_ERROR in str(error) else RefreshError
        raise kind(
            f"{table_name} was left as it was: {str(error).splitlines()[0]}"
        ) from error


@contextmanager
def _publish_context(ranking: Table) -> Iterator[None]:
    """`refresh_errors`, with the table brought up to the current schema first."""
    with refresh_errors(ranking.name):
        ranking.create(RANKING_TABLE, **COURSE_BUCKETING).add_columns(COURSE_ID)
        yield
