"""Roll back loads that were appended to the grade table by mistake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.operators.joins import join_group_aggregates
from laurel.plans.database import School
from laurel.plans.intake import prepare_for_ingestion
from laurel.plans.merge import MERGE_RUN
from laurel.plans.refresh import refresh_ranking
from laurel.rules import DEFAULT_RULES, MeritRules
from laurel.scratch import keep, scratch_scope, stage


@scratch_scope()
def withdraw_loads(
    loads: DataFrame, school: School, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Delete the rows appended by ``loads`` and return the ``rows_removed`` count for each ``load_id``.

    Rows since replaced by a correction or an upsert are kept. The loads stay in the ingestion log, so they are
    not appended again. The new ranking is published first: if that fails nothing has changed, and a run
    interrupted between the two writes is safe to retry.
    """
    prepare_for_ingestion(school.grades, "load_id")
    loads = stage(loads.select("load_id").dropna().distinct())
    existing_rows = school.grades.read()
    appended_rows = (
        existing_rows.where(F.isnull(MERGE_RUN.name))
        if MERGE_RUN.name in existing_rows.columns
        else existing_rows
    )
    rows_to_delete = stage(
        join_group_aggregates(
            appended_rows.select("row_id", "load_id"), loads, ["load_id"], "left_semi"
        )
    )

    refresh_ranking(
        existing_rows.join(rows_to_delete, "row_id", "left_anti"), school.ranking, rules
    )
    school.grades.merge(existing_rows.limit(0), rows_to_delete.select("row_id"))
    deleted_counts = rows_to_delete.groupBy("load_id").agg(
        F.count("*").alias("rows_removed")
    )
    return keep(
        stage(loads.join(deleted_counts, "load_id", "left").fillna({"rows_removed": 0}))
    )
