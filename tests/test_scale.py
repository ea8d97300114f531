"""Test the physical plan properties that determine whether jobs scale to large, skewed tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from laurel.operators.joins import join_group_aggregates
from laurel.operators.ranking import (
    select_eligible_marks,
    aggregate_marks,
    merge_spelling_variants,
    compute_merit_averages,
    rank_averages,
)
from laurel.plans.database import overwrite_grades
from laurel.plans.refresh import rebuild_ranking
from laurel.scratch import scratch_root, scratch_scope, stage
from laurel.sources.datasets import read_grades
from laurel.sources.layout import LOOKUP_KEYS, Lookups
from tests.builders import collect_sorted_tuples
from tests.plans import executed_plan, rows_scanned


@pytest.fixture
def tiny_skew_thresholds(as_on_a_cluster, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        }
    )


def test_mark_aggregation_uses_one_pruned_scan_with_pushdown_and_two_shuffles(
    spark, small_data, configure
):
    configure({"spark.sql.maxMetadataStringLength": 2000})
    term_totals_df = merge_spelling_variants(
        aggregate_marks(select_eligible_marks(read_grades(spark, small_data)))
    )
    plan = executed_plan(term_totals_df).toString().partition("== Initial Plan ==")[0]
    (scan,) = [line for line in plan.splitlines() if "FileScan" in line]
    assert (
        "In(subject_id" in scan.partition("PushedFilters")[2]
        and "course_name" not in scan
    )
    assert (
        plan.count("Exchange") == 2
        and "Python" not in plan
        and "SinglePartition" not in plan
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_group_aggregates_uses_skew_join_for_hot_key(
    spark, tiny_skew_thresholds, how
):
    skewed_df = spark.range(90_000).withColumn(
        "key", F.expr("IF(id % 3 = 0, 0, id % 1000)")
    )
    assert (
        "skew=true"
        in executed_plan(
            join_group_aggregates(
                skewed_df, skewed_df.groupBy("key").count(), ["key"], how
            )
        ).toString()
    )


def test_ranking_uses_skew_join_for_large_tie(spark, tiny_skew_thresholds):
    averages_df = spark.range(90_000).selectExpr(
        "xxhash64(id) student_id",
        "189 course_id",
        "'1A' class_code",
        "IF(id % 3 = 0, 99D, id % 900 / 10) merit_avg",
    )
    assert "skew=true" in executed_plan(rank_averages(averages_df)).toString()


def test_merit_averages_use_skew_join_for_large_blank_enrolment(
    spark, tiny_skew_thresholds
):
    grades_df = spark.range(90_000).selectExpr(
        *(
            "IF(id % 3 = 0, 0, id) student_id",
            "string(id) student_name",
            "2024 year",
            "1 semester",
            "'' class_code",
        ),
        *(
            "0 course_id",
            "1 subject_id",
            "40 credit_hours",
            "80D term1_avg",
            "80D final_avg",
        ),
    )
    plan = executed_plan(compute_merit_averages(grades_df)).toString()
    assert "skew=true" in plan and "Window" not in plan


def test_selective_lookup_skips_most_rows_in_both_tables_and_finds_appended_rows(
    spark, school, large_data
):
    overwrite_grades(grades_df := read_grades(spark, large_data), school.grades)
    rebuild_ranking(school)
    sample_row = (
        grades_df.where(
            "course_id = 230 AND semester = 2 AND class_code RLIKE '^3[A-Z]+$'"
        )
        .orderBy("row_id")
        .first()
    )
    for table in school:
        index = Lookups(table).refresh()
        table_df = table.read()
        for key in set(LOOKUP_KEYS).intersection(table_df.columns):
            value = sample_row[key]
            result_df = index.lookup(
                key, f"{value.lower()} " if key == "class_code" else value
            )
            assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
                table_df.where(
                    F.upper(F.rtrim(F.col(key).cast("string"))) == str(value)
                )
            )
            assert rows_scanned(result_df) < table_df.count() / 10, key

    school.ranking.append(table_df.limit(1).withColumn("student_id", F.lit(-7)))
    assert index.refresh().lookup("student_id", -7).count() == 1
    with pytest.raises(ValueError, match="by subject_id"):
        index.lookup("subject_id", 100)


def test_staged_tables_use_checkpoint_dir_and_only_scoped_tables_are_removed(spark):
    def get_staging_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_dir = get_staging_dir(stage(spark.range(1)))
    with scratch_scope():
        scoped_dir = get_staging_dir(stage(spark.range(1)))
    assert (
        unscoped_dir.parent
        == scoped_dir.parent
        == Path(spark.conf.get("spark.checkpoint.dir"))
    )
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(cluster_session)
