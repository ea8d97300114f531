"""Test shuffle volume, rows written and rows per task when neither side of a join is small enough to broadcast."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from laurel.analytics.allocation import allocate_single_awards
from laurel.analytics.corrections import find_award_changes, get_awards_as_of
from laurel.analytics.quality import find_identical_marks
from laurel.analytics.repairs import compute_repair_impact
from laurel.analytics.standings import compute_standardized_ranking
from laurel.analytics.what_if import compare_rule_sets
from laurel.models.editors import extract_change_features
from laurel.operators import joins
from laurel.operators.ranking import merit_ranking
from laurel.operators.versions import deduplicate, build_version_history
from laurel.plans.database import overwrite_grades
from laurel.plans.incremental import refresh_batch
from laurel.plans.merge import (
    apply_changes,
    get_unapplied_changes,
    read_merge_results,
    upsert_loads,
)
from laurel.plans.refresh import rebuild_ranking
from laurel.plans.upkeep import run_maintenance
from laurel.queries.streams import stream_workbook_load
from laurel.schema import RANKING_COLUMNS
from laurel.scratch import stage
from laurel.sources.layout import Lookups
from laurel.streaming.grades import follow_changes, follow_grades, require_all_published
from laurel.streaming.runner import replay
from tests.builders import (
    make_change,
    make_df,
    grade,
    grade_values,
    make_sheet_line,
    collect_sorted_tuples,
    write_datasets,
)
from tests.work import recorded_work
from tests.xls_files import build_grade_workbook

ROWS = 20_000


@pytest.fixture(autouse=True)
def without_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture(scope="module")
def grades(spark):
    """Return synthetic grades staged in a single file: 200 students with 100 subjects each."""
    template_df = make_df(spark, "grades", [grade(0)])
    mark = F.expr("double(1 + pmod(xxhash64(id), 99))")
    id_columns = {
        "row_id": F.col("id"),
        "student_id": F.expr("1 + id div 100"),
        "subject_id": F.expr("id % 100"),
    }
    df = spark.range(ROWS, numPartitions=1).crossJoin(F.broadcast(template_df))
    return stage(
        df.withColumns({**id_columns, "term1_avg": mark}).select(template_df.columns)
    )


def test_compaction_does_not_shuffle_table(spark, school, grades):
    overwrite_grades(grades, school.grades)
    school.grades.append(make_df(spark, "grades", [grade(ROWS)]))
    rows_before = collect_sorted_tuples(school.grades.read())
    with recorded_work(spark) as metrics:
        school.grades.compact()
    assert (
        collect_sorted_tuples(school.grades.read()) == rows_before
        and len(school.grades.read().inputFiles()) == 1
    )
    assert metrics.shuffled_rows < 10


def test_maintenance_computes_stats_once_per_version_counting_duplicates_but_not_empty_files(
    spark, school, grades
):
    overwrite_grades(grades, school.grades)
    school.grades.append(grades.limit(0))
    school.grades.append(
        make_df(spark, "grades", [grade(5, None), grade(5, None)]).coalesce(1)
    )
    with recorded_work(spark) as metrics:
        report = run_maintenance(school, timedelta(0))
    assert report == {school.grades.name: (2, 1, ROWS + 2, [])}
    assert metrics.scanned_rows <= 3 * (ROWS + 2)


@pytest.mark.parametrize("slots", [1, 1 << 17])
def test_key_prefilter_preserves_rows_and_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, slots
):
    monkeypatch.setattr(joins, "_SIEVE_SLOTS", slots)
    df = spark.range(3000).selectExpr("nullif(id % 1500, 0) key")
    keys_df = spark.range(0, 1500, 3).selectExpr("int(nullif(id, 0)) key")
    candidates_df, unmatched_df = joins.split_by_candidate_keys(df, keys_df, ["key"])
    assert collect_sorted_tuples(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_tuples(df)
    assert (
        set(collect_sorted_tuples(keys_df)).isdisjoint(
            collect_sorted_tuples(unmatched_df)
        )
        and not unmatched_df.isEmpty()
    )


def test_upsert_shuffles_only_resent_rows(spark, school, grades):
    overwrite_grades(grades, school.grades)
    with recorded_work(spark) as metrics:
        upsert_loads(
            make_df(
                spark,
                "sheet_rows",
                [make_sheet_line(1, 2, subject_id="5"), make_sheet_line(1, 3)],
            ),
            school.grades,
        )
        merge_results = collect_sorted_tuples(
            read_merge_results(school.grades), "row_id", "merge_result"
        )
    assert merge_results == [
        (row_id, {5: "updated", ROWS: "inserted"}.get(row_id, "kept"))
        for row_id in range(ROWS + 1)
    ]
    assert metrics.shuffled_rows < ROWS / 10


@pytest.fixture
def changes(spark):
    rows = [
        make_change(1, 5, 0, subject_id=5, mark=1e6),
        make_change(2, 150, 1, "delete"),
        make_change(3, ROWS, 2, "insert"),
    ]
    return make_df(spark, "grade_changes", rows)


def test_refresh_batch_shuffles_few_grades_and_leaves_no_superseded_rows_when_most_ranks_change(
    spark, school, grades, changes
):
    overwrite_grades(
        grades.withColumn("course_id", F.expr("IF(student_id > 190, 7, course_id)")),
        school.grades,
    )
    rebuild_ranking(school)
    new_student_df = make_df(
        spark,
        "grade_changes",
        [make_change(4, ROWS + 1, 3, "insert", student_id=999, mark=100.0)],
    )
    with recorded_work(spark) as metrics:
        refresh_batch(changes.union(new_student_df), school)
    assert collect_sorted_tuples(
        school.ranking.read(), *RANKING_COLUMNS
    ) == collect_sorted_tuples(merit_ranking(school.grades.read()))
    assert metrics.shuffled_rows < ROWS / 4
    with recorded_work(spark) as read_metrics:
        school.ranking.read().collect()
    assert read_metrics.shuffled_rows == 0


def test_refresh_batch_scans_corrected_grades_only_twice(
    spark, school, grades, changes
):
    overwrite_grades(grades, school.grades)
    apply_changes(changes, school.grades)
    rebuild_ranking(school)
    reassigned = make_change(4, 5, 3, student_id=9, class_code="1a ")
    restored = make_change(5, 150, 4, student_id=2, mark=None)
    with recorded_work(spark) as metrics:
        refresh_batch(
            make_df(spark, "grade_changes", [reassigned, restored, restored]), school
        )
    assert collect_sorted_tuples(
        school.ranking.read(), *RANKING_COLUMNS
    ) == collect_sorted_tuples(merit_ranking(spark.table(school.grades.name)))
    assert metrics.scanned_rows < 2.5 * ROWS and metrics.shuffled_rows < ROWS / 4


def test_version_history_shuffles_only_changed_rows(spark, grades, changes):
    with recorded_work(spark) as metrics:
        versions = collect_sorted_tuples(
            build_version_history(grades, changes), "row_id", "version_no", "is_current"
        )
    initial_versions = [(row_id, 0, row_id not in (5, 150)) for row_id in range(ROWS)]
    assert versions == sorted(
        [*initial_versions, (5, 1, True), (150, 1, False), (ROWS, 1, True)]
    )
    assert metrics.shuffled_rows < ROWS / 10


def test_streamed_corrections_do_not_shuffle_unchanged_rows(
    spark, school, grades, changes, tmp_path
):
    overwrite_grades(grades, school.grades)
    stream = replay(changes, str(tmp_path / "arrivals"), 2)
    with recorded_work(spark) as metrics:
        follow_changes(
            stream, school.grades, str(tmp_path / "checkpoint")
        ).awaitTermination()
        rows = collect_sorted_tuples(school.grades.read(), "row_id", "last_change_id")
    assert rows == [
        (row_id, {5: 1, ROWS: 3}.get(row_id))
        for row_id in range(ROWS + 1)
        if row_id != 150
    ]
    assert metrics.shuffled_rows < ROWS / 10


def test_corrected_table_read_matches_view_without_full_shuffle(
    spark, school, grades, changes
):
    overwrite_grades(grades, school.grades)
    with recorded_work(spark) as metrics:
        apply_changes(changes, school.grades)
        rows = collect_sorted_tuples(school.grades.read())
    assert (
        rows == collect_sorted_tuples(spark.table(school.grades.name))
        and len(rows) == ROWS
    )
    assert metrics.shuffled_rows < ROWS / 10


def test_lookup_index_is_written_without_shuffle(spark, school, grades):
    with recorded_work(spark) as metrics:
        index = Lookups(school.grades).refresh(grades)
    assert collect_sorted_tuples(
        index.lookup("subject_id", 7)
    ) == collect_sorted_tuples(grades.where("subject_id = 7"))
    assert (metrics.shuffled_rows, metrics.written_rows) == (0, 4 * ROWS)


def test_lookup_index_evaluates_input_once_for_all_keys(spark, school, grades):
    with recorded_work(spark) as metrics:
        index = Lookups(school.grades).refresh(grades.repartition(2, "row_id"))
    assert collect_sorted_tuples(
        index.lookup("student_id", 7)
    ) == collect_sorted_tuples(grades.where("student_id = 7"))
    assert (metrics.scanned_rows, metrics.shuffled_rows) == (ROWS, ROWS)


def test_lookup_index_preserves_null_keys_and_duplicates_and_accepts_empty_input(
    spark, school
):
    edge_case_rows = [
        grade(1, student_id=None, class_code=None),
        grade(2, class_code="1a "),
        grade(2, class_code="1a "),
    ]
    df = make_df(spark, "grades", edge_case_rows).select(
        "row_id", "student_id", "class_code"
    )
    index = Lookups(school.grades).refresh(df)
    expected_counts = [
        ("class_code", None, 1),
        ("class_code", "1A", 2),
        ("student_id", None, 1),
        ("student_id", "1", 2),
    ]
    assert collect_sorted_tuples(index.value_counts()) == expected_counts
    assert collect_sorted_tuples(index.refresh(df.limit(0)).value_counts()) == []


def test_deduplication_shuffles_only_hashes_for_unique_rows(spark, grades):
    duplicate_df = make_df(
        spark, "grades", [grade(ROWS, 0.0, subject_id=5, class_code="1a ")]
    )
    with recorded_work(spark) as metrics:
        rows = collect_sorted_tuples(deduplicate(grades.union(duplicate_df)))
    unique_rows = [
        (*row, 1, False) for row in collect_sorted_tuples(grades.where("row_id != 5"))
    ]
    assert rows == [*unique_rows, (*collect_sorted_tuples(duplicate_df)[0], 2, True)]
    assert metrics.shuffled_bytes < 20 * ROWS


@pytest.fixture
def one_full_split(spark, grades, configure, tmp_path):
    """Yield the grades from 16 files, with Spark configured to use one partition both on read and after a shuffle."""
    grades.write.option("maxRecordsPerFile", ROWS // 16).parquet(
        str(tmp_path / "grades")
    )
    total_bytes = sum(
        file.stat().st_size for file in (tmp_path / "grades").glob("*.parquet")
    )
    settings = {
        "maxPartitionBytes": total_bytes,
        "openCostInBytes": 0,
        "minPartitionNum": 1,
    }
    configure({f"spark.sql.files.{name}": value for name, value in settings.items()})
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "400k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": False,
        }
    )
    yield spark.read.parquet(str(tmp_path / "grades"))
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(total_bytes)


def test_rule_set_comparison_limits_rows_per_task(spark, one_full_split):
    rule_set = {
        "rule_set_id": 1,
        "pools": [70.0],
        "own_semester": False,
        "per_term": False,
        "pass_mark": 8.0,
    }
    rule_sets_df = make_df(
        spark,
        "rule_sets",
        [{**rule_set, "excluded_semester1": [3], "excluded_semester2": []}],
    )
    with recorded_work(spark) as metrics:
        totals = collect_sorted_tuples(compare_rule_sets(one_full_split, rule_sets_df))
    assert totals == [(1, 189, 200, 1, 70.0, 0, 200, 0)]
    assert metrics.most_rows_in_a_task < ROWS / 4


def test_awards_as_of_aggregates_uncorrected_grades_before_shuffle(
    spark, grades, changes
):
    date_before = date(2026, 1, 1)
    date_after = date(2026, 2, 1)
    with recorded_work(spark) as metrics:
        awards = collect_sorted_tuples(
            get_awards_as_of(grades, changes, [date_before, date_after]),
            "as_of",
            "merit_rank",
            "student_id",
        )
    initial_awards = collect_sorted_tuples(
        merit_ranking(grades).where("merit_rank <= 3"), "merit_rank", "student_id"
    )
    assert [row[1:] for row in awards if row[0] == date_before] == initial_awards and (
        date_after,
        1,
        1,
    ) in awards
    assert metrics.shuffled_rows < ROWS / 2


def test_change_features_join_stored_rows_without_shuffling_unchanged_rows(
    spark, grades, changes
):
    with recorded_work(spark) as metrics:
        features = collect_sorted_tuples(
            extract_change_features(grades, changes),
            "change_id",
            "large_raise",
            "deletes_row",
        )
    assert features == [(1, True, False), (2, False, True), (3, False, False)]
    assert metrics.shuffled_rows < ROWS / 2


def test_mark_fingerprinting_limits_rows_per_task(spark, one_full_split):
    identical_marks_df = one_full_split.withColumn(
        "term1_avg", F.expr("IF(student_id <= 2, 50, term1_avg)")
    )
    with recorded_work(spark) as metrics:
        matches = collect_sorted_tuples(
            find_identical_marks(identical_marks_df),
            "student_id",
            "pair_count",
            "group_size",
            "first_student_id",
        )
    assert matches == [(1, 100, 2, 1), (2, 100, 2, 1)]
    assert metrics.most_rows_in_a_task < ROWS / 4


def test_find_award_changes_does_not_shuffle_uncorrected_grades(spark, grades, changes):
    with recorded_work(spark) as metrics:
        award_changes = collect_sorted_tuples(
            find_award_changes(grades, changes),
            "student_id",
            "new_pct",
            "old_approved",
            "new_approved",
        )
    assert award_changes[0] == (1, 70.0, False, True)
    assert metrics.shuffled_rows < ROWS / 2


def test_allocation_passes_write_only_awarded_and_eliminated_rows(spark):
    ranking_df = spark.range(600).selectExpr(
        *(
            "1 + id % 60 student_id",
            "'Ana' student_name",
            "2024 year",
            "1 semester",
            "'1A' class_code",
        ),
        *(
            "id div 60 course_id",
            "double(99 - id % 60) merit_avg",
            "int(1 + id % 60) merit_rank",
        ),
    )
    ranking_df = ranking_df.withColumn(
        "student_id", F.expr("student_id + course_id div 2 * 100")
    )
    with recorded_work(spark) as metrics:
        awards = collect_sorted_tuples(
            allocate_single_awards(ranking_df), "course_id", "final_rank", "first_rank"
        )
    assert awards == [
        (course_id, rank, rank + course_id % 2 * 3)
        for course_id in range(10)
        for rank in (1, 2, 3)
    ]
    assert metrics.written_rows < 2 * 600


def test_workbook_backlog_uses_fewer_tasks_than_files(spark, tmp_path):
    content = build_grade_workbook(grade_values())
    num_files = 400 + 30 * spark.sparkContext.defaultParallelism
    data_dir = write_datasets(
        tmp_path,
        workbooks=[
            {"workbook_id": workbook_id, "content": content}
            for workbook_id in range(num_files)
        ],
    )
    with recorded_work(spark) as metrics:
        loaded_ids = collect_sorted_tuples(
            stream_workbook_load(spark, data_dir), "workbook_id"
        )
    assert loaded_ids == [(workbook_id,) for workbook_id in range(num_files)]
    assert metrics.tasks < num_files


def test_streamed_ranking_final_validation_skips_enrolments_with_positive_hours(
    spark, school, grades, tmp_path
):
    stream = replay(grades, str(tmp_path / "arrivals"), 1)
    follow_grades(
        stream, school.ranking, str(tmp_path / "checkpoint")
    ).awaitTermination()
    with recorded_work(spark) as metrics:
        require_all_published(school.ranking)
    assert (school.ranking.read().count(), metrics.shuffled_rows) == (200, 0)


def test_mark_standardization_limits_rows_per_task(spark, one_full_split):
    with recorded_work(spark) as metrics:
        ranked_rows = collect_sorted_tuples(
            compute_standardized_ranking(one_full_split),
            "standard_avg",
            "subject_count",
        )
    assert [count for _, count in ranked_rows] == [100] * 200
    assert sum(average for average, _ in ranked_rows) == pytest.approx(50 * 200)
    assert metrics.most_rows_in_a_task < ROWS / 4


def test_merged_table_read_shuffles_only_keys_of_replaced_rows(spark, school, grades):
    wide_df = grades.withColumn(
        "course_name", F.sha2(F.col("row_id").cast("string"), 512)
    )
    updates_df = wide_df.where("row_id % 2 = 0").withColumn("credit_hours", F.lit(80))
    overwrite_grades(wide_df, school.grades)
    school.grades.merge(updates_df, updates_df.select("row_id"))
    with recorded_work(spark) as metrics:
        rows = collect_sorted_tuples(school.grades.read())
    assert rows == collect_sorted_tuples(
        wide_df.where("row_id % 2 = 1").union(updates_df)
    )
    assert metrics.shuffled_bytes < 50 * ROWS


def test_small_correction_batch_does_not_shuffle_all_earlier_corrections(
    spark, school, grades
):
    change_metadata_df = make_df(spark, "grade_changes", [make_change(0, 0, 10)]).drop(
        *grades.columns
    )
    apply_changes(
        grades.crossJoin(F.broadcast(change_metadata_df)).withColumn(
            "change_id", F.col("row_id")
        ),
        school.grades,
    )
    already_applied = make_change(5, 5, 10)
    older = make_change(ROWS, 6, 9)
    newer = make_change(ROWS + 1, 7, 11, "delete")
    same_timestamp = make_change(ROWS + 2, 8, 10)
    new_row = make_change(ROWS + 3, ROWS, 0)
    batch_df = make_df(
        spark,
        "grade_changes",
        [already_applied, older, newer, newer, same_timestamp, new_row],
    )
    with recorded_work(spark) as metrics:
        unapplied_changes = collect_sorted_tuples(
            get_unapplied_changes(batch_df, school.grades)
        )
    assert unapplied_changes == collect_sorted_tuples(
        make_df(spark, "grade_changes", [newer, same_timestamp, new_row])
    )
    assert metrics.shuffled_rows < 100


@pytest.mark.parametrize("job", ["corrections", "repairs"])
def test_unchanged_enrolments_are_averaged_once_and_still_reranked(spark, grades, job):
    mark = F.expr("double(IF(row_id < 3, 99 - row_id, 50))")
    single_subject_df = grades.withColumns(
        {"student_id": F.col("row_id"), "subject_id": F.lit(100), "term1_avg": mark}
    )
    mark_components = dict.fromkeys(
        ["term1_coursework", "term1_exam"], F.expr("IF(row_id = 9, 100, term1_avg)")
    )
    stored_df = single_subject_df.withColumns(mark_components)
    mark_increase_df = make_df(
        spark, "grade_changes", [make_change(1, 9, 0, student_id=9, mark=100.0)]
    )
    with recorded_work(spark) as metrics:
        result_df = (
            find_award_changes(stored_df, mark_increase_df)
            if job == "corrections"
            else compute_repair_impact(stored_df)
        )
        award_changes = collect_sorted_tuples(
            result_df, "student_id", "old_rank", "new_rank", "old_pct", "new_pct"
        )
    assert award_changes == [
        (0, 1, 2, 70.0, 50.0),
        (1, 2, 3, 50.0, 30.0),
        (2, 3, 4, 30.0, None),
        (9, 4, 1, None, 70.0),
    ]
    assert metrics.shuffled_rows < 6 * ROWS and metrics.written_rows < 3 * ROWS
