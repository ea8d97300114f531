from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from laurel.plans.database import reset_tables, overwrite_grades
from laurel.plans.refresh import RefreshError, rebuild_ranking, refresh_ranking
from laurel.plans.upkeep import run_maintenance
from laurel.queries.tables import table_reset
from laurel.queries.workspace import new_table
from laurel.schema import GRADE_TABLE, Field
from laurel.scratch import stage
from laurel.sources import tables
from tests.builders import make_df, grade, collect_sorted_tuples
from tests.failures import Stopped, stop_before_publishing
from tests.plans import rows_scanned

FIELDS = [Field("id", "bigint", required=True), Field("label", "string", max_length=3)]


@pytest.fixture
def table(spark):
    return new_table(spark, "things").create(FIELDS)


def things(spark, id_range, label="old", files=1):
    return spark.range(id_range.start, id_range.stop, numPartitions=files).withColumn(
        "label", F.lit(label)
    )


def test_reader_keeps_its_snapshot_after_overwrite(spark, table):
    table.replace(things(spark, range(2)))
    snapshot_df = spark.sql(f"SELECT * FROM {table.name}")
    table.replace(things(spark, range(5, 6), "new"))
    assert collect_sorted_tuples(snapshot_df) == [(0, "old"), (1, "old")]
    assert collect_sorted_tuples(spark.newSession().table(table.name)) == [(5, "new")]
    assert len(table.unpublished_versions()) == 1


def test_append_preserves_existing_files(spark, table):
    table.append(things(spark, range(2)), {"job": 4})
    files_before = set(table.read().inputFiles())
    table.append(things(spark, range(2, 3)))
    assert files_before < set(table.read().inputFiles())
    assert (table.read().count(), table.progress("job"), table.progress("other")) == (
        3,
        4,
        None,
    )


def test_rejects_write_after_concurrent_commit(spark, table, monkeypatch):
    def get_fields_after_concurrent_append():
        tables.Table(spark, table.name).append(things(spark, range(1), "won"))
        return FIELDS

    monkeypatch.setattr(table, "fields", get_fields_after_concurrent_append)
    with pytest.raises(RuntimeError, match="another writer"):
        table.append(things(spark, range(1)))
    assert collect_sorted_tuples(table.read()) == [(0, "won")]


def test_compaction_preserves_rows_and_progress(spark, table):
    table.append(things(spark, range(10), files=5), {"job": 4})
    table.compact()
    assert (
        table.read().count(),
        len(table.read().inputFiles()),
        table.progress("job"),
    ) == (10, 1, 4)


def test_writer_expires_only_its_own_superseded_versions_and_reports_others(
    spark, table, monkeypatch
):
    table.replace(things(spark, range(1)))
    # Simulate a different writer process for the rest of the test.
    monkeypatch.setattr(tables, "_own_versions", set())
    monkeypatch.setattr(tables, "RETENTION", timedelta(0))
    for label in ("a", "b"):
        table.replace(things(spark, range(1), label))
    assert collect_sorted_tuples(spark.table(f"{table.name}_versions"), "label") == [
        ("b",),
        ("old",),
    ]

    assert table.expire(timedelta(hours=1)) == []
    (drop_statement,) = table.expire(timedelta(0))
    spark.sql(drop_statement)
    assert collect_sorted_tuples(spark.table(f"{table.name}_versions"), "label") == [
        ("b",)
    ]


def test_maintenance_keeps_storage_and_view_ddl_bounded(spark, school):
    ddl_lengths = []
    for i in range(3):
        grades_df = make_df(spark, "grades", [grade(i, student_id=i)])
        school.grades.create(GRADE_TABLE).append(grades_df)
        school.grades.merge(grades_df, grades_df.select("row_id"))
        rebuild_ranking(school)
        with stop_before_publishing(school.ranking), pytest.raises(Stopped):
            school.ranking.replace(school.ranking.read())
        rows_before = [collect_sorted_tuples(table.read()) for table in school]
        for result in run_maintenance(school, timedelta(0)).values():
            assert (result.files_after, result.stored_rows, result.left_to_drop) == (
                1,
                i + 1,
                [],
            )
        assert [collect_sorted_tuples(table.read()) for table in school] == rows_before
        ddl_lengths.append(
            sum(
                len(spark.sql(f"SHOW CREATE TABLE {table.name}").first()[0])
                for table in school
            )
        )
    assert ddl_lengths[2] < ddl_lengths[1] + 10


@pytest.mark.parametrize(
    ("column", "value", "message"),
    [("id", None, "Required column id"), ("label", "long", "EXCEED_LIMIT_LENGTH")],
)
def test_single_invalid_row_fails_entire_write(spark, table, column, value, message):
    table.replace(things(spark, range(1)))
    corrupted_col = F.when(F.col("id") == 99, value).otherwise(F.col(column))
    df = things(spark, range(100), files=4).withColumn(column, corrupted_col)
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match=message):
            write(df)
    assert collect_sorted_tuples(table.read()) == [(0, "old")]


def test_merge_writes_only_new_rows_and_delete_keys(spark, table):
    table.replace(things(spark, range(400), files=40))
    expected = dict.fromkeys(range(400), "old")

    def merge_and_count_written_rows(deleted_ids, inserted_ids, label):
        _, stored_rows_before = table.footprint()
        table.merge(
            things(spark, inserted_ids, label),
            replacing=things(spark, deleted_ids).select("id"),
        )
        for key in deleted_ids:
            expected.pop(key, None)
        expected.update(dict.fromkeys(inserted_ids, label))
        assert collect_sorted_tuples(spark.newSession().table(table.name)) == sorted(
            expected.items()
        )
        return table.footprint()[1] - stored_rows_before

    assert merge_and_count_written_rows(range(12, 14), range(12, 14), "a") == 4
    assert merge_and_count_written_rows(range(13, 16), range(0), "b") == 3
    assert merge_and_count_written_rows(range(0), range(14, 15), "c") == 1
    with pytest.raises(ValueError, match="merged by id"):
        table.merge(things(spark, range(1)), replacing=things(spark, range(1)))
    table.compact()
    assert collect_sorted_tuples(table.read()) == sorted(expected.items())


@pytest.mark.parametrize("staged", [False, True])
def test_filtered_read_matches_view_with_null_and_duplicate_keys(spark, staged):
    def make_values_df(*values):
        return spark.sql(
            f"SELECT * FROM VALUES {', '.join(values)} AS things(id, label)"
        )

    def filter_rows(df):
        filtered_df = df.where("label != 'out'")
        return stage(filtered_df) if staged else filtered_df

    table = new_table(spark, "things").create(
        [Field("id", "bigint"), Field("label", "string")]
    )
    assert collect_sorted_tuples(table.read(filter_rows)) == []
    table.replace(
        make_values_df(
            "(NULL, 'old')",
            "(1, 'old')",
            "(1, 'old')",
            "(2, 'old')",
            "(2, 'old')",
            "(3, NULL)",
        )
    )
    for updates_df in (
        make_values_df("(NULL, 'mid')", "(1, 'mid')"),
        make_values_df("(NULL, 'new')", "(1, 'out')"),
    ):
        table.merge(updates_df, updates_df.select("id"))
    table.append(make_values_df("(1, 'end')"))
    expected = [(None, "new"), (1, "end"), (2, "old"), (2, "old")]
    assert (
        collect_sorted_tuples(table.read(filter_rows))
        == collect_sorted_tuples(filter_rows(spark.table(table.name)))
        == expected
    )


def test_key_lookup_scans_only_matching_buckets(spark):
    table = new_table(spark, "things").create(FIELDS, ["id"], 8)
    table.replace(things(spark, range(400)))
    keys_df = things(spark, range(7, 8))
    assert (
        collect_sorted_tuples(table.matching(keys_df))
        == collect_sorted_tuples(table.find(id=7))
        == [(7, "old")]
    )
    assert rows_scanned(table.matching(keys_df)) < 100


def test_add_columns_is_idempotent_and_rejects_required_columns_on_nonempty_table(
    spark, table
):
    table.replace(things(spark, range(1)))
    for _ in range(2):
        table.add_columns(Field("note", "string"))
    assert table.fields() == [*FIELDS, Field("note", "string")]
    assert collect_sorted_tuples(table.read()) == [(0, "old", None)]
    with pytest.raises(ValueError, match="required column"):
        table.add_columns(Field("owner", "int", required=True))


def test_reset_drops_data_and_preserves_unrelated_tables(spark, tmp_path):
    school = reset_tables(spark, "to_reset", str(tmp_path / "it's here"))
    overwrite_grades(make_df(spark, "grades", [grade(1)]), school.grades)
    rebuild_ranking(school)
    spark.range(3).write.saveAsTable("to_reset.grades_archive")
    reset_tables(spark, "to_reset")
    assert school.grades.read().isEmpty() and school.ranking.read().isEmpty()
    assert {file.parent.name for file in Path(tmp_path).rglob("*.parquet")} == {
        "grades_archive"
    }
    assert spark.table("to_reset.grades_archive").count() == 3


def test_reset_replaces_unversioned_table_with_same_name(spark, school):
    spark.range(3).write.saveAsTable(school.grades.name)
    assert (
        reset_tables(spark, school.grades.name.partition(".")[0])
        .grades.read()
        .isEmpty()
    )


def test_reset_creates_empty_tables_with_expected_schemas(spark, small_data):
    columns = table_reset(spark, small_data).orderBy("table_name", "ordinal").collect()
    ranking_columns = "row_id student_id student_name year semester class_code".split()
    ranking_columns += (
        "subject_count merit_avg merit_rank scholarship_pct access_score".split()
    )
    assert [row.column_name for row in columns] == spark.read.parquet(
        f"{small_data}/grades.parquet"
    ).columns + ranking_columns
    assert [row.required for row in columns] == [True] * 11 + [False] * 10 + [
        True
    ] * 6 + [False] * 5
    max_lengths = {
        "student_name": 255,
        "course_name": 255,
        "subject_name": 255,
        "class_code": 10,
        "outcome": 30,
    }
    assert all(
        row.max_length == max_lengths.get(row.column_name) and row.row_count == 0
        for row in columns
    )


def test_failed_refresh_preserves_ranking_and_next_refresh_succeeds(spark, school):
    refresh_ranking(make_df(spark, "grades", [grade(1)]), school.ranking)
    published_rows = collect_sorted_tuples(school.ranking.read())
    with pytest.raises(RefreshError) as exc_info:
        refresh_ranking(
            make_df(
                spark, "grades", [grade(1, 50), grade(2, student_id=2, credit_hours=0)]
            ),
            school.ranking,
        )
    assert "student 2" in str(exc_info.value.__cause__)
    assert collect_sorted_tuples(school.ranking.read()) == published_rows

    refresh_ranking(
        make_df(spark, "grades", [grade(5, 60, student_id=7)]), school.ranking
    )
    assert collect_sorted_tuples(
        school.ranking.read(), "row_id", "student_id", "merit_avg"
    ) == [(1, 7, 60.0)]
