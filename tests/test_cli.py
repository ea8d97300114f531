from laurel.cli import main
from laurel.plans.database import reset_tables, overwrite_grades
from tests.builders import (
    make_change,
    make_df,
    grade,
    make_sheet_line,
    collect_sorted_tuples,
    write_datasets,
)


def test_batch_commands_run_end_to_end(spark, tmp_path):
    data_dir = write_datasets(
        tmp_path,
        sheet_rows=[
            make_sheet_line(1, 2),
            make_sheet_line(1, 3, student_id="2", term1_avg="70"),
        ],
        grade_changes=[make_change(1, 2, 0, student_id=2, mark=95)],
    )
    for command in [
        "reset term",
        f"append {data_dir}/sheet_rows.parquet term.grades",
        f"upsert {data_dir}/sheet_rows.parquet term.grades --strict",
        "rank term",
        f"correct {data_dir}/grade_changes.parquet term",
        f"report term {tmp_path}/reports --pass-mark 9",
        "withdraw term 8 9",
        "upkeep term --retain-hours 0",
        "cluster term",
        f"lookup term.ranking student_id 2 --output {tmp_path}/found",
    ]:
        assert main(command.split()) == 0
    assert collect_sorted_tuples(
        spark.table("term.ranking"), "student_id", "scholarship_pct"
    ) == [(1, 50.0), (2, 70.0)]
    (approved_csv,) = tmp_path.glob("reports/*/access_approved/*.csv")
    assert approved_csv.read_text().split() == ["approved", "1"]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/found"), "merit_avg"
    ) == [(95.0,)]


def test_streaming_commands_process_available_data_and_exit(spark, tmp_path):
    for dataset, row in {
        "grades": grade(1),
        "grade_changes": make_change(1, 1, 0, mark=10),
    }.items():
        make_df(spark, dataset, [row]).write.parquet(f"{tmp_path}/{dataset}")
    overwrite_grades(
        make_df(spark, "grades", [grade(1)]), reset_tables(spark, "live").grades
    )
    monitors = ["change_activity", "edit_sessions", "mark_alerts"]
    for command in [
        f"follow-grades {tmp_path}/grades live {tmp_path}/ranked",
        *(
            f"monitor {name} {tmp_path}/grade_changes live {tmp_path}/{name}"
            for name in monitors
        ),
        f"follow-changes {tmp_path}/grade_changes live.grades {tmp_path}/merged",
    ]:
        assert main(command.split()) == 0
    assert [spark.table(f"live.{name}").count() for name in ["ranking", *monitors]] == [
        1,
        1,
        1,
        2,
    ]
    assert collect_sorted_tuples(spark.table("live.grades"), "final_avg") == [(10.0,)]
