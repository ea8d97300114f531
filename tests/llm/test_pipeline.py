import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from laurel.llm.queries import read_table
from laurel.scratch import stage
from tests.llm.corpus import (
    column,
    make_df,
    in_order,
    generate_text,
    with_colliding_columns,
)

BENCHMARK_TEXT = generate_text("benchmark", 20)


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_edge_cases_and_extra_columns(
    spark, data_dir
):
    clean = generate_text("clean", 200)
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 60_000)
    texts = {
        1: clean,
        2: None,
        3: "spam " * 50,
        4: clean,
        5: f"{clean} one more",
        6: f"{passage}\n{generate_text(6, 100)}",
        7: f"{generate_text(7, 100)}\n{passage}",
        8: passage,
        9: f"{generate_text(9, 100)} {BENCHMARK_TEXT}",
        10: long_text,
        None: generate_text("no id", 50),
    }
    docs = with_colliding_columns(
        make_df(spark, [*texts.items(), (1, clean), (11, "")])
    ).withColumns(
        {
            "n_chars": F.length("text").cast("long"),
            **{
                name: F.lit("mine")
                for name in ("kept", "component_id", "kept_text", "contaminated")
            },
        }
    )
    expected_ids_by_stage = [
        [1, 1, 4, 5, 6, 7, 8, 9, 10, None],
        [1, 6, 7, 8, 9, 10, None],
        [1, 6, 7, 9, 10, None],
        [1, 6, 7, 10, None],
    ]
    input_dtypes = docs.dtypes
    for (_, stage_fn), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        docs = stage(stage_fn(spark, docs, data_dir))
        assert (
            docs.dtypes == input_dtypes
            and column(rows := in_order(docs), "doc_id") == expected_ids
        )
    assert column(rows, "text") == [
        clean,
        texts[6],
        f"{generate_text(7, 100)}\n",
        long_text,
        texts[None],
    ]
    assert all(
        row["n_chars"] == len(row["text"]) and row["kept"] == "mine" for row in rows
    )
    assert set(
        column(in_order(corpus_pipeline.mix(spark, docs, data_dir)), "text")
    ) <= set(column(rows, "text"))


def test_every_stage_handles_empty_table(spark, data_dir):
    assert all(
        stage_fn(spark, make_df(spark, []), data_dir).isEmpty()
        for _, stage_fn in corpus_pipeline.STAGES
    )


def test_pipeline_output_is_deduplicated_and_decontaminated(spark, small_data):
    mixed_df = corpus_pipeline.run(spark, small_data)
    assert mixed_df.columns == [
        *read_table(spark, small_data, "documents").columns,
        "copy_no",
        "shuffle_key",
    ]
    texts = column(in_order(mixed_df.where("copy_no = 1")), "text")
    benchmark_items = [
        row.text for row in read_table(spark, small_data, "benchmark").collect()
    ]
    assert len(set(texts)) == len(texts) > 50 and not any(
        item in text for item in benchmark_items for text in texts
    )
