from itertools import groupby
from random import Random

from pyspark.sql import functions as F

from laurel.operators.ordering import exact_quantiles, with_row_id, with_running_total
from tests.builders import collect_sorted_tuples


def test_row_ids_follow_sort_order_across_partitions(spark, as_on_a_cluster):
    df = spark.range(1000).select((F.col("id") * 389 % 1000).alias("value"))
    assert collect_sorted_tuples(with_row_id(df, ["value"], start=2**40)) == [
        (value, 2**40 + value) for value in range(1000)
    ]


def test_row_ids_have_no_gaps_when_partitions_are_empty(spark):
    df = spark.range(100, numPartitions=10).where(
        "id BETWEEN 25 AND 34 OR id BETWEEN 70 AND 72"
    )
    assert collect_sorted_tuples(with_row_id(df), "row_id") == [
        (row_id,) for row_id in range(1, 14)
    ]
    assert with_row_id(df.where("false")).isEmpty()


def test_running_totals_accumulate_when_group_spans_partitions(spark, as_on_a_cluster):
    rng = Random(3)
    rows = [
        (rng.choice([None, 5, 5, 5, rng.randrange(40)]), step, rng.randrange(4))
        for step in range(900)
    ]
    expected = set()
    for _, group_iter in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        group = list(group_iter)
        for index, row in enumerate(group):
            next_step = group[index + 1][1] if index + 1 < len(group) else None
            expected.add(
                (
                    *row,
                    sum(r[2] for r in group[: index + 1]),
                    sum(r[2] for r in group),
                    next_step,
                )
            )
    result_df = with_running_total(
        spark.createDataFrame(rows, "key int, step int, size int"),
        ["key"],
        ["step"],
        "size",
    )
    assert set(collect_sorted_tuples(result_df)) == expected


def test_exact_quantiles_account_for_duplicate_values(spark, as_on_a_cluster):
    counts = [(1, 10.0, 3), (1, 20.0, 1), (1, 30.0, 2), (2, 5.0, 1)]
    histogram_df = spark.createDataFrame(counts, "key int, x double, count int")
    positions = {"middle": lambda size: F.ceil(size / 2), "last": lambda size: size}
    assert collect_sorted_tuples(
        exact_quantiles(histogram_df, ["key"], "x", positions)
    ) == [(1, 6, 10.0, 30.0), (2, 1, 5.0, 5.0)]
