import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from laurel.llm.mixing import (
    mix_sources,
    poisson_quantile,
    build_poisson_cdf,
    compute_sampling_rates,
)
from laurel.llm.queries import read_table, source_mix
from tests.llm.corpus import make_df, in_order, with_colliding_columns


def quantile_by_brute_force(rate: float, uniform: float) -> int:
    count, cumulative = 0, math.exp(-rate)
    while cumulative <= uniform:
        count += 1
        cumulative += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_poisson_quantile_matches_brute_force_across_rates(spark):
    cases = [
        (rate, uniform)
        for rate in (0.0, 1e-9, 0.3, 1.0, 7.5, 130.0, 5000.0)
        for uniform in (1e-9, 0.1, 0.5, 0.9, 0.999999)
    ]
    result_df = spark.createDataFrame(cases, "rate double, uniform double").select(
        poisson_quantile(build_poisson_cdf(F.col("rate")), F.col("uniform"))
    )
    assert [row[0] for row in result_df.collect()] == [
        quantile_by_brute_force(*case) for case in cases
    ]


def test_mix_is_weighted_shuffled_and_deterministic(spark, as_on_a_cluster):
    sources = ["web"] * 9000 + ["books"] * 900 + ["spam"] * 100
    docs = make_df(
        spark,
        [
            (doc_id, "x" * (30 if source == "books" else 10), "en", source)
            for doc_id, source in enumerate(sources)
        ],
    )
    weights = {"web": 1, "books": 3, "absent": 5}
    mixed = mix_sources(docs, weights, epochs=2).toPandas()
    chars_by_source = mixed.text.str.len().groupby(mixed.source).sum()
    assert dict(chars_by_source) == pytest.approx(
        {"web": 59_000, "books": 177_000}, rel=0.05
    )
    assert (
        mixed.shuffle_key.is_monotonic_increasing
        and abs(np.corrcoef(mixed.index, mixed.doc_id)[0, 1]) < 0.05
    )
    assert all(
        sorted(copy_nos) == list(range(1, len(copy_nos) + 1))
        for _, copy_nos in mixed.groupby("doc_id").copy_no
    )
    assert mix_sources(docs.repartition(5), weights, epochs=2).toPandas().equals(mixed)
    assert not mix_sources(docs, weights, epochs=2, seed=1).toPandas().equals(mixed)


def test_default_weights_scale_with_square_root_of_source_size(spark):
    docs = make_df(
        spark,
        [
            (1, "x" * 900_000, "en", "large"),
            (2, "x" * 100_000, "en", None),
            (3, None, "en", "blank"),
        ],
    )
    rates = {row.source: row.rate for row in compute_sampling_rates(docs).collect()}
    assert rates == pytest.approx({"large": 0.75 / 0.9, None: 2.5, "blank": 0.0})


def test_handles_duplicates_nulls_and_column_collisions(spark):
    docs = make_df(
        spark,
        [(1, "twin"), (1, "twin"), (2, None), (None, "no id"), (3, "", "en", "blank")],
    )
    rows = in_order(
        mix_sources(
            with_colliding_columns(docs).withColumn("copy_no", F.lit("stale")),
            {None: 1, "blank": 1},
            epochs=40,
        )
    )
    copy_counts = Counter((row["doc_id"], row["copy_no"]) for row in rows)
    assert {(doc_id, count) for (doc_id, _), count in copy_counts.items()} == {
        (1, 2),
        (2, 1),
        (None, 1),
    }


def test_handles_empty_table_and_rejects_negative_weights(spark):
    assert in_order(mix_sources(make_df(spark, []))) == []
    with pytest.raises(ValueError, match="negative"):
        mix_sources(make_df(spark, []), {"web": -1})


def test_query_returns_about_one_epoch(spark, medium_data):
    char_totals = [
        df.agg(F.sum(F.length("text"))).first()[0]
        for df in (
            source_mix(spark, medium_data),
            read_table(spark, medium_data, "documents"),
        )
    ]
    assert char_totals[0] == pytest.approx(char_totals[1], rel=0.15)
