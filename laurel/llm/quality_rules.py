"""Quality rules with adaptive thresholds per language and source.

Five ratios are sketched per language and source. A document is rejected when any ratio is an outlier relative to
its group's quartiles, so symbol-heavy code sources and languages with long words need no special rules. Unlike a
fixed percentile cutoff, this drops nothing from a group that is entirely clean.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.llm import quantiles
from laurel.llm.expressions import let
from laurel.llm.rows import left_join_on_keys, text_or_empty
from laurel.operators.joins import join_group_aggregates
from laurel.scratch import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8

# Shorter or more repetitive documents fail in every group and are excluded when computing thresholds.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


class QualityRule(NamedTuple):
    """A ratio of two counts that must not be unusually high or, if ``two_sided``, unusually low.

    ``resolution`` is a lower bound on the interquartile range, for groups where most documents have the same value.
    """

    numerator: str
    denominator: str
    resolution: float
    two_sided: bool = False


RULES = {
    "word_length": QualityRule("word_chars", "n_words", 0.75, two_sided=True),
    "symbols": QualityRule("n_symbols", "n_words", 0.04),
    "capitals": QualityRule("n_capitals", "word_chars", 0.1),
    "duplicate_lines": QualityRule("n_dup_lines", "n_lines", 0.12),
    "repeated_words": QualityRule("n_repeat_words", "n_words", 0.08),
}

_QUARTILES = {"lower": 0.25, "upper": 0.75}


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
    tolerance: float = 3.0,
    min_group_size: int = 30,
) -> DataFrame:
    """Add the `compute_text_counts` fields, ``base_failed``, ``failed_rules`` and a ``kept`` flag.

    Requires ``lang`` and ``source``. A ratio passes if it is at most ``tolerance`` interquartile ranges beyond the
    quartiles, bounds included. A source with fewer than ``min_group_size`` documents in a language falls back to the
    language-wide thresholds. Null and empty texts have zero counts and fail the base rule. The sketches include
    duplicate rows, and identical texts in the same group get the same result. ``doc_id`` may be null.
    """
    join_keys = {
        "doc_id": F.col("doc_id"),
        "digest": F.xxhash64("text"),
        "lang": F.col("lang"),
        "source": F.col("source"),
    }
    counts = docs.select(
        *[key.alias(name) for name, key in join_keys.items()],
        compute_text_counts(text_or_empty()).alias("counts"),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    counts = stage(counts).select(*join_keys, "counts.*")
    counts = counts.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )

    thresholds = compute_adaptive_thresholds(
        counts.where(~F.col("base_failed")), rules, tolerance, min_group_size
    )
    limits_by_rule = F.map_from_entries(
        F.collect_list(F.struct("rule", F.struct("low", "high")))
    )
    limits = stage(
        thresholds.groupBy("source", "lang").agg(limits_by_rule.alias("limits"))
    )

    violations = [
        F.when(
            ~_ratio(rule).between(
                F.col("limits")[name]["low"], F.col("limits")[name]["high"]
            ),
            name,
        )
        for name, rule in rules.items()
    ]
    results = (
        join_group_aggregates(counts.distinct(), limits, ["source", "lang"], "left")
        .withColumn("failed_rules", F.array_compact(F.array(*violations)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )
    return left_join_on_keys(docs, results.drop("limits"), join_keys)


def compute_adaptive_thresholds(
    counts: DataFrame,
    rules: Mapping[str, QualityRule],
    tolerance: float,
    min_group_size: int,
) -> DataFrame:
    """Compute ``low`` and ``high`` thresholds per ``lang``, ``source`` and ``rule`` from `compute_text_counts` rows."""
    ratios = counts.select(
        "lang", "source", *[_ratio(rule).alias(name) for name, rule in rules.items()]
    )
    ratios = ratios.unpivot(["lang", "source"], list(rules), "rule", "ratio")
    group_keys = ["lang", "source", "rule"]
    lang_keys = ["lang", "rule"]
    sketches = quantiles.sketch(ratios, group_keys, F.col("ratio"))
    pooled = quantiles.estimate_quantiles(
        quantiles.merge(sketches, lang_keys), lang_keys, _QUARTILES
    )
    pooled = pooled.select(*lang_keys, F.struct(*_QUARTILES).alias("pooled"))
    groups = join_group_aggregates(
        quantiles.estimate_quantiles(sketches, group_keys, _QUARTILES),
        pooled,
        lang_keys,
    )

    quartiles = F.when(F.col("n") >= min_group_size, F.struct(*_QUARTILES)).otherwise(
        F.col("pooled")
    )
    min_iqr = F.coalesce(
        *[
            F.when(F.col("rule") == name, rule.resolution)
            for name, rule in rules.items()
        ]
    )
    margin = tolerance * F.greatest(quartiles["upper"] - quartiles["lower"], min_iqr)
    two_sided = F.col("rule").isin(
        [name for name, rule in rules.items() if rule.two_sided]
    )
    low = F.when(two_sided, quartiles["lower"] - margin).otherwise(0.0)
    return groups.select(
        *group_keys, low.alias("low"), (quartiles["upper"] + margin).alias("high")
    )


def compute_text_counts(text: Column) -> Column:
    """Return a struct of counts over the full ``text``.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals``, ``n_lines``
    (non-blank lines), ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (words
    covered by a window of `REPEAT_WINDOW` words that occurs more than once in the text).
    """

    def build_counts(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in fields.items()]
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(F.struct(words.alias("words"), lines.alias("lines")), build_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows, found by sorting the windows and comparing neighbours.

    In most texts all window hashes are distinct, which rules out duplicates and skips the sort.
    """
    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def build_window(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                F.get(windows, i - 1)["words"], F.get(windows, i + 1)["words"]
            )

        return F.sort_array(F.filter(windows, has_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                start - F.get(duplicate_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    exact_count = let(
        let(F.sort_array(F.transform(starts, build_window)), find_duplicate_starts),
        count_covered_words,
    )
    return F.when(
        F.size(F.array_distinct(hashes)) + (REPEAT_WINDOW - 1) == F.size(words), 0
    ).otherwise(exact_count)


def _ratio(rule: QualityRule) -> Column:
    return F.try_divide(rule.numerator, rule.denominator)
