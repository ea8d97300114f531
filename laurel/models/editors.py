"""Anomaly detection for editors, based on their grade corrections."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.analytics.corrections import find_award_changes
from laurel.functions.merit import is_eligible, term_mark
from laurel.functions.text import normalize_key_columns
from laurel.functions.time import whole_units
from laurel.operators.joins import join_group_aggregates, split_by_candidate_keys
from laurel.operators.versions import is_delete
from laurel.rules import DEFAULT_RULES, MeritRules
from laurel.schema import RANKING_KEY, TERM_KEY
from laurel.scratch import stage

LARGE_INCREASE_THRESHOLD = 15.0
ANOMALY_SCORE_THRESHOLD = 3.5

# An hour of the day is quiet if its change count is below this fraction of the hourly mean.
QUIET_HOUR_SHARE = 0.25

CHANGE_FEATURES = [
    "tips_scholarship",
    "tips_access",
    "raises_mark",
    "large_raise",
    "moves_row",
    "deletes_row",
    "quiet_hour",
]


def extract_change_features(
    grades: DataFrame, changes: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per distinct change, with its editor and a boolean column for each of `CHANGE_FEATURES`.

    ``tips_scholarship`` and ``tips_access`` are set when the change raises the student's average and their ranking
    row ends up with a higher average and, respectively, a higher scholarship percentage or newly approved access.
    """
    hour = F.pmod(
        whole_units(F.unix_micros("changed_at"), timedelta(hours=1)), F.lit(24)
    ).alias("hour")
    derived_columns = [
        hour,
        is_eligible(rules).alias("counts"),
        term_mark().alias("mark"),
        *normalize_key_columns(RANKING_KEY),
    ]
    distinct_changes = stage(
        changes.select(
            "change_id", "editor_id", "row_id", "op", *derived_columns
        ).distinct()
    )
    hourly_mean = distinct_changes.agg(F.count("*") / 24).scalar()
    hourly_counts = (
        distinct_changes.groupBy("hour")
        .count()
        .withColumn("quiet_hour", F.col("count") < QUIET_HOUR_SHARE * hourly_mean)
    )
    affected_grades, _ = split_by_candidate_keys(grades, distinct_changes, ["row_id"])
    old_values = affected_grades.select(
        "row_id",
        term_mark().alias("old_mark"),
        F.struct(*normalize_key_columns(TERM_KEY)).alias("old_term"),
    )

    mark = F.zeroifnull("mark")
    old_mark = F.zeroifnull("old_mark")
    row_existed = F.col("old_term").isNotNull()
    baseline_mark = F.when(row_existed, old_mark).otherwise(F.zeroifnull("old_avg"))
    raises_average = F.col("counts") & F.when(
        is_delete(), mark < F.col("old_avg")
    ).otherwise(mark > baseline_mark)
    contributes_to_increase = raises_average & (
        F.col("new_avg") > F.zeroifnull("old_avg")
    )
    is_update = row_existed & ~is_delete()
    features = {
        "tips_scholarship": contributes_to_increase
        & (F.col("new_pct") > F.zeroifnull("old_pct")),
        "tips_access": contributes_to_increase
        & F.col("new_approved")
        & ~F.equal_null("old_approved", F.lit(True)),
        "raises_mark": is_update & (mark > old_mark),
        "large_raise": is_update
        & (old_mark > 0)
        & (mark >= old_mark + LARGE_INCREASE_THRESHOLD),
        "moves_row": is_update & (F.struct(*TERM_KEY) != F.col("old_term")),
        "deletes_row": is_delete(),
    }
    enriched_changes = distinct_changes.join(old_values, "row_id", "left").join(
        F.broadcast(hourly_counts), "hour"
    )
    changes_with_awards = join_group_aggregates(
        enriched_changes,
        find_award_changes(grades, changes, rules),
        RANKING_KEY,
        "left",
    )
    return (
        changes_with_awards.withColumns(features)
        .select("change_id", "editor_id", *CHANGE_FEATURES)
        .fillna(False)
    )


def score_editors(
    grades: DataFrame, changes: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per editor with an anomaly ``score`` for how far their `CHANGE_FEATURES` rates exceed baseline.

    The baseline is estimated from the change feed: each feature's overall rate and its dispersion across editors.
    An editor's excess is measured in standard deviations, so neither high-volume nor low-volume editors stand out
    on sample size alone. ``main_signal`` is the top contributing feature, reported with its editor and baseline rates.
    """
    feature_count = F.col("seen")
    change_count = F.col("changes")
    editor_counts = stage(
        extract_change_features(grades, changes, rules)
        .groupBy("editor_id")
        .agg(
            F.count("*").alias("changes"),
            *[F.count_if(feature).alias(feature) for feature in CHANGE_FEATURES],
        )
        .unpivot(["editor_id", "changes"], CHANGE_FEATURES, "trait", "seen")
    )
    baseline_rates = editor_counts.groupBy("trait").agg(
        (F.sum(feature_count) / F.sum(change_count)).alias("usual_rate")
    )
    residuals = editor_counts.join(F.broadcast(baseline_rates), "trait").withColumn(
        "deviation",
        _binomial_deviance_residual(feature_count, change_count, F.col("usual_rate")),
    )
    # Corrections cluster in sessions, so counts are overdispersed. The cap stops an outlier from masking itself.
    variance = F.greatest(
        F.avg(F.least(F.col("deviation") ** 2, F.lit(25.0))), F.lit(1.0)
    )
    stddevs = residuals.groupBy("trait").agg(F.sqrt(variance).alias("spread"))

    excess = F.greatest(F.col("deviation") / F.col("spread"), F.lit(0.0))
    score = F.sqrt(F.sum(excess**2))
    top_feature = F.max(
        F.when(
            excess > 0,
            F.struct(
                excess,
                "trait",
                (feature_count / change_count).alias("rate"),
                "usual_rate",
            ),
        )
    )
    return (
        residuals.dropna(subset="editor_id")
        .join(F.broadcast(stddevs), "trait")
        .groupBy("editor_id", "changes")
        .agg(
            F.max(F.when(F.col("trait") == "tips_scholarship", feature_count)).alias(
                "tipped_scholarships"
            ),
            F.max(F.when(F.col("trait") == "tips_access", feature_count)).alias(
                "tipped_access"
            ),
            score.alias("score"),
            (score >= ANOMALY_SCORE_THRESHOLD).alias("flagged"),
            top_feature["trait"].alias("main_signal"),
            top_feature["rate"].alias("signal_rate"),
            top_feature["usual_rate"].alias("usual_rate"),
        )
    )


def _binomial_deviance_residual(
    successes: Column, trials: Column, rate: Column
) -> Column:
    """Return the signed square root of the binomial deviance, which is near standard normal even for rare features."""

    def deviance_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    deviance = 2 * (
        deviance_term(successes, trials * rate)
        + deviance_term(trials - successes, trials * (1 - rate))
    )
    return F.signum(successes - trials * rate) * F.sqrt(
        F.greatest(deviance, F.lit(0.0))
    )
