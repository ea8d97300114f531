"""What-if analysis for alternative merit rules and marks. Each comparison scans the grades once."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laurel.functions import merit
from laurel.functions.exact import MILLION, to_millionths, sum_of_shares
from laurel.functions.text import normalize_key_columns, has_outcome, series
from laurel.operators import ranking as steps
from laurel.operators.joins import join_group_aggregates
from laurel.operators.ordering import dense_rank_distinct_values
from laurel.rules import DEFAULT_RULES, MeritRules
from laurel.schema import GRADE_KEY, RANKING_KEY, TERM_KEY
from laurel.scratch import keep, scratch_scope, stage
from laurel.session import small_tasks

_OWN_HOURS_ALIASES = {
    "merit_avg": "own_avg",
    "merit_rank": "own_rank",
    "scholarship_pct": "own_pct",
    "access_score": "own_score",
}


def compute_divisor_impact(
    grades: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Return ranking rows whose average, share or score would change with each semester's own hours as the divisor."""
    own_hours_rules = replace(rules, own_semester=True, fail_on_zero_hours=False)
    term_totals = steps.compute_term_totals(
        steps.aggregate_marks(steps.select_eligible_marks(grades, rules))
    )
    own_hours_averages = steps.with_averages(
        term_totals, own_hours_rules
    ).withColumnsRenamed(_OWN_HOURS_ALIASES)
    averages = stage(
        steps.with_averages(own_hours_averages, rules).select(
            *steps.AVERAGE_COLUMNS, "own_avg", "own_score"
        )
    )

    own_hours_levels = steps.compute_award_levels(
        averages.withColumn("merit_avg", F.col("own_avg")), own_hours_rules
    )
    comparison = join_group_aggregates(
        steps.rank_averages(averages, rules),
        own_hours_levels.withColumnsRenamed(_OWN_HOURS_ALIASES),
        ["own_avg", *rules.cohort],
    )
    has_changed = F.array("merit_avg", "scholarship_pct", "access_score") != F.array(
        "own_avg", "own_pct", "own_score"
    )
    return comparison.where(has_changed).select(
        *RANKING_KEY, *_OWN_HOURS_ALIASES, *_OWN_HOURS_ALIASES.values()
    )


def compare_rule_sets(grades: DataFrame, rule_sets: DataFrame) -> DataFrame:
    """Compute scholarship totals and access decision counts per rule set and course. Zero hours give a null average.

    Grades are pre-aggregated once, with separate subtotals only for subjects excluded by some rule set. These
    aggregates, rather than the raw rows, are joined to each rule set's exclusions on semester. The join fans
    out the rows in each task, so it runs under `small_tasks`.
    """
    with small_tasks(grades), scratch_scope():
        return keep(stage(_compute_rule_set_totals(grades, rule_sets)))


def _compute_rule_set_totals(grades: DataFrame, rule_sets: DataFrame) -> DataFrame:
    excluded = F.posexplode(F.array("excluded_semester1", "excluded_semester2")).alias(
        "semester", "excluded"
    )
    exclusions = rule_sets.select("rule_set_id", excluded).withColumn(
        "semester", F.col("semester") + 1
    )
    excluded_subjects = exclusions.select(
        F.explode("excluded").alias("contested")
    ).distinct()
    marks = steps.select_eligible_marks(
        grades, MeritRules(excluded_semester1=(), excluded_semester2=())
    )
    marks = marks.join(
        excluded_subjects, F.col("subject_id").eqNullSafe(F.col("contested")), "left"
    )
    # Repartition by ranking key before the fan-out join so that aggregating its output needs no further shuffle.
    totals = steps.aggregate_marks(marks, [*RANKING_KEY, "contested"]).repartition(
        *normalize_key_columns(RANKING_KEY)
    )
    totals = totals.join(exclusions, "semester")
    totals = totals.where(
        F.isnull("contested") | ~F.array_contains("excluded", F.col("contested"))
    )

    pools = F.transform("pools", lambda pool: to_millionths(pool)).alias("pools")
    rule = F.struct(pools, "own_semester", "per_term", "raise_from", "pass_mark").alias(
        "rule"
    )
    settings, rule, score = (
        rule_sets.select("rule_set_id", rule),
        F.col("rule"),
        F.col("score"),
    )
    divisor = F.when(rule["own_semester"], F.col("own_hours")).otherwise(
        F.col("enrolment_hours")
    )
    averages = (
        steps.compute_term_totals(totals, by=["rule_set_id"])
        .join(settings, "rule_set_id")
        .select(
            "rule_set_id",
            "rule",
            "course_id",
            series().alias("series"),
            *[
                F.when(rule["per_term"], F.col(name)).alias(name)
                for name in ("year", "semester")
            ],
            merit.merit_average(F.col("points"), F.col("excess"), divisor).alias(
                "merit_avg"
            ),
            merit.plain_score(F.col("points"), F.col("excess"), divisor).alias("score"),
        )
    )
    final_score = merit.access_score(score, rule["raise_from"], rule["pass_mark"])
    decisions = {
        "approved": final_score >= rule["pass_mark"],
        "denied": final_score < rule["pass_mark"],
        "raised": merit.is_raised(score, rule["raise_from"], rule["pass_mark"]),
    }
    cohort_cols = ["rule_set_id", "course_id", "series", "year", "semester"]
    decision_counts = [
        F.count_if(condition).alias(name) for name, condition in decisions.items()
    ]

    tied_rows = F.col("tied_rows")
    share = F.col("share")
    return (
        dense_rank_distinct_values(
            averages, cohort_cols, "merit_avg", "merit_rank", *decision_counts
        )
        .join(settings, "rule_set_id")
        .withColumn(
            "share",
            merit.scholarship_share(rule["pools"], F.col("merit_rank"), tied_rows),
        )
        .groupBy("rule_set_id", "course_id")
        .agg(
            F.sum(tied_rows).alias("ranked_rows"),
            F.sum(F.when(share.isNotNull(), tied_rows).otherwise(0)).alias("awards"),
            sum_of_shares(share * tied_rows).cast("double").alias("total_pct"),
            *[F.sum(name).alias(name) for name in decisions],
        )
    )


def compute_subject_exclusion_impact(
    grades: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Measure how excluding each subject would change term averages and access decisions, per course and semester.

    Leave-one-out totals are derived by subtracting subject totals from term totals, which avoids re-aggregating
    per subject. Each window partition holds one row per subject, even if the input has duplicates.
    """
    term_window = Window.partitionBy(TERM_KEY)
    points, hours, term_points, term_hours = map(
        F.col, ("points", "hours", "term_points", "term_hours")
    )
    subject_totals = steps.aggregate_marks(
        steps.select_eligible_marks(grades, rules), normalize_key_columns(GRADE_KEY)
    ).withColumns(
        {
            "term_points": F.sum(points).over(term_window),
            "term_excess": F.sum("excess").over(term_window),
            "term_hours": F.sum(hours).over(term_window),
            "others_marked": F.count(points).over(term_window)
            > points.isNotNull().cast("int"),
        }
    )
    remaining_points = F.when(
        F.col("others_marked"), term_points - F.coalesce(points, F.lit(0))
    )
    subject_totals = subject_totals.withColumns(
        {"rest_points": remaining_points, "rest_hours": term_hours - hours}
    )
    term_totals = term_points, F.col("term_excess"), term_hours
    remaining_totals = (
        F.col("rest_points"),
        F.col("term_excess") - F.zeroifnull("excess"),
        F.col("rest_hours"),
    )

    def is_approved(totals: tuple[Column, ...]) -> Column:
        return F.coalesce(
            merit.plain_score(*totals) >= rules.lowest_passing_score, F.lit(False)
        )

    return (
        subject_totals.withColumns(
            {
                "flip": is_approved(remaining_totals).cast("int")
                - is_approved(term_totals).cast("int"),
                "shift": F.abs(
                    merit.merit_average(*remaining_totals)
                    - merit.merit_average(*term_totals)
                ),
            }
        )
        .groupBy("course_id", "semester", "subject_id")
        .agg(
            F.count("*").alias("terms"),
            F.count_if(F.col("flip") > 0).alias("gain_access"),
            F.count_if(F.col("flip") < 0).alias("lose_access"),
            F.round(F.max("shift"), 3).alias("largest_shift"),
        )
    )


def compute_required_marks(
    grades: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """For ranking rows with pending marks, compute the mark required in every pending subject to reach each target.

    A mark is pending if it is blank (null or 0) and the student is still enrolled in the subject.
    ``for_access`` targets the lowest average that grants access, and ``for_award`` the cohort's current
    scholarship cutoff. 0 means the target is already met; a value over 100 means it is unreachable.
    """
    is_pending = (F.zeroifnull("mark") == 0) & has_outcome("enrolled")
    pending_hours = F.when(is_pending, F.col("credit_hours")).alias("open_hours")
    marks = steps.select_eligible_marks(grades, rules).select("*", pending_hours)
    term_totals = steps.compute_term_totals(
        steps.aggregate_marks(marks, summed=["open_hours"]), summed=["open_hours"]
    )
    selected_cols = [
        *RANKING_KEY,
        series().alias("series"),
        "merit_avg",
        "access_score",
        "points",
        "divisor",
        "open_hours",
    ]
    averages = stage(steps.with_averages(term_totals, rules).select(selected_cols))
    lowest_award_levels = steps.compute_award_levels(averages, rules).where(
        F.col("merit_rank") == len(rules.pools)
    )
    cutoffs = lowest_award_levels.select(
        *rules.cohort, F.col("merit_avg").alias("last_paid_avg")
    )

    def required_mark(target_avg: Column | float, is_met: Column) -> Column:
        shortfall = (
            target_avg * F.col("divisor")
            - F.zeroifnull("points").cast("double") / MILLION
        )
        return F.when(is_met, 0.0).otherwise(
            F.greatest(shortfall / F.col("open_hours"), F.lit(0.0))
        )

    # Allow for half-up rounding: scores (a tenth of the average) round to two decimals, and averages to three.
    for_access = required_mark(
        10 * rules.lowest_passing_score - 0.05, F.col("access_score") >= rules.pass_mark
    )
    for_award = required_mark(
        F.col("last_paid_avg") - 0.0005, F.col("merit_avg") >= F.col("last_paid_avg")
    )
    pending_averages = averages.where(
        (F.col("open_hours") > 0) & (F.col("divisor") > 0)
    )
    return join_group_aggregates(
        pending_averages, cutoffs, rules.cohort, "left"
    ).select(
        *RANKING_KEY,
        "merit_avg",
        "open_hours",
        for_access.alias("for_access"),
        F.when(F.lit(bool(rules.pools)), for_award).alias("for_award"),
    )
