"""Detect ranked marks that are inconsistent with their components, and measure the impact of repairing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.analytics.corrections import compare_editions
from laurel.functions.merit import clamp_mark, usable
from laurel.operators import ranking as steps
from laurel.operators.joins import split_by_candidate_keys
from laurel.rules import DEFAULT_RULES, MeritRules
from laurel.schema import RANKING_KEY

# How far an average may fall outside the range of its components, to allow for rounding and teacher discretion.
MARK_TOLERANCE = 1.0


def with_proposed_repairs(
    grades: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Return eligible rows, flagging inconsistent marks as ``contradicted`` with a ``defect`` and ``proposed_mark``.

    Regardless of a school's weights, a first-semester average lies between coursework and exam, and a final
    average between the partial average and the resit, if any. If shifting the decimal point brings a mark into
    range, the shifted value is proposed; otherwise the midpoint of its components is. Proposals are clamped to 0-100.
    """
    mark, lower_bound, upper_bound = map(F.col, ("mark", "lowest", "highest"))
    is_first_semester = F.col("semester") == 1
    partial_avg = usable("partial_avg")
    base_mark = F.when(is_first_semester, usable("term1_coursework")).otherwise(
        partial_avg
    )
    exam_mark = F.when(is_first_semester, usable("term1_exam")).otherwise(
        F.coalesce(usable("final_exam"), partial_avg)
    )

    def is_in_range(candidate: Column) -> Column:
        return candidate.between(
            lower_bound - MARK_TOLERANCE, upper_bound + MARK_TOLERANCE
        )

    defect = (
        F.when(mark.isNull() | (mark == 0), "blank")
        .when(is_in_range(mark * 10), "scale_of_ten")
        .when(is_in_range(mark / 10), "lost_point")
        .otherwise("unexplained")
    )
    proposed_mark = (
        F.when(F.col("defect") == "scale_of_ten", mark * 10)
        .when(F.col("defect") == "lost_point", mark / 10)
        .otherwise((lower_bound + upper_bound) / 2)
    )
    return (
        steps.select_eligible_marks(grades, rules)
        .withColumns(
            {
                "lowest": F.least(base_mark, exam_mark),
                "highest": F.greatest(base_mark, exam_mark),
            }
        )
        .withColumn(
            "contradicted",
            (base_mark + exam_mark).isNotNull() & (mark.isNull() | ~is_in_range(mark)),
        )
        .withColumn("defect", F.when(F.col("contradicted"), defect))
        .withColumn(
            "proposed_mark",
            F.when(F.col("contradicted"), F.round(clamp_mark(proposed_mark), 6)),
        )
    )


def propose_repairs(grades: DataFrame, rules: MeritRules = DEFAULT_RULES) -> DataFrame:
    """Return the marks flagged by `with_proposed_repairs`, for the registry to check against its records."""
    output_columns = [
        "row_id",
        "student_id",
        "subject_id",
        "mark",
        "lowest",
        "highest",
        "defect",
        "proposed_mark",
    ]
    return (
        with_proposed_repairs(grades, rules)
        .where("contradicted")
        .select(output_columns)
    )


def compute_repair_impact(
    grades: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Return ranking rows whose scholarship or access would change if every proposed repair were applied."""
    checked = steps.with_class_key(with_proposed_repairs(grades, rules))
    maybe_affected, unaffected = split_by_candidate_keys(
        checked, checked.where("contradicted"), steps.NORMALIZED_ENROLMENT_KEY
    )
    per_edition = maybe_affected.select(
        *RANKING_KEY,
        "credit_hours",
        F.posexplode(F.array("mark", F.coalesce("proposed_mark", "mark"))).alias(
            "edition", "mark"
        ),
    )
    marks = per_edition.unionByName(
        unaffected.select(*RANKING_KEY, "credit_hours", "mark"),
        allowMissingColumns=True,
    )
    return compare_editions(
        steps.aggregate_marks(marks, [*RANKING_KEY, "edition"]), rules
    )
