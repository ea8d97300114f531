"""Ridge regression model of marks as a global mean plus a student effect plus a subject effect.

Given the subject effects, each student's effect has a closed form. Eliminating the student effects leaves a
linear system with one unknown per subject, regardless of the number of students.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.analytics.subjects import filter_valid_ids
from laurel.functions.merit import is_usable, clamp_mark
from laurel.operators.baskets import find_co_occurrences
from laurel.operators.joins import join_group_aggregates
from laurel.operators.ranking import select_eligible_marks
from laurel.rules import DEFAULT_RULES, MeritRules
from laurel.scratch import drop_staged, stage, stage_with_metrics

# Convergence threshold, in mark points, for the largest absolute preconditioned residual (residual / diagonal).
TOLERANCE = 1e-8
MAX_STEPS = 1000


@dataclass(frozen=True)
class Effects:
    """A fitted model. ``students`` and ``subjects`` hold an id, a ``marks`` count, ``mean_mark`` and ``effect``."""

    mean: float
    students: DataFrame
    subjects: DataFrame


def fit_effects(
    marks: DataFrame, penalty: float, max_steps: int = MAX_STEPS
) -> Effects:
    """Fit the effects by minimizing the squared error on ``mark`` plus ``penalty`` times the sum of squared effects."""
    mark_stats = [
        F.sum("marks").alias("marks"),
        (F.sum("total") / F.sum("marks")).alias("mean_mark"),
    ]
    totals, metrics = stage_with_metrics(
        marks.groupBy("student_id", "subject_id").agg(
            F.count("*").alias("marks"), F.sum("mark").alias("total")
        ),
        mean=F.sum("total") / F.sum("marks"),
    )
    mean = metrics["mean"] or 0.0
    centered_total = F.col("total") - mean * F.col("marks")
    weight = F.sum("marks") + penalty

    # Estimate student effects with subject effects at zero. The residuals form the subject system's right-hand side.
    initial_effects = totals.groupBy("student_id").agg(
        weight.alias("weight"), (F.sum(centered_total) / weight).alias("effect")
    )
    edges = join_group_aggregates(totals, initial_effects, ["student_id"]).withColumn(
        "value", F.col("marks") / F.sqrt("weight")
    )
    equations = stage(
        edges.groupBy("subject_id").agg(
            *mark_stats,
            weight.alias("weight"),
            (weight - F.sum(F.col("value") ** 2)).alias("diagonal"),
            F.sum(centered_total - F.col("marks") * F.col("effect")).alias("target"),
        )
    )
    # The off-diagonal coupling of two subjects is the dot product of their edge values over shared students.
    pairs = find_co_occurrences(
        edges.select("student_id", "subject_id", "value")
    ).groupBy("subject_a", "subject_b")
    couplings = stage(
        pairs.agg(F.sum(F.col("value_a") * F.col("value_b")).alias("coupling"))
    )
    subject_effects = _solve_conjugate_gradient(equations, couplings, max_steps)
    drop_staged(couplings)

    student_effect = (
        F.sum(centered_total - F.col("marks") * F.col("effect")) / weight
    ).alias("effect")
    students = (
        totals.join(subject_effects, "subject_id")
        .groupBy("student_id")
        .agg(*mark_stats, student_effect)
    )
    subjects = equations.join(subject_effects, "subject_id").select(
        "subject_id", "marks", "mean_mark", "effect"
    )
    return Effects(mean, students, subjects)


def _solve_conjugate_gradient(
    equations: DataFrame, couplings: DataFrame, max_steps: int
) -> DataFrame:
    """Solve with Jacobi-preconditioned conjugate gradient. Only a few aggregates per iteration reach the driver."""
    matrix = couplings.toDF("subject_id", "other", "coupling").union(
        couplings.select("subject_b", "subject_a", "coupling")
    )
    residual, direction, product, diagonal = map(
        F.col, ("residual", "direction", "product", "diagonal")
    )
    state = equations.selectExpr(
        "subject_id",
        "diagonal",
        "0D effect",
        "target residual",
        "target / diagonal direction",
    )
    staged = state
    for _ in range(max_steps):
        off_diagonal = matrix.join(
            state.selectExpr("subject_id other", "direction"), "other"
        )
        terms = state.withColumn("product", diagonal * direction).unionByName(
            off_diagonal.selectExpr("subject_id", "-coupling * direction product"),
            allowMissingColumns=True,
        )
        previous_staged = staged
        staged, metrics = stage_with_metrics(
            terms.groupBy("subject_id").agg(
                *[F.sum(name).alias(name) for name in terms.columns[1:]]
            ),
            error=F.max(F.abs(residual / diagonal)),
            curvature=F.sum(direction * product),
            size=F.sum(residual * residual / diagonal),
            overlap=F.sum(residual * product / diagonal),
            reach=F.sum(product * product / diagonal),
        )
        drop_staged(previous_staged)
        if (metrics["error"] or 0) < TOLERANCE:
            return staged.select("subject_id", "effect")
        alpha = metrics["size"] / metrics["curvature"]
        # Ratio of the next to the current squared preconditioned residual norm, expanded to avoid another pass.
        beta = (
            1
            + alpha
            * (alpha * metrics["reach"] - 2 * metrics["overlap"])
            / metrics["size"]
        )
        state = (
            staged.withColumns(
                {
                    "effect": F.col("effect") + alpha * direction,
                    "residual": residual - alpha * product,
                }
            )
            .withColumn("direction", residual / diagonal + beta * direction)
            .drop("product")
        )
    raise ArithmeticError(f"The subject effects did not converge in {max_steps} steps")


def compute_adjusted_marks(
    grades: DataFrame, penalty: float = 5.0, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each student's mark in an average subject and each subject's mark for an average student."""
    model = fit_effects(
        filter_valid_ids(select_eligible_marks(grades, rules)).where(is_usable("mark")),
        penalty,
    )
    students, subjects = (
        effects.select(
            F.lit(kind).alias("kind"),
            F.col(f"{kind}_id").alias("entity_id"),
            "marks",
            "mean_mark",
            (model.mean + F.col("effect")).alias("adjusted_mark"),
        )
        for kind, effects in (("student", model.students), ("subject", model.subjects))
    )
    return students.union(subjects)


def estimate_missing_marks(
    grades: DataFrame,
    check_every: int = 10,
    penalty: float = 1.0,
    rules: MeritRules = DEFAULT_RULES,
) -> DataFrame:
    """Impute eligible marks that are null or 0 from the fitted student and subject effects.

    Usable marks whose row id is a multiple of ``check_every`` are held out of the fit and estimated too,
    as ``check`` rows, so that the accuracy of the estimates can be measured.
    """
    mark = F.col("mark")
    is_holdout = F.col("row_id") % check_every == 0
    kind = F.when(mark.isNull() | (mark == 0), "blank").when(
        is_usable("mark") & is_holdout, "check"
    )
    eligible_marks = select_eligible_marks(grades, rules).withColumn("kind", kind)
    model = fit_effects(eligible_marks.where(is_usable("mark") & ~is_holdout), penalty)

    estimate = model.mean + F.zeroifnull("ability") + F.zeroifnull("ease")
    student_effects = model.students.where(F.col("student_id") != 0).select(
        "student_id", F.col("effect").alias("ability")
    )
    return (
        join_group_aggregates(
            eligible_marks.dropna(subset="kind"),
            student_effects,
            ["student_id"],
            "left",
        )
        .join(
            model.subjects.select("subject_id", F.col("effect").alias("ease")),
            "subject_id",
            "left",
        )
        .select(
            "row_id",
            "student_id",
            "subject_id",
            "kind",
            clamp_mark(estimate).alias("estimate"),
        )
    )
