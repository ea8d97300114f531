"""Early-warning models trained on past years to predict final marks, failures and dropouts.

Each job builds one feature row per sample, fits a linear model to the samples before ``from_year`` and
scores the samples from that year on. Features use only data available at prediction time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laurel.functions.merit import is_usable, clamp_mark, usable
from laurel.functions.text import has_outcome
from laurel.operators.joins import join_group_aggregates
from laurel.scratch import stage, stage_with_metrics

_GRADE_ROW_KEY = ["row_id", "student_id", "subject_id"]
_COURSE_YEAR_KEY = ["student_id", "course_id", "year"]

# Just enough to keep the fit stable when features are collinear or perfectly separate the labels.
_REGULARIZATION = 1e-4


def forecast_final_marks(grades: DataFrame, from_year: int = 2025) -> DataFrame:
    """Predict the final average of each grade row from ``from_year`` on, using first-term marks only."""
    is_completed = has_outcome("passed", "failed") & is_usable("term1_avg")
    label = F.when(is_completed, usable("final_avg"))
    scoring_df, forecast = _fit_predict(
        *_build_mid_year_features(grades),
        label,
        _GRADE_ROW_KEY,
        from_year,
        is_chance=False,
    )
    return scoring_df.select(*_GRADE_ROW_KEY, clamp_mark(forecast).alias("forecast"))


def predict_failure_risk(grades: DataFrame, from_year: int = 2025) -> DataFrame:
    """Predict the failure probability of each grade row from ``from_year`` on, using first-term marks only."""
    label = F.when(has_outcome("passed", "failed"), has_outcome("failed"))
    scoring_df, risk = _fit_predict(
        *_build_mid_year_features(grades),
        label,
        _GRADE_ROW_KEY,
        from_year,
        is_chance=True,
    )
    return scoring_df.select(*_GRADE_ROW_KEY, risk.alias("risk"))


def predict_dropout_risk(grades: DataFrame, from_year: int = 2024) -> DataFrame:
    """Predict from one year's grades the probability that a first-series student has no row in the course next year."""
    mark = F.coalesce(usable("final_avg"), usable("term1_avg"))
    next_year = F.lead("year").over(
        Window.partitionBy("student_id", "course_id").orderBy("year")
    )
    course_years = (
        grades.where(~F.lit(0).isin(*map(F.col, _COURSE_YEAR_KEY)))
        .groupBy(_COURSE_YEAR_KEY)
        .agg(
            F.bool_or(F.col("class_code").startswith("1")).alias("first_series"),
            F.avg(mark).alias("mark"),
            F.avg(has_outcome("failed").cast("int")).alias("failed"),
            F.avg(has_outcome("withdrawn").cast("int")).alias("withdrawn"),
        )
        .withColumn("dropped_out", ~F.equal_null(next_year - 1, "year"))
        .where("first_series")
    )
    features = {
        "mean mark": F.col("mark"),
        "has no marks": F.isnull("mark"),
        "share failed": F.col("failed"),
        "share withdrawn": F.col("withdrawn"),
    }
    scoring_df, risk = _fit_predict(
        course_years,
        features,
        F.col("dropped_out"),
        _COURSE_YEAR_KEY,
        from_year,
        is_chance=True,
    )
    return scoring_df.select(*_COURSE_YEAR_KEY, risk.alias("risk"))


def _build_mid_year_features(grades: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Return enriched grades and row, subject and student features built from first-term marks up to each row's year."""
    coursework, exam, average = map(
        usable, ("term1_coursework", "term1_exam", "term1_avg")
    )
    term1_mark = F.col("own")
    enriched = grades.withColumn(
        "own", F.coalesce((coursework + exam) / 2, average, exam, coursework)
    )
    subject_means = stage(
        enriched.groupBy("subject_id", "year").agg(
            F.avg(term1_mark).alias("subject_mean")
        )
    )
    enriched = join_group_aggregates(enriched, subject_means, ["subject_id", "year"])

    cumulative_window = Window.partitionBy("student_id").orderBy("year")
    student_features = (
        enriched.where(F.col("student_id") != 0)
        .groupBy("student_id", "year")
        .agg(
            F.sum(term1_mark - F.col("subject_mean")).alias("lead"),
            F.count(term1_mark).alias("marks"),
        )
        .select(
            "student_id",
            "year",
            (F.col("lead") / (F.col("marks") + 1)).alias("recent_lead"),
            (
                F.sum("lead").over(cumulative_window)
                / (F.sum("marks").over(cumulative_window) + 1)
            ).alias("lasting_lead"),
        )
    )
    expected_mark = F.col("subject_mean") + F.zeroifnull("lasting_lead")
    features = {
        "own mark": F.coalesce(term1_mark, expected_mark),
        "nothing is known": F.isnull(expected_mark),
        "exam above coursework": exam - coursework,
        "average above its parts": average - term1_mark,
        "subject's mean": F.col("subject_mean"),
        "student's lead this year": F.col("recent_lead"),
        "student's lead so far": F.col("lasting_lead"),
    }
    return (
        join_group_aggregates(
            enriched, student_features, ["student_id", "year"], "left"
        ),
        features,
    )


def _fit_predict(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    key: Sequence[str],
    from_year: int,
    is_chance: bool,
) -> tuple[DataFrame, Column]:
    """Fit on the labelled rows before ``from_year`` and return the rows from that year on with a prediction column.

    Uses logistic regression if ``is_chance``, otherwise linear regression. Null features are filled with 0.
    If the labels are constant, the prediction is that value; if there are none, it is the midpoint of the scale.
    """
    is_past = F.col("year") < from_year
    feature_array = F.array(
        *[F.zeroifnull(feature.cast("double")) for feature in features.values()]
    )
    training_label = F.when(is_past, label.cast("double"))
    samples, label_stats = stage_with_metrics(
        df.select(
            *key,
            is_past.alias("is_past"),
            feature_array.alias("values"),
            training_label.alias("label"),
        ),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    scoring_df = samples.where(~F.col("is_past"))
    if label_stats["lowest"] == label_stats["highest"]:
        return scoring_df, F.coalesce(
            F.lit(label_stats["lowest"]), F.lit(0.5 if is_chance else 50.0)
        )

    estimator = (
        LogisticRegression(tol=1e-5) if is_chance else LinearRegression(solver="normal")
    )
    training_df = samples.dropna(subset="label").select(
        "label", array_to_vector("values").alias("features")
    )
    model = estimator.setRegParam(_REGULARIZATION).fit(training_df)
    terms = (
        float(weight) * F.col("values")[index]
        for index, weight in enumerate(model.coefficients.toArray())
    )
    linear_predictor = sum(terms, F.lit(model.intercept))
    return scoring_df, (
        1 / (1 + F.exp(-linear_predictor)) if is_chance else linear_predictor
    )
