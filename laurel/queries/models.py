"""Model-fitting queries, tested on holdout accuracy or against a dense reference solution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laurel.models import editors, effects, forecasts, segments
from laurel.sources.datasets import read_changes, read_grades


def subject_difficulty_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit student ability and subject difficulty effects to make marks comparable across programmes."""
    return effects.compute_adjusted_marks(read_grades(spark, data_dir))


def missing_mark_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing marks, which lower averages, and predict holdout marks to measure accuracy."""
    return effects.estimate_missing_marks(read_grades(spark, data_dir))


def final_mark_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast final averages from first-term marks, so that students can be advised at mid-year."""
    return forecasts.forecast_final_marks(read_grades(spark, data_dir))


def failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict at mid-year the probability that a student fails a subject."""
    return forecasts.predict_failure_risk(read_grades(spark, data_dir))


def dropout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a first-year student drops out of the course."""
    return forecasts.predict_dropout_risk(read_grades(spark, data_dir))


def student_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students into five segments by coursework and exam profile, for targeted tutoring."""
    return segments.segment_students(read_grades(spark, data_dir))


def suspicious_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score editors for anomalous corrections, such as those that change scholarship awards."""
    return editors.score_editors(
        read_grades(spark, data_dir), read_changes(spark, data_dir)
    )
