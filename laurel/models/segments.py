"""Student clustering by coursework and exam performance."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.functions.merit import is_usable
from laurel.scratch import stage_with_metrics

PROFILE_FEATURES = {
    "coursework1": "term1_coursework",
    "exam1": "term1_exam",
    "coursework2": "term2_coursework",
    "exam2": "term2_exam",
}


def segment_students(grades: DataFrame, segments: int = 5, seed: int = 0) -> DataFrame:
    """Assign each student a k-means ``segment`` from their mean `PROFILE_FEATURES` over rows with all four usable."""
    profiles, metrics = stage_with_metrics(
        grades.where(
            reduce(
                and_,
                map(is_usable, PROFILE_FEATURES.values()),
                F.col("student_id") != 0,
            )
        )
        .groupBy("student_id")
        .agg(
            *[
                F.avg(mark_column).alias(name)
                for name, mark_column in PROFILE_FEATURES.items()
            ]
        ),
        vary=F.min(F.array(*PROFILE_FEATURES)) != F.max(F.array(*PROFILE_FEATURES)),
    )
    if not metrics["vary"]:
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*PROFILE_FEATURES))
    )
    # K-means converges once no centroid moves by more than 0.05 mark points.
    model = KMeans(
        k=segments, seed=seed, tol=0.05, maxIter=100, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
