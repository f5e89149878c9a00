"""Predict stagnation with logistic regression on each series' recent growth.

All features are categorical, so Spark first counts the training periods by feature values and label. The fit then
iterates over those weighted rows instead of the full panel.
"""

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearbook.functions.measures import percent_change
from yearbook.jobs import job
from yearbook.operators.impute import filter_finite_cells
from yearbook.schema import OBSERVATION_KEY, INDICATOR_KEY, SERIES_KEY
from yearbook.sources.scratch import materialize
from yearbook.sources.tables import Tables

log = logging.getLogger(__name__)

# A series has stalled if it grew by at most this percentage over the period.
STALL_PERCENT = 1.0

# Lookback windows for past growth, in years, and the growth rate bucket boundaries, in percent per year.
LOOK_BACKS = (2, 5, 12)
PACE_LIMITS = (-2.0, -0.7, -1e-9, 0.0, 0.3, 0.7, 1.5, 3.0, 8.0)

# L2 (ridge) penalty, expressed as an equivalent number of training periods. It only matters for rare categories.
PRIOR_PERIODS = 5.0

# The fit converges when the relative change in loss falls below this tolerance. Hitting the limit logs a warning.
FIT_TOLERANCE = 1e-8
MAX_FIT_STEPS = 5000

_PACES = [f"pace_{years}" for years in LOOK_BACKS]


def _build_period_features(panel: DataFrame, horizon: int) -> DataFrame:
    """Build bucketed past growth features and the forward-looking `stalled` label for each non-zero observation."""
    year_window = Window.partitionBy(*SERIES_KEY).orderBy("year")

    def annual_growth_rate(years: int) -> Column:
        lookback_window = year_window.rangeBetween(-years, -1)
        growth = percent_change(F.first("value").over(lookback_window), F.col("value"))
        return growth / (F.col("year") - F.first("year").over(lookback_window))

    future_value = F.first("value").over(year_window.rangeBetween(horizon, horizon))
    periods = filter_finite_cells(panel).select(
        *OBSERVATION_KEY,
        "value",
        (percent_change(F.col("value"), future_value) <= STALL_PERCENT).alias(
            "stalled"
        ),
        *(
            annual_growth_rate(years).alias(name)
            for years, name in zip(LOOK_BACKS, _PACES)
        ),
    )
    buckets = {
        name: sum((F.col(name) > boundary).cast("int") for boundary in PACE_LIMITS)
        for name in _PACES
    }
    return periods.filter(F.col("value") != 0).withColumns(buckets).fillna(-1, _PACES)


def _feature_terms() -> dict[str, Column]:
    """Build terms for the indicator, each growth bucket, and each indicator-by-bucket interaction.

    Interactions are included because trends persist for some indicators and revert for others.
    """
    groups = [
        INDICATOR_KEY,
        *([name] for name in _PACES),
        *([*INDICATOR_KEY, name] for name in _PACES),
    ]
    return {f"term_{'_'.join(group)}": F.concat_ws(":", *group) for group in groups}


def predict_stagnation(
    panel: DataFrame, base_year: int = 2010, horizon: int = 5
) -> DataFrame:
    """Return each series' predicted `risk` of stalling in the `horizon` years after `base_year`, and the outcome.

    The model is trained only on periods that end by `base_year`, so later values cannot leak into the predictions.
    """
    periods = materialize(_build_period_features(panel, horizon))
    training_periods = periods.filter(F.col("year") + horizon <= base_year).dropna(
        subset="stalled"
    )
    counts = training_periods.groupBy(
        *INDICATOR_KEY, *_PACES, F.col("stalled").cast("double").alias("label")
    ).count()
    counts = materialize(counts.sortWithinPartitions(*counts.columns))
    total_count, stalled_count = (
        counts.agg(F.sum("count"), F.sum(F.col("count") * F.col("label")))
        .fillna(0)
        .first()
    )

    scoring_periods = periods.filter(F.col("year") == base_year)
    if 0 < stalled_count < total_count:
        hasher = FeatureHasher(
            inputCols=list(_feature_terms()), outputCol="features", numFeatures=2**15
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=PRIOR_PERIODS / total_count,
            standardization=False,
            tol=FIT_TOLERANCE,
            maxIter=MAX_FIT_STEPS,
        )
        model = Pipeline(stages=[hasher, regression]).fit(
            counts.withColumns(_feature_terms())
        )
        if model.stages[-1].summary.totalIterations >= MAX_FIT_STEPS:
            log.warning(
                "The stagnation model has not settled after %d steps", MAX_FIT_STEPS
            )
        scoring_periods = model.transform(scoring_periods.withColumns(_feature_terms()))
        risk = vector_to_array(F.col("probability"))[1]
    else:
        risk = F.lit((stalled_count + 1) / (total_count + 2))
    return scoring_periods.select(
        *SERIES_KEY, F.col("value").alias("base_value"), "stalled", risk.alias("risk")
    )


@job
def stagnation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, as of 2010, each series' risk of stagnating or declining by 2015, alongside the actual outcome."""
    return predict_stagnation(Tables(spark, data_dir).panel)
