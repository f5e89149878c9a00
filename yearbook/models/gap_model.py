"""Impute gaps with a weighted blend of four simple estimates, fitted per indicator and gap type.

Each training value is predicted from its neighbours as if it were missing, and the blend with the lowest
absolute error is selected. Using absolute error makes the fit robust to values reported in the wrong unit.
"""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearbook.functions.measures import dot, finite_or_null
from yearbook.jobs import job
from yearbook.operators.impute import nullify_non_finite
from yearbook.operators.quantiles import medians
from yearbook.operators.sizing import materialise_if_large
from yearbook.operators.skew import skew_join
from yearbook.schema import OBSERVATION_KEY, INDICATOR_KEY, SERIES_KEY
from yearbook.sources.scratch import materialize
from yearbook.sources.tables import Tables

ESTIMATES = ("line", "trend", "calmer", "series_median")

# All weight combinations that sum to 1 in steps of 0.25. The first, linear interpolation only, is the default.
CANDIDATE_WEIGHTS = [
    [quarters / 4 for quarters in blend]
    for blend in itertools.product(range(4, -1, -1), repeat=len(ESTIMATES))
    if sum(blend) == 4
]

# Gap types with fewer training examples than this use the default weights.
MIN_EXAMPLES = 10


def _linear_estimate(near: Column, far: Column) -> Column:
    """Linearly interpolate or extrapolate from two known points to the row's year."""
    slope = (far["value"] - near["value"]) / (far["year"] - near["year"])
    return near["value"] + slope * (F.col("year") - near["year"])


def _with_estimates(cells: DataFrame) -> DataFrame:
    """Add each cell's `ESTIMATES`, computed from the surrounding `known` values, and its gap type (`kind`)."""
    year_window = Window.partitionBy(*SERIES_KEY).orderBy("year")

    def nearest_known(window_func: str, value_expr: str) -> Column:
        return F.expr(
            f"{window_func}(if(known IS NULL, NULL, {value_expr})) IGNORE NULLS"
        ).over(year_window)

    point_expr = "struct(year, known AS value)"
    median = F.percentile("known", 0.5).over(
        year_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    cells = cells.withColumns(
        {
            "left": nearest_known("lag", point_expr),
            "right": nearest_known("lead", point_expr),
            "series_median": median,
        }
    )
    cells = cells.withColumns(
        {
            "far_left": nearest_known("lag", "left"),
            "far_right": nearest_known("lead", "right"),
        }
    )

    left, right, far_left, far_right = map(
        F.col, ("left", "right", "far_left", "far_right")
    )
    near_value = F.coalesce(left, right)["value"]
    other_value = F.coalesce(F.nvl2(left, right, far_right), far_left)["value"]
    forward = _linear_estimate(left, far_left)
    backward = _linear_estimate(right, far_right)
    is_other_closer_to_median = F.abs(other_value - F.col("series_median")) < F.abs(
        near_value - F.col("series_median")
    )
    has_jump = F.abs(near_value - other_value) > 0.5 * F.greatest(
        F.abs(near_value), F.abs(other_value)
    )
    gap_position = (
        F.when(left.isNull(), "start").when(right.isNull(), "end").otherwise("inside")
    )
    return cells.select(
        *OBSERVATION_KEY,
        "actual",
        "known",
        F.concat_ws(" ", gap_position, F.when(has_jump, "at a jump")).alias("kind"),
        F.coalesce(_linear_estimate(left, right), near_value).alias("line"),
        F.coalesce((forward + backward) / 2, forward, backward, near_value).alias(
            "trend"
        ),
        F.when(is_other_closer_to_median, other_value)
        .otherwise(near_value)
        .alias("calmer"),
        "series_median",
    )


def _fit_blend_weights(cells: DataFrame) -> DataFrame:
    """Grid search for the `weights` with the lowest absolute error per indicator and gap type."""
    blend_exprs = (
        " + ".join(
            f"{weight}D * {name}" for weight, name in zip(blend, ESTIMATES) if weight
        )
        for blend in CANDIDATE_WEIGHTS
    )
    errors = F.expr(
        f"array({', '.join(f'sum(abs({estimate} - known))' for estimate in blend_exprs)})"
    )
    scores = (
        cells.dropna(subset=["known", "line"])
        .groupBy(*INDICATOR_KEY, "kind")
        .agg(errors.alias("errors"), F.count("*").alias("examples"))
        .filter(F.col("examples") >= MIN_EXAMPLES)
    )
    # Break near ties in favour of the earlier candidate, so that summation order cannot change the model.
    is_best = F.transform(
        "errors", lambda error: error <= F.array_min("errors") * (1 + 1e-9)
    )
    weights = F.from_json(F.lit(str(CANDIDATE_WEIGHTS)), "array<array<double>>")[
        F.array_position(is_best, True) - 1
    ]
    return materialize(scores.select(*INDICATOR_KEY, "kind", weights.alias("weights")))


def predict_gaps(panel: DataFrame, is_held_out: Column) -> DataFrame:
    """Predict missing and held-out values. Held-out values are excluded from all estimates.

    `actual` is the held-out value. `baseline` is the series median, falling back to the indicator median.
    """
    value = F.col("value")
    cells = nullify_non_finite(panel).select(
        *OBSERVATION_KEY,
        F.when(is_held_out, value).alias("actual"),
        F.when(~is_held_out, value).alias("known"),
    )
    indicator_medians = materialise_if_large(
        medians(
            cells.dropna(subset="known"), INDICATOR_KEY, "known", "indicator_median"
        )
    )
    cells = materialize(_with_estimates(cells))

    targets = skew_join(
        cells.filter(F.col("known").isNull()), indicator_medians, INDICATOR_KEY
    )
    targets = skew_join(
        targets, _fit_blend_weights(cells), [*INDICATOR_KEY, "kind"], "left"
    )
    baseline = F.coalesce("series_median", "indicator_median")
    prediction = finite_or_null(
        dot(F.array(*ESTIMATES), F.coalesce("weights", F.lit(CANDIDATE_WEIGHTS[0])))
    )
    return targets.select(
        *OBSERVATION_KEY,
        "actual",
        baseline.alias("baseline"),
        F.coalesce(prediction, baseline).alias("predicted"),
    )


@job
def learned_gap_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute gaps with a fitted model, holding out 10% of values for comparison with a series median baseline."""
    is_held_out = (F.col("year") + F.length("country_name")) % 10 == 0
    return predict_gaps(Tables(spark, data_dir).panel, is_held_out)
