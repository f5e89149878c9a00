"""Tukey's median polish: decompose each indicator's values into additive country and year effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.cells import evaluate_once
from yearbook.functions.measures import by_year, median_of_sorted
from yearbook.jobs import job
from yearbook.operators.impute import nullify_non_finite, filter_finite_cells
from yearbook.operators.quantiles import medians
from yearbook.operators.sizing import materialise_if_large, task_count
from yearbook.operators.skew import skew_join
from yearbook.schema import (
    OBSERVATION_KEY,
    INDICATOR_KEY,
    INDICATOR_YEAR_KEY,
    SERIES_KEY,
)
from yearbook.sources.scratch import (
    materialize,
    scratch_path,
    scratch_step,
    write_table,
)
from yearbook.sources.tables import Tables


def _with_country_effects(
    series: DataFrame, year_effects: DataFrame | None
) -> DataFrame:
    """Add each series' median residual as `country_effect`.

    No regrouping is needed because each series is a single row and its indicator's year effects are a single map.
    """
    if year_effects is None:
        residuals = F.col("cells.value")
    else:
        series = skew_join(series, year_effects, INDICATOR_KEY)
        residuals = F.transform(
            "cells", lambda cell: cell["value"] - F.col("by_year")[cell["year"]]
        )
    with_sorted_residuals = series.withColumn(
        "residuals", evaluate_once(F.sort_array(residuals))
    )
    return with_sorted_residuals.select(
        *SERIES_KEY,
        "cells",
        median_of_sorted(F.col("residuals")).alias("country_effect"),
    )


def _compute_year_effects(country_effects: DataFrame) -> DataFrame:
    """Return one row per indicator, with a `by_year` map from year to median residual."""
    cells = country_effects.select(*INDICATOR_KEY, "country_effect", F.inline("cells"))
    residuals = cells.select(
        *INDICATOR_YEAR_KEY,
        (F.col("value") - F.col("country_effect")).alias("residual"),
    )
    path = scratch_path(country_effects.sparkSession, "year-effects")
    with scratch_step(country_effects.sparkSession):
        effects = medians(
            materialise_if_large(residuals), INDICATOR_YEAR_KEY, "residual", "effect"
        )
        return write_table(
            effects.groupBy(*INDICATOR_KEY).agg(by_year("effect").alias("by_year")),
            path,
        )


def impute_median_polish(panel: DataFrame, iterations: int = 10) -> DataFrame:
    """Impute each gap as country effect plus year effect, after `iterations` rounds of country then year medians.

    A year with no observations has effect 0. A country with no observations gets the indicator's median country effect.
    """
    cells = F.collect_list(F.struct("year", "value")).alias("cells")
    series = materialize(
        filter_finite_cells(panel)
        .groupBy(*SERIES_KEY)
        .agg(cells)
        .repartition(task_count(panel), *SERIES_KEY)
    )
    country_effects = _with_country_effects(series, None)
    for _ in range(iterations - 1):
        country_effects = _with_country_effects(
            series, _compute_year_effects(country_effects)
        )
    year_effects = _compute_year_effects(country_effects)

    country_effects = materialize(country_effects.drop("cells"))
    median_effects = materialise_if_large(
        medians(country_effects, INDICATOR_KEY, "country_effect", "typical_effect")
    )
    gaps = skew_join(
        nullify_non_finite(panel)
        .filter(F.col("value").isNull())
        .select(*OBSERVATION_KEY),
        country_effects,
        SERIES_KEY,
        "left",
    )
    gaps = skew_join(
        gaps, year_effects.join(median_effects, INDICATOR_KEY), INDICATOR_KEY
    )
    country_effect = F.coalesce("country_effect", "typical_effect")
    year_effect = F.coalesce(F.col("by_year")[F.col("year")], F.lit(0.0))
    return gaps.select(
        *OBSERVATION_KEY,
        country_effect.alias("country_effect"),
        year_effect.alias("year_effect"),
        (country_effect + year_effect).alias("value"),
    )


@job
def median_polish_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute gaps with median polish, so that imputed values reflect both country level and year effects."""
    return impute_median_polish(Tables(spark, data_dir).panel)
