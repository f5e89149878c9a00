"""Two-way fixed effects regression of outcomes on lagged spending, with country and year effects.

Demeaning by country removes the country effects (Frisch-Waugh-Lovell). The remaining system has one unknown
per calendar year, so Spark aggregates the normal equations and solves them exactly for each indicator pair.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.jobs import job
from yearbook.operators.catalog import filter_indicators
from yearbook.plans.spending import INDICATOR_PAIR_KEYS, join_spending_outcomes
from yearbook.sources.scratch import materialize
from yearbook.sources.tables import Tables

# The slope is undefined if the fixed effects leave at most this fraction of the spending sum of squares unexplained.
COLLINEARITY_TOLERANCE = 1e-9


def _aggregate_by_year(countries: DataFrame) -> DataFrame:
    x = F.col("spending") - F.col("mean_spending")
    y = F.col("outcome") - F.col("mean_outcome")
    return (
        countries.select("*", F.inline("observations"))
        .groupBy(*INDICATOR_PAIR_KEYS, "year")
        .agg(
            F.count("*").alias("observations"),
            F.count_if(F.col("year") == F.col("first_year")).alias("newcomers"),
            F.sum(x).alias("x"),
            F.sum(y).alias("y"),
            F.sum(x * x).alias("xx"),
            F.sum(x * y).alias("xy"),
            F.sum(F.col("spending") ** 2).alias("raw_xx"),
        )
    )


def _compute_year_overlaps(countries: DataFrame) -> DataFrame:
    """For each pair of years, count the countries observed in both, each weighted by 1 / its number of years."""

    def compute_batch_overlaps(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair_key, group in batch.groupby(INDICATOR_PAIR_KEYS):
                year_counts = group["years"].map(len).to_numpy()
                years, year_indices = np.unique(
                    np.concatenate(group["years"].to_numpy()), return_inverse=True
                )
                incidence = np.zeros((len(group), len(years)))
                incidence[
                    np.repeat(np.arange(len(group)), year_counts), year_indices
                ] = 1
                overlap = (incidence.T / year_counts) @ incidence
                rows, cols = np.nonzero(overlap)
                entries = {
                    "year": years[rows],
                    "other_year": years[cols],
                    "overlap": overlap[rows, cols],
                }
                yield pd.DataFrame(
                    {**dict(zip(INDICATOR_PAIR_KEYS, pair_key)), **entries}
                )

    schema = "spending_code string, outcome_code string, year bigint, other_year bigint, overlap double"
    partial_sums = countries.select(
        *INDICATOR_PAIR_KEYS, F.col("observations.year").alias("years")
    ).mapInPandas(compute_batch_overlaps, schema)
    return partial_sums.groupBy(*INDICATOR_PAIR_KEYS, "year", "other_year").agg(
        F.sum("overlap").alias("overlap")
    )


def fit_fixed_effects(panel: DataFrame, specs: DataFrame, lag: int = 3) -> DataFrame:
    """Estimate the slope of the outcome on spending lagged by `lag` years, for each indicator pair."""

    def solve_normal_equations(
        pair_key: tuple, sums: pd.DataFrame, overlaps: pd.DataFrame
    ) -> pd.DataFrame:
        sums = sums.sort_values("year")
        overlap = overlaps.pivot(
            index="year", columns="other_year", values="overlap"
        ).fillna(0)
        gram_matrix = np.diag(sums["observations"]) - overlap.to_numpy()
        eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
        # Each connected component of years has one zero eigenvalue, whose direction the country effects absorb.
        is_nonzero = eigenvalues > 1e-11 * sums["observations"].max()
        x, y = (eigenvectors[:, is_nonzero].T @ sums[name].to_numpy() for name in "xy")
        xx = sums["xx"].sum() - x @ (x / eigenvalues[is_nonzero])
        xy = sums["xy"].sum() - x @ (y / eigenvalues[is_nonzero])
        slope = xy / xx if xx > COLLINEARITY_TOLERANCE * sums["raw_xx"].sum() else None
        return pd.DataFrame(
            [(*pair_key, sums["observations"].sum(), sums["newcomers"].sum(), slope)]
        )

    countries = materialize(
        join_spending_outcomes(panel, specs, [lag])
        .groupBy(*INDICATOR_PAIR_KEYS, "country_name")
        .agg(
            F.min("year").alias("first_year"),
            F.avg("spending").alias("mean_spending"),
            F.avg("outcome").alias("mean_outcome"),
            F.collect_list(F.struct("year", "spending", "outcome")).alias(
                "observations"
            ),
        )
    )
    equations = (
        _aggregate_by_year(countries)
        .groupBy(*INDICATOR_PAIR_KEYS)
        .cogroup(_compute_year_overlaps(countries).groupBy(*INDICATOR_PAIR_KEYS))
    )
    schema = "spending_code string, outcome_code string, observations bigint, countries bigint, slope double"
    return equations.applyInPandas(solve_normal_equations, schema)


@job
def spending_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress outcomes on lagged spending, controlling for country and year fixed effects."""
    tables = Tables(spark, data_dir)
    return fit_fixed_effects(
        filter_indicators(tables.panel, tables.catalog), tables.specs
    )
