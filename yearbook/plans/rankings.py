"""Rankings of a stored panel. Unless noted otherwise, they use finite values only and rank ties as 1, 1, 3."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearbook.functions.measures import percent_change
from yearbook.jobs import job
from yearbook.operators import growth
from yearbook.operators.catalog import Catalog, filter_indicators
from yearbook.operators.impute import (
    OBSERVED,
    ORIGIN,
    drop_unfilled,
    impute_panel,
    filter_finite_cells,
)
from yearbook.operators.ordering import with_rank, with_cume_dist
from yearbook.operators.quantiles import medians
from yearbook.operators.sizing import materialise_if_large
from yearbook.operators.skew import skew_join
from yearbook.schema import (
    OBSERVATION_KEY,
    FIRST_VALUE,
    FIRST_YEAR,
    PERCENT_GROWTH,
    INDICATOR_KEY,
    INDICATOR_YEAR_KEY,
    LAST_VALUE,
    LAST_YEAR,
    SERIES_KEY,
)
from yearbook.sources.tables import Tables


def _direction_adjusted_value(value: Column) -> Column:
    """Negate the value if lower is better. Indicators without a direction default to higher is better."""
    return F.when(~F.col("higher_is_better"), -value).otherwise(value)


def rank_over_period(
    panel: DataFrame, start_year: int = 2010, end_year: int = 2015
) -> DataFrame:
    """Rank growth between two given years, so that series of different lengths are comparable.

    Missing values in those years are imputed first, using the series' full history and all countries.
    """
    series = (
        drop_unfilled(impute_panel(panel, [start_year, end_year]))
        .groupBy(*SERIES_KEY)
        .agg(
            F.max(F.when(F.col("year") == start_year, F.col("value"))).alias(
                "start_value"
            ),
            F.max(F.when(F.col("year") == end_year, F.col("value"))).alias("end_value"),
            F.count_if(F.col(ORIGIN) != OBSERVED).alias("filled_endpoints"),
        )
        .dropna(subset=["start_value", "end_value"])
        .withColumn(
            "growth_percent", percent_change(F.col("start_value"), F.col("end_value"))
        )
    )
    ranked = with_rank(series, INDICATOR_KEY, F.col("growth_percent"), "growth_rank")
    return ranked.select(
        *SERIES_KEY,
        "start_value",
        "end_value",
        "growth_percent",
        "growth_rank",
        "filled_endpoints",
    )


def rank_annual_growth(panel: DataFrame) -> DataFrame:
    """Rank by compound annual growth rate (CAGR), which is defined only for positive endpoints in different years.

    Ranks use six decimals, so that equal rates over different spans tie despite floating-point error in the root.
    """
    span = F.col(LAST_YEAR) - F.col(FIRST_YEAR)
    first = F.col(FIRST_VALUE)
    last = F.col(LAST_VALUE)
    rate = F.when(
        (span > 0) & (first > 0) & (last > 0), (F.pow(last / first, 1 / span) - 1) * 100
    )
    rates = growth.compute_series_growth(panel).select(
        *SERIES_KEY, span.alias("span_years"), rate.alias("annual_percent")
    )
    return with_rank(rates, INDICATOR_KEY, F.round("annual_percent", 6), "annual_rank")


def rank_rolling_growth(panel: DataFrame, window_years: int = 5) -> DataFrame:
    """Rank growth over every period of exactly `window_years` years that has a value at both endpoints."""
    start_year_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("year")
        .rangeBetween(-window_years, -window_years)
    )
    periods = (
        filter_finite_cells(panel)
        .withColumn("first", F.max("value").over(start_year_window))
        .filter("first IS NOT NULL")
    )
    growth_percent = percent_change(F.col("first"), F.col("value"))
    periods = periods.select(
        *SERIES_KEY,
        F.col("year").alias("end_year"),
        growth_percent.alias("growth_percent"),
    )
    return with_rank(
        periods,
        [*INDICATOR_KEY, "end_year"],
        F.col("growth_percent"),
        "growth_rank",
        "ranked_countries",
    )


def rank_within_regions(panel: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rank growth globally and within each region, and add the region's median growth."""
    series = growth.compute_series_growth(panel).select(
        *SERIES_KEY, F.col(PERCENT_GROWTH).alias("growth_percent")
    )
    with_region = materialise_if_large(
        skew_join(
            series,
            profiles.select("country_name", "region_name"),
            ["country_name"],
            "left",
        )
    )
    with_region = with_region.withColumn(
        "regional", F.when(F.col("region_name").isNotNull(), F.col("growth_percent"))
    )
    region_key = [*INDICATOR_KEY, "region_name"]
    ranked = with_rank(
        with_region, INDICATOR_KEY, F.col("growth_percent"), "global_rank"
    )
    ranked = with_rank(ranked, region_key, F.col("regional"), "region_rank")
    ranked = skew_join(
        ranked,
        materialise_if_large(
            medians(with_region, region_key, "regional", "region_median")
        ),
        region_key,
        "left",
    )
    return ranked.select(
        *SERIES_KEY,
        "region_name",
        "growth_percent",
        "global_rank",
        "region_rank",
        "region_median",
    )


def _with_level_ranks(panel: DataFrame, specs: DataFrame) -> DataFrame:
    observations = skew_join(
        filter_finite_cells(panel),
        specs.select(*INDICATOR_KEY, "higher_is_better"),
        INDICATOR_KEY,
        "left",
    )
    return with_rank(
        observations,
        INDICATOR_YEAR_KEY,
        _direction_adjusted_value(F.col("value")),
        "level_rank",
        count="countries",
    )


def rank_levels(panel: DataFrame, specs: DataFrame) -> DataFrame:
    """Rank each year's values, best first, and add the places gained since the previous calendar year."""
    ranked = _with_level_ranks(panel, specs)
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    is_consecutive_year = F.lag("year").over(series_window) + 1 == F.col("year")
    places_gained = F.when(
        is_consecutive_year,
        F.lag("level_rank").over(series_window) - F.col("level_rank"),
    )
    return ranked.select(
        *OBSERVATION_KEY,
        "value",
        "level_rank",
        "countries",
        places_gained.alias("places_gained"),
    )


def measure_mobility(
    panel: DataFrame, specs: DataFrame, horizon_years: int = 10, num_tiers: int = 5
) -> DataFrame:
    """Count country transitions between ranking tiers over `horizon_years` years, per indicator.

    Tier 1 is the best. `share` is the fraction of the `moves` starting in `from_tier` that end in `to_tier`.
    """
    tier = F.floor((F.col("level_rank") - 1) * num_tiers / F.col("countries")) + 1
    end_year_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("year")
        .rangeBetween(horizon_years, horizon_years)
    )
    transitions = (
        _with_level_ranks(panel, specs)
        .select(*OBSERVATION_KEY, tier.alias("from_tier"))
        .withColumn("to_tier", F.max("from_tier").over(end_year_window))
        .dropna(subset="to_tier")
        .groupBy(*INDICATOR_KEY, "from_tier", "to_tier")
        .agg(F.count("*").alias("moves"))
    )
    return transitions.withColumn(
        "share",
        F.col("moves")
        / F.sum("moves").over(Window.partitionBy(*INDICATOR_KEY, "from_tier")),
    )


def score_countries(panel: DataFrame, catalog: Catalog, specs: DataFrame) -> DataFrame:
    """Average each country's level and progress scores over the indicators that have a direction.

    Each score is a cumulative distribution value: the fraction of the indicator's series that are equal or worse.
    """
    directions = specs.select(*INDICATOR_KEY, "higher_is_better").dropna()
    series = skew_join(
        growth.compute_series_growth(filter_indicators(panel, catalog)),
        directions,
        INDICATOR_KEY,
    ).select(
        *SERIES_KEY,
        _direction_adjusted_value(F.col(LAST_VALUE)).alias("level"),
        _direction_adjusted_value(F.col(LAST_VALUE) - F.col(FIRST_VALUE)).alias(
            "progress"
        ),
    )
    for measure in ("level", "progress"):
        series = with_cume_dist(
            series, INDICATOR_KEY, F.col(measure), f"{measure}_score"
        )
    country_scores = series.groupBy("country_name").agg(
        F.count("*").alias("indicators"),
        F.avg("level_score").alias("level_score"),
        F.avg("progress_score").alias("progress_score"),
    )
    # Round to nine decimals so that equal means tie regardless of floating-point summation order.
    return with_rank(country_scores, [], F.round("level_score", 9), "overall_rank")


@job
def growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by first-to-last-year growth within every indicator of the panel."""
    tables = Tables(spark, data_dir)
    return growth.growth_ranking(filter_finite_cells(tables.panel), tables.catalog)


@job
def classify_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every series as declining, stagnant, moderate or accelerated by its percent growth."""
    classified = growth.classify_growth(
        growth.compute_series_growth(Tables(spark, data_dir).panel)
    )
    return classified.select(
        *SERIES_KEY, F.col(PERCENT_GROWTH).alias("growth_percent"), "growth_class"
    )


@job
def window_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank growth in the catalog's indicators over a common period, 2010 to 2015."""
    tables = Tables(spark, data_dir)
    return rank_over_period(filter_indicators(tables.panel, tables.catalog))


@job
def annualised_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by compound annual growth rate, to avoid a bias towards longer series."""
    return rank_annual_growth(Tables(spark, data_dir).panel)


@job
def rolling_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank growth over rolling five-year periods, to show when each country led or lagged."""
    return rank_rolling_growth(Tables(spark, data_dir).panel)


@job
def regional_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each country's growth within its region as well as overall."""
    tables = Tables(spark, data_dir)
    return rank_within_regions(tables.panel, tables.profiles)


@job
def yearly_level_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries in each year by level rather than by growth."""
    tables = Tables(spark, data_dir)
    return rank_levels(tables.panel, tables.specs)


@job
def league_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ten-year country transitions between the quintiles of each indicator's ranking."""
    tables = Tables(spark, data_dir)
    return measure_mobility(tables.panel, tables.specs)


@job
def country_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each country on its latest level and its progress across the catalog's indicators."""
    tables = Tables(spark, data_dir)
    return score_countries(tables.panel, tables.catalog, tables.specs)
