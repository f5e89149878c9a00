"""Audits of published results: data lineage, the impact of null country names, and outdated reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.measures import first_to_last_growth, growth_class
from yearbook.jobs import job
from yearbook.operators.catalog import Catalog, filter_indicators
from yearbook.operators.clean import parse_extract, typed_observations
from yearbook.operators.growth import prune_interior_cells
from yearbook.operators.impute import (
    OBSERVED,
    ORIGIN,
    SERIES_MEDIAN,
    YEAR_MEDIAN,
    drop_unfilled,
    impute_observations,
    filter_finite_cells,
    track_origin,
)
from yearbook.operators.ordering import with_running_min
from yearbook.operators.peers import distinct_peer_names
from yearbook.operators.revisions import latest_states, valid_revisions
from yearbook.operators.sizing import (
    broadcast_if_small,
    materialise_if_large,
    shuffle_partitions,
)
from yearbook.operators.skew import skew_join
from yearbook.plans.extracts import SharedExtract, restore_extract, run_pipeline
from yearbook.schema import (
    OBSERVATION_KEY,
    PERCENT_GROWTH,
    INDICATOR_YEAR_KEY,
    GROWTH_RANK,
    SERIES_KEY,
)
from yearbook.sources.deliveries import FILE_ORDER, Deliveries
from yearbook.sources.scratch import materialize, scratch_path
from yearbook.sources.tables import Tables

# The country name that tools produce when they convert a missing value to a string.
MISSING_NAME_PLACEHOLDER = "nan"


def trace_endpoint_lineage(deliveries: Deliveries, catalog: Catalog) -> DataFrame:
    """Trace the first-year and last-year values of each ranked series to their source observations.

    `median_inputs` counts the values used for imputation; `overruled` counts conflicting values delivered for that year.
    """
    typed_df = filter_indicators(typed_observations(deliveries.observations()), catalog)
    delivered_df = typed_df.select(
        *OBSERVATION_KEY, *FILE_ORDER, "value", F.col("value").alias("delivered")
    )
    imputed_df = materialize(
        drop_unfilled(impute_observations(track_origin(delivered_df)))
    )
    origin = F.col(ORIGIN)

    def select_endpoint(label: str, year_order: Column) -> Column:
        observation = F.struct(
            F.lit(label).alias("endpoint"),
            "year",
            "value",
            "file_name",
            "line_no",
            origin,
        )
        return F.min_by(observation, F.struct(year_order, *FILE_ORDER))

    endpoints = F.array(
        select_endpoint("first", F.col("year")),
        select_endpoint("last", F.bitwise_not("year")),
    )
    series = imputed_df.groupBy(*SERIES_KEY).agg(
        endpoints.alias("ends"), F.count_if(origin == OBSERVED).alias("in_series")
    )
    endpoints_df = materialise_if_large(
        series.select(*SERIES_KEY, "in_series", F.inline("ends"))
    )
    year_counts = imputed_df.groupBy(*INDICATOR_YEAR_KEY).agg(
        F.count_if(origin != YEAR_MEDIAN).alias("in_year")
    )
    by_endpoint = skew_join(
        imputed_df.select(*OBSERVATION_KEY, "delivered"), endpoints_df, OBSERVATION_KEY
    ).groupBy(*endpoints_df.columns)
    conflict_counts = by_endpoint.agg(
        F.count_if(F.col("delivered") != F.col("value")).alias("overruled")
    )
    median_inputs = F.when(origin == SERIES_MEDIAN, F.col("in_series")).when(
        origin == YEAR_MEDIAN, F.col("in_year")
    )
    lineage_cols = [*SERIES_KEY, "endpoint", "year", "value", "file_name", "line_no"]
    lineage_df = skew_join(
        materialise_if_large(conflict_counts),
        materialise_if_large(year_counts),
        INDICATOR_YEAR_KEY,
    )
    return lineage_df.select(
        *lineage_cols,
        origin.alias("origin"),
        median_inputs.alias("median_inputs"),
        "overruled",
    )


def audit_nameless_rows(
    extract: DataFrame,
    catalog: Catalog,
    ranking_nulls_dropped: DataFrame,
    ranking_nulls_kept: DataFrame,
) -> DataFrame:
    """Return series whose growth or rank differs between the two rankings, or that had rows with a null country name."""
    null_country_df = filter_indicators(
        parse_extract(extract.filter("country_name IS NULL")), catalog
    ).dropna(subset="year")
    null_counts = (
        null_country_df.fillna(MISSING_NAME_PLACEHOLDER, "country_name")
        .groupBy(*SERIES_KEY)
        .count()
    )

    def select_metrics(ranking: DataFrame, prefix: str) -> DataFrame:
        return ranking.select(
            *SERIES_KEY,
            F.col(PERCENT_GROWTH).alias(f"{prefix}_percent"),
            F.col(GROWTH_RANK).alias(f"{prefix}_rank"),
        )

    comparison_df = select_metrics(ranking_nulls_dropped, "dropped").join(
        select_metrics(ranking_nulls_kept, "kept"), SERIES_KEY, "full"
    )
    affected_df = comparison_df.join(null_counts, SERIES_KEY, "full").filter(
        "count > 0 OR NOT (dropped_percent <=> kept_percent AND dropped_rank <=> kept_rank)"
    )
    return affected_df.select(
        *SERIES_KEY,
        F.zeroifnull("count").alias("nameless_rows"),
        *comparison_df.drop(*SERIES_KEY).columns,
    )


def _get_endpoint_candidates(panel: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return each revised series' revised cells and first and last unrevised cells, with `stored` and `current` values."""
    states = materialise_if_large(latest_states(revisions))
    stored_df = filter_finite_cells(panel).join(
        broadcast_if_small(states.select(*SERIES_KEY).distinct()),
        SERIES_KEY,
        "left_semi",
    )
    cells = stored_df.withColumnRenamed("value", "stored").join(
        states, OBSERVATION_KEY, "full"
    )
    cells = prune_interior_cells(cells, F.col("revision_id").isNull())
    return cells.select(
        *OBSERVATION_KEY,
        "stored",
        F.nvl2("revision_id", "value", "stored").alias("current"),
    )


def find_outdated_reports(
    requests: DataFrame, panel: DataFrame, feed: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return each request, country and indicator whose growth class at request time differs from the current one.

    The as-of lookup unions requests with each cell's revisions and takes the latest revision received so far,
    which avoids joining a request to a cell's full history.
    """
    peers = F.coalesce(distinct_peer_names(), F.array())
    countries = F.explode(
        F.array_compact(F.array_append(peers, F.col("focus_country")))
    )
    distinct_requests = requests.distinct().repartition(
        shuffle_partitions(requests), "request_id"
    )
    requested_countries = distinct_requests.withColumn(
        "country_name", countries
    ).select(
        "request_id",
        F.col("requested_at").alias("time"),
        "country_name",
        F.expr("country_name <=> focus_country AS is_focus"),
    )
    revisions = filter_indicators(valid_revisions(feed), catalog)
    cells = materialize(
        _get_endpoint_candidates(filter_indicators(panel, catalog), revisions)
    )
    # Invert `issued_at` and `revision_id` so that the running minimum selects the latest revision.
    age = F.expr("timestamp_ntz'1970-01-01' - issued_at").alias("age")
    revision_struct = F.struct(
        age, F.bitwise_not("revision_id").alias("id"), "value"
    ).alias("claim")
    revision_events = revisions.select(
        *OBSERVATION_KEY, F.col("received_at").alias("time"), revision_struct
    )
    events = skew_join(requested_countries, cells, ["country_name"]).unionByName(
        revision_events, allowMissingColumns=True
    )

    is_request = F.col("claim").isNull()
    as_of_df = with_running_min(
        events,
        OBSERVATION_KEY,
        F.struct("time", is_request.alias("is_request")),
        F.col("claim"),
        "winner",
    )
    growth_df = (
        as_of_df.filter(is_request)
        .withColumn("reported", F.nvl2("winner", "winner.value", "stored"))
        .groupBy("request_id", *SERIES_KEY, "is_focus")
        .agg(
            *(
                first_to_last_growth(state).alias(state)
                for state in ("reported", "current")
            )
        )
    )
    growth_cols = [
        column
        for state in ("reported", "current")
        for column in (
            F.col(state).alias(f"{state}_percent"),
            growth_class(F.col(state)).alias(f"{state}_class"),
        )
    ]
    return growth_df.select("request_id", *SERIES_KEY, "is_focus", *growth_cols).filter(
        "reported_class <> current_class"
    )


@job
def ranking_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace both endpoint values of every published rank to their source file and line, or to the imputed median."""
    tables = Tables(spark, data_dir)
    return trace_endpoint_lineage(
        Deliveries.in_archive(tables.delivered_lines), tables.catalog
    )


@job
def nameless_rows_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report how growth and rank change when rows with a null country are kept as "nan" instead of dropped."""
    tables = Tables(spark, data_dir)
    source = SharedExtract(spark, restore_extract(tables, "indicator_long"))
    rankings_dir = output_dir or scratch_path(spark, "rankings")
    ranking_nulls_dropped = run_pipeline(
        spark, source, f"{rankings_dir}/dropped", tables.catalog
    )
    ranking_nulls_kept = run_pipeline(
        spark,
        source,
        f"{rankings_dir}/kept",
        tables.catalog,
        null_text=MISSING_NAME_PLACEHOLDER,
    )
    return audit_nameless_rows(
        tables.long_extract, tables.catalog, ranking_nulls_dropped, ranking_nulls_kept
    )


@job
def outdated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports to reissue because later revisions changed a growth class, such as stagnation or acceleration."""
    tables = Tables(spark, data_dir)
    return find_outdated_reports(
        tables.requests, tables.panel, tables.revisions, tables.catalog
    )
