"""Country similarity and PCA scores, using the latest values of the catalog's indicators as features."""

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.measures import dot, varies
from yearbook.jobs import job
from yearbook.operators.catalog import Catalog, filter_indicators
from yearbook.operators.impute import filter_finite_cells
from yearbook.operators.neighbours import nearest_neighbours
from yearbook.operators.ordering import with_running_sums, with_cume_dist
from yearbook.operators.sizing import materialise_if_large
from yearbook.operators.skew import skew_join
from yearbook.schema import INDICATOR_KEY, SERIES_KEY
from yearbook.sources.scratch import materialize
from yearbook.sources.tables import Tables


def _get_latest_values(panel: DataFrame, catalog: Catalog) -> DataFrame:
    cells = filter_finite_cells(filter_indicators(panel, catalog))
    return cells.groupBy(*SERIES_KEY).agg(F.max_by("value", "year").alias("value"))


def _assemble_vectors(series: DataFrame, value_col: str, absent: float) -> DataFrame:
    """Build one feature `vector` per country, with a dimension per indicator that has values, for any catalog size."""
    series = materialize(series.select(*SERIES_KEY, value_col))
    codes = series.select(*INDICATOR_KEY).distinct()
    feature_index = materialize(
        with_running_sums(codes, [], F.col("indicator_code"), axis=F.lit(1))
    )
    entries = F.map_from_entries(F.collect_list(F.struct("axis", value_col))).alias(
        "entries"
    )
    countries = (
        skew_join(series, feature_index, INDICATOR_KEY)
        .groupBy("country_name")
        .agg(F.count("*").alias("indicators"), entries)
    )
    all_indices = F.sequence(F.lit(1), F.lit(feature_index.count()).cast("bigint"))
    vector = F.transform(
        all_indices, lambda index: F.coalesce(F.col("entries")[index], F.lit(absent))
    )
    return countries.select("country_name", "indicators", vector.alias("vector"))


def find_similar_countries(panel: DataFrame, catalog: Catalog, k: int = 5) -> DataFrame:
    """Return each country's `k` nearest neighbours by Euclidean distance between percentile vectors.

    Percentiles normalise all indicators to the same scale. A missing indicator is imputed as 0.5.
    """
    percentiles = with_cume_dist(
        _get_latest_values(panel, catalog), INDICATOR_KEY, F.col("value"), "share"
    )
    return nearest_neighbours(
        _assemble_vectors(percentiles, "share", absent=0.5), "country_name", k
    )


def score_first_component(panel: DataFrame, catalog: Catalog) -> DataFrame:
    """Score countries along the first principal component of their standardised latest values.

    A missing indicator is imputed with the mean. The component's sign is chosen so that its weights have a positive sum.
    """
    latest = materialise_if_large(_get_latest_values(panel, catalog))
    stats = latest.groupBy(*INDICATOR_KEY).agg(
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("spread"),
        varies("value").alias("varies"),
    )
    z_score = F.try_divide(F.col("value") - F.col("mean"), "spread")
    scaled = skew_join(
        latest, materialise_if_large(stats.filter("varies")), INDICATOR_KEY
    ).withColumn("standard", z_score)
    vectors = materialize(_assemble_vectors(scaled, "standard", absent=0.0))

    weights, explained_variance = [], None
    if not vectors.isEmpty():
        model = PCA(k=1, inputCol="vector").fit(
            vectors.select(array_to_vector(F.col("vector")).alias("vector"))
        )
        component = model.pc.toArray()[:, 0]
        weights = (component if component.sum() >= 0 else -component).tolist()
        explained_variance = float(model.explainedVariance[0])
    return vectors.select(
        "country_name",
        "indicators",
        dot(F.col("vector"), F.lit(weights)).alias("score"),
        F.lit(explained_variance).cast("double").alias("explained_share"),
    )


@job
def similar_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's five most similar peers by their percentiles on the catalog's indicators."""
    tables = Tables(spark, data_dir)
    return find_similar_countries(tables.panel, tables.catalog)


@job
def composite_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every country on a composite education index, with weights derived by PCA."""
    tables = Tables(spark, data_dir)
    return score_first_component(tables.panel, tables.catalog)
