"""Format the top rows of a ranking as compact text for reports or prompts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.formatting import fixed, concat_ordered
from yearbook.operators.growth import preview_ranking
from yearbook.operators.sizing import materialise_if_large
from yearbook.schema import (
    PERCENT_GROWTH,
    INDICATOR_KEY,
    GROWTH_RANK,
    RANKING_COLUMNS,
    RANKING_MEASURES,
)


def top_n_series(
    growth: DataFrame, n: int, by: Sequence[str] = INDICATOR_KEY
) -> DataFrame:
    """Return the top `n` rows per group by growth, with exact ranks, without ranking the remaining rows.

    Each task keeps only its local top `n` per group before the shuffle. Any row that outranks a top-`n` row
    is also in the top `n`, so ranks within this subset equal ranks within the full group.
    """
    window = Window.partitionBy(*by)
    growth_desc = F.desc_nulls_last(PERCENT_GROWTH)
    numbered = growth.withColumn(
        "_place", F.row_number().over(window.orderBy(growth_desc, "country_name"))
    )
    rank = F.when(
        F.col(PERCENT_GROWTH).isNotNull(), F.rank().over(window.orderBy(growth_desc))
    )
    return (
        numbered.filter(F.col("_place") <= n)
        .drop("_place")
        .withColumn(GROWTH_RANK, rank.cast("bigint"))
    )


def ranking_digest(
    ranking: DataFrame, by: Sequence[str] = INDICATOR_KEY, top_n: int = 10
) -> DataFrame:
    """Return each group's count of ranked series and a `rank;country;growth` line for each of its first `top_n`."""
    ranked = materialise_if_large(
        ranking.filter(F.col(PERCENT_GROWTH).isNotNull()).select(
            *by, "country_name", PERCENT_GROWTH
        )
    )
    line = F.concat_ws(";", GROWTH_RANK, "country_name", fixed(F.col(PERCENT_GROWTH)))
    digest = concat_ordered(line, F.struct(GROWTH_RANK, "country_name"), "\n")
    digests = top_n_series(ranked, top_n, by).groupBy(*by).agg(digest.alias("digest"))
    return (
        ranked.groupBy(*by)
        .agg(F.count("*").alias("ranked_countries"))
        .join(digests, list(by))
    )


def numbered_preview(ranking: DataFrame, n: int = 10) -> DataFrame:
    """Return the first `n` rows of the overall ranking with a 1-based `position`."""
    row = F.struct(*ranking.columns).alias("row")
    sortable_row = F.struct(
        "indicator_code", F.col(GROWTH_RANK).isNull(), GROWTH_RANK, "country_name", row
    )
    sorted_rows = preview_ranking(ranking, n).agg(
        F.sort_array(F.collect_list(sortable_row))["row"].alias("rows")
    )
    numbered = sorted_rows.select(F.posexplode("rows").alias("index", "row"))
    return numbered.select(
        (F.col("index") + 1).cast("bigint").alias("position"), "row.*"
    )


def flatten_preview(preview: DataFrame) -> DataFrame:
    """Serialise a numbered preview into one row with a single-line payload: the header followed by each row."""
    formatted = {
        name: F.coalesce(fixed(F.col(name)), F.lit("NaN")) for name in RANKING_MEASURES
    }
    formatted[GROWTH_RANK] = F.coalesce(
        F.col(GROWTH_RANK).cast("string"), F.lit("<NA>")
    )
    row = F.concat_ws(
        " ",
        F.lit(""),
        F.col("position") - 1,
        *(formatted.get(name, name) for name in RANKING_COLUMNS)
    )
    payload = F.concat(
        F.lit(" ".join(RANKING_COLUMNS)), concat_ordered(row, F.col("position"), "")
    )
    return preview.agg(F.count("*").alias("row_count"), payload.alias("payload"))
