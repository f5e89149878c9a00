"""Propose fixes for data errors that exact key matching and median imputation miss. No stored table is modified."""

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearbook.jobs import job
from yearbook.operators.catalog import Catalog, filter_indicators
from yearbook.operators.clean import dedup_keep_first, typed_observations
from yearbook.operators.growth import rank_observations
from yearbook.operators.impute import filter_finite_cells
from yearbook.operators.sizing import shuffle_partitions
from yearbook.operators.skew import skew_join
from yearbook.plans.quality import group_country_names
from yearbook.schema import OBSERVATION_KEY, SERIES_KEY
from yearbook.sources.scratch import materialize
from yearbook.sources.tables import Tables

_SPELLING_KEY = ["edits", "head", "tail"]

# Accented Latin letters and their unaccented equivalents.
_ACCENTED_CHARS = "".join(
    char
    for char in map(chr, range(0xC0, 0x250))
    if len(unicodedata.normalize("NFD", char)) > 1
)
_UNACCENTED_CHARS = "".join(
    unicodedata.normalize("NFD", char)[0] for char in _ACCENTED_CHARS
)


def rank_with_canonical_names(extract: DataFrame, catalog: Catalog) -> DataFrame:
    """Rank a long extract as the main job does, after mapping each country's names to its most frequent one."""
    name_mapping = (
        group_country_names(extract)
        .filter("country_name <> main_name")
        .select("country_name", "main_name")
    )
    observations = filter_indicators(typed_observations(extract), catalog).select(
        "row_id", *OBSERVATION_KEY, "value"
    )
    observations = skew_join(
        observations, materialize(name_mapping), ["country_name"], "left"
    )
    canonicalised = observations.withColumn(
        "country_name", F.coalesce("main_name", "country_name")
    )
    return rank_observations(canonicalised, catalog, "row_id")


def _normalised_name() -> Column:
    return F.regexp_replace(F.lower("country_name"), r"[^\p{L}\p{N}]", "")


def _split_known_unknown_names(
    mentions: DataFrame, panel: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the panel's country names with a `cells` count, and the unknown names with a `mentions` count."""
    known = materialize(panel.groupBy("country_name").agg(F.count("*").alias("cells")))
    mention_counts = (
        mentions.dropna(subset="country_name")
        .groupBy("country_name")
        .agg(F.count("*").alias("mentions"))
    )
    return known, materialize(mention_counts.join(known, "country_name", "left_anti"))


def _with_spelling_keys(names: DataFrame) -> DataFrame:
    """Explode each name into one row per blocking key.

    Two normalised names share a key if and only if their edit distance is at most the key's `edits`.
    A one-edit key is the prefix and suffix around a wildcard that stands for a substitution or an insertion.
    """

    def build_key(edits: int, prefix: Column, suffix: Column) -> Column:
        return F.struct(
            F.lit(edits).alias("edits"), prefix.alias("head"), suffix.alias("tail")
        )

    letters = F.col("letters")
    wildcard_keys = F.transform(
        F.sequence(F.lit(0), F.length(letters)),
        lambda pos: F.array(
            *(
                build_key(1, F.left(letters, pos), F.substr(letters, pos + offset))
                for offset in (1, 2)
            )
        ),
    )
    keys = F.array_append(F.flatten(wildcard_keys), build_key(0, letters, F.lit("")))
    normalised = names.withColumn("letters", _normalised_name())
    return normalised.filter(letters != "").select(*names.columns, F.inline(keys))


def match_names(mentions: DataFrame, panel: DataFrame) -> DataFrame:
    """Suggest the closest panel name for each `country_name` in `mentions` that is not in the panel.

    Matching ignores case, whitespace and punctuation, and allows an edit distance of one. Ties go to the name
    with the most cells and are flagged `is_ambiguous`. Names are joined on blocking keys, with one candidate
    per key, to avoid pairwise comparison.
    """
    known, unknown = _split_known_unknown_names(mentions, panel)
    candidate = F.struct(-F.col("cells"), "country_name")
    by_key = _with_spelling_keys(known).groupBy(*_SPELLING_KEY)
    candidates = materialize(
        by_key.agg(F.min(candidate).alias("best"), F.max(candidate).alias("worst"))
    )
    best_matches = (
        skew_join(_with_spelling_keys(unknown), candidates, _SPELLING_KEY)
        .groupBy("country_name")
        .agg(
            F.min(F.struct("edits", "best")).alias("first"),
            F.max(F.struct(-F.col("edits"), "worst")).alias("last"),
        )
        .select(
            "country_name",
            F.col("first.best.country_name").alias("suggestion"),
            F.col("first.edits").cast("bigint").alias("edits"),
            (F.col("first.best") != F.col("last.worst")).alias("is_ambiguous"),
        )
    )
    return unknown.join(best_matches, "country_name", "left")


def _with_deletion_hashes(names: DataFrame, max_deletions: int) -> DataFrame:
    """Explode each name into the variants of `letters` with up to `max_deletions` deletions, hashed as `remnant`."""

    def deletion_variants(text: Column) -> Column:
        positions = F.sequence(F.lit(0), F.length(text))
        return F.transform(
            positions, lambda pos: F.concat(F.left(text, pos), F.substr(text, pos + 2))
        )

    variants = F.array("letters")
    for _ in range(max_deletions):
        variants = F.array_distinct(F.flatten(F.transform(variants, deletion_variants)))
    repartitioned = names.repartition(shuffle_partitions(names))
    return repartitioned.withColumn("remnant", F.explode(variants)).withColumn(
        "remnant", F.xxhash64("remnant")
    )


def fuzzy_match_names(
    mentions: DataFrame, panel: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match manually entered names like `match_names`, but also ignore accents and allow up to `max_edits` edits.

    Names within that distance always share a deletion variant, so only those pairs are compared. A transposition
    counts as two edits. Edits are capped at a third of the name's length; otherwise any short word would match.
    """
    known, unknown = _split_known_unknown_names(mentions, panel)
    normalised_cols = {
        "letters": F.translate(_normalised_name(), _ACCENTED_CHARS, _UNACCENTED_CHARS)
    }
    length = F.length("letters")
    max_length = known.withColumns(normalised_cols).agg(F.max(length)).first()[0] or 0
    unknown_hashes = _with_deletion_hashes(
        unknown.withColumns(normalised_cols).filter(
            length.between(1, max_length + max_edits)
        ),
        max_edits,
    )
    known_hashes = _with_deletion_hashes(
        known.withColumns(normalised_cols), max_edits
    ).toDF("suggestion", "cells", "right", "remnant")
    pairs = (
        skew_join(materialize(unknown_hashes), materialize(known_hashes), ["remnant"])
        .drop("remnant")
        .distinct()
    )

    edits = F.col("edits")
    candidate = F.struct(-F.col("cells"), "suggestion").alias("choice")
    best_matches = (
        pairs.withColumn("edits", F.levenshtein("letters", "right").cast("bigint"))
        .filter((edits <= max_edits) & (3 * edits <= length))
        .groupBy("country_name")
        .agg(
            F.min(F.struct(edits, candidate)).alias("first"),
            F.max(F.struct(-edits, candidate)).alias("last"),
        )
        .withColumn("is_ambiguous", F.col("first.choice") != F.col("last.choice"))
        .select(
            "country_name", "first.choice.suggestion", "first.edits", "is_ambiguous"
        )
    )
    return unknown.join(best_matches, "country_name", "left")


def _extract_country_names(revisions: DataFrame, requests: DataFrame) -> DataFrame:
    peers = requests.select(F.explode("peer_countries"))
    return (
        revisions.select("country_name")
        .union(requests.select("focus_country"))
        .union(peers)
    )


def propose_rescalings(panel: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Find values that would match their two neighbours after scaling by a power of ten or flipping the sign.

    Both neighbours and the `repaired` value must be within a relative `tolerance` of the neighbours' mean.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    value = F.col("value")
    prev_value = F.col("value_before")
    next_value = F.col("value_after")
    expected = (prev_value + next_value) / 2
    ratio = F.try_divide(expected, value)

    def is_within_tolerance(actual: Column) -> Column:
        return F.abs(actual - expected) < tolerance * F.abs(expected)

    return (
        filter_finite_cells(panel)
        .withColumns(
            {
                "value_before": F.lag(value).over(series_window),
                "value_after": F.lead(value).over(series_window),
            }
        )
        .withColumn(
            "factor",
            F.signum(ratio) * F.pow(F.lit(10.0), F.rint(F.log10(F.abs(ratio)))),
        )
        .withColumn("repaired", value * F.col("factor"))
        .filter(
            (F.col("factor") != 1)
            & is_within_tolerance(prev_value)
            & is_within_tolerance(F.col("repaired"))
        )
    )


@job
def spliced_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank growth from the long extract over each country's full history, across name changes."""
    tables = Tables(spark, data_dir)
    return rank_with_canonical_names(tables.long_extract, tables.catalog)


@job
def misspelt_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a match for each country name in the revisions and requests that is not in the panel."""
    tables = Tables(spark, data_dir)
    return match_names(
        _extract_country_names(tables.revisions, tables.requests), tables.panel
    )


@job
def hand_keyed_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a match for each unknown country name in the manually entered revisions and requests."""
    tables = Tables(spark, data_dir)
    mentions = _extract_country_names(
        tables.stored("manual_revisions"), tables.stored("manual_requests")
    )
    return fuzzy_match_names(mentions, tables.panel)


@job
def unit_slip_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose corrections for unit and sign errors in the long extract."""
    observations = typed_observations(Tables(spark, data_dir).long_extract)
    return propose_rescalings(dedup_keep_first(observations, OBSERVATION_KEY, "row_id"))
