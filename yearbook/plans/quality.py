"""Data quality audits for signing off a load: rejected rows, rule violations and reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.measures import (
    above_bound,
    below_bound,
    finite_or_null,
    is_finite,
)
from yearbook.jobs import job
from yearbook.operators.clean import (
    drop_null_keys,
    null_key_reason,
    parse_extract,
    trim_text,
    typed_observations,
)
from yearbook.operators.components import connected_components
from yearbook.operators.impute import (
    OBSERVED,
    ORIGIN,
    SERIES_MEDIAN,
    UNFILLED,
    YEAR_MEDIAN,
    drop_unfilled,
    impute_observations,
    track_origin,
)
from yearbook.operators.sizing import broadcast_if_small, is_small, materialise_if_large
from yearbook.operators.skew import skew_join
from yearbook.schema import OBSERVATION_KEY, INDICATOR_KEY, SERIES_KEY
from yearbook.sources.scratch import materialize, scratch_path, write_table
from yearbook.sources.tables import Tables, as_extract


def _parse_observations(extract: DataFrame) -> DataFrame:
    return typed_observations(extract, keep=["row_id"]).select(
        "row_id", *OBSERVATION_KEY, "value"
    )


def _first_value_per_cell(observations: DataFrame, output_col: str) -> DataFrame:
    return observations.groupBy(*OBSERVATION_KEY).agg(
        F.min_by("value", "row_id").alias(output_col)
    )


def _trace_cleaning(extract: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a long extract into null-key rows with a rejection reason, and the remaining rows after imputation."""
    is_empty = F.coalesce(*extract.drop("row_id").columns).isNull()
    reason = F.when(F.col("is_empty"), "empty_row").otherwise(null_key_reason())
    parsed = parse_extract(extract.withColumn("is_empty", is_empty))
    null_key_rows = parsed.select(
        "row_id", *INDICATOR_KEY, reason.alias("reason")
    ).filter(F.col("reason").isNotNull())
    return null_key_rows, impute_observations(
        track_origin(drop_null_keys(parsed).select("row_id", *OBSERVATION_KEY, "value"))
    )


def find_rejected_rows(extract: DataFrame) -> DataFrame:
    """Return the rows that cleaning drops from a long extract, with the reason and, for duplicates, the kept row's ID."""
    null_key_rows, imputed = _trace_cleaning(extract)
    imputed = materialize(imputed.drop(ORIGIN))
    unfilled = imputed.filter(F.col("value").isNull()).select(
        "row_id", F.lit(UNFILLED).alias("reason")
    )

    valid_rows = drop_unfilled(imputed).drop("value")
    key_counts = valid_rows.groupBy(*OBSERVATION_KEY).agg(
        F.min("row_id").alias("kept_row_id"), F.count("*").alias("copies")
    )
    duplicate_rows = skew_join(
        valid_rows,
        materialise_if_large(key_counts.filter("copies > 1")),
        OBSERVATION_KEY,
    ).filter("row_id > kept_row_id")
    rejected_duplicates = duplicate_rows.select(
        "row_id", F.lit("duplicate").alias("reason"), "kept_row_id"
    )
    return rejected_duplicates.unionByName(
        null_key_rows.drop(*INDICATOR_KEY).union(unfilled), allowMissingColumns=True
    )


def quarantine_rejected_rows(raw_extract: DataFrame, path: str) -> DataFrame:
    """Write the rejected rows of a stored long extract to `path`, with their original values and the rejection reason."""
    return write_table(
        raw_extract.join(find_rejected_rows(as_extract(raw_extract)), "row_id"), path
    )


def reconcile_cleaning(extract: DataFrame) -> DataFrame:
    """Count the rows of a long extract by cleaning outcome, per indicator. The six outcomes sum to `rows_in`."""
    null_key_rows, imputed = _trace_cleaning(extract)
    origins = (OBSERVED, SERIES_MEDIAN, YEAR_MEDIAN)
    valid_row_id = F.when(F.col("value").isNotNull(), F.col("row_id"))
    outcome_counts = imputed.groupBy(*OBSERVATION_KEY).agg(
        F.count("*").alias("rows_in"),
        F.lit(0).alias("bad_key_rows"),
        F.count_if(F.col("value").isNull()).alias("unfilled_rows"),
        F.greatest(F.count("value") - 1, F.lit(0)).alias("duplicate_rows"),
        *(
            F.min_by(F.col(ORIGIN) == origin, valid_row_id)
            .cast("int")
            .alias(f"kept_{origin}")
            for origin in origins
        ),
    )
    null_key_counts = null_key_rows.select(
        *INDICATOR_KEY, F.lit(1).alias("rows_in"), F.lit(1).alias("bad_key_rows")
    )
    totals = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in outcome_counts.drop(*OBSERVATION_KEY).columns
    ]
    return (
        outcome_counts.unionByName(null_key_counts, allowMissingColumns=True)
        .groupBy(*INDICATOR_KEY)
        .agg(*totals)
    )


def find_duplicate_conflicts(extract: DataFrame) -> DataFrame:
    """Return each duplicated observation key with its value range and the value that keep-first deduplication retains."""
    value_counts = _parse_observations(extract).groupBy(*OBSERVATION_KEY, "value")
    value_counts = value_counts.agg(
        F.count("*").alias("rows"), F.min("row_id").alias("row_id")
    )
    key_stats = value_counts.groupBy(*OBSERVATION_KEY).agg(
        F.sum("rows").alias("row_count"),
        F.count("value").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.min("row_id").alias("kept_row_id"),
        F.min_by("value", "row_id").alias("kept_value"),
    )
    hides_observed = F.col("kept_value").isNull() & (F.col("distinct_values") > 0)
    return key_stats.filter("row_count > 1").withColumn(
        "hides_observed", hides_observed
    )


def _validation_rules() -> dict[str, Column]:
    value = F.col("value")
    return {
        "unknown_country": F.col("is_registered").isNull(),
        "code_mismatch": F.col("country_code") != F.col("registered_code"),
        "no_country_code": F.col("country_code").isNull(),
        "unknown_indicator": F.col("is_documented").isNull(),
        "not_finite": ~is_finite(value),
        "below_range": below_bound(value, F.col("lowest_valid")),
        "above_range": above_bound(value, F.col("highest_valid")),
    }


def with_failed_rules(
    panel: DataFrame, profiles: DataFrame, specs: DataFrame
) -> DataFrame:
    """Check each row against the country registry and valid ranges, and add the failed rule names as `rules`."""
    registry = profiles.selectExpr(
        "country_name", "country_code AS registered_code", "true AS is_registered"
    )
    ranges = specs.selectExpr(
        "indicator_code", "lowest_valid", "highest_valid", "true AS is_documented"
    )
    enriched = skew_join(
        skew_join(panel, registry, ["country_name"], "left"),
        ranges,
        INDICATOR_KEY,
        "left",
    )
    rule_results = F.array(
        *(
            F.when(is_violated, name).otherwise("")
            for name, is_violated in _validation_rules().items()
        )
    )
    return enriched.select(
        *panel.columns, F.array_remove(rule_results, "").alias("rules")
    )


def validate_panel(
    panel: DataFrame, profiles: DataFrame, specs: DataFrame, output_dir: str
) -> DataFrame:
    """Split a panel into `valid` and `quarantine` tables, and return the violations by series and rule."""
    checked = with_failed_rules(panel, profiles, specs)
    if not is_small(profiles):
        # Joining the registry requires a shuffle; materialize so that it is not repeated for each output table.
        checked = materialize(checked)
    write_table(
        checked.filter(F.size("rules") == 0).drop("rules"), f"{output_dir}/valid"
    )
    quarantine = write_table(
        checked.filter(F.size("rules") > 0), f"{output_dir}/quarantine"
    )
    violations = quarantine.withColumn("rule", F.explode("rules"))
    return violations.groupBy(*SERIES_KEY, "rule").agg(
        F.count("*").alias("cells"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def diff_release(extract: DataFrame, panel: DataFrame) -> DataFrame:
    """Return the observations that overwriting the panel with the extract would add, remove, fill, set to null or revise."""

    def select_version(observations: DataFrame, version: str) -> DataFrame:
        value = finite_or_null(F.col("value")).alias(f"{version}_value")
        return observations.select(
            *OBSERVATION_KEY, value, F.lit(True).alias(f"in_{version}")
        )

    joined = select_version(panel, "old").join(
        select_version(
            _first_value_per_cell(_parse_observations(extract), "value"), "new"
        ),
        OBSERVATION_KEY,
        "full",
    )
    old, new = F.col("old_value"), F.col("new_value")
    change_type = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(old.isNull() & new.isNotNull(), "filled")
        .when(old.isNotNull() & new.isNull(), "blanked")
        .when(old != new, "revised")
    )
    return joined.select(
        *OBSERVATION_KEY, change_type.alias("change"), old, new
    ).filter(F.col("change").isNotNull())


def reconcile_extracts(wide_extract: DataFrame, long_extract: DataFrame) -> DataFrame:
    """Compare two extracts on the first finite value of each observation key, and summarize per indicator."""

    def first_finite_values(extract: DataFrame, output_col: str) -> DataFrame:
        return _first_value_per_cell(
            _parse_observations(extract).filter(is_finite(F.col("value"))), output_col
        )

    wide_value = F.col("wide")
    long_value = F.col("long")
    joined = first_finite_values(wide_extract, "wide").join(
        first_finite_values(long_extract, "long"), OBSERVATION_KEY, "full"
    )
    return joined.groupBy(*INDICATOR_KEY).agg(
        F.count_if(wide_value == long_value).alias("equal_cells"),
        F.count_if(wide_value != long_value).alias("differing_cells"),
        F.count_if(long_value.isNull()).alias("only_wide"),
        F.count_if(wide_value.isNull()).alias("only_long"),
        F.max(F.abs(wide_value - long_value)).alias("max_difference"),
    )


def group_country_names(extract: DataFrame) -> DataFrame:
    """Map each country name to the most frequent name in its connected component, linking names by shared codes."""
    trimmed = trim_text(extract, ["country_name", "country_code"]).filter(
        F.col("country_name") != ""
    )
    pair_counts = materialize(
        trimmed.groupBy("country_name", "country_code").agg(
            F.count("*").alias("row_count")
        )
    )
    name_code_pairs = pair_counts.filter(F.col("country_code") != "").drop("row_count")

    # Linking each name to its code's first name yields the same components as linking all pairs.
    codes = materialise_if_large(
        name_code_pairs.groupBy("country_code").agg(
            F.min("country_name").alias("first_name")
        )
    )
    components = connected_components(
        skew_join(name_code_pairs, codes, ["country_code"]).select(
            "country_name", "first_name"
        )
    )

    code_counts = codes.groupBy(F.col("first_name").alias("country_name")).agg(
        F.count("*").alias("codes")
    )
    name_stats = pair_counts.groupBy("country_name").agg(
        F.sum("row_count").alias("row_count")
    )
    name_stats = materialise_if_large(
        name_stats.join(code_counts, "country_name", "left")
        .join(
            broadcast_if_small(components.toDF("country_name", "root")),
            "country_name",
            "left",
        )
        .withColumn("root", F.coalesce("root", "country_name"))
    )
    group_stats = name_stats.groupBy("root").agg(
        F.min(F.struct(-F.col("row_count"), "country_name"))["country_name"].alias(
            "main_name"
        ),
        F.count("*").alias("group_names"),
        F.zeroifnull(F.sum("codes")).alias("group_codes"),
    )
    return skew_join(
        name_stats.drop("codes"), materialise_if_large(group_stats), ["root"]
    ).drop("root")


@job
def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every row that cleaning drops from the long extract, with the rejection reason."""
    raw_extract = Tables(spark, data_dir).stored("indicator_long")
    quarantine = quarantine_rejected_rows(
        raw_extract, output_dir or scratch_path(spark, "rejected")
    )
    return quarantine.select("row_id", "reason", "kept_row_id")


@job
def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the long extract's row counts per indicator: dropped, duplicate, observed or imputed."""
    return reconcile_cleaning(Tables(spark, data_dir).long_extract)


@job
def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate observations in the long extract and how much their values differ."""
    return find_duplicate_conflicts(Tables(spark, data_dir).long_extract)


@job
def panel_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the panel against the country registry and the indicators' valid ranges."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or scratch_path(spark, "validation")
    return validate_panel(tables.panel, tables.profiles, tables.specs, output_dir)


@job
def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observations that loading the long extract would change in the stored panel."""
    tables = Tables(spark, data_dir)
    return diff_release(tables.long_extract, tables.panel)


@job
def wide_long_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per indicator whether the wide and long extracts contain the same values."""
    tables = Tables(spark, data_dir)
    return reconcile_extracts(tables.wide_extract, tables.long_extract)


@job
def country_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the aliases of each country, since a series keyed by name splits whenever the country is renamed."""
    return group_country_names(Tables(spark, data_dir).long_extract)
