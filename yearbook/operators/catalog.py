"""The indicator catalog, which defines the indicators included in reports and their display labels."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.functions.cells import column
from yearbook.operators.skew import skew_join
from yearbook.schema import INDICATOR_KEY, LABEL

# Lookup from indicator code to label, as a mapping or a DataFrame with one row per code.
Catalog = Mapping[str, str] | DataFrame

# Adult literacy, and education spending as a share of government spending and of GDP.
DEFAULT_CATALOG = {
    "SE.ADT.LITR.ZS": "taxa_alfabetizacao_adulta",
    "SE.XPD.TOTL.GB.ZS": "pct_gasto_publico_em_educacao",
    "SE.XPD.TOTL.GD.ZS": "pct_pib_investido_em_educacao",
}

MAX_INLINE_CODES = 500


def inline_catalog(catalog: Catalog) -> Catalog:
    """Collect a small catalog DataFrame into a mapping to enable predicate pushdown on its codes."""
    if isinstance(catalog, Mapping):
        return catalog
    entries = catalog.select("indicator_code", LABEL).take(MAX_INLINE_CODES + 1)
    return dict(entries) if len(entries) <= MAX_INLINE_CODES else catalog


def filter_indicators(df: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Keep rows whose indicator code is in the catalog. Matching is case- and whitespace-sensitive."""
    catalog = inline_catalog(catalog)
    if isinstance(catalog, Mapping):
        return df.filter(F.col("indicator_code").isin(*catalog))
    return skew_join(df, catalog.select(*INDICATOR_KEY), INDICATOR_KEY).select(
        *map(column, df.columns)
    )


def label_indicators(df: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Add each indicator's label, or null if its code is not in the catalog."""
    catalog = inline_catalog(catalog)
    df = df.drop(LABEL)
    if isinstance(catalog, Mapping):
        labels = F.create_map(
            *(F.lit(text) for entry in catalog.items() for text in entry)
        )
        return df.withColumn(
            LABEL, labels.cast("map<string, string>")[F.col("indicator_code")]
        )
    labelled = skew_join(
        df, catalog.select(*INDICATOR_KEY, LABEL), INDICATOR_KEY, "left"
    )
    return labelled.select(*map(column, df.columns), LABEL)


def select_indicators(df: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Filter to the catalog's indicators and add their labels."""
    catalog = inline_catalog(catalog)
    return label_indicators(filter_indicators(df, catalog), catalog)
