"""DuckDB SQL fragments shared by the `_sql` modules.

Those modules define a reference query for each job, used as a test oracle and written for clarity rather than
scale. They share no logic with the Spark code. Each query is a constant named after its job.
"""

from yearbook.functions.cells import MISSING_TOKENS
from yearbook.schema import ID_COLUMNS, PUBLISHED_YEARS

SERIES_KEYS = "country_name, indicator_code"
CELL_KEYS = "country_name, indicator_code, year"
IDS = ", ".join(ID_COLUMNS)


def build_statement(*parts: str) -> str:
    """Build a SQL statement from common table expressions (CTEs) followed by the final query."""
    *ctes, query = parts
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + query


def present(text: str) -> str:
    return f"CASE WHEN {text} NOT IN {MISSING_TOKENS} THEN {text} END"


def clean_identifier(text: str) -> str:
    whitespace = r"[\pZ\x09-\x0d\x1c-\x1f\x85]+"
    return f"regexp_replace({present(text)}, '^{whitespace}|{whitespace}$', '', 'g')"


def number(text: str) -> str:
    pattern = r"^[ \x09-\x0d]*([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity)))[ \x09-\x0d]*$"
    return f"TRY_CAST(regexp_extract({text}, '{pattern}', 1) AS DOUBLE)"


def year(text: str) -> str:
    return f"TRY_CAST(trunc({number(text)}) AS BIGINT)"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def nan_to_null(value: str) -> str:
    return f"if(isnan({value}), NULL, {value})"


def median(value: str) -> str:
    sorted_values = f"list_sort(list({value}) FILTER ({value} IS NOT NULL))"
    return nan_to_null(
        f"({sorted_values}[(count({value}) + 1) // 2] + {sorted_values}[count({value}) // 2 + 1]) / 2"
    )


def percent(first: str, last: str) -> str:
    return nan_to_null(f"({last} - {first}) / nullif({first}, 0) * 100")


def endpoint_growth_percent(value: str) -> str:
    return percent(
        *(
            f"{agg_func}({value}, year) FILTER ({value} IS NOT NULL)"
            for agg_func in ("arg_min", "arg_max")
        )
    )


def rank(score: str, partition_by: str = "indicator_code") -> str:
    return f"CASE WHEN {score} IS NOT NULL THEN rank() OVER (PARTITION BY {partition_by} ORDER BY {score} DESC NULLS LAST) END"


def growth_class(growth: str) -> str:
    return f"""CASE WHEN {growth} IS NULL THEN 'undefined' WHEN {growth} < -1 THEN 'declining'
        WHEN {growth} <= 1 THEN 'stagnant' WHEN {growth} < 5 THEN 'moderate' ELSE 'accelerated' END"""


def build_ranking_ctes(source_table: str, name: str = "ranking") -> str:
    """Build the CTE for the published ranking of `source_table`, which must have no missing values."""
    return f"""{name} AS (
    SELECT {SERIES_KEYS}, ano_inicial, ano_final, valor_inicial, valor_final,
        {nan_to_null("valor_final - valor_inicial")} AS crescimento_absoluto, crescimento_percentual,
        indicador_amigavel, {rank("crescimento_percentual")} AS ranking_crescimento
    FROM (
        SELECT {SERIES_KEYS}, min(year) AS ano_inicial, max(year) AS ano_final,
            arg_min(value, year) AS valor_inicial, arg_max(value, year) AS valor_final,
            {endpoint_growth_percent("value")} AS crescimento_percentual
        FROM {source_table} GROUP BY {SERIES_KEYS})
    LEFT JOIN indicator_catalog USING (indicator_code))"""


def build_typed_ctes(raw_table: str, name: str = "typed") -> str:
    """Build CTEs that parse a raw extract: `all_<name>` has every row, `<name>` only those with a complete key."""
    id_exprs = ", ".join(
        f"{clean_identifier(column)} AS {column}" for column in ID_COLUMNS
    )
    return f"""all_{name} AS (
    SELECT row_id, {id_exprs}, {year("year_text")} AS year, {number("value_text")} AS value FROM {raw_table}),
{name} AS (
    SELECT * FROM all_{name} WHERE country_name IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL)"""


def build_imputation_ctes(source_table: str) -> str:
    """Build CTEs that impute missing values in `source_table` and record each value's `origin`.

    `series_filled` applies the series median, and `filled` then falls back to the indicator-year median.
    """
    return f"""series_filled AS (
    SELECT c.* REPLACE (coalesce(value, fill) AS value),
        CASE WHEN c.value IS NOT NULL THEN 'observed' WHEN fill IS NOT NULL THEN 'series_median' END AS origin
    FROM {source_table} c JOIN (SELECT {SERIES_KEYS}, {median("value")} AS fill FROM {source_table} GROUP BY {SERIES_KEYS}) USING ({SERIES_KEYS})),
filled AS (
    SELECT c.* REPLACE (
        coalesce(value, fill) AS value, coalesce(origin, if(fill IS NULL, 'unfilled', 'year_median')) AS origin)
    FROM series_filled c
    JOIN (SELECT indicator_code, year, {median("value")} AS fill FROM series_filled GROUP BY 1, 2)
        USING (indicator_code, year))"""


IN_CATALOG = "indicator_code IN (SELECT indicator_code FROM indicator_catalog)"

PANEL = f"panel AS (SELECT {IDS}, obs_year AS year, {finite_or_null('obs_value')} AS value FROM panel_values)"

OBSERVED = f"""observed AS (
    SELECT {SERIES_KEYS}, obs_year AS year, obs_value AS value FROM panel_values WHERE isfinite(obs_value))"""

RANKING = f"""{OBSERVED},
{build_ranking_ctes("observed")}"""

STANDINGS = f"""{RANKING},
standings AS (
    SELECT {SERIES_KEYS}, ano_inicial AS first_year, ano_final AS last_year, valor_inicial AS earliest,
        valor_final AS latest, crescimento_percentual AS growth, ranking_crescimento AS place
    FROM ranking),
chosen AS (SELECT * FROM standings WHERE {IN_CATALOG})"""

WIDE_AS_LONG = f"""wide_as_long AS (
    SELECT row_id, {IDS}, unnest({[str(year) for year in PUBLISHED_YEARS]}) AS year_text,
        unnest([{", ".join(f"y{year}" for year in PUBLISHED_YEARS)}]) AS value_text
    FROM indicator_wide)"""

YEAR_COLUMNS = ", ".join(
    f"max(value) FILTER (year = {year}) AS y{year}" for year in PUBLISHED_YEARS
)

TYPED_LONG = build_typed_ctes("indicator_long")

CLEAN = f"""{build_imputation_ctes("typed")},
clean AS (
    SELECT * FROM filled WHERE value IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {CELL_KEYS} ORDER BY row_id) = 1)"""

REVISIONS = f"""revisions AS (
    SELECT DISTINCT revision_id, {SERIES_KEYS}, obs_year AS year, change_kind, issued_at, received_at,
        CASE WHEN change_kind = 'set' THEN {finite_or_null("obs_value")} END AS value
    FROM panel_revisions
    WHERE country_name IS NOT NULL AND indicator_code IS NOT NULL AND obs_year IS NOT NULL
        AND change_kind IN ('set', 'withdraw')),
winners AS (
    SELECT * FROM revisions
    QUALIFY row_number() OVER (PARTITION BY {CELL_KEYS} ORDER BY issued_at DESC, revision_id DESC) = 1)"""

REVISED = f"""{PANEL},
{REVISIONS},
revised AS (
    SELECT {CELL_KEYS}, value, revision_id FROM winners WHERE change_kind = 'set'
    UNION ALL SELECT {CELL_KEYS}, value, NULL FROM panel ANTI JOIN winners USING ({CELL_KEYS})),
{build_ranking_ctes("(SELECT * FROM revised WHERE value IS NOT NULL)", "revised_ranking")}"""

REQUESTS = """requests AS (SELECT DISTINCT request_id, focus_country FROM report_requests),
peers AS (
    SELECT DISTINCT *
    FROM (SELECT request_id, focus_country, unnest(peer_countries) AS peer_country FROM report_requests)
    WHERE peer_country <> focus_country)"""
