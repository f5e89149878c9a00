"""DuckDB reference queries for the `reports` jobs."""

from yearbook.plans import shared_sql as sql
from yearbook.schema import RANKING_COLUMNS


def _format_six_decimals(value: str) -> str:
    return f"coalesce({value}::VARCHAR::DECIMAL(38, 6)::VARCHAR, 'NaN')"


_PREVIEW = f"""{sql.RANKING},
preview AS (
    SELECT row_number() OVER (ORDER BY indicator_code, ranking_crescimento NULLS LAST, country_name) AS position, *
    FROM ranking WHERE {sql.IN_CATALOG} QUALIFY position <= 10)"""

RANKING_PREVIEW = sql.build_statement(_PREVIEW, "SELECT * FROM preview")

REPORT_PAYLOAD = sql.build_statement(
    _PREVIEW,
    f"""SELECT count(*) AS row_count,
        concat_ws(' ', '{" ".join(RANKING_COLUMNS)}', string_agg(concat_ws(' ',
            position - 1, {sql.SERIES_KEYS}, ano_inicial, ano_final,
            {_format_six_decimals("valor_inicial")}, {_format_six_decimals("valor_final")},
            {_format_six_decimals("crescimento_absoluto")}, {_format_six_decimals("crescimento_percentual")},
            indicador_amigavel, coalesce(ranking_crescimento::VARCHAR, '<NA>')), ' ' ORDER BY position)) AS payload
    FROM preview""",
)

RANKING_DIGEST = sql.build_statement(
    sql.STANDINGS,
    f"""SELECT indicator_code, count(*) AS ranked_countries,
        array_to_string(
            list(concat_ws(';', place, country_name, {_format_six_decimals("growth")}) ORDER BY place, country_name)[:10],
            chr(10)) AS digest
    FROM standings WHERE place IS NOT NULL GROUP BY 1""",
)

REPORT_BRIEFS = sql.build_statement(
    sql.STANDINGS,
    sql.REQUESTS,
    """facts AS (
    SELECT country_name AS focus_country,
        list(indicator_code ORDER BY indicator_code) FILTER (growth BETWEEN -1 AND 1) AS stagnant,
        list(indicator_code ORDER BY indicator_code) FILTER (growth >= 5) AS accelerated,
        first(indicator_code ORDER BY place, indicator_code) AS best_indicator,
        first(indicator_code ORDER BY place DESC, indicator_code) AS worst_indicator
    FROM chosen WHERE place IS NOT NULL GROUP BY 1),
duels AS (
    SELECT request_id, count(*) FILTER (f.growth > p.growth) AS ahead, count(*) FILTER (f.growth < p.growth) AS behind
    FROM peers JOIN chosen f ON f.country_name = focus_country
    JOIN chosen p ON p.country_name = peer_country AND p.indicator_code = f.indicator_code GROUP BY 1)""",
    """SELECT request_id, focus_country, coalesce(stagnant, []) AS stagnant, coalesce(accelerated, []) AS accelerated,
        best_indicator, worst_indicator, coalesce(ahead, 0) AS ahead, coalesce(behind, 0) AS behind
    FROM requests LEFT JOIN facts USING (focus_country) LEFT JOIN duels USING (request_id)""",
)
