"""DuckDB SQL equivalents of the `peers` jobs."""

from yearbook.plans import shared_sql as sql

_FOCUS_PEER_JOIN = """peers JOIN chosen f ON f.country_name = focus_country
    JOIN chosen p ON p.country_name = peer_country AND p.indicator_code = f.indicator_code"""

COMPARE_TO_PEERS = sql.build_statement(
    sql.STANDINGS,
    sql.REQUESTS,
    f"""SELECT peers.*, f.indicator_code, f.latest - p.latest AS value_gap, f.growth - p.growth AS growth_gap,
        f.place - p.place AS rank_gap
    FROM {_FOCUS_PEER_JOIN}""",
)

PEER_GAP_HISTORY = sql.build_statement(
    sql.OBSERVED,
    sql.REQUESTS,
    f"""gaps AS (
    SELECT focus_country, peer_country, indicator_code, year, focus - peer AS gap
    FROM (SELECT DISTINCT focus_country, peer_country FROM peers)
    JOIN observed f(focus_country, indicator_code, year, focus) USING (focus_country)
    JOIN observed p(peer_country, indicator_code, year, peer) USING (peer_country, indicator_code, year)
    WHERE {sql.IN_CATALOG}),
leads AS (
    SELECT *, lag(nullif(sign(gap), 0) IGNORE NULLS)
        OVER (PARTITION BY focus_country, peer_country, indicator_code ORDER BY year) AS previous_lead
    FROM gaps)""",
    """SELECT focus_country, peer_country, indicator_code, count(*) AS common_years, min(year) AS first_year,
        max(year) AS last_year, arg_min(gap, year) AS first_gap, arg_max(gap, year) AS last_gap,
        count(*) FILTER (gap > 0) AS years_above, count(*) FILTER (sign(gap) * previous_lead < 0) AS lead_changes,
        abs(last_gap) < abs(first_gap) AS narrowing
    FROM leads GROUP BY 1, 2, 3""",
)

PEER_CATCH_UP = sql.build_statement(
    sql.STANDINGS,
    sql.REQUESTS,
    f"""SELECT DISTINCT focus_country, peer_country, f.indicator_code, p.latest - f.latest AS distance,
        (f.latest - f.earliest) / nullif(f.last_year - f.first_year, 0) AS pace,
        CASE WHEN distance = 0 THEN 0 WHEN sign(distance) * sign(pace) > 0 THEN distance / pace END AS years_needed
    FROM {_FOCUS_PEER_JOIN}""",
)
