"""DuckDB SQL query that reproduces the final result of the streaming job in `requests`."""

from yearbook.plans import shared_sql as sql

STREAM_REPORT_REQUESTS = sql.build_statement(
    sql.STANDINGS,
    sql.REQUESTS,
    """SELECT request_id, focus_country, f.indicator_code, f.growth AS growth_percent, f.place AS growth_rank,
        count(p.place) AS peers_ranked, count(*) FILTER (p.place < f.place) AS peers_ahead,
        first(peer_country ORDER BY p.place, peer_country) FILTER (p.place IS NOT NULL) AS leading_peer
    FROM requests LEFT JOIN peers USING (request_id, focus_country)
    JOIN chosen f ON f.country_name = focus_country AND f.place IS NOT NULL
    LEFT JOIN chosen p ON p.country_name = peer_country AND p.indicator_code = f.indicator_code
    GROUP BY 1, 2, 3, 4, 5""",
)
