"""DuckDB SQL equivalents of the jobs in `trends`."""

from yearbook.plans import shared_sql as sql

SERIES_TREND_FORECAST = sql.build_statement(
    sql.OBSERVED,
    f"""SELECT {sql.SERIES_KEYS}, count(*) AS observations, regr_slope(value, year) AS slope,
        if(count(DISTINCT value) > 1, regr_r2(value, year), NULL) AS r_squared, max(year) + 5 AS forecast_year,
        avg(value) + slope * (forecast_year - avg(year)) AS forecast
    FROM observed GROUP BY 1, 2 HAVING count(*) >= 3""",
)

TREND_BREAKS = sql.build_statement(
    sql.OBSERVED,
    f"""variation AS (
    SELECT {sql.SERIES_KEYS}, count(*) * var_pop(value) AS total FROM observed
    GROUP BY 1, 2 HAVING count(DISTINCT value) > 1),
runs AS (
    SELECT {sql.SERIES_KEYS}, cut.year AS break_year, o.year >= cut.year AS is_later, regr_slope(o.value, o.year) AS slope,
        count(*) * (var_pop(o.value) - slope * covar_pop(o.value, o.year)) AS error
    FROM observed cut JOIN observed o USING ({sql.SERIES_KEYS}) GROUP BY 1, 2, 3, 4 HAVING count(*) >= 5),
cuts AS (
    SELECT {sql.SERIES_KEYS}, break_year, a.slope AS slope_before, b.slope AS slope_after
    FROM runs a JOIN runs b USING ({sql.SERIES_KEYS}, break_year) JOIN variation USING ({sql.SERIES_KEYS})
    WHERE b.is_later AND NOT a.is_later
    QUALIFY a.error + b.error - min(a.error + b.error) OVER (PARTITION BY {sql.SERIES_KEYS}) < 1e-6 * total)""",
    f"SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY {sql.SERIES_KEYS} ORDER BY break_year) = 1",
)

GROWTH_CONVERGENCE = sql.build_statement(
    sql.STANDINGS,
    """SELECT indicator_code, count(*) AS countries,
        CASE WHEN count(DISTINCT earliest) > 1
            THEN regr_slope(ln(latest / earliest) / (last_year - first_year), ln(earliest)) END AS beta,
        stddev_pop(ln(earliest)) AS spread_first, stddev_pop(ln(latest)) AS spread_last
    FROM standings WHERE earliest > 0 AND latest > 0 AND last_year > first_year GROUP BY 1 HAVING count(*) >= 3""",
)
