"""DuckDB SQL equivalents of the `spending` jobs."""

from yearbook.plans import shared_sql as sql

_PAIRS = f"""{sql.OBSERVED},
described AS (SELECT *, {sql.IN_CATALOG} AS is_chosen FROM observed JOIN indicator_specs USING (indicator_code)),
paired AS (
    SELECT s.indicator_code AS spending_code, o.indicator_code AS outcome_code, o.year, country_name,
        s.value AS spending, o.value AS outcome, o.year - s.year AS lag_years,
        s.is_chosen AND o.is_chosen AS is_chosen, if(o.higher_is_better IS FALSE, -o.value, o.value) AS merit
    FROM described s JOIN described o USING (country_name)
    WHERE s.topic = 'spending' AND o.topic = 'outcome' AND o.year - s.year BETWEEN 0 AND 5)"""

SPENDING_OUTCOME_CORRELATION = sql.build_statement(
    _PAIRS,
    """SELECT spending_code, outcome_code, lag_years, count(*) AS pairs, count(DISTINCT country_name) AS countries,
        CASE WHEN count(DISTINCT spending) > 1 AND count(DISTINCT outcome) > 1 THEN corr(spending, outcome)
        END AS correlation
    FROM paired GROUP BY 1, 2, 3 HAVING count(*) >= 3""",
)

SPENDING_EFFICIENCY_FRONTIER = sql.build_statement(
    _PAIRS,
    """same_year AS (SELECT * FROM paired WHERE lag_years = 0 AND is_chosen),
matched AS (
    SELECT spending_code, outcome_code, year, own.country_name, own.spending, own.outcome,
        min(struct_pack(demerit := -other.merit, other.spending, other.country_name, other.outcome)) AS model
    FROM same_year own JOIN same_year other USING (spending_code, outcome_code, year)
    WHERE other.spending <= own.spending GROUP BY ALL)""",
    """SELECT * EXCLUDE (model), model.country_name AS model_country, abs(model.outcome - outcome) AS shortfall,
        model.spending = spending AND model.outcome = outcome AS on_frontier
    FROM matched""",
)
