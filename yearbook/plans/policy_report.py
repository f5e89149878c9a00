"""Rule-based Markdown reports, one per request, so that every sentence can be traced back to the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.formatting import (
    fixed,
    concat_ordered,
    markdown_text,
    format_template,
)
from yearbook.functions.measures import growth_class
from yearbook.jobs import job
from yearbook.operators.catalog import Catalog, label_indicators
from yearbook.operators.peers import (
    deduplicate_requests,
    distinct_peer_names,
    build_peer_comparison,
    build_standings,
)
from yearbook.operators.sizing import materialise_if_large
from yearbook.operators.skew import skew_join
from yearbook.schema import INDICATOR_KEY, LABEL, GROWTH_RANK
from yearbook.sources.scratch import materialize, scratch_path, write_table
from yearbook.sources.tables import Tables

NUM_RECOMMENDATIONS = 3

_REPORT_TEMPLATE = """# Education report: {focus}

Peers: {peers}. Growth runs from a country's first to its last reported year, and rank 1 is the highest \
growth among all countries.

## 1. Standing against peers

{standing}

## 2. Stagnation and acceleration

- Accelerated (5% or more): {accelerated}
- Moderate (between 1% and 5%): {moderate}
- Stagnant (within 1% of no change): {stagnant}
- Declining (below -1%): {declining}

## 3. Recommendations

{advice}
"""

_SECTION_TEMPLATE = """### {topic} ({code})

{verdict}

| Country | Years | First value | Latest value | Growth | Rank |
| --- | --- | ---: | ---: | ---: | ---: |
{rows}"""

_ROW_TEMPLATE = (
    "| {country} | {first_year} to {last_year} | {first} | {last} | {growth} | {rank} |"
)

_ADVICE_TEMPLATE = "**{action} {topic}.** {course}{remark}"

# Fallback recommendations for a country with fewer than three indicators.
_GENERAL_ADVICE = [
    "**Complete the record.** Report every chosen indicator yearly, under one official country name.",
    "**Agree on a peer group.** Choose countries that report the same indicators, and compare every year.",
    "**Set targets.** Tie each indicator to a five-year target, so that progress can be judged.",
]


def _percent(growth_col: str) -> Column:
    return F.coalesce(
        F.concat(fixed(F.col(growth_col), 2), F.lit("%")), F.lit("undefined")
    )


def _format_table_row(prefix: str) -> Column:
    """Format a country's Markdown table row, or return null for a peer that does not report the indicator."""
    rank = format_template(
        "{rank} of {ranked}", rank=f"{prefix}_rank", ranked=f"{prefix}_ranked"
    )
    return format_template(
        _ROW_TEMPLATE,
        country=markdown_text(F.col(f"{prefix}_country")),
        first_year=f"{prefix}_first_year",
        last_year=f"{prefix}_last_year",
        first=fixed(F.col(f"{prefix}_first_value"), 2),
        last=fixed(F.col(f"{prefix}_value"), 2),
        growth=_percent(f"{prefix}_growth"),
        rank=F.coalesce(rank, F.lit("unranked")),
    )


def _build_findings(
    requests: DataFrame, ranking: DataFrame, catalog: Catalog, specs: DataFrame
) -> DataFrame:
    """Return the focus country's metrics and a peer summary, one row per request and indicator it reports."""
    direction = F.when(F.col("higher_is_better"), 1).when(
        ~F.col("higher_is_better"), -1
    )
    directions = specs.select(*INDICATOR_KEY, direction.alias("direction"))
    pairs = skew_join(
        build_peer_comparison(requests, ranking, "left"),
        directions,
        INDICATOR_KEY,
        "left",
    )

    peer_gap = F.col("direction") * (F.col("peer_value") - F.col("focus_value"))
    focus_cols = [name for name in pairs.columns if name.startswith("focus_")]
    findings = pairs.groupBy(
        "request_id", *INDICATOR_KEY, "direction", *focus_cols
    ).agg(
        concat_ordered(_format_table_row("peer"), F.col("peer_country"), "\n").alias(
            "peer_rows"
        ),
        F.count(F.col("focus_growth") > F.col("peer_growth")).alias("compared"),
        F.count_if(F.col("focus_growth") > F.col("peer_growth")).alias("outgrown"),
        F.max(
            F.when(peer_gap > 0, F.struct(peer_gap, "peer_country", "peer_value"))
        ).alias("best_peer"),
    )
    best_peer = format_template(
        "{name} ({value})",
        name=markdown_text(F.col("best_peer.peer_country")),
        value=fixed(F.col("best_peer.peer_value"), 2),
    )
    topic = markdown_text(F.replace(LABEL, F.lit("_"), F.lit(" ")))
    return label_indicators(findings, catalog).withColumns(
        {"topic": topic, "best_peer": best_peer}
    )


def _format_section() -> Column:
    growth_summary = F.when(
        F.col("compared") > 0,
        format_template(
            "Growth exceeded that of {outgrown} of {compared} peers.",
            outgrown="outgrown",
            compared="compared",
        ),
    ).otherwise("Growth cannot be compared with that of any peer.")
    level_summary = format_template(
        "The peer furthest ahead in its latest value is {peer}.", peer="best_peer"
    )
    direction_note = F.when(F.col("direction") < 0, "Lower values are better here.")
    return format_template(
        _SECTION_TEMPLATE,
        topic="topic",
        code=markdown_text(F.col("indicator_code")),
        verdict=F.concat_ws(" ", growth_summary, level_summary, direction_note),
        rows=F.concat_ws(
            "\n", _format_table_row("focus"), F.nullif("peer_rows", F.lit(""))
        ),
    )


def _has_history() -> Column:
    return F.col("focus_last_year") > F.col("focus_first_year")


def _describe_trend() -> Column:
    """Describe the change in the focus country's value in one sentence."""
    template_args = {
        "first": fixed(F.col("focus_first_value"), 2),
        "last": fixed(F.col("focus_value"), 2),
        "first_year": "focus_first_year",
        "last_year": "focus_last_year",
    }
    trend_text = format_template(
        "It went from {first} in {first_year} to {last} in {last_year}.",
        **template_args,
    )
    return F.when(_has_history(), trend_text).otherwise(
        format_template("It stood at {last} in {last_year}.", **template_args)
    )


def _select_advice() -> Column:
    """Return the highest-priority recommendation for an indicator, as a struct that sorts by urgency."""
    is_stagnant = growth_class(F.col("focus_growth")) == "stagnant"
    improvement = F.col("direction") * (
        F.col("focus_value") - F.col("focus_first_value")
    )
    peer_remark = F.coalesce(
        format_template(" Study the policies of {peer}.", peer="best_peer"), F.lit("")
    )
    # (condition, action, remark) tuples, ordered from most to least urgent.
    rules = [
        ((improvement < 0) & ~is_stagnant, "Reverse the setback in", peer_remark),
        (
            improvement.isNotNull() & _has_history() & is_stagnant,
            "Restart progress in",
            peer_remark,
        ),
        (F.col("best_peer").isNotNull(), "Close the gap in", peer_remark),
        (~_has_history(), "Report every year on", " One year shows no trend."),
        (
            improvement > 0,
            "Protect the gains in",
            " Secure the funding behind this progress.",
        ),
        (F.lit(True), "Keep watch on", " Check what this means for planning."),
    ]
    conditions, actions, remarks = (
        F.array(*map(F.lit, values)) for values in zip(*rules)
    )
    rule_index = F.array_position(conditions, True) - 1
    text = format_template(
        _ADVICE_TEMPLATE,
        action=actions[rule_index],
        topic="topic",
        course=_describe_trend(),
        remark=remarks[rule_index],
    )
    return F.struct(
        rule_index.alias("urgency"),
        F.zeroifnull(-F.abs("focus_growth")).alias("size"),
        text.alias("text"),
    )


def render_reports(
    requests: DataFrame, ranking: DataFrame, catalog: Catalog, specs: DataFrame
) -> DataFrame:
    """Render one `report` per request, even if there is no data for its focus country."""
    requests = materialise_if_large(deduplicate_requests(requests))
    code = F.col("indicator_code")
    trend = growth_class(F.col("focus_growth"))
    indicator_summary = format_template(
        "{topic} ({growth})", topic="topic", growth=_percent("focus_growth")
    )
    growth_classes = ("accelerated", "moderate", "stagnant", "declining")
    sections = (
        _build_findings(requests, ranking, catalog, specs)
        .groupBy("request_id")
        .agg(
            concat_ordered(_format_section(), code, "\n\n").alias("standing"),
            F.sort_array(F.collect_list(_select_advice()))["text"].alias("advice"),
            *(
                concat_ordered(
                    F.when(trend == name, indicator_summary), code, ", "
                ).alias(name)
                for name in growth_classes
            ),
        )
    )

    def default_if_empty(text: Column | str) -> Column:
        return F.coalesce(F.nullif(text, F.lit("")), F.lit("none"))

    advice = F.slice(
        F.concat(F.coalesce("advice", F.array()), F.lit(_GENERAL_ADVICE)),
        1,
        NUM_RECOMMENDATIONS,
    )
    numbered_advice = F.transform(
        advice,
        lambda text, index: format_template(
            "{number}. {text}", number=index + 1, text=text
        ),
    )
    report = format_template(
        _REPORT_TEMPLATE,
        focus=F.coalesce(
            markdown_text(F.col("focus_country")), F.lit("no country named")
        ),
        peers=default_if_empty(
            markdown_text(F.array_join(distinct_peer_names(), "; "))
        ),
        standing=F.coalesce(
            "standing",
            F.lit("No chosen indicator has a value under this country name."),
        ),
        advice=F.array_join(numbered_advice, "\n"),
        **{name: default_if_empty(name) for name in growth_classes},
    )
    return requests.join(sections, "request_id", "left").select(
        "request_id", "focus_country", report.alias("report")
    )


def report_on(
    ranking: DataFrame,
    focus_country: str,
    peer_countries: Sequence[str],
    lower_is_better: Sequence[str] = (),
) -> str:
    """Render one country's report from a published ranking. Higher is better, except for codes in `lower_is_better`."""
    label = F.coalesce(F.max(LABEL), "indicator_code").alias(LABEL)
    indicators = materialize(
        ranking.groupBy(*INDICATOR_KEY).agg(F.count(GROWTH_RANK).alias("ranked"), label)
    )
    specs = indicators.withColumn(
        "higher_is_better", ~F.col("indicator_code").isin(*lower_is_better)
    )
    filtered_ranking = skew_join(
        ranking.filter(F.col("country_name").isin(focus_country, *peer_countries)),
        indicators,
        INDICATOR_KEY,
    ).drop(LABEL)
    request = ranking.sparkSession.range(1).select(
        F.col("id").alias("request_id"),
        F.lit(focus_country).alias("focus_country"),
        F.lit(list(peer_countries)).cast("array<string>").alias("peer_countries"),
    )
    return render_reports(request, filtered_ranking, indicators, specs).first().report


@job
def policy_report_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Markdown report per request with a peer comparison, trends and three recommendations."""
    tables = Tables(spark, data_dir)
    specs = tables.stored_or_empty("indicator_specs")
    reports = render_reports(
        tables.requests,
        build_standings(tables.panel, tables.catalog),
        tables.catalog,
        specs,
    )
    return write_table(reports, output_dir or scratch_path(spark, "reports"))
