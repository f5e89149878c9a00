"""Mix sources to target weights by systematic sampling, using only DataFrame functions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.llm.rows import WORD_PATTERN, packed, row_key, text_or_empty
from yearbook.operators.ordering import with_running_sums
from yearbook.operators.skew import skew_join
from yearbook.sources.scratch import materialize

# Fractional bits in the fixed-point expected copy counts. Summing integers makes the result independent of order.
_PLACES = 24


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a mix.

    `weights` maps each source to its weight; unlisted sources get zero. A sequence of weights is assigned round-robin
    to the sources in code point order, nulls last. The word budget is `total_share` times the corpus word count, and
    each source is capped at `max_repeats` times its own word count.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    total_share: float = 1.5
    max_repeats: float = 2
    seed: int = 0


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = F.col("source")
    if isinstance(weights, Mapping):
        weight_exprs = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    numbered = with_running_sums(
        sources, [], F.struct(source.isNull().alias("is_null"), source), place=F.lit(1)
    )
    index = ((F.col("place") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), index)
    ).drop("place")


def _compute_targets(size_groups: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `target` word count by water-filling: its weight times a shared scale, up to its cap.

    Sources reach their caps in order of cap-to-weight ratio. Assuming the first k are capped gives a lower bound on
    the scale for the rest, which is exact for the correct k. The scale is therefore the maximum of these bounds.
    """
    sources = materialize(
        size_groups.groupBy("source").agg(
            F.sum(F.col("words") * F.col("count")).alias("source_size")
        )
    )
    sources = materialize(_assign_weights(sources, config.weights))
    size = F.col("source_size")
    weight = F.col("weight")
    total_words, total_weight = sources.agg(
        F.zeroifnull(F.sum(size)), F.zeroifnull(F.sum(weight))
    ).first()
    budget = config.total_share * total_words
    cumulative = with_running_sums(
        sources.filter(weight > 0),
        [],
        size / weight,
        full_size=size,
        full_weight=weight,
    )
    budget_left = budget - config.max_repeats * F.col("full_size")
    weight_left = total_weight - F.col("full_weight")
    max_scale = cumulative.agg(
        F.max(F.when(weight_left > 0, budget_left / weight_left))
    ).first()[0]
    scale = max(max_scale or 0.0, budget / total_weight if total_weight else 0.0)
    return sources.withColumn(
        "target", F.least(size * float(config.max_repeats), weight * scale)
    )


def _build_mix_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    words = F.col("words")
    rows = docs.select(row_key("source").alias("key"), "source", size.alias("size"))
    doc_sizes = rows.groupBy("key", "source", "size").agg(F.count("*").alias("n_rows"))
    doc_sizes = materialize(
        doc_sizes.withColumn("words", F.col("size") * F.col("n_rows"))
    )

    # Compute the prefix sum in two levels, across size groups and within each, so no task processes a whole source.
    # Wrapping the join key in a struct makes the join null-safe.
    join_key = {"by_source": F.struct("source")}
    groups = materialize(
        doc_sizes.groupBy("source", "words").count().withColumns(join_key)
    )
    groups = skew_join(
        groups,
        _compute_targets(groups, config).withColumns(join_key).drop("source"),
        ["by_source"],
    )
    expected_copies = F.zeroifnull(
        F.round(F.try_divide("target", "source_size") * 2**_PLACES).cast("bigint")
    )
    group_total = F.col("expected") * F.col("count")
    groups = with_running_sums(
        groups.withColumn("expected", expected_copies),
        ["source"],
        words,
        through=group_total,
    )
    groups = materialize(
        groups.withColumn("before", F.col("through") - group_total).drop(
            "source", "count", "through"
        )
    )

    seed = F.lit(config.seed)
    rows = skew_join(doc_sizes.withColumns(join_key), groups, ["by_source", "words"])
    sort_key = F.struct(F.xxhash64(seed, "key").alias("draw"), "key")
    cumulative = with_running_sums(
        rows, ["source", "words"], sort_key, within=F.col("expected")
    )
    interval_end = (
        F.col("before")
        + F.col("within")
        + F.pmod(F.xxhash64(seed, "source"), F.lit(2**_PLACES))
    )
    copies = F.shiftright(interval_end, _PLACES) - F.shiftright(
        interval_end - F.col("expected"), _PLACES
    )
    return cumulative.withColumns({"copies": copies, "taken": copies * words})


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each document's `size` in words, source size and `target`, `copies` and sampled word count (`taken`).

    Within a source, documents occupy consecutive intervals whose lengths are their expected copy counts, shifted by
    one random offset. A document gets one copy per integer in its interval, which is its expected count rounded up or
    down. Ordering by size means each source deviates from its target by at most the size of its largest document.
    The result is deterministic for a given input and seed.

    Null is treated as a separate source, and null text has size 0. Rows with the same id, source and text form one
    document with `n_rows` above one: `copies` applies to each row, and `taken` is the total across them.
    """
    columns = (
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "weight",
        "copies",
        "n_rows",
    )
    return _build_mix_plan(docs, config).select("key.doc_id", *columns)


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Replicate each row by its `copies` count from `plan_mix`, preserving all columns."""
    copy_counts = materialize(
        _build_mix_plan(docs, config).filter("copies > 0").select("key", "copies")
    )
    sampled = skew_join(packed(docs, key=row_key("source")), copy_counts, ["key"])
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
