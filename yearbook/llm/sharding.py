"""Size-bounded sharding using extendible hashing.

A shard contains the documents whose hash starts with its `depth`-bit `prefix`. All documents start in one bucket, and
only oversized buckets are split, on the next hash bit. As the corpus grows, shards are therefore only ever split, and
the directory can look up a document's shard from its id alone.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearbook.llm.files import resolve_empty_output_dir
from yearbook.llm.rows import packed, text_or_empty
from yearbook.operators.skew import skew_join
from yearbook.sources import storage
from yearbook.sources.scratch import materialize, write_table

SHARD_BYTES = 16 * 2**20
HASH_BITS = 62
_ID_BYTES = 8

# Minimum and maximum number of lookahead bits per pass over the oversized buckets.
_LEAST_BITS, _MOST_BITS = 8, 20


def document_hash() -> Column:
    """Compute the sharding hash from the document id, falling back to the text if the id is null."""
    fallback = F.when(F.col("doc_id").isNull(), text_or_empty())
    return F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("bigint"), fallback), 64 - HASH_BITS
    )


def document_bytes() -> Column:
    """Return the bytes a document counts toward the shard size limit: its id plus its UTF-8 text."""
    return F.octet_length(text_or_empty()).cast("bigint") + _ID_BYTES


def _hash_prefix(depth: int | str) -> Column:
    return F.expr(f"shiftright(hash, {HASH_BITS} - {depth})")


def _split_buckets(
    rows: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the leaf buckets after splitting over a depth range. Those at `max_depth` may need further splitting."""
    agg_exprs = [F.sum(name).alias(name) for name in ("n_bytes", "n_docs")]
    agg_exprs += [F.min("hash").alias("hash"), F.max("last_hash").alias("last_hash")]
    prefix_stats = (
        rows.withColumns({"n_docs": F.lit(1), "last_hash": F.col("hash")})
        .groupBy(_hash_prefix(max_depth))
        .agg(*agg_exprs)
    )
    buckets = (
        prefix_stats.withColumn(
            "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        .groupBy("depth", _hash_prefix("depth").alias("prefix"))
        .agg(*agg_exprs)
        .withColumn(
            "splits",
            (F.col("n_bytes") > max_bytes) & (F.col("hash") < F.col("last_hash")),
        )
    )
    parent_window = Window.partitionBy("depth", F.shiftright("prefix", 1))
    is_parent_splittable = F.min("hash").over(parent_window) < F.max("last_hash").over(
        parent_window
    )
    is_reachable = (F.col("depth") == 0) | (
        F.sum("n_bytes").over(parent_window) > max_bytes
    ) & is_parent_splittable
    return buckets.withColumn("reached", is_reachable).filter(
        f"reached AND (NOT splits OR depth = {max_depth})"
    )


def plan_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return one row per non-empty shard: `shard`, `depth`, `prefix`, `n_docs`, `n_bytes` and `oversized`.

    In binary, the `shard` id is a 1 followed by the prefix. Rows with the same id go to the same shard. A shard is
    `oversized` only if it holds a single document, or the rows of a single id, and still exceeds the limit.
    """
    rows = materialize(
        docs.select(document_hash().alias("hash"), document_bytes().alias("n_bytes"))
    )
    largest_bucket_bytes = rows.agg(F.sum("n_bytes")).first()[0] or 1
    depth = -1
    leaf_buckets = []
    while largest_bucket_bytes:
        lookahead_bits = min(
            max(
                math.ceil(math.log2(largest_bucket_bytes / max_bytes)) + 3, _LEAST_BITS
            ),
            _MOST_BITS,
        )
        min_depth = depth + 1
        depth = min(depth + lookahead_bits, HASH_BITS)
        buckets = materialize(_split_buckets(rows, min_depth, depth, max_bytes))
        leaf_buckets.append(buckets.filter("NOT splits"))
        if (
            largest_bucket_bytes := buckets.filter("splits")
            .agg(F.max("n_bytes"))
            .first()[0]
        ):
            rows = rows.withColumn("prefix", _hash_prefix(depth))
            rows = materialize(
                skew_join(
                    rows, buckets.filter("splits").select("prefix"), ["prefix"]
                ).drop("prefix")
            )
    shard_id = F.expr("shiftleft(1L, depth) + prefix")
    is_oversized = F.col("n_bytes") > max_bytes
    shards = reduce(DataFrame.union, leaf_buckets)
    return shards.select(
        shard_id.alias("shard"),
        "depth",
        "prefix",
        "n_docs",
        "n_bytes",
        is_oversized.alias("oversized"),
    )


def build_shard_directory(shards: DataFrame) -> tuple[DataFrame, int]:
    """Return a directory that maps each hash prefix (`slot`) to its shards, and the prefix length in bits.

    Shallow shards span several slots. A large document can make a few shards very deep. Those share a slot, which
    limits the directory size to a few slots per shard.
    """
    n_shards, max_depth = shards.agg(F.count("*"), F.max("depth")).first()
    slot_bits = min(max_depth or 0, n_shards.bit_length() + 1)
    first_slot = (
        f"shiftright(shiftleft(prefix, {HASH_BITS} - depth), {HASH_BITS - slot_bits})"
    )
    slots = F.expr(
        f"sequence({first_slot}, {first_slot} + shiftleft(1L, greatest({slot_bits} - depth, 0)) - 1)"
    )
    return (
        shards.select(F.explode(slots).alias("slot"), "shard", "depth", "prefix"),
        slot_bits,
    )


def assign_shards(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """Add or replace the `shard` column. `shards` must have been planned for these documents."""
    directory, slot_bits = build_shard_directory(shards)
    rows = packed(docs.drop("shard"), hash=document_hash()).withColumn(
        "slot", _hash_prefix(slot_bits)
    )
    return (
        skew_join(rows, directory, ["slot"])
        .filter(_hash_prefix("depth") == F.col("prefix"))
        .select("row.*", "shard")
    )


def write_shards(
    docs: DataFrame, folder: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard to `folder/documents`, and return the plan, stored as `folder/shards`."""
    folder = resolve_empty_output_dir(docs.sparkSession, folder)
    shards = write_table(plan_shards(docs, max_bytes), f"{folder}/shards")
    writer = (
        assign_shards(docs, shards)
        .repartition("shard")
        .sortWithinPartitions("shard", "doc_id")
        .write
    )
    # For empty input, only an unpartitioned write produces a file that preserves the schema.
    writer.parquet(
        f"{folder}/documents",
        partitionBy=[] if shards.isEmpty() else ["shard"],
        compression="zstd",
    )
    return shards


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents written by `write_shards`, including `shard`. Filtering on it prunes partitions."""
    docs = spark.read.parquet(f"{storage.literal(folder)}/documents")
    return docs.withColumn("shard", F.col("shard").cast("bigint"))
