"""Jobs that run the corpus operators on a directory of tables. Each reads its full table and uses default settings.

Jobs that write files use `output_dir` if given, or else scratch space that lasts for the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.llm import (
    backoff,
    decontamination,
    line_dedup,
    mixing,
    near_duplicates,
    quality,
    sharding,
    warc,
)
from yearbook.llm.token_shards import (
    get_default_tokenizer_path,
    compute_token_checksums,
    write_token_shards,
)
from yearbook.operators.skew import skew_join
from yearbook.sources.scratch import scratch_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `pages` or `benchmark` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics and quality flags for each document."""
    return quality.evaluate_quality(read_corpus_table(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and mark the lowest id in each group as kept."""
    return near_duplicates.near_duplicate_groups(read_corpus_table(spark, data_dir))


def sharded_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to size-limited shards, then read back each document's shard assignment."""
    shard_dir = output_dir or scratch_path(spark, "shards")
    shards = sharding.write_shards(read_corpus_table(spark, data_dir), shard_dir)
    docs = sharding.read_shards(spark, shard_dir).select(
        "doc_id", "shard", sharding.document_bytes().alias("n_bytes")
    )
    shards = shards.withColumnsRenamed(
        {"n_docs": "shard_docs", "n_bytes": "shard_bytes"}
    )
    return skew_join(docs, shards, ["shard"]).select(
        "doc_id", "n_bytes", *shards.columns
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many times to sample each document to match the target source weights."""
    return mixing.plan_mix(read_corpus_table(spark, data_dir))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, make the archives seekable, and read the records back through their indexes."""
    stream_dir = scratch_path(spark, "streams")
    archive_dir = output_dir or scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), stream_dir)
    if (
        failure := warc.normalise_archives(spark, stream_dir, archive_dir)
        .filter(F.col("error").isNotNull())
        .first()
    ):
        raise OSError(f"{stream_dir}/{failure.archive} is damaged: {failure.error}")
    return warc.read_pages(spark, archive_dir, with_payload=False).drop(
        "url", "archive", "offset", "length"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(
        read_corpus_table(spark, data_dir), benchmark
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a word trigram model built from all other documents."""
    return backoff.score_documents(read_corpus_table(spark, data_dir))


def write_and_audit_token_shards(
    docs: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write documents to token shards, then read back each document's start offset and checksum."""
    shard_dir = output_dir or scratch_path(docs.sparkSession, "tokens")
    write_token_shards(docs, shard_dir, get_default_tokenizer_path())
    return compute_token_checksums(docs.sparkSession, shard_dir).drop("file")


def tokenised_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as grammar-compressed token ids, and read them back."""
    return write_and_audit_token_shards(read_corpus_table(spark, data_dir), output_dir)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines that occur in three or more documents, and hash each document's remaining text."""
    deduped = line_dedup.dedup_lines(read_corpus_table(spark, data_dir))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
