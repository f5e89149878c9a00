"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, mix and tokenise.

Each stage takes the Spark session, the previous stage's output and the input table directory.
"""

from pyspark.sql import DataFrame, SparkSession

from yearbook.llm.decontamination import drop_contaminated
from yearbook.llm.jobs import read_corpus_table, write_and_audit_token_shards
from yearbook.llm.mixing import mix_sources
from yearbook.llm.near_duplicates import drop_near_duplicates
from yearbook.llm.quality import filter_by_quality
from yearbook.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or symbol-heavy."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match its weight. Copies of a document keep its ID."""
    return mix_sources(docs)


def tokenise(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each document's token IDs to shards, and return its start offset and checksum."""
    return write_and_audit_token_shards(docs, output_dir)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, saving the token shards to `output_dir` if provided.

    Intermediate results are materialized as Parquet, so losing an executor does not recompute earlier stages.
    """
    *transform_stages, (_, output_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return output_stage(spark, docs, sf_dir, output_dir)
