"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from yearbook.llm.words import CHUNK_BYTES, iter_chunk_slices
from yearbook.operators.sizing import broadcast_if_small
from yearbook.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(name, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses the built-in `lower`, which is equivalent and much faster."""
    translated = F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def row_key(*extra_cols: str) -> Column:
    """Build a compact join key that identifies a row even if its id is null or shared with a different text."""
    return F.struct(
        "doc_id", F.xxhash64(text_or_empty()).alias("text_hash"), *extra_cols
    )


def packed(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `extra_cols` alongside it, avoiding name collisions."""
    return docs.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items())
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on non-null `doc_id`, keeping the text that sorts first. Only duplicates are shuffled in full."""
    id_counts = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = materialize(id_counts.where("count > 1").select("doc_id"))
    if duplicate_ids.isEmpty():
        return docs
    rows = packed(docs, doc_id=F.col("doc_id"), text=text_or_empty())
    duplicate_ids = broadcast_if_small(duplicate_ids)
    min_row = F.min_by("row", F.struct("text", F.col("row").cast("string"))).alias(
        "row"
    )
    deduplicated = rows.join(duplicate_ids, "doc_id").groupBy("doc_id").agg(min_row)
    return (
        rows.join(duplicate_ids, "doc_id", "anti")
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches to a few chunks in the session of `df`, unless a size is already configured.

    The default batch size is 64 MB, and both the JVM and the Python worker hold copies that Spark does not account for.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, 4 * CHUNK_BYTES)
    return df


def apply_text_udf(func: Callable[[pa.Array], Mapping], schema_ddl: str) -> Column:
    """Map each `text` to a `schema_ddl` struct. `func` takes a chunk of texts and returns one array per field."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        output_chunks = []
        for chunk in iter_chunk_slices(texts):
            result = func(texts[chunk])
            arrays = [
                pa.array(result[field.name]).cast(field.type) for field in arrow_type
            ]
            output_chunks.append(
                pa.StructArray.from_arrays(arrays, fields=list(arrow_type))
            )
        return pa.chunked_array(output_chunks, arrow_type).combine_chunks()

    # Mark the UDF as nondeterministic so the optimizer does not evaluate it a second time inside a filter.
    return F.arrow_udf(process_batch, schema).asNondeterministic()(text_or_empty())
