"""Grammar-compressed token shards with random access to any document or token range.

Each file contains the concatenated shards of one task. A shard consists of the `MAGIC` header, seven arrays in
NumPy's `.npy` format, and the raw symbols:

| Array | Content |
| --- | --- |
| doc_ids, null_mask | Document ids in ascending order, and their null mask |
| offsets | The token offset of each document within the shard, followed by the end offset |
| terminals, rules, lengths | The `Grammar` |
| seek_index | The symbol and token offsets of every `MARK_SYMBOLS`-th symbol and of the end of the shard |

The `manifest` Parquet table is written last, next to the files. It records each shard's location and token range.
"""

import io
import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from yearbook.llm.files import create_file, resolve_empty_output_dir, open_file
from yearbook.llm.grammar import Grammar, compress
from yearbook.llm.rows import limit_arrow_batch_size, text_or_empty
from yearbook.llm.tokenizing import Encoder
from yearbook.llm.words import (
    CHUNK_BYTES,
    iter_chunk_slices,
    sizes_to_offsets,
    is_run_start,
)
from yearbook.operators.ordering import with_running_sums
from yearbook.operators.sizing import shuffle_partitions, task_count
from yearbook.sources import storage
from yearbook.sources.scratch import materialize, write_table

MAGIC = b"re-pair token shard 1\n"
MARK_SYMBOLS = 256
SHARD_TOKENS = 2**20

# Tokenization is expensive, so its tasks get less input than usual. Even smaller tasks would re-encode the same words.
_COST = 2
_READ_TOKENS = 2**18
_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string()}
    | dict.fromkeys(["offset", "n_bytes", "n_docs", "n_tokens"], pa.int64())
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "file": pa.string(),
    }
)


class TokenShard:
    """Reader for the shard at a file's current offset. Metadata is loaded eagerly and symbols are read on demand."""

    def __init__(self, file: BinaryIO):
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError("Not a token shard")
        doc_ids, null_mask, self.offsets, *grammar_arrays, seek_index = (
            np.lib.format.read_array(file) for _ in range(7)
        )
        self.doc_ids = pa.array(doc_ids, mask=null_mask)
        self.grammar = Grammar(*grammar_arrays)
        self.symbols_before, self.ids_before = seek_index.astype(np.int64)
        self.file, self.symbols_at = file, file.tell()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the shard's token ids in the range `[start, stop)`."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(f"The shard has no ids from {start} to {stop}")
        start_block = np.searchsorted(self.ids_before, start, "right") - 1
        stop_block = np.searchsorted(self.ids_before, stop)
        symbol_dtype = self.grammar.rules.dtype
        token_offset = self.ids_before[start_block]
        n_bytes = (
            self.symbols_before[stop_block] - self.symbols_before[start_block]
        ) * symbol_dtype.itemsize
        self.file.seek(
            self.symbols_at + self.symbols_before[start_block] * symbol_dtype.itemsize
        )
        if len(symbol_bytes := self.file.read(n_bytes)) < n_bytes:
            raise ValueError("The shard is cut off")
        return self.grammar.expand(
            np.frombuffer(symbol_bytes, symbol_dtype),
            start - token_offset,
            stop - token_offset,
        )

    def document(self, index: int) -> np.ndarray:
        """Read the token ids of the document at `index`, including its end-of-sequence (EOS) token."""
        return self.read(*self.offsets[index : index + 2])


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def shard_bytes(
    doc_ids: pa.Array, token_counts: np.ndarray, token_ids: np.ndarray
) -> bytes:
    """Compress and serialise a shard from concatenated `token_ids` and per-document `token_counts`."""
    grammar, symbols = compress(token_ids)
    doc_arrays = (
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        sizes_to_offsets(token_counts),
    )
    seek_points = np.append(np.arange(0, len(symbols), MARK_SYMBOLS), len(symbols))
    seek_index = _downcast(
        np.stack(
            [seek_points, sizes_to_offsets(grammar.lengths.take(symbols))[seek_points]]
        )
    )
    metadata = io.BytesIO()
    for array in (
        *doc_arrays,
        _downcast(grammar.terminals),
        grammar.rules,
        _downcast(grammar.lengths),
        seek_index,
    ):
        np.save(metadata, array)
    return MAGIC + metadata.getvalue() + symbols.tobytes()


def _iter_shard_contents(
    tokenizer_json: Broadcast,
    eos_id: int,
    shard_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[tuple]]:
    """Encode a task's documents in chunks, yielding the buffered chunks whenever they fill a shard."""
    encoder, buffered_chunks, n_tokens = None, [], 0
    for batch in batches:
        encoder = encoder or Encoder(tokenizer_json.value)
        for chunk in iter_chunk_slices(
            batch["text"], 2 * min(CHUNK_BYTES, shard_tokens)
        ):
            token_ids, token_counts = encoder.encode(batch["text"][chunk], eos_id)
            buffered_chunks.append((batch["doc_id"][chunk], token_counts, token_ids))
            if (n_tokens := n_tokens + len(token_ids)) >= shard_tokens:
                # Compression allocates through NumPy, which cannot reuse memory retained by Arrow's pool.
                pa.default_memory_pool().release_unused()
                yield buffered_chunks
                buffered_chunks, n_tokens = [], 0
    if buffered_chunks:
        yield buffered_chunks


def _write_shards(
    folder: str, shard_contents: Iterator[list[tuple]]
) -> Iterator[pa.RecordBatch]:
    file_name = f"part-{TaskContext.get().partitionId():08d}.tokens"
    entries = []
    if first_shard := next(shard_contents, None):
        with create_file(f"{folder}/{file_name}") as file:
            for chunks in chain([first_shard], shard_contents):
                doc_ids, token_counts, token_ids = zip(*chunks)
                offset, token_counts = file.tell(), np.concatenate(token_counts)
                n_bytes = file.write(
                    shard_bytes(
                        pa.concat_arrays(doc_ids),
                        token_counts,
                        np.concatenate(token_ids),
                    )
                )
                entries.append(
                    dict(
                        zip(
                            _MANIFEST_SCHEMA.names,
                            (
                                file_name,
                                offset,
                                n_bytes,
                                len(token_counts),
                                token_counts.sum(),
                            ),
                        )
                    )
                )
        yield pa.RecordBatch.from_pylist(entries, _MANIFEST_SCHEMA)


def get_default_tokenizer_path() -> str:
    """Return the path of the word-level BPE vocabulary under `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int = 1,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize every row, append `eos_id`, write the token ids in `doc_id` order, and return the manifest.

    A shard is closed once it reaches `shard_tokens` tokens, and never splits a document. Rows with duplicate ids are
    all written, ordered by text hash, and null ids sort first. An empty text produces only the EOS token.
    `tokenizer_file` is read on the driver. A retried task rewrites the same files.
    """
    spark = docs.sparkSession
    folder = resolve_empty_output_dir(spark, folder)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    rows = limit_arrow_batch_size(docs).select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        # Exact duplicates can be written in any order, so use the source partition id to spread them across tasks.
        F.spark_partition_id().alias("origin"),
        text_or_empty().alias("text"),
    )
    partitioned = rows.repartitionByRange(
        task_count(docs, _COST), "doc_id", "text_hash", "origin"
    )
    text = F.make_valid_utf8("text").alias("text")
    sorted_docs = partitioned.sortWithinPartitions("doc_id", "text_hash").select(
        "doc_id", text
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_shards(
            folder, _iter_shard_contents(tokenizer_json, eos_id, shard_tokens, batches)
        )

    entries = materialize(
        sorted_docs.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )
    manifest = with_running_sums(
        entries, [], F.struct("file", "offset"), end=F.col("n_tokens")
    )
    return write_table(
        manifest.withColumn("start", F.col("end") - F.col("n_tokens")).drop("end"),
        f"{folder}/manifest",
    )


def _iter_shard_documents(
    shard: TokenShard, shard_start: int, file: str
) -> Iterator[pa.RecordBatch]:
    batch_starts = np.flatnonzero(
        is_run_start(shard.offsets[:-1] // _READ_TOKENS)
    ).tolist()
    for start, stop in pairwise([*batch_starts, len(shard.doc_ids)]):
        offsets = shard.offsets[start : stop + 1]
        n_docs = stop - start
        token_ids = shard.read(offsets[0], offsets[-1]).astype("<u4", copy=False)
        buffers = [
            None,
            pa.py_buffer((offsets - offsets[0]) * token_ids.itemsize),
            pa.py_buffer(token_ids),
        ]
        ids_by_doc = pa.Array.from_buffers(pa.large_binary(), n_docs, buffers).cast(
            pa.binary()
        )
        metadata_cols = [
            shard.doc_ids[start:stop],
            shard_start + offsets[:-1],
            np.diff(offsets),
        ]
        yield pa.record_batch(
            [*metadata_cols, ids_by_doc, pa.repeat(file, n_docs)],
            schema=_DOCUMENTS_SCHEMA,
        )


def _read_shards(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_file(f"{folder}/{entry['file']}") as file:
            file.seek(entry["offset"])
            yield from _iter_shard_documents(
                TokenShard(file), entry["start"], entry["file"]
            )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, global `start` offset, `n_tokens`, little-endian uint32 `ids` and `file`."""
    manifest = spark.read.parquet(f"{storage.literal(folder)}/manifest").select(
        "file", "offset", "start"
    )
    read_partition = partial(_read_shards, storage.qualify_path(spark, folder))
    partitioned = manifest.repartition(shuffle_partitions(manifest), "file", "offset")
    return partitioned.mapInArrow(read_partition, from_arrow_schema(_DOCUMENTS_SCHEMA))


def compute_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return the output of `read_token_shards` with each document's `ids` replaced by their CRC-32, for auditing."""
    documents = read_token_shards(spark, folder)
    return documents.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "file"
    )
