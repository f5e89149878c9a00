"""Cross-document line deduplication with an incremental index, using only DataFrame functions.

The index is a set of sorted runs of line hashes. Each batch is sort-merge anti-joined against every run. Unmatched
hashes are written as a new run, and one document in the batch keeps each of those lines. Every other occurrence is
logged as a duplicate. When a level reaches `fanout` runs, they are compacted into one run at the next level, so a
batch joins against a logarithmic number of runs. Each run has one sorted file per hash bucket, so these joins never
shuffle the index.
"""

import re
import uuid
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.cells import evaluate_once
from yearbook.llm.rows import WHITE_SPACE, lower_ascii, packed, text_or_empty
from yearbook.operators.sizing import task_count
from yearbook.operators.skew import skew_join
from yearbook.sources import storage
from yearbook.sources.batch_table import BatchTable
from yearbook.sources.scratch import materialize, scratch_path

MIN_CHARS = 20
MIN_DOCUMENTS = 3

_COMMIT_MARKER = "_COMMITTED"
_RUN_SCHEMA = "line_hash binary, keeper bigint"
_ROW_KEY = ["doc", "text_hash"]


def _build_row_key() -> dict[str, Column]:
    """Build the row key columns. Null ids sort lowest, and the text hash distinguishes rows that share an id."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63)))
    return {"doc": doc_id, "text_hash": F.xxhash64(text_or_empty())}


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def hash_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return the position and 128-bit `line_hash` of each normalised line with at least `min_chars` code points.

    Normalisation trims ASCII whitespace and lowercases A to Z.
    """
    lines = packed(docs, **_build_row_key(), lines=_split_lines()).select(
        *_ROW_KEY, F.posexplode("lines")
    )
    stripped = lines.withColumn(
        "line", evaluate_once(F.btrim("col", F.lit(WHITE_SPACE)))
    )
    line_hash = F.unhex(F.md5(lower_ascii(F.col("line")))).alias("line_hash")
    return stripped.filter(F.length("line") >= min_chars).select(
        *_ROW_KEY, F.col("pos").alias("line_no"), line_hash
    )


class IndexRun(NamedTuple):
    """A sorted run of the hashes added by batches `first` to `last`, inclusive."""

    first: int
    last: int
    level: int
    buckets: int

    @property
    def name(self) -> str:
        return f"batches-{self.first:09d}-{self.last:09d}-level-{self.level}-buckets-{self.buckets}"


class LineIndex:
    """A persistent index of line hashes, stored in a directory. It is safe to reopen after a crash at any point.

    A run is committed once its marker file exists. Runs superseded by compaction are ignored and may be archived.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int, fanout: int = 4):
        if fanout < 2:
            raise ValueError("A compaction needs at least two runs")
        self.spark = spark
        self.folder = storage.qualify_path(spark, folder)
        self.buckets = buckets
        self.fanout = fanout
        self.repeats = BatchTable(spark, f"{self.folder}/repeats")

    def _path(self, run: IndexRun) -> str:
        return f"{self.folder}/runs/{run.name}"

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first."""
        markers = storage.glob_paths(
            self.spark, f"{storage.literal(self.folder)}/runs/*/{_COMMIT_MARKER}"
        )
        committed_runs = [
            IndexRun(*map(int, re.findall(r"\d+", marker.split("/")[-2])))
            for marker in markers
        ]
        active_runs = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def _rows_of(self, *runs: IndexRun) -> DataFrame:
        return self.spark.read.schema(_RUN_SCHEMA).parquet(
            *(storage.literal(self._path(run)) for run in runs)
        )

    def _in_buckets(self, run: IndexRun) -> DataFrame:
        """Read a run as a bucketed table, registered temporarily because Spark only supports bucketing on tables."""
        table = f"line_run_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS LOCATION {{path}}",
            path=self._path(run),
        )
        try:
            return self.spark.table(table)
        finally:
            self.spark.sql(f"DROP TABLE {table}")

    def _write(self, run: IndexRun, hashes: DataFrame) -> None:
        table = f"line_run_{uuid.uuid4().hex}"
        writer = hashes.write.bucketBy(run.buckets, "line_hash").sortBy("line_hash")
        writer.saveAsTable(
            table, format="parquet", mode="overwrite", path=self._path(run)
        )
        self.spark.sql(f"DROP TABLE {table}")

    def _commit(self, run: IndexRun) -> None:
        storage.touch(self.spark, f"{self._path(run)}/{_COMMIT_MARKER}")

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the hashes in `lines` that are not yet indexed, each with its highest document id as `keeper`."""
        hashes = (
            lines.groupBy("line_hash")
            .agg(F.max("doc").alias("keeper"))
            .repartition(self.buckets, "line_hash")
        )
        for run in self.runs():
            hashes = hashes.join(
                self._in_buckets(run).hint("merge"), "line_hash", "anti"
            )
        return hashes

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Index a batch of `hash_lines` output. Batch ids start at 0, and adding a batch is idempotent."""
        next_batch_id = max((run.last + 1 for run in self.runs()), default=0)
        if batch_id > next_batch_id:
            raise ValueError(
                f"Batch {next_batch_id} must be added before batch {batch_id}"
            )
        if batch_id == next_batch_id:
            run = IndexRun(batch_id, batch_id, 0, self.buckets)
            self._write(run, self.unseen(lines))
            # Read the run unbucketed so the join partitions on both document and hash, avoiding skew on common lines.
            retained = self._rows_of(run).toDF("line_hash", "doc")
            self.repeats.append(
                batch_id, lines.join(retained, retained.columns, "anti")
            )
            self._commit(run)
        self.compact()

    def compact(self) -> None:
        """Merge the newest `fanout` runs repeatedly while they are all at the same level."""
        while (
            len(latest := self.runs()[-self.fanout :]) == self.fanout
            and latest[0].level == latest[-1].level
        ):
            merged = IndexRun(
                latest[0].first, latest[-1].last, latest[0].level + 1, self.buckets
            )
            self._write(
                merged, self._rows_of(*latest).repartition(self.buckets, "line_hash")
            )
            self._commit(merged)

    def lines_to_drop(self, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
        """Return the duplicates of lines seen in at least `min_documents` documents so far, counting the `keeper`."""
        duplicates = self.repeats.read()
        doc_counts = duplicates.groupBy("line_hash").agg(
            (F.count_distinct("doc") + 1).alias("holders")
        )
        common_hashes = materialize(
            doc_counts.filter(F.col("holders") >= min_documents).select("line_hash")
        )
        return skew_join(duplicates, common_hashes, ["line_hash"])


def _apply_line_drops(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    """Remove the given lines and return each `row` with its `n_lines`, `n_dropped` and remaining `text`."""
    drops = materialize(
        lines_to_drop.groupBy(*_ROW_KEY).agg(F.collect_set("line_no").alias("gone"))
    )
    joined = skew_join(
        packed(docs, **_build_row_key()), drops, _ROW_KEY, "left"
    ).withColumn("text", F.col("row.text"))
    lines = F.col("lines")
    dropped_line_nos = F.col("gone")
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_line_nos
    )
    retained_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
    )
    return joined.withColumn("lines", evaluate_once(_split_lines())).select(
        "row",
        F.size(lines).cast("bigint").alias("n_lines"),
        F.zeroifnull(F.array_size(dropped_line_nos)).cast("bigint").alias("n_dropped"),
        F.when(dropped_line_nos.isNull(), F.col("text"))
        .otherwise(retained_text)
        .alias("text"),
    )


def drop_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    """Remove the lines returned by `LineIndex.lines_to_drop` or `find_common_lines`, preserving all columns."""
    return (
        _apply_line_drops(docs, lines_to_drop)
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )


def find_common_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = MIN_CHARS,
    batches: int = 5,
) -> DataFrame:
    """Find lines that occur in at least `min_documents` documents, excluding occurrences in the highest `doc_id`.

    The corpus is loaded into a new index in `batches` id ranges, highest first. Batching does not affect the result.
    Rows that share an id count as one document, and all rows with a null id count as one document with the lowest id.
    """
    spark, doc_id = docs.sparkSession, F.col("doc")
    lines = materialize(hash_lines(docs, min_chars))
    percentiles = F.lit([step / batches for step in range(1, batches + 1)])
    boundaries = lines.agg(F.approx_percentile(doc_id, percentiles)).first()[0] or []
    index = LineIndex(spark, scratch_path(spark, "line-index"), task_count(lines))
    for batch_id, (upper, lower) in enumerate(
        pairwise([None, *sorted(set(boundaries[:-1]), reverse=True), None])
    ):
        batch = lines if upper is None else lines.filter(doc_id <= upper)
        index.add(batch_id, batch if lower is None else batch.filter(doc_id > lower))
    return index.lines_to_drop(min_documents)


def dedup_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = MIN_CHARS,
    batches: int = 5,
) -> DataFrame:
    """Drop the lines from `find_common_lines` and return `doc_id`, `n_lines`, `n_dropped` and `text` per input row.

    Lines are split on LF. Null or empty text counts as one empty line. If every line is dropped, the text is empty.
    """
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    deduped = _apply_line_drops(
        docs, find_common_lines(docs, min_documents, min_chars, batches)
    )
    return deduped.select("row.doc_id", "n_lines", "n_dropped", "text")
