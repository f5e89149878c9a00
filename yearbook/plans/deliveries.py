"""Validate, load and rank a folder of delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.jobs import job
from yearbook.operators.catalog import DEFAULT_CATALOG, Catalog
from yearbook.operators.clean import typed_observations
from yearbook.operators.growth import rank_observations
from yearbook.operators.ordering import with_sequence
from yearbook.plans.extracts import publish_ranking
from yearbook.schema import OBSERVATION_KEY, INPUT_ORDER
from yearbook.sources import storage
from yearbook.sources.batch_table import BatchTable
from yearbook.sources.deliveries import FILE_ORDER, Deliveries
from yearbook.sources.lines import list_files, write_lines
from yearbook.sources.scratch import scratch_path, scratch_step, write_table
from yearbook.sources.tables import Tables


def scan_folder(spark: SparkSession, input_dir: str, quarantine_dir: str) -> DataFrame:
    """Read the raw observations from all files, writing rejected files and malformed lines to `quarantine_dir`."""
    storage.require_disjoint_paths(spark, input_dir, quarantine_dir)
    deliveries = Deliveries.in_files(spark, input_dir)
    write_table(deliveries.set_aside(), quarantine_dir)
    return deliveries.observations()


def quarantine_malformed(
    spark: SparkSession, path: str, quarantine_dir: str
) -> DataFrame:
    """Write the malformed lines of a delivered file or folder to `quarantine_dir` and return them."""
    storage.require_disjoint_paths(spark, path, quarantine_dir)
    return write_table(
        Deliveries.in_files(spark, path).malformed_lines(), quarantine_dir
    )


def rank_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    catalog: Catalog = DEFAULT_CATALOG,
    single_file: bool = False,
    null_text: str | None = None,
) -> DataFrame:
    """Run the ranking pipeline over all files as one input. Writes `ranking` and `set_aside` under `output_dir`."""
    storage.require_disjoint_paths(spark, input_dir, f"{output_dir}/ranking")
    raw = scan_folder(spark, input_dir, f"{output_dir}/set_aside").withColumn(
        INPUT_ORDER, F.struct(*FILE_ORDER)
    )
    ranking = rank_observations(
        typed_observations(raw, null_text=null_text), catalog, INPUT_ORDER
    )
    return publish_ranking(ranking, f"{output_dir}/ranking", single_file)


def _deduplicate_cells(observations: DataFrame) -> DataFrame:
    first_record = F.min(F.struct(*FILE_ORDER, "value"))
    return (
        observations.groupBy(*OBSERVATION_KEY)
        .agg(first_record.alias("first"))
        .select(*OBSERVATION_KEY, "first.*")
    )


class DeliveryLoader:
    """Incrementally loads an inbox directory into a table that keeps the first observation per key.

    Each batch of files is recorded in `claims`, loaded, and finally committed to `ledger`. After an interruption,
    the next run resumes any claimed batch that has no ledger entry. Files must be fully written when they appear,
    and are identified by their path within the inbox.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store
        self.claims = BatchTable(spark, f"{store}/claims")
        self.observations = BatchTable(
            spark, f"{store}/observations", merge=_deduplicate_cells
        )
        self.set_aside = BatchTable(spark, f"{store}/set_aside")
        self.ledger = BatchTable(spark, f"{store}/ledger")

    def run(self, inbox_dir: str, files_per_batch: int = 10_000) -> None:
        """Resume uncommitted batches, then load new files in batches. Writes nothing if all files are loaded."""
        storage.require_disjoint_paths(self.spark, inbox_dir, self.store)
        files = list_files(self.spark, inbox_dir)
        for uncommitted_batch_id in range(
            self.ledger.next_number(), self.claims.next_number()
        ):
            self._load(inbox_dir, uncommitted_batch_id)

        pending_count = self._unclaimed(files).select("file_name").distinct().count()
        for remaining in range(pending_count, 0, -files_per_batch):
            batch = self._unclaimed(files)
            batch_id = self.claims.next_number()
            if remaining > files_per_batch:
                batch_file_names = (
                    batch.select("file_name")
                    .distinct()
                    .orderBy("file_name")
                    .limit(files_per_batch)
                )
                batch = batch.join(batch_file_names, "file_name")
            self.claims.append(batch_id, batch)
            self._load(inbox_dir, batch_id)

    def _unclaimed(self, files: DataFrame) -> DataFrame:
        return (
            files.join(self.claims.read(), "file_name", "left_anti")
            if self.claims.exists()
            else files
        )

    def _load(self, inbox_dir: str, batch_id: int) -> None:
        paths = [
            row.path
            for row in self.claims.read_batch(batch_id).select("path").collect()
        ]
        status = F.when(F.col("refusal").isNull(), "loaded").otherwise("refused")
        with scratch_step(self.spark):
            deliveries = Deliveries.in_files(self.spark, inbox_dir, paths)
            self.observations.append(
                batch_id,
                _deduplicate_cells(typed_observations(deliveries.observations())),
            )
            self.set_aside.append(batch_id, deliveries.set_aside())
            self.ledger.append(
                batch_id,
                deliveries.headers.select(
                    "file_name", status.alias("status"), "refusal"
                ),
            )

    def read(self) -> DataFrame:
        """Return the first observation per key (by file name, line and column), with its source file and line."""
        if not self.observations.exists():
            base_schema = (
                "country_name string, indicator_code string, year bigint, value double"
            )
            return self.spark.createDataFrame(
                [], f"{base_schema}, file_name string, line_no bigint"
            )
        return self.observations.read().select(
            *OBSERVATION_KEY, "value", "file_name", "line_no"
        )


def _restore_folder(archive: DataFrame) -> str:
    restored_dir = scratch_path(archive.sparkSession, "deliveries")
    write_lines(archive, restored_dir)
    return restored_dir


def _with_archived_line_numbers(df: DataFrame, archive: DataFrame) -> DataFrame:
    """Map file line numbers back to the archive's `line_no` values, if those are not sequential from 1."""
    is_sequential = (F.min("line_no") == 1) & (F.max("line_no") == F.count("*"))
    if (
        archive.groupBy("file_name")
        .agg(is_sequential.alias("is_plain"))
        .filter("NOT is_plain")
        .isEmpty()
    ):
        return df
    line_mapping = with_sequence(
        archive.select("file_name", "line_no"), ["file_name"], ["line_no"], ["line_no"]
    )
    with_position = df.withColumnRenamed("line_no", "position")
    return with_position.join(line_mapping, ["file_name", "position"]).select(
        *df.columns
    )


@job
def extract_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file before loading: layout, missing or duplicate headers, malformed lines."""
    return Deliveries.in_archive(Tables(spark, data_dir).delivered_lines).file_report()


@job
def extract_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the delivered files into one raw table with the source file, line and field of each value."""
    archive = Tables(spark, data_dir).delivered_lines
    raw = scan_folder(
        spark, _restore_folder(archive), output_dir or scratch_path(spark, "set-aside")
    )
    raw = raw.withColumnsRenamed({"year": "year_text", "value": "value_text"})
    return _with_archived_line_numbers(raw, archive)


@job
def malformed_line_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine delivered lines with too many fields or invalid quoting, keeping the full text and the reason."""
    archive = Tables(spark, data_dir).delivered_lines
    lines = quarantine_malformed(
        spark, _restore_folder(archive), output_dir or scratch_path(spark, "quarantine")
    )
    return _with_archived_line_numbers(lines, archive)


@job
def extract_folder_to_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the ranking pipeline over the delivered files, which may differ in layout, years and column order."""
    tables = Tables(spark, data_dir)
    input_dir = _restore_folder(tables.delivered_lines)
    return rank_folder(
        spark, input_dir, output_dir or scratch_path(spark, "ranking"), tables.catalog
    )


@job
def resumable_extract_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Incrementally load the delivered files into a keyed table as they arrive in an inbox over several runs."""
    archive = Tables(spark, data_dir).delivered_lines
    inbox_dir = scratch_path(spark, "inbox")
    loader = DeliveryLoader(spark, output_dir or scratch_path(spark, "loaded"))
    # Assign each file to exactly one run by hash, so arrival order is independent of file name order.
    for run in range(runs):
        write_lines(
            archive.filter(F.pmod(F.xxhash64("file_name"), F.lit(runs)) == run),
            inbox_dir,
        )
        loader.run(inbox_dir)
    return _with_archived_line_numbers(loader.read(), archive)
