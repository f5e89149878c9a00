"""Performance settings, read from the Spark session so they can be set with `--conf`. None affects results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting in the Spark session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Data within both limits (on disk and in memory) may be broadcast, and skips hot key detection and materialization.
SMALL_INPUT_BYTES = IntSetting("spark.yearbook.smallBytes", 8 * 1024 * 1024)
SMALL_DECODED_BYTES = IntSetting("spark.yearbook.smallDecodedBytes", 96 * 1024 * 1024)

# Groups with more rows than this are split across multiple tasks.
SLICE_ROWS = IntSetting("spark.yearbook.sliceRows", 100_000)

# The equivalent threshold for medians and quantiles, which shuffle only values rather than full rows.
SLICE_VALUES = IntSetting("spark.yearbook.sliceValues", 1_000_000)

# Target in-memory size per task, used to choose the partition count of a large sort.
SORT_BYTES = IntSetting("spark.yearbook.sortBytes", 128 * 1024 * 1024)
