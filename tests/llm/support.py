"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, arrow_to_tuples
from yearbook.llm.rows import WORD_PATTERN

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "One  two\tTHREE\r\nfour",
    "É é İ ß ΣΑΣ 漢字 😀 a\u00a0b c\u2028d e\u0301, J\u030c.",
    "nul\0inside \0 and <|endoftext|> it's, we'll. 'S 1,000.5 ..,. a.b",
    "x" * 5000 + " " + "x" * 5000,
]

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "hash",
    "kept",
    "size",
    "copies",
    "slot",
    "lines",
    "host",
    "count",
    "a.b",
    "c`d",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate deterministic text of `n_words` random lowercase words."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=n_words)
    return " ".join(f"w{word_id}" for word_id in word_ids).translate(
        str.maketrans("0123456789", "abcdefghij")
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], schema_suffix: str = ""
) -> DataFrame:
    return create_df(spark, rows, f"doc_id bigint, text string{schema_suffix}")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    ).withColumn("tags", F.expr("map('a', 1)"))


def assert_columns_pass_through(result_df: DataFrame, input_df: DataFrame) -> list:
    """Assert that the columns added by `with_conflicting_columns` are unchanged, and return the collected rows."""
    assert result_df.dtypes == input_df.dtypes
    rows = result_df.collect()
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    return rows


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return arrow_to_tuples(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(df)))
