"""Parallel record parsing for CSV files of any size, with support for multiline quoted fields.

The quote state at the end of a line depends only on the line and its starting state. The same holds for a split, so
the first pass reduces each split to a state transition, and a prefix scan over the splits yields their starting states.
The second pass assembles lines into records within each split. Only records that span split boundaries are shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.formatting import concat_ordered
from yearbook.functions.records import ends_in_quotes
from yearbook.operators.skew import skew_join
from yearbook.sources.lines import TextFiles, strip_carriage_return

_RECORD_SCHEMA = "split bigint, position bigint, is_header boolean, is_rest boolean, record string, is_open boolean"


def _make_line_joiner(line_end: str) -> Callable:
    # A nested function is serialized by value, so executors do not need this package installed.
    def join_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Concatenate lines from one that `opens` a quoted field through the next that `closes` it or ends the split."""
        pending = []
        for batch in batches:
            lines = pa.concat_batches([*pending, batch])
            opens, closes, is_last, is_continuation = (
                lines[name].to_numpy(zero_copy_only=False)
                for name in ("opens", "closes", "is_last", "is_rest")
            )
            opens = np.where(is_continuation, ~closes, opens)
            stop_idx = np.append(np.flatnonzero(closes | is_last), len(lines))
            is_start = np.ones(len(lines) + 1, bool)
            open_idx = np.flatnonzero(opens & ~is_last)
            for start, end in zip(
                open_idx.tolist(),
                stop_idx[np.searchsorted(stop_idx, open_idx + 1)].tolist(),
            ):
                if is_start[start]:
                    is_start[start + 1 : end + 1] = False
            offsets = np.flatnonzero(is_start)
            starts = offsets[:-1]
            ends = offsets[1:] - 1
            pending = [lines[int(offsets[-1]) :]]
            texts = pc.binary_join(
                pa.ListArray.from_arrays(offsets, lines["value"].cast(pa.string())),
                line_end,
            )
            is_open = pa.array(np.where(starts == ends, opens[starts], ~closes[ends]))
            records = lines.select(["split", "position", "is_header", "is_rest"]).take(
                starts
            )
            yield records.append_column("record", texts).append_column(
                "is_open", is_open
            )

    return join_lines


class CsvRecords(TextFiles):
    """Text files read as CSV records. The first non-empty record of each file is its header."""

    def __init__(self, spark: SparkSession, path: str, line_end: str = "\n"):
        super().__init__(spark, path, line_end=line_end)
        self.line_end = line_end

    @staticmethod
    def _with_effects(lines: DataFrame) -> DataFrame:
        line = F.col("value")
        return lines.withColumns(
            {
                "opens": ends_in_quotes(line, False),
                "closes": ~ends_in_quotes(line, True),
            }
        )

    def _summarise(self, lines: DataFrame) -> DataFrame:
        """Aggregate the quote state transitions of each split.

        A line that only opens or only closes quotes sets the state, and one that does both toggles it.
        """
        agg_exprs = (
            "max(if(opens <> closes, serial, -1)) AS settled_at",
            "max_by(int(opens), if(opens <> closes, serial, NULL)) AS settled_state",
            "collect_list(if(opens AND closes, serial, NULL)) AS flips",
            "bool_or(opens) AS may_open",
            "bool_or(closes) AS may_close",
            "min(if(value IN ('', chr(13)), NULL, serial)) AS filled_at",
            "min_by(value, if(value IN ('', chr(13)), NULL, serial)) AS filled_line",
        )
        splits = super()._summarise(self._with_effects(lines), *map(F.expr, agg_exprs))
        return splits.withColumn(
            "flips", F.expr("size(filter(flips, serial -> serial > settled_at))")
        )

    def _relate(self, splits: DataFrame) -> DataFrame:
        file_window = self.so_far_in_file()

        def forward_fill(value: Column) -> Column:
            return F.last(value, ignorenulls=True).over(file_window)

        toggle_count = F.col("all_flips")
        position = F.col("position")
        base_state = F.zeroifnull(
            forward_fill(F.col("settled_state") + F.col("flips") - toggle_count)
        )
        return (
            splits.withColumn("all_flips", F.sum("flips").over(file_window))
            .withColumn("ends_inside", (base_state + toggle_count) % 2 == 1)
            .withColumn(
                "starts_inside", F.lag("ends_inside", 1, False).over(file_window)
            )
            # A record still open at the end of a split is identified by the position of the split where it started.
            .withColumn(
                "open_record",
                forward_fill(
                    F.when(~F.col("starts_inside") | F.col("may_close"), position)
                ),
            )
            .withColumn("rest_of", F.lag("open_record").over(file_window))
            .withColumn(
                "header_at",
                F.min(position + F.col("filled_at") - F.col("first_serial")).over(
                    file_window
                ),
            )
        )

    @cached_property
    def _overview(self) -> Row:
        header_expr = "if(header_at >= position, filled_line, NULL)"
        summary = self.splits.coalesce(1).selectExpr(
            "count(*) AS splits",
            f"min({header_expr}) AS header_line",
            f"min({header_expr}) < max({header_expr}) AS headers_vary",
            "bool_or(ends_inside) AS has_open_ends",
            "bool_or(may_open) AS has_line_breaks",
        )
        return summary.withColumn(
            "is_header_open", ends_in_quotes(F.col("header_line"), False)
        ).first()

    @property
    def split_count(self) -> int:
        return self._overview.splits

    def headers(self) -> Iterator[str]:
        """Yield the distinct file headers, reusing the first pass if all files share the same single-line header."""
        if self._overview.headers_vary or self._overview.is_header_open:
            headers = self.records().filter("is_header").select("record").distinct()
            yield from (row.record for row in headers.toLocalIterator())
        elif self._overview.header_line:
            yield self._overview.header_line

    def _joined(self, splits: DataFrame) -> DataFrame:
        lines = self.lines_of(
            splits, "position", "header_at", "lines", "starts_inside"
        ).selectExpr(
            "split",
            "position + index AS position",
            "position + index <=> header_at AS is_header",
            "index = 0 AND starts_inside AS is_rest",
            "index = lines - 1 AS is_last",
            "value",
        )
        if not self._overview.has_line_breaks:
            return lines.withColumns(
                {"record": F.col("value"), "is_open": F.lit(False)}
            )
        return self._with_effects(lines).mapInArrow(
            _make_line_joiner(self.line_end), _RECORD_SCHEMA
        )

    def _across_borders(self) -> DataFrame:
        files = self.splits.groupBy("file_name").agg(
            F.max_by("ends_inside", "position").alias("is_cut_off")
        )
        if truncated_file := files.filter("is_cut_off").first():
            raise ValueError(
                f"A quoted field is never closed in {truncated_file.file_name}"
            )
        splits = self.splits.filter("starts_inside OR ends_inside")
        fragments = self._joined(splits).filter("is_rest OR is_open")
        fragments = fragments.join(
            splits.select("split", "rest_of", "open_record"), "split"
        )
        return fragments.groupBy(F.expr("if(is_rest, rest_of, open_record)")).agg(
            F.min_by("split", "position").alias("split"),
            F.min("position").alias("position"),
            F.bool_or("is_header").alias("is_header"),
            concat_ordered(F.col("record"), F.col("position"), self.line_end).alias(
                "record"
            ),
        )

    def records(self) -> DataFrame:
        """Return each `record` without its line ending, plus `is_header` and its starting `split` and `position`."""
        columns = [
            "split",
            "position",
            "is_header",
            strip_carriage_return(F.col("record")).alias("record"),
        ]
        records = (
            self._joined(self.splits)
            .filter("NOT is_rest AND NOT is_open")
            .select(*columns)
        )
        if self._overview.has_open_ends:
            records = records.union(self._across_borders().select(*columns))
        return records.filter(F.col("record") != "")

    def located(self, records: DataFrame) -> DataFrame:
        """Replace the `split` and `position` columns of `records` with `file_name` and `line_no`."""
        split_offsets = self.splits.selectExpr(
            "split", "file_name", "before - position + 1 AS shift"
        )
        line_no = (F.col("position") + F.col("shift")).alias("line_no")
        other_columns = records.drop("split", "position").columns
        return skew_join(records, split_offsets, ["split"]).select(
            "file_name", line_no, *other_columns
        )
