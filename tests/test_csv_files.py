"""Test reading and writing a single CSV extract. All files, including malformed ones, are synthetic."""

import csv
import io
import math
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import (
    force_large_data_paths,
    configured,
    create_df,
    read_csv_parts,
    collect_rows,
)
from yearbook.schema import INPUT_ORDER
from yearbook.sources import lines
from yearbook.sources.csv_files import scan_csv, sink_csv
from yearbook.sources.scratch import scratch_path, scratch_step

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": 700}


@pytest.fixture(params=["whole", "in splits"])
def either_reader(request, spark):
    with configured(spark, SMALL_SPLITS_CONF if request.param == "in splits" else {}):
        yield


def collect_csv_rows(spark, path, **options) -> list[tuple]:
    return collect_rows(
        scan_csv(spark, str(path), **options).orderBy(INPUT_ORDER).drop(INPUT_ORDER)
    )


def write_rows(path, rows, line_end="\n") -> None:
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)


def test_dialect(spark, tmp_path, either_reader):
    path = tmp_path / "in [1].csv"
    path.write_text(
        '\ufeffa,b.c,\n"a ""q"", b", x ,\nNA,\\,\n\nshort\n1,2,3\n', encoding="utf-8"
    )
    assert scan_csv(spark, str(path)).columns == ["a", "b.c", "_c2", INPUT_ORDER]
    expected = [
        ('a "q", b', " x ", None),
        (None, "\\", None),
        ("short", None, None),
        ("1", "2", "3"),
    ]
    assert collect_csv_rows(spark, path) == expected
    assert collect_csv_rows(spark, path, na_values=["short"])[1:3] == [
        ("NA", "\\", None),
        (None, None, None),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "notes",
    [["plain", 'a "b", c'], ["plain", "\nx", 'x\n\n"y",\nz', '"\n"', "é\n" * 900]],
)
def test_preserves_row_order_across_files_and_splits(
    spark, tmp_path, either_reader, either_size, notes, line_end
):
    rows = [
        (str(number), notes[number % len(notes)] if number % 7 == 0 else "x")
        for number in range(600)
    ]
    for name, part_rows in (("c", rows[450:]), ("a", rows[:20]), ("b", rows[20:450])):
        write_rows(tmp_path / f"{name}.csv", [("number", "note"), *part_rows], line_end)
    assert collect_csv_rows(spark, tmp_path) == rows


def test_reads_large_multiline_file_in_parallel_without_copying(spark, tmp_path):
    write_rows(
        tmp_path / "in.csv",
        [
            ("number", "note"),
            *((number, "a\nb"[: number % 4]) for number in range(2000)),
        ],
    )
    small_partitions_conf = {
        **SMALL_SPLITS_CONF,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 700,
    }
    with (tmp_path / "in.csv").open("a") as file:
        file.write('2000,5" disk\n')
    with configured(spark, small_partitions_conf), force_large_data_paths(
        spark, slice_rows=50
    ), scratch_step(spark):
        partition_counts_df = (
            scan_csv(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count()
        )
        assert partition_counts_df.agg(F.max("count")).first()[0] < 500
        (scratch_table_path,) = Path(
            urlparse(scratch_path(spark, "next")).path
        ).parent.iterdir()
        assert spark.read.parquet(str(scratch_table_path)).count() < 50


def test_filters_do_not_reparse_split_file(spark, tmp_path, capsys):
    write_rows(tmp_path / "in.csv", [("number", "note"), (1, "a\nb")])
    with configured(spark, SMALL_SPLITS_CONF):
        scan_csv(spark, str(tmp_path)).filter("number > '0' AND note <> 'x'").explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1


@pytest.mark.parametrize("stray", ['1,5" disk\n2,3" disk\n', '1,5" disk\n'])
def test_quotes_in_unquoted_fields_do_not_start_multiline_records(
    spark, tmp_path, either_reader, stray
):
    (tmp_path / "in.csv").write_text(f'a,b\n{stray}9,"x\ny"\n')
    expected = [*(tuple(line.split(",")) for line in stray.splitlines()), ("9", "x\ny")]
    assert collect_csv_rows(spark, tmp_path) == expected


def test_preserves_edge_case_field_values(spark, tmp_path, either_reader):
    (tmp_path / "in.csv").write_bytes(
        b"\n" * 900 + b'a,"b ""\n",\n"x\r\ny","x\0,y",_c2\n   \n"a"b"c,"",""""\n'
    )
    assert scan_csv(spark, str(tmp_path)).columns[:3] == ["a", 'b "\n', "_c2"]
    assert collect_csv_rows(spark, tmp_path) == [
        ("x\r\ny", "x\0,y", "_c2"),
        ("   ", None, None),
        ('ab"c', None, '"'),
    ]


def test_supports_cr_only_line_endings(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'a,b\r1,"x\ry"\r2,z\r')
    assert collect_csv_rows(spark, tmp_path) == [("1", "x\ry"), ("2", "z")]


@pytest.mark.parametrize(
    ("split_bytes", "broadcast_splits"), [(2**20, 99), (150, 9999), (400, 0)]
)
def test_matches_python_csv_reader_on_random_input(
    spark, tmp_path, monkeypatch, split_bytes, broadcast_splits
):
    rng = random.Random(split_bytes)
    expected = []
    expected_quarantined = []
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        ',"',
        '",',
        "\n",
        "\n",
        "\r\n",
        "a",
        "é",
        " ",
        "\0",
        "x\n" * 200,
    ]
    (tmp_path / "in").mkdir()
    for part_number in (9, 20000, 100000):
        text = "".join(rng.choices(tokens, [20] * 14 + [1], k=1500))
        # The last line closes any open quoted field without opening a new one.
        text = f'a,b,c\n{text}\nend"\n'
        (tmp_path / f"in/part-{part_number}.csv").write_bytes(text.encode())
        reader = csv.reader(io.StringIO(text, newline=""))
        line_no = 1
        for fields in reader:
            if len(fields) > 3:
                expected_quarantined.append(
                    (f"part-{part_number}.csv", line_no, len(fields))
                )
            elif fields and line_no > 1:
                expected.append(tuple(field or None for field in [*fields, "", ""][:3]))
            line_no = reader.line_num + 1

    monkeypatch.setattr(lines, "MAX_BROADCAST_SPLITS", broadcast_splits)
    reader_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with configured(spark, reader_conf):
        parsed_df = scan_csv(spark, f"{tmp_path}/in", (), f"{tmp_path}/aside")
    assert collect_rows(parsed_df.orderBy(INPUT_ORDER).drop(INPUT_ORDER)) == expected
    quarantined = collect_rows(
        spark.read.parquet(f"{tmp_path}/aside"), "file_name", "line_no", "line_fields"
    )
    assert sorted(quarantined) == sorted(expected_quarantined)


def test_extra_fields_raise_instead_of_truncating_row(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a,b\nKorea, South,1\n")
    with pytest.raises(Exception, match="too many fields: Korea, South,1"):
        collect_csv_rows(spark, tmp_path)


def test_unclosed_quote_error_includes_file_name(spark, tmp_path, either_reader):
    (tmp_path / "cut.csv").write_text('a,b\n1,"x\n' + "2,y\n" * 500)
    with pytest.raises(ValueError, match="never closed in cut.csv"):
        collect_csv_rows(spark, tmp_path)


def test_missing_file_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        scan_csv(spark, str(tmp_path / "absent.csv"))


@pytest.mark.parametrize(
    ("content", "message"),
    [("a,2010,2010\n", "Repeated header .*: 2010"), ("", "No header")],
)
def test_rejects_invalid_headers(spark, tmp_path, content, message):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(ValueError, match=message):
        scan_csv(spark, str(tmp_path / "in.csv"))


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path, either_reader):
    (tmp_path / "one.csv").write_text('a,b\n1,"2\n"\n')
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header"):
        collect_csv_rows(spark, tmp_path)


def test_sink_csv_round_trips_text_and_numbers(spark, tmp_path):
    rows = [(' a, "b"\n', 0.1 + 0.2), ("é\\", 1e-7), ("x", -math.inf), (None, None)]
    sink_csv(create_df(spark, rows, "text string, value double"), str(tmp_path))
    header, records = read_csv_parts(tmp_path)
    assert header == ["text", "value"]
    assert [
        (text or None, float(value) if value else None) for text, value in records
    ] == rows


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_sink_csv_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="not replaced"):
        sink_csv(spark.range(3), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_sink_csv_overwrites_previous_output_with_single_sorted_file(spark, tmp_path):
    sink_csv(spark.range(50), str(tmp_path))
    sink_csv(
        spark.range(3).selectExpr("id", "nullif(id, 1) AS copy").orderBy(F.desc("id")),
        str(tmp_path),
        True,
        True,
    )
    (part_file,) = tmp_path.glob("part-*")
    assert part_file.read_bytes() == b"\xef\xbb\xbfid,copy\n2,2\n1,\n0,0\n"
