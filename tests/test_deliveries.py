"""Tests for ingesting folders of delivered files. The malformed lines are synthetic test data."""

import gzip

import pytest

from tests.support import (
    configured,
    get_file_mtimes,
    create_df,
    read_csv_parts,
    collect_rows,
    stopping_before,
)
from yearbook.operators import sizing
from yearbook.plans.deliveries import (
    DeliveryLoader,
    quarantine_malformed,
    rank_folder,
    scan_folder,
)
from yearbook.sources.lines import TextFiles, write_lines

ID_HEADER = "Country Name,Country Code,Indicator Name,Indicator Code"

FILES = {
    "a [1]+%.csv": f'\ufeff{ID_HEADER},2012,2010\r\n"A, The",NA,n,X,4,\r\n\r\nB,b,n,X,"6\r\nB,b,n,X,9,3\r\n',
    "b.csv": f'Value,Year,{ID_HEADER}\n1,2010,"A, The",a,n,X\n5,2011,B,b,n,X,surplus\n7,2011,B,b,n,X',
    "c.csv": "Country Name;Year\nA;2010\n",
}

EXPECTED_ROWS = [
    ("A, The", "X", 2010, None, "a [1]+%.csv", 2),
    ("A, The", "X", 2012, 4.0, "a [1]+%.csv", 2),
    ("B", "X", 2010, 3.0, "a [1]+%.csv", 5),
    ("B", "X", 2011, 7.0, "b.csv", 4),
    ("B", "X", 2012, 9.0, "a [1]+%.csv", 5),
]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_inbox_files(inbox, *file_names) -> None:
    for name in file_names:
        (inbox / name).write_bytes(FILES[name].encode())


def test_lines_are_numbered_across_splits(spark, inbox):
    lines_by_file = {
        "long.txt": [f"line {i}" * (i % 3) for i in range(999)],
        "short.txt": ["a\rb", "c"],
    }
    for name, lines in lines_by_file.items():
        (inbox / name).write_bytes("\r\n".join(lines).encode())
    (inbox / "packed.gz").write_bytes(gzip.compress(b"x\ny\n"))
    lines_by_file["packed.gz"] = ["x", "y"]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        actual = sorted(collect_rows(TextFiles(spark, str(inbox)).numbered()))
    assert actual == sorted(
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    )


def test_lines_round_trip_through_multiple_part_files(spark, inbox, monkeypatch):
    lines = [
        (name, line_no, f"\ufeff{line_no}")
        for name in ("a b.csv", "c=d.csv")
        for line_no in range(1, 200)
    ]
    monkeypatch.setattr(sizing, "_MIN_TASK_BYTES", 1)
    write_lines(
        create_df(
            spark, reversed(lines), "file_name string, line_no bigint, line_text string"
        ),
        str(inbox),
    )
    assert len(list(inbox.glob("*/part-*"))) > 2
    actual = sorted(
        collect_rows(TextFiles(spark, str(inbox)).numbered().filter("line_no > 1"))
    )
    assert actual == [line for line in lines if line[1] > 1]


def test_rank_folder_quarantines_invalid_input(spark, inbox, tmp_path):
    write_inbox_files(inbox, *FILES)
    ranking_df = rank_folder(spark, str(inbox), str(tmp_path / "out"), {"X": "x"})
    assert collect_rows(ranking_df, "country_name", "valor_inicial", "valor_final") == [
        ("B", 3.0, 9.0),
        ("A, The", 2.5, 4.0),
    ]
    assert [row[0] for row in read_csv_parts(tmp_path / "out" / "ranking")[1]] == [
        "B",
        "A, The",
    ]
    assert sorted(
        collect_rows(spark.read.parquet(str(tmp_path / "out" / "set_aside")))
    ) == [
        ("a [1]+%.csv", 4, 'B,b,n,X,"6', "broken_quoting"),
        ("b.csv", 3, "5,2011,B,b,n,X,surplus", "too_many_fields"),
        (
            "c.csv",
            None,
            None,
            f"missing header: {ID_HEADER.replace(',', ', ')}, Year, Value",
        ),
    ]


def test_quarantines_raw_malformed_lines_from_single_file(spark, inbox, tmp_path):
    write_inbox_files(inbox, *FILES)
    quarantined_df = quarantine_malformed(
        spark, str(inbox / "b.csv"), str(tmp_path / "quarantine")
    )
    assert collect_rows(quarantined_df) == [
        ("b.csv", 3, "too_many_fields", 6, 7, "5,2011,B,b,n,X,surplus")
    ]


def test_same_file_name_in_different_folders_is_loaded_separately(
    spark, inbox, tmp_path
):
    loader = DeliveryLoader(spark, str(tmp_path / "store"))
    for folder, content in (
        ("2016", "2010,2011\nA,a,n,X,1,2"),
        ("2017", "2015,2014\nB,b,n,X,4,1"),
    ):
        (inbox / folder).mkdir()
        (inbox / folder / "data.csv").write_text(f"{ID_HEADER},{content}")
        loader.run(str(inbox))
    assert sorted(collect_rows(loader.ledger.read(), "file_name")) == [
        ("2016/data.csv",),
        ("2017/data.csv",),
    ]
    assert max(collect_rows(loader.read())) == ("B", "X", 2015, 4.0, "2017/data.csv", 2)
    ranking_df = rank_folder(spark, str(inbox), str(tmp_path / "out"), {"X": "x"})
    assert collect_rows(ranking_df, "ano_inicial", "crescimento_percentual") == [
        (2014, 300.0),
        (2010, 100.0),
    ]


def test_missing_folder_error_includes_folder_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        scan_folder(spark, str(tmp_path / "absent"), str(tmp_path / "aside"))


def test_incremental_load_adds_files_that_sort_earlier_and_is_idempotent(
    spark, inbox, tmp_path
):
    store_dir = tmp_path / "store"
    for file_names in (["b.csv", "c.csv"], ["a [1]+%.csv"]):
        write_inbox_files(inbox, *file_names)
        DeliveryLoader(spark, str(store_dir)).run(str(inbox))
    mtimes_before = get_file_mtimes(store_dir)

    loader = DeliveryLoader(spark, str(store_dir))
    loader.run(str(inbox))
    assert get_file_mtimes(store_dir) == mtimes_before
    assert sorted(collect_rows(loader.read())) == EXPECTED_ROWS
    statuses = sorted(collect_rows(loader.ledger.read(), "file_name", "status"))
    assert statuses == list(zip(FILES, ["loaded", "loaded", "refused"]))


def test_large_inbox_is_loaded_in_batches(spark, inbox, tmp_path):
    write_inbox_files(inbox, *FILES)
    loader = DeliveryLoader(spark, str(tmp_path / "store"))
    loader.run(str(inbox), files_per_batch=2)
    assert [
        loader.ledger.read_batch(batch_id).count()
        for batch_id in range(loader.ledger.next_number())
    ] == [2, 1]
    assert sorted(collect_rows(loader.read())) == EXPECTED_ROWS


@pytest.mark.parametrize("table", ["claims", "observations", "set_aside", "ledger"])
def test_interrupted_load_resumes_without_rereading_loaded_files(
    spark, inbox, tmp_path, table
):
    store_dir = str(tmp_path / "store")
    write_inbox_files(inbox, "b.csv")
    DeliveryLoader(spark, store_dir).run(str(inbox))
    (inbox / "b.csv").write_text(f"{ID_HEADER},Year,Value\nRead twice,r,n,X,2010,1\n")
    write_inbox_files(inbox, "a [1]+%.csv")
    with stopping_before(f"{table}/batch-000000001"):
        DeliveryLoader(spark, store_dir).run(str(inbox))

    write_inbox_files(inbox, "c.csv")
    loader = DeliveryLoader(spark, store_dir)
    loader.run(str(inbox))
    assert sorted(collect_rows(loader.read())) == EXPECTED_ROWS
    assert loader.ledger.read().count() == loader.set_aside.read().count() == 3
