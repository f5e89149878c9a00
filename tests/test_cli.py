"""Test the command-line interface using synthetic data."""

import shutil

import pytest

from tests.support import read_csv_parts
from yearbook.cli import main
from yearbook.jobs import all_jobs
from yearbook.plans.deliveries import DeliveryLoader
from yearbook.streaming.revisions import RevisionActivity

WIDE_CSV = """Country Name,Country Code,Indicator Name,Indicator Code,2010,2015
A,AAA,Literacy,SE.ADT.LITR.ZS,50,60
A,AAA,Other,X,1,3
"""


@pytest.fixture
def inbox(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "wide.csv").write_text(WIDE_CSV)
    return tmp_path / "inbox"


def test_rank_uses_default_catalog(inbox, tmp_path, capsys):
    main(["rank", str(inbox / "wide.csv"), str(tmp_path / "out"), "--single-file"])
    (row,) = read_csv_parts(tmp_path / "out")[1]
    assert row[-3:] == ["20.0", "taxa_alfabetizacao_adulta", "1"]
    assert "taxa_alfabetizacao_adulta" in capsys.readouterr().out


def test_rank_folder_accepts_indicator_option(inbox, tmp_path):
    main(
        ["rank-folder", str(inbox), str(tmp_path / "out"), "--indicator", "X", "other"]
    )
    (row,) = read_csv_parts(tmp_path / "out" / "ranking")[1]
    assert row[-3:] == ["200.0", "other", "1"]


@pytest.mark.parametrize("command", ["rank", "rank-folder"])
def test_nameless_as_option_fills_missing_country_names(
    inbox, tmp_path, capsys, command
):
    (inbox / "wide.csv").write_text(WIDE_CSV + ",,Other,X,4,2\n")
    main(
        [
            command,
            str(inbox),
            str(tmp_path / "out"),
            "--indicator",
            "X",
            "other",
            "--nameless-as",
            "Unnamed",
        ]
    )
    assert "Unnamed" in capsys.readouterr().out


def test_report_reads_rank_output(inbox, tmp_path, capsys):
    (inbox / "wide.csv").write_text(WIDE_CSV + "B,BBB,Other,X,4,2\n")
    main(["rank", str(inbox), str(tmp_path / "out"), "--indicator", "X", "class_size"])
    main(["report", str(tmp_path / "out"), "A", "B", "--lower-is-better", "X"])
    stdout = capsys.readouterr().out
    assert "| B | 2010 to 2015 | 4.00 | 2.00 | -50.00% | 2 of 2 |" in stdout
    assert "1. **Reverse the setback in class size.**" in stdout


def test_load(spark, inbox, tmp_path):
    main(["load", str(inbox), str(tmp_path / "store")])
    assert DeliveryLoader(spark, str(tmp_path / "store")).read().count() == 4


def test_run_writes_job_result_and_output_files(spark, odd_dir, tmp_path):
    main(["run", "wide_csv_export", odd_dir, "--output", str(tmp_path)])
    assert (
        spark.read.parquet(str(tmp_path / "result")).count()
        == len(read_csv_parts(tmp_path / "files")[1])
        > 0
    )


def test_stream(spark, odd_dir, tmp_path):
    (tmp_path / "feed").mkdir()
    shutil.copy(f"{odd_dir}/panel_revisions.parquet", tmp_path / "feed")
    main(
        ["stream", "revision_activity", str(tmp_path / "feed"), str(tmp_path / "store")]
    )
    assert RevisionActivity(spark, str(tmp_path / "store")).result().count() > 0


def test_jobs_lists_each_job_with_one_line_summary(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(": ")[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)
