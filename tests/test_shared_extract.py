"""Test reusing one extract across multiple ranking runs. The input files are synthetic."""

from unittest import mock

from tests.support import assert_matches_sql, read_csv_parts, collect_rows, sql_of
from yearbook.plans.audits import nameless_rows_audit
from yearbook.plans.extracts import SharedExtract, run_pipeline
from yearbook.schema import SERIES_KEY, SOURCE_HEADERS
from yearbook.sources.csv_records import CsvRecords


def test_nameless_rows_audit_writes_two_rankings_from_single_read(
    spark, odd_dir, tmp_path
):
    with mock.patch.object(
        CsvRecords, "records", autospec=True, side_effect=CsvRecords.records
    ) as records_spy:
        audit = nameless_rows_audit(spark, odd_dir, str(tmp_path))
    assert records_spy.call_count == 1
    assert_matches_sql(audit, sql_of(nameless_rows_audit), odd_dir)
    assert (
        read_csv_parts(tmp_path / "dropped")[1] != read_csv_parts(tmp_path / "kept")[1]
    )


def test_records_are_not_reused_when_indicators_or_null_text_differ(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        ",".join(SOURCE_HEADERS) + "\nA,a,n,X,2010,1\nB,b,n,Y,2010,1\nC,c,n,,2010,1\n"
    )
    source = SharedExtract(spark, f"{tmp_path}/in.csv")

    def get_ranked_keys(code, null_text=None):
        return collect_rows(
            run_pipeline(
                spark, source, f"{tmp_path}/out", {code: "label"}, null_text=null_text
            ),
            *SERIES_KEY,
        )

    assert get_ranked_keys("X") == [("A", "X")]
    assert get_ranked_keys("Y") == [("B", "Y")]
    assert get_ranked_keys("X", null_text="X") == [("A", "X"), ("C", "X")]
