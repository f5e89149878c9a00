"""Clean, impute, rank and report on country x indicator x year panels with PySpark.

This module exports the main pipeline's API. Additional jobs are in `plans`, `models` and `streaming`.
"""

from yearbook.operators.catalog import DEFAULT_CATALOG, select_indicators
from yearbook.operators.clean import clean_panel
from yearbook.operators.digest import ranking_digest
from yearbook.operators.growth import classify_growth, growth_ranking, preview_ranking
from yearbook.operators.peers import compare_to_peers
from yearbook.plans.extracts import (
    SharedExtract,
    load_panel,
    read_ranking,
    run_pipeline,
)
from yearbook.plans.policy_report import report_on
from yearbook.session import build_session
from yearbook.sources.csv_files import scan_csv, sink_csv
from yearbook.sources.tables import Tables

__all__ = [
    "DEFAULT_CATALOG",
    "SharedExtract",
    "Tables",
    "build_session",
    "classify_growth",
    "clean_panel",
    "compare_to_peers",
    "growth_ranking",
    "load_panel",
    "preview_ranking",
    "ranking_digest",
    "read_ranking",
    "report_on",
    "run_pipeline",
    "scan_csv",
    "select_indicators",
    "sink_csv",
]
