"""Test that CLI commands pass their outputs to downstream commands through the store."""

import pytest

from riskframe.cli import main
from riskframe.queries.preparation import REFRESHED_TABLE_SQL
from riskframe.sources.stored import VersionedTable
from riskframe.sources.tables import RECORDS, read_deliveries
from tests.comparison import assert_matches_sql


def test_end_to_end_from_labelled_table_to_scores(spark, odd_dir, tmp_path):
    def run_cli(*args):
        main([*args, "--store", str(tmp_path)])

    def read_table(path):
        return VersionedTable(spark, str(tmp_path / path)).read()

    with pytest.raises(FileNotFoundError, match="processed"):
        run_cli("explore")
    run_cli("load", RECORDS.path(odd_dir))
    run_cli("merge", "--data", odd_dir)
    run_cli("process")
    assert_matches_sql(read_table("processed/table"), REFRESHED_TABLE_SQL, odd_dir)

    run_cli("explore", "--sections", "types")
    assert read_table("reports/exploration/types").count() == 28
    run_cli("holdout", "--trees", "8")
    assert (
        read_table("reports/holdout/outcomes").filter("predicted IS NOT NULL").count()
        > 0
    )

    n_deliveries = read_deliveries(spark, odd_dir).count()
    with pytest.raises(ValueError, match="no risky class"):
        run_cli("train", "scorecard", "--risky-class", "Dreadful")
    run_cli("train", "scorecard", "--risky-class", "Poor", "--no-oversampling")
    run_cli("score", "--data", odd_dir)
    assert read_table("scores").count() == n_deliveries
    run_cli("train", "preparation")
    run_cli("stream", "prepare", "--data", odd_dir)
    run_cli("stream", "prepare", "--data", odd_dir)
    assert read_table("streams/prepare/processed").count() == n_deliveries
