"""Tables built from polls validate them once, however many steps follow."""

from compare import data_root
from pollwise.plans import jobs, runs
from pollwise.plans.inputs import Inputs


def _reads_polls(df):
    return any("/polls.parquet" in path for path in df.inputFiles())


def test_multi_state_pollsters_read_written_counts(spark):
    assert not _reads_polls(runs.multi_state_pollsters(spark, data_root("odd")))


def test_estimates_are_compared_over_the_cells_of_the_fit(spark):
    for table in (runs.compare_estimates, runs.forecast_coverage):
        assert not _reads_polls(table(spark, data_root("odd")))


def test_corrected_averages_validate_polls_once(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(runs, "_FITS", {})
    monkeypatch.delattr(Inputs, "classified")
    assert jobs.corrected_poll_averages_job(spark, data_root("odd"), str(tmp_path)).count() > 0
