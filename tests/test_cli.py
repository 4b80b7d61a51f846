"""Tests for the command-line interface."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from aislewise.cli import build_parser, main
from aislewise.period import Period


def test_options_map_to_job_parameters():
    command = (
        "user_base_merge in --period 2022-09-01:2022-09-30 --cuts 2022-09-15T06:00"
    )
    options = build_parser().parse_args(command.split())
    assert options.period == Period(date(2022, 9, 1), date(2022, 9, 30))
    assert (options.cuts, options.store_dir) == ([datetime(2022, 9, 15, 6)], None)


def test_rejects_period_with_start_after_end(capsys):
    with pytest.raises(SystemExit):
        main(["browse_study_run", "in", "--period", "2022-10-01:2022-09-01"])
    assert "after its end" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_result_is_printed_or_saved(small_dir, tmp_path, capsys):
    main(["catalog_profile", small_dir, "--country-id", "2"])
    assert "n_non_null" in capsys.readouterr().out
    main(["catalog_sample", small_dir, "--n", "3", "--save", str(tmp_path / "sample")])
    assert len(pq.read_table(tmp_path / "sample")) == 3
