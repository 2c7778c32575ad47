"""The command-line runner."""

from __future__ import annotations

import tempfile

import pytest

from creditstress.__main__ import job_names, main


def test_list_prints_every_job(capsys):
    main(["list"])
    printed = capsys.readouterr().out.split()
    assert printed == job_names()
    assert "credit_stress_end_to_end" in printed and "stage_tables" not in printed


def test_run_writes_the_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/loss"
    main(["run", "loss_by_scenario", sf0001, "--show", "0", "--write", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf0001}/scenarios.parquet").count()
    # An existing folder is kept unless replacing it is asked for.
    with pytest.raises(Exception):
        main(["run", "loss_by_scenario", sf0001, "--show", "0", "--write", out])
    main(["run", "loss_by_scenario", sf0001, "--show", "0", "--write", out, "--replace"])
    assert spark.read.parquet(out).count() > 0


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "/nowhere"])
