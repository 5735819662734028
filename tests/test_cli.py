"""The job registry and the command-line runner."""

from __future__ import annotations

import pytest

from feedsync.__main__ import main
from feedsync.session import join_path, scratch_path
from feedsync.sources.store import Store
from tests.conftest import table_dir


def test_run_writes_result(spark, capsys):
    out = join_path(scratch_path(spark, "cli"), "counts")
    assert main(["run", "daily_message_counts", table_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["list"]) == 0
    assert "incremental_load" in capsys.readouterr().out


def test_second_load_into_a_lasting_store_inserts_nothing(spark):
    folder = scratch_path(spark, "cli-store")
    outs = [join_path(scratch_path(spark, "cli"), "counts") for _ in range(2)]
    for out in outs:
        assert main(["run", "incremental_load", table_dir("sf0.001"), "--store", folder, "--out", out]) == 0
    first, second = ({r["table_name"]: r for r in spark.read.parquet(out).collect()} for out in outs)
    assert all(first[t]["inserted"] > 0 and second[t]["inserted"] == second[t]["updated"] == 0 for t in first)
    assert Store(spark, folder).counts() == {t: first[t]["total"] for t in first}


def test_place_that_the_job_does_not_take():
    with pytest.raises(SystemExit):
        main(["run", "daily_message_counts", "unused", "--store", "unused"])
