"""The job catalog and the command line."""

from __future__ import annotations

from clinicflow import __main__ as cli
from clinicflow.catalog import jobs, run


def test_catalog_lists_jobs_only():
    names = jobs()
    assert len(names) == 104
    assert "revenue_by_department" in names and "run_change_requests" not in names


def test_cli_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    assert "integrity_audit" in capsys.readouterr().out.split()
