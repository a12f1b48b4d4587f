"""The command-line runner."""

from __future__ import annotations

from tripworks import cli


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "full_refresh" in names and "demand_by_hour" in names and len(names) >= 60


def test_runs_a_job_to_parquet(spark, tiny_dir, scratch):
    out = f"{scratch}/peak"
    assert cli.main(["peak_hour", tiny_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_every_job_says_what_it_does():
    import inspect

    from tripworks.plans import jobs

    for name in cli.job_names():
        doc = inspect.getdoc(getattr(jobs, name))
        assert doc and len(doc) > 20, name
