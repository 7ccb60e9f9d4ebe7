"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

from postlake.__main__ import job_names, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in out] == job_names()
    assert all(len(line.split(maxsplit=1)) == 2 for line in out)


def test_runs_a_job_to_a_folder(spark, sf001, scratch):
    path = f"{scratch}/volume"
    assert main(["tweet_volume", sf001, "--out", path, "--format", "json"]) == 0
    back = spark.read.json(path)
    assert back.count() == spark.read.parquet(f"{sf001}/processed_posts.parquet") \
        .selectExpr("substr(created_at, 1, 10) AS d").distinct().count()
