"""Tests for the CLI that runs corpus jobs by name."""

import pytest

from solarcast.llm.command_line import run_job_cli
from solarcast.llm.queries import JOBS, nearest_embeddings


@pytest.mark.parametrize(
    ("jobs", "name"), [(JOBS, ["nearest_embeddings"]), ([nearest_embeddings], [])]
)
def test_job_writes_output(spark, sample_dir, tmp_path, jobs, name):
    run_job_cli(jobs, [*name, "--input", sample_dir, "--output", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        run_job_cli(JOBS, ["--help"])
    usage = capsys.readouterr().out
    assert all(job.__name__ in usage for job in JOBS)
