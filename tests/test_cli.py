import inspect
import re
from pathlib import Path

import pytest

from postloom import cli
from postloom.catalog import get_all_jobs
from tests.support import rows, tweet, write_tables


def test_runs_job_with_options_and_saves_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    data_dir = write_tables(
        tmp_path, wh_tweets=[tweet("1", like_count=3), tweet("2", like_count=9)]
    )
    cli.main(["top_posts", data_dir, "--limit", "1", "--save", f"{tmp_path}/top"])
    assert rows(spark.read.parquet(f"{tmp_path}/top").select("tweet_id")) == [("2",)]


@pytest.mark.parametrize("name", get_all_jobs())
def test_help_shows_job_docstring(name, capsys):
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])
    assert inspect.getdoc(get_all_jobs()[name]).split()[0] in capsys.readouterr().out


def test_jobs_md_lists_every_job():
    jobs_md = (Path(__file__).parents[1] / "JOBS.md").read_text()
    assert re.findall(r"^\| `(\w+)`", jobs_md, re.MULTILINE) == list(get_all_jobs())
