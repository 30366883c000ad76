"""The command line offers every job and runs one."""

from feedstar.__main__ import available_jobs, main


def test_cli_lists_jobs():
    names = set(available_jobs())
    assert {"mart_category_report", "initial_load", "stream_load", "parse_items", "refresh_marts"} <= names
    assert "reporting_date" not in names


def test_cli_runs_a_job(spark, sf001, tmp_path, capsys):
    out = tmp_path / "result"
    assert main(["category_totals", sf001, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0


def test_cli_sorts_rows(spark, sf001, capsys):
    assert main(["mart_category_summary", sf001, "--sort", "news_all,category", "--show", "99"]) == 0
    lines = [[c.strip() for c in line.split("|")[1:-1]] for line in capsys.readouterr().out.splitlines() if line.startswith("|")]
    shown = [(int(r[lines[0].index("news_all")]), r[lines[0].index("category")]) for r in lines[1:]]
    assert len(shown) > 5 and shown == sorted(shown)
