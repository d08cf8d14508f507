"""Tests for the CLI and the introductory README examples."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from lyricmill import cli
from tests.support import read_parquet_output, collect_sorted_tuples


def run_cli(job: str, warehouse, output_dir, *options: str) -> None:
    cli.main([job, "--input", warehouse.path, "--output", str(output_dir), *options])


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in cli.JOBS)
    for name in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--input" in capsys.readouterr().out


def test_report_is_published_under_job_name(spark, awkward, tmp_path):
    options = [
        "--excluded-terms",
        "dawn=AT DAWN",
        "--non-song-terms",
        "orphan",
        "Friday",
    ]
    run_cli("screen_catalog_titles", awkward, tmp_path, *options)
    rows = collect_sorted_tuples(
        read_parquet_output(spark, tmp_path / "screen_catalog_titles")
    )
    status_by_title = {title: status for _, title, status in rows}
    titles = [
        "Tide (Live at Dawn)",
        "Tide (Live)",
        "Orphan",
        "Friday FREESTYLE (Remix)",
    ]
    assert [status_by_title[title] for title in titles] == [
        "dawn",
        "kept",
        "non_song",
        "non_song",
    ]


def test_job_writes_its_own_outputs(spark, awkward, tmp_path, capsys):
    run_cli(
        "build_corpus", awkward, tmp_path, "--songs-per-artist", "1", "--show", "50"
    )
    assert {entry.name for entry in tmp_path.iterdir()} == {
        "corpus",
        "unmatched_artists",
    }
    stdout = capsys.readouterr().out
    assert "Song 5.txt" in stdout and "Song 6.txt" not in stdout


def test_readme_python_examples_run(spark, awkward, capsys):
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    examples = re.findall(
        r"```python\n(.*?)```", readme.partition("## Input")[0], re.DOTALL
    )
    exec("".join(examples).replace('"tables"', repr(awkward.path)), {})
    assert len(examples) == 2 and "presence|vote|" in capsys.readouterr().out
