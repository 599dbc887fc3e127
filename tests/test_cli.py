"""Tests for the CLI. Commands that run jobs are covered by those jobs' tests."""

import re
import subprocess
import sys
from pathlib import Path

import pytest

from playtally.catalog import find_queries
from playtally.cli import main
from tests.samples import SAMPLE_DELIVERY, read_file_tree, write_files


def test_list_prints_every_query_with_description():
    command = [sys.executable, "-m", "playtally", "list"]
    repo_root = Path(__file__).parents[1]
    output = subprocess.run(
        command, cwd=repo_root, capture_output=True, text=True, check=True
    ).stdout
    descriptions = dict(line.split(maxsplit=1) for line in output.splitlines())
    assert descriptions.keys() == find_queries().keys()


@pytest.mark.parametrize(
    "argv",
    [
        [],
        ["query", "nonsense", "tables"],
        ["query", "top_genres", "tables", "--set", "colour=red"],
        ["query", "listener_churn_risk", "tables", "--set", "cutoff=soon"],
        ["day", "table", "25/06"],
    ],
)
def test_rejects_invalid_arguments(argv):
    with pytest.raises(SystemExit) as exc_info:
        main(argv)
    assert exc_info.value.code == 2


def test_query_prints_result_rows(spark, odd_tables, capsys):
    assert main(["query", "top_genres", odd_tables, "--rows", "50"], spark) == 0
    assert "2024-06-25#1" in capsys.readouterr().out


def test_query_accepts_parameters(spark, odd_tables, capsys):
    assert main(["query", "top_genres", odd_tables, "--set", "limit=1"], spark) == 0
    output = capsys.readouterr().out
    assert "2024-06-25#1" in output and "#2" not in output


def test_explore_reports_on_delivery_without_writing_files(spark, tmp_path, capsys):
    assert main(["explore", write_files(tmp_path, SAMPLE_DELIVERY)], spark) == 0
    output = capsys.readouterr().out
    assert "yesterday" in output and "unlisted" not in output
    assert read_file_tree(tmp_path).keys() == SAMPLE_DELIVERY.keys()


def test_inspect_prints_inferred_schema_and_rows(spark, tmp_path, capsys):
    write_files(tmp_path, {"new.csv": ["plays,title", '3,"One, Two"']})
    assert main(["inspect", f"{tmp_path}/new.csv"], spark) == 0
    output = capsys.readouterr().out
    assert "plays: integer" in output and "One, Two" in output
