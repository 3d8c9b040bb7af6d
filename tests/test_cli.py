"""Tests for the command-line interface."""

import pytest

from shelfspark import cli
from shelfspark.sources.outputs import VersionedFolder
from tests.helpers import collect_sorted_rows


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for name in cli.get_commands():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out
    assert "recommend_unread" in parser.format_help()


def test_query_result_is_printed_and_written(spark, small_dir, tmp_path, capsys):
    argv = ["user_top_rated", small_dir, "--k", "2", "--result-dir", str(tmp_path)]
    cli.run(spark, cli.build_parser().parse_args(argv))
    assert "user_id" in capsys.readouterr().out
    output_df = VersionedFolder(spark, tmp_path).read()
    assert collect_sorted_rows(output_df.select("rank").distinct()) == [(1,), (2,)]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ([], [(1, 100, 3753)]),
        (["--request", "5", "6", "--request", "7", "8"], [(1, 5, 6), (2, 7, 8)]),
    ],
)
def test_requests_are_passed_to_job(spark, tmp_path, options, expected):
    argv = ["recommender", "data", "--result-dir", str(tmp_path), *options]
    args = cli.build_parser().parse_args(argv)
    args.command = lambda spark, data_dir, *, requests: requests
    cli.run(spark, args)
    assert collect_sorted_rows(VersionedFolder(spark, tmp_path).read()) == expected
