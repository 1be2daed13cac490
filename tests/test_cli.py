"""Tests for the command-line interface."""

import json
from datetime import UTC, datetime

import pytest

from playledger import catalog, cli
from tests.support.builders import NOON, play, play_page
from tests.support.results import rows


@pytest.fixture
def run(spark, capsys):
    def run_command(*args: str):
        exit_code = cli.execute(spark, cli.build_parser().parse_args(args))
        return exit_code, *capsys.readouterr()

    return run_command


def test_every_job_and_query_is_a_documented_command(capsys):
    parser = cli.build_parser()
    for kind, functions in (
        ("job", catalog.discover_jobs()),
        ("query", catalog.discover_queries()),
    ):
        for args in ([kind], *([kind, name] for name in functions)):
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([*args, "--help"])
    assert "--warehouse WAREHOUSE" in capsys.readouterr().out


def test_as_of_is_converted_to_utc_and_defaults_to_now():
    def parse_as_of(*args):
        command = ["query", "high_water_plan", "--location", "anywhere", *args]
        return cli.build_parser().parse_args(command).as_of

    assert parse_as_of("--as-of", "2026-07-01T02:00+02:00") == datetime(2026, 7, 1)
    assert (
        abs(parse_as_of().replace(tzinfo=UTC) - datetime.now(UTC)).total_seconds() < 60
    )


def test_backfill_and_query_end_to_end(run, spark, place, blank):
    raw = place(play_pages=[play_page([play(NOON), play(NOON - 1)], kind="backfill")])
    warehouse, output_path = blank(), blank()
    location_args = ("--raw", raw, "--cleaned", blank(), "--warehouse", warehouse)
    exit_code, stdout, _ = run("job", "backfill", *location_args)
    assert (
        exit_code,
        json.loads(stdout)["status"],
        json.loads(stdout)["fact_rows"],
    ) == (0, "published", 2)

    _, stdout, _ = run(
        "query", "top_artist_per_month", "--location", warehouse, "--save", output_path
    )
    assert "Ana" in stdout and rows(
        spark.read.parquet(output_path), "artist_name", "plays"
    ) == [("Ana", 2)]
    latest_play_sql = "SELECT max(played_uts) FROM fact_play"
    assert (
        str(NOON)
        in run("sql", "--location", warehouse, "--statement", latest_play_sql)[1]
    )


def test_failed_check_returns_exit_code_one(run, place):
    warehouse = place(dim_track=[(1, "Song", None, 404)])
    exit_code, _, stderr = run("job", "integrity_gate", "--warehouse", warehouse)
    assert (exit_code, stderr) == (1, "failed checks: track_artist_orphan = 1\n")
