"""Tests for the command-line interface."""

import json

import pytest

from haulbook.cli import main
from haulbook.jobs.history import StoredHistory
from haulbook.plans.catalog import get_all_plans
from haulbook.sources.tables import read_table
from tests.crafted import make_response_body, registry, make_response
from tests.support import values, write_tables


@pytest.fixture
def folder(spark, tmp_path):
    responses = [
        make_response("A", make_response_body(d5=10), run_date="2024-01-11"),
        make_response("A", make_response_body(d5=20, d15=30)),
    ]
    return write_tables(tmp_path / "tables", api_responses=responses, **registry("A"))


def test_sync_builds_history_and_superseded_lists_paths_replaced_by_rerun(
    spark, folder, tmp_path, capsys
):
    sync_args = [
        "sync",
        "--tables",
        folder,
        "--output",
        str(tmp_path),
        "--source-tag",
        "TAG",
        "--run-date",
    ]
    main([*sync_args, "2024-01-11"])
    main([*sync_args, "2024-01-21", "2024-01-11"])
    assert capsys.readouterr().out.endswith(
        "SyncReport(active_vehicles=2, failed_plates=0, submitted_rows=3)\n"
    )
    history = StoredHistory(spark, f"{tmp_path}/history").read()
    assert values(history, "source", "distance_km") == [("TAG", 20), ("TAG", 30)]

    main(["superseded", f"{tmp_path}/history"])
    commit_path, data_path = capsys.readouterr().out.splitlines()
    assert commit_path == f"{tmp_path}/history/_commits/00000001.json"
    assert data_path.startswith(f"{tmp_path}/history/_writes/write=00000001-")

    main(["compact", f"{tmp_path}/history"])
    assert "rows_on_storage" in capsys.readouterr().out and not list(
        (tmp_path / "history/_writes").iterdir()
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ([], "No vehicle got a usable answer"),
        (["--endpoint", "https://telemetry.invalid"], "HAULBOOK_SERVICE_TOKEN"),
    ],
)
def test_sync_exits_with_error_when_no_response_is_available(
    folder, tmp_path, monkeypatch, arguments, message
):
    monkeypatch.delenv("HAULBOOK_SERVICE_TOKEN", raising=False)
    sync_args = [
        "sync",
        "--tables",
        folder,
        "--output",
        str(tmp_path),
        "--source-tag",
        "TAG",
        "--run-date",
        "2024-01-15",
    ]
    with pytest.raises(SystemExit, match=message):
        main([*sync_args, *arguments])


@pytest.mark.parametrize(
    ("as_of", "plates"), [("2023-11-30", []), ("2023-12-01", ["A"])]
)
def test_run_passes_settings_to_the_plan(spark, folder, tmp_path, as_of, plates):
    main(
        [
            "run",
            "active_fleet",
            folder,
            f"as_of={as_of}",
            "--save-to",
            f"{tmp_path}/fleet",
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/fleet"), "plate") == plates


@pytest.mark.parametrize(
    ("setting", "message"),
    [("day=1", "it has: as_of"), ("as_of=soon", "as_of: Invalid")],
)
def test_run_reports_invalid_setting(folder, setting, message):
    with pytest.raises(SystemExit, match=message):
        main(["run", "active_fleet", folder, setting])


def test_list_describes_every_plan(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_plans()
    )
