"""End-to-end tests for the CLI."""

import pytest

from sessionmill.cli import main
from sessionmill.plans.session_table import SessionTable
from sessionmill.streaming.delivery_monitor import DeliveryMonitor
from tests.support import (
    DAY,
    NOON_EPOCH_SECONDS,
    list_data_files,
    deliver,
    event,
    collect_session_starts,
)


def test_individual_stages_and_maintenance_commands(spark, landing, warehouse, capsys):
    def run_cli(command, *options):
        main([command, "--warehouse", warehouse.root.path, *options])

    deliver(landing, 1, [event(0), event(500), event(2000, "d")])
    deliver(landing, 2, [event(250), event(1000)])
    run_cli("setup", "--database", "from_cli")
    run_cli(
        "daily",
        "--landing",
        landing.folder.path,
        "--run-date",
        "2024-01-01",
        "--as-of",
        "auto",
    )
    run_cli("bronze", "--landing", landing.folder.path, "--as-of", "2024-01-02")
    run_cli("silver", "--as-of", "2024-01-02")
    run_cli("gold", "--start-date", "2024-01-01", "--database", "from_cli")
    expected = [(0, 0), (250, 0), (500, 0), (1000, 1000)]
    assert collect_session_starts(spark.table("from_cli.events_gold")) == expected

    run_cli("dedup")
    run_cli("compact", "--layer", "silver")
    assert len(list_data_files(warehouse.silver)) == 1

    run_cli("rebuild", "--gap-seconds", "500")
    run_cli("audit")
    run_cli("lookup", "--session-uid", f"u1#KD#{NOON_EPOCH_SECONDS}")
    stdout = capsys.readouterr().out
    assert "n_multi_id_actions" in stdout
    assert stdout.count(f"u1#KD#{NOON_EPOCH_SECONDS}") == 4


def test_stream_and_sessions_commands(spark, landing, warehouse, tmp_path):
    deliver(landing, 1, [event(0), event(100), event(0, "d")])
    path_args = ["--warehouse", warehouse.root.path, "--landing", landing.folder.path]
    for job in ("bronze", "silver", "gold", "delivery-monitor"):
        main(["stream", "--job", job, "--checkpoint", str(tmp_path / job), *path_args])
    main(["sessions", "--warehouse", warehouse.root.path, "--run-date", "2024-01-01"])

    assert collect_session_starts(warehouse.gold.read()) == [(0, 0), (100, 0)]
    assert DeliveryMonitor(warehouse).counts.read().first().n_on_time == 3
    assert SessionTable(warehouse).sessions.read().first().n_actions == 2


def test_streaming_jobs_apply_rule_overrides(spark, landing, warehouse, tmp_path):
    deliver(landing, 8, [event(0, "d"), event(1000, "d"), event(5)])
    path_args = ["--warehouse", warehouse.root.path, "--landing", landing.folder.path]
    rule_args = ["--lookback-days", "7", "--actions", "d", "--gap-seconds", "1800"]
    for job in ("bronze", "silver", "gold"):
        main(
            [
                "stream",
                "--job",
                job,
                "--checkpoint",
                str(tmp_path / job),
                *path_args,
                *rule_args,
            ]
        )
    assert collect_session_starts(warehouse.gold.read()) == [(0, 0), (1000, 0)]


def test_deletion_commands_and_audit_output(spark, landing, warehouse, tmp_path):
    def run_cli(command, *options):
        main([command, "--warehouse", warehouse.root.path, *options])

    deliver(landing, 1, [event(0), event(500), event(0, user="leaver")])
    deliver(landing, 2, [event(250)])
    deliver(landing, 9, [event(8 * DAY)])
    spark.createDataFrame([("leaver",)], "user_id string").write.parquet(
        f"{tmp_path}/users"
    )
    run_cli("backfill", "--landing", landing.folder.path)
    run_cli("rollback", "--load-date", "2024-01-02")
    run_cli("erase", "--users", f"{tmp_path}/users")
    run_cli("expire", "--keep-days", "2")
    run_cli("audit", "--checks", "summary", "dates", "--output", f"{tmp_path}/audit")

    assert collect_session_starts(warehouse.gold.read()) == [
        (0, 0),
        (500, 500),
        (8 * DAY, 8 * DAY),
    ]
    summary_df = spark.read.parquet(f"{tmp_path}/audit/summary").select(
        "layer", "n_rows"
    )
    assert dict(summary_df.collect()) == {"bronze": 1, "silver": 3, "gold": 3}


def test_query_command_writes_output(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "--name",
            "layer_profile",
            "--data",
            small_dir,
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == 3


@pytest.mark.parametrize(
    "arguments",
    [
        ["query", "--name", "no_such_query", "--data", "unused"],
        ["gold", "--warehouse", "unused", "--start-date", "1.1.2024"],
        ["daily", "--warehouse", "unused"],
    ],
)
def test_invalid_arguments_exit_with_nonzero_code(spark, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code != 0
