"""Test settings, Spark session configuration and CLI commands."""

import uuid
from types import SimpleNamespace

import pytest

from tapeline import cli, session
from tapeline.settings import Settings
from tests.builders import (
    feed_message,
    feed_json,
    write_table_file,
    trade,
    collect_sorted,
)


def test_settings_precedence_is_flag_then_environment_then_default():
    environment = {
        "TAPELINE_ROOT": "/env",
        "TAPELINE_SCHEMA_ID": "5",
        "TAPELINE_TOPIC": "env",
    }
    settings = Settings.gather({"topic": "flag", "root": None}, environment)
    assert (settings.root, settings.schema_id, settings.topic) == ("/env", 5, "flag")
    assert settings.trigger_seconds == 30
    assert (settings.start_from, settings.on_malformed) == ("latest", "stop")


@pytest.mark.parametrize("flags", [{}, {"root": "/data", "start_from": "yesterday"}])
def test_rejects_missing_or_invalid_settings(flags):
    with pytest.raises(ValueError, match="the setting"):
        Settings.gather(flags, {})


def test_s3_credentials_are_in_hadoop_conf_and_secret_is_not_in_repr():
    # Dummy credentials for this test only.
    settings = Settings(
        "s3a://bucket",
        s3_endpoint="http://store.invalid",
        s3_access_key="me",
        s3_secret_key="hush",
    )
    assert settings.spark_conf() == {
        "spark.hadoop.fs.s3a.endpoint": "http://store.invalid",
        "spark.hadoop.fs.s3a.access.key": "me",
        "spark.hadoop.fs.s3a.secret.key": "hush",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false",
    }
    assert "hush" not in repr(settings)


def test_defaults_do_not_override_existing_session_config(spark):
    assert (
        session.apply_defaults(spark).conf.get("spark.sql.session.timeZone")
        == "Pacific/Chatham"
    )


def test_workspace_path_is_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert session.new_workspace_path(spark, "purpose").startswith(f"{checkpoint_dir}/")


def test_cluster_does_not_fall_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "command", [[], ["ingest"], ["job"], ["job", "curated_range_read"]]
)
def test_help_is_available(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert "usage: tapeline" in capsys.readouterr().out


def test_ingest_maintenance_and_analysis_commands_end_to_end(spark, tmp_path):
    root = tmp_path / "root"
    common_args = ["--root", str(root), "--database", f"test_{uuid.uuid4().hex}"]

    def write_feed_messages(*trade_ids: int) -> None:
        messages = [
            feed_message(trade_id, feed_json(trade(trade_id))) for trade_id in trade_ids
        ]
        write_table_file(root / "feed", "feed_messages", messages)

    def run_cli(command: list[str], *columns: str) -> list[tuple]:
        output_path = str(tmp_path / uuid.uuid4().hex)
        cli.main([*command, "--output", output_path])
        return collect_sorted(spark.read.parquet(output_path), *columns)

    def build_job_args(name: str) -> list[str]:
        return ["job", name, "--data-dir", str(root)]

    write_feed_messages(1, 1, 4)
    cli.main(["ingest", "--once", *common_args])
    assert run_cli(build_job_args("trade_id_gaps"), "gap_start", "gap_end") == [(2, 3)]
    assert run_cli(build_job_args("stream_trading_bursts"), "symbol", "row_count") == [
        ("AAAMUNT", 3)
    ]

    write_feed_messages(2)
    cli.main(["produce", "--once", *common_args])
    assert run_cli(build_job_args("gap_recovery_plan"), "from_topic", "to_refetch") == [
        (1, 1)
    ]
    assert run_cli(["backfill-lake", *common_args], "agg_trade_id") == [(2,)]
    cli.main(["load-curated", "--once", *common_args])
    assert run_cli(
        ["compact-curated", *common_args], "files_before", "files_after"
    ) == [(2, 1)]
    assert run_cli(["merge-curated", *common_args], "action") == []
    assert run_cli(build_job_args("ingestion_latency"), "row_count", "max_ms") == [
        (3, 40)
    ]
