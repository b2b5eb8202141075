from dataclasses import fields
from datetime import timedelta

import pytest

from callgauge.cli import build_parser, main
from callgauge.cli.streams import JOBS, build_job
from callgauge.operators.rates import RateRule
from callgauge.sources.logs import KafkaLog
from tests import builders as make


def run(command: str) -> int:
    return main(command.split())


def test_load_users_without_file_prints_usage_and_exits_with_1(capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("load-users --store somewhere")
    assert exc_info.value.code == 1
    assert "usage: callgauge load-users" in capsys.readouterr().err


@pytest.mark.parametrize("name", JOBS)
def test_every_job_setting_has_a_cli_option(name, capsys):
    with pytest.raises(SystemExit):
        run(f"{name} --help")
    usage = capsys.readouterr().out
    settings = {field.name for field in fields(JOBS[name]) if field.init} - {
        "spark",
        "rule",
    }
    assert [s for s in settings if f"--{s.replace('_', '-')}" not in usage] == []


def test_cli_options_are_passed_to_job(spark):
    def parse_job(command):
        return build_job(spark, build_parser().parse_args(command.split()))

    alerts_job = parse_job(
        "alerts --source kafka://a:1,b:2 --output out --window 2m --lateness any"
    )
    assert alerts_job.source == KafkaLog("a:1,b:2", ("enriched-api-telemetry",))
    assert (alerts_job.rule, alerts_job.lateness) == (
        RateRule(timedelta(minutes=2), 5),
        None,
    )
    enrich_job = parse_job(
        "enrich --source kafka://a:1 --output out --store s --publish-to kafka://a:1/t"
    )
    assert (enrich_job.source.topics, enrich_job.publish_to.topics) == (
        ("api-v1", "api-v2"),
        ("t",),
    )


def test_end_to_end_from_user_csvs_and_frames_to_console_alerts(
    spark, tmp_path, capsys
):
    (tmp_path / "a.csv").write_text(
        "\n".join([make.HEADER, make.csv_row(1), make.csv_row(1)])
    )
    (tmp_path / "b.csv").write_text("\n".join([make.HEADER, make.csv_row(2), "oops"]))
    frames = [make.frame(n, n, make.payload(1 + n % 2)) for n in range(6)]
    make.write_tables(tmp_path, api_frames=frames)
    store_option = f"--store {tmp_path}/store"
    lanes_dir = f"{tmp_path}/lanes"

    assert run(f"check-users {tmp_path}/*.csv") == 2
    assert capsys.readouterr().out.startswith("Rows: 1 invalid. The report is in ")
    run(f"check-users {tmp_path}/*.csv --print-rows")
    assert "b.csv:3: malformed_row: oops\n" in capsys.readouterr().out
    assert run(f"load-users {tmp_path}/*.csv {store_option} --print-rows") == 2
    uploaded_line, exists_line, rejected_line, summary_line = (
        capsys.readouterr().out.splitlines()
    )
    assert "1 uploaded" in summary_line
    assert uploaded_line == f"Uploaded user {make.uid(1)}"
    assert exists_line == f"User {make.uid(1)} already exists"
    assert (
        rejected_line.startswith("Refused")
        and "b.csv: 1 invalid, the first in line 3" in rejected_line
    )

    source_option = f"--source {tmp_path}/api_frames.parquet"
    assert (
        run(
            f"enrich {source_option} {store_option} --output {lanes_dir} --frame-clock --mode catch-up"
        )
        == 0
    )
    run(f"load-users {tmp_path}/b.csv {store_option} --skip-bad-rows")
    run(f"retry --lanes {lanes_dir} {store_option} --frame-clock")
    assert capsys.readouterr().out.endswith("3 calls went to lane enriched\n")

    stream_options = f"--source lanes:{lanes_dir} --console --mode finish"
    run(f"alerts {stream_options} --output {tmp_path}/alerts --threshold 2")
    lines = capsys.readouterr().out.splitlines()
    assert sorted(lines) == sorted(f"User ID: {make.uid(n)}, Count: 3" for n in (1, 2))

    for expected_lines in (6, 0):
        run(f"tail {stream_options} --output {tmp_path}/tail")
        assert (
            capsys.readouterr().out.count('Key: null, Value: {"apiUsageEvent"')
            == expected_lines
        )


def test_maintenance_commands(spark, tmp_path):
    data_dir = make.write_tables(
        tmp_path,
        user_store=[make.entry(1, role="Admin")],
        api_frames=[make.frame(0, 0, make.payload(1))],
        call_history=[
            make.call(1, 1, 0, details=(None, None, None)),
            make.call(2, 2, 0),
        ],
    )
    (tmp_path / "fix.csv").write_text(f"{make.HEADER}\n{make.csv_row(1)}\n")
    store_option = f"--store {data_dir}/store"
    history_option = f"--history {data_dir}/call_history.parquet"
    commands = [
        f"import-store --dump {data_dir}/user_store.parquet {store_option}",
        f"repair-store {data_dir}/fix.csv {store_option}",
        f"export-store {store_option} --output {data_dir}/dump",
        f"backfill --frames {data_dir}/api_frames.parquet {store_option} --output {data_dir}/calls",
        f"import-history {history_option} --archive {data_dir}/archive",
        f"fill-history --archive {data_dir}/archive {store_option}",
        f"republish {history_option} --output {data_dir}/log",
        f"report decode_frames --data {data_dir} --output {data_dir}/report",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    for output in ("dump", "calls", "archive/version=2", "log", "report"):
        assert spark.read.parquet(f"{data_dir}/{output}").count() == 1
