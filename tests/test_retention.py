"""Tests for call expiry and account erasure. All IDs and malformed records are synthetic."""

from datetime import date
from glob import glob
from pathlib import Path

import pytest
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from callgauge.cli import main
from callgauge.jobs.erasure import (
    IncompleteErasureError,
    erase_users,
    import_table,
    open_table,
)
from callgauge.jobs.history import archive_calls
from callgauge.jobs.retention import (
    TotalsMismatchError,
    daily_usage,
    expire_calls,
    open_totals,
)
from callgauge.operators.lookup import Lookup
from tests import builders as make
from tests.builders import collect_sorted_rows, uid

DAY = 86_400
FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (3, 4, 5))
CALLS = [
    *[make.call(1, 1, 0)] * 6,
    make.call(2, 2, DAY - 0.001, method="Put"),
    make.call(3, 1, DAY, details=(None, None, None)),
    make.call(4, 2, 2 * DAY),
]


def usage(expired_before: date) -> list[tuple]:
    daily_counts = [
        (1, FIRST, 6, 0, 1),
        (2, FIRST, 1, 1, 0),
        (1, SECOND, 1, 0, 0),
        (2, THIRD, 1, 0, 0),
    ]
    return sorted(
        (uid(user), day, day < expired_before, *counts)
        for user, day, *counts in daily_counts
    )


def stop(*args, **kwargs):
    raise InterruptedError


@pytest.fixture
def stored(spark, tmp_path):
    def create_table(table_name, rows):
        return import_table(
            make.dataframe(spark, table_name, rows),
            table_name,
            str(tmp_path / table_name),
        )

    return create_table


@pytest.fixture
def totals(spark, tmp_path):
    return open_totals(spark, str(tmp_path / "totals"))


def accounts(spark, *user_ids):
    return spark.createDataFrame([(user_id,) for user_id in user_ids], "user_id string")


def test_incremental_expiry_is_idempotent_and_drops_only_old_partitions(stored, totals):
    archive = stored("call_history", CALLS)
    retained_files = archive.read(call_date=[THIRD]).inputFiles()
    expired_per_run = [
        expire_calls(archive, totals, cutoff)
        for cutoff in (SECOND, THIRD, THIRD, SECOND)
    ]
    assert expired_per_run == [[FIRST], [SECOND], [], []]
    assert archive.read().inputFiles() == retained_files

    for file in [file for pattern in archive.stale_files for file in glob(pattern)]:
        Path(file).unlink()
    assert archive.stale_files == []
    assert len(list(Path(archive.root.uri).rglob("*.parquet"))) == len(retained_files)
    assert collect_sorted_rows(daily_usage(archive, totals)) == usage(
        expired_before=THIRD
    )


def test_calls_are_counted_once_after_interrupted_expiry_and_late_data(
    spark, stored, totals, monkeypatch
):
    archive = stored("call_history", CALLS)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(archive, "replace", stop)
        expire_calls(archive, totals, THIRD)
    assert collect_sorted_rows(daily_usage(archive, totals)) == usage(
        expired_before=FIRST
    )

    for call_id in (5, 6):
        archive_calls(
            make.dataframe(spark, "call_history", [make.call(call_id, 3, 60)]), archive
        )
        expire_calls(archive, totals, SECOND)
    expected = sorted([*usage(expired_before=SECOND), (uid(3), FIRST, True, 2, 0, 0)])
    assert collect_sorted_rows(daily_usage(archive, totals)) == expected


def test_expiry_retains_calls_on_totals_mismatch(stored, totals, monkeypatch):
    archive = stored("call_history", CALLS)
    original_read = totals.read
    monkeypatch.setattr(
        totals, "read", lambda fold: original_read(fold=fold).filter("write_count = 0")
    )
    with pytest.raises(TotalsMismatchError):
        expire_calls(archive, totals, THIRD)
    assert archive.read().count() == len(CALLS)


def test_erasure_matches_user_ids_in_malformed_records(spark, stored):
    overlapping_ids = uid(9)[:-8] + uid(1)
    to_erase = [
        b"\xe2" + uid(1).upper().encode(),
        overlapping_ids.encode(),
        (uid(1) + uid(2)).encode(),
    ]
    to_retain = [
        None,
        b"",
        uid(1)[:-1].encode(),
        uid(1).replace("-", "").encode(),
        uid(3).encode(),
    ]
    payloads = [make.payload(1)[:16], make.payload(1)[:15], None, make.payload(3)]
    tables = {
        "enriched_messages": stored(
            "enriched_messages",
            [make.record(0, value) for value in (to_erase + to_retain) * 2],
        ),
        "api_frames": stored(
            "api_frames", [make.frame(0, 0, p, "other") for p in payloads]
        ),
        "user_store": stored(
            "user_store", [make.entry(3, userId=uid(2)), (uid(1), None)]
        ),
        "day_reviews": stored("day_reviews", []),
    }
    report_df = erase_users(
        accounts(spark, uid(1), uid(1).upper(), uid(2)), tables
    ).report
    expected = {
        "enriched_messages": (6, 2, 10),
        "api_frames": (1, 0, 3),
        "user_store": (1, 1, 0),
    }
    assert collect_sorted_rows(report_df) == sorted(
        (table_name, uid(user), erased_counts[user - 1], retained_count)
        for table_name, (*erased_counts, retained_count) in {
            **expected,
            "day_reviews": (0, 0, 0),
        }.items()
        for user in (1, 2)
    )
    remaining_rows = collect_sorted_rows(
        tables["enriched_messages"].read(), "msg_value"
    )
    assert {value for (value,) in remaining_rows} == set(to_retain)


def test_erasure_does_not_sort_or_aggregate_retained_calls(spark, stored, monkeypatch):
    calls = [
        make.call(2 * day + user, user, day * DAY)
        for day in range(40)
        for user in (1, 2)
    ]
    archive = stored("call_history", calls)
    spark.read.parquet(f"{archive.root.uri}/version=1").createOrReplaceTempView(
        "by_day"
    )
    original_replace = archive.replace
    original_attach = Lookup.attach
    writes = []
    probe_plans = []

    def explain_and_replace(df, **partitions):
        plan = spark.sql(
            "EXPLAIN INSERT INTO by_day TABLE {rows}", rows=df.to(archive.schema)
        )
        by_task = df.withColumn("task", spark_partition_id()).groupBy("task")
        days_per_task_df = by_task.agg(count_distinct("call_date").alias("days"))
        writes.append(
            (plan.first()[0], max(collect_sorted_rows(days_per_task_df, "days"))[0])
        )
        original_replace(df, **partitions)

    def explain_and_attach(lookup, df, how="left"):
        probe_plans.append(spark.sql("EXPLAIN TABLE {rows}", rows=df).first()[0])
        return original_attach(lookup, df, how)

    monkeypatch.setattr(archive, "replace", explain_and_replace)
    monkeypatch.setattr(Lookup, "attach", explain_and_attach)
    erase_users(accounts(spark, uid(1)), {"call_history": archive})
    [(write_plan, max_open_files)] = writes
    assert "WriteFiles" in write_plan and "Sort " not in write_plan
    assert max_open_files <= 4
    assert probe_plans and all(
        "FileScan" in plan and "Aggregate" not in plan for plan in probe_plans
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize(
    "broadcast", [True, False], ids=["few accounts", "many accounts"]
)
def test_erasure_counts_duplicates_and_retains_calls_with_invalid_user_ids(
    spark, stored, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    call = make.call(9, 1, 0)
    invalid_ids = [None, None, "", uid(1).upper(), f"{uid(1)} {uid(2)}"]
    archive = stored(
        "call_history",
        CALLS + [(*call[:3], user_id, *call[4:]) for user_id in invalid_ids],
    )
    retained_rows = collect_sorted_rows(
        archive.read().filter(~col("user_id").eqNullSafe(uid(1)))
    )
    report_df = erase_users(
        accounts(spark, uid(1), uid(7)), {"call_history": archive}
    ).report
    assert collect_sorted_rows(report_df.drop("source_table")) == sorted(
        [(uid(1), 7, 7), (uid(7), 0, 7)]
    )
    assert collect_sorted_rows(archive.read()) == retained_rows


@pytest.mark.usefixtures("no_broadcast")
def test_partial_erasure_completes_on_retry(spark, stored, monkeypatch):
    store = stored("user_store", [make.entry(1), make.entry(2)])
    archive = stored("call_history", CALLS)
    tables = {"user_store": store, "call_history": archive}
    accounts_df = accounts(spark, uid(1))
    retained_rows = collect_sorted_rows(archive.read().filter(col("user_id") != uid(1)))
    unaffected_files = archive.read(call_date=[THIRD]).inputFiles()
    with monkeypatch.context() as patch, pytest.raises(IncompleteErasureError):
        patch.setattr(archive, "replace", lambda df, **partitions: None)
        erase_users(accounts_df, tables)

    stale_files = erase_users(accounts_df, tables).stale_files
    assert (store.version, archive.version) == (2, 2)
    assert collect_sorted_rows(archive.read()) == retained_rows
    assert archive.read(call_date=[THIRD]).inputFiles() == unaffected_files
    all_files = {
        str(file)
        for t in tables.values()
        for file in Path(t.root.uri).rglob("*.parquet")
    }
    for file in all_files - {file for pattern in stale_files for file in glob(pattern)}:
        assert uid(1) not in str(spark.read.parquet(file).collect())


def test_erasure_covers_daily_totals_and_reports_uncommitted_writes(
    spark, stored, totals
):
    archive = stored("call_history", CALLS)
    expire_calls(archive, totals, SECOND)
    staging = archive.root.draft()
    archive.read().write.parquet(staging.uri)
    erasure = erase_users(
        accounts(spark, uid(1)), {"call_history": archive, "totals": totals}
    )
    assert staging.uri in erasure.stale_files
    retained_rows = [row for row in usage(expired_before=SECOND) if row[0] != uid(1)]
    assert collect_sorted_rows(daily_usage(archive, totals)) == retained_rows


def test_invalid_user_id_or_missing_table_erases_nothing(spark, stored, tmp_path):
    tables = {"user_store": stored("user_store", [make.entry(1)])}
    for invalid_id in (uid(2)[1:], None):
        with pytest.raises(ValueError, match="not a UUID"):
            erase_users(accounts(spark, uid(1), invalid_id), tables)
    tables["api_frames"] = open_table(spark, "api_frames", str(tmp_path / "nowhere"))
    with pytest.raises(FileNotFoundError):
        erase_users(accounts(spark, uid(1)), tables)
    assert tables["user_store"].version == 1


def test_cli_commands_list_stale_files(spark, tmp_path, capsys):
    data_dir = make.write_tables(tmp_path, call_history=CALLS)
    (tmp_path / "ids.txt").write_text(f" {uid(2)}\n\n")
    table_arg = f"--table call_history={data_dir}/archive"
    stale_dir = f"{data_dir}/archive/version=1/was_known=true"
    assert main(f"import-tables --data {data_dir} {table_arg}".split()) == 0

    main(
        f"expire-history --archive {data_dir}/archive --totals {data_dir}/sums --before {SECOND}".split()
    )
    assert capsys.readouterr().out.split() == [
        f"{stale_dir}/call_date={FIRST}/*.parquet"
    ]
    erase_command = f"erase-users --accounts {data_dir}/ids.txt {table_arg} --output {data_dir}/report"
    assert main(erase_command.split()) == 3
    assert (
        capsys.readouterr().out.split()[-1]
        == f"{stale_dir}/call_date={THIRD}/*.parquet"
    )
    assert collect_sorted_rows(spark.read.parquet(f"{data_dir}/report")) == [
        ("call_history", uid(2), 1, 1)
    ]
