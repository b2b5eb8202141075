import random

import pytest

from callgauge.catalog import QUERIES
from callgauge.jobs.users import load_users, repair_store
from callgauge.operators.user_rows import parse_user_rows
from callgauge.operators.users import parse_store, get_valid_users
from callgauge.session import default_settings
from callgauge.sources.files import Location
from callgauge.sources.table import ConcurrentWriteError
from callgauge.sources.user_files import read_user_files
from callgauge.sources.user_store import (
    import_store,
    open_store,
    read_store,
    create_scratch_store,
)
from tests import builders as make
from tests.compare import assert_same_rows, run_sql


def split_csv_fields(line):
    """Split a CSV line into fields character by character; return None for malformed quoting."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and char != '"':
            return None
        else:
            fields[-1] += char
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else fields


def make_file_lines_df(spark, *files):
    rows = [
        line
        for file_id, rows in enumerate(files)
        for line in make.file_lines(file_id, *rows)
    ]
    return make.dataframe(spark, "user_file_lines", rows)


def names(store):
    return dict(
        make.collect_sorted_rows(get_valid_users(store.read()), "user_id", "user_name")
    )


@pytest.fixture
def store(spark, tmp_path):
    entries = [make.entry(1), make.entry(2, role="Admin"), ("session:9", "kept")]
    return import_store(
        make.dataframe(spark, "user_store", entries), str(tmp_path / "store")
    )


def test_csv_parsing_matches_reference_parser(spark):
    rng = random.Random(3)
    alphabet = '""",,a \\\t#é\'\x00\r\uffff'
    rows = [
        f"{make.uid(1)},{''.join(rng.choices(alphabet, k=n % 9))},User"
        for n in range(9000)
    ]
    rows.append(make.csv_row(1, name='"' + 'a"",' * 50_000 + '"'))
    parsed_df = parse_user_rows(make_file_lines_df(spark, rows))
    for line, *actual in make.collect_sorted_rows(
        parsed_df, "line_text", "user_name", "user_email", "reason"
    ):
        fields = split_csv_fields(line) or []
        expected = (
            [*fields[1:3], None] if len(fields) == 4 else [None, None, "malformed_row"]
        )
        assert actual == expected, repr(line)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    files = {
        "b.csv": [f"line {n}" if n % 7 else "" for n in range(1, 600)],
        "a b.csv": ["x", "y"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = read_user_files(spark, str(tmp_path))
    assert make.collect_sorted_rows(lines_df, "file_id", "line_no", "line_text") == [
        (file_id, line_no, text)
        for file_id, name in enumerate(sorted(files), start=1)
        for line_no, text in enumerate(files[name], start=1)
    ]


def test_load_from_csv_files_matches_reference_sql(spark, sample_dir, tmp_path):
    lines_pdf = run_sql(
        "SELECT * FROM user_file_lines ORDER BY ALL", sample_dir
    ).to_pandas()
    for file_id, texts in lines_pdf.groupby("file_id")["line_text"]:
        (tmp_path / f"{file_id:020}.csv").write_text(
            "\n".join(texts) + "\n", encoding="utf-8"
        )
    store = create_scratch_store(spark, sample_dir)
    load_users(read_user_files(spark, str(tmp_path)), store)
    columns = "user_id, user_name, user_email, user_role, line_no"
    expected = run_sql(f"SELECT {columns} FROM loaded_entries", sample_dir)
    assert_same_rows(parse_store(store.read()).select(columns.split(", ")), expected)


def test_load_rejects_invalid_files_and_never_overwrites(spark, store):
    invalid_file = [make.csv_row(3, name="Refused"), "oops"]
    valid_file = [
        make.csv_row(user, name=name) for user, name in zip([1, 2, 3, 3], "ABCD")
    ]
    report = load_users(make_file_lines_df(spark, invalid_file, valid_file), store)

    assert names(store) == {make.uid(1): "Tester 1", make.uid(3): "C"}
    assert report.counts == {
        "uploaded": 1,
        "already_exists": 3,
        "file_refused": 1,
        "invalid": 1,
    }
    assert make.collect_sorted_rows(report.faulty_files()) == [
        (0, 1, 3, "malformed_row")
    ]

    version = store.version
    assert (
        load_users(make_file_lines_df(spark, invalid_file, valid_file), store).counts[
            "uploaded"
        ]
        == 0
    )
    assert store.version == version


def test_lenient_load_quarantines_only_invalid_rows(spark, store):
    lines_df = make_file_lines_df(spark, [make.csv_row(3), "x,,,User"])
    report = load_users(lines_df, store, refuse_files=False)
    assert make.uid(3) in names(store)
    assert make.collect_sorted_rows(report.quarantine(), "line_text", "reason") == [
        ("x,,,User", "bad_uuid")
    ]


def test_interrupted_load_completes_on_retry(spark, store, monkeypatch):
    def fail_publish(*_):
        raise OSError("stopped")

    lines_df = make_file_lines_df(spark, [make.csv_row(3)])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "publish_as", fail_publish)
        load_users(lines_df, store)
    reopened_store = open_store(spark, store.root.uri)
    assert reopened_store.read().count() == 3
    load_users(lines_df, reopened_store)
    assert reopened_store.read().count() == 4


def test_concurrent_loads_cannot_insert_same_user(spark, store):
    lines_df = make_file_lines_df(spark, [make.csv_row(3)])
    conflicting_writer = open_store(spark, store.root.uri)
    load_users(lines_df, store)
    with pytest.raises(ConcurrentWriteError):
        load_users(lines_df, conflicting_writer)


def test_repair_is_idempotent_and_updates_only_invalid_entries(spark, store):
    keys = make.collect_sorted_rows(store.read(), "store_key")
    lines_df = make_file_lines_df(
        spark, [make.csv_row(user, name="From file") for user in (1, 2, 3)]
    )
    repair_store(lines_df, store)
    assert names(store) == {make.uid(1): "Tester 1", make.uid(2): "From file"}
    assert make.collect_sorted_rows(store.read(), "store_key") == keys

    version = store.version
    assert repair_store(lines_df, store).isEmpty()
    assert store.version == version


def test_reimporting_store_or_reading_missing_store_raises(spark, store, tmp_path):
    with pytest.raises(FileExistsError):
        import_store(store.read(), store.root.uri)
    with pytest.raises(FileNotFoundError):
        read_store(spark, str(tmp_path / "elsewhere"))


def test_json_injection_in_store_value_is_rejected(spark, tmp_path):
    # Deliberately malformed: the prefix closes and reopens the parser's JSON wrapper array.
    key, value = make.entry(1)
    tables = {"user_store": [(key, '],"items":[' + value)]}
    data_dir = make.write_tables(
        tmp_path, api_frames=[make.frame(0, 0, make.payload(1))], **tables
    )
    for name in ("scan_user_store", "enrichment_failures"):
        assert make.collect_sorted_rows(QUERIES[name](spark, data_dir), "reason") == [
            ("malformed_json",)
        ]
