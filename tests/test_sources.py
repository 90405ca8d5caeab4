import json
import zipfile
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from lotline.sinks.files import write_csv, write_files
from lotline.sinks.versioned import VersionedTable
from lotline.sources.archives import read_archives
from lotline.sources.csv_records import (
    archive_options,
    validate_records,
    quarantine_records,
    read_restored_files,
    restore_csv_files,
)
from lotline.sources.inference import apply_kinds, infer_kinds
from lotline.sources.inputs import CSV_OPTIONS, read_input
from lotline.sources.quality_logs import load_logs, parse_log_lines
from lotline.sources.queries import load_quality_logs
from lotline.tables import read_table, table_path
from tests.comparing import assert_rows, column, plan_of, records, to_sorted_rows

ARCHIVE_SCHEMA = "file_name string, record_no int, record_text string"


@pytest.fixture
def agents(tmp_path) -> str:
    path = tmp_path / "agents.csv"
    path.write_text("name,sales,city\nInès,12,Nantes\nMalo,7,Brest\n", encoding="utf-8")
    return str(path)


def test_read_input_selects_columns_before_filtering(spark, agents):
    def read_agents(**kwargs):
        return read_input(
            spark, agents, options={"header": True, "inferSchema": True}, **kwargs
        )

    assert_rows(
        read_agents(
            columns={"type": "include", "list": ["sales * 2 AS n"]}, filter_on="n > 20"
        ),
        [(24,)],
    )
    assert read_agents(columns={"type": "exclude", "list": "sales"}).columns == [
        "name",
        "city",
    ]
    assert_rows(
        read_agents(
            columns={"type": "exclude", "list": ["sales", "city"]},
            filter_on="city = 'Brest'",
        ),
        [("Malo",)],
    )
    with pytest.raises(ValueError, match="selector"):
        read_agents(columns={"type": "only", "list": ["name"]})


def test_read_input_prunes_columns_and_pushes_down_filter(spark, small_data):
    selector = {"type": "include", "list": ["listing_id", "city"]}
    plan = plan_of(
        read_input(
            spark,
            table_path(small_data, "listings"),
            "parquet",
            None,
            None,
            selector,
            "listing_id > 0",
        )
    )
    assert (
        "GreaterThan(listing_id,0)" in plan
        and "ReadSchema: struct<listing_id:bigint,city:string>" in plan
    )


def test_read_input_raises_on_missing_path_or_unknown_format(spark, agents):
    assert read_input(spark, [agents, agents.replace("agents", "ag*")]).count() == 6
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_input(spark, [agents, agents + ".missing"])
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        read_input(spark, agents, "papyrus")


def test_read_input_supports_other_spark_formats(spark, table, tmp_path):
    df = table("id int, text string", (1, "a<b"), (2, None))
    write_files(df, str(tmp_path / "xml"), "xml", options={"rowTag": "advert"})
    assert_rows(
        read_input(
            spark,
            str(tmp_path / "xml"),
            "xml",
            {"rowTag": "advert"},
            "id int, text string",
        ),
        to_sorted_rows(df),
    )


@given(st.lists(st.text(' ,"\\\n\r\t#é🏡a', min_size=1), min_size=30))
def test_csv_round_trip_preserves_special_characters(
    spark, table, tmp_path_factory, texts
):
    output_dir = str(tmp_path_factory.mktemp("csv") / "delivery")
    rows = list(zip(texts, reversed(texts)))
    write_csv(table("a string, b string", *rows), output_dir)
    assert_rows(
        read_input(spark, output_dir, "csv", CSV_OPTIONS, "a string, b string"), rows
    )


def test_restore_splits_large_files_into_parts_with_headers(
    spark, table, tiny_limits, tmp_path
):
    rows = (
        [("long", 0, "n")]
        + [("long", n, str(n)) for n in range(1, 50)]
        + [("headless", 1, "50"), ("", 1, "51")]
    )
    restore_csv_files(table(ARCHIVE_SCHEMA, *rows), str(tmp_path / "files"), "n")
    assert [file.read_text().split()[0] for file in tmp_path.rglob("*.txt")] == [
        "n"
    ] * 5
    restored_df = read_restored_files(spark, str(tmp_path / "files"), "n int")
    assert_rows(restored_df, [(name, int(text)) for name, _, text in rows[1:]])


def test_every_record_is_either_accepted_or_rejected(spark, table, tmp_path):
    raw_records = [
        "n,price,note",
        '1,10.5,"a,""b""\nc"',
        ",,",
        "3.0,x,",
        "1,2",
        '1,2,a"b,c',
        "",
    ]
    archive_df = table(
        ARCHIVE_SCHEMA,
        *(("f", record_no, text) for record_no, text in enumerate(raw_records)),
    )
    accepted_path = str(tmp_path / "accepted")
    rejected_path = str(tmp_path / "rejected")
    quarantine_records(
        archive_df, "n int, price decimal, note string", accepted_path, rejected_path
    )
    assert_rows(
        spark.read.parquet(accepted_path),
        [("f", 1, 1, Decimal(11), 'a,"b"\nc'), ("f", 2, None, None, None)],
    )
    assert_rows(
        spark.read.parquet(rejected_path).select(
            "record_text", "reason", "field_count", "first_bad_column"
        ),
        [
            (raw_records[3], "bad_value", 3, "n"),
            (raw_records[4], "field_count", 2, None),
            (raw_records[5], "field_count", 4, None),
            ("", "field_count", 1, None),
        ],
    )


@pytest.mark.parametrize("fields", [21_001, 300_000])
def test_very_wide_record_is_readable_but_fails_validation(
    spark, table, tmp_path, fields
):
    archive_df = table(
        ARCHIVE_SCHEMA, ("f", 0, "a,b"), ("f", 1, "1,2" + ",x" * (fields - 2))
    )
    output_dir = str(tmp_path / "files")
    restore_csv_files(archive_df, output_dir, "a,b")
    options = CSV_OPTIONS if fields < 100_000 else archive_options(archive_df)
    assert_rows(
        read_restored_files(spark, output_dir, "a int, b int", options), [("f", 1, 2)]
    )
    assert_rows(
        read_input(spark, output_dir, "csv", {**options, "recursiveFileLookup": True}),
        [("1", "2")],
    )
    assert_rows(
        validate_records(archive_df, "a int, b int").select("reason", "field_count"),
        [("field_count", fields)],
    )


def test_read_archives_reads_all_members_matching_suffix(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "delivery-2025-08-18.zip", "w") as archive:
        archive.writestr(
            "a.jsonl", '{"n": 1, "text": "a\u2028b"}\r\n\n{"n": 1, "text": ""}'
        )
        archive.writestr("more/b.jsonl", "{}\n")
        archive.writestr("readme.txt", "not data")
    df = read_archives(spark, str(tmp_path), ".jsonl", "n int, text string")
    assert_rows(
        df,
        [(date(2025, 8, 18), *row) for row in [(1, "a\u2028b"), (1, ""), (None, None)]],
    )


def test_log_line_must_be_single_json_object_with_tz_aware_iso_timestamp(table):
    def make_log_line(timestamp: str) -> str:
        return json.dumps(
            {
                "@timestamp": timestamp,
                "run_id": "r",
                "dataset": "d",
                "expectation_type": "e",
            }
        )

    valid_lines = [
        make_log_line(ts)
        for ts in ("2025-08-04T01:02:00Z", "20250804T010200Z", "20250804T0302+0200")
    ]
    invalid_lines = [
        valid_lines[0] + '],"x":[1',
        valid_lines[0] + '],"closed":true}',
        f"{valid_lines[0]},{valid_lines[0]}",
        make_log_line("20250804T010200"),
    ]
    parsed_df = parse_log_lines(
        table("line_text string", *valid_lines, *invalid_lines)
    ).filter("reason IS NULL")
    assert_rows(
        parsed_df.select("line_text", "event_ts"),
        [(line, datetime(2025, 8, 4, 1, 2)) for line in valid_lines],
    )


def test_type_inference_is_lossless(table):
    raw_df = table(
        "small string, long string, number string, flag string, day string, padded string, `no.values` string",
        ("+1", "9" * 25, "1", "TRUE", "2024-02-29", "1", None),
        ("-2", None, "2.5e1", "false", None, " 2", None),
    )
    kinds_df = infer_kinds(raw_df)
    inferred_kinds = column(kinds_df.orderBy("column_position"), "kind")
    assert inferred_kinds == [
        "integer",
        "integer",
        "number",
        "boolean",
        "date",
        "text",
        "text",
    ]
    assert_rows(
        apply_kinds(raw_df, kinds_df),
        [
            (1, Decimal("9" * 25), 1.0, True, date(2024, 2, 29), "1", None),
            (-2, None, 25.0, False, None, " 2", None),
        ],
    )


def parse_event(line: str) -> dict | None:
    """Parse a log line with Python's JSON parser, returning None if it is not a valid event."""

    def is_null_or_type(value, *types) -> bool:
        return value is None or (
            type(value) in types and not (type(value) is int and abs(value) >= 2**63)
        )

    try:
        # json.loads accepts NaN and Infinity, which are not valid JSON; parse_constant=int rejects them.
        event = json.loads(line, parse_constant=int)
        event["at"] = datetime.fromisoformat(event["@timestamp"])
    except (ValueError, TypeError, KeyError):
        return None
    is_valid = (
        event["at"].tzinfo
        and all(
            event.get(name) is not None
            for name in ("run_id", "dataset", "expectation_type")
        )
        and all(
            is_null_or_type(event.get(name), bool)
            for name in ("success", "success_overall")
        )
        and all(
            is_null_or_type(event.get(name), int)
            for name in ("unexpected_count", "element_count")
        )
        and is_null_or_type(event.get("unexpected_percent"), int, float)
        and all(
            is_null_or_type(event.get(name), list)
            for name in ("partial_unexpected_list", "partial_unexpected_counts")
        )
        and all(
            is_null_or_type(entry and entry["count"], int)
            for entry in event.get("partial_unexpected_counts") or []
        )
    )
    return event if is_valid else None


def test_load_quality_logs_matches_python_json_parser(spark, any_data):
    expected = {}
    for line in sorted(
        records(any_data, "quality_log"), key=lambda line: -line["line_id"]
    ):
        if event := parse_event(line["line_text"]):
            values = event.get("partial_unexpected_list")
            counts = event.get("partial_unexpected_counts")
            unexpected_percent = event.get("unexpected_percent")
            expected[
                event["run_id"], event["expectation_type"], event.get("column")
            ] = (
                line["line_id"],
                event["run_id"],
                event["at"].astimezone(UTC),
                *map(
                    event.get,
                    [
                        "dataset",
                        "expectation_type",
                        "column",
                        "success",
                        "success_overall",
                        "unexpected_count",
                    ],
                ),
                None if unexpected_percent is None else float(unexpected_percent),
                event.get("element_count"),
                None if values is None else len(values),
                counts[0]["value"] if counts and counts[0] else None,
            )
    assert_rows(load_quality_logs(spark, any_data), expected.values())


def test_load_logs_is_idempotent(spark, odd_folder, tmp_path):
    events, quarantine = (
        VersionedTable(spark, str(tmp_path / name)) for name in ("events", "quarantine")
    )
    lines_df = read_table(spark, odd_folder, "quality_log")
    load_logs(lines_df, events, quarantine)
    first_load_count = events.read().count()
    load_logs(lines_df, events, quarantine)
    assert events.read().count() == first_load_count
    invalid_rows = [
        tuple(line.values())
        for line in records(odd_folder, "quality_log")
        if not parse_event(line["line_text"])
    ]
    assert_rows(quarantine.read().drop("reason"), invalid_rows)
