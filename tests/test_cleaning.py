from datetime import UTC, date, datetime
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from lotline.functions.dates import parse_iso_timestamp, real_day, to_utc_date
from lotline.functions.numbers import parse_plain_decimal
from lotline.operators import cleaning
from lotline.session import configured
from tests.comparing import assert_rows, column


def hashed(text: str) -> str:
    return md5(text.encode()).hexdigest()


def test_technical_key_skips_blank_parts_without_trimming_others(table):
    df = table(
        "a string, b string",
        ("X", "Y"),
        (None, "Y"),
        ("  ", "Y"),
        ("Y", None),
        (" X", "\t"),
        (None, None),
    )
    keyed_df = cleaning.add_technical_keys(df, {"key": ["a", "b"]})
    assert keyed_df.columns == ["key", "a", "b"]
    assert column(keyed_df, "key") == [
        hashed(text) for text in ("X^Y", "Y", "Y", "Y", " X^\t", "")
    ]


def test_null_marker_prevents_key_collisions(table):
    keyed_df = cleaning.add_technical_keys(
        table("a int, b int", (1, None), (None, 1)), {"key": ["a", "b"]}, "~"
    )
    assert column(keyed_df, "key") == [hashed("1^~"), hashed("~^1")]


def test_preprocess_runs_stages_in_order(table):
    audit_columns = {"a": "a + 1", "twice": "a * 2"}
    keys = {"first": ["a"], "both": ["a", "twice"]}
    result_df = cleaning.preprocess(
        table("a int", 1, 2), audit_columns, keys, f"first = '{hashed('3')}'"
    )
    assert_rows(result_df, [(hashed("3"), hashed("3^6"), 3, 6)])


def test_preprocess_without_stages_is_noop(table):
    assert_rows(
        cleaning.preprocess(table("a int", 1, None), technical_keys={}), [(1,), (None,)]
    )


def test_enum_prefix_is_stripped_only_when_followed_by_text(table):
    unchanged = ["OTHER.X", "ITEM_TYPE.", "item_type.x", "ITEM_TYPExy", "unknown", None]
    df = table(
        "label string",
        "TRANSACTION_TYPE.SELL",
        "ITEM_TYPE.HOUSE.VILLA",
        "ITEM_TYPE.HOUSE.",
        *unchanged,
    )
    assert column(cleaning.strip_enum_prefixes(df, "label"), "label") == [
        "SELL",
        "VILLA",
        "",
        *unchanged,
    ]


def test_blanks_and_nulls_are_handled_separately(table):
    df = table("`odd.name` string", None, "", "  ", "\t", " a ")
    assert column(cleaning.blank_to_null(df), "*") == [None, None, None, "\t", " a "]
    assert column(cleaning.fill_nulls(df.toDF("a"), {"a": "?"}), "a") == [
        "?",
        "",
        "  ",
        "\t",
        " a ",
    ]


def test_only_positive_ids_are_valid(table):
    assert column(
        cleaning.keep_valid_ids(table("id bigint", None, -5, 0, 1), "id"), "id"
    ) == [1]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_dates_and_decimals_are_parsed_strictly(spark, table, ansi):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        dates_df = table(
            "text string",
            "2024-02-29",
            "0001-01-01",
            "2023-02-29",
            "0000-01-01",
            "2024-2-9",
            "2024-02-09\n",
        )
        assert column(dates_df, real_day("text")) == [
            date(2024, 2, 29),
            date(1, 1, 1),
            None,
            None,
            None,
            None,
        ]
        numbers_df = table(
            "text string",
            " -1.005 ",
            "0." + "4" * 60,
            "99999999.995",
            "1e2",
            "+1",
            "1,5",
            "\t1",
            "١",
        )
        parsed = column(numbers_df, parse_plain_decimal("text", "decimal(10,2)"))
        assert parsed == [Decimal("-1.01"), Decimal("0.44")] + [None] * 6


def test_iso_timestamps_require_utc_offset(table):
    texts = [
        "1970-01-01T01:00+01",
        "1970-01-01T00:00:01,5Z",
        "1970-01-01T05:45:00+0545",
        "1970-01-01T00:00:00",
    ]
    assert column(
        table("text string", *texts), F.unix_micros(parse_iso_timestamp("text"))
    ) == [0, 1_500_000, 0, None]


def test_to_utc_date_ignores_session_time_zone(spark, table):
    df = table(
        "at timestamp",
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2025, 1, 1, tzinfo=UTC),
    )
    with configured(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert column(df, to_utc_date("at")) == [date(1969, 12, 31), date(2025, 1, 1)]


def test_invalid_casts_return_null_or_raise_in_strict_mode(table):
    df = table("area string, day string", ("n/a", "2024-01-02"), (None, None))
    types = {"area": "decimal(5,2)", "day": "date"}
    assert_rows(
        cleaning.conform_types(df, types), [(None, date(2024, 1, 2)), (None, None)]
    )
    assert column(cleaning.conform_types(df, {"day": "date"}, strict=True), "day") == [
        date(2024, 1, 2),
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="area does not convert"):
        cleaning.conform_types(df, types, strict=True).collect()
