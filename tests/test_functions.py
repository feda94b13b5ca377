"""Tests for the date, money, CSV field and fingerprint column functions."""

import csv
import datetime
import io
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from crossfoot.functions.csv_fields import split_record
from crossfoot.functions.dates import iso_day, lenient_day
from crossfoot.functions.fingerprints import fingerprint
from crossfoot.functions.money import credit, debit
from crossfoot.migration.transform import with_day
from tests.support import instant

fast_hypothesis_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)
MARCH_5 = datetime.date(2024, 3, 5)


def evaluate_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def test_iso_day_returns_utc_date(spark):
    expected_dates = {
        "2024-03-05": MARCH_5,
        "2024-03-05 10:11:12": MARCH_5,
        "2024-03-05T00:00": MARCH_5,
        "2024-03-05T23:59Z": MARCH_5,
        "2024-03-05T23:59:59.9999999999Z": MARCH_5,
        "2024-03-06T17:59+18:00": MARCH_5,
        "2024-03-04T23:30:00-00:30": MARCH_5,
        "2024-12-31T23:30-05:00": datetime.date(2025, 1, 1),
        "1969-12-31T23:59+00:00": datetime.date(1969, 12, 31),
    }
    assert evaluate_column_function(spark, iso_day, expected_dates) == list(
        expected_dates.values()
    )


def test_iso_day_returns_null_for_invalid_input(spark):
    invalid_dates = [
        *(
            None,
            "",
            "now",
            "10:11",
            "2460375.5",
            "2024",
            "2024-03",
            "2024-3-5",
            "20240305",
            "03/05/2024",
        ),
        *(
            " 2024-03-05",
            "2024-03-05 ",
            "2024-03-05\n",
            "2024-03-05 junk",
            "2024-03-05Z",
            "2024-03-05T10",
        ),
        *(
            "2024-02-30",
            "2023-02-29T10:00+01:00",
            "2024-03-05T24:00",
            "2024-03-05T10:00-18:01",
        ),
    ]
    assert evaluate_column_function(spark, iso_day, invalid_dates) == [None] * len(
        invalid_dates
    )


@fast_hypothesis_settings
@given(
    st.lists(
        st.tuples(
            st.datetimes(
                datetime.datetime(1000, 1, 2), datetime.datetime(9999, 12, 30)
            ),
            st.integers(-18 * 60, 18 * 60),
        ),
        min_size=50,
    )
)
def test_utc_offset_conversion_matches_standard_library(spark, datetime_offsets):
    timestamps = [
        naive_dt.replace(tzinfo=datetime.timezone(datetime.timedelta(minutes=offset)))
        for naive_dt, offset in datetime_offsets
    ]
    actual = evaluate_column_function(
        spark, iso_day, [timestamp.isoformat() for timestamp in timestamps]
    )
    assert actual == [
        timestamp.astimezone(datetime.UTC).date() for timestamp in timestamps
    ]


def test_lenient_day_prefers_month_first_for_slash_dates(spark):
    date_strings = [
        " 2024-03-05 ",
        "2024-3-5",
        "2024/03/5",
        "03/05/2024",
        "5.3.2024",
        "20240305",
        "5-MAR-2024",
    ]
    assert evaluate_column_function(spark, lenient_day, date_strings) == [
        MARCH_5
    ] * len(date_strings)
    actual = evaluate_column_function(
        spark, lenient_day, ["13/05/2024", "30.2.2024", "5-March-2024", "\t2024-03-05"]
    )
    assert actual == [datetime.date(2024, 5, 13), None, None, None]


@pytest.mark.parametrize(
    "kind, value", [("date", MARCH_5), ("timestamp", instant("2024-03-05T00:30"))]
)
def test_with_day_accepts_date_and_timestamp_columns(spark, kind, value):
    assert (
        with_day(spark.createDataFrame([(value,)], f"transaction_date {kind}"))
        .first()
        .day
        == MARCH_5
    )


@fast_hypothesis_settings
@given(st.lists(st.none() | st.integers(1 - 10**18, 10**18 - 1), min_size=20))
def test_amount_splits_into_non_negative_debit_or_credit(spark, cents):
    amounts = [None if value is None else Decimal(value).scaleb(-2) for value in cents]
    debit_credit_pairs = evaluate_column_function(
        spark,
        lambda amount: array(debit(amount), credit(amount)),
        amounts,
        "decimal(18,2)",
    )
    for amount, (debit_amount, credit_amount) in zip(
        amounts, debit_credit_pairs, strict=True
    ):
        assert min(debit_amount, credit_amount) == 0
        assert debit_amount - credit_amount == (amount or 0)


@fast_hypothesis_settings
@given(st.lists(st.lists(st.text('a ,"\\'), min_size=1), min_size=30), st.booleans())
def test_split_record_round_trips_csv_writer_output(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(records)
    assert (
        evaluate_column_function(spark, split_record, buffer.getvalue().splitlines())
        == records
    )


def test_split_record_returns_null_for_malformed_quoting(spark):
    # These CSV lines are intentionally malformed.
    assert (
        evaluate_column_function(
            spark, split_record, ['"a', 'a"', 'a"b,c', '"a"b', '"a" ,b', '"a""']
        )
        == [None] * 6
    )


def test_split_record_handles_very_long_lines(spark):
    many_quotes, many_fields = evaluate_column_function(
        spark, split_record, ['"' + 'x""' * 50_000 + '"', '"x",' * 50_000]
    )
    assert many_quotes == ['x"' * 50_000]
    assert many_fields == ["x"] * 50_000 + [""]


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(spark):
    groups = {
        "plain": [(1, 2), (3, None)],
        "reordered": [(3, None), (1, 2)],
        "repeated": [(1, 2), (1, 2), (1, 2), (3, None)],
        "null moved": [(1, 2), (None, 3)],
        "regrouped": [(1, None), (3, 2)],
    }
    rows = [(name, *row) for name, group_rows in groups.items() for row in group_rows]
    df = spark.createDataFrame(rows, "name string, a long, b long")
    fingerprints = dict(df.groupBy("name").agg(fingerprint("a", "b")).collect())
    assert fingerprints["plain"] == fingerprints["reordered"]
    assert len(set(fingerprints.values())) == 4
