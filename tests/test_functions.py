"""Check column expressions against pure Python equivalents, exhaustively where feasible."""

import re
from datetime import datetime, timedelta
from itertools import product

import pyarrow as pa
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from hazeline.functions import times
from hazeline.functions.copy_text import format_field, parse_field
from hazeline.operators.dump import format_dump_lines
from hazeline.schemas import RAW_AIR
from tests.builders import air
from tests.compare import collect_rows, session_settings


def unescape_field(field: str) -> str | None:
    escapes = {"t": "\t", "n": "\n", "r": "\r", "\\": "\\"}
    return (
        None
        if field == r"\N"
        else re.sub(r"\\([tnr\\])", lambda m: escapes[m[1]], field)
    )


def test_short_strings_unescape_left_to_right_and_round_trip(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("\\tnrN\t\n", repeat=length)
    ]
    text, data_type = col("text"), StringType()
    parsed = spark.createDataFrame(pa.table({"text": texts})).select(
        parse_field(text, data_type),
        parse_field(format_field(text, data_type), data_type),
    )
    assert collect_rows(parsed) == [(unescape_field(text), text) for text in texts]


def test_numbers_and_timestamps_are_dumped_without_trailing_zeros(spark):
    numbers = ["7.0", "-0.25", "0.0", "100.0", "0.000001"]
    timestamps = [
        f"2026-06-01 08:00:{seconds}" for seconds in ("00", "00.5", "10", "00.000001")
    ]
    cases = list(product(numbers, timestamps))
    lines = format_dump_lines(
        air(spark, [("", *case, None) for case in cases]), RAW_AIR
    )
    fields = [line.split("\t")[1:5] for (line,) in collect_rows(lines)]
    assert fields == [["", r"\N", *case] for case in cases]


def test_elapsed_time_is_rounded_down_and_ignores_daylight_saving(spark):
    start = datetime(2026, 3, 8, 2, 30)
    micros = [0, 1, 999_999, 10**6, 59_999_999, 6 * 10**7, 36 * 10**8, 3 * 10**16]
    deltas = [timedelta(microseconds=sign * n) for n in micros for sign in (1, -1)]
    end_rows = [((start + delta).isoformat(),) for delta in deltas]
    start_col = times.time_literal(start)
    end_col = col("end").cast("timestamp_ntz")
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = collect_rows(
            spark.createDataFrame(end_rows, "end string"),
            times.seconds_between(start_col, end_col),
            times.minutes_between(start_col, end_col),
            times.hour_start(end_col),
        )
    assert actual == [
        (
            delta // timedelta(seconds=1),
            delta // timedelta(minutes=1),
            (start + delta).replace(minute=0, second=0, microsecond=0),
        )
        for delta in deltas
    ]
