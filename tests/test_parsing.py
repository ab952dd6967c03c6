"""Tests for number, date, CSV and file name parsing, using synthetic input and plain Python reference parsers."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tests.odd_tables import (
    MISSING_TEXTS,
    EDGE_CASE_DATES,
    EDGE_CASE_LINES,
    EDGE_CASE_NUMBERS,
)
from tests.support import create_df, collect_tuples
from tradelake.functions.csv_lines import extract_field, is_well_formed, split_fields
from tradelake.functions.file_names import batch_date_of, days_named_in
from tradelake.functions.parsing import read_date, parse_number


def generate_random_strings(tokens, count, max_tokens):
    rng = random.Random(7)
    return [
        "".join(rng.choices(tokens, k=rng.randint(1, max_tokens))) for _ in range(count)
    ]


def apply_parsers(spark, inputs, *parsers):
    df = create_df(spark, text=inputs)
    return collect_tuples(
        df.select(
            "text",
            *(
                parser(F.col("text")).alias(f"read_{n}")
                for n, parser in enumerate(parsers)
            ),
        )
    )


def reference_parse_number(text, precision, scale):
    match = re.fullmatch(
        r"\s*([+-]?(?:\d+\.?\d*|\.\d+))(?:[eE]([+-]?\d+))?\s*", text or "", re.ASCII
    )
    if not match:
        return None
    value = Decimal(f"{match[1]}e{max(-1000, min(1000, int(match[2] or 0)))}")
    if value.copy_abs() < 10**precision:
        value = value.quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
    return value if value.copy_abs() < 10 ** (precision - scale) else None


def reference_parse_date(text):
    match = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", (text or "").strip(" "), re.ASCII)
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def reference_parse_fields(line):
    """Return the unquoted fields of a CSV line, or None if it is malformed."""
    fields, state = [""], "start"
    for char in line:
        if (
            char in "\r\n"
            or (state == "plain" and char == '"')
            or (state == "closed" and char not in '",')
        ):
            return None
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "closed":
            state = "quoted" if state == "start" else "closed"
        else:
            fields[-1] += char
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else fields


def test_number_parsing_rounds_half_away_from_zero_and_never_raises(spark):
    extremes = ["1e999999999999", "1e-999999999999", "0e99999999999"]
    extremes += ["0" * 60 + "7", "0." + "0" * 60 + "7e61", "9" * 60]
    extremes += [
        "1." + "4" * 60,
        "7" + "0" * 50 + "e-50",
        "9999999999999999.995",
        "\x001",
        "1\x1f",
        "1d",
        "0x10",
        "-0",
    ]
    inputs = (
        EDGE_CASE_NUMBERS
        + MISSING_TEXTS
        + extremes
        + generate_random_strings("00155999..e-+ \t", 3000, 9)
    )
    parsers = (
        lambda text: parse_number(text, "decimal(10,0)"),
        lambda text: parse_number(text, "decimal(18,2)"),
    )
    for text, version, notional in apply_parsers(spark, inputs, *parsers):
        assert (version, notional) == (
            reference_parse_number(text, 10, 0),
            reference_parse_number(text, 18, 2),
        ), repr(text)


def test_date_parsing_accepts_only_valid_dates_in_iso_order(spark):
    years = ("0000", "0001", "1582", "1900", "2024", "2026", "999")
    date_parts = ("0", "2", "02", "10", "13", "29", "31", "002")
    inputs = (
        EDGE_CASE_DATES
        + MISSING_TEXTS
        + ["2026-01-01\n"]
        + [f"{y}-{m}-{d}" for y in years for m in date_parts for d in date_parts]
    )
    for text, parsed_date in apply_parsers(spark, inputs, read_date):
        assert parsed_date == reference_parse_date(text), repr(text)


def test_csv_parsing_follows_quoting_rules(spark):
    def parse_first_fields(line):
        return F.when(
            is_well_formed(line),
            F.array(*(extract_field(split_fields(line), n) for n in range(4))),
        )

    long_lines = ['"' + 'x""' * 50_000 + '",1', '"a",' * 20_000]
    lines = (
        EDGE_CASE_LINES
        + long_lines
        + generate_random_strings(['"', '"', ",", "a", " ", "\\N"], 3000, 9)
    )
    for line, fields in apply_parsers(spark, lines, parse_first_fields):
        expected = reference_parse_fields(line)
        if expected is not None:
            expected = [
                None if field in ("", "\\N") else field
                for field in (expected + [""] * 4)[:4]
            ]
        assert fields == expected, repr(line[:50])


def test_batch_date_uses_first_path_match_and_file_selection_uses_all(spark):
    paths = [
        "a/trades_2026-07-01/trades_2026-08-14.csv",
        "trades_2026-02-30/trades_2026-08-14",
        "TRADES_2026-08-14",
    ]
    assert [
        row[1:] for row in apply_parsers(spark, paths, batch_date_of, days_named_in)
    ] == [
        (date(2026, 7, 1), [date(2026, 7, 1), date(2026, 8, 14)]),
        (None, [date(2026, 8, 14)]),
        (None, []),
    ]
