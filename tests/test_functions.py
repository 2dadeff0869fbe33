"""Tests for column expressions on edge cases that break naive implementations."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from meterbook.functions import amounts, cells, dates, html, keys
from meterbook.periods import Period
from meterbook.sources.columns import normalize_column_names


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, data_type: str, expected: dict) -> None:
        input_col = F.explode(
            F.array(*[F.lit(value).cast(data_type) for value in expected])
        ).alias("value")
        result_df = (
            spark.range(1).select(input_col).select("value", column_fn(F.col("value")))
        )
        assert dict(result_df.collect()) == expected

    return assert_outputs


def test_name_key_keeps_only_ascii_letters(check):
    expected = {
        " Tier-2 Scan ": "tierscan",
        "Résumé": "rsum",
        "翻訳 1": "",
        "İK": "k",
        None: None,
    }
    check(keys.name_key, "string", expected)


def test_billed_name_replacement_is_case_sensitive(check):
    expected = {
        "Read Operations via API Units": "Read Operations via Proxy Units",
        "operations via api": "operations via api",
    }
    check(keys.as_billed, "string", expected)


def test_resource_name_distinguishes_missing_and_empty_path_segments(check):
    expected = {
        "/1/2/3/4/5/6/7/name/more": "name",
        "/1/2/3/4/5/6/7/": "",
        "/1/2/3/4/5/6/7": None,
    }
    check(keys.resource_name, "string", expected)


def test_spaces_are_removed_only_from_dimension_names(check):
    check(
        keys.unqualified,
        "string",
        {"T[v2][Cost Center]": "Cost Center", "no name]": "no name"},
    )
    check(keys.dimension_name, "string", {"T[v2][Cost Center]": "CostCenter", "[": ""})


def test_fingerprints_match_if_and_only_if_rows_are_equal(spark):
    rows = [
        ("a", None, 0.0),
        ("a", None, -0.0),
        (None, "a", 0.0),
        ("a", "", 0.0),
        ("", "a", 0.0),
    ]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    fingerprints = df.select(*keys.fingerprint(df.columns).values()).collect()
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints)) == 4


def test_date_from_number_matches_python_across_leap_year(spark):
    numbers_df = spark.range(20231200, 20250400).select(F.col("id").cast("int"))
    actual = (
        numbers_df.select("id", dates.date_from_number(F.col("id"))).dropna().collect()
    )
    days = Period(date(2023, 12, 1), date(2025, 3, 31)).days()
    assert dict(actual) == {dates.date_number(day): day for day in days}


def test_date_from_number_requires_eight_digits(check):
    invalid = [0, 202503, 9990101, 120250101, -20250101, -(2**31), None]
    check(dates.date_from_number, "int", dict.fromkeys(invalid))


def test_midnight_text_is_unaffected_by_dst_gap(check):
    check(dates.midnight_text, "date", {date(2025, 3, 9): "2025-03-09T00:00:00"})


def test_offsetting_amounts_net_to_zero_in_any_order(spark):
    orderings = list(permutations([0.1, 0.2, -0.3]))
    rows = [
        (key, value) for key, ordering in enumerate(orderings) for value in ordering
    ]
    rows += [(-1, 1e-30), (-2, None), (-3, 1e6), (-3, -1e6), (-3, 0.000001)]
    rows += [(-4, 0.1000007), (-4, 0.200000600001), (-4, -0.300001300001)]
    df = spark.createDataFrame(rows, "key int, value double")
    actual = dict(df.groupBy("key").agg(amounts.net_sum("value")).collect())
    assert actual == {-1: 1e-30, -2: None, -3: 0.000001, -4: 0.0} | dict.fromkeys(
        range(6), 0.0
    )


def test_rates_round_halves_away_from_zero(check):
    expected = {
        0.16304999999999997: 0.1631,
        -0.00005: -0.0001,
        0.163049: 0.163,
        1e300: 1e300,
    }
    check(amounts.round_rate, "double", expected)


def test_round_rate_matches_decimal_rounding_across_magnitudes(spark):
    def round_with_decimal(rate: float) -> float:
        quantized = Decimal(repr(rate)).quantize(Decimal("1e-10"), ROUND_HALF_UP)
        return float(quantized.quantize(Decimal("1e-4"), ROUND_HALF_UP))

    rng = random.Random(1)
    rates = [rng.uniform(-1, 1) * 10 ** rng.randrange(-6, 12) for _ in range(5000)]
    near_halves = [0.49, 0.499, 0.4999994, 0.4999995, 0.4999996, 0.5, 0.5000001, 0.51]
    rates += [
        sign * (n + h) / 10_000
        for n in range(300)
        for h in near_halves
        for sign in (1, -1)
    ]
    rates_df = spark.range(1).select(
        F.explode(F.from_json(F.lit(str(rates)), "array<double>"))
    )
    actual = dict(rates_df.select("col", amounts.round_rate(F.col("col"))).collect())
    assert actual == {rate: round_with_decimal(rate) for rate in rates}


def test_compute_units_requires_well_formed_positive_size(check):
    invalid = dict.fromkeys(
        ["U0", "u4", "U4\n", "U", "U1234567890", "U٤", "Trial", None]
    )
    check(amounts.compute_units, "string", {"U64": 64, "U007": 7} | invalid)


def test_as_number_accepts_only_finite_decimal_or_scientific_notation(check):
    valid = {"2": 2.0, "-1.5": -1.5, "4e-05": 4e-05, "4.0E-5": 4e-05}
    invalid = dict.fromkeys(
        ["n/a", "", "NaN", "Infinity", "1e999", "1d", "0x1p3", "1,5", None]
    )
    check(cells.as_number, "string", valid | invalid)


def test_as_whole_number_does_not_truncate_or_overflow(check):
    check(
        cells.as_whole_number,
        "string",
        {"-12": -12, "1.5": None, "9" * 20: None, "": None},
    )


def test_dates_and_timestamps_must_be_valid_and_complete(check):
    invalid_dates = dict.fromkeys(
        ["20250229", "2025011", "00000101", "2025-01-01", "20250101\n"]
    )
    check(cells.as_date, "string", {"20240229": date(2024, 2, 29)} | invalid_dates)
    invalid_times = [
        "2025-01-01",
        "2025-01-01 00:00:00",
        "2025-01-01T24:00:00",
        "2025-01-01T00:00:60",
    ]
    valid_time = {"2025-03-09T00:30:00": datetime(2025, 3, 9, 0, 30)}
    check(cells.as_time, "string", valid_time | dict.fromkeys(invalid_times))


def test_plain_text(check):
    expected = {
        " plain ": "plain",
        "a<br/>b <B>c</B>": "a b c",
        "\n a \t\r b  c": "a b c",
        "&amp;lt; &lt;b&gt; &quot;&#39;&nbsp;&nbsp;x": "&lt; <b> \"' x",
        '<a title="x > y">link</a>': "link",
        "1 < 2 > 0": "1 < 2 > 0",
        "\N{NO-BREAK SPACE}": "\N{NO-BREAK SPACE}",
    }
    check(html.plain_text, "string", expected)


def test_extracts_only_closed_visible_elements(check):
    expected = {
        '<TD class="a>b">1</td ><td>2</TD>': ["1", "2"],
        "<td>open<td>closed</td><td>cut": ["closed"],
        "<tdx>other</tdx><td-y>other</td-y>": [],
        "<!-- <td>1</td> --><SCRIPT src=x><td>2</td></script><td>3</td>": ["3"],
        "<td>1</td><!-- never closed <td>2</td>": ["1"],
    }
    check(
        lambda page: html.elements(html.strip_comments_and_scripts(page), "td"),
        "string",
        expected,
    )


def test_parses_large_cell_after_many_unclosed_cells(spark):
    page = F.concat(
        F.repeat(F.lit("<td>x"), 100_000),
        F.repeat(F.lit("<b>y</b>"), 100_000),
        F.lit("</td>"),
    )
    (actual,) = (
        spark.range(1).select(html.plain_text(html.elements(page, "td")[0])).first()
    )
    assert actual == "x" + " y" * 100_000


def test_normalized_column_names_are_unique():
    names = [
        "UnitOfMeasure",
        "memoryInGB",
        "Meter",
        "meter",
        "a.b `c`",
        "日本",
        "Write Id",
    ]
    assert list(normalize_column_names(names, taken=["meter"]).values()) == [
        "unit_of_measure",
        "memory_in_gb",
        "meter_2",
        "meter_3",
        "a_b_c",
        "unnamed",
        "write_id",
    ]
