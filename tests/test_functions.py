"""Test exact decimal arithmetic, date calculations and number parsing."""

import math
import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col

from shelfwise.functions.dates import days_before, days_between, moment
from shelfwise.functions.money import from_cents, percent, ratio, to_cents
from shelfwise.functions.text import is_too_long, number_parse_error, parse_number
from shelfwise.schema import PRICE
from tests.support import collect_tuples


def cents_to_decimal(cents):
    return Decimal(cents).scaleb(-2)


def rounded_quotient(dividend, divisor):
    if divisor == 0:
        return None
    quotient = Fraction(dividend) / Fraction(divisor)
    hundredths = math.floor(abs(quotient) * 100 + Fraction(1, 2))
    return cents_to_decimal(hundredths if quotient >= 0 else -hundredths)


def test_ratio_and_percent_match_rounded_exact_fractions(spark):
    rng = random.Random(0)
    cents = [
        (29, 200),
        (-29, 200),
        (29, -200),
        (123449996, 10**9),
        (10**13 - 1, 200),
        (1, 0),
    ]
    cents += [
        (rng.randint(-(10**9), 10**9), rng.randint(-2000, 2000)) for _ in range(2000)
    ]
    pairs = [
        (cents_to_decimal(dividend), cents_to_decimal(divisor))
        for dividend, divisor in cents
    ]
    df = spark.createDataFrame(pairs, "a decimal(18,2), b decimal(18,2)")
    expected = [
        (rounded_quotient(a, b), rounded_quotient(100 * a, b)) for a, b in pairs
    ]
    assert collect_tuples(df.select(ratio("a", "b"), percent("a", "b"))) == expected


def test_cents_round_trip_for_small_and_large_amounts(spark):
    cents_df = spark.range(-100_000, 100_000).union(
        spark.range(10**14 - 100_000, 10**14)
    )
    assert cents_df.filter(to_cents(from_cents("id")) != col("id")).isEmpty()


def test_date_arithmetic_uses_calendar_days_and_ignores_dst(spark):
    result_df = spark.range(1).select(
        days_between(moment("2023-01-01 23:59"), moment("2023-01-02 00:01")),
        days_before(moment("2023-09-04 00:30"), 1),
    )
    assert collect_tuples(result_df) == [(1, datetime(2023, 9, 3, 0, 30))]


def test_is_too_long_counts_code_points_and_ignores_trailing_spaces(spark):
    df = spark.createDataFrame(
        [("🛒🛒  ",), (" ab",), ("ab\t",), (None,)], "text string"
    )
    assert collect_tuples(df.select(is_too_long("text", 2))) == [
        (False,),
        (True,),
        (True,),
        (None,),
    ]


def test_parses_numeric_strings_and_reports_errors(spark):
    cases = [
        (" 1.005 ", Decimal("1.01"), None),
        ("-1.005", Decimal("-1.01"), None),
        ("0" * 60 + "7." + "4" * 3000, Decimal("7.44"), None),
        ("99999999.994", Decimal("99999999.99"), None),
        ("99999999.995", None, "OUT_OF_RANGE"),
        ("9" * 3000, None, "OUT_OF_RANGE"),
        *(
            (text, None, "NOT_A_NUMBER")
            for text in ("", "1,5", "+1", "1e3", ".5", "1\n", "١")
        ),
        (None, None, None),
    ]
    df = spark.createDataFrame([case[:1] for case in cases], "text string")
    result_df = df.select(
        "text", parse_number("text", PRICE), number_parse_error("text", PRICE)
    )
    assert collect_tuples(result_df) == cases
