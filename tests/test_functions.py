from __future__ import annotations

import datetime
from bisect import bisect_right
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import make_df
from tierlake.functions import dates, money, text
from tierlake.functions.draws import RandomDraws


def evaluate(spark, data_type, values, column_fn):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_divide_cents_rounds_half_to_even(spark):
    cases = [(cents, count) for cents in range(-25, 26) for count in range(1, 7)]
    near_ties = [(3 * 10**12 + delta, 2 * 10**12) for delta in (-1, 0, 1)]
    cases += [*near_ties, (10**12 + 1, 2 * 10**12), (10**28 + 5, 10)]
    df = make_df(
        spark, "cents decimal(38,0), count long", [(Decimal(c), n) for c, n in cases]
    )
    quotients = df.select(money.divide_cents(col("cents"), col("count"))).collect()
    assert [row[0] for row in quotients] == [round(Fraction(c, n)) for c, n in cases]


def test_totals_stay_exact_beyond_64_bits(spark):
    df = make_df(
        spark, "quantity long, price double", [(2**62, 1.15), (1, 4.35), (None, 1.0)]
    )
    assert df.agg(money.total(money.line_total_cents())).first()[0] == 2**62 * 115 + 435


def test_round_money_matches_numpy(spark):
    amounts = [number / 1000 for number in range(-3000, 3000, 5)]
    assert evaluate(spark, "double", amounts, money.round_money) == list(
        np.round(amounts, 2)
    )


def test_strict_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        None,
        "",
        "2025-02-29",
        "0000-01-01",
        "2025-1-05",
        "20250105",
        "2025-01-05\n",
    ]
    parsed = evaluate(
        spark, "string", ["2024-02-29", *invalid_dates], dates.strict_date
    )
    assert parsed == [datetime.date(2024, 2, 29)] + [None] * len(invalid_dates)
    assert not any(map(dates.is_iso_date, invalid_dates))


@pytest.mark.parametrize("length", [0, 1, 2, 7, 400])
def test_calendar_position_matches_bisect_right(spark, length):
    days = [
        str(datetime.date(2020, 1, 1) + datetime.timedelta(n))
        for n in range(2 * length + 3)
    ]
    calendar = days[1::2][:length]
    actual = evaluate(
        spark, "string", days, lambda day: dates.calendar_position(day, calendar)
    )
    assert actual == [bisect_right(calendar, day) for day in days]


def test_label_and_name_normalization_is_unicode_aware(spark):
    labels = evaluate(
        spark, "string", [" décor ", "straße", "\tx", " ", None], text.clean_label
    )
    assert labels == ["DÉCOR", "STRASSE", "\tX", "UNKNOWN", "UNKNOWN"]
    names = evaluate(
        spark, "string", [" ZÉ\r\n\t Lu ", " \n", None], text.comparable_text
    )
    assert names == ["zé lu", None, None]


def test_random_draws_distinguish_null_positions(spark):
    df = make_df(spark, "a long, b long", [(1, None), (None, 1)])
    assert df.select(RandomDraws(0, ["a", "b"]).unit("x")).distinct().count() == 2
