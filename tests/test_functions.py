from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st

from closebook.functions.keys import surrogate_key
from closebook.functions.numbers import round_to_places, total, round_to_bigint
from closebook.functions.utc import utc_date, utc_midnight, format_utc_timestamp
from tests.builders import day, make_df
from tests.comparison import collect_rows


def test_surrogate_key_is_null_if_any_part_is_null(spark):
    df = make_df(
        spark, "ticker string, day date", [("A", day(1)), ("", day(1)), (None, day(1))]
    )
    keys = collect_rows(df.select(surrogate_key("ticker", "day")))
    assert keys == [(None,), ("A|2026-03-01",), ("|2026-03-01",)]


def test_round_to_bigint_rounds_half_away_from_zero(spark):
    expected = {
        2.5: 3,
        -2.5: -3,
        3.5: 4,
        0.49999999999999994: 0,
        7.0: 7,
        1e300: None,
        None: None,
    }
    df = make_df(spark, "value double", [(value,) for value in expected])
    assert dict(collect_rows(df.select("value", round_to_bigint("value")))) == expected


def test_total_of_all_nulls_is_zero(spark):
    assert collect_rows(
        make_df(spark, "value double", [(None,)]).agg(total("value"))
    ) == [(0.0,)]


def round_with_decimal(value: float | None, places: int | None) -> float | None:
    if value is None or places is None:
        return value
    unit = Decimal(1).scaleb(-places)
    return float(Decimal(repr(value)).quantize(unit, ROUND_HALF_UP, Context(prec=2000)))


price_strategy = st.builds(
    lambda mantissa, exponent: float(f"{mantissa}e{exponent}"),
    st.integers(-(10**9), 10**9),
    st.integers(-14, 4),
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(price_strategy, st.integers(-6, 16)), min_size=60, max_size=100)
)
@example(
    [(1.005, 2), (-1.005, 2), (2.675, 2), (0.000015, 5), (1250.0, -2), (4.0, -500)]
)
@example([(1e300, 2), (1.5e-300, 300), (0.1, 1000), (None, 2), (1.005, None)])
def test_round_to_places_matches_decimal_rounding(spark, cases):
    df = make_df(spark, "value double, places bigint", cases)
    for value, places, rounded in collect_rows(
        df.select("*", round_to_places("value", "places"))
    ):
        assert rounded == round_with_decimal(value, places)


def test_utc_conversions_ignore_session_time_zone(spark):
    # 02:30 on 2026-03-08 falls in the session time zone's DST gap.
    timestamps = [
        (datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),),
        (datetime(2026, 3, 8, 2, 30, 7, 120000, UTC),),
    ]
    converted_df = make_df(spark, "at timestamp", timestamps).select(
        format_utc_timestamp("at"), utc_date("at"), utc_midnight(utc_date("at"))
    )
    assert collect_rows(converted_df) == [
        (
            "1969-12-31 23:59:59.999999+00",
            date(1969, 12, 31),
            datetime(1969, 12, 31, tzinfo=UTC),
        ),
        (
            "2026-03-08 02:30:07.120000+00",
            date(2026, 3, 8),
            datetime(2026, 3, 8, tzinfo=UTC),
        ),
    ]
