"""Column functions: counters, instants, days, names and labels."""

import datetime

import pytest
from pyspark.sql import functions as F

from trendlens.functions.labels import count_label, fixed, percent_label
from trendlens.functions.parsing import counter_to_long, iso_to_timestamp, trending_day, utc_day
from trendlens.functions.text import name_key, percent_decode, request_name, strip_space


def _one(spark, expr, values, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


COUNTER_CASES = [
    ("12", 12), (" 4021 ", 4021), ("12.7", 12), (".5", 0), ("-.5", 0), ("-12.9", -12),
    ("+7", 7), ("007", 7), ("3.", 3), ("n/a", None), ("", None), ("-", None), ("1e3", None),
    ("98765432109876543210", None), ("9223372036854775807", 9223372036854775807),
    ("-9223372036854775808", -9223372036854775808), ("1.2.3", None), ("\t5", None),
    (None, None), (".", None), ("12\n", None), ("+", None), ("-0", 0), ("+.9", 0),
]


def test_counter_to_long(spark):
    got = _one(spark, counter_to_long("s"), [c for c, _ in COUNTER_CASES])
    assert got == [v for _, v in COUNTER_CASES]


def _utc(*a):
    return datetime.datetime(*a)


ISO_CASES = [
    ("2026-01-03T17:00:02.000Z", _utc(2026, 1, 3, 17, 0, 2)),
    ("2026-01-03T17:00:02-05:00", _utc(2026, 1, 3, 22, 0, 2)),
    ("2026-01-03 17:00:02", _utc(2026, 1, 3, 17, 0, 2)),
    ("2026-01-03T17:00", _utc(2026, 1, 3, 17, 0)),
    ("2026-01-03", _utc(2026, 1, 3)),
    ("2026-01-03T17:00:02.123456789+05:30", _utc(2026, 1, 3, 11, 30, 2, 123456)),
    ("30/11/2025 22:55", None), ("not a time", None), ("2026-02-30T01:00:00Z", None),
    ("2026-01-03T24:00:00Z", None), ("2026-01-03T17:00:60Z", None), ("", None), (None, None),
    ("2026-01-03T17:00:02.000Z ", None), ("2026-1-3", None), ("2026-01-03T17:00:02Z\n", None),
    ("2026-01-03T17:00:02.123456789123Z", _utc(2026, 1, 3, 17, 0, 2, 123456)),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_iso_to_timestamp_ignores_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(c,) for c, _ in ISO_CASES], "s string")
        got = [r[0] for r in df.select(F.unix_micros(iso_to_timestamp("s"))).collect()]
        epoch = datetime.datetime(1970, 1, 1)
        want = [None if v is None else (v - epoch) // datetime.timedelta(microseconds=1)
                for _, v in ISO_CASES]
        assert got == want
        days = [r[0] for r in df.select(utc_day(iso_to_timestamp("s"))).collect()]
        assert days == [None if v is None else v.date() for _, v in ISO_CASES]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_trending_day(spark):
    got = _one(spark, trending_day("s"), ["26.14.02", "25.01.11", "26.31.02", "2026-02-14", None])
    assert got == [datetime.date(2026, 2, 14), datetime.date(2025, 11, 1), None, None, None]


def test_name_normalisation(spark):
    # Typed names as people send them (made up for the test).
    raw = ["  Velora Kitchen ", "\tNews\n", " A.B　", "Unlo%20Comedy", "100%", "a+b",
           "%C3%A9t%C3%A9", "%zz", None]
    assert _one(spark, strip_space("s"), raw[:3]) == ["Velora Kitchen", "News", "A.B"]
    assert _one(spark, percent_decode("s"), raw[3:]) == [
        "Unlo Comedy", "100%", "a+b", "été", "%zz", None]
    assert _one(spark, request_name("s"), [" Unlo%20Comedy%20 "]) == ["Unlo Comedy"]
    assert _one(spark, name_key("s"), [" NEWS Daily\t"]) == ["news daily"]


def test_count_labels(spark):
    values = [999, 1000, 1150, 1250, 999999, 1000000, 2500000000, 0, -5, None, 1050, 1949999]
    got = _one(spark, count_label("n"), values, "n bigint")
    assert got == ["999", "1.0K", "1.1K", "1.3K", "1000.0K", "1.0M", "2500.0M", "0", "-5", None,
                   "1.1K", "1.9M"]


def test_fixed_rounds_exact_binary_value_half_up(spark):
    cases = [(1.15, 1, "1.1"), (1.25, 1, "1.3"), (0.125, 2, "0.13"), (0.375, 2, "0.38"),
             (2.675, 2, "2.67"), (-1.25, 1, "-1.3"), (-0.0, 2, "0.00"), (1234567.25, 1, "1234567.3"),
             (55.55555, 1, "55.6"), (0.0, 1, "0.0")]
    df = spark.createDataFrame([(v,) for v, _, _ in cases], "x double")
    for d in (1, 2):
        got = [r[0] for r in df.select(fixed("x", d)).collect()]
        for (v, dd, want), g in zip(cases, got):
            if dd == d:
                assert g == want, (v, d, g)


def test_percent_labels(spark):
    got = _one(spark, percent_label("x", 2), [0.25, 5 / 9, None, 1.5], "x double")
    assert got == ["25.00%", "55.56%", None, "150.00%"]
    assert _one(spark, percent_label("x", 1), [5 / 9, 4 / 9], "x double") == ["55.6%", "44.4%"]


def test_fixed_matches_exact_decimal_rounding(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    rng = random.Random(5)
    values = [rng.uniform(-1e4, 1e4) for _ in range(1500)]
    values += [k / 8 for k in range(-400, 400)]          # exact binary ties
    values += [round(rng.uniform(0, 100), 2) for _ in range(500)]  # shortest-repr ties
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for d in (1, 2):
        got = [r[0] for r in df.select(fixed("x", d)).collect()]
        q = Decimal(1).scaleb(-d)
        for v, g in zip(values, got):
            want = Decimal(v).quantize(q, rounding=ROUND_HALF_UP)
            text = f"{want:.{d}f}"
            if text.startswith("-") and Decimal(text) == 0 and v > -0.0:
                text = text[1:]
            assert g == text, (v, d, g, text)


def test_a_total_past_64_bits_is_null_for_its_channel_only(spark):
    from trendlens.operators import metrics

    videos = spark.createDataFrame([("a", 2**63 - 1, 1), ("a", 1, 1), ("b", 5, 2)],
                                   "channel_title string, views bigint, likes bigint")
    assert sorted(map(tuple, metrics.channel_totals(videos).collect())) == [("a", None, 2), ("b", 5, 2)]
