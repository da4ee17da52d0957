"""Edge cases of the column expressions, on small rows built here."""

from __future__ import annotations

import datetime

from starforge.functions import classify, text


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_lenient_int(spark):
    values = [None, "05", "3.7", "-3.7", ".5", "-.5", "1,5", "1e3", "x", "", " 7 ", "-99", "5.", "+4",
              "99999999999999999999", "9223372036854775807"]
    got = [r[0] for r in one_column(spark, values).select(text.lenient_int("v")).collect()]
    assert got == [None, 5, 3, -3, 0, 0, None, None, None, None, 7, -99, None, 4, None, 9223372036854775807]


def test_count_or_zero_defaults_before_parsing(spark):
    got = [r[0] for r in one_column(spark, [None, "", "n/d", "05"]).select(text.count_or_zero("v")).collect()]
    assert got == [0, 0, None, 5]


def test_decode_flag(spark):
    values = ["1", "0", "1.0", "2", "true", None, " 1", "0.0", "S", ""]
    got = [r[0] for r in one_column(spark, values).select(text.decode_flag("v")).collect()]
    assert got == ["SIM", "NÃO", "SIM", None, None, None, "SIM", "NÃO", None, None]


def test_fill_missing_keeps_present_values(spark):
    got = [r[0] for r in one_column(spark, [None, " ", "", "sp "]).select(text.fill_missing("v")).collect()]
    assert got == ["SEM INFORMACAO", " ", "SEM INFORMACAO", "sp "]


def test_first_item(spark):
    values = ["a~@~b", "a", "~@~b", None, " X~@~Y", ""]
    got = [r[0] for r in one_column(spark, values).select(text.first_item("v")).collect()]
    assert got == ["a", "a", None, None, " X", None]


def test_division_of(spark):
    values = ["0510001", "510001", "4", "a1", None, "١٢"]
    got = [r[0] for r in one_column(spark, values).select(text.division_of("v")).collect()]
    assert got == [5, 51, None, None, None, None]


def test_row_total_overflow_is_null(spark):
    df = spark.createDataFrame([(1, 2), (None, 1), (9223372036854775807, 1)], "a bigint, b bigint")
    assert [r[0] for r in df.select(text.row_total("a", "b")).collect()] == [3, None, None]


def test_sector_map(spark):
    df = spark.createDataFrame([(46,), (5,), (4,), (None,), (64,), (99,)], "d bigint")
    got = [r[0] for r in df.select(classify.sector_of("d")).collect()]
    assert got == ["ATACADO", "MINERACAO", None, None, "BENS DE CAPITAL", "SERVICOS DIVERSOS"]


def test_sector_map_covers_87_divisions():
    codes = [c for r in classify.SECTOR_DIVISIONS.values() for c in classify.expand_ranges(r)]
    assert len(codes) == len(set(codes)) == 87
    assert sorted(set(range(1, 100)) - set(codes)) == [4, 34, 40, 44, 48, 54, 57, 67, 76, 83, 89, 98]


def test_bands(spark):
    df = spark.createDataFrame([(v,) for v in [-1, 0, 5, 6, 10, 11, 15, 16, 30, 31, 50, 51, None]], "t bigint")
    got = [r[0] for r in df.select(classify.band_values("t")).collect()]
    assert got == [None, "0 a 5", "0 a 5", "6 a 10", "6 a 10", "11 a 15", "11 a 15", "16 a 30", "16 a 30",
                   "31 a 50", "31 a 50", "> 50", None]


def test_table_level_locale_operators(spark):
    from starforge.operators.localized import add_calendar, format_localized, parse_localized

    df = spark.createDataFrame(
        [("-R$ 1.234,56", "29/02/2020", "01/02/2020 13:45:10.5", "x"), ("1,5", "31/02/2020", "01/02/2020 25:00:00", "y")],
        "amount string, day string, stamp string, other string",
    )
    typed = parse_localized(df, {"amount": "money", "day": "date", "stamp": "timestamp"})
    rows = typed.collect()
    assert rows[0].amount == -1234.56 and rows[0].day == datetime.date(2020, 2, 29)
    assert rows[0].stamp == datetime.datetime(2020, 2, 1, 13, 45, 10, 500000) and rows[0].other == "x"
    assert rows[1].day is None and rows[1].stamp is None and rows[1].amount == 1.5
    text_back = format_localized(typed, {"amount": "money", "day": "date", "stamp": "timestamp"}).collect()[0]
    assert (text_back.amount, text_back.day, text_back.stamp) == ("-R$ 1.234,56", "29/02/2020", "01/02/2020 13:45:10")
    cal = add_calendar(typed, "day").collect()
    assert (cal[0].week, cal[0].day_long, cal[1].week) == (9, "sábado", None)
