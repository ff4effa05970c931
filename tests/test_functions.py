"""Column functions on hand-built rows, including odd values."""

import datetime as dt
from decimal import Decimal

import pytest

from stratum.functions import (
    decode_codes,
    decode_prefixes,
    decode_synonyms,
    invalid_text_date,
    normalize_country,
    parse_int_date,
    parse_iso_date,
    prefer_master,
    repair_amount,
    repair_price,
    scrub,
    space_trim,
    strip_key_prefix,
    strip_key_separators,
    untrimmed,
)
from stratum.functions.codes import GENDER, GENDER_SYNONYMS, MARITAL_STATUS
from stratum.functions.dates import parse_us_date


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_space_trim_keeps_tabs_cr_and_nbsp(spark):
    df = one_col(spark, ["  a  ", "\ta ", "a\r", "a ", "a \r ", None, ""])
    got = [r[0] for r in df.select(space_trim("v")).collect()]
    assert got == ["a", "\ta", "a\r", "a ", "a \r", None, ""]


def test_scrub_removes_line_breaks_anywhere_then_trims(spark):
    df = one_col(spark, [" ab\r", "a\nb", "\r\n x \r", "a\tb\r", None, "été "])
    got = [r[0] for r in df.select(scrub("v")).collect()]
    assert got == ["ab", "ab", "x", "a\tb", None, "été"]


def test_untrimmed_only_counts_spaces(spark):
    df = one_col(spark, ["a", " a", "a ", "a\r", "a\r ", "\ta", None])
    got = [r[0] for r in df.select(untrimmed("v")).collect()]
    assert got == [False, True, True, False, True, False, None]


def test_decode_codes_trims_and_upper_cases_but_keeps_cr(spark):
    df = one_col(spark, ["S", " m ", "s", "M\r", "", None, "X"])
    got = [r[0] for r in df.select(decode_codes("v", MARITAL_STATUS)).collect()]
    assert got == ["Single", "Married", "Single", "n/a", "n/a", "n/a", "n/a"]


def test_gender_prefix_and_whole_word_rules(spark):
    values = ["Male", "Female", "M ", "f", "Male\r", "fem", "", None, "x"]
    df = one_col(spark, values)
    prefix = [r[0] for r in df.select(decode_prefixes("v", GENDER)).collect()]
    words = [r[0] for r in df.select(decode_synonyms("v", GENDER_SYNONYMS)).collect()]
    assert prefix == ["Male", "Female", "Male", "Female", "Male", "Female", "n/a", "n/a", "n/a"]
    assert words == ["Male", "Female", "Male", "Female", "N/A", "N/A", "N/A", "N/A", "N/A"]


def test_normalize_country(spark):
    df = one_col(spark, ["DE", "us", "USA", " ", None, "Germany", "DE\r", "de", "France", " France\r"])
    got = [r[0] for r in df.select(normalize_country("v")).collect()]
    assert got == [
        "Germany", "United States", "United States", "n/a", "n/a", "Germany", "Germany",
        "Germany", "France", "France",
    ]


def test_key_prefix_and_separators(spark):
    df = one_col(spark, ["NASCR01", "nasCR02", "CR03", "NA", None, "CR-0-1"])
    out = df.select(strip_key_prefix("v").alias("p"), strip_key_separators("v").alias("s")).collect()
    assert [r.p for r in out] == ["CR01", "CR02", "CR03", "NA", None, "CR-0-1"]
    assert [r.s for r in out] == ["NASCR01", "nasCR02", "CR03", "NA", None, "CR01"]


def test_iso_dates_strict(spark):
    values = ["2023-02-28", "2023-02-30", "2024-02-29", "0000-00-00", "", None, "2/3/2023", "2023-2-3", " 2023-01-01"]
    df = one_col(spark, values)
    out = df.select(parse_iso_date("v").alias("d"), invalid_text_date("v").alias("bad")).collect()
    assert [r.d for r in out] == [dt.date(2023, 2, 28), None, dt.date(2024, 2, 29)] + [None] * 6
    assert [r.bad for r in out] == [False, True, False, True, True, False, True, True, True]


def test_int_dates(spark):
    values = [20230228, 20230230, 20240229, 0, 5489, -1234567, 20600101, None, 123456789, 19000101]
    df = one_col(spark, values, "v int")
    got = [r[0] for r in df.select(parse_int_date("v")).collect()]
    assert got == [
        dt.date(2023, 2, 28), None, dt.date(2024, 2, 29), None, None, None,
        dt.date(2060, 1, 1), None, None, dt.date(1900, 1, 1),
    ]


def test_us_dates(spark):
    df = one_col(spark, ["1/2/2020", "12/31/2019", "2020-01-02", "2/30/2020", None, ""])
    got = [r[0] for r in df.select(parse_us_date("v")).collect()]
    assert got == [dt.date(2020, 1, 2), dt.date(2019, 12, 31), None, None, None, None]


@pytest.mark.parametrize(
    "a,q,p,sales,price",
    [
        ("50.00", 2, "-10.00", 20, 25),  # both repairs read the raw row
        ("50.00", 2, None, 50, 25),  # NULL price: amount kept, price derived
        (None, 2, "10.00", 20, 10),
        ("0.00", 3, "7.00", 21, 7),
        ("-5.00", 1, "5.00", 5, 5),
        ("10.00", 0, None, 10, None),  # quantity 0: amount kept (no product to compare), no price
        ("5.00", 2, "0.00", 0, 3),  # 5/2 = 2.5 rounds away from zero; 2*0 = 0 differs from 5
        ("-5.00", 2, None, None, -3),
        ("12.50", 1, "12.50", 13, 13),
        (None, None, None, None, None),
        ("21.00", 3, "7.00", 21, 7),
    ],
)
def test_amount_and_price_repair(spark, a, q, p, sales, price):
    df = spark.createDataFrame(
        [(Decimal(a) if a else None, q, Decimal(p) if p else None)],
        "a decimal(10,2), q int, p decimal(10,2)",
    )
    row = df.select(repair_amount("a", "q", "p").alias("s"), repair_price("a", "q", "p").alias("p")).first()
    assert (row.s, row.p) == (sales, price)


def test_prefer_master(spark):
    df = spark.createDataFrame(
        [("Male", "Female"), ("n/a", "Female"), ("n/a", None), (None, "Male"), ("n/a", "n/a")], "m string, f string"
    )
    got = [r[0] for r in df.select(prefer_master("m", "f")).collect()]
    assert got == ["Male", "Female", "n/a", "Male", "n/a"]


def test_text_dates_end_with_the_day(spark):
    rows = spark.createDataFrame([("2023-01-05",), ("2023-01-05\r",), ("2023-01-05\n",), ("2023-01-05\r\n",)], "d string")
    assert [r[0] is not None for r in rows.select(parse_iso_date("d")).collect()] == [True, False, False, False]
