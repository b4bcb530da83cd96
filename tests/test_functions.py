"""Tests for column expressions, using explicit cases and the standard library as a reference."""

import csv
import html
import io
import re
import statistics
import unicodedata
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from balancete.functions.amounts import (
    format_reais,
    growth_percent,
    parse_amount,
    parse_plain_amount,
    rounded_ratio,
)
from balancete.functions.delimited import COMMA_DIALECT, SEMICOLON_DIALECT, unquote
from balancete.functions.html import anchor_targets, unescape
from balancete.functions.periods import named_quarter, parse_statement_date
from balancete.functions.statistics import (
    array_median,
    merge_moments,
    moment_aggregates,
    stddev_from_moments,
)
from balancete.functions.tax_ids import cnpj_validation_status
from balancete.functions.text import (
    WHITE_SPACE,
    normal_form,
    repair_encoding,
    strip,
    trigrams,
)
from tests import brute_force
from tests.support import make_df


def apply_column_function(spark, function, values, dtype="string"):
    df = make_df(spark, [(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_maps_to_expected(spark, function, cases, dtype="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, dtype))) == cases
    )


def batch_strategy(strategy):
    return st.lists(strategy, min_size=40, max_size=80)


def amount_strategy(limit):
    return st.integers(-limit + 1, limit - 1).map(
        lambda cents: Decimal(cents).scaleb(-2)
    )


def test_parse_amount_handles_brazilian_format(spark):
    valid = {
        "1.234.567,89": "1234567.89",
        "12.50": "1250",
        "-0,005": "-0.01",
        "0,004": "0",
        " +7,\t": "7",
        ",5": "0.5",
        "1,5E+03": "1500",
        "9999999999999,994": "9999999999999.99",
        "0," + "9" * 60: "1",
        "0" * 60 + "1": "1",
        "0e99": "0",
        "1e-999999999999": "0",
    }
    invalid = [
        None,
        "",
        "R$ 1,00",
        "1,2,3",
        "5,00-",
        "inf",
        "NaN",
        "1 0",
        "1e",
        "1f",
        "1e999999999",
        "9999999999999,995",
    ]
    invalid += ["\xa01", "\x011", "\N{ARABIC-INDIC DIGIT THREE}"]
    assert_maps_to_expected(
        spark,
        parse_amount,
        {text: Decimal(value) for text, value in valid.items()}
        | dict.fromkeys(invalid),
    )


@given(texts=batch_strategy(st.text("0123456789.,+- e", max_size=7)))
def test_parse_amount_matches_python_reference(spark, texts):
    assert apply_column_function(spark, parse_amount, texts) == list(
        map(brute_force.amount, texts)
    )


def test_parse_plain_amount_is_strict(spark):
    cases = {"-1.005": Decimal("-1.01"), "+.5": Decimal("0.5"), "7.": Decimal(7)}
    assert_maps_to_expected(
        spark,
        parse_plain_amount,
        cases | dict.fromkeys(["1,5", " 1", "1\n", "1e3", "", ".", "1" * 14]),
    )


def test_format_reais_uses_brazilian_format(spark):
    cases = {
        "1234.5": "R$ 1.234,50",
        "0.05": "R$ 0,05",
        "123456789012345678.91": "R$ 123.456.789.012.345.678,91",
    }
    assert_maps_to_expected(
        spark,
        format_reais,
        {Decimal(value): text for value, text in cases.items()},
        "decimal(20,2)",
    )


@given(values=batch_strategy(amount_strategy(10**15)))
def test_formatted_amounts_round_trip(spark, values):
    parsed = apply_column_function(
        spark,
        lambda value: parse_amount(format_reais(value).substr(4, 99)),
        values,
        "decimal(15,2)",
    )
    assert parsed == values


@given(
    pairs=batch_strategy(st.tuples(amount_strategy(10**19), amount_strategy(10**19)))
)
def test_growth_percent_rounds_exactly(spark, pairs):
    pairs = [
        *pairs,
        (Decimal(200), Decimal("200.01")),
        (Decimal(200), Decimal("199.99")),
        (Decimal(0), Decimal(1)),
    ]
    df = make_df(spark, pairs, "earlier decimal(20,2), later decimal(20,2)")
    for earlier, later, percent in df.select(
        "*", growth_percent(df.earlier, df.later)
    ).collect():
        if earlier <= 0:
            assert percent is None
        else:
            basis_points = Fraction(later - earlier) / Fraction(earlier) * 10_000
            assert Fraction(percent) * 100 == int(
                basis_points + Fraction(1 if basis_points > 0 else -1, 2)
            )


def test_rounded_ratio_avoids_double_rounding(spark):
    ratio = rounded_ratio(lit(Decimal("4999999999999999.99")), lit(10**18))
    assert spark.range(1).select(ratio).first()[0] == 0


def test_cnpj_validation_status(spark):
    # The CNPJs are synthetic test data.
    cnpjs_by_status = {
        "ok": [
            "11222333000181",
            "00000000000191",
            "11.222.333/0001-81",
            "x11222333000181y",
            "00000009000100",
        ],
        "first_check": ["11222333000171"],
        "second_check": ["11222333000182"],
        "all_equal": ["00000000000000", "11111111111111"],
        "length": [
            "191",
            "11222333000181.0",
            "",
            "1122233300018\N{ARABIC-INDIC DIGIT ONE}",
        ],
        "missing": [None],
    }
    cases = {
        cnpj: status for status, cnpjs in cnpjs_by_status.items() for cnpj in cnpjs
    }
    assert_maps_to_expected(spark, lambda _: cnpj_validation_status("value"), cases)


def test_parses_quarter_from_filename(spark):
    cases = {
        "2T2024": date(2024, 4, 1),
        "x/14t20991.csv": date(2099, 10, 1),
        "5T2024_1T2000_3T2001": date(2000, 1, 1),
    }
    assert_maps_to_expected(
        spark,
        named_quarter,
        cases | dict.fromkeys(["0T2024", "1T1999", "1T2100", "1 T2024", "", None]),
    )


def test_parse_statement_date(spark):
    leap_day = ["2024-02-29", "29/02/2024", "2024/02/29", " 2024-02-29 23:59:59 "]
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 24:00:00",
        "29/02/2024 00:00:00",
        "\t2024-02-29",
        "2024",
        None,
    ]
    invalid += ["0000-01-01", "2024-02-29\n", "2024-02-29T00:00:00"]
    assert_maps_to_expected(
        spark,
        parse_statement_date,
        dict.fromkeys(leap_day, date(2024, 2, 29)) | dict.fromkeys(invalid),
    )


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    unchanged = ["a b", "é", "~x", "\N{ZERO WIDTH SPACE}1", "", None]
    cases = {
        f"{WHITE_SPACE}0 1{WHITE_SPACE}": "0 1",
        "1\xa0": "1",
        "\t1": "1",
        WHITE_SPACE: "",
    }
    assert_maps_to_expected(spark, strip, cases | {text: text for text in unchanged})


def test_normal_form_matches_unicode_decomposition(spark):
    def normalize_with_nfd(text):
        base_chars = (
            char
            for char in unicodedata.normalize("NFD", text)
            if unicodedata.category(char)[0] != "M"
        )
        return re.sub("[^A-Z0-9]+", " ", "".join(base_chars).upper()).strip()

    texts = [
        f"a{chr(code)}b"
        for code in [
            *range(0x20, 0x400),
            *range(0x1E00, 0x2200),
            *range(0xFB00, 0xFB07),
        ]
    ]
    assert_maps_to_expected(
        spark,
        normal_form,
        {text: normalize_with_nfd(text) for text in [*texts, " Saúde,  S.A. "]},
    )


def test_repair_encoding_fixes_mojibake(spark):
    # The mojibake is synthetic test data.
    assert_maps_to_expected(
        spark,
        repair_encoding,
        {"prÃ³pria": "própria", "própria": "própria", "5 €": "5 €", None: None},
    )


def test_trigrams(spark):
    assert_maps_to_expected(
        spark, trigrams, {"AB": [], "ABABA C": ["ABA", "BAB", "BA ", "A C"]}
    )


def test_array_median(spark):
    assert apply_column_function(
        spark, array_median, [[3], [4, 1], [9, 1, 2]], "array<int>"
    ) == [3, 2.5, 2]


@pytest.mark.parametrize(
    "values",
    [
        ["5"],
        ["7", "7", "7"],
        ["9999999999999.98", "9999999999999.99"] * 50,
        ["-3", "0.01", "1000000"],
    ],
)
def test_stddev_from_merged_moments_is_accurate(spark, values):
    values = list(map(Decimal, values))
    df = make_df(
        spark,
        [(i % 3, value) for i, value in enumerate(values)],
        "part int, value decimal(15,2)",
    )
    merged_df = (
        df.groupBy("part").agg(*moment_aggregates("value")).agg(*merge_moments())
    )
    expected = statistics.stdev(values) if values[1:] else 0
    assert merged_df.select(stddev_from_moments()).first()[0] == pytest.approx(
        float(expected), rel=1e-12
    )


def test_anchor_targets_extracts_only_anchor_hrefs(spark):
    cases = {
        """<A HREF=a.zip><a class='x' href='b c.zip'><a\nhref = "d.zip" />""": [
            "a.zip",
            "b c.zip",
            "d.zip",
        ],
        """<a title="x > href=no" data-href="no" hreflang=no href="yes">""": ["yes"],
        """<img alt="<a href='no'>"><abbr href="no"><link href="no"> 1 < 2 <a href="yes">""": [
            "yes"
        ],
        """<!-- <a href="no"> --><SCRIPT>'<a href="no">'</script ><style><a href=no></style><a href=yes>""": [
            "yes"
        ],
        """<a name="top"><a href=""><a href><a><a download href=it's/><a id="x"href="y">""": [
            "it's/",
            "y",
        ],
        """<a href="a&amp;amp;b&#46;zip"><!-- <a href="never closed">""": [
            "a&amp;b.zip"
        ],
        f"""<a title="{"x" * 200_000}" {"a=b " * 20_000} href=long>""": ["long"],
    }
    assert_maps_to_expected(spark, anchor_targets, cases)


def test_unescape_decodes_html_entities(spark):
    texts = [
        "&lt;&quot;&apos;",
        "&oacute;&period;&AMP;",
        "&#65;&#x1F9B7;&#0;&#xD800;",
        "a&b&unknown;&",
        "&#46zip&amp.",
    ]
    assert_maps_to_expected(
        spark,
        unescape,
        {text: html.unescape(text) for text in texts} | {"?a&copy=$1": "?a&copy=$1"},
    )


@given(
    tables=batch_strategy(
        st.lists(
            st.lists(st.text('ab;"\r\n é', max_size=4), min_size=1, max_size=3),
            max_size=5,
        )
    ),
    line_end=st.sampled_from(["\n", "\r\n", "\n\r\n"]),
)
def test_delimited_parser_round_trips_csv_writer_output(spark, tables, line_end):
    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";").writerow(record)
        return buffer.getvalue().removesuffix("\r\n") + line_end

    def parse_csv(text):
        return transform(
            SEMICOLON_DIALECT.records(text),
            lambda record: transform(SEMICOLON_DIALECT.raw_fields(record), unquote),
        )

    tables = [*tables, *(table * 70 for table in tables)]
    assert (
        apply_column_function(
            spark, parse_csv, ["".join(map(to_csv_line, table)) for table in tables]
        )
        == tables
    )


def test_detects_malformed_quoting(spark):
    valid = ["", 'a,"b,""c""",', '"\n"']
    malformed = ['"a', 'a"b', '"a"b', ' "a"']
    assert_maps_to_expected(
        spark,
        COMMA_DIALECT.is_well_quoted,
        dict.fromkeys(valid, True) | dict.fromkeys(malformed, False),
    )
