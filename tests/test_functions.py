"""Tests for column expressions. Parsers are compared with plain Python on all short strings of edge-case characters."""

import csv
import io
import math
import re
from itertools import product

from pyspark.sql.functions import col, transform
from pytest import approx

from slopewise.functions import parsing, scalars, vectors
from slopewise.plans.shared_sql import DECIMAL
from slopewise.sources.files import from_records, from_values


def generate_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def evaluate(spark, texts, expression):
    return dict(
        from_values(spark, texts, "string")
        .toDF("text")
        .select("text", expression)
        .collect()
    )


def test_to_double_parses_only_decimal_strings(spark):
    texts = generate_strings("1.e-+ d", 5)
    expected = {
        text: float(text) if re.fullmatch(DECIMAL, text) else None for text in texts
    }
    assert evaluate(spark, texts, parsing.to_double("text")) == expected


def test_to_integer_parses_only_digits_with_optional_sign(spark):
    texts = generate_strings("07.-+ \n", 4)
    expected = {
        text: int(text) if re.fullmatch("[+-]?[0-9]+", text) else None for text in texts
    }
    assert evaluate(spark, texts, parsing.to_integer("text")) == expected


def test_csv_fields_round_trip(spark):
    expected = {}
    for fields, quoting in product(
        product(generate_strings('a," ', 2), repeat=3),
        (csv.QUOTE_MINIMAL, csv.QUOTE_ALL),
    ):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        expected[buffer.getvalue()] = list(fields)
    assert (
        evaluate(
            spark, expected, transform(parsing.csv_fields("text"), parsing.unquote)
        )
        == expected
    )


def test_sql_functions_match_column_expressions(spark):
    scalars.register_sql_functions(spark)
    schema = "d string, t string, z string, a double, b double, c double"
    df = from_records(spark, [("2025-03-04", None, " CET", 2.0, -3.0, 0.5)], schema)
    column_results = df.select(
        scalars.datetime_text("d", "t", "z"), scalars.volume("a", col("b"), "c")
    ).collect()
    assert (
        column_results
        == df.selectExpr("datetime_text(d, t, z)", "volume(a, b, c)").collect()
    )
    assert column_results == [("2025-03-04 null  CET", -3.0)]


def test_angle_degrees_clamps_out_of_range_cosines(spark):
    cosines = [math.nextafter(1, 2), 0.5, math.nextafter(-1, -2), None]
    rows = (
        from_values(spark, cosines, "double")
        .select(scalars.angle_degrees("value"))
        .collect()
    )
    assert [angle for (angle,) in rows] == [0, approx(60), 180, None]


def test_vector_reductions(spark):
    df = from_records(
        spark,
        [([3, 4], [2, 1, 9]), ([], [1]), (None, [1])],
        "v array<double>, w array<double>",
    )
    results = df.select(
        vectors.dot("v", "w"),
        vectors.norm("v"),
        vectors.mean("v"),
        vectors.over("v", 0),
    ).collect()
    assert results == [
        (10, 5, 3.5, [None, None]),
        (0, 0, None, []),
        (None, None, None, None),
    ]
