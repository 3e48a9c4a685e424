"""Row-level expressions. The broken JSON and CSV texts are made up for the tests."""

import csv
import io
import re
import unicodedata
from itertools import product

import pytest
from pyspark.sql.functions import col, expr, lit

from hashmark.functions import csv_text, json_text, sql
from hashmark.functions.ids import normalize_id, distinct_player_ids
from hashmark.functions.names import normalize_name, concat_full_name
from hashmark.functions.points import round_tenths, value_vs_adp


@pytest.fixture
def apply(frame):
    """Evaluate a Column or SQL expression over values in column ``x``, preserving input order."""

    def evaluate(expression, values, dtype="string"):
        df = frame(f"place int, x {dtype}", *enumerate(values))
        column = expr(expression) if isinstance(expression, str) else expression
        return [value for _, value in sorted(df.select("place", column).collect())]

    return evaluate


@pytest.fixture
def expect(apply):
    def assert_cases(expression, cases, dtype="string"):
        assert dict(zip(cases, apply(expression, cases, dtype))) == cases

    return assert_cases


def test_normalize_id_strips_dashes_then_leading_zeros_then_whitespace(expect):
    cases = {
        "00-0033873": "33873",
        " 00-0033873": "000033873",
        "00-000": "",
        None: None,
    }
    expect(normalize_id("x"), cases)


def test_normalize_id_matches_python_string_methods_on_all_short_ids(expect):
    alphabet = "0-7 \n\N{NO-BREAK SPACE}"
    ids = [
        "".join(chars) for size in range(6) for chars in product(alphabet, repeat=size)
    ]
    expect(
        normalize_id("x"), {id: id.replace("-", "").lstrip("0").strip() for id in ids}
    )


def test_distinct_player_ids_drops_nulls_empty_slots_and_duplicates(frame):
    df = frame(
        "a array<string>, b array<string>",
        (["2", "0", None, "2"], ["1", "2"]),
        (None, None),
    )
    assert sorted(
        row[0] for row in df.select(distinct_player_ids("a", "b")).collect()
    ) == [[], ["2", "1"]]


def test_normalize_name_strips_accents_punctuation_and_one_suffix(expect):
    cases = {
        "José D'Arc Jr.": "josedarc",
        "  AL   II  III ": "alii",
        "Sr. Aviv": "sraviv",
        "Jr": "",
        "Øy-Jr": "yjr",
        None: None,
    }
    expect(normalize_name("x"), cases)


def test_normalize_name_matches_unicode_decomposition(apply):
    text = "".join(
        chr(code) for code in range(0x21, 0x2FFFF) if not 0xD800 <= code < 0xE000
    )
    expected = re.sub("[^a-z]", "", unicodedata.normalize("NFD", text).lower())
    assert apply(normalize_name("x"), [text]) == [expected]


def test_concat_full_name_is_null_if_a_part_is_null(expect):
    expect(concat_full_name(lit("Ana"), "x"), {"Marsh": "Ana Marsh", None: None})


def test_round_tenths_rounds_half_to_even_after_scaling(expect):
    expect(
        round_tenths(col("x")), {0.25: 0.2, 0.35: 0.4, 2.45: 2.4, None: None}, "double"
    )


def test_value_vs_adp_is_null_for_zero_or_null_adp(expect):
    expect(value_vs_adp(lit(50.0), "x"), {2.5: 20.0, 0.0: None, None: None}, "double")


def test_numeric_parsing_accepts_only_finite_decimals(expect):
    valid = {"12": 12.0, "-.5": -0.5, "+3.": 3.0, "1E2": 100.0, "0": 0.0}
    invalid = dict.fromkeys(
        ["", "N/A", "NaN", "Infinity", "1e999", "1f", "0x1p3", " 1", "1\n", None]
    )
    expect(sql.decimal_number("x"), valid | invalid)
    expect(
        sql.whole_number("x"), {"12": 12, "-3.0": -3, "1.5": None, "99999999999": None}
    )


def test_sql_literal_escapes_quotes_backslashes_and_variables(apply):
    assert apply(sql.literal("it's \\n ${env:HOME}"), [""]) == ["it's \\n ${env:HOME}"]


def test_json_parse_requires_a_single_well_formed_document(expect):
    valid = ["{}", " [1] \n", "null", '"a"', '{"a": 1, "a": 2}']
    invalid = [
        "",
        " ",
        "{",
        "{} x",
        "{}{}",
        "[]]",
        "1,2",
        "{'a': 1}",
        "[1,]",
        "NaN",
        "01",
        '"\t"',
        None,
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    expect(f"{json_text.parse('x')} IS NOT NULL", cases)


def test_is_object_array_accepts_only_arrays_of_objects(expect):
    cases = {
        "[]": True,
        "[{}, {}]": True,
        "[{}, null]": False,
        "[{}, []]": False,
        "{}": False,
    }
    expect(f"coalesce({json_text.is_object_array('x')}, false)", cases)


@pytest.mark.parametrize(
    "read, cases",
    [
        (
            json_text.text,
            {r'"a\"b"': 'a"b', '""': "", "1": None, "null": None, "[]": None},
        ),
        (json_text.flag, {"true": True, '"true"': None, "1": None}),
        (
            json_text.number,
            {"1.5": 1.5, '"1.5"': 1.5, "2e1": 20.0, '"N/A"': None, "true": None},
        ),
        (
            json_text.identifier,
            {"9" * 19: "9" * 19, '"007"': "007", "1.5": None, "true": None},
        ),
    ],
)
def test_json_accessors_return_null_on_type_mismatch(expect, read, cases):
    expect(read("parse_json(x)"), cases)


def test_extract_leaves_flattens_arbitrary_nested_keys_in_order(expect):
    text = '{"z": {"it\'s": {"": {"d": {"e": 1}}}, "none": {}}, "a.b": "{}", "c": [{}], "n": null}'
    leaves = [
        ("z.it's..d.e", "number", "1"),
        ("a.b", "string", "{}"),
        ("c", "array", "[{}]"),
    ]
    expect(
        json_text.extract_leaves("x"), {text: [*leaves, ("n", "null", None)], "{}": []}
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
def test_csv_fields_round_trip(apply, quoting):
    records = list(
        product(["", " a ", "a,b", '"', 'say "hi", ok', "雷", "a\n\nb,\r\n"], repeat=3)
    )
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([("c", "other", "a"), *records])
    expected = [[a or None, c or None] for c, _, a in records]
    assert apply(csv_text.records("x", ["a", "c"]), [buffer.getvalue()]) == [expected]


def test_csv_unbalanced_quote_does_not_affect_subsequent_records(expect):
    cases = {
        'a,b\n5" tall,1\n"open,2\n"x",3': [['5" tall', "1"], ['"open', "2"], ["x", "3"]]
    }
    expect(csv_text.records("x", ["a", "b"]), cases)


def test_csv_requires_header_and_skips_empty_lines(expect):
    cases = {
        "\n\na,b\r\n\r\n1\n": [["1", None]],
        "a,b": [],
        "a,B\n1,2": None,
        "": None,
        None: None,
    }
    expect(csv_text.records("x", ["a", "b"]), cases)
