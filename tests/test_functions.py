"""Tests for column functions, using edge cases and pure-Python reference implementations."""

import json
import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from lotlens.functions import amounts, file_ids, json_search, json_values, text
from lotlens.functions.dates import extract_date
from tests.helpers import parse_date, evaluate, make_df


def assert_expression_results(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, cases), strict=True)) == cases


def random_texts(alphabet, count=400):
    rng = random.Random(7)
    return ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(count)]


def test_folded_applies_nfkd_strips_accents_and_uppercases(spark):
    texts = random_texts("aZ çÇãéÊªºﬁßŁ½Ａ㎏\u0301\u0327\xa0\t")
    unaccented = [
        "".join(
            c for c in unicodedata.normalize("NFKD", t) if not unicodedata.combining(c)
        )
        for t in texts
    ]
    assert evaluate(spark, text.folded("value"), [None, *texts]) == [
        "",
        *map(str.upper, unaccented),
    ]


def test_collapses_and_trims_unicode_whitespace(spark):
    texts = random_texts("ab  \t\r\n\xa0\x85\u2003\u2028\u3000\u200b")
    assert evaluate(spark, text.spaced("value"), [None, *texts]) == [
        "",
        *[" ".join(t.split()) for t in texts],
    ]
    assert evaluate(spark, text.trim_whitespace("value"), texts) == [
        t.strip() for t in texts
    ]


def test_normalizes_join_keys_and_sanitizes_file_names(spark):
    assert_expression_results(
        spark,
        text.normalize_join_key("value"),
        {" 0012.000001-x ": "0012000001X", "é-": "", None: ""},
    )
    assert_expression_results(
        spark,
        text.sanitize_file_name("value"),
        {"Catálogo Atualizado": "Cat_logo_Atualizado", "a / b-1.x": "a_b-1.x"},
    )


def test_parse_brl_price(spark):
    valid = {
        "R$ 1.234,56": 1234.56,
        "R$ 1.200": 1200.0,
        "R$\xa07,5 ": 7.5,
        "R$,5": 0.5,
        "R$ 5,\n": 5.0,
    }
    invalid = [
        "R$ 1,00,",
        " R$ 1,00",
        "r$ 1",
        "1,00",
        "R$",
        "R$ .,",
        "R$ 1d",
        "R$ -1",
        "R$ 1 000",
        "R$ 1e3",
        None,
    ]
    assert_expression_results(
        spark, amounts.parse_brl_price("value"), valid | dict.fromkeys(invalid)
    )


def test_extract_weight_text(spark):
    cases = {
        "UM ANEL, PESO LOTE: 2,50G": "2,50",
        "peso bruto do lote : 1.002,5 g e PESO LOTE: 9G": "1.002,5",
        f"PESO {'x' * 50} LOTE:3G": "3",
        f"PESO {'x' * 51} LOTE:3G": "",
        "PESO: LOTE: 3G": "",
        "PESO LOTE: 3 KG": "",
    }
    assert_expression_results(spark, amounts.extract_weight_text("value"), cases)


def test_parse_plain_number(spark):
    valid = {" 12.5 ": 12.5, "-.5": -0.5, "+3.": 3.0, "1E3": 1000.0}
    assert_expression_results(
        spark,
        amounts.parse_plain_number("value"),
        valid | dict.fromkeys(["1.234,56", "12d", "inf", "NaN", "0x1", ""]),
    )


def test_extract_date_prefers_one_format_and_does_not_fall_back_on_invalid_dates(spark):
    both_formats = "de 05/06/2026 a 2026-07-08"
    null_cases = dict.fromkeys(
        ["3/6/2026", "31/06/2026", "2026-02-30 ou 01/03/2026", "01/01/0000", "", None]
    )
    assert_expression_results(
        spark,
        extract_date("value"),
        {
            both_formats: parse_date("2026-07-08"),
            "x29/02/20241": parse_date("2024-02-29"),
        }
        | null_cases,
    )
    assert_expression_results(
        spark,
        extract_date("value", day_first=True),
        {
            both_formats: parse_date("2026-06-05"),
            "2026-07-08T10": parse_date("2026-07-08"),
        },
    )


def decoded_by_hand(identifier):
    def is_plausible_date(match):
        return 1 <= int(match[0][4:6]) <= 12 and 1 <= int(match[0][6:8]) <= 31

    dates, timestamps = (
        list(re.finditer(pattern, identifier))
        for pattern in (r"20\d{6}", r"20\d{6}(\d{6})?")
    )
    return (
        next((identifier[: match.start()] for match in dates), None),
        next((match[0].ljust(14, "0") for match in timestamps), None),
        next(
            (
                identifier[: match.start()]
                for match in dates
                if is_plausible_date(match)
            ),
            None,
        ),
        next(
            (
                match[0].ljust(14, "0")
                for match in reversed(timestamps)
                if is_plausible_date(match)
            ),
            None,
        ),
        identifier[:-14],
        identifier[-14:],
    )


def test_file_id_parsing_matches_python_reference(spark):
    rng = random.Random(3)
    fragments = ["20", "2026", "0", "1", "12", "31", "02", "9", "20260230"]
    identifiers = [
        "".join(rng.choices(fragments, k=20))[: rng.randrange(20, 34)]
        for _ in range(1500)
    ]
    identifiers += ["9" * 20, "20260101" + "9" * 12, "1202" * 3000]
    rules = (
        "first_prefix",
        "first_stamp",
        "valid_prefix",
        "valid_stamp",
        "stem",
        "issued",
    )
    parts = F.struct(*[getattr(file_ids, rule)("value").alias(rule) for rule in rules])
    assert list(map(tuple, evaluate(spark, parts, identifiers))) == list(
        map(decoded_by_hand, identifiers)
    )


def test_extracts_file_ids_and_converts_timestamps_to_dates(spark):
    assert_expression_results(
        spark,
        file_ids.file_id("value"),
        {f"7/{'1' * 19}_{'02' * 11}_{'3' * 20}.pdf": "02" * 11, "a_12.pdf": None},
    )
    assert_expression_results(
        spark,
        file_ids.timestamp_to_date("value"),
        {"20260228120000": parse_date("2026-02-28"), "20260231000000": None},
    )


def assert_parsed_objects(spark, schema, result_column, cases):
    """Parse each case into ``found`` and check ``result_column``, also with a duplicate key that forces the Python fallback."""
    fallback_cases = {
        re.sub(r'\{(?=")', '{"x": 0, "x": 0, ', text, count=1): expected
        for text, expected in cases.items()
        if text
    }
    input_df = make_df(
        spark, [(text,) for text in cases | fallback_cases], "value string"
    )
    parsed_df = json_values.with_parsed_objects(
        input_df, "found", "value", schema
    ).select("value", result_column)
    assert dict(parsed_df.collect()) == cases | fallback_cases


def test_parses_only_strict_json(spark):
    valid = {' [{"a": 1}, 2]\n': ["1", None], '{"a": 1, "a": 2}': ["2"], "[]": []}
    invalid = [
        "[1] x",
        "[1]]",
        "[1],[2]",
        "{'a': 1}",
        "[NaN]",
        "[01]",
        "[1,]",
        "[1",
        '1,"x"]',
        "<html>",
        "",
        None,
    ]
    assert_parsed_objects(
        spark,
        json_values.Objects(["a"], lone=True),
        "found.a",
        valid | dict.fromkeys(invalid),
    )
    assert_parsed_objects(
        spark,
        json_values.Objects(["a"]),
        "found.a",
        dict.fromkeys([*invalid, '{"a": 1}', '"[]"', "null"]),
    )


MEMBER_TEXTS = {
    '"x"': "x",
    '"1.5"': "1.5",
    '"\\ud800"': "?",
    "-12": "-12",
    **{"1" * digits: "1" * digits for digits in (19, 27, 38, 39, 400, 1500)},
    **dict.fromkeys(
        ["1.5", "1.0", "1" * 27 + ".0", "1e2", "true", "null", '["x"]', "{}"]
    ),
}


def test_spark_and_python_parsers_read_strings_and_integers_as_strings(spark):
    bodies = {f'{{"a": {value}}}': expected for value, expected in MEMBER_TEXTS.items()}
    assert_parsed_objects(
        spark, json_values.Objects(["a"], lone=True), F.col("found")[0]["a"], bodies
    )
    assert_expression_results(
        spark, json_search.all_objects("value", ["a"])[0]["a"], bodies
    )


def test_first_non_empty_field_skips_empty_and_non_text_values(spark):
    cases = {
        '{"a": "", "b": [1], "c": 7}': "7",
        '{"c": "z", "a": " "}': " ",
        '{"b": null}': None,
        '"a"': None,
    }
    first_non_empty = json_values.first_non_empty_field(
        F.col("found")[0], "a", "b", "c"
    )
    assert_parsed_objects(
        spark, json_values.Objects("abc", lone=True), first_non_empty, cases
    )


def test_nested_array_can_be_string_encoded_with_single_quotes(spark):
    members = {
        '[{"a": "x"}, 3]': ["x", None],
        f'[{{"a": {"7" * 50}}}]': ["7" * 50],
        json.dumps(" [{'a': 'x'}, {'a': 1}]"): ["x", "1"],
        json.dumps("[{'a': 1, 'a': 2}]"): ["2"],
        json.dumps(f"[{{'a': {'7' * 1500}}}]"): ["7" * 1500],
        **dict.fromkeys(
            [json.dumps("[{'a': 1}"), json.dumps("{'a': 1}"), '{"a": 1}', "3", "null"]
        ),
    }
    schema = json_values.Objects(["name"], {"files": json_values.Objects(["a"])})
    cases = {
        f'[{{"files": {member}}}]': expected for member, expected in members.items()
    }
    assert_parsed_objects(spark, schema, F.col("found")[0]["files"]["a"], cases)


def test_records_are_flattened_to_dotted_paths_in_order_of_appearance(spark):
    record = '{"z": 1, "a": {"b": {"c": "x"}, "e": {}, "l": [{"n": 1}]}, "a.b.c": "y", "Z": true, "z": 2.5, "": null}'
    [result_json] = evaluate(
        spark, F.to_json(json_search.first_record_list("value")), [f"[{record}, {{}}]"]
    )
    expected_fields = {"z": None, "a.b.c": "y", "a.l": None, "Z": None, "": None}
    flattened, empty = json.loads(result_json)
    assert list(flattened["fields"].items()) == list(expected_fields.items())
    assert flattened["json_types"] == ["number", "text", "list", "boolean", "null"]
    assert empty == {"fields": {}, "json_types": []}


def records(*ids):
    return [{"id": record_id} for record_id in ids]


@pytest.mark.parametrize(
    ("search", "cases"),
    [
        (
            lambda body, _: json_search.first_record_list(body)["fields"],
            [
                ({"z": records("z"), "a": records("a", "b")}, ["z"]),
                (
                    {
                        "z": records("z"),
                        "results": records("r"),
                        "data": {"x": records("d")},
                    },
                    ["d"],
                ),
                (
                    {
                        "lotes": [],
                        "itens": [{"id": "i"}, 1],
                        "deep": [[{"id": "n"}]],
                        "last": records("l"),
                    },
                    ["l"],
                ),
                ([1, {"lotes": records("hidden")}], []),
            ],
        ),
        (
            json_search.longest_record_list,
            [
                (
                    {
                        "z": records("z", "y"),
                        "a": records("a", "b"),
                        "numbers": [1, 2, 3],
                    },
                    ["z", "y"],
                ),
                ([{"id": "lot", "photos": records("p", "q")}], ["p", "q"]),
                ({"mixed": [{"id": "m"}, 1, None], "plain": records("a", "b")}, ["m"]),
                (
                    [0, 0, 0, 0, records("fifth"), records("sixth", "seventh")],
                    ["fifth"],
                ),
            ],
        ),
        (
            json_search.all_objects,
            [
                (
                    {"id": "a", "x": [0] * 9 + [[{"id": "b"}]], "text": '{"id": "c"}'},
                    ["a", "b"],
                )
            ],
        ),
    ],
)
def test_json_searches(spark, search, cases):
    bodies = {json.dumps(body): expected for body, expected in cases}
    ids = F.transform(search("value", ["id"]), lambda record: record["id"])
    assert_expression_results(
        spark, ids, bodies | {"null": [], "[NaN]": None, "[{": None, None: None}
    )
