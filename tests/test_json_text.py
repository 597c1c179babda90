"""Tests that the iterative parser for deeply nested JSON accepts and rejects the same input as the standard library."""

import json
from decimal import Decimal

import pytest
from hypothesis import given, settings, strategies

from lotlens.functions import json_text

TOKENS = [
    '"a"',
    '"\\""',
    '"',
    "[",
    "]",
    "{",
    "}",
    ":",
    ",",
    "1",
    "-0.5e1",
    "01",
    "null",
    "NaN",
    " ",
    "\n",
    "\f",
    "\\",
]
JSON_VALUES = strategies.recursive(
    strategies.none()
    | strategies.booleans()
    | strategies.integers()
    | strategies.text(),
    lambda children: strategies.lists(children)
    | strategies.dictionaries(strategies.text(), children),
    max_leaves=15,
)


def parse_iteratively(text: str) -> object:
    return json_text._parse_tokens(iter(json_text._TOKEN_PATTERN.findall(text)))


@settings(deadline=None, database=None)
@given(JSON_VALUES)
def test_parse_and_serialize_round_trip(value):
    assert (
        json.loads(json_text.serialize(parse_iteratively(json.dumps(value, indent=1))))
        == value
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(
    strategies.sampled_from(["", '{"a": [1, {"a": {}}], "a": []}']), strategies.data()
)
def test_parsers_agree_on_mutated_json(text, data):
    start = data.draw(strategies.integers(0, len(text)))
    inserted = "".join(
        data.draw(strategies.lists(strategies.sampled_from(TOKENS), max_size=5))
    )
    mutated = (
        text[:start] + inserted + text[start + data.draw(strategies.integers(0, 2)) :]
    )
    try:
        expected = json_text.parse(mutated)
    except ValueError:
        with pytest.raises(ValueError):
            parse_iteratively(mutated)
    else:
        assert parse_iteratively(mutated) == expected


def test_handles_arbitrarily_large_numbers():
    assert json_text.parse("7" * 5000) == Decimal("7" * 5000)
    assert (
        json_text.serialize(json_text.parse('[-1e400, {"a": [1], "b": 2.0}]'))
        == '[-1e999,{"a":[1],"b":2.0}]'
    )
