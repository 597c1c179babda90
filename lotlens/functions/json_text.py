"""Parse and serialize strict JSON of any nesting depth in Python.

Parsing uses the standard library and falls back to an iterative parser on RecursionError. The fallback
tracks nesting with an explicit stack and still delegates scalar values to the standard library.
"""

import json
import re
import sys
from collections.abc import Iterator
from decimal import Decimal

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[^][{}:," \t\r\n]++|[^ \t\r\n]')
_CLOSING_BRACKETS = {list: "]", dict: "}"}


def parse(text: str) -> object:
    """Parse ``text``, raising ValueError if it is not strict JSON. Integers of any length become Decimals."""
    try:
        return _loads(text)
    except RecursionError:
        return _parse_tokens(match[0] for match in _TOKEN_PATTERN.finditer(text))


def serialize(value: object) -> str:
    """Serialize a parsed value to JSON."""
    parts, stack = [], [(value, False)]
    while stack:
        item, is_serialized = stack.pop()
        if is_serialized or isinstance(item, Decimal):
            parts.append(str(item))
        elif type(item) in _CLOSING_BRACKETS:
            is_list = isinstance(item, list)
            parts.append("[" if is_list else "{")
            stack.append((_CLOSING_BRACKETS[type(item)], True))
            for index, (key, child) in reversed(
                list(enumerate(enumerate(item) if is_list else item.items()))
            ):
                stack += [
                    (child, False),
                    (
                        "," * bool(index) + ("" if is_list else f"{json.dumps(key)}:"),
                        True,
                    ),
                ]
        else:
            parts.append(
                repr(item).replace("inf", "1e999")
                if isinstance(item, float)
                else json.dumps(item)
            )
    return "".join(parts)


def as_text(value: object) -> str | None:
    """Return a parsed string or integer as a string, or None for any other type."""
    if type(value) is str:
        # JSON escapes can produce lone surrogates, which cannot be encoded as UTF-8.
        return value if value.isascii() else value.encode(errors="replace").decode()
    return str(value) if type(value) is Decimal else None


def _loads(text: str) -> object:
    return json.loads(text, parse_int=Decimal, parse_constant=_raise_unexpected_token)


def _raise_unexpected_token(token: str) -> None:
    raise ValueError(f"unexpected {token[:20]!r} in JSON")


def _parse_tokens(tokens: Iterator[str]) -> object:
    root: list = []
    stack, token = [root], next(tokens, "")
    while True:
        if isinstance(parent := stack[-1], dict):
            key = (
                _loads(token)
                if token.startswith('"') and next(tokens, "") == ":"
                else _raise_unexpected_token(token)
            )
            token = next(tokens, "")
        value = [] if token == "[" else {} if token == "{" else _loads(token)
        if isinstance(parent, dict):
            parent[key] = value
        else:
            parent.append(value)

        token = next(tokens, "")
        if type(value) in _CLOSING_BRACKETS:
            stack.append(value)
            if token != _CLOSING_BRACKETS[type(value)]:
                continue
        while stack[-1] is not root and token == _CLOSING_BRACKETS[type(stack[-1])]:
            stack.pop()
            token = next(tokens, "")
        if stack[-1] is root:
            return _raise_unexpected_token(token) if token else root[0]
        token = next(tokens, "") if token == "," else _raise_unexpected_token(token)
