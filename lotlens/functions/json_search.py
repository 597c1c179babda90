"""Search JSON bodies for objects at any nesting depth.

These searches run as Python UDFs because they are recursive and depend on key order, which Spark's
JSON types do not preserve. Each returns an array with one struct per object, or null if the body is
not strict JSON. Field values are returned as strings: integers are converted, and other non-string
types become null.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import Decimal

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from lotlens.functions.json_text import as_text, parse, serialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keys under which the website usually puts a page's records, most likely first.
RECORD_KEYS = ("lotes", "itens", "items", "data", "results")
MAX_SEARCHED_ELEMENTS = 5

JSON_TYPES = {
    bool: "boolean",
    list: "list",
    type(None): "null",
    Decimal: "number",
    float: "number",
    str: "text",
}
_FLAT_RECORD_SCHEMA = StructType(
    [
        StructField(name, ArrayType(StringType()))
        for name in ("paths", "texts", "json_types")
    ]
)


def first_record_list(body: Column | str) -> Column:
    """Return the records of the first non-empty list containing only objects, searching ``RECORD_KEYS`` first.

    Each record is flattened without a schema. ``fields`` maps the dotted path of every non-object field
    to its string value, in document order, and ``json_types`` lists their types in the same order. Lists
    are treated as leaf values. Duplicate keys, and then duplicate paths, resolve to the last value.
    """

    # Build the map in Spark, because a map returned from Python loses its key order.
    def with_fields_map(record: Column) -> Column:
        fields = F.map_from_arrays(record["paths"], record["texts"])
        return F.struct(
            fields.alias("fields"), record["json_types"].alias("json_types")
        )

    return F.transform(
        _search(body, first_records, _flatten_record, _FLAT_RECORD_SCHEMA),
        with_fields_map,
    )


def longest_record_list(
    body: Column | str,
    keys: Sequence[str],
    whole: str | None = None,
    lists: Sequence[str] = (),
) -> Column:
    """Extract ``keys`` from each object in the longest list whose first element is an object.

    Ties resolve to the earliest list. ``whole`` names an extra field holding the entire object as JSON.
    Keys in ``lists`` may also hold a list, which is serialized as JSON with single quotes escaped.
    """
    return _extract_fields(body, _find_longest_record_list, keys, whole, lists)


def all_objects(body: Column | str, keys: Sequence[str]) -> Column:
    """Extract ``keys`` from every object at any depth."""
    return _extract_fields(
        body,
        lambda value: (
            node for node in _iter_containers(value) if isinstance(node, dict)
        ),
        keys,
    )


def first_records(value: object) -> list[dict]:
    """Find the first record list in a parsed JSON value, as described in ``first_record_list``."""
    stack = [value]
    while stack:
        node = stack.pop()
        if isinstance(node, dict):
            stack += [
                node[key]
                for key in reversed(dict.fromkeys((*RECORD_KEYS, *node)))
                if key in node
            ]
        elif (
            node
            and isinstance(node, list)
            and all(isinstance(item, dict) for item in node)
        ):
            return node
    return []


def _find_longest_record_list(value: object) -> list[dict]:
    lists = (
        node
        for node in _iter_containers(value, MAX_SEARCHED_ELEMENTS)
        if isinstance(node, list)
    )
    longest = max(
        (items for items in lists if items and isinstance(items[0], dict)),
        key=len,
        default=[],
    )
    return [item for item in longest if isinstance(item, dict)]


def _iter_containers(
    value: object, max_list_elements: int | None = None
) -> Iterator[dict | list]:
    """Yield objects and lists in document order (depth-first, pre-order)."""
    stack = [value] if isinstance(value, (dict, list)) else []
    while stack:
        node = stack.pop()
        yield node
        children = node.values() if isinstance(node, dict) else node[:max_list_elements]
        stack += [
            child for child in reversed(children) if isinstance(child, (dict, list))
        ]


def _flatten_record(record: dict) -> tuple[list, list, list]:
    leaves, stack = {}, [("", iter(record.items()))]
    while stack:
        prefix, fields = stack[-1]
        for key, value in fields:
            if type(value) is dict:
                stack.append((f"{prefix}{key}.", iter(value.items())))
                break
            leaves[as_text(prefix + key)] = value
        else:
            stack.pop()
    return (
        list(leaves),
        list(map(as_text, leaves.values())),
        [JSON_TYPES[type(value)] for value in leaves.values()],
    )


def _extract_fields(
    body: Column | str,
    find_records: Callable[[object], Iterable[dict]],
    keys: Sequence[str],
    whole: str | None = None,
    lists: Sequence[str] = (),
) -> Column:
    keys = list(dict.fromkeys(keys))

    def to_row(obj: dict) -> tuple:
        json_lists = {
            key: serialize(obj[key]).replace("'", r"\u0027")
            for key in lists
            if type(obj.get(key)) is list
        }
        values = tuple(
            map(as_text, map((obj | json_lists if json_lists else obj).get, keys))
        )
        return (*values, serialize(obj)) if whole else values

    field_names = [*keys, whole] if whole else keys
    return _search(
        body,
        find_records,
        to_row,
        StructType([StructField(name, StringType()) for name in field_names]),
    )


def _search(
    body: Column | str,
    find_records: Callable[[object], Iterable[dict]],
    to_row: Callable[[dict], tuple],
    schema: StructType,
) -> Column:
    # Each body is an entire file, so avoid Arrow: its batches hold up to 10,000 rows, versus 100 for a plain UDF.
    @F.udf(returnType=ArrayType(schema), useArrow=False)
    def json_objects(text: str | None) -> list[tuple] | None:
        try:
            value = parse(text or "")
        except ValueError:
            return None
        return list(map(to_row, find_records(value)))

    return json_objects(body)
