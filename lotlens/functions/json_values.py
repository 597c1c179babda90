"""Parse JSON lists of a known shape into arrays of structs, ignoring any other fields.

Each input is parsed once in the JVM. However, Spark's parser rejects valid JSON with duplicate keys,
very deep nesting or an oversized number, key or string, and it rounds very long integers. Only those
inputs fall back to a Python UDF, which applies the same shape and returns just the requested typed fields.
"""

import sys
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from lotlens.functions.json_text import as_text, parse
from lotlens.functions.text import any_of, null_if_empty
from lotlens.scale.batches import apply_udf_in_bounded_batches
from lotlens.scale.evaluation import built_once, evaluate_once

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Variant types that are extracted as strings, and ambiguous types that may have been a long integer.
_TEXT_TYPES = ("STRING", "BIGINT")
_AMBIGUOUS_TYPES_PATTERN = r"\A(?:DOUBLE|DECIMAL\((?:19|[23]\d),0\))\z"
_NEEDS_FALLBACK_FIELD = "_unsure"

_END_SENTINEL = uuid.uuid4().hex


@dataclass(frozen=True, eq=False)
class Objects:
    """Specifies the fields to extract from each object in a JSON list.

    ``texts`` are extracted as strings: integers are converted, and other non-string types become null.
    ``lists`` are nested lists with their own shapes, and may also be strings that parse as a list after
    replacing single quotes with double quotes. With ``lone``, a non-list value is wrapped in a list.
    """

    texts: Sequence[str]
    lists: Mapping[str, "Objects"] = field(default_factory=dict)
    lone: bool = False


def with_parsed_objects(
    df: DataFrame, output_col: str, text: Column | str, shape: Objects
) -> DataFrame:
    """Add ``output_col`` with one struct per list element. Non-object elements have all fields set to null.

    The column is null if the text is not strict JSON or not a list. Valid JSON of any size or depth is supported.
    """
    spark_result, final_result = _build_parse_columns(shape)
    parsed_df = df.withColumn(
        "_json", F.col(text) if isinstance(text, str) else text
    ).withColumn("_read", spark_result)
    needs_fallback = F.col(f"_read.{_NEEDS_FALLBACK_FIELD}").eqNullSafe(True)
    routed_df = parsed_df.withColumns(
        {
            "_json": F.when(needs_fallback, F.col("_json")),
            "_read": F.when(~needs_fallback, F.col("_read")),
        }
    )
    return apply_udf_in_bounded_batches(
        routed_df, "_json", output_col, final_result, arrow=True
    ).drop("_read")


def replace_single_quotes(text: Column | str) -> Column:
    return F.replace(text, F.lit("'"), F.lit('"'))


def first_non_empty_field(struct: Column | str, *keys: str) -> Column:
    """Return the first non-empty string among the struct fields named by ``keys``."""
    struct_col = F.col(struct) if isinstance(struct, str) else struct
    return F.coalesce(*[null_if_empty(struct_col[key]) for key in keys])


@built_once
def _build_parse_columns(shape: Objects) -> tuple[Column, Column]:
    arrow_type = to_arrow_type(_shape_to_schema(shape))

    @F.arrow_udf(_shape_to_schema(shape))
    def parse_fallback(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_in_python(text, shape) for text in texts.to_pylist()], arrow_type
        )

    return _parse_in_spark(F.col("_json"), shape), F.coalesce(
        "_read.objects", parse_fallback("_json")
    )


def _shape_to_schema(shape: Objects) -> ArrayType:
    field_types = dict.fromkeys(shape.texts, StringType()) | {
        key: _shape_to_schema(nested_shape) for key, nested_shape in shape.lists.items()
    }
    return ArrayType(
        StructType(
            [
                StructField(*entry)
                for entry in (
                    field_types | {_NEEDS_FALLBACK_FIELD: BooleanType()}
                ).items()
            ]
        )
    )


def _parse_in_python(text: str | None, shape: Objects) -> list[dict] | None:
    try:
        return _project_to_shape(parse(text), shape) if text else None
    except ValueError:
        return None


def _project_to_shape(value: object, shape: Objects) -> list[dict] | None:
    def project_list(child: object, nested_shape: Objects) -> list[dict] | None:
        return (
            _parse_in_python(child.replace("'", '"'), nested_shape)
            if type(child) is str
            else _project_to_shape(child, nested_shape)
        )

    def project_fields(obj: dict) -> dict:
        list_fields = {
            key: project_list(obj.get(key), nested_shape)
            for key, nested_shape in shape.lists.items()
        }
        return {key: as_text(obj.get(key)) for key in shape.texts} | list_fields

    if type(value) is not list:
        return _project_to_shape([value], shape) if shape.lone else None
    return [
        project_fields(element if type(element) is dict else {}) for element in value
    ]


def _parse_in_spark(text: Column, shape: Objects) -> Column:
    """Return a struct with the parsed ``objects`` and a flag for whether the Python fallback is needed."""

    def build_result(wrapped_json: Column) -> Column:
        is_parsed = F.try_variant_get(wrapped_json, "$[1]", "string") == _END_SENTINEL
        may_match_shape = text.isNotNull() if shape.lone else text.rlike(r"\A\s*\[")
        failure_result = F.struct(
            F.lit(None).cast(_shape_to_schema(shape)).alias("objects"),
            may_match_shape.alias(_NEEDS_FALLBACK_FIELD),
        )
        return F.when(
            is_parsed, _extract_variant_objects(wrapped_json, "$[0]", shape)
        ).otherwise(failure_result)

    # Spark stops parsing after the first value. To detect trailing content, wrap the text in a list and
    # check that the second element is a sentinel that never occurs in the input.
    return evaluate_once(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))),
        build_result,
    )


def _extract_variant_objects(parent: Column, path: str, shape: Objects) -> Column:
    elements = F.try_variant_get(parent, path, "array<variant>")
    if shape.lone:
        elements = F.coalesce(
            elements, F.array(F.try_variant_get(parent, path, "variant"))
        )
    objects = F.transform(
        elements, lambda element: _extract_variant_fields(element, shape)
    )
    return evaluate_once(
        objects,
        lambda structs: F.struct(
            structs.alias("objects"),
            F.array_max(structs[_NEEDS_FALLBACK_FIELD]).alias(_NEEDS_FALLBACK_FIELD),
        ),
    )


def _extract_variant_fields(element: Column, shape: Objects) -> Column:
    keys = list(dict.fromkeys(shape.texts))

    def extract_text_field(value: Column) -> Column:
        def convert_by_type(variant_type: Column) -> Column:
            text = F.when(
                variant_type.isin(*_TEXT_TYPES), F.try_variant_get(value, "$", "string")
            )
            return F.struct(
                text.alias("text"),
                variant_type.rlike(_AMBIGUOUS_TYPES_PATTERN).alias(
                    _NEEDS_FALLBACK_FIELD
                ),
            )

        return F.when(
            value.isNotNull(),
            evaluate_once(F.schema_of_variant(value), convert_by_type),
        )

    def extract_list_field(key: str, nested_shape: Objects) -> Column:
        def parse_if_string(list_result: Column) -> Column:
            json_str = replace_single_quotes(
                F.try_variant_get(element, f"$.{key}", "string")
            )
            return F.nvl2(
                list_result["objects"],
                list_result,
                evaluate_once(
                    json_str, lambda text: _parse_in_spark(text, nested_shape)
                ),
            )

        return evaluate_once(
            _extract_variant_objects(element, f"$.{key}", nested_shape), parse_if_string
        ).alias(key)

    def build_struct(fields: Column) -> Column:
        text_cols = [
            fields["_texts"][index]["text"].alias(key) for index, key in enumerate(keys)
        ]
        list_cols = [fields[key]["objects"].alias(key) for key in shape.lists]
        needs_fallback = any_of(
            [
                F.array_max(fields["_texts"][_NEEDS_FALLBACK_FIELD]),
                *[fields[key][_NEEDS_FALLBACK_FIELD] for key in shape.lists],
            ]
        )
        return F.struct(
            *text_cols, *list_cols, needs_fallback.alias(_NEEDS_FALLBACK_FIELD)
        )

    values = F.array(
        *[F.try_variant_get(element, f"$.{key}", "variant") for key in keys]
    )
    nested_lists = [
        extract_list_field(key, nested_shape)
        for key, nested_shape in shape.lists.items()
    ]
    return evaluate_once(
        F.struct(
            F.transform(values, extract_text_field).alias("_texts"), *nested_lists
        ),
        build_struct,
    )
