"""Strict JSON validation with lenient casting: an uncastable value becomes null without affecting the others.

Spark's JSON parser stops after the first value and ignores trailing content. To detect this, the input is
wrapped as ``[text, sentinel]``: the sentinel is the second element only if the text was exactly one value.
The sentinel contains a hash of the text, so the input cannot forge it.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_DECIMAL_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)"
_SENTINEL_FIELD = StructField("end_of_document_mark", StringType())
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def _wrap_with_sentinel(text: Column) -> Column:
    return F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD.name}":"'),
        F.sha1(text),
        F.lit('"}]'),
    )


def _is_second_element_sentinel(values: Column, text: Column) -> Column:
    return F.get(values, 1)[_SENTINEL_FIELD.name] == F.sha1(text)


def is_complete_object(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON object, possibly empty. Never returns null."""
    values = F.from_json(
        _wrap_with_sentinel(text),
        ArrayType(StructType([_SENTINEL_FIELD])),
        _STRICT_JSON_OPTIONS,
    )
    return (
        text.rlike(r"\A\s*\{") & _is_second_element_sentinel(values, text)
    ).eqNullSafe(True)


def has_keys(object_text: Column) -> Column:
    """Check whether a complete JSON object string has at least one key."""
    return object_text.rlike(r'\A\s*\{\s*"')


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a struct with ``schema``, returning null unless it is exactly one JSON object.

    Most documents conform to the schema and are parsed in one pass. The rest are reparsed as a variant
    and cast value by value.
    """
    fallback = F.when(
        is_complete_object(text),
        F.try_parse_json(text).try_cast(_with_variant_numbers(schema)),
    )
    return F.coalesce(
        _parse_conforming_object(text, schema),
        _evaluate_once(fallback, lambda value: _cast_variant_numbers(value, schema)),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without Spark re-evaluating ``value`` for each reference."""
    return F.transform(F.array(value), func)[0]


def _parse_conforming_object(text: Column, schema: StructType) -> Column:
    def unwrap_if_valid(parsed: Column) -> Column:
        values = parsed["values"]
        return F.when(
            parsed["error"].isNull() & _is_second_element_sentinel(values, text),
            values[0].dropFields(_SENTINEL_FIELD.name),
        )

    envelope_schema = (
        StructType()
        .add("values", ArrayType(StructType([*schema, _SENTINEL_FIELD])))
        .add("error", StringType())
    )
    envelope_json = F.concat(F.lit('{"values":'), _wrap_with_sentinel(text), F.lit("}"))
    return _evaluate_once(
        F.from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS),
        unwrap_if_valid,
    )


def _with_variant_numbers(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_variant_numbers(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_variant_numbers(data_type.elementType))
    return VariantType() if isinstance(data_type, NumericType) else data_type


def _cast_variant_numbers(value: Column, data_type: DataType) -> Column:
    """Recursively cast variants to their numeric types, accepting JSON numbers and plain decimal strings."""
    if _with_variant_numbers(data_type) == data_type:
        return value
    if isinstance(data_type, StructType):
        fields = [
            _cast_variant_numbers(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _cast_variant_numbers(element, data_type.elementType)
        )
    is_number_or_decimal_text = F.to_json(value).rlike(
        rf'\A(-?\d|"{_DECIMAL_PATTERN}"\z)'
    )
    return F.when(
        is_number_or_decimal_text, _exact_cast(value.try_cast(StringType()), data_type)
    )


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse a plain decimal string as a number. Values such as ``1,200`` and ``unknown`` become null."""
    return F.when(text.rlike(rf"\A{_DECIMAL_PATTERN}\z"), _exact_cast(text, data_type))


def _exact_cast(numeric_text: Column, data_type: DataType) -> Column:
    """Cast a numeric string to ``data_type``. Integral types accept ``12.0`` but yield null for ``12.5``."""
    if not isinstance(data_type, IntegralType):
        return numeric_text.try_cast(data_type)
    decimal = numeric_text.try_cast("decimal(38,18)")
    return F.when(decimal % 1 == 0, decimal.try_cast(data_type))


def load_object(text: str | None) -> dict | None:
    """Parse ``text`` in a Python worker, returning None unless it is a complete JSON object."""
    if text is None or not text.lstrip().startswith("{"):
        return None
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON value")
