"""Parse untrusted JSON. Malformed values become null without failing the job or affecting other values.

Text is parsed once into Spark's ``variant`` type and fields are extracted from the result. Unlike
with ``from_json`` and a fixed schema, an array element of the wrong type nulls only that element, and
quoted numbers remain distinguishable from unquoted ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedtide.functions.text import parse_integer

# Spark limits a variant to 128 MB and each string in it to 20 million characters. Input below
# this size cannot hit either limit.
_SAFE_BYTES = 16 << 20


def parse_json_document(text: Column | str) -> Column:
    """Parse text into a variant, returning null unless the entire text is one valid JSON value.

    For duplicate object keys, the last value is kept. See also :func:`is_too_large`.
    """
    return F.when(_is_single_json_value(text), F.try_parse_json(text))


def is_too_large(text: Column | str) -> Column:
    """Check whether :func:`parse_json_document` returns null for a complete value only because of its size."""
    parse_failed = _is_single_json_value(text) & F.try_parse_json(text).isNull()
    return F.when(F.octet_length(text) > _SAFE_BYTES, parse_failed).eqNullSafe(True)


def _is_single_json_value(text: Column | str) -> Column:
    """Check that the text is a single JSON value with no trailing content.

    Spark's parsers ignore everything after the first value. To detect trailing content, wrap the text in
    an array and require the second element to be the text's own hash, which trailing content cannot forge.
    """
    sentinel = F.xxhash64(text).cast("string")
    return (
        F.get_json_object(
            F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]')), "$[1]"
        )
        == sentinel
    )


def json_field(
    value: Column | str, path: str = "$", data_type: str = "string"
) -> Column:
    """Extract ``path`` from a variant, returning null if it is missing or cannot be cast to ``data_type``."""
    return F.try_variant_get(value, path, data_type)


def json_text_field(
    text: Column | str, path: str = "$", data_type: str = "string"
) -> Column:
    """Parse JSON text and extract ``path`` with :func:`json_field`."""
    return json_field(parse_json_document(text), path, data_type)


def json_to_string_map(text: Column | str) -> Column:
    """Parse a JSON object into a map of unquoted strings. Using a variant would turn ``4.0`` into ``4``."""
    return F.when(
        parse_json_document(text).isNotNull(), F.from_json(text, "map<string,string>")
    )


def json_dynamic_key(value: Column | str, path: str, key: Column | str) -> Column:
    """Look up the field named by the ``key`` column in the object at ``path``. Dots in the key are literal."""
    return F.try_element_at(json_field(value, path, "map<string,variant>"), key)


def json_counter(value: Column | str) -> Column:
    """Parse a quoted or unquoted 64-bit integer, returning null for anything else.

    Invalid values must not default to 0, or the next valid reading would look like a huge increase.
    """
    value_type = F.schema_of_variant(value)
    return F.when(value_type == "BIGINT", json_field(value, data_type="bigint")).when(
        value_type == "STRING", parse_integer(json_field(value))
    )


def json_truncated_number(value: Column | str) -> Column:
    """Parse like :func:`json_counter`, but truncate unquoted decimals toward zero instead of rejecting them."""
    is_fraction = F.schema_of_variant(value).rlike("^(DECIMAL|DOUBLE)")
    return F.when(is_fraction, json_field(value, data_type="bigint")).otherwise(
        json_counter(value)
    )


def json_flag(value: Column | str) -> Column:
    """Parse a quoted or unquoted ``true`` or ``false``, returning null for anything else."""
    text = json_field(value)
    return F.when(text == "true", True).when(text == "false", False)
