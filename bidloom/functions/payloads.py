"""Parse JSON feed payloads into a declared schema.

Spark's built-in parsers either ignore trailing text after the first value, or fail on a duplicate or very long field
even if it is never read. Neither behaviour should determine whether a response is valid.
"""

import json

import pyarrow as pa


def parse_json_payloads(payloads: pa.Array, schema: pa.DataType) -> pa.Array:
    """Parse each payload into ``schema``, or null unless it is exactly one JSON value. The last duplicate key wins."""
    return pa.array(
        [
            _conform_to_schema(_try_parse_json(payload.as_py()), schema)
            for payload in payloads
        ],
        schema,
    )


def _try_parse_json(payload: str | None) -> object:
    try:
        return json.loads(
            payload or "", parse_int=float, parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        return None


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _conform_to_schema(value: object, schema: pa.DataType) -> object:
    """Replace missing values and type mismatches with null, and drop fields that are not in the schema."""
    if isinstance(value, dict) and pa.types.is_struct(schema):
        return {
            field.name: _conform_to_schema(value.get(field.name), field.type)
            for field in schema
        }
    if isinstance(value, list) and pa.types.is_list(schema):
        return [_conform_to_schema(item, schema.value_type) for item in value]
    if isinstance(value, str) and pa.types.is_string(schema):
        # A JSON escape can produce an unpaired surrogate, which cannot be encoded as UTF-8.
        return value.encode(errors="replace")
    return None
