"""Helpers for extracting JSON values from variant columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.columns import ColumnOrName
from martwright.functions.parsing import read_whole
from martwright.functions.text import empty_as_null

JSON_OBJECT_TYPE = "map<string,variant>"

# Maps Spark variant type names to JSON type names.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}


def json_text(value: ColumnOrName) -> Column:
    """Extract a value as a string, so 999 and "999" are equal. Return null for JSON null or an empty string.

    Objects and arrays are serialized as compact JSON with sorted keys, so equal content produces equal strings.
    """
    return empty_as_null(F.try_variant_get(value, "$", "string"))


def to_json_string(value: ColumnOrName) -> Column:
    """Serialize a value as JSON, keeping the quotes around strings. Return null for JSON null."""
    return F.when(~F.is_variant_null(value), F.to_json(value))


def json_whole(value: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse a quoted or unquoted integer. Return null for numbers with a fractional part, including 5.0."""
    is_integer_or_string = F.schema_of_variant(value).isin("BIGINT", "STRING")
    return F.when(
        is_integer_or_string,
        read_whole(F.try_variant_get(value, "$", "string"), data_type),
    )


def json_object_to_map(value: ColumnOrName) -> Column:
    """Convert a JSON object to a map of field names to values. Return null for any other type."""
    return F.try_variant_get(value, "$", JSON_OBJECT_TYPE)


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type name: string, number, boolean, object, array or null."""
    type_map = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    return F.try_element_at(
        type_map, F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    )
