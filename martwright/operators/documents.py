"""Parse JSON strings into nested columns and serialize nested columns to JSON."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from martwright.operators.evaluation import with_columns_evaluated_once

# Generated randomly at import time, so input documents cannot already contain it.
_END_SENTINEL = secrets.token_hex(8)

# Numbers that parsing reformats: decimals, exponents, negative zero and integers longer than 38 digits.
_LOSSY_NUMBER_PATTERN = r"-?\d++[.eE]|-0|-?\d{39}"
_BEFORE_LOSSY_NUMBER_PATTERN = (
    rf'(?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_LOSSY_NUMBER_PATTERN})-?\d++)*+'
)
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?(?=\s*+[,\]}])"


def parse_json_columns(df: DataFrame, **schemas: str) -> DataFrame:
    """Parse JSON string columns into the given struct or map types.

    Anything other than exactly one complete JSON object parses to null. Unlike with ``from_json``, a
    field that doesn't match its declared type becomes null without affecting other fields. Enables
    ``spark.sql.variant.allowDuplicateKeys`` on the session, so duplicate keys resolve to the last value.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped_df = df.withColumns({name: _parse_with_sentinel(name) for name in schemas})
    return with_columns_evaluated_once(
        wrapped_df,
        {
            name: _unwrap_document(name, data_type)
            for name, data_type in schemas.items()
        },
    )


def _parse_with_sentinel(col_name: str) -> Column:
    """Parse the document inside an array ending in a sentinel to detect trailing content, which Spark ignores."""
    return F.try_parse_json(
        F.concat(F.lit("["), col_name, F.lit(f',"{_END_SENTINEL}"]'))
    )


def _unwrap_document(col_name: str, data_type: str) -> Column:
    is_single_document = F.try_variant_get(col_name, "$[1]", "string") == _END_SENTINEL
    return F.when(is_single_document, F.try_variant_get(col_name, "$[0]", data_type))


def quote_lossy_numbers(json_text: Column) -> Column:
    """Quote numbers such as 12.50 in a JSON string so that parsing preserves their formatting.

    Returns null if no field contains such a number, which lets most documents skip a second parse.
    """
    quoted = F.regexp_replace(
        json_text,
        rf"\G({_BEFORE_LOSSY_NUMBER_PATTERN})({_JSON_NUMBER_PATTERN})",
        '$1"$2"',
    )
    return F.when(json_text.rlike(rf'"\s*+:\s*+(?:{_LOSSY_NUMBER_PATTERN})'), quoted)


def serialize_nested(df: DataFrame) -> DataFrame:
    """Serialize all struct, array and map columns to JSON, leaving other columns unchanged."""
    nested_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (StructType, ArrayType, MapType))
    ]
    return df.withColumns({name: F.to_json(name) for name in nested_cols})
