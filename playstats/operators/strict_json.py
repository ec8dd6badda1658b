"""Parsing text that must be exactly one strict JSON object.

Spark's parsers stop at the end of the first value, so they accept concatenated objects, or an object with
trailing garbage. Here the text is wrapped in an array, between two sentinel objects that hold its hash.
Unless it is exactly one value, the array fails to parse or the sentinels are at the wrong positions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from playstats.operators.frames import with_column_evaluated_once

_SENTINEL_FIELD = "_seal"
_CORRUPT_RECORD_COLUMN = "_fault"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_objects(
    df: DataFrame, json_col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Parse ``json_col`` with ``schema`` into ``output_col``, which is null unless the text is one strict object.

    A field of the wrong type becomes null without affecting other fields. Duplicate keys keep the last value.
    """
    parsed = F.col("_parsed")
    # Spark reports type mismatches and syntax errors alike, and may continue parsing after either. A second parse
    # with an empty schema distinguishes them; it is only evaluated for the few rows flagged as corrupt.
    is_object = F.when(
        parsed[_CORRUPT_RECORD_COLUMN].isNull(), _is_single_object(parsed, json_col)
    ).otherwise(
        _is_single_object(_parse_with_sentinels(json_col, StructType()), json_col)
    )
    fields = F.get(parsed["items"], 1).dropFields(_SENTINEL_FIELD)
    parsed_df = with_column_evaluated_once(
        df, "_parsed", _parse_with_sentinels(json_col, schema)
    )
    return with_column_evaluated_once(
        parsed_df, output_col, F.when(is_object, fields)
    ).drop("_parsed")


def filter_valid_objects(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Keep the rows where ``json_col`` is one strict object, and add it as the variant column ``output_col``."""
    items = F.col("_items")
    sentinel = F.try_variant_get(F.get(items, 2), f"$.{_SENTINEL_FIELD}", "string")
    candidates = df.filter(F.col(json_col).rlike(r"\A[ \t\r\n]*\{"))
    return (
        with_column_evaluated_once(
            candidates,
            "_items",
            F.from_json(
                _wrap_with_sentinels(json_col),
                ArrayType(VariantType()),
                _STRICT_JSON_OPTIONS,
            ),
        )
        .filter((F.size(items) == 3) & (sentinel == _hash(json_col)))
        .select(*df.columns, F.get(items, 1).alias(output_col))
    )


def _hash(json_col: str) -> Column:
    return F.xxhash64(json_col).cast("string")


def _wrap_with_sentinels(json_col: str) -> Column:
    sentinel = F.concat(F.lit(f'{{"{_SENTINEL_FIELD}":"'), _hash(json_col), F.lit('"}'))
    return F.concat(
        F.lit("["), sentinel, F.lit(","), json_col, F.lit(","), sentinel, F.lit("]")
    )


def _parse_with_sentinels(json_col: str, schema: StructType) -> Column:
    item_schema = StructType([*schema, StructField(_SENTINEL_FIELD, StringType())])
    envelope = StructType(
        [
            StructField("items", ArrayType(item_schema)),
            StructField(_CORRUPT_RECORD_COLUMN, StringType()),
        ]
    )
    return F.from_json(
        F.concat(F.lit('{"items":'), _wrap_with_sentinels(json_col), F.lit("}")),
        envelope,
        _STRICT_JSON_OPTIONS,
    )


def _is_single_object(parsed: Column, json_col: str) -> Column:
    """Check that the parsed array holds exactly one object between two valid sentinels."""
    first, middle, last = (F.get(parsed["items"], index) for index in range(3))
    sentinels_match = (first[_SENTINEL_FIELD] == _hash(json_col)) & (
        last[_SENTINEL_FIELD] == first[_SENTINEL_FIELD]
    )
    return (F.size(parsed["items"]) == 3) & sentinels_match & middle.isNotNull()
