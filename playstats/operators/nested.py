"""Field discovery, schema inference and field extraction for nested records with an unknown schema.

Records are stored losslessly as variants. Discovered fields are represented as rows, so a client that uses IDs
as field names adds rows rather than columns. Fields are matched by their exact name.
"""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from playstats.operators.frames import union_all
from playstats.operators.joins import join_dimension
from playstats.scratch import materialize, transient
from playstats.session import with_settings

_LOSSLESS_VARIANT_SETTINGS = {
    # JSON allows duplicate keys in an object. As in the main load, the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Shredding would store integers as decimals in a field that also has fractional values.
    "spark.sql.variant.inferShreddingSchema": "false",
}

_EXACT_NAME_KEY = "exact_name"
# Value kinds, matched against the prefix of a variant's Spark type. The first match wins. An integer that
# exceeds 64 bits is stored as a decimal of at least 19 digits.
_KIND_PATTERNS = {
    "null": "VOID",
    "text": "STRING",
    "long": "BIGINT",
    "object": "OBJECT",
    "texts": "ARRAY<(STRING|VOID)>",
    "array": "ARRAY",
    "boolean": "BOOLEAN",
    "huge": r"DECIMAL\((19|[23]\d),0\)",
    "fraction": "DECIMAL|DOUBLE|FLOAT",
}
_FRACTION_PATTERN = rf"\A(?!{_KIND_PATTERNS['huge']})({_KIND_PATTERNS['fraction']})"
# A field gets the first data type that covers all of its value kinds, falling back to text.
_DATA_TYPES = {
    "object": ["object"],
    "integer": ["long", "huge"],
    "number": ["long", "huge", "fraction"],
    "boolean": ["boolean"],
    "array": ["texts", "array"],
}
_COLUMN_TYPES = {
    "text": StringType(),
    "long": LongType(),
    "boolean": BooleanType(),
    "texts": ArrayType(StringType()),
}


def with_lossless_variants(rows: DataFrame) -> DataFrame:
    """Return ``rows`` in a separate session configured to parse and write variants losslessly."""
    return with_settings(rows, _LOSSLESS_VARIANT_SETTINGS)


@transient
def describe_fields(rows: DataFrame, name: str, order: str) -> DataFrame:
    """Profile every field that has a non-null value in a variant column of objects, at any depth.

    Returns its ``path`` of names, ``data_type``, value ``kinds``, non-null ``filled_count`` and ``first``, the
    lowest ``order`` at which it is populated. A field is traversed only if all its values are objects. Rows are
    first counted by schema in a single scan, and only one row per schema is exploded.
    """
    aggs = F.sum("filled_count").alias("filled_count"), F.min("first").alias("first")
    records = rows.select(
        F.col(name).alias("object"),
        F.lit(1).alias("filled_count"),
        F.col(order).alias("first"),
    )
    schema_samples = records.groupBy(F.md5(F.schema_of_variant("object"))).agg(
        F.any_value("object").alias("object"), *aggs
    )
    objects = schema_samples.withColumn("path", F.array().cast("array<string>"))
    levels = []
    while True:
        exploded = objects.lateralJoin(
            rows.sparkSession.tvf.variant_explode(F.col("object").outer())
        ).select(
            F.array_append("path", F.col("key")).alias("path"),
            _variant_kind(F.col("value")).alias("kind"),
            "value",
            "filled_count",
            "first",
        )
        nested_object = F.when(F.col("kind") == "object", F.col("value"))
        exploded = materialize(
            with_lossless_variants(
                exploded.withColumn("object", nested_object).drop("value")
            )
        )
        fields = (
            exploded.filter("kind != 'null'")
            .groupBy("path")
            .agg(F.collect_set("kind").alias("kinds"), *aggs)
        )
        levels.append(fields.withColumn("data_type", _infer_data_type(F.col("kinds"))))
        objects = exploded.filter("kind = 'object'")
        if objects.isEmpty():
            return union_all(levels)
        object_paths = levels[-1].filter("data_type = 'object'").select("path")
        objects = join_dimension(objects, object_paths, "path", spread_by="first")


def get_leaf_fields(fields: DataFrame) -> DataFrame:
    """Return the non-object fields from ``describe_fields``, with their dotted path as ``field_path``."""
    field_path = F.array_join("path", ".").alias("field_path")
    return fields.filter("data_type != 'object'").select(
        field_path, "data_type", "filled_count", "first"
    )


def with_inferred_schema(
    rows: DataFrame,
    name: str,
    fields: DataFrame,
    max_width: int = 200,
    max_columns: int = 2000,
) -> DataFrame:
    """Cast a variant column of objects to a struct with the ``fields`` that ``describe_fields`` found in it.

    A leaf with only strings, integers, booleans or string arrays gets that type; any other stays a variant. An
    object also stays a variant if it has over ``max_width`` fields or is too deep to fit in ``max_columns``. No
    values are lost, and ``extract_field`` can still read them.
    """
    with_parents = fields.withColumn("parent", F.slice("path", 1, F.size("path") - 1))
    widths = (
        with_parents.groupBy("parent")
        .agg(F.count("*").alias("width"))
        .filter(F.col("width") <= max_width)
    )
    children = defaultdict(list)
    for child in (
        with_parents.join(widths, "parent")
        .orderBy(F.size("path"), "path")
        .limit(max_columns)
        .collect()
    ):
        children[tuple(child.parent)].append(child)
    # The first cast resolves the fields by name, and the second renames them by position.
    typed = (
        F.col(name)
        .cast(_build_field_type((), children, rename=False))
        .cast(_build_field_type((), children, rename=True))
    )
    return rows.withColumn(name, typed)


def extract_field(rows: DataFrame, path: str, target_type: DataType) -> Column:
    """Return the field at a dotted path of plain names as ``target_type``, or null if missing or not convertible."""
    column, data_type, remaining_path = _resolve_path(rows, path)
    if remaining_path and isinstance(data_type, VariantType):
        return F.try_variant_get(
            column, ".".join(["$", *remaining_path]), target_type.simpleString()
        )
    return (
        F.lit(None).cast(target_type)
        if remaining_path
        else _convert_column(column, data_type, target_type)
    )


def extract_field_as_text(rows: DataFrame, path: str) -> Column:
    """Extract a field as a string, preserving the decimal point. Spark would format a variant's 7.0 as 7."""
    text = extract_field(rows, path, StringType())
    if not isinstance(_resolve_path(rows, path)[1], VariantType):
        return text
    is_fraction = F.schema_of_variant(extract_field(rows, path, VariantType())).rlike(
        _FRACTION_PATTERN
    )
    return F.concat(
        text, F.when(text.rlike(r"\A-?[0-9]+\z") & is_fraction, ".0").otherwise("")
    )


def integer_or_null(variant: Column) -> Column:
    """Return the value of a variant if it is an unquoted integer, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "BIGINT", variant.try_cast("long"))


def _resolve_path(rows: DataFrame, path: str) -> tuple[Column, DataType, list[str]]:
    """Return the column for the longest path prefix in the schema, its type, and the remaining path segments."""
    prefix, *segments = path.split(".")
    data_type = rows.schema[prefix].dataType
    while segments and (child := _get_child_fields(data_type).get(segments[0])):
        prefix = f"{prefix}.{child.name}"
        data_type = child.dataType
        segments = segments[1:]
    return F.col(prefix), data_type, segments


def _variant_kind(variant: Column) -> Column:
    schema = F.schema_of_variant(variant)
    return F.coalesce(
        *(
            F.when(schema.rlike(rf"\A({pattern})"), kind)
            for kind, pattern in _KIND_PATTERNS.items()
        ),
        F.lit("other"),
    )


def _infer_data_type(kinds: Column) -> Column:
    matches = (
        F.when(F.size(F.array_except(kinds, F.lit(allowed))) == 0, name)
        for name, allowed in _DATA_TYPES.items()
    )
    return F.coalesce(*matches, F.lit("text"))


def _build_field_type(
    path: tuple, children: dict[tuple, list[Row]], rename: bool
) -> DataType:
    child_rows = children[path]
    if not child_rows or len(child_rows) < child_rows[0].width:
        return VariantType()
    types = [
        _COLUMN_TYPES.get("+".join(row.kinds))
        or _build_field_type(tuple(row.path), children, rename)
        for row in child_rows
    ]
    fields = [(row.path[-1], data_type) for row, data_type in zip(child_rows, types)]
    return (
        _build_struct_type(fields)
        if rename
        else StructType([StructField(*pair) for pair in fields])
    )


def _get_child_fields(data_type: DataType) -> dict[str, StructField]:
    fields = data_type.fields if isinstance(data_type, StructType) else []
    return {child.metadata.get(_EXACT_NAME_KEY, child.name): child for child in fields}


def _build_struct_type(fields: Iterable[tuple[str, DataType]]) -> StructType:
    """Build a struct type. Spark is case-insensitive, so names that differ only by case get trailing underscores."""
    struct_type, used_names = StructType(), set()
    for exact_name, data_type in fields:
        name = exact_name
        while not name or name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        struct_type.add(
            name,
            data_type,
            metadata={} if name == exact_name else {_EXACT_NAME_KEY: exact_name},
        )
    return struct_type


def _convert_column(
    column: Column, source_type: DataType, target_type: DataType
) -> Column:
    match source_type, target_type:
        case _ if source_type == target_type:
            return column
        case ArrayType(), ArrayType():
            return F.transform(
                column,
                lambda item: _convert_column(
                    item, source_type.elementType, target_type.elementType
                ),
            )
        case StructType() | MapType() | ArrayType(), VariantType():
            return F.to_variant_object(column)
        case StructType() | MapType() | ArrayType(), StringType():
            return F.to_json(column)
        case (VariantType(), _) | (_, VariantType() | StringType()):
            return column.try_cast(target_type)
    return F.lit(None).cast(target_type)
