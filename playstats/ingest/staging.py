"""Write deliveries to staging tables, preserving all source fields.

Existing tables are never overwritten, so use a unique name for each delivery.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from playstats.files import Location, publish_if_absent
from playstats.ingest.events import EVENT
from playstats.operators.frames import union_all
from playstats.operators.nested import (
    describe_fields,
    extract_field,
    with_inferred_schema,
    with_lossless_variants,
)
from playstats.operators.strict_json import filter_valid_objects
from playstats.sources.event_files import POSITION


def stage_lines(lines: DataFrame, folder: Location, name: str) -> DataFrame:
    """Parse lines once and write the JSON objects to ``folder / name`` as ``position`` and the variant ``event``."""
    return _write_staging_table(
        lambda: filter_valid_objects(lines, "line", EVENT).select(POSITION, EVENT),
        folder,
        name,
    )


def stage_together(
    deliveries: Mapping[str, DataFrame], folder: Location, name: str
) -> DataFrame:
    """Union deliveries of any schema into one staging table with ``source``, ``position`` and the variant ``event``."""
    source_dfs = [
        df.select(
            F.lit(source).alias("source"),
            POSITION,
            extract_field(df, EVENT, VariantType()).alias(EVENT),
        )
        for source, df in deliveries.items()
    ]
    return _write_staging_table(lambda: union_all(source_dfs), folder, name)


def stage_with_schema(
    staged: DataFrame, folder: Location, name: str
) -> tuple[DataFrame, DataFrame]:
    """Write a staged delivery for analysts, with ``event`` as a struct whose schema is inferred from all rows.

    Returns the written table, with nulls for missing fields, and a table describing the inferred fields.
    """
    fields = _write_staging_table(
        lambda: describe_fields(staged, EVENT, POSITION), folder, f"{name}-fields"
    )
    return (
        _write_staging_table(
            lambda: with_inferred_schema(staged, EVENT, fields), folder, name
        ),
        fields,
    )


def _write_staging_table(
    build_df: Callable[[], DataFrame], folder: Location, name: str
) -> DataFrame:
    location = publish_if_absent(
        folder,
        name,
        lambda path: with_lossless_variants(build_df()).write.parquet(path),
    )
    return folder.spark.read.parquet(location.path)
