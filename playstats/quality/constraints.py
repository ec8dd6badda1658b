"""Checks that return violations of the model's primary key, foreign key and not-null constraints."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.model import CREATED_AT, TIME, Table
from playstats.operators.frames import union_all

TableFrames = Mapping[Table, DataFrame]


def find_duplicate_keys(
    stored: TableFrames, incoming: TableFrames | None = None
) -> DataFrame:
    """Find primary keys that occur more than once, or would if the incoming rows were appended unchecked.

    Keys of all tables share three columns: ``key_id`` for the first UUID, ``key_text`` for other text and
    ``key_time``. ``row_count`` counts all rows with the key, and ``stored_count`` the stored ones. Rows with a
    null in the key are skipped; ``find_null_violations`` reports them.
    """

    def check_table(table: Table) -> DataFrame:
        keys = stored[table].select(*table.key, F.lit(True).alias("is_stored"))
        if incoming and table in incoming:
            keys = keys.union(incoming[table].select(*table.key, F.lit(False)))
        return (
            keys.dropna()
            .groupBy(*table.key)
            .agg(
                F.count("*").alias("row_count"),
                F.count_if("is_stored").alias("stored_count"),
            )
            .filter(F.col("row_count") > 1)
            .select(
                F.lit(table.name).alias("table_name"),
                *_common_key_columns(table),
                "row_count",
                "stored_count"
            )
        )

    return union_all(map(check_table, stored))


def find_orphan_keys(stored: TableFrames) -> DataFrame:
    """Find foreign key values that have no parent row, with the count and earliest creation time of their rows.

    Child rows are aggregated by key first, so a hot key such as a popular track is a single row in the join.
    """

    def check_foreign_key(child: Table, parent: Table) -> DataFrame:
        (key_col,) = parent.key
        return (
            stored[child]
            .dropna(subset=key_col)
            .groupBy(key_col)
            .agg(
                F.count("*").alias("orphan_count"),
                F.min(CREATED_AT).alias("first_created_at"),
            )
            .join(stored[parent], key_col, "left_anti")
            .select(
                F.lit(child.name).alias("child_table"),
                F.lit(key_col).alias("child_column"),
                F.col(key_col).alias("missing_key"),
                "orphan_count",
                "first_created_at",
            )
        )

    return union_all(
        check_foreign_key(child, parent) for child in stored for parent in child.parents
    )


def find_null_violations(df: DataFrame, table: Table, row_number_col: str) -> DataFrame:
    """Return ``row_no`` and ``column_name`` for every null in a required column. Duplicates are reported once."""
    return df.select(
        F.col(row_number_col).alias("row_no"), _null_columns(table)
    ).distinct()


def count_null_violations(stored: TableFrames) -> DataFrame:
    """Return ``table_name``, ``column_name`` and ``null_count`` for each required column that contains nulls."""

    def check_table(table: Table) -> DataFrame:
        nulls = stored[table].select(
            F.lit(table.name).alias("table_name"), _null_columns(table)
        )
        return nulls.groupBy("table_name", "column_name").agg(
            F.count("*").alias("null_count")
        )

    return union_all(map(check_table, stored))


def _null_columns(table: Table) -> Column:
    """Explode a row into one ``column_name`` for each required column that is null."""
    names = F.array(*[F.when(F.col(name).isNull(), name) for name in table.required])
    return F.explode(F.array_compact(names)).alias("column_name")


def _common_key_columns(table: Table) -> list[Column]:
    id_col = next(name for name in table.key if name.endswith(("_msid", "_mbid")))
    time_cols = [name for name in table.key if table.values[name].dataType == TIME]
    text_cols = [name for name in table.key if name != id_col and name not in time_cols]
    return [
        F.col(id_col).alias("key_id"),
        F.coalesce(*text_cols, F.lit(None).cast("string")).alias("key_text"),
        F.coalesce(*time_cols, F.lit(None).cast(TIME)).alias("key_time"),
    ]
