"""Storage layout for listens, partitioned by the month of ``listened_at``."""

from collections import defaultdict
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, StructField, StructType

from playstats.files import Location, current_folders, replace_with
from playstats.functions.times import month_of
from playstats.model import LISTENS
from playstats.operators.frames import empty_frame, union_all

MONTH_COLUMN = "listen_month"


def month_name(day: date) -> str:
    """Return the partition folder name for the month containing ``day``."""
    return f"{MONTH_COLUMN}={day.replace(day=1).isoformat()}"


def read_months(folder: Location, months: Collection[date] | None = None) -> DataFrame:
    """Read listens with ``listen_month``. If ``months`` is given (any day in each), list only those partitions."""
    schema = StructType([*LISTENS.schema, StructField(MONTH_COLUMN, DateType())])
    parent_folders = current_folders(folder)
    paths_by_base = defaultdict(list)
    for name in sorted(
        parent_folders
        if months is None
        else parent_folders.keys() & map(month_name, months)
    ):
        paths_by_base[parent_folders[name].path].append(
            (parent_folders[name] / name).path
        )
    scans = [
        folder.spark.read.schema(schema).option("basePath", base).parquet(*paths)
        for base, paths in paths_by_base.items()
    ]
    return union_all(scans or [empty_frame(folder.spark, schema)])


def get_distinct_months(listens: DataFrame) -> list[date]:
    """Return the distinct months of ``listened_at``. The collected result has only one entry per month."""
    return [
        month
        for (month,) in listens.select(month_of("listened_at")).distinct().collect()
    ]


def rebalance_by_month(listens: DataFrame) -> DataFrame:
    """Add ``listen_month``, then rebalance and sort the listens for a write partitioned by it.

    Rebalancing coalesces small months and splits large ones into files of Spark's advisory partition size.
    Sorting by time lets a single-day report skip most of the month's Parquet pages.
    """
    with_month = listens.select(
        *LISTENS.schema.fieldNames(), month_of("listened_at").alias(MONTH_COLUMN)
    )
    return with_month.hint("rebalance", MONTH_COLUMN).sortWithinPartitions(
        MONTH_COLUMN, "listened_at"
    )


def rewrite_months(
    listens: DataFrame, folder: Location, months: Collection[date] = ()
) -> None:
    """Write ``listens``, overwriting only the month partitions that occur in it or in ``months``.

    ``listens`` may be read from ``folder`` itself, which compacts the small files left by repeated loads.
    """
    with folder.draft() as staging:
        rebalance_by_month(listens).write.parquet(
            staging.path, partitionBy=MONTH_COLUMN
        )
        for month in months:
            (staging / month_name(month)).make_folder()
        for month in staging.names():
            replace_with(folder, month, staging / month)
