"""Read and write reports as RFC 4180 CSV: UTF-8, a header row, minimal quoting, and embedded quotes doubled."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from playstats.files import Location, publish

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(report: DataFrame, folder: Location, name: str) -> Location:
    """Write a report to ``folder / name``, overwriting any previous version.

    A large report has multiple part files, each with a header. Reading them in name order preserves the row order.
    """
    return publish(folder, name, report.write.options(**_DIALECT, emptyValue="").csv)


def read_csv(location: Location, schema: StructType) -> DataFrame:
    """Read a report and validate its header. CSV cannot distinguish null from empty strings, so both read as empty."""
    reader = location.spark.read.schema(schema).options(
        **_DIALECT, multiLine=True, enforceSchema=False
    )
    return reader.csv(location.path, mode="FAILFAST").fillna("")
