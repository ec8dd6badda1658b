"""The end-to-end pipeline, from raw JSON lines to report files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playstats.ingest.loaders import load_delivery
from playstats.reports.export import export_reports


def ingest_and_report(
    spark: SparkSession,
    input_path: str,
    store_location: str,
    output_folder: str,
    load_time: datetime | None = None,
) -> dict[str, DataFrame]:
    """Create the store if needed, run the main load, and export the five reports over the entire store.

    Returns the reports by name, as DataFrames that read the written files.
    """
    load_delivery(spark, input_path, store_location, load_time)
    return export_reports(spark, store_location, output_folder)
