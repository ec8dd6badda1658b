"""Read and write event deliveries as JSON Lines files.

Deduplication keeps the first line for each key, so every line carries a ``position``: a sort key for its
order in the delivery, with files in code point order of their paths. It is computed during the scan
without a shuffle, regardless of how the files are split across tasks.
"""

import math
from collections.abc import Callable
from contextlib import closing
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from playstats.files import run_in_parallel
from playstats.operators.frames import checksum, partitions_for, summary_frame
from playstats.operators.numbering import rows_before
from playstats.scratch import materialize, transient

POSITION = "position"

# Spark pads part file numbers to five digits, so name order matches write order only up to this many files.
_MAX_ORDERED_FILES = 100_000
_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob recursively into rows of ``position``, ``file_name`` and ``line``."""
    return with_position(
        _with_file_metadata(spark.read.text(path, recursiveFileLookup=True))
    )


def stream_lines(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream lines from files arriving in a folder, oldest file first. Pass each micro-batch to ``with_position``."""
    return _with_file_metadata(
        file_stream_reader(spark, files_per_batch).text(path, recursiveFileLookup=True)
    )


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a file stream reader that, unlike Spark's default, also accepts files more than a week old."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def with_position(lines: DataFrame) -> DataFrame:
    """Build ``position`` from each line's file metadata and scan order. Must be called before any shuffle."""
    position = F.struct(
        "path", "split", F.monotonically_increasing_id().alias("serial")
    )
    return lines.select(position.alias(POSITION), "file_name", "line")


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_in_file`` and ``source_order`` as consecutive, 1-based line numbers.

    Only one summary row per file split is sorted, and the resulting offsets are joined back to the lines.
    ``lines`` is read twice, so it must be materialized. It must also contain every line of its files.
    """
    path, split, serial = (
        F.col(POSITION)[field].alias(field) for field in ("path", "split", "serial")
    )
    base_offset = F.lit(1) - F.col("first_serial")
    offsets = (
        lines.groupBy(path, split)
        .agg(F.count("*").alias("size"), F.min(serial).alias("first_serial"))
        .select(
            "path",
            "split",
            (
                base_offset
                + rows_before("size", Window.partitionBy("path").orderBy("split"))
            ).alias("in_file"),
            (base_offset + rows_before("size", Window.orderBy("path", "split"))).alias(
                "in_delivery"
            ),
        )
    )
    return (
        lines.select("*", path, split)
        .join(materialize(offsets), ["path", "split"])
        .select(
            *lines.columns,
            (serial + F.col("in_file")).alias("line_in_file"),
            (serial + F.col("in_delivery")).alias("source_order"),
        )
    )


@transient
def scan_numbered_lines(
    spark: SparkSession, path: str, name: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Read a delivery verbatim into rows of ``file_name``, ``line_in_file``, ``source_order`` and ``line``.

    Unlike a load, this preserves a file's byte order mark. If given, ``name`` derives ``file_name`` from the path.
    """
    lines = read_lines(spark, path)
    bom_paths = run_in_parallel(
        partial(_path_if_has_bom, spark, uri) for uri in lines.inputFiles()
    )
    bom_files = summary_frame(
        spark, [(bom_path,) for bom_path in bom_paths if bom_path], "file string"
    )
    has_bom = (F.col(POSITION)["path"] == F.col("file")) & (
        F.col("line_in_file") == F.col("first")
    )
    numbered = number_lines(materialize(lines)).join(
        bom_files.withColumn("first", F.lit(1)), has_bom, "left"
    )
    line = F.concat(
        F.when(F.isnull("file"), "").otherwise(_BYTE_ORDER_MARK), "line"
    ).alias("line")
    file_name = name(F.col(POSITION)["path"]) if name else F.col("file_name")
    return numbered.select(
        file_name.alias("file_name"), "line_in_file", "source_order", line
    )


def with_file_positions(lines: DataFrame, order: str) -> DataFrame:
    """Add the ``position`` required by a load to archived lines with a ``file_name`` and a unique sequence number.

    The ``order`` column determines line order. Lines are numbered per split to avoid sorting a whole file in one task.
    """
    split = F.shiftright(order, 16)
    serial = (
        F.row_number()
        .over(Window.partitionBy("file_name", split).orderBy(order))
        .cast("long")
    )
    position = F.struct(
        order,
        F.col("file_name").alias("path"),
        split.alias("split"),
        serial.alias("serial"),
    )
    return lines.select(position.alias(POSITION), "file_name", "line")


def delivery_id(spark: SparkSession, path: str) -> str:
    """Return a delivery fingerprint that changes when any of its files is added, removed or rewritten."""
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return checksum(files.select("path", "length", "modificationTime"))


def repartition_ordered(df: DataFrame, *order: str, multiple_of: int = 1) -> DataFrame:
    """Range-partition ``df`` evenly and sort each partition, so that output file names follow the row order.

    The partition count is a multiple of ``multiple_of``, unless there are too few rows.
    """
    num_partitions = (
        math.ceil(
            min(partitions_for(df), _MAX_ORDERED_FILES - multiple_of) / multiple_of
        )
        * multiple_of
    )
    return df.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order)


def write_lines(lines: DataFrame, path: str, *order: str, multiple_of: int = 1) -> None:
    """Write archived or repaired lines as a delivery that loads in the given order.

    Embedded line breaks are replaced with tabs. JSON treats both the same way: as whitespace between values,
    and as an error inside a string.
    """
    line = F.replace(
        F.replace("line", F.lit("\n"), F.lit("\t")), F.lit("\r"), F.lit("\t")
    )
    repartition_ordered(lines, *order, multiple_of=multiple_of).select(line).write.text(
        path
    )


def _path_if_has_bom(spark: SparkSession, uri: str) -> str | None:
    """Return the file's path if it starts with a byte order mark (which Spark's text reader strips), else ``None``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(uri)
    )
    codec_streams = getattr(
        spark._jvm, "org.apache.spark.sql.execution.datasources.CodecStreams"
    )
    with closing(
        codec_streams.createInputStream(spark._jsc.hadoopConfiguration(), path)
    ) as stream:
        has_bom = all(stream.read() == byte for byte in _BYTE_ORDER_MARK.encode())
    return path.toString() if has_bom else None


def _with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.select(
        _decode_uri("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        _decode_uri("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"),
    )


def _decode_uri(uri_col: str) -> Column:
    # Spark percent-encodes paths. Escape literal plus signs first, since form decoding would turn them into spaces.
    return F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B")))
