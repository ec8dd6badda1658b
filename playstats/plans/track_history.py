"""Track metadata history as a type 2 slowly changing dimension (SCD), with validity periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.files import Location
from playstats.model import CREATED_AT, TRACKS
from playstats.operators.frames import union_all
from playstats.operators.joins import join_dimension
from playstats.operators.numbering import rows_before
from playstats.scratch import materialize, working_space
from playstats.sources.keyed_table import KeyedTable, partition_by_hash

_KEY = ["recording_msid", "version_no"]
_DETAIL_COLUMNS = TRACKS.columns[1:]
# A recording's updates are sorted in slices of at most 2**16 sequence numbers, so a frequently updated recording
# does not overload a single task.
_SLICE_BITS = 16


class TrackHistory:
    """Versioned track metadata, stored in ``folder``. Each version records the ``offer_no`` that created it."""

    def __init__(self, folder: Location, num_partitions: int = 4):
        version_ddl = "version_no bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, offer_no bigint"
        schema = f"{TRACKS.values.toDDL()}, {version_ddl}"
        self.table = KeyedTable(
            folder / "track_versions",
            schema,
            _KEY,
            partition_by_hash("recording_msid", num_partitions),
        )

    def read(self) -> DataFrame:
        """Read all versions with ``valid_from`` and ``valid_to``, which is null for a recording's current version."""
        return self.table.read().select(
            *_KEY, *_DETAIL_COLUMNS, "valid_from", "valid_to"
        )

    def build(self, tracks: DataFrame) -> None:
        """Create the initial version of every stored track, unless the history already exists."""
        initial_values = {"version_no": F.lit(1), "valid_from": F.col(CREATED_AT)}
        initial_values |= dict.fromkeys(("valid_to", "offer_no"), F.lit(None))
        self.table.upsert(tracks.withColumns(initial_values), version=0)

    def merge(self, updates: DataFrame) -> None:
        """Create a version for each update that changes the track's metadata, in ``offer_no`` order.

        Updates with a null in a required column are skipped. Batches must arrive in ``offer_no`` order, but may
        overlap or be replayed.
        """
        with working_space(updates.sparkSession):
            updates = updates.dropna(subset=TRACKS.required).withColumnRenamed(
                "received_at", "valid_from"
            )
            current = self.table.read(
                matching=updates.select(*TRACKS.key).distinct()
            ).filter("valid_to IS NULL")
            current = materialize(current)
            last_applied = current.select(
                "recording_msid", F.col("offer_no").alias("applied_no")
            )
            pending = join_dimension(
                updates,
                last_applied,
                "recording_msid",
                spread_by="offer_no",
                how="left",
            )
            pending = pending.filter(
                "applied_no IS NULL OR offer_no > applied_no"
            ).drop("applied_no")
            versions = materialize(
                _versions(materialize(union_all([current.drop("valid_to"), pending])))
            )
            end_times = versions.select(
                "recording_msid", F.col("version_no") - 1, "valid_from"
            ).toDF(*_KEY, "valid_to")
            self.table.upsert(
                versions.join(end_times, _KEY, "left").filter(
                    "is_new OR valid_to IS NOT NULL"
                )
            )


def _versions(records: DataFrame) -> DataFrame:
    """Return the records that start a version, numbered consecutively from the existing ``version_no``."""
    is_new = F.isnull("version_no")
    slice_key = F.struct(
        is_new.alias("is_new"), F.shiftright("offer_no", _SLICE_BITS).alias("offers")
    )
    sliced = records.withColumns(
        {"is_new": is_new, "slice": slice_key, "details": F.struct(_DETAIL_COLUMNS)}
    )
    slice_window = Window.partitionBy("recording_msid", "slice").orderBy("offer_no")
    flagged = sliced.withColumn(
        "differs", F.col("details") != F.lag("details").over(slice_window)
    )

    sort_key = F.struct("offer_no")
    slices = flagged.groupBy("recording_msid", "slice").agg(
        F.min_by("details", sort_key).alias("first"),
        F.max_by("details", sort_key).alias("last"),
        (F.count_if("differs") + F.zeroifnull(F.max("version_no") - 1)).alias("inside"),
    )
    recording_window = Window.partitionBy("recording_msid").orderBy("slice")
    slices = slices.withColumn(
        "opens", ~F.col("first").eqNullSafe(F.lag("last").over(recording_window))
    )
    slices = slices.withColumn("opened", F.col("inside") + F.col("opens").cast("int"))
    slices = slices.select(
        "recording_msid",
        "slice",
        "opens",
        rows_before("opened", recording_window).alias("before"),
    )

    version_starts = flagged.join(slices, ["recording_msid", "slice"]).filter(
        F.coalesce("differs", "opens")
    )
    version_no = F.coalesce(
        "version_no", F.col("before") + F.row_number().over(slice_window)
    )
    return version_starts.withColumn("version_no", version_no).select(
        *records.columns, "is_new"
    )
