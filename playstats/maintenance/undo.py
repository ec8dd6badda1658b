"""Roll back a bad load from the store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.functions.times import in_date_range
from playstats.model import (
    ARTISTS,
    CREATED_AT,
    LISTENS,
    RELEASES,
    TABLES,
    TRACK_TAGS,
    TRACK_WORKS,
    TRACKS,
    WORKS,
    Table,
)
from playstats.operators.frames import union_all
from playstats.operators.keys import flag_present, prefilter_by_keys
from playstats.scratch import materialize, materialize_all, transient
from playstats.sources.store import Store


@transient
def undo_load(spark: SparkSession, store_location: str, load_date: date) -> DataFrame:
    """Delete the rows loaded on ``load_date``, except parent rows still referenced by other loads.

    A retained track keeps its tags and work links, as well as the artist, release and works it references. Returns
    every row of the load with its ``table_name``, key and ``outcome`` (``removed`` or ``kept``).
    """
    store = Store(spark, store_location)
    store.create()
    in_load = in_date_range(CREATED_AT, load_date, load_date)
    load_rows = dict(
        zip(
            TABLES,
            materialize_all(*(store.read(table).filter(in_load) for table in TABLES)),
        )
    )
    other_rows = {table: store.read(table).filter(~in_load) for table in TABLES}

    def flag_referenced(
        table: Table, key: tuple[str], *referencing_dfs: DataFrame
    ) -> DataFrame:
        references = prefilter_by_keys(
            union_all(df.select(*key) for df in referencing_dfs), load_rows[table], key
        )
        return materialize(
            flag_present(load_rows[table], references.distinct(), key, "is_kept")
        )

    flagged = {LISTENS: load_rows[LISTENS].withColumn("is_kept", F.lit(False))}
    flagged[TRACKS] = flag_referenced(
        TRACKS,
        TRACKS.key,
        other_rows[LISTENS],
        other_rows[TRACK_TAGS],
        other_rows[TRACK_WORKS],
    )
    for link_table in (TRACK_TAGS, TRACK_WORKS):
        flagged[link_table] = flag_referenced(
            link_table, TRACKS.key, flagged[TRACKS].filter("is_kept")
        )
    for parent, child in ((ARTISTS, TRACKS), (RELEASES, TRACKS), (WORKS, TRACK_WORKS)):
        flagged[parent] = flag_referenced(
            parent, parent.key, other_rows[child], flagged[child].filter("is_kept")
        )

    for table in reversed(TABLES):
        store.rewrite(table, removed=flagged[table].filter("NOT is_kept"))
    return union_all(_format_outcomes(table, flagged[table]) for table in TABLES)


def _format_outcomes(table: Table, flagged: DataFrame) -> DataFrame:
    key_id, key_text, key_time = [
        *sorted(table.key, key=lambda name: name != "recording_msid"),
        None,
        None,
    ][:3]
    return flagged.select(
        F.lit(table.name).alias("table_name"),
        F.col(key_id).alias("key_id"),
        (F.col(key_text) if key_text else F.lit(None)).alias("key_text"),
        (F.col(key_time) if key_time else F.lit(None)).alias("key_time"),
        F.when(F.col("is_kept"), "kept").otherwise("removed").alias("outcome"),
    )
