"""Audit metrics for a delivery: per-file counts and a comparison of the main and bulk loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.functions.numbers import or_zero
from playstats.ingest.events import (
    EVENT,
    KEYS,
    bulk_events,
    clean,
    has_required_fields,
    rejection_reason,
    validate_lines,
)
from playstats.ingest.loaders import BULK_TABLES
from playstats.model import LISTENS, TRACKS, Table
from playstats.operators.frames import union_all
from playstats.operators.keys import first_per_key, drop_orphans
from playstats.scratch import materialize, transient
from playstats.sources.event_files import POSITION
from playstats.sources.history import prefilter_history


@transient
def counts_per_file(lines: DataFrame, listens: DataFrame) -> DataFrame:
    """Count, per file, the lines that pass each validation step of the main load and the resulting new listens.

    A duplicated listen is attributed to the file containing its first occurrence.
    """
    records_df = validate_lines(lines).withColumns(
        {
            "is_object": F.col(EVENT).isNotNull(),
            "is_keyed": F.col("recording_msid").isNotNull(),
            "is_record": has_required_fields(),
            "is_accepted": F.col("reason").isNull(),
        }
    )
    steps = ("object", "keyed", "record", "accepted")
    columns = [POSITION, "file_name", *LISTENS.key]
    validated_df = clean(records_df, keep_upper_case_mbids=True).select(
        *columns, *[f"is_{step}" for step in steps]
    )
    validated_df = materialize(validated_df)

    accepted_df = validated_df.filter("is_accepted").select(columns)
    new_counts_df = (
        first_per_key(accepted_df, LISTENS.key, POSITION)
        .join(prefilter_history(listens, accepted_df), list(LISTENS.key), "left_anti")
        .groupBy("file_name")
        .agg(F.count("*").alias("new_listen_count"))
    )
    funnel_df = validated_df.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        *[F.count_if(f"is_{step}").alias(f"{step}_count") for step in steps],
    )
    return funnel_df.join(new_counts_df, "file_name", "left").select(
        *funnel_df.columns, or_zero("new_listen_count")
    )


@transient
def compare_rules(nested: DataFrame) -> DataFrame:
    """Count, per table, the keys that the main and bulk loads would insert into an empty store.

    The bulk load inserts a superset of the main load's keys. ``only_bulk`` counts the additional keys, and
    ``other_winner`` counts shared keys that it populates from an earlier event rejected by the main load.
    """
    events_df = bulk_events(nested).withColumn(
        "is_accepted", rejection_reason().isNull()
    )
    events_df = materialize(
        events_df.select(POSITION, "is_accepted", "user_name", "listened_at", *KEYS)
    )
    track_events_df = events_df.dropna(subset=["recording_msid", "artist_msid"])

    def compare_table(table: Table) -> DataFrame:
        candidates_df = (track_events_df if table is TRACKS else events_df).dropna(
            subset=table.key
        )
        if table is LISTENS:
            track_keys_df = track_events_df.select("recording_msid").distinct()
            candidates_df = drop_orphans(
                candidates_df, track_keys_df, "recording_msid", spread_by=POSITION
            )
        first_positions_df = candidates_df.groupBy(*table.key).agg(
            F.min(POSITION).alias("bulk"),
            F.min(F.when(F.col("is_accepted"), F.col(POSITION))).alias("full"),
        )
        return first_positions_df.select(
            F.lit(table.name).alias("table_name"),
            F.count("full").alias("rows_full"),
            F.count("bulk").alias("rows_bulk"),
            F.count_if(F.col("full").isNull()).alias("only_bulk"),
            F.count_if(F.col("full") != F.col("bulk")).alias("other_winner"),
        )

    return union_all(map(compare_table, BULK_TABLES))
