"""Inserts and merges from feeds, enforcing primary key, foreign key and not-null constraints."""

from datetime import datetime
from functools import partial, reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.ingest.events import MISSING_REQUIRED
from playstats.model import TRACKS, Table
from playstats.operators.joins import join_dimension
from playstats.operators.keys import flag_present
from playstats.scratch import materialize, transient
from playstats.session import run_concurrently
from playstats.sources.store import Store

INSERTED = "inserted"
DUPLICATE = "duplicate"
ALREADY_STORED = "already_stored"

# Optional track columns that can be backfilled from later records.
MERGEABLE = (
    "recording_mbid",
    "release_group_mbid",
    "isrc",
    "spotify_id",
    "tracknumber",
    "track_mbid",
)


@transient
def with_outcomes(
    offers: DataFrame, store: Store, table: Table, number: str
) -> DataFrame:
    """Label each distinct candidate row with the ``outcome`` that inserting it would have.

    Outcomes are checked in order: ``missing_required``, ``already_stored``, ``unknown_<parent>`` for each
    foreign key, then ``inserted`` for the lowest ``number`` per key and ``duplicate`` for the rest. A rejected
    row therefore never blocks a later one. Rows with the same sequence ``number`` must be exact duplicates.
    """
    flagged_df = flag_present(
        offers.distinct(), store.keys_near(table, offers), table.key, "_is_stored"
    )
    is_incomplete = reduce(or_, [F.col(name).isNull() for name in table.required])
    rejection = F.when(is_incomplete, MISSING_REQUIRED).when(
        F.col("_is_stored"), ALREADY_STORED
    )
    for parent in table.parents:
        parent_flag = f"_has_{parent.entity}"
        parent_keys_df = store.keys_near(parent, offers).withColumn(
            parent_flag, F.lit(True)
        )
        flagged_df = join_dimension(
            flagged_df, parent_keys_df, *parent.key, spread_by=number, how="left"
        )
        rejection = rejection.when(
            F.col(*parent.key).isNotNull() & F.isnull(parent_flag),
            f"unknown_{parent.entity}",
        )
    flagged_df = materialize(
        flagged_df.select(*offers.columns, rejection.alias("_refusal"))
    )

    first_valid_df = (
        flagged_df.filter(F.col("_refusal").isNull())
        .groupBy(*table.key)
        .agg(F.min(number).alias(number))
    )
    outcome = F.coalesce(
        "_refusal", F.when(F.col("_is_first"), INSERTED).otherwise(DUPLICATE)
    )
    return flag_present(flagged_df, first_valid_df, [number], "_is_first").select(
        *offers.columns, outcome.alias("outcome")
    )


def insert_if_absent(
    store: Store, table: Table, offers: DataFrame, number: str, load_time: datetime
) -> DataFrame:
    """Insert candidate rows, and return each with its outcome from ``with_outcomes``.

    Existing keys are skipped. Rows that violate a constraint go to the quarantine table named after ``table``.
    """
    outcomes_df = with_outcomes(offers, store, table, number)
    new_df = outcomes_df.filter(F.col("outcome") == INSERTED)
    rejected_df = outcomes_df.filter(
        ~F.col("outcome").isin(INSERTED, DUPLICATE, ALREADY_STORED)
    )
    run_concurrently(
        store.spark,
        [
            partial(store.append_new, table, new_df, load_time),
            partial(store.quarantine, table.name, rejected_df),
        ],
    )
    return outcomes_df


def merge_missing_track_fields(tracks_df: DataFrame, offers: DataFrame) -> DataFrame:
    """Backfill null track fields from candidate rows, and return the full changed rows with their ``filled_count``.

    Each null field gets the first non-empty candidate value. Existing values are never overwritten.
    """

    def first_non_empty(name: str) -> Column:
        has_value = F.col(name).cast("string") != ""
        return F.min_by(name, F.when(has_value, F.col("offer_no"))).alias(name)

    updates_df = offers.groupBy("recording_msid").agg(
        F.struct(*map(first_non_empty, MERGEABLE)).alias("offered")
    )
    filled_flags = [
        (F.col(name).isNull() & F.col("offered")[name].isNotNull()).cast("int")
        for name in MERGEABLE
    ]
    merged_columns = {
        name: F.coalesce(name, F.col("offered")[name]) for name in MERGEABLE
    }
    return (
        tracks_df.join(updates_df, "recording_msid")
        .withColumns({**merged_columns, "filled_count": reduce(add, filled_flags)})
        .filter(F.col("filled_count") > 0)
        .drop("offered")
    )


def fill_track_gaps(store: Store, offers: DataFrame) -> DataFrame:
    """Backfill null columns in the stored tracks table from candidate rows, and return the changed rows."""
    changed_df = materialize(merge_missing_track_fields(store.read(TRACKS), offers))
    if not changed_df.isEmpty():
        store.update(TRACKS, changed_df.drop("filled_count"))
    return changed_df
