"""Delete the listens of users who requested erasure."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.files import Location, finish_replacements, move_stale_outputs, publish
from playstats.ingest.events import EVENT
from playstats.model import LISTENS, TEXT
from playstats.operators.joins import join_dimension
from playstats.operators.keys import prefilter_by_keys
from playstats.operators.nested import extract_field, with_lossless_variants
from playstats.scratch import materialize, transient
from playstats.sources.monthly import MONTH_COLUMN, rewrite_months
from playstats.sources.store import QUARANTINE, STAGING, Store

# Matches the user name in a raw JSON line, which may be truncated or single-quoted.
_USER_NAME_PATTERN = (
    r"""["']user_name["']\s*:\s*("(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
)


@transient
def erase_users(
    spark: SparkSession, store_location: str, requests: DataFrame, retired_location: str
) -> DataFrame:
    """Delete all listens for the ``user_name`` values in ``requests``. Null and unknown names are ignored.

    Only the affected month partitions are rewritten, along with any staged deliveries and quarantined data that
    reference the users. Afterwards, no file in the store contains an erased listen: all superseded files, including
    those from earlier compactions, are moved to ``retired_location`` on the same file system. The library never
    physically deletes stored data, so erasure is complete only once an operator has deleted that directory.

    Returns ``rows_erased`` and ``users_erased`` for each rewritten ``listen_month``.
    """
    store = Store(spark, store_location)
    retired = Location(spark, retired_location)
    store.create()
    users = materialize(requests.select("user_name").dropna().distinct())
    user_counts = (
        prefilter_by_keys(store.history(), users, ["user_name"])
        .groupBy(MONTH_COLUMN, "user_name")
        .count()
    )
    aggregates = F.sum("count").alias("rows_erased"), F.count("*").alias("users_erased")
    erased_counts = materialize(
        user_counts.join(users, "user_name").groupBy(MONTH_COLUMN).agg(*aggregates)
    )
    if months := [month for (month,) in erased_counts.select(MONTH_COLUMN).collect()]:
        retained = join_dimension(
            store.history(months),
            users,
            "user_name",
            spread_by="listened_at",
            how="left_anti",
        )
        rewrite_months(retained, store.folder(LISTENS), months)

    quarantine = store.location / QUARANTINE
    auxiliary_folders = [
        store.location / STAGING,
        *(quarantine / name for name in quarantine.names()),
    ]
    for folder in auxiliary_folders:
        finish_replacements(folder)
        for name in folder.names():
            _erase_users_from_table(folder, name, users)
    for folder in (store.location, store.folder(LISTENS), *auxiliary_folders):
        move_stale_outputs(folder, retired)
    return erased_counts


def _erase_users_from_table(
    folder: Location, table_name: str, users: DataFrame
) -> None:
    df = folder.spark.read.parquet((folder / table_name).path)
    with_owner = df.withColumn("_owner", _owner(df))
    owners = users.toDF("_owner")
    if (
        not prefilter_by_keys(with_owner, owners, ["_owner"])
        .select("_owner")
        .distinct()
        .join(owners, "_owner")
        .isEmpty()
    ):
        with_content = with_owner.withColumn(
            "_content", F.to_json(F.struct(df.columns))
        )
        retained = join_dimension(
            with_content, owners, "_owner", spread_by="_content", how="left_anti"
        ).select(df.columns)
        publish(folder, table_name, with_lossless_variants(retained).write.parquet)


def _owner(df: DataFrame) -> Column:
    if EVENT in df.columns:
        return extract_field(df, f"{EVENT}.user_name", TEXT)
    if "line" in df.columns:
        quoted_name = F.regexp_extract("line", _USER_NAME_PATTERN, 1)
        return F.get(
            F.from_json(F.concat(F.lit("["), quoted_name, F.lit("]")), "array<string>"),
            0,
        )
    return F.col("user_name") if "user_name" in df.columns else F.lit(None).cast(TEXT)
