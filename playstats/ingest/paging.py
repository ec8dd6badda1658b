"""Paginate a delivery's tracks in key order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.operators.keys import first_per_key
from playstats.operators.numbering import number_rows
from playstats.sources.event_files import POSITION


def paginate_tracks(events: DataFrame, page_size: int = 10_000) -> DataFrame:
    """Return the distinct recordings in cleaned events with their first-seen name, ``row_offset`` and ``page_no``.

    Rows are sorted once for all pages, rather than once per page as with ``LIMIT`` and ``OFFSET``.
    """
    candidates = events.select(POSITION, "recording_msid", "track_name").dropna(
        subset="recording_msid"
    )
    tracks = first_per_key(candidates, ["recording_msid"], POSITION).drop(POSITION)
    numbered = number_rows(tracks, ["recording_msid"], "row_offset")
    return numbered.withColumn("page_no", F.floor(F.col("row_offset") / page_size))


def fetch_page(paginated: DataFrame, offset: int, size: int) -> DataFrame:
    """Return up to ``size`` rows starting at ``offset``, ordered by ``row_offset``."""
    return paginated.filter(
        F.col("row_offset").between(offset, offset + size - 1)
    ).orderBy("row_offset")
