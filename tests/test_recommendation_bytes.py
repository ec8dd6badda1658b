"""Test the bytes shuffled and written by recommendations, using synthetic listens whose long keys dominate the size."""

from playstats.learning.recommendations import recommend
from tests.support import counting_bytes

LISTENS = 20_000
TRACKS = 1000
USERS = 40
KEY_BYTES = 512


def listens_with_long_keys(spark):
    key_expr = " || ".join(
        f"sha2(concat({i}, pmod(xxhash64(id), {TRACKS})), 512)"
        for i in range(KEY_BYTES // 128)
    )
    return spark.range(0, LISTENS, numPartitions=1).selectExpr(
        f"string(id % {USERS}) AS user_name",
        f"{key_expr} AS recording_msid",
        "timestamp_ntz '2019-01-01' + make_dt_interval(0, 0, int(id * 8)) AS listened_at",
    )


def test_recommend_io_is_under_one_key_per_listen(spark, tmp_path):
    with counting_bytes(spark, tmp_path) as metrics:
        assert recommend(listens_with_long_keys(spark)).count() == 10 * USERS
    assert 0 < metrics["moved"] < LISTENS * KEY_BYTES
