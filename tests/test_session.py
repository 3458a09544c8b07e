"""Size-checked broadcasts and the shared checkpoint folder."""

from __future__ import annotations

from starload.session import broadcast_if_small, broadcast_size, checkpoint_dir


def test_size_counts_text_bytes_and_nulls(spark):
    df = spark.createDataFrame([(1, "ab", None), (2, "é", "xyz"), (3, None, None)], "k bigint, a string, b string")
    rows, size = broadcast_size(df)
    # 3 rows of one fixed-width value (8 bytes) plus 16 per row, and 2 + 2 + 3 text bytes ("é" is 2 bytes).
    assert rows == 3 and size == 3 * (8 + 16) + 7


def test_broadcast_only_under_both_limits(spark):
    df = spark.range(100).selectExpr("id", "repeat('x', 100) AS pad")
    def hinted(frame):
        return "ResolvedHint" in frame._jdf.queryExecution().analyzed().toString()

    assert hinted(broadcast_if_small(df))
    assert not hinted(broadcast_if_small(df, byte_limit=1000))
    assert not hinted(broadcast_if_small(df, row_limit=99))


def test_checkpoint_folder_comes_from_the_session(spark):
    assert checkpoint_dir(spark).endswith("checkpoints")
