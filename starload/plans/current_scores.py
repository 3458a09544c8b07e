"""The stored table of current scores, which loads merge into and withdraw from."""

from __future__ import annotations

from pyspark.sql import SparkSession

from starload.operators.incremental import last_per_key
from starload.operators.versions import merge_into
from starload.plans import athletics as A
from starload.plans.deliveries import candidate_lines, latest_line_scores, main_lines, sent_lines, updated_scores
from starload.session import fresh_dir

CURRENT_BUCKETS = 16


def store_current_scores(spark: SparkSession, folder: str) -> str:
    """Merge the main file, then all deliveries, into a new stored current-score table; returns its folder.

    The main file's lines are one per team already, so only delivered lines are moved to choose each team's last.
    """
    path = fresh_dir(spark, "current_scores")
    sent = candidate_lines(sent_lines(spark, folder), last_per_key)
    for scores in (updated_scores(main_lines(spark, folder)), latest_line_scores(sent)):
        merge_into(spark, path, scores, A.TEAM_YEAR_KEY, CURRENT_BUCKETS)
    return path
