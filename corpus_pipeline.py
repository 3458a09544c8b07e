"""Prepare a text corpus for training: stages that each read all that the stage before has kept.

``documents`` loses toxic texts, exact copies and near duplicates, then the passages
that it shares with the benchmark; the last stage encodes what remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.llm.decontamination import cut_benchmark_passages
from starload.llm.exact_dedup import drop_exact_copies
from starload.llm.piece_codec import token_counts
from starload.llm.shingle_join import drop_near_duplicates
from starload.llm.text import table
from starload.llm.toxicity import drop_toxic
from starload.session import fresh_dir


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("tokens", token_counts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is stored and read again, so a lost executor repeats one stage at most."""
    docs, work = table(spark, folder, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
