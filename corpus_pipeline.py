"""Cleaning a corpus for training: each stage takes the documents that the one before it kept.

``run(spark, data_dir)`` applies the stages to the folder's ``documents`` and returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerocast.llm.decontamination import drop_leaks
from aerocast.llm.near_duplicates import drop_near_duplicates
from aerocast.llm.packing import pack_corpus
from aerocast.llm.repeated_text import drop_repeated_text
from aerocast.llm.toxicity import drop_toxic
from aerocast.session import run_folder
from aerocast.sources.tables import read_table

STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", drop_repeated_text),
    ("benchmark_leaks", drop_leaks),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages. Each result is written below the shared folder and read back as the next one's input."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = run_folder(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
