"""Turn raw documents into a clean, encoded training corpus.

Documents of poor quality go first, then exact copies, then all but one of each
group of near copies, then documents that hold benchmark passages; what is left
is encoded into SentencePiece ids. Each stage's result is written as Parquet
before the next one reads it, so a stage starts from files and survives lost
executors.

    python -c "import corpus_pipeline, loadscope.session as s; corpus_pipeline.run(s.build_session(), '/path/to/tables').show()"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadscope.llm.benchmark_overlap import drop_contaminated
from loadscope.llm.exact_copies import drop_copies
from loadscope.llm.near_copies import drop_near_copies
from loadscope.llm.pieces import encode_documents
from loadscope.llm.quality import drop_poor
from loadscope.llm.storage import saved


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier doesn't reject; it learns from the labels table."""
    return drop_poor(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each group of near copies."""
    return drop_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the piece ids of their texts."""
    return encode_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
