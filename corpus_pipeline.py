"""Cleans a corpus and turns it into token ids, stage by stage.

Run it on a folder that holds ``documents`` and ``benchmark`` tables::

    corpus_pipeline.run(spark, "/data/corpus").write.parquet("/data/tokens")

Every stage takes the documents that the one before has kept and is written out before the next
one begins, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corbel.llm import byte_bpe, decontamination, language, line_dedup, similar_documents
from corbel.session import fresh_path
from corbel.sources.tables import read_table

STAGES = [
    ("language", language.in_known_languages),
    ("repeated lines", line_dedup.with_fresh_lines),
    ("near duplicates", similar_documents.one_per_group),
    ("benchmark passages", decontamination.without_benchmark_passages),
    ("token ids", byte_bpe.tokenized),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The documents that all stages keep, with their ``token_ids``."""
    documents = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, documents, root).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
