"""From raw documents to training sequences, one written table per stage."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.llm.decontamination import find_benchmark_passages
from propensia.llm.language import accepted_documents, fit_language_model
from propensia.llm.line_chunks import remove_repeated_passages
from propensia.llm.near_duplicates import near_duplicate_groups
from propensia.llm.packing import VOCABULARY, pack_documents
from propensia.session import Scratch


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_finished: list[Scratch] = []       # intermediate tables of earlier stages


def stage(function: Stage) -> Stage:
    """A stage that first removes the intermediate tables of earlier ones, which ``docs``, once written, no longer reads."""
    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        read = docs.inputFiles()
        for scratch in [s for s in _finished if s.spark is spark and not any(s.folder in path for path in read)]:
            scratch.clear()
            _finished.remove(scratch)
        before = list(Scratch.opened)
        result = function(spark, docs, sf_dir)
        _finished.extend(s for s in Scratch.opened if s not in before)
        return result
    return run_stage


@stage
def recognised_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages that ``docs`` is labelled with."""
    return accepted_documents(docs, fit_language_model(docs))


@stage
def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document holds; drop documents of which nothing is left."""
    cleaned = remove_repeated_passages(docs)
    left = (F.col("removed_passages") == 0) | F.col("text").rlike(r"\S")
    cleaned = cleaned.where(left)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("removed_passages") == 0, F.col("n_chars")).otherwise(F.length("text")))
    return cleaned.select(*docs.columns)


@stage
def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    kept = near_duplicate_groups(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


@stage
def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    hit = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("n_hit > 0")
    return docs.join(hit.select("doc_id"), "doc_id", "left_anti")


@stage
def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens in sequences of power-of-two lengths, each from one document."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("language", recognised_languages),
    ("repeated passages", without_repeated_passages),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each is written and read again by the next."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, step in STAGES:
        docs = scratch.keep(step(spark, docs, sf_dir))
    return docs
