"""Corpus preparation: from raw documents to packed training sequences.

`STAGES` lists the steps in order.  Each takes the documents that the step
before kept and returns documents again, the last one packed token pieces.
`run` writes every step's result to the session's shared folder, so a step
starts from files and can be repeated on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import compression_quality, grouped_packing, perplexity, shared_passages, simhash
from chainlens.llm.corpus import written
from chainlens.llm.tokens import tokenizer_file
from chainlens.session import load_table


READ = ("doc_id", "text", "lang")  # what the operators read; other columns travel along unseen


def set_aside(docs: DataFrame) -> DataFrame:
    """Move the columns that no operator reads into one, so that their names cannot clash with results."""
    others = [c for c in docs.columns if c not in READ]
    return docs.select(*(c for c in docs.columns if c in READ), F.struct(*others or [F.lit(0)]).alias("others"))


def restored(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of `like` again."""
    return docs.select(*(F.col(c) if c in READ else F.col("others")[c].alias(c) for c in like.columns))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier scores below its threshold."""
    labels = load_table(spark, sf_dir, "labels")
    model = compression_quality.fit(load_table(spark, sf_dir, "documents"), labels, F.lit(True))
    return restored(compression_quality.score(set_aside(docs), model).filter("predicted = 1"), docs)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the counting rules or leave their language's perplexity band."""
    return restored(perplexity.judge(set_aside(docs)).filter("kept"), docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group: the one with the least id, or without any id the least text hash."""
    # Ids can be missing or shared by different texts, so a row is known by its id and text.
    keyed = docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text")))
    groups = simhash.group(keyed.select(F.col("_key").alias("doc_id"), "text"))
    first = groups.select(F.col("component_id").alias("_key")).distinct()
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def shared_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages that still occur more than once out of the texts."""
    cleaned = restored(shared_passages.remove_repeats(set_aside(docs)), docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining texts into sequences of 2048 tokens."""
    return grouped_packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", shared_text),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
