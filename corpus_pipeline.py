"""Prepare a table of documents for language-model training.

Five stages: texts of poor quality go, one document of each near-duplicate
group stays, strings that earlier documents already have are cut out, documents
that hold benchmark passages go, and what is left is tokenised. Each stage
takes the session, the documents and the folder of tables, and returns a
DataFrame; all but the last return the documents' own columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm import bpe, decontaminate, quality, simhash, suffix_dedup
from tillpoint.llm.batches import written
from tillpoint.llm.queries import table, vocabulary


def beside(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``step``, which may add columns, and return the documents' own columns.

    All but ``doc_id`` and ``text`` have other names meanwhile, so that a column
    of the documents is never replaced by an added one of the same name.
    """
    names = {c: c if c in ("doc_id", "text") else f"__own_{i}__" for i, c in enumerate(docs.columns)}
    return step(docs.toDF(*names.values())).select(*(F.col(n).alias(c) for c, n in names.items()))


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that the quality classifier, fitted to these documents, rejects."""
    model = quality.learn(docs.select("text"))
    return beside(docs, lambda rows: quality.classify(rows, model).where("keep"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest id, or any if none has an id.

    Rows are numbered first, as ids may be missing or repeated; the numbers are
    written, so that they stay the same whenever the rows are read.
    """
    rows = written(docs.withColumn("__row__", F.monotonically_increasing_id()), "rows")
    groups = simhash.near_duplicates(rows, "__row__").select("__row__", "component_id")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row__")
    first = rows.select("__row__", "doc_id").join(groups, "__row__").groupBy("component_id").agg(F.min(place).alias("first"))
    return rows.join(first.select("first.__row__"), "__row__", "left_semi").select(*docs.columns)


def new_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out what a document with a smaller id already says; every document keeps its row."""
    cut = beside(docs, suffix_dedup.remove_repeats)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def unseen_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark question or answer."""
    return beside(docs, lambda rows: decontaminate.without_passages(rows, table(spark, folder, "benchmark")))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text they stand for."""
    spec = vocabulary("word_bpe_49k.json")
    coded = bpe.encode(docs, spec).select("doc_id", "lang", "source", "n_tokens", "token_ids")
    return bpe.decode(coded, spec)


STAGES = [
    ("quality", good_texts),
    ("near_duplicates", one_of_each),
    ("repeated_strings", new_strings),
    ("benchmark", unseen_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each result is written once and read by the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
