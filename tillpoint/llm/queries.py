"""The operators applied to whole tables of a folder: one function of (spark, folder) each."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm import (
    bpe,
    chat,
    conversation_trie,
    decontaminate,
    divergence,
    language,
    language_model,
    licenses,
    quality,
    simhash,
    suffix_dedup,
    topk,
    word_dedup,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(file: str) -> str:
    """A vocabulary file of the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, per document."""
    spec = vocabulary("word_bpe_49k.json")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    coded = bpe.decode(bpe.encode(docs, spec).select("doc_id", "n_tokens", "token_ids"), spec)
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside a benchmark passage, and the items they come from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, table(spark, folder, "benchmark"))
    items = F.array_sort(F.transform("hit_items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "hit_spans",
    )


def formatted_chats(log: DataFrame) -> DataFrame:
    """Digests of every conversation of an event log, read back from its formatted text."""
    read = chat.read_back(chat.format_conversations(log))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others, over components in steps of 1/256."""
    rows = table(spark, folder, "embeddings").where(
        "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    )
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = rows.select(F.col("vec_id").alias("id"), steps.alias("components"))
    found = topk.top_k(vectors, vectors.where("id % 50 = 0"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fixed quarter of the documents is held out of the learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    content = language.learn(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), content)
    return found.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document, with a score for how explicit they are."""
    found = licenses.scan(table(spark, folder, "documents").select("doc_id", "text"))
    starts = F.transform("phrases", lambda p: p["start"])
    base = F.array_distinct(F.transform("phrases", lambda p: p["label"]))
    every = F.array_union(base, F.transform("notices", lambda p: p["label"]))
    strongest = F.coalesce(F.array_max(F.transform("notices", lambda p: p["priority"])), F.lit(0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        (F.greatest(strongest, F.least(F.size("phrases"), F.lit(1))) / 3).alias("score"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document of its near-duplicate group."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a classifier that learned from heuristics on the same table."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return quality.classify(docs, quality.learn(docs)).select("doc_id", F.col("quality").alias("score"), "keep")


def repeated_word_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document before and after repeated passages are taken out, with a digest of the rest."""
    found = word_dedup.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document before and after strings of earlier documents are taken out, with a digest of the rest."""
    found = suffix_dedup.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


#: Conversation ids that are joined to one string at a time.
IDS_PER_PIECE_BITS = 12


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node over its pieces, which come one after the other; only its state is held."""
    node, state = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, state.hexdigest())], names=["a", "b", "ends_sha256"])

    for batch in batches:
        for a, b, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (a, b) == node:
                state.update(b",")
            else:
                if node:
                    yield row()
                node, state = (a, b), hashlib.sha256()
            state.update(ids.encode())
    if node:
        yield row()


def shared_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Nodes of the prefix tree of all conversations, with a digest of the ids that end at each."""
    trie = conversation_trie.build(turns, conversations)
    piece = F.shiftright("conv_id", IDS_PER_PIECE_BITS).alias("piece")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = trie.ends.groupBy("node", piece).agg(ids.alias("ids")).select("node.a", "node.b", "piece", "ids")
    in_order = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece").select("a", "b", "ids")
    digests = in_order.mapInArrow(_digest, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")
    found = trie.nodes.join(digests, "node", "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that stand out in each source."""
    return divergence.audit(table(spark, folder, "documents"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a fixed tenth of the documents is held out of the learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
    found = language_model.score(docs, ~F.col("held_out"))
    return found.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
