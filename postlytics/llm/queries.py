"""Jobs that apply the operators to a folder of tables; each takes (spark, tables_dir)."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm import bpe, ngram_join, quality, repeats, token_file, toxicity
from postlytics.llm.credentials import PATTERNS, find_credentials, learn_formats
from postlytics.llm.decontaminate import find_benchmark_items
from postlytics.llm.periodic_runs import collapse_runs
from postlytics.llm.samples import labelled_sample, score_documents
from postlytics.sources.tables import read_table
from postlytics.sources.workspace import run_dir

#: Labelled documents that a classifier learns from at most, and the longest of them in code points.
QUALITY_SAMPLE, TOXICITY_SAMPLE, LONGEST_SAMPLE = 2_500, 5_000, 32_000


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _scored(documents: DataFrame, model: object, held_out: F.Column, threshold: float) -> DataFrame:
    return score_documents(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out of training."""
    documents, fold = read_table(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3
    sample = labelled_sample(documents, read_table(spark, tables_dir, "labels"), "quality", fold != 1, QUALITY_SAMPLE, LONGEST_SAMPLE)
    model = quality.fit(sample["text"], sample["label"].to_numpy())
    return _scored(documents, model, F.coalesce(fold == 1, F.lit(False)), 0.5)


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """The classifier learned from three quarters of the labels."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    sample = labelled_sample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"),
                             "toxic", fold != 2, TOXICITY_SAMPLE, LONGEST_SAMPLE)
    return toxicity.fit(sample["text"], sample["label"].to_numpy())


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return _scored(read_table(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir),
                   F.coalesce(held_out, F.lit(False)), 0.3)


def token_ids_by_document(spark: SparkSession, tables_dir: str, end_id: int = 2) -> DataFrame:
    """Writes the corpus as token blocks and reads every document's place, id count and checksum back from them."""
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    path = run_dir(spark, "token-blocks")
    token_file.write_token_blocks(read_table(spark, tables_dir, "documents"), tokenizer_json, end_id, path)
    return token_file.read_token_blocks(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def encoding_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes every document by merge ranks, decodes the ids again, and returns digests of both."""
    ranks = bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    encoded = bpe.encode_documents(read_table(spark, tables_dir, "documents"), ranks)
    return bpe.decode_documents(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and link count of every document."""
    return ngram_join.similar_documents(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and their similarity."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str, length: int = 100) -> DataFrame:
    """How many bytes of every document repeat an earlier passage, and a digest of what remains."""
    return repeats.remove_repeats(read_table(spark, tables_dir, "documents"), length).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Number of periodic word runs of every document, its longest run, and digests of all runs and of the collapsed text."""
    found = collapse_runs(documents)
    # the greatest length wins, then the smallest start, then the smallest period
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("back"),
                                                                   (-run["period"]).alias("short"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.back")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.short")).alias("period"), F.floor(1000 * F.col("longest.length") / -F.col("longest.short")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def credential_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds credentials: counts and a digest of those found by pattern, and all spans, learned formats included."""
    documents = read_table(spark, tables_dir, "documents")

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_credentials(documents, learn_formats(documents)).withColumn("base", F.filter("spans", lambda span: ~span["learned"]))
    counts = [count(kind) for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
