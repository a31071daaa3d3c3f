"""The text operators applied to the tables of a data folder, one job each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm import (
    decontamination, language, lexical_search, minhash, near_duplicates, packing, page_text, personal_data, quality, secret_scan,
    token_counts, toxicity,
)
from telemetra.workspace import read_table

TOXIC_FROM = 0.3


def _remainder(doc_id: str, parts: int) -> Column:
    """A fixed split of documents by the checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts, F.lit(0))


def packing_vocabulary(folder: str | None = None) -> packing.Vocabulary:
    """The byte-level BPE vocabulary that documents are packed with, from the folder that ``TOKENIZER_DIR`` names by default."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return packing.read_vocabulary(*[os.path.join(folder, f"byte_bpe_50k.{kind}") for kind in ("tiktoken", "json")])


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from four fifths of the labelled ones; the rest shows the accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _remainder("doc_id", 5) == 0
    model = language.fit_languages(docs.filter(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language.predict_languages(rows, model).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose fingerprints differ in at most two bits."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of every web page."""
    return page_text.article_report(read_table(spark, data_dir, "pages"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials found in every document; the digest covers the three basic kinds."""
    found = secret_scan.secrets_report(read_table(spark, data_dir, "documents"))
    kinds = [r.kind for r in secret_scan.RULES]
    basic = F.filter("spans", lambda s: s["kind"] <= kinds.index("hex"))
    return found.select(
        "doc_id",
        *[_count_kind("spans", kinds.index(k)).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(secret_scan.span_list(basic), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("spans")).alias("spans"),
    )


def _count_kind(spans: str, number: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == number)).cast("bigint")


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of every document repeats benchmark passages."""
    docs, benchmark = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = decontamination.contamination_report(docs, benchmark)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packing.pack(read_table(spark, data_dir, "documents"), packing_vocabulary())


def score_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from three quarters of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = _remainder("doc_id", 4) == 2
    model = toxicity.fit_toxicity(toxicity.labelled_texts(docs, labels.filter(~held_out)))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    scored = toxicity.score_toxicity(rows, model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's tokens under the pieces and scores of a public vocabulary."""
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.token_report(read_table(spark, data_dir, "documents"), vocabulary)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the personal data found in every document and the words that would reveal it."""
    found = personal_data.personal_data_report(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *[_count_kind("spans", n).alias(f"n_{kind}") for n, kind in enumerate(personal_data.PATTERNS)],
        F.sha2(personal_data.span_list(F.col("spans")), 256).alias("base_sha256"),
        personal_data.span_list(F.col("all_spans")).alias("spans"),
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and say whether the quality rules keep it."""
    return quality.quality_report(read_table(spark, data_dir, "documents"))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 50 best documents for the text of every benchmark item."""
    found = lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("query_id", "item_id")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least four fifths of their four-word shingles."""
    return minhash.near_duplicate_sets(read_table(spark, data_dir, "documents"))
