"""Jobs over the tables of a folder. Each applies one operator to a whole
table with the settings meant for production and returns a compact result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import (decontamination, fill_in_middle, html_text, jaccard_join, language, line_dedup, near_copies, neighbours,
                       packing, repeated_passages, source_audit, token_counts, toxicity)
from tally.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose runs of five words overlap by three quarters."""
    return jaccard_join.similar_documents(read_table(spark, tables_dir, "documents"), size=5, percent=75)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that earlier ones hold, equal or but for
    one word."""
    return line_dedup.remove_repeated_lines(read_table(spark, tables_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of every document repeat 50 or more bytes of an earlier
    one, and a digest of the others."""
    return (repeated_passages.remove_repeated(read_table(spark, tables_dir, "documents"), least=50)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document. Profiles come from three quarters
    of the documents; ``held_out`` marks the others."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", language.held_out(F.col("doc_id"), 4, 2))
    profiles = language.learn_profiles(docs.where("NOT held_out"))
    return language.identify_language(docs, profiles).select("doc_id", "held_out", "lang_pred", "score")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than
    a context of 4096 holds."""
    docs = read_table(spark, tables_dir, "documents")
    return (token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))
            .withColumn("over_limit", F.col("n_tokens") > 4096))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document. The model comes from four fifths of
    the labelled documents; ``held_out`` marks the others."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = language.held_out(F.col("doc_id"), 5, 0)
    model = toxicity.learn_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "score",
                                    (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in a passage of ten or more words of
    a benchmark item, and a digest of these items' ids."""
    found = decontamination.find_benchmark_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return (html_text.extract_text(read_table(spark, tables_dir, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def reordered_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut at two lines and reordered to train filling gaps:
    where it was cut, and digests of the output and of the text restored from it."""
    found = fill_in_middle.fill_in_middle(read_table(spark, tables_dir, "documents"), seed=7, percent=100, suffix_first=50)
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                        F.sha2(text.cast("binary"), 256).alias("restored_sha256"))


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose runs of three words overlap by 85 percent, and
    which document of each group to keep."""
    return near_copies.near_copies(read_table(spark, tables_dir, "documents"), size=3, percent=85)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the wording of each source differs from the other sources of its language, and by which terms."""
    return source_audit.audit_sources(read_table(spark, tables_dir, "documents"), least_docs=3, most_terms=200)
