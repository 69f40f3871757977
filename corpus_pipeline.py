"""From raw documents to packed training sequences.

``STAGES`` are applied one after the other. Each stage is written before the
next one starts, so a lost executor never costs more than the running stage.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import decontamination, jaccard_join, language, line_dedup, packing
from tally.llm.queries import tokenizer_file
from tally.llm.staging import keep, only_keys
from tally.operators.relational import keep_rows
from tally.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in one of the corpus's languages. Those go that have
    no letter or, with enough letters to tell, resemble no language."""
    found = language.identify_language(docs, language.learn_profiles(docs))
    letters = F.length(F.regexp_replace("text", r"\P{L}", ""))
    strange = (F.col("lang_pred") == language.UNKNOWN) | ((F.col("score") < 0.1) & (letters > 300))
    return found.where(~strange).select(docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that earlier ones have. A document that
    only had such lines goes."""
    found = line_dedup.remove_repeated_lines(docs)
    # a plain filter on the new texts would make each of them twice, in twice as many Python processes
    return keep_rows(found, [*docs.columns, "n_removed"],
                     lambda row: (row["n_removed"] == 0) | (F.trim(row["text"]) != "")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of similar ones."""
    found = keep(jaccard_join.similar_documents(docs), "similar")
    others = found.where("component_id <> doc_id").select("doc_id").distinct()
    return only_keys(docs, others, "doc_id", without=True)


def not_in_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = decontamination.find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    hit = keep(found.where("n_hit > 0 AND doc_id IS NOT NULL").select("doc_id").distinct(), "contaminated")
    return only_keys(docs, hit, "doc_id", without=True)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near_duplicates", one_of_each_group),
    ("benchmark", not_in_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name)
    return docs
