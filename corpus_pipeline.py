"""From raw documents to training tokens, in five stages.

Each stage is a function ``(spark, docs, tables_dir)``. Its result is written as Parquet and
read again as the next stage's input, so that a stage can be repeated alone. All stages but
the last return documents with the columns they came with.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.bpe import encode_texts, load_tokenizer
from keelson.llm.decontamination import find_items
from keelson.llm.language import UNDETERMINED, identify_language, language_profiles
from keelson.llm.quality import fit_ratios, judge_documents
from keelson.llm.queries import tokenizer_file, trusted_documents
from keelson.llm.set_join import link_documents
from keelson.sources import new_table_path, read_table, write_table

MIN_LANGUAGE_SCORE = 0.2


def passing(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: Column) -> DataFrame:
    """The documents whose judgement meets ``condition``, with the columns they came with.

    ``judge`` adds columns to a table of ids and texts. All other columns pass it packed into one,
    so that none is mistaken for a judgement.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(*others).alias("_others")) if others else docs
    return judge(packed).filter(condition).select(*[F.col(f"_others.{c}") if c in others else c for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and texts that resemble none of the languages in the corpus."""
    profiles = language_profiles(docs)
    return passing(docs, lambda texts: identify_language(texts, profiles),
                   (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that fail the quality rules."""
    ratios = fit_ratios(docs, trusted_documents(spark, tables_dir))
    return passing(docs, lambda texts: judge_documents(texts, ratios), F.col("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents linked by 5-word n-grams with a similarity of 0.8 or more, keep the one with the smallest id."""
    repeats = link_documents(docs, size=5, threshold_percent=80).filter("doc_id <> component_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = find_items(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the remaining documents and their number, in place of their texts and of columns so named."""
    definition = load_tokenizer(tokenizer_file("byte_bpe_multi_50k.tiktoken", os.environ.get("TOKENIZER_DIR")))
    return encode_texts(docs.drop("token_ids", "n_tokens"), definition).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language identification", keep_known_languages),
    ("quality rules", keep_good_texts),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), new_table_path(spark, name.replace(" ", "_")))
    return docs
