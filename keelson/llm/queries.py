"""The operators of this package applied to whole tables: one function ``(spark, tables_dir)`` each.

Tokenizer files are looked for in ``tokenizer_dir``, by default the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.bpe import decode_tokens, encode_texts, load_tokenizer
from keelson.llm.collocations import mine_collocations
from keelson.llm.decontamination import find_items
from keelson.llm.hard_negatives import mine_hard_negatives
from keelson.llm.language import identify_language, language_profiles
from keelson.llm.license_scan import scan_licenses
from keelson.llm.quality import fit_ratios, judge_documents
from keelson.llm.set_join import link_documents
from keelson.llm.sharding import assign_shards
from keelson.llm.similarity_sketch import remove_near_copies
from keelson.llm.token_files import read_manifest, read_token_files, write_token_files
from keelson.llm.word_pieces import byte_level_counter, count_tokens
from keelson.sources import new_table_path, read_table


def tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def find_license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in documents, to decide which texts may be used: one row per notice."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of each document: 4-word n-grams, Jaccard similarity 0.85 or more."""
    return link_documents(read_table(spark, tables_dir, "documents"), size=4, threshold_percent=85)


def export_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files for training loaders, and list them as read from the files."""
    definition = load_tokenizer(tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    folder = new_table_path(spark, "token_files")
    write_token_files(read_table(spark, tables_dir, "documents"), definition, folder, end_id=0)
    return read_token_files(read_manifest(spark, folder))


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that people marked as good and not toxic."""
    return read_table(spark, tables_dir, "labels").filter("quality = 1 AND toxic = 0").select("doc_id")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and the verdict on every document, without its text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ratios = fit_ratios(docs, trusted_documents(spark, tables_dir))
    return judge_documents(docs, ratios).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the four fifths of them that aren't held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    profiles = language_profiles(docs.filter("NOT held_out"))
    return identify_language(docs.select("doc_id", "held_out", "text"), profiles).drop("text")


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Shard and place of every document, with its size in bytes and a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return assign_shards(docs, shards)


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, with the number of edited words."""
    return find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text they decode to."""
    definition = load_tokenizer(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = decode_tokens(encode_texts(docs, definition), definition)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The number of words and word pieces of every document, for token budgets."""
    counter = byte_level_counter(load_tokenizer(tokenizer_file("byte_bpe_50k.json", tokenizer_dir)))
    return count_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"), counter)


def remove_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of near copies stays: 4-word n-grams, Jaccard similarity 0.8 or more."""
    return remove_near_copies(read_table(spark, tables_dir, "documents"), size=4, threshold_percent=80)


def find_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh has a wrong label, as real labels do."""
    vectors = read_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)


def find_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return mine_collocations(read_table(spark, tables_dir, "documents"))
