"""Quality measures against plain Python, and the verdicts on labelled documents."""

import re

from pyspark.sql import functions as F

from keelson.llm.quality import fit_ratios, judge_documents, measure_base

# Made-up texts: nothing, white space, repeats, symbols, characters outside the basic plane.
TEXTS = [None, "", " \n\t ", "one", "a b c d e", "a b c d e a b c d e", "x " * 40, "same line\nsame line\n\n \nother",
         "# 5 * 5 = $25 & more %\x0b|<b>", "é 😀 z\r\né 😀 z", "  no break space", "a b c d e f a b c d e f g a b c d e"]


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i:i + 5]), []).append(i)
    covered = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_base_measures_equal_plain_python(spark, tables_dir):
    own = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    given = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    for r in measure_base(own.union(given)).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(r.text), r.text


def test_verdicts_agree_with_labels(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    ratios = fit_ratios(docs, labels.filter("quality = 1 AND toxic = 0 AND doc_id % 2 = 0"))
    judged = judge_documents(docs, ratios).filter("NOT base_failed").join(labels.filter("doc_id % 2 = 1"), "doc_id")
    right = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")).alias("share")).collect()}
    assert right[1] >= 0.99 and right[0] >= 0.8


def test_without_trusted_documents_only_base_rules_decide(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k"), (2, None)], "doc_id long, text string")
    ratios = fit_ratios(docs, docs.filter("false"))
    assert {r.doc_id: r.kept for r in judge_documents(docs, ratios).collect()} == {1: True, 2: False}
    assert judge_documents(docs.filter("false"), ratios).count() == 0
