"""The corpus pipeline returns documents with their own columns, whatever these are called."""

import datetime as dt

import corpus_pipeline


def test_stages_keep_columns_that_are_named_like_measures(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").selectExpr(
        "*", "99.5 AS score", "'mine' AS lang_pred", "-1 AS n_words", "'yes' AS kept", "array(7) AS token_ids", "-2 AS n_tokens", "'x' AS component_id", "TIMESTAMP_NTZ'2024-01-01 00:00:00' AS _row")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables_dir)
        assert kept.columns == docs.columns, name
        rows = kept.select("score", "lang_pred", "n_words", "kept", "token_ids", "n_tokens", "component_id", "_row").distinct().collect()
        assert [(float(r[0]), *r[1:]) for r in rows] == [(99.5, "mine", -1, "yes", [7], -2, "x", dt.datetime(2024, 1, 1))], name
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs.limit(20), tables_dir)
    assert encoded.filter("n_tokens <> size(token_ids) OR n_tokens < 0").count() == 0
