"""Tasks run on workers that have the public libraries only, not this package."""

import os
import subprocess
import sys

import keelson

SCRIPT = """
import os, sys
from pyspark.sql import SparkSession, functions as F
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", os.getcwd()).getOrCreate()

def importable(batches):
    import importlib.util, pyarrow
    for _ in batches:
        yield pyarrow.RecordBatch.from_pydict({"found": [importlib.util.find_spec("keelson") is not None]})

assert not any(r.found for r in spark.range(4).mapInArrow(importable, "found boolean").collect())
sys.path.insert(0, sys.argv[1])
from keelson.llm.bpe import decode_tokens, encode_texts, load_tokenizer
from keelson.llm.collocations import mine_collocations
from keelson.llm.hard_negatives import mine_hard_negatives
from keelson.llm.similarity_sketch import remove_near_copies
from keelson.llm.token_files import read_manifest, read_token_files, write_token_files

docs = spark.createDataFrame([(i, "some words and more words " * 5, "en") for i in range(4)], "doc_id long, text string, lang string")
definition = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
assert decode_tokens(encode_texts(docs, definition), definition).filter("cast(decoded as string) = 'x'").count() == 0
write_token_files(docs, definition, os.getcwd() + "/tokens")
assert read_token_files(read_manifest(spark, os.getcwd() + "/tokens")).count() == 4
assert remove_near_copies(docs).filter("kept").count() == 1
assert mine_collocations(docs).count() > 0
vectors = spark.createDataFrame([(i, [1.0, i / 9], i % 2) for i in range(9)], "vec_id long, embedding array<float>, label int")
assert mine_hard_negatives(vectors, F.col("vec_id") == 8, low_percent=0, high_percent=100).count() > 0
print("all done")
"""


def test_workers_need_only_public_libraries(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(keelson.__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, root], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert "all done" in done.stdout, done.stderr[-3000:]
