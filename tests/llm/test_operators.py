"""Operators on texts against brute force, exact round trips and held-out accuracy."""

import base64
import os
import random
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from keelson.llm import queries
from keelson.llm.bpe import WordEncoder, decode_tokens, encode_texts, load_tokenizer
from keelson.llm.decontamination import find_items, least_edits
from keelson.llm.language import identify_language, language_profiles
from keelson.llm.license_scan import known_notices, scan_licenses
from keelson.llm.set_join import link_documents, post, subset_boundary
from keelson.llm.sharding import assign_shards
from keelson.llm.word_pieces import PieceCounter, count_tokens
from keelson.llm.word_windows import Words

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up texts: nothing, runs of spaces, special tokens as text, characters of several bytes.
ODD = [None, "", "   ", "a  b \n\n c", "<|endoftext|> it's 12½ €5 中文字 😀😀 ----= é", "x" * 3000,
       "x   y", "é  é\u3000  b", "a\x1c  \t b", " \n", "日本 語   \n x", "\u0085   x", "don't a.b,c-d—.e 's É.x ß!? ÷. ×,"]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_encoding_equals_tiktoken_and_decodes_to_the_text(spark, tables_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    given = [r.text for r in spark.read.parquet(f"{tables_dir}/documents.parquet").select("text").limit(200).collect()]
    definition = load_tokenizer(path)
    for r in decode_tokens(encode_texts(documents(spark, ODD + given).withColumn("same", queries.F.col("text")), definition), definition).collect():
        assert r.token_ids == plain.encode_ordinary(r.same or "")
        assert bytes(r.decoded).decode() == (r.same or "")


def test_encoding_many_distinct_words_takes_little_memory():
    encoder = WordEncoder(load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    texts = [" ".join(f"w{i}" for i in range(at, at + 1000)) for at in range(0, 300_000, 1000)]  # made-up words
    tracemalloc.start()
    try:
        found = [ids[a:b].tolist() for _, bounds, ids in encoder.encode(pa.array(texts[:1])) for a, b in zip(bounds, bounds[1:])]
        for _ in encoder.encode(pa.array(texts[1:])):
            pass
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == [encoder.tokenizer.encode(texts[0], add_special_tokens=False).ids]
    assert peak < 60 << 20


def test_token_files_hold_the_ids_of_every_document_in_order(spark, tables_dir):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").collect()}
    at, found = 0, queries.export_token_files(spark, tables_dir).orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == sorted(texts)
    for r in found:
        ids = [*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        at += r.n_tokens


def greedy(word, first, later):
    pieces, at = 0, 0
    longest = max(map(len, [*first, *later]))
    while at < len(word):
        length = next((n for n in range(min(longest, len(word) - at), 0, -1) if word[at:at + n] in (later if at else first)), 0)
        if not length:
            return 1
        pieces, at = pieces + 1, at + length
    return pieces


def test_piece_counts_equal_greedy_longest_match():
    random.seed(2)
    for _ in range(40):
        first, later = ({bytes(random.choices(b"abc", k=random.randrange(1, 6))) for _ in range(12)} for _ in range(2))
        texts = [bytes(random.choices(b"abc", k=random.randrange(1, 14))) for _ in range(60)]
        data = np.frombuffer(b" ".join(texts), dtype=np.uint8)
        found = PieceCounter(sorted(first), sorted(later)).count(Words(data, np.array([0, len(data)]), lower=False))
        assert found.tolist() == [greedy(t, first, later) for t in texts]


def test_piece_counts_of_very_long_words():
    first, later = [b"ab", b"abc", b"c"], [b"a", b"bca", b"b", b"cab", b"c"]
    random.seed(3)
    texts = [bytes(random.choices(b"abc", k=random.choice((3, 700)))) for _ in range(80)] + [b"c" * 1_000_000]
    data = np.frombuffer(b" ".join(texts), dtype=np.uint8)
    started = time.monotonic()
    found = PieceCounter(first, later).count(Words(data, np.array([0, len(data)]), lower=False))
    assert time.monotonic() - started < 10
    assert found.tolist() == [*(greedy(t, first, later) for t in texts[:-1]), 1_000_000]


def test_piece_counts_of_missing_text(spark):
    found = count_tokens(documents(spark, [None, "", "ab ab"]), PieceCounter([b"a"], [b"b"])).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_tokens) for r in found] == [(0, 0), (0, 0), (2, 4)]


def test_links_equal_brute_force(spark):
    random.seed(5)
    texts = [None, "", "one two", "One two", "one two three"]
    for size in (8, 12, 15, 25, 60, 200, 700):
        for _ in range(4):
            words = [f"w{random.randrange(10**6)}" for _ in range(size)]
            for _ in range(6):
                texts.append(" ".join(f"e{random.randrange(10**6)}" if random.random() < 0.02 else w for w in words))
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    sets, group = list(map(shingles, texts)), list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(documents(spark, texts), 4, 85).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_links_at_exactly_the_threshold(spark):
    texts = []
    for n in range(20, 101, 10):
        words = [f"w{n}x{i}" for i in range(n + 4)]
        texts += [" ".join(words), " ".join(words[: n * 8 // 10 + 4])]
    found = {r.doc_id: r.component_id for r in link_documents(documents(spark, texts), 5, 80).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_short_near_copies_share_a_list():
    rng = np.random.default_rng(7)
    for percent in (80, 85):
        boundary = subset_boundary(percent / 100)
        for large in range(6, 51):
            for small in range(1, large + 1):
                common = -(-percent * (small + large) // (100 + percent))
                for _ in range(20 if common <= small else 0):
                    grams = rng.integers(1 << 63, size=small + large - common).astype(np.uint64) << np.uint64(1)
                    one, other = np.sort(grams[:small]), np.sort(grams[small - common:])
                    assert np.intersect1d(post(one, boundary, percent / 100), post(other, boundary, percent / 100)).size


def test_links_of_short_texts_equal_brute_force(spark):
    random.seed(8)
    texts = []
    for n in range(6, 51):
        for _ in range(3):
            words = [f"w{random.randrange(10**9)}" for _ in range(n + 4)]
            cut = random.randrange(n // 5 + 2)
            texts += [" ".join(words), " ".join(words[cut // 2: len(words) - cut + cut // 2])]
    def shingles(text):
        words = text.split()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    expected = {}
    for i in range(0, len(texts), 2):
        one, other = shingles(texts[i]), shingles(texts[i + 1])
        expected |= {i: i, i + 1: i if 100 * len(one & other) >= 80 * len(one | other) else i + 1}
    found = {r.doc_id: r.component_id for r in link_documents(documents(spark, texts), 5, 80).collect()}
    assert found == expected


def test_leaks_are_found_with_edits_and_clean_texts_are_not(spark):
    random.seed(6)
    words = [f"w{i}" for i in range(5000)]
    items = [random.choices(words, k=n) for n in (12, 20, 40, 60) for _ in range(15)]
    texts = []
    for item in items:
        edited = list(item)
        for at in random.sample(range(len(item)), len(item) // 8):
            edited[at] = "changed"
        texts.append(" ".join(random.choices(words, k=50) + edited + random.choices(words, k=50)))
    clean = [" ".join(random.choices(words, k=200)) for _ in range(50)]
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(99, None), (98, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_items(documents(spark, texts + clean + [None, ""]), table).collect()}
    assert found <= {(i, i) for i in range(len(items))} and len(found) >= 0.95 * len(items)
    assert least_edits([1, 2, 3, 4], [9, 1, 3, 4, 9]) == (1, 4)


def test_long_items_are_found_with_words_added_or_removed(spark):
    random.seed(9)
    items = [[f"w{random.randrange(5000)}" for _ in range(n)] for n in (100, 150, 200) for _ in range(10)]
    texts = []
    for item in items:
        places = set(random.sample(range(len(item)), len(item) // 5))
        texts.append(" ".join(w for at, w in enumerate(item) if at not in places))
        texts.append(" ".join(f"added {w}" if at in places else w for at, w in enumerate(item)))
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_items(documents(spark, texts), table).collect()}
    assert found <= {(i, i // 2) for i in range(len(texts))} and len(found) >= 0.98 * len(texts)


def test_license_notices(spark):
    texts = ["Some text. released under the MIT license!", "Licensed under CC BY-NC 4.0.", "no licence here at all, sorry", None, ""]
    assert {(r.doc_id, r.license) for r in scan_licenses(documents(spark, texts)).collect()} == {(0, "MIT"), (1, "CC-BY-NC-4.0")}


def test_long_notices_and_full_license_texts(spark):
    full = {name: text for name, text in known_notices() if len(text) > 500}
    assert {"BSD-2-Clause", "BSD-3-Clause", "ISC", "0BSD", "Zlib", "BSL-1.0", "GPL-2.0", "Apache-2.0"} <= set(full)
    cases = [(name, f"Some project. {text} The end.") for name, text in full.items()]
    cases += [
        ("BSD-3-Clause", full["BSD-3-Clause"].replace("the copyright holder nor", "Example Company nor")),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("CC-BY-NC-4.0", "All pages are licensed under the Creative Commons Attribution-NonCommercial 4.0 International License."),
        ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which"),
    ]
    found = {(r.doc_id, r.license) for r in scan_licenses(documents(spark, [text for _, text in cases])).collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(cases)}


def test_languages_of_held_out_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    profiles = language_profiles(docs.filter("doc_id % 5 <> 0"))
    found = identify_language(docs.filter("doc_id % 5 = 0"), profiles).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    odd = identify_language(documents(spark, [None, "", "12 !?"]), profiles).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}


def test_shards_are_gapless_and_grow_into_the_new_shard(spark):
    rows = assign_shards(spark.range(5000).withColumnRenamed("id", "doc_id"), 7).collect()
    for shard in range(7):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 550 < len(slots) < 900
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {7} and 450 < len(moved) < 800
