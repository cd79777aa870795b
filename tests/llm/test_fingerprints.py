"""Document fingerprints on small texts, which are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from salesmart.llm import fingerprints
from salesmart.sources.storage import RunFolder


def word_list(rng, n):
    return ["".join(rng.choices("abcdefgh", k=rng.randint(3, 6))) for _ in range(n)]


def fingerprint(spark, rows, **band):
    docs = spark.createDataFrame(rows, "id bigint, text string, term string").withColumn("terms", fingerprints.terms(F.col("text")))
    words = fingerprints.lexicon(docs, RunFolder(spark, "test"), **band)
    return docs, words, fingerprints.fingerprints(docs, words)


def test_terms(spark):
    texts = ["It's Ünïcode—ünïcode x2", "東京 ab東", "", None, " \n"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(fingerprints.terms(F.col("text")).alias("t")).collect()
    hashes = lambda *ws: {r[0] for r in spark.createDataFrame([(w,) for w in ws], "w string").select(F.xxhash64("w")).collect()}
    assert set(found[0].t) == hashes("it", "s", "ünïcode", "x2") and set(found[1].t) == hashes("東", "京", "ab")
    assert [r.t for r in found[2:]] == [[], [], []]


def test_lexicon_is_the_band(spark):
    rng = random.Random(1)
    rows = [(k, " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", weights=range(1, 27), k=12)), "clash") for k in range(60)]
    docs, words, _ = fingerprint(spark, rows, most_share=0.4, least_documents=3)
    counts = {w: sum(w in t.split() for _, t, _ in rows) for w in "abcdefghijklmnopqrstuvwxyz"}
    expected = [w for w, n in counts.items() if 3 <= n <= 24]
    hashes = spark.createDataFrame([(w,) for w in expected], "w string").select(F.xxhash64("w"))
    assert 5 < len(expected) < 26 and {r[0] for r in words.collect()} == {r[0] for r in hashes.collect()}


def test_likeness_follows_shared_words(spark):
    rng = random.Random(2)
    words = word_list(rng, 900)
    texts = [rng.sample(words, 150) for _ in range(60)]
    rows = [(k, " ".join(t), "") for k, t in enumerate(texts)]
    rows += [(100, " ".join(reversed(texts[0])).upper(), ""), (101, " ".join(texts[1][:120] + texts[2][:30]), ""), (102, None, ""), (103, "", ""), (104, "only", ""), (105, "once", "")]
    rows += [rows[5]]
    _, _, found = fingerprint(spark, rows, most_share=0.9)
    found = found.persist()
    near = {
        (r.a, r.b): r.near for r in found.select(F.col("id").alias("a"), F.col("fingerprint").alias("one")).join(
            found.select(F.col("id").alias("b"), F.col("fingerprint").alias("other"))
        ).select("a", "b", fingerprints.likeness(F.col("one"), F.col("other")).alias("near")).collect()
    }
    assert near[0, 100] == near[102, 103] == near[5, 5] == 1 and near[104, 105] == near[102, 0] == 0
    assert near[1, 101] > 0.35 > near[1, 3] and near[1, 101] == near[101, 1]
    texts = {r.id: r.text for r in found.select("id", fingerprints.as_text(F.col("fingerprint")).alias("text")).collect()}
    assert texts[0] == texts[100] != texts[1] and re.fullmatch("([0-9a-f]{4}|----)+", texts[0]) and len(texts[0]) == len(texts[102])


def test_empty_table(spark):
    _, words, found = fingerprint(spark, [])
    assert words.isEmpty() and found.isEmpty()
