"""Corpus operators against brute force on small rows.  All texts are made up for the tests."""

import base64
import gzip
import hashlib
import io
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm import decontamination, licences, near_duplicates, packing, personal_data, quality, repeats, sharding, toxicity, warc
from salesmart.llm.suffix_groups import suffix_array
from salesmart.sources.storage import RunFolder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(rng, n, letters="abcdefgh"):
    return [("".join(rng.choices(letters, k=rng.randint(2, 7)))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Odd texts, a passage that several share, exact copies and near copies."""
    rng = random.Random(3)
    base = words(rng, 90)
    near = base[:40] + ["changed"] + base[41:]
    passage = " ".join(words(rng, 30))
    rows = [None, "", " \n\t", "one", "a b c d", "x" * 3000, "ab " * 200, " ".join(base), " ".join(base).upper(), " ".join(near)]
    rows += [f"{' '.join(words(rng, 25))}\n{passage} {' '.join(words(rng, 25))}" for _ in range(6)]
    return [(k, t) for k, t in enumerate(rows)] + [(7, " ".join(base)), (None, "é ü " * 40)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts], "id bigint, text string, row string").select("id", "text", "row")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_suffix_array_equals_sorting():
    rng = random.Random(1)
    for letters in (b"a", b"ab", b"abcd"):
        for n in range(40):
            text = bytes(rng.choices(letters, k=n))
            assert suffix_array(text) == sorted(range(n), key=lambda i: text[i:])


def test_near_duplicates(spark, docs, texts, nothing):
    def shingles(text):
        found = WORD.findall((text or "").lower())
        return {tuple(found[k : k + 5]) for k in range(len(found) - 4)} if len(found) > 4 else {tuple(found)} - {()}

    sets = [shingles(t) for _, t in texts]
    label = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 85 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    ids = {k: [i for (i, _), group in zip(texts, label) if group == k and i is not None] for k in set(label)}
    expected = sorted(((i, len(s), min(ids[k], default=None)) for (i, _), s, k in zip(texts, sets, label)), key=str)
    found = near_duplicates.similar_classes(docs, RunFolder(spark, "test"), percent=85).collect()
    assert sorted(map(tuple, found), key=str) == expected
    assert near_duplicates.similar_classes(nothing, RunFolder(spark, "test")).isEmpty()


def test_blocks_find_links_that_no_centre_has():
    rng = np.random.default_rng(2)
    base = np.unique(rng.integers(0, 1 << 40, 100))
    assert near_duplicates.reaches(base, base[:85], 85) and not near_duplicates.reaches(base, base[:84], 85)


@pytest.mark.parametrize("most", [repeats.MOST_PIECES, 1], ids=["few pieces", "crowded pieces"])
def test_repeats(spark, docs, texts, nothing, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_PIECES", most)
    seen, expected = set(), []
    for i, text in sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        expected.append((i, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(data, gone) if not g)))
    found = [(r.id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs, RunFolder(spark, "test")).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert repeats.remove_repeats(nothing, RunFolder(spark, "test")).isEmpty()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizer vocabularies")
def test_texts_encoded_in_stretches_equal_whole_texts(texts):
    encode = packing.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = ["a\u00a0 b", "a\u3000 \t b", "don't  stop\r\n\r\n now ", "é \u2003 é", "“so” \x0b x\x1c y", " ", "\n\na", "1\u0085 2", "it's (we'll) a.b's 3rd x-1,2 'tis", "<|endoftext|>", "<|endof", "text|>", "a  <|endoftext|> b<|endoftext|><|endoftext|>\n\n1"]
    column = [t for _, t in texts] + odd
    for text, ids in zip(column, encode(pa.array(column)), strict=True):
        assert ids.tolist() == [*encode.tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    assert encode(pa.array([None, ""], pa.string()))[1].tolist() == [packing.END_ID]


def test_sequences_hold_every_token_once():
    packer, rng, pieces = packing.SequencePacker(64, 4), random.Random(5), []
    lengths = [rng.choice([1, 3, 20, 63, 64, 65, 300]) for _ in range(200)]
    for k, n in enumerate(lengths):
        pieces += packer.add(k, n)
    pieces += packer.finish()
    covered, sequences = {}, {}
    for document, start, length, sequence, offset in pieces:
        covered.setdefault(document, []).append((start, length))
        sequences.setdefault(sequence, []).append((offset, length))
    for k, n in enumerate(lengths):
        assert [s for s, _ in sorted(covered[k])] == [sum(x for _, x in sorted(covered[k])[:j]) for j in range(len(covered[k]))]
        assert sum(x for _, x in covered[k]) == n
    for parts in sequences.values():
        total = sum(x for _, x in parts)
        assert max(o + x for o, x in parts) == total <= 64 and total & (total - 1) == 0


def test_personal_data(spark, nothing):
    text = "mail a..b@x.org or 10.0.0.256 1.2.3.4, 4242 4242 4242 4242, +1 (988) 555-2485, " + "9" * 5000
    row = spark.createDataFrame([(text,)], "text string").select(personal_data.find_entities(F.col("text")).alias("s"), "text")
    spans, hidden = row.select(personal_data.span_list(F.col("s")), personal_data.masked(F.col("text"), F.col("s"))).first()
    assert [(s.split(":")[0], text[int(s.split(":")[1]) : int(s.split(":")[2])]) for s in spans.split(",")] == [
        ("email", "a..b@x.org"), ("ip", "1.2.3.4"), ("card", "4242 4242 4242 4242"), ("phone", "+1 (988) 555-2485")
    ]
    assert hidden == "mail <email> or 10.0.0.256 <ip>, <card>, <phone>, " + "9" * 5000
    assert personal_data.find_personal_data(nothing, RunFolder(spark, "test")).isEmpty()


def test_words_that_give_an_address_away(spark):
    rng = random.Random(9)
    rows = [(k, f"{' '.join(words(rng, 3))} Rumpelstein wrote from rs@castle.org with {' '.join(words(rng, 3))}") for k in range(5)]
    rows += [(k, f"someone wrote from home with {' '.join(words(rng, 9))}") for k in range(5, 60)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "id bigint, text string"), RunFolder(spark, "test")).collect()
    values = {r.id: {s.value for s in r.spans} for r in found}
    assert all("rumpelstein" in values[k] and "wrote" not in values[k] for k in range(5))
    assert not any(values[k] for k in range(5, 60))


def test_quality(spark, docs, nothing):
    rng = random.Random(4)
    good = [(k, " ".join(words(rng, 80))) for k in range(60)]
    bad = [(100 + k, " ".join(w + "###" for w in words(rng, 80))) for k in range(5)] + [(200, None), (201, "same word here " * 40)]
    judged = quality.judge_quality(spark.createDataFrame(good + bad, "id bigint, text string"), RunFolder(spark, "test"))
    assert {r.id for r in judged.where("kept").collect()} == {k for k, _ in good}
    assert quality.judge_quality(nothing, RunFolder(spark, "test")).isEmpty()


def test_toxicity_of_unseen_spellings(spark):
    rng = random.Random(6)
    stems = ["grobnak", "vilthur"]
    texts = [words(rng, 30) + ([rng.choice(stems) + "".join(rng.choices("aeiou", k=2))] if k % 3 == 0 else []) for k in range(300)]
    model = toxicity.WordModel()
    model.fit(texts, np.arange(300) % 3 == 0)
    score = model.scorer()
    assert (score(pa.array(["all fine " + w for w in ("grobnakxy", "vilthurs", "grobnac")])) > 0.3).all()
    assert (score(pa.array([None, "", " ".join(words(rng, 30))])) < 0.3).all()


def test_archives_survive_a_round_trip(spark):
    page = "<p>é</p>" * 200
    rows = [(1, "http://a/\r\nX: y", page), (5, None, page), (3, "http://b", "short"), (4, "http://c", "short"), (9, "u", None)]
    pages = spark.createDataFrame(rows, "id bigint, url string, payload string")
    found = {r.id: r for r in warc.read_archives(warc.write_archives(pages, RunFolder(spark, "test")), with_payload=True).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("revisit", 5), 5: ("response", None), 3: ("response", None), 4: ("response", None), 9: ("response", None)
    }
    assert found[1].payload_bytes == len(page.encode()) and bytes(found[5].payload).decode() == page
    record = bytearray(warc.record(1, "u", b"payload", hashlib.sha1(b"other").hexdigest(), None, False))
    with pytest.raises(warc.BadRecord):
        list(warc.read_records(io.BytesIO(record)))
    assert warc.read_archives(warc.write_archives(pages.limit(0), RunFolder(spark, "test"))).isEmpty()


def test_licences(spark, docs):
    rows = [(1, "Text\nlicensed under the APACHE licence - version 2.0\nmore"), (2, "Copyright 2020 Somebody\nReleased under the MIT License"), (3, None)]
    found = licences.scan_licences(spark.createDataFrame(rows, "id bigint, text string")).collect()
    assert {(r.id, r.licence, r.scope) for r in found} == {(1, "Apache-2.0", "line"), (2, "MIT", "line"), (2, "MIT", "text")}


def test_curve_visits_neighbours_and_shards_are_even(spark):
    cells = sorted(((x, y, z) for x in range(4) for y in range(4) for z in range(4)), key=lambda p: sharding.hilbert_index(p, 2))
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(cells, cells[1:]))
    rows = spark.range(100).select("id", (F.col("id") % 7).alias("size"), F.when(F.col("id") % 3 > 0, "x").alias("shard_key"))
    placed = sharding.hilbert_shards(rows, ["size", "shard_key"], "id", 24, RunFolder(spark, "test")).collect()
    slots = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(slots) == 24 and {len(v) for v in slots.values()} == {4, 5}
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_leaks_in_paraphrase(spark, docs):
    rng = random.Random(8)
    items = [(k, " ".join(words(rng, 40))) for k in range(10)]
    changed = items[3][1].split()
    changed[5] = changed[20] = "other"
    rows = [(1, " ".join(words(rng, 60) + changed + words(rng, 60))), (2, " ".join(words(rng, 100))), (3, None), (4, items[7][1])]
    benchmark = spark.createDataFrame([*items, (99, None)], "item_id bigint, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, "id bigint, text string"), benchmark)
    assert {(r.id, r.item_id) for r in found.collect()} == {(1, 3), (4, 7)}
    assert decontamination.find_leaks(docs.limit(0), benchmark).isEmpty()


def test_short_items_of_a_large_benchmark_are_found(spark):
    rng = random.Random(12)
    items = [(k, " ".join(words(rng, 16, "abcdefghijklmnopqrst"))) for k in range(2500)]
    rows = [(k, " ".join(words(rng, 50) + [items[k][1]] + words(rng, 50))) for k in range(0, 2500, 50)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, "id bigint, text string"), benchmark)
    assert {(r.id, r.item_id) for r in found.collect()} == {(k, k) for k, _ in rows}


@pytest.fixture
def resplit(spark, tmp_path):
    """Rows in several files, and a function after which Spark splits files in another way."""
    rng = random.Random(13)
    passage = " ".join(words(rng, 60))
    rows = [(k, " ".join(words(rng, 20)) + (passage if k % 5 == 0 else "")) for k in range(80)]
    spark.createDataFrame(rows, "id bigint, text string").repartitionByRange(8, "id").write.parquet(f"{tmp_path}/docs")
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield spark.read.parquet(f"{tmp_path}/docs"), lambda: spark.conf.set(size, "1k")
    spark.conf.set(size, before)
    spark.conf.unset("spark.sql.files.minPartitionNum")


def test_row_numbers_outlast_another_split(resplit):
    docs, split = resplit
    rows = corpus_pipeline.numbered(docs.withColumnRenamed("id", "doc_id"))
    before = {tuple(r) for r in rows.select("id", "doc.doc_id").collect()}
    split()
    assert {tuple(r) for r in rows.select("id", "doc.doc_id").collect()} == before


def test_repeats_are_cut_from_their_own_rows_after_another_split(spark, resplit):
    docs, split = resplit

    class Splitting(RunFolder):
        def __call__(self, df, name):
            stored = super().__call__(df, name)
            split()
            return stored

    found = repeats.remove_repeats(docs, Splitting(spark, "test")).where("n_removed > 0").collect()
    assert {r.id for r in found} == set(range(5, 80, 5))


def test_filters_tell_texts_apart(spark):
    """Hashes of one text seldom pass for those of another, so text that repeats nothing is not moved."""
    rng = random.Random(16)
    one, other = (repeats.pieces(pa.array([" ".join(words(rng, 200_000))]))[0] for _ in range(2))
    held = repeats._filter(spark.createDataFrame([(int(h),) for h in one.view(np.int64)], "least bigint"))
    assert repeats._holds(held.value, one).all()
    assert repeats._holds(held.value, other).mean() < 0.01


def test_copies_of_a_passage_stay_where_they_are(spark):
    """Working tables hold the first copy of a passage, however many documents repeat it."""
    rng = random.Random(15)
    text = " ".join(words(rng, 60))
    sizes = {}

    class Counting(RunFolder):
        def __call__(self, df, name):
            stored = super().__call__(df, name)
            sizes[name] = stored.count()
            return stored

    docs = spark.createDataFrame([(k, text) for k in range(3000)], "id bigint, text string").coalesce(2)
    found = repeats.remove_repeats(docs, Counting(spark, "test"))
    assert [r.id for r in found.where("n_removed = 0").collect()] == [0]
    assert sizes.pop("rows") == 3000 and sum(sizes.values()) < 300


def test_words_that_give_an_address_away_go_from_every_text(spark):
    rng = random.Random(14)
    far = lambda: " ".join(words(rng, 40))
    rows = [(k, f"Rumpelstein {far()} wrote from rs@castle.org {far()}") for k in range(5)]
    rows += [(5 + k, rows[0][1]) for k in range(200)]
    rows += [(300, f"{far()} wrote RUMPELSTEIN {far()} Rumpelstein")] + [(301 + k, f"someone wrote {far()}") for k in range(2000)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "id bigint, text string"), RunFolder(spark, "test"))
    spans = {r.id: [(s.start, s.end) for s in r.spans if s.value == "rumpelstein"] for r in found.collect()}
    for k, text in rows:
        assert spans[k] == [m.span() for m in re.finditer("rumpelstein", text, re.I)]


def test_whole_licences_on_one_line_and_long_ones(spark):
    notice = "Copyright (c) 2020 Somebody"
    one_line = {name: " ".join(licences.KNOWN[name][0].split()) for name in ("MIT", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause")}
    rows = [(name, f"Some text\n{notice} {text}\nmore") for name, text in one_line.items()]
    found = licences.scan_licences(spark.createDataFrame(rows, "id string, text string")).collect()
    assert sorted((r.id, r.licence, r.line) for r in found) == sorted((name, name, 1) for name in one_line)


@pytest.mark.skipif(not os.path.isdir("/usr/share/common-licenses"), reason="needs the system's licence texts")
def test_long_licence_texts(spark):
    rows = []
    for name, file in (("Apache-2.0", "Apache-2.0"), ("GPL-3.0", "GPL-3"), ("MPL-2.0", "MPL-2.0")):
        with open(f"/usr/share/common-licenses/{file}") as f:
            text = f.read()
        rows += [(name, text), (name, "Some text\n" + " ".join(text.split()))]
    found = licences.scan_licences(spark.createDataFrame(rows, "id string, text string")).collect()
    assert sorted((r.id, r.licence, r.scope) for r in found) == sorted((name, name, s) for name in dict(rows) for s in ("line", "text"))


def test_toxicity_reads_whole_words_and_long_texts():
    rng = random.Random(15)
    texts = [words(rng, 30) + (["grobnak"] if k % 3 == 0 else []) for k in range(300)]
    model = toxicity.WordModel()
    model.fit(texts, np.arange(300) % 3 == 0)
    score = model.scorer()
    long = words(rng, 5000)
    assert (score(pa.array(["all fine " + w for w in ("abcdefgh-grobnak", "abcdefgh/grobnak")])) > 0.3).all()
    assert score(pa.array([" ".join(long)]))[0] < 0.3 < score(pa.array([" ".join(long[:2500] + ["grobnak"] + long[2500:])]))[0]


def test_toxicity_learns_from_the_labelled_texts_only(spark):
    rng = random.Random(16)
    rows = [(k, " ".join(words(rng, 30) + (["grobnak"] if k % 3 == 0 else []))) for k in range(300)]
    docs = spark.createDataFrame([*rows, (None, "x"), (900, None), (901, "y " * 60_000)], "id bigint, text string")
    labels = spark.createDataFrame([*((k, int(k % 3 == 0)) for k in range(0, 300, 2)), (900, 1), (901, 1), (None, 1), (7, None)], "id bigint, toxic int")
    scores = {r.id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert all((scores[k] > 0.3) == (k % 3 == 0) for k in range(300)) and scores[900] == 0
    untaught = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, untaught).where("score > 0.3").isEmpty()
    assert toxicity.score_toxicity(docs.limit(0), untaught).isEmpty()


def foreign_record(kind, block, **headers):
    """A made-up record as other programs write them."""
    named = {"WARC-Type": kind, "WARC-Record-ID": "<urn:uuid:12345678-0000-4000-8000-000000000000>", "Content-Length": len(block)}
    named |= {name.replace("_", "-"): value for name, value in headers.items()}
    return gzip.compress(b"WARC/1.0\r\n" + "".join(f"{n}: {v}\r\n" for n, v in named.items()).encode() + b"\r\n" + block + b"\r\n\r\n")


def test_archives_of_other_programs():
    http = {"Content_Type": "application/http; msgtype=response", "WARC_Target_URI": "http://a/"}
    sha1 = hashlib.sha1(b"body")
    records = [
        foreign_record("warcinfo", b"software: some crawler\r\n", Content_Type="application/warc-fields"),
        foreign_record("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", Content_Type="application/http; msgtype=request"),
        foreign_record("response", b"HTTP/1.1 200 OK\r\nServer: caf\xe9\r\n\r\nbody", **http, WARC_Payload_Digest=f"sha1:{sha1.hexdigest()}"),
        foreign_record("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n4\r\nbody\r\n0\r\n\r\n", **http,
                       WARC_Payload_Digest=f"sha1:{base64.b32encode(sha1.digest()).decode()}"),
        foreign_record("response", b"no header at all", **http, WARC_Payload_Digest="md5:00"),
        foreign_record("revisit", b"", **http),
        foreign_record("metadata", b"x" * 600_000),
    ]
    found = list(warc.read_records(io.BytesIO(b"".join(records))))
    assert [(r["record_type"], r["payload_bytes"]) for r in found] == [
        ("warcinfo", 24), ("request", 0), ("response", 4), ("response", 14), ("response", 16), ("revisit", 0), ("metadata", 600_000)
    ]
    assert found[2]["payload"] == b"body" and found[2]["payload_digest"] == sha1.hexdigest() and found[2]["url"] == "http://a/"
    assert all(r["id"] is None and r["record_id"].startswith("<urn:uuid:") for r in found)
    for wrong in (foreign_record("response", b"HTTP/1.1 200 OK\r\n\r\nbody", **http, WARC_Payload_Digest=f"sha1:{'0' * 40}"), records[2][:-30],
                  foreign_record("metadata", b"long", Content_Length=3), foreign_record("metadata", b"short", Content_Length=30)):
        with pytest.raises(warc.BadRecord):
            list(warc.read_records(io.BytesIO(wrong)))


def test_shards_tell_strings_apart_that_start_alike(spark):
    sources = [f"https://www.example.org/section-{k:02}" for k in range(16)]
    rows = [(k, sources[k * 7 % 16], "a", k, None) for k in range(320)]
    docs = spark.createDataFrame(rows, "id bigint, source string, cell string, row bigint, shard string")
    found = sharding.hilbert_shards(docs, ["source"], "id", 16, RunFolder(spark, "test"))
    assert found.columns == ["id", "source", "cell", "row", "shard", "slot"]
    by_shard = {}
    for r in found.collect():
        by_shard.setdefault(r.shard, set()).add(r.source)
        assert (r.cell, r.row) == ("a", r.id)
    assert len(by_shard) == 16 and all(len(s) == 1 for s in by_shard.values())
    missing = docs.withColumn("source", F.lit(None).cast("string"))
    assert sharding.hilbert_shards(missing, ["source", "row"], "id", 4, RunFolder(spark, "test")).count() == 320
    assert sharding.hilbert_shards(docs.limit(0), ["source", "row"], "id", 4, RunFolder(spark, "test")).isEmpty()


def test_few_words_over_and_over_count_alike_at_any_length(spark):
    rng = random.Random(17)
    good = [(k, " ".join(words(rng, 80))) for k in range(60)]
    few = words(rng, 12)
    poor = [(100 + n, " ".join(rng.choices(few, k=n))) for n in (300, 1999, 2001, 6000)]
    judged = quality.judge_quality(spark.createDataFrame(good + poor, "id bigint, text string"), RunFolder(spark, "test"))
    rated = {r.id: r.quality for r in judged.collect()}
    assert len({rated[k] for k, _ in poor}) == 1 and rated[poor[0][0]] < min(rated[k] for k, _ in good)
