"""The corpus operators on small tables made up for these tests, against brute force, an
exact round trip or held-out accuracy."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from mercato.llm import (bpe, components, embedding_dedup, language, mixing, quality_model, quality_rules, sharding,
                         simhash, url_filter, warc)

DOCS = "doc_id long, text string, lang string, source string, n_chars int, size string, fp string, host string"


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls, empty and long texts, repeated rows, ties and extra columns."""
    rng = random.Random(1)
    words = "the of and to in a lorem ipsum dolor sit amet ### | x".split()
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(0, 120))) for _ in range(60)]
    texts += [None, "", " \n\t ", "one", "\n".join(["same line here"] * 30), "word " * 20_000, "　é ß\x0b漢字", texts[0], texts[0].upper()]
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, None, "x", None, "h") for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, texts[7], None, None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS)


def test_components_equal_union_find(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(50)] + [(i, i + 1) for i in range(100, 160)] + [(None, 3), (5, 5)]
    root = {n: n for e in edges for n in e if n is not None}
    for _ in root:
        for a, b in edges:
            if a is not None:
                root[a] = root[b] = min(root[a], root[b])
    linked = {n for a, b in edges if a is not None and a != b for n in (a, b)}
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {n: root[n] for n in linked}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = list(zip(words, words[1:], words[2:]))
    seen = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_rules_equal_brute_force(docs):
    judged = quality_rules.judge(docs)
    for r in judged.collect():
        counts = _counts(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.kept == (not r.failed) and ("enough_words" in r.failed) == (counts[0] < 50)
    kept = quality_rules.keep_good(docs)
    assert kept.schema == docs.schema and kept.count() == judged.where("kept").count()


def test_a_group_of_most_rows_is_split_over_tasks(spark):
    rows = spark.range(60_000).select(F.col("id").alias("node"), F.when(F.col("id") % 3 > 0, 5).otherwise(F.col("id")).alias("to"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = components.with_least(rows, "to", "node", "least").withColumn("task", F.spark_partition_id())
        big = found.where("to = 5").groupBy("task").agg(F.count("*").alias("n"), F.min("least"), F.max("least")).collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert sum(r.n for r in big) == 40_000 and {tuple(r)[2:] for r in big} == {(1, 1)}
    assert max(r.n for r in big) < 25_000


def test_simhash_groups_equal_brute_force(docs):
    found = simhash.near_duplicate_groups(docs).collect()
    prints = {r.fp for r in found}
    root = {p: p for p in prints}
    for _ in range(8):
        for a in prints:
            for b in prints:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    least = defaultdict(lambda: float("inf"))
    for r in found:
        if r.doc_id is not None:
            least[root[r.fp]] = min(least[root[r.fp]], r.doc_id)
    assert all(r.component_id == least[root[r.fp]] for r in found)
    assert sum(r.rows for r in found) == docs.count()
    assert simhash.keep_one_of_each_group(docs).count() == len(set(root.values()))
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" \n", 4) == 0
    assert simhash.fingerprint("A b", 4) == simhash.fingerprint("a\tB ", 4)


def test_mix_meets_targets(docs):
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count()
    by_source = defaultdict(lambda: [0, 0])
    for r in rows:
        assert 0 <= r.copies <= 3 and r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        by_source[r.source][0] += r.copies * r["size"]
        by_source[r.source][1] = r.target
    longest = defaultdict(int)
    for r in rows:
        longest[r.source] = max(longest[r.source], r["size"])
    assert all(abs(taken - target) <= longest[s] for s, (taken, target) in by_source.items())
    again = {(r.doc_id, r.source, r["size"]): r.copies for r in mixing.mix(docs.repartition(5)).collect()}
    assert again == {(r.doc_id, r.source, r["size"]): r.copies for r in rows}


@pytest.mark.parametrize("members", [12, 90])
def test_mix_gives_the_longest_documents_their_chance(spark, members):
    place = F.col("doc_id") % members
    rows = spark.range(160 * members).select(F.col("id").alias("doc_id")).select(
        "doc_id", F.floor(F.col("doc_id") / members).cast("string").alias("source"),
        F.repeat(F.lit("w "), F.when(place == 0, 150).otherwise(10 + place).cast("int")).alias("text"))
    by_due = defaultdict(list)
    off = defaultdict(float)
    for r in mixing.mix(rows, cycle=(1, 2)).collect():
        due = r.target / r.source_size
        assert int(due) <= r.copies <= int(due) + 1
        off[r.source] += (r.copies - due) * r["size"]
        if r.doc_id % members == 0:
            by_due[round(due, 3)].append(r.copies)
    assert sorted(by_due) == [0.667, 1.333]
    assert all(abs(np.mean(copies) - due) < 0.15 for due, copies in by_due.items())
    assert max(map(abs, off.values())) <= 150 and np.mean([abs(x) for x in off.values()]) < 30


def test_shards_are_gapless_and_even(spark, docs, tmp_path):
    sharding.write_shards(docs, f"{tmp_path}/shards", shards=4)
    rows = sharding.read_shards(spark, f"{tmp_path}/shards").collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    even = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab "), (F.col("id") % 90).cast("int")).alias("text"))
    even = even.withColumn("text", F.concat("text", F.col("doc_id").cast("string")))
    sharding.write_shards(even, f"{tmp_path}/even", shards=4)
    sizes = sharding.read_shards(spark, f"{tmp_path}/even").groupBy("shard").agg(F.sum(F.length("text"))).collect()
    assert len(sizes) == 4 and max(s[1] for s in sizes) < 1.01 * min(s[1] for s in sizes)


def test_shards_are_even_in_tokens_of_texts_without_spaces(spark):
    vocabulary = bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    rng = random.Random(8)
    texts = ["".join(rng.choices("漢字文書" if rng.random() < 0.3 else "abcdefgh", k=60)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokens = bpe.count_tokens(F.col("text"), vocabulary)
    placed = sharding.assign_shards(docs, 4, tokens=tokens).select("text_hash", F.explode("shards").alias("shard"))
    sums = docs.select(F.xxhash64("text").alias("text_hash"), tokens.alias("n")).join(placed, "text_hash").groupBy("shard").agg(F.sum("n")).collect()
    assert len(sums) == 4 and max(s[1] for s in sums) < 1.02 * min(s[1] for s in sums)


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 16))
    near = np.repeat(base[:10], 12, axis=0) + rng.normal(0, 0.05, (120, 16))
    vectors = np.vstack([base, near])
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900 + i, v) for i, v in enumerate(odd)]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = {r.vec_id: r for r in embedding_dedup.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(rows)
    assert sum(found[i].n_links for i in range(len(vectors))) >= 0.99 * links.sum()
    assert all(found[i].n_links <= n for i, n in enumerate(links))
    assert all(found[900 + i].kept and found[900 + i].n_links == 0 for i in range(len(odd)))


def test_url_verdicts_follow_aliases(spark):
    urls = ["http://a.com/x", "http://b.net/1", "http://B.net/2?q", "http://ok.org/", "http://c.net/3", "http://d.net", None, "no host", "http://b.net/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame([("com", "/", "block"), ("a.com", "/y", "allow"), ("ok.org", "/", "allow"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    links = spark.createDataFrame([(urls[0], urls[1]), (urls[1], urls[2]), (urls[0], None), (urls[3], urls[4]), (urls[4], "http://z.com/")], "a string, b string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, links).collect()}
    assert found[0] == ("a.com", "/x", "com/", "block")
    assert found[1][3] == found[2][3] == found[8][3] == "block" and found[2][:3] == ("b.net", "/2", None)
    assert found[4][3] == "allow"  # one alias is blocked and one is allowed
    assert found[5] == ("d.net", "", None, "allow") and found[6] == found[7] == ("", "", None, "allow")


def test_declared_links(spark):
    html = '<link rel="canonical" href="https://x.org/a"><meta http-equiv="refresh" content="0; url=http://y.org/b"><link rel=icon href=http://n>'
    pages = spark.createDataFrame([("u", html), ("v", None), (None, html)], "url string, html string")
    assert {tuple(r) for r in url_filter.declared_links(pages).collect()} == {("u", "https://x.org/a"), ("u", "http://y.org/b")}


def test_relative_links_are_resolved(spark):
    expected = {"/a": "http://h.org/a", "//o.net/b": "http://o.net/b", "c?x=1": "http://h.org/d/c?x=1", "../e/./f/": "http://h.org/e/f/",
                "..": "http://h.org/", "?q": "http://h.org/d/p?q", "https://z.org": "https://z.org"}
    html = "".join(f'<link rel="canonical" href="{t}">' for t in [*expected, "#top", "mailto:x"])
    found = url_filter.declared_links(spark.createDataFrame([("http://h.org/d/p?k=1", html)], "url string, html string")).collect()
    assert [r.b for r in found] == list(expected.values())


def test_archive_round_trip_and_transactions(spark, tmp_path):
    payloads = [b"", b"WARC/1.1\r\nWARC-Type: x\r\n\r\n", bytes(range(256)), b"\r\n\r\n", b"", None]
    empty = (None, None, None)
    rows = [(f"r{i}", "response", "http://x", "2024", ["q0"] if i == 0 else [], *empty, "HTTP/1.1 200 OK\r\n\r\n", p, i) for i, p in enumerate(payloads)]
    rows += [("q0", "request", None, None, None, *empty, None, None, 9), ("m1", "metadata", None, None, ["r1"], *empty, None, b"note", 9),
             ("m2", "metadata", None, None, ["gone"], *empty, None, b"", 9)]
    records = spark.createDataFrame(rows, warc.RECORD + ", page long")
    marked = warc.revisit_repeats(records.where("record_type = 'response'"), order="page")
    warc.write_archive(marked.unionByName(records.where("record_type <> 'response'")), f"{tmp_path}/archive")
    found = {r.capture.record_id: r for r in warc.assemble(warc.read_archive(spark, f"{tmp_path}/archive")).collect()}
    assert [found[f"r{i}"].capture.record_type for i in range(6)] == ["response"] * 4 + ["revisit"] * 2
    assert [bytes(found[f"r{i}"].capture.payload) for i in range(4)] == payloads[:4]
    assert found["r4"].original.record_id == "r0" and found["r0"].capture.payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert found["r0"].request.record_id == "q0" and bytes(found["r1"].metadata.payload) == b"note" and found["r2"].metadata is None


def test_tokens_equal_the_reference_encoder(spark, docs):
    vocabulary = bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    expected = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={}).encode_ordinary
    encoded = bpe.encode_texts(docs.select("doc_id", "text", F.col("text").alias("original")), vocabulary)
    for r in encoded.withColumn("back", bpe.decode(F.col("ids"), vocabulary)).collect():
        assert r.ids == expected(r.original or "") and bytes(r.back) == (r.original or "").encode()
    rng, encoder = random.Random(4), bpe.Encoder(vocabulary)
    for _ in range(3000):
        text = "".join(rng.choice("aé ß_'stll've 12²½\n\t\r\x1c\x85 中文字😀") for _ in range(rng.randrange(30)))
        assert encoder.encode(text) == expected(text)


def test_language_on_held_out_texts(spark):
    rng = random.Random(5)
    spoken = {"en": "the house and river with three green birds they were".split(), "de": "das haus und der fluss mit drei grünen vögeln waren".split()}
    rows = [(i, " ".join(rng.choices(spoken[k], k=12)), k) for i, k in enumerate(["en", "de"] * 60)]
    model = language.fit(spark.createDataFrame(rows[:80] + [(None, "x", "en"), (900, None, "de"), (901, "y", None)], "doc_id long, text string, lang string"))
    tested = spark.createDataFrame(rows[80:] + [(-1, None, "und"), (-2, " 12 !", "und"), (-3, "", "und")], "doc_id long, text string, lang string")
    found = tested.select("lang", language.identify(F.col("text"), model).alias("f")).collect()
    assert all(r.lang == r.f.lang and 0 <= r.f.score <= 1 for r in found)
    assert language.keep_languages(tested, model).count() == 40
    others = ["a casa e o rio com três pássaros verdes eles estavam", "talo ja joki kolmen vihreän linnun kanssa he olivat",
              "het huis en de rivier met drie groene vogels zij waren"]
    unlearned = spark.createDataFrame([(i, " ".join(rng.choices(o.split(), k=12))) for i, o in enumerate(others * 10)], "doc_id long, text string")
    assert language.keep_languages(unlearned, model).count() == 0


def test_quality_dictionaries_are_of_one_kind():
    rng = random.Random(7)
    texts = [" ".join(f"{rng.choice('abcdef')}{rng.randrange(3000)}" for _ in range(300)).encode() for _ in range(900)]
    for sample in (texts, texts[:2], [b"x"], []):
        trained = quality_model._dictionary(sample, 100 << 10)
        assert trained[:4] == b"\x37\xa4\x30\xec" and len(trained) <= 100 << 10  # how trained dictionaries begin


def test_quality_scores_on_held_out_texts(spark):
    rng = random.Random(6)
    good, bad = "a quiet river runs past the old mill and the green hill".split(), "BUY!! NOW!! $$$ ### CLICK!! FREE!! %%%".split()
    rows = [(i, " ".join(rng.choices(good if i % 2 else bad, k=80))) for i in range(200)]
    docs = spark.createDataFrame(rows + [(-1, None), (-2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality_model.fit(docs, labels)
    found = {r.doc_id: r.s for r in docs.select("doc_id", quality_model.score(F.col("text"), model).alias("s")).collect()}
    assert all((found[i] >= 0.5) == bool(i % 2) for i in range(120, 200)) and found[-1] == found[-2] == 0
    with pytest.raises(ValueError):
        quality_model.fit(docs, labels.where("quality = 1"))


@pytest.mark.parametrize("share", [20, 3])
def test_bytes_stay_even_beside_a_frequent_short_text(spark, tmp_path, share):
    """Made-up documents, of which one in ``share`` has the same short text."""
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % share == 0, "short").otherwise(
        F.concat(F.repeat(F.lit("ab "), (F.xxhash64("id") % 40 + 60).cast("int")), F.col("id").cast("string"))).alias("text"))
    sharding.write_shards(rows, f"{tmp_path}/shards", shards=8)
    sizes = [r[1] for r in sharding.read_shards(spark, f"{tmp_path}/shards").groupBy("shard").agg(F.sum(F.length("text") + 1)).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.05 * min(sizes)


def test_empty_tables_give_no_rows(spark, docs, tmp_path):
    none = docs.limit(0)
    vocabulary = bpe.Vocabulary({bytes([i]): i for i in range(256)})
    sharding.write_shards(none, f"{tmp_path}/none", tokens=bpe.count_tokens(F.col("text"), vocabulary))
    assert sharding.read_shards(spark, f"{tmp_path}/none", none.schema).count() == 0
    assert mixing.take_copies(mixing.mix(none)).count() == 0
    assert language.keep_languages(none, language.fit(none)).count() == 0
    model = quality_model.fit(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert none.select(quality_model.score(F.col("text"), model)).count() == 0
    assert quality_rules.keep_good(none).count() == simhash.keep_one_of_each_group(none).count() == 0
    assert bpe.encode_texts(none, vocabulary).count() == bpe.round_trip(none, vocabulary).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embedding_dedup.linked_vectors(vectors).count() == 0
    pages, rules = spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame([], "host string, path string, verdict string")
    assert url_filter.judge_urls(pages, rules, spark.createDataFrame([], "a string, b string")).count() == 0


def test_columns_with_the_names_of_helpers_stay(spark, docs, tmp_path):
    names = ["_words", "_lines", "_runs", "_id", "_source", "_copy", "_row", "_task", "task", "_hash", "text_hash", "shards", "rows", "start"]
    more = docs.where("doc_id IS NOT NULL").select("doc_id", "text", "source", *[F.lit(n).alias(n) for n in names])
    sharding.write_shards(more, f"{tmp_path}/shards", shards=2)
    read = sharding.read_shards(spark, f"{tmp_path}/shards")
    assert quality_rules.keep_good(more).columns == more.columns
    for found in (quality_rules.judge(more), mixing.mix(more), mixing.take_copies(mixing.mix(more)), read):
        assert {tuple(r) for r in found.select(*names).distinct().collect()} == {tuple(names)}


def test_counted_tokens_equal_the_merged_ones():
    """Short and long pre-tokens of made-up letters; overlapping merges of equal rank too."""
    ranks = {bytes([i]): i for i in range(256)} | {t: 256 + i for i, t in enumerate([b"aa", b"ab", b"aab", b"ba", b"bab", b"aaaa"])}
    vocabulary, rng = bpe.Vocabulary(ranks), random.Random(3)
    for size in [*range(1, 45)] * 10:
        piece = "".join(rng.choice("aab") for _ in range(size)).encode()
        assert vocabulary.count(piece) == len(vocabulary.encode_piece(piece))
