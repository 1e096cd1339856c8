"""The corpus pipeline from end to end, on documents made up for this test."""

from __future__ import annotations

import os
import random

import tiktoken

import corpus_pipeline
from mercato.llm import bpe
from mercato.llm.corpus import multilingual_ranks

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SPOKEN = {"en": "the house and river with three green birds that they saw in this old town was a place for all of us to be".split(),
          "de": "das haus und der fluss mit drei grünen vögeln die sich in den alten garten nicht auf dem weg von hier zu uns".split()}


def _sentence(rng: random.Random, lang: str, size: int = 90) -> str:
    return " ".join(rng.choice(SPOKEN[lang]) for _ in range(size))


def test_each_stage_does_its_part(spark, tmp_path):
    rng = random.Random(12)
    rows = [(i, _sentence(rng, lang), lang, f"s{i % 2}") for i, lang in enumerate(["en", "de"] * 40)]
    clean = {r[0] for r in rows}
    rows += [(100 + i, rows[i][1], rows[i][2], "s0") for i in range(10)]  # copies
    rows += [(200, "too short", "en", "s0"), (201, "the same line again and again\n" * 40, "en", "s1"), (202, None, "en", "s1"), (203, "", None, None),
             (204, " ".join(["the ### | $$$ *** %%%"] * 40), "en", "s0")]
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.schema.names == before.schema.names
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert kept["quality rules"] == clean | set(range(100, 110)) == kept["language identification"]
    assert kept["SimHash near-duplicates"] == clean
    words = {r.source: r.n for r in docs.selectExpr("source", "size(split(text, ' ')) AS n").groupBy("source").agg({"n": "sum"}).toDF("source", "n").collect()}
    assert abs(words["s1"] / words["s0"] - 2) < 0.1  # the second source weighs twice as much

    texts = {r[0]: r[1] for r in rows}
    ranks = bpe.Vocabulary.read(multilingual_ranks(os.environ["TOKENIZER_DIR"])).ranks
    expected = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == sorted(r.doc_id for r in docs.select("doc_id").collect())
    assert all(r.ids == expected(texts[r.doc_id]) and r.n_tokens == len(r.ids) for r in found)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
