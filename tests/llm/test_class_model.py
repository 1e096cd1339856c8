"""The class-based language model on texts made up for these tests: exact counts against
brute force, probabilities that add up, and classes that tell languages apart."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from mercato.llm import class_model

DOCS = "doc_id long, text string, word string, tokens long, row long"


def tokens(text):
    return (text or "").encode().lower().split() + [b""]


@pytest.fixture(scope="module")
def texts():
    """Sentences of two made-up languages that share no word, and odd texts."""
    rng = random.Random(4)
    nouns, verbs = [f"na{i}" for i in range(30)], [f"vo{i}" for i in range(30)]
    out = [" ".join(rng.choice(nouns) + " " + rng.choice(verbs) for _ in range(rng.randrange(1, 30))) for _ in range(80)]
    return out + [None, "", " \t\n ", "NA1 Na1 na1", "É\x0bé 漢字", "vo1 " * 30_000, out[0], out[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)] + [(None, "na1", None, None, None)] * 2, DOCS)


def test_counts_equal_brute_force(docs, texts):
    model = class_model.fit(docs.where("doc_id < 50"), classes=4)
    seen = Counter(w for t in texts[:50] for w in tokens(t))
    assert (model.tokens, model.types) == (sum(seen.values()), len(seen))
    found = class_model.score(docs, model).collect()
    assert len(found) == len(texts) + 2 and sum(r.doc_id is None for r in found) == 2
    for r in found:
        words = tokens("na1" if r.doc_id is None else texts[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in seen for w in words))
        expected = sum(math.log10((seen[w] + 1) / (model.tokens + model.types + 1)) for w in words)
        assert r.unigram_log10 == pytest.approx(expected)
        assert r.perplexity == pytest.approx(10 ** (-r.log10_probability / r.n_tokens))


def test_rare_words_are_counted_like_frequent_ones(docs, monkeypatch):
    whole = {r.doc_id: r for r in class_model.score(docs, class_model.fit(docs, classes=4)).collect()}
    monkeypatch.setattr(class_model, "FREQUENT", 62)
    model = class_model.fit(docs, classes=4)
    assert len(model.frequent) < 70
    for r in class_model.score(docs, model).collect():
        assert (r.n_tokens, r.n_known) == (whole[r.doc_id].n_tokens, whole[r.doc_id].n_known)
        assert r.unigram_log10 == pytest.approx(whole[r.doc_id].unigram_log10)


def test_probabilities_add_up_to_one(spark, docs):
    model = class_model.fit(docs, classes=4)
    assert (10 ** model.after).sum(axis=1) == pytest.approx(np.ones(4))
    known = [bytes(w) for w in {w for r in docs.collect() for w in tokens(r.text)} - {b""}]
    one_word = spark.createDataFrame([(i, w.decode()) for i, w in enumerate(known)] + [(-1, "")], "doc_id long, text string")
    scores = {r.doc_id: r.log10_probability for r in class_model.score(one_word, model).collect()}
    # the first word's probability is the text's, without that of the end mark after it
    words = class_model.Words()
    classes = model.class_of[class_model._units(
        np.array([words.hashes[words[w]] for w in known]), np.array([words.endings[words[w]] for w in known]), model.alone)]
    end = class_model._units(np.array([words.hashes[words[b""]]]), np.array([words.endings[words[b""]]]), model.alone)[0]
    end_class = model.class_of[end]
    end_share = scores[-1] - model.after[end_class, end_class]
    first = sum(10 ** (scores[i] - model.after[c, end_class] - end_share) for i, c in enumerate(classes))
    unseen = 10 ** model.after[end_class] @ (model.unseen / (model.members + 1))
    assert first + 10 ** scores[-1] + unseen == pytest.approx(1)


def test_classes_learn_the_order_of_words(spark, docs):
    model = class_model.fit(docs, classes=4)
    pair = spark.createDataFrame([(1, "na1 vo2 na3 vo4 na5 vo6"), (2, "na1 na3 na5 vo2 vo4 vo6")], "doc_id long, text string")
    right, wrong = (r.log10_probability for r in class_model.score(pair, model).orderBy("doc_id").collect())
    assert right > wrong + 1


def test_empty_tables(docs):
    none = docs.limit(0)
    model = class_model.fit(none)
    assert (model.tokens, model.types) == (0, 0)
    scored = class_model.score(docs, model)
    assert scored.where("n_known > 0 or log10_probability > 0 or isnan(log10_probability)").count() == 0
    assert class_model.score(none, class_model.fit(docs)).count() == 0
