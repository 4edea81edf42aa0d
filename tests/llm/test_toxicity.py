"""The string kernel against listing all subsequences, and held-out labels."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyspark.llm import toxicity


def listed(word):
    """Feature vector of a word: every choice of four letters within seven places."""
    word, found = "\n" + "".join(c for c in word.lower() if c.isalnum()), defaultdict(float)
    for places in combinations(range(len(word)), 4):
        if places[-1] - places[0] < 7:
            found["".join(word[p] for p in places)] += toxicity.DECAY ** (places[-1] - places[0] - 3)
    size = sum(v * v for v in found.values()) ** 0.5
    return {k: v / size for k, v in found.items()}


def test_kernel_equals_listing_all_subsequences():
    words = ["idiot", "id-xiot", "aaaaaaaa", "réeuxment", "réeuxaux", "to", "banana", "i.d.i.o.t", "I'd"]
    raw, _, begins, ends, number, row = toxicity.distinct_words(pa.array(words))
    assert row.tolist() == list(range(len(words)))
    vectors = [{} for _ in words]
    for a, _, (word, key, value) in toxicity.word_features(raw, begins, ends):
        for w, k, v in zip(word, key, value):
            vectors[np.flatnonzero(number == w + a)[0]][k] = v
    for x, of_x in zip(words, vectors):
        for y, of_y in zip(words, vectors):
            expected = sum(v * listed(y).get(k, 0) for k, v in listed(x).items())
            assert abs(sum(v * of_y.get(k, 0) for k, v in of_x.items()) - expected) < 1e-9


def test_single_letters_in_a_row_are_one_word():
    _, _, begins, ends, number, row = toxicity.distinct_words(pa.array(["you i d i o t now", "a - b", None, "", "x", "y"]))
    assert np.bincount(row, minlength=6).tolist() == [3, 1, 0, 0, 1, 1]


def test_held_out_labels_and_disguised_insults(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    # Made-up texts, to see that inserted characters hide nothing.
    made_up = {-1: "You are an i.d.i.o.t and a moxron today", -2: "You are a s-t-u-p-i-d l o s e r today", -3: "You are in the garden with an old friend",
               -4: "", -5: None, -6: "w" * 300_000}
    everything = docs.union(spark.createDataFrame(list(made_up.items()), docs.schema))
    rows = toxicity.score_toxicity(everything, labels.filter(~toxicity.held_out(F.col("doc_id")))).collect()
    score = {r.doc_id: (r.score, r.predicted) for r in rows}
    assert len(rows) == everything.count() and all(0 <= s <= 1 and p == (s >= 0.5) for s, p in score.values())
    assert [score[k][1] for k in sorted(made_up, reverse=True)] == [1, 1, 0, 0, 0, 0]
    held = [(score[r.doc_id][1], r.toxic) for r in labels.filter(toxicity.held_out(F.col("doc_id"))).collect()]
    caught = sum(p and t for p, t in held)
    assert caught / sum(t for _, t in held) > 0.85 and caught / sum(p for p, _ in held) > 0.9


def test_without_two_labels(spark):
    docs = spark.createDataFrame([(1, "a b", 5), (1, "a b", 5), (None, None, 5)], "doc_id long, text string, label int")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, toxic int")
    assert [r.score for r in toxicity.score_toxicity(docs, labels).collect()] == [1.0] * 3
    assert [r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()] == [0.0] * 3
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
