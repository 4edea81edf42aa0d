"""The set join against a comparison of all pairs."""

import itertools
import re

import numpy as np
import pytest

from tallyspark.llm import jaccard_join
from tallyspark.llm.jaccard_join import link_sets, similar_groups


def shingle_set(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def groups_by_pairs(rows, percent=85):
    sets = {i: shingle_set(t) for i, t in rows}
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def joined(df, **options):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(df, **options).collect()}


def edited_copies(count, words, edits, seed=1):
    """Made-up texts: one of random words, and copies of it with some words replaced."""
    rng = np.random.default_rng(seed)
    base = [f"w{k}" for k in rng.integers(0, 10_000, words)]
    for _ in range(count):
        copy = list(base)
        for k in rng.integers(0, words, rng.integers(0, edits + 1)):
            copy[k] = f"x{rng.integers(0, 10_000)}"
        yield " ".join(copy)


def test_odd_rows(spark):
    rows = [(1, "a b c d e"), (2, "A  B\nc d\te"), (3, None), (4, ""), (5, " \n"), (6, "a"), (7, "A"),
            (8, "a b"), (9, "é É"), (10, "É é"), (11, "a b c d e f"), (12, "long " * 30_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert joined(df) == groups_by_pairs(rows)
    assert joined(df.limit(0)) == {}


@pytest.mark.parametrize("group_shingles", [1_000_000, 5_000])
def test_edited_copies_in_one_and_in_several_parts(spark, group_shingles):
    texts = [*edited_copies(150, 60, 4), *edited_copies(20, 300, 12, seed=2), *edited_copies(30, 9, 1, seed=3)]
    rows = list(enumerate(texts))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert joined(df, group_shingles=group_shingles) == groups_by_pairs(rows)


def test_no_call_holds_more_than_two_blocks(spark, monkeypatch):
    # Made-up pages of four common passages each: alike in parts, but few are similar.
    rng = np.random.default_rng(4)
    passages = [" ".join(f"p{k}w{i}" for i in range(15)) for k in range(12)]
    rows = [(i, " ".join(passages[k] for k in rng.permutation(12)[:4])) for i in range(300)]
    link = jaccard_join._link

    def checked(percent):
        def call(part):
            held = sum(len(s.as_py()) // 8 + 256 for s in part.column("shingles"))
            assert held < 20_000 or not any(part.column("guest").to_pylist()), held
            return link(percent)(part)
        return call

    monkeypatch.setattr(jaccard_join, "_link", checked)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert joined(df, group_shingles=5_000) == groups_by_pairs(rows)


def test_documents(spark, odd):
    df = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").dropna(subset=["doc_id"])
    assert joined(df) == groups_by_pairs([tuple(r) for r in df.collect()])


def test_links_from_differences():
    sets = [np.arange(0, 100), np.arange(2, 101), np.arange(50, 150), np.arange(52, 151)]
    links = link_sets([s.astype(np.uint64) for s in sets], range(4), 85)
    assert {frozenset(x) for x in links} == {frozenset((0, 1)), frozenset((2, 3))}
