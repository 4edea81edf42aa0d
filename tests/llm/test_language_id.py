"""Segmentation sums against listing all segmentations."""

import math
import random

import numpy as np
import pyarrow as pa

from tallyspark.llm import language_id as li

# A made-up vocabulary with every byte, so that each word has a segmentation.
PIECES = [bytes([b]) for b in range(256)] + [
    b" a", b"ab", b"ba", b"aba", b" ab", b"bab", "中".encode(), "中文".encode(), "文字".encode(), " 中".encode(), b"a" * 15]


def listed(word, chance):
    """Sum over all ways to cut a word into pieces."""
    if not word:
        return 1.0
    return sum(chance[p] * listed(word[len(p):], chance) for p in PIECES if word.startswith(p))


def stepwise(word, chance):
    """The same in exact steps, as a logarithm, for words that have too many ways to list."""
    sums = [0.0] + [-math.inf] * len(word)
    for end in range(1, len(word) + 1):
        found = [sums[end - len(p)] + math.log(chance[p]) for p in PIECES if word[:end].endswith(p)]
        sums[end] = max(found) + math.log(sum(math.exp(x - max(found)) for x in found))
    return sums[-1]


def weights_of(vocabulary, seed):
    random.seed(seed)
    chance = {p: random.random() / 100 for p in PIECES}
    weights = np.zeros(len(vocabulary))
    for p, v in chance.items():
        place = np.searchsorted(vocabulary.hashes, li.W.span_hashes(np.frombuffer(p, np.uint8), np.array([0]), np.array([len(p)])))
        weights[place] = v
    return chance, weights


def test_word_scores_sum_over_all_segmentations():
    vocabulary = li.Vocabulary(PIECES)
    words = ["ababa", "a", "中文字中", "b中ab", "aaaaaaaaaaaaaaaaa", "中文字" * 30, "ab" * 400, "x" * 41]
    (one, first), (two, second) = weights_of(vocabulary, 1), weights_of(vocabulary, 2)
    raw, hashes, begins, ends, number, _ = li.distinct_words(pa.array(words))
    scores = li.word_scores(vocabulary, [first, second])(raw, hashes, begins, ends)[number]
    for word, got in zip(words, scores):
        for chance, value in zip((one, two), got):
            spaced = b" " + word.encode()
            assert math.isclose(value, stepwise(spaced, chance), rel_tol=1e-9)
            if len(spaced) < 14:
                assert math.isclose(math.exp(value), listed(spaced, chance), rel_tol=1e-9)


def test_fitting_raises_the_likelihood_of_short_and_long_words():
    vocabulary = li.Vocabulary(PIECES)
    texts = pa.array(["ababa bab 中文字 " * 3 + "中文" * 40])
    raw, hashes, begins, ends, number, _ = li.distinct_words(texts)
    chances = [li.word_scores(vocabulary, [li.fit_pieces(vocabulary, texts, rounds)])(raw, hashes, begins, ends)[number].sum() for rounds in range(5)]
    assert chances == sorted(chances) and chances[-1] > chances[0]


def test_a_very_long_word(spark):
    labelled = spark.createDataFrame([(1, "the and of " * 9, "en"), (2, "der und die " * 9, "de")], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, "und" * 20_000), (2, "the " + "=" * 50_000), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in li.identify_languages(docs, labelled, li.tokenizer_file("byte_bpe_multi_50k.tiktoken")).collect()}
    assert got[1].lang_pred == "de" and got[2].lang_pred in ("de", "en") and got[3].lang_pred == "und"
    assert all(0 <= r.score <= 1 for r in got.values())
