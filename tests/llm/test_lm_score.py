"""Language-model scores against plain counting."""

import math
from collections import Counter

import pytest

from tallyspark.llm.lm_score import score_documents


def plain_scores(rows, order):
    texts = [(t or "").lower().split() for _, t in rows]
    counts = [Counter(tuple(w[k:k + n]) for n in range(order + 1) for k in range(len(w) - n + 1) if n or k < len(w))
              for w in texts]
    total = sum(counts, Counter())

    def score(gram, rest):
        if len(gram) == 1:
            return max(rest(gram), 0.4) / max(rest(()), 1)
        return rest(gram) / rest(gram[:-1]) if rest(gram) else 0.4 * score(gram[1:], rest)

    out = []
    for words, own in zip(texts, counts):
        rest = lambda g: total[g] - own[g]
        out.append((len(words), sum(math.log(score(tuple(words[max(0, k - order + 1):k + 1]), rest))
                                    for k in range(len(words))) if words else None))
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
@pytest.mark.parametrize("group_bytes", [1 << 20, 40])
def test_scores(spark, order, group_bytes):
    rows = [(1, "a b c a b d"), (2, "a b c"), (3, "A b"), (4, None), (5, ""), (6, "z"), (7, "b c a b c"),
            (7, "b c a b c"), (8, "é a b " * 300)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_words, r.score) for r in
                  score_documents(df, order=order, group_bytes=group_bytes).collect()), key=lambda r: r[0])
    for (i, n, score), (i2, _), (n2, score2) in zip(got, rows, plain_scores(rows, order), strict=True):
        assert (i, n) == (i2, n2)
        assert score == score2 or score == pytest.approx(score2, rel=1e-5)


def test_empty_table(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
