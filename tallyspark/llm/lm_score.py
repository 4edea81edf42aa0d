"""Stupid-backoff language-model scores.

Texts are dealt into groups of bounded size.  A group sends each of its distinct n-grams
once, with its count, to the part of the count table that the n-gram's hash names, and
gets the corpus total back; then it sums the scores of its documents.  A frequent n-gram
therefore costs one entry a group, however often it occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyspark.llm import words as W

BACKOFF = 0.4
#: Bytes of an n-gram's hash: among 100 million n-grams, some twenty pairs share one.
KEY_BYTES = 6


def grams(texts: pa.ChunkedArray, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For n = 0 to ``order``, the hash of the n-gram that ends at each word (0 where the
    text has fewer words before it; the empty n-gram is the same everywhere), and the
    row of each word."""
    hashes, rows = W.word_hashes(texts.combine_chunks())
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    place = np.arange(len(hashes)) - rows[row]
    out = [np.full(len(hashes), 1, np.uint64)]
    for n in range(1, order + 1):
        found = np.zeros(len(hashes), np.uint64)
        if len(hashes) >= n:
            found[n - 1:] = W.join_hashes(hashes, n)
        out.append(np.where(place >= n - 1, found >> np.uint64(64 - 8 * KEY_BYTES), 0))
    return out, row


def pack_keys(keys: np.ndarray) -> bytes:
    return keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()


def unpack_keys(packed: pa.Scalar) -> np.ndarray:
    parts = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, KEY_BYTES)
    return np.pad(parts, ((0, 0), (0, 8 - KEY_BYTES))).view(np.uint64)[:, 0]


def _count(order: int, parts: int):
    def count(group: pa.Table) -> pa.Table:
        found, _ = grams(group.column("text"), order)
        keys, times = np.unique(np.concatenate(found), return_counts=True)
        # Equal ranges of hashes; only parts that the group has n-grams for get a piece.
        part = keys // np.uint64(-(-(1 << 8 * KEY_BYTES) // parts))
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
        pieces = list(zip(part[first].tolist(), np.split(keys, first[1:]), np.split(times, first[1:])))
        return pa.table({
            "part": pa.array([p for p, _, _ in pieces], pa.int64()),
            "chunk": pa.array([group.column("chunk")[0].as_py()] * len(pieces), pa.int64()),
            "keys": pa.array([pack_keys(k) for _, k, _ in pieces], pa.binary()),
            "times": pa.array([t.astype(np.uint32).tobytes() for _, _, t in pieces], pa.binary())})
    return count


def _total(part: pa.Table) -> pa.Table:
    keys = [unpack_keys(k) for k in part.column("keys")]
    times = np.concatenate([np.frombuffer(t.as_buffer(), np.uint32) for t in part.column("times")])
    _, number = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(number, times).astype(np.float32)[number]
    answers = np.split(totals, np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({"part": part.column("part"), "chunk": part.column("chunk"),
                     "totals": pa.array([a.tobytes() for a in answers], pa.binary())})


def _score(order: int):
    def score(group: pa.Table, answers: pa.Table) -> pa.Table:
        found, row = grams(group.column("text"), order)
        n_docs, n_words = group.num_rows, len(row)
        keys, number = np.unique(np.concatenate(found), return_inverse=True)
        answers = answers.sort_by("part")
        totals = np.concatenate([np.zeros(0, np.float32), *(
            np.frombuffer(t.as_buffer(), np.float32) for t in answers.column("totals"))])
        # Without the document's own occurrences, or it would predict itself.
        own = number * n_docs + np.tile(row, order + 1)
        _, of_own, times = np.unique(own, return_inverse=True, return_counts=True)
        rest = (totals[number].astype(float) - times[of_own]).reshape(order + 1, n_words)
        corpus = np.maximum(rest[0], 1)
        value = np.maximum(rest[1], BACKOFF) / corpus if n_words else np.zeros(0)
        for n in range(2, order + 1):
            context = np.concatenate([[0], rest[n - 1][:-1]]) if n_words else rest[n - 1]
            # A document's first words have a shorter context, which is no backing off.
            value = np.where(found[n] == 0, value, np.where(
                rest[n] > 0, rest[n] / np.maximum(context, 1), BACKOFF * value))
        length = np.bincount(row, minlength=n_docs)
        score = np.bincount(row, np.log(value), n_docs)
        return pa.table({"id": group.column("id"), "n_words": pa.array(length, pa.int64()),
                         "score": pa.array(score.astype(float), mask=length == 0)})
    return score


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = 2,
                    group_bytes: int = 3 << 20) -> DataFrame:
    """Score each text by a model of all others: (id, n_words, score, mean_score).

    ``score`` sums the natural logarithms of the words' stupid-backoff scores with
    n-grams of up to ``order`` words: the count of the n-gram over that of its context,
    or 0.4 times the score with one word less.  A word seen nowhere else counts 0.4
    times.  Texts without words and null texts have null scores.  Repeated rows count
    as different documents, so they make each other likely.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-size // group_bytes))
    texts = texts.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(groups)))
    kind = texts.schema["id"].dataType.simpleString()
    # As many parts as the shuffle has room for, however many groups there are.
    parts = min(groups, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    counts = texts.groupBy("chunk").applyInArrow(
        _count(order, parts), "part bigint, chunk bigint, keys binary, times binary")
    totals = counts.groupBy("part").applyInArrow(_total, "part bigint, chunk bigint, totals binary")
    scored = texts.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(
        _score(order), f"id {kind}, n_words bigint, score double")
    return scored.select(F.col("id").alias(id_col), "n_words", "score",
                         (F.col("score") / F.col("n_words")).alias("mean_score"))


def lm_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
