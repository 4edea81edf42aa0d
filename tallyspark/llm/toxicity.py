"""Score texts for toxicity by a subsequence string kernel.

Two words are as alike as the four-letter subsequences they share, where each skipped
letter costs weight, so an insult with letters put in between still resembles itself.  A
linear support vector machine is trained on labelled passages, each the sum of its words,
in the space that some landmark words span (the Nyström method).  As the kernel's features
are explicit, landmarks and weights fold into one weight for each subsequence, and scoring
a word costs the same for any number of landmarks.  A text's score follows from how many
of its words are insults, and how many it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyspark.llm import words as W
from tallyspark.session import cut_lineage

#: Places of a subsequence's later letters after its first: up to three letters are skipped.
PLACES = [np.array(rest) for rest in combinations(range(1, 7), 3)]
#: Weight of a subsequence for each letter it skips.
DECAY = 0.6
#: Limits above which a word's value makes it an insult; the best one is chosen.
LIMITS = np.array([0.15, 0.25, 0.35, 0.5, 0.7, 0.9])


def distinct_words(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Lower-cased bytes, sorted hashes, begins and ends of the distinct words, then for
    every word its number among them and its row.  Single letters in a row are one word."""
    raw, rows = W.text_bytes(column)
    raw = W.lower_ascii(raw)
    begins, ends = W.word_spans(raw, rows)
    row = np.searchsorted(rows, begins, side="right") - 1
    letters = np.concatenate([[0], np.cumsum(((raw >= 97) & (raw <= 122)) | ((raw >= 48) & (raw <= 57)) | (raw >= 0xC0))])
    single = letters[ends] - letters[begins] <= 1
    first = np.ones(len(begins), bool)
    first[1:] = ~(single[1:] & single[:-1] & (row[1:] == row[:-1]))
    last = np.append(first[1:], True)[:len(first)]
    begins, ends, row = begins[first], ends[last], row[first]
    hashes, one, number = np.unique(W.span_hashes(raw, begins, ends), return_index=True, return_inverse=True)
    return raw, hashes, begins[one], ends[one], number, row


def letters_of(raw: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters and digits of some words as code points, and the number of the word each is
    in.  Every word begins with a mark; characters between its letters are left out."""
    sizes = ends - begins + 1
    first = np.cumsum(sizes) - sizes
    text = raw[np.maximum(np.arange(sizes.sum()) - np.repeat(first + 1 - begins, sizes), 0)]
    kept = ((text >= 97) & (text <= 122)) | ((text >= 48) & (text <= 57)) | (text >= 128)
    text[first], kept[first] = 10, True
    letters = text[kept].tobytes().decode("utf-8", "replace").lower()
    codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    return codes, np.cumsum(codes == 10) - 1


def subsequences(codes: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, subsequence, value) of the words' feature vectors, each of length one."""
    found = []
    for places in PLACES:
        start = np.flatnonzero(word[places[-1]:] == word[:max(len(word) - places[-1], 0)])
        key = codes[start]
        for place in places:
            key = key * W.BASE + codes[start + place]
        # Word, hash and skipped letters in one number, so that one sort groups them.
        key = (word[start].astype(np.uint64) << np.uint64(44)) | (W.mix(key) >> np.uint64(22) << np.uint64(2)) | np.uint64(places[-1] - 3)
        found.append(key)
    key = np.sort(np.concatenate(found))
    weight = (DECAY ** np.arange(4))[(key & np.uint64(3)).astype(int)]
    key >>= np.uint64(2)
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    value = np.add.reduceat(weight, first) if len(first) else weight
    key = key[first]
    of_word = (key >> np.uint64(42)).astype(int)
    size = np.sqrt(np.bincount(of_word, value * value, minlength=1))
    return of_word, key & np.uint64((1 << 42) - 1), value / size[of_word]


def word_features(raw: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> Iterator[tuple]:
    """Features of some words in parts of bounded size: (first word, one after the last, features)."""
    part = (np.cumsum(ends - begins + 1) - 1) >> 16
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(begins)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield a, b, subsequences(*letters_of(raw, begins[a:b], ends[a:b]))


class Weights:
    """One weight for each known subsequence."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray):
        self.keys, self.weights = keys, weights

    def __call__(self, raw: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Value of each word: positive for insults."""
        values = np.zeros((len(begins), 1))
        known = np.zeros(1 << 20, bool)
        known[self.keys >> np.uint64(22)] = True
        for a, b, (word, key, value) in word_features(raw, begins, ends):
            maybe = np.flatnonzero(known[key >> np.uint64(22)])
            place = np.minimum(np.searchsorted(self.keys, key[maybe]), len(self.keys) - 1)
            right = self.keys[place] == key[maybe]
            maybe, place = maybe[right], place[right]
            values[a:b, 0] = np.bincount(word[maybe], value[maybe] * self.weights[place], b - a)
        return values


class Landmarks:
    """Kernel values between words and some landmark words."""

    def __init__(self, raw: np.ndarray, begins: np.ndarray, ends: np.ndarray):
        parts = [(word + a, key, value) for a, _, (word, key, value) in word_features(raw, begins, ends)]
        word, key, value = (np.concatenate(p) for p in zip(*parts))
        order = np.argsort(key, kind="stable")
        self.word, self.value, self.count = word[order], value[order], len(begins)
        self.keys, self.first, self.times = np.unique(key[order], return_index=True, return_counts=True)

    def kernel(self, raw: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(first word, one after the last, a row for each) for parts of some words."""
        for a, b, (word, key, value) in word_features(raw, begins, ends):
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[place] == key
            place, word, value = place[known], word[known], value[known]
            times = self.times[place]
            pair = np.repeat(np.arange(len(place)), times)
            entry = self.first[place][pair] + np.arange(len(pair)) - (np.cumsum(times) - times)[pair]
            yield a, b, np.bincount(word[pair] * self.count + self.word[entry], value[pair] * self.value[entry],
                                    (b - a) * self.count).reshape(b - a, self.count)

    def fold(self, weights: np.ndarray) -> Weights:
        """One weight for each subsequence from one for each landmark."""
        return Weights(self.keys, np.add.reduceat(self.value * weights[self.word], self.first))


def train_svm(x: np.ndarray, label: np.ndarray, cost: float, rounds: int = 20) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss; the last column
    of ``x`` is one.  Both labels count the same in all."""
    sign = np.where(label, 1.0, -1.0).astype(np.float32)
    weight = (cost / np.where(label, label.sum(), (~label).sum()) * len(x) / 2).astype(np.float32)
    w, inside = np.zeros(x.shape[1]), None
    for _ in range(rounds):
        near = sign * (x @ w.astype(np.float32)) < 1
        if inside is not None and (near == inside).all():
            break
        inside = near
        scaled = x[near] * np.sqrt(weight[near, None])
        w = np.linalg.solve((scaled.T @ scaled).astype(float) + np.eye(len(w)), scaled.T @ (sign * np.sqrt(weight))[near])
    return w


def fit_weights(passages: pa.Array, label: np.ndarray, landmarks: int, cost: float) -> Weights:
    """Train on passages, with the words as landmarks that tell the labels apart best, and
    as many that are frequent."""
    raw, _, begins, ends, number, row = distinct_words(passages)
    toxic = np.bincount(number, label[row], len(begins))
    times = np.bincount(number, minlength=len(begins))
    share = label[row].mean()
    apart = np.abs(toxic - share * times) / np.sqrt(times * share * (1 - share) + 1)
    chosen = np.unique(np.concatenate([np.argsort(-x, kind="stable")[:landmarks // 2] for x in (apart, times)]))
    marks = Landmarks(raw, begins[chosen], ends[chosen])
    size, turn = np.linalg.eigh(np.concatenate([rows for _, _, rows in marks.kernel(raw, begins[chosen], ends[chosen])]))
    useful = size > 1e-6 * size[-1]
    project = turn[:, useful] / np.sqrt(size[useful])

    x = np.zeros((len(passages), useful.sum() + 1), np.float32)
    x[:, -1] = 1
    order = np.argsort(number, kind="stable")
    first = np.searchsorted(number[order], np.arange(len(begins) + 1))
    for a, b, rows in marks.kernel(raw, begins, ends):
        rows = (rows @ project).astype(np.float32)
        for token in np.array_split(order[first[a]:first[b]], (first[b] - first[a]) // 10_000 + 1):
            np.add.at(x[:, :-1], row[token], rows[number[token] - a])
    return marks.fold(project @ train_svm(x, label, cost)[:-1])


def insults(column: pa.Array, values: W.Remembered) -> tuple[np.ndarray, np.ndarray]:
    """Number of words above each of ``LIMITS`` in every text, and of all words."""
    raw, hashes, begins, ends, number, row = distinct_words(column)
    above = np.searchsorted(LIMITS, values(raw, hashes, begins, ends)[:, 0])[number]
    table = np.bincount(row * (len(LIMITS) + 1) + above, minlength=len(column) * (len(LIMITS) + 1)).reshape(len(column), -1)
    return table[:, ::-1].cumsum(1)[:, ::-1][:, 1:], table.sum(1)


def design(hits: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Inputs of the regression: the length matters only for texts with insults."""
    some = hits > 0
    return np.column_stack([np.log1p(hits), some * np.log1p(length), some, np.ones(len(length))])


def fit_logistic(x: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Coefficients of a logistic regression, and their weighted log-loss."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        w = w + np.linalg.solve(curve, x.T @ (weight * (label - p)) - 1e-2 * w)
    p = np.clip(1 / (1 + np.exp(-np.clip(x @ w, -30, 30))), 1e-9, 1 - 1e-9)
    return w, float(-(weight * np.where(label, np.log(p), np.log(1 - p))).sum())


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", training_docs: int = 3000, training_passages: int = 6000,
                   landmarks: int = 800, cost: float = 0.3) -> DataFrame:
    """Probability that a text is toxic: (id, score, predicted).

    The model is fitted on about ``training_docs`` documents with each label, chosen by the
    hash of their ids: half of them give up to ``training_passages`` passages a label, of
    at most 20 words each, for the word values; the other half show how many insults make a text toxic.
    Whole texts are scored.  Null and empty texts count as texts without words.  Rows without a label
    are not learned from; if all labels are equal, every text gets that label, and 0
    if there is none.  Repeated rows get equal results.
    """
    spark = docs.sparkSession
    known = (labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg((F.max(label_col) > 0).alias("label")))
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    constant = rows.select(F.col("id").alias(id_col), F.lit(float(True in sizes)).alias("score"), F.lit(int(True in sizes)).alias("predicted"))
    if len(sizes) < 2:
        return constant

    million = 1_000_000
    share = F.when(F.col("label"), min(1.0, training_docs / sizes[True])).otherwise(min(1.0, training_docs / sizes[False]))
    place = F.pmod(F.xxhash64("id"), F.lit(million))
    # Some thousand ids and labels: the texts they belong to are found without a shuffle.
    sample = known.filter(place < share * million).withColumn("fits", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(2)) == 0)
    sample = cut_lineage(rows.join(F.broadcast(sample), "id").select("text", "label", "fits"))
    passages = sample.filter("fits").select("label", F.explode(F.regexp_extract_all(
        "text", F.lit(r"\S+(?:[^\S\n]+\S+){0,19}"), F.lit(0))).alias("text"))
    found = {r.label: r["count"] for r in passages.groupBy("label").count().collect()}
    if len(found) < 2:
        return constant
    wanted = F.when(F.col("label"), training_passages / found[True]).otherwise(training_passages / found[False])
    table = passages.filter(F.pmod(F.xxhash64("text"), F.lit(million)) < wanted * million).toArrow()
    label = table.column("label").to_numpy()
    if len(np.unique(label)) < 2:
        return constant
    weights = fit_weights(table.column("text").combine_chunks(), label, landmarks, cost)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = W.Remembered(weights, 1)
        for batch in W.chunks(batches, "text", 1 << 19):
            hits, length = insults(batch.column("text"), values)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(length), pa.array(hits.tolist(), pa.list_(pa.int64()))], names=["label", "length", "hits"])

    shown = sample.filter("not fits").select("text", "label").mapInArrow(count, "label boolean, length long, hits array<long>").toArrow()
    label = shown.column("label").to_numpy().astype(bool)
    if len(np.unique(label)) < 2:
        return constant
    length, hits = shown.column("length").to_numpy(), np.array(shown.column("hits").to_pylist())
    weight = np.where(label, sizes[True] / label.sum(), sizes[False] / (~label).sum()) * len(label) / sum(sizes.values())
    fits = [fit_logistic(design(hits[:, k], length), label, weight) for k in range(len(LIMITS))]
    limit = int(np.argmin([loss for _, loss in fits]))
    model = spark.sparkContext.broadcast((weights, limit, fits[limit][0]))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, limit, coefficients = model.value
        values = W.Remembered(weights, 1)
        for batch in W.chunks(batches, "text", 1 << 19):
            hits, length = insults(batch.column("text"), values)
            score = 1 / (1 + np.exp(-np.clip(design(hits[:, limit], length) @ coefficients, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                             names=["id", "score", "predicted"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a fifth of them, by checksum."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    scored = score_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
