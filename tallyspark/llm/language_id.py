"""Identify languages by piece unigrams, summed over all segmentations.

Each language gives every piece of a fixed vocabulary a probability.  A word's
probability is the sum over all ways to cut it into pieces, by the forward algorithm; a
text's is the product over its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyspark.llm import words as W
from tallyspark.llm.packing import read_ranks, tokenizer_file
from tallyspark.session import cut_lineage

#: Probabilities of words with more bytes are summed as logarithms, which is slower, as
#: they may be too small for a number.
PLAIN_BYTES = 40


class Vocabulary:
    """Sorted hashes of some pieces, and the lengths that they have."""

    def __init__(self, pieces: list[bytes]):
        ends = np.cumsum([len(p) for p in pieces])
        self.hashes = np.unique(W.span_hashes(np.frombuffer(b"".join(pieces), np.uint8), np.r_[0, ends[:-1]], ends))
        self.lengths = sorted({len(p) for p in pieces})

    def __len__(self) -> int:
        return len(self.hashes)


class Lattice:
    """All pieces found in some distinct words, as arcs between byte positions."""

    def __init__(self, vocabulary: Vocabulary, raw: np.ndarray, begins: np.ndarray, ends: np.ndarray, logs: bool):
        """Words are spans of ``raw`` and get a space in front, as pieces that begin a word
        have.  With ``logs``, all sums are of logarithms."""
        self.logs, vocabulary, lengths = logs, vocabulary.hashes, vocabulary.lengths
        sizes = ends - begins + 1
        self.first = np.concatenate([[0], np.cumsum(sizes)])  # of each word in the new text
        source = np.arange(self.first[-1]) - np.repeat(self.first[:-1] + 1 - begins, sizes)
        text = raw[np.maximum(source, 0)]
        text[self.first[:-1]] = 32
        stop = np.repeat(self.first[1:], sizes)
        word = np.repeat(np.arange(len(sizes)), sizes)
        sums, inverse = W.prefix_sums(text)
        known = np.zeros(1 << 20, bool)
        known[vocabulary >> np.uint64(44)] = True
        arcs, inside = [], np.arange(len(text))
        for length in lengths:
            inside = start = inside[inside + length <= stop[inside]]
            if not len(start):
                break
            hashes = W.mix((sums[start + length] - sums[start]) * inverse[start])
            maybe = known[hashes >> np.uint64(44)]
            start, hashes = start[maybe], hashes[maybe]
            piece = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            found = vocabulary[piece] == hashes
            start, piece = start[found], piece[found]
            arcs.append((start + word[start], np.full(len(start), length), piece, start - self.first[word[start]], word[start]))
        begin, length, self.piece, depth, self.word = (np.concatenate(x) for x in zip(*arcs))
        self.begin, self.end = begin, begin + length  # a word has one node more than bytes
        self.sources = self.first[:-1] + np.arange(len(sizes))
        self.sinks = self.sources + sizes
        self.nodes = int(self.first[-1]) + len(sizes)
        self.by_end = self._layers(depth + length)
        self.by_begin = self._layers(depth)[::-1]

    @staticmethod
    def _layers(depth: np.ndarray) -> list[np.ndarray]:
        order = np.argsort(depth, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Probability of reaching each node from its word's beginning."""
        return self._pass(self.sources, self.by_end, self.begin, self.end, weights)

    def backward(self, weights: np.ndarray) -> np.ndarray:
        return self._pass(self.sinks, self.by_begin, self.end, self.begin, weights)

    def _pass(self, first, layers, source, target, weights):
        sums, arcs = np.full(self.nodes, -np.inf if self.logs else 0.0), weights[self.piece]
        sums[first] = 0.0 if self.logs else 1.0
        if self.logs:
            arcs = np.log(arcs)
            for layer in layers:
                np.logaddexp.at(sums, target[layer], sums[source[layer]] + arcs[layer])
        else:
            for layer in layers:
                np.add.at(sums, target[layer], sums[source[layer]] * arcs[layer])
        return sums

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Log-probability of each word, over all segmentations."""
        found = self.forward(weights)[self.sinks]
        return found if self.logs else np.log(found)

    def shares(self, weights: np.ndarray) -> np.ndarray:
        """How likely each arc is in its word's segmentation."""
        alpha, beta, arcs = self.forward(weights), self.backward(weights), weights[self.piece]
        total = alpha[self.sinks][self.word]
        if self.logs:
            return np.exp(alpha[self.begin] + np.log(arcs) + beta[self.end] - total)
        return alpha[self.begin] * arcs * beta[self.end] / total


def lattices(vocabulary: Vocabulary, raw: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Lattices of short and long words, each with the places of its words."""
    long = ends - begins >= PLAIN_BYTES
    for logs in (False, True):
        chosen = np.flatnonzero(long == logs)
        if len(chosen):
            yield chosen, Lattice(vocabulary, raw, begins[chosen], ends[chosen], logs)


def word_scores(vocabulary: Vocabulary, weights: list[np.ndarray]) -> W.Remembered:
    """Log-probability of words in each language."""
    def compute(raw: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        logs = np.empty((len(begins), len(weights)))
        for chosen, lattice in lattices(vocabulary, raw, begins, ends):
            logs[chosen] = np.array([lattice.totals(w) for w in weights]).T
        return logs
    return W.Remembered(compute, len(weights))


def distinct_words(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Lower-cased bytes, sorted hashes, begins and ends of the distinct words, then for
    every word in the column its number among them and its row."""
    raw, rows = W.text_bytes(column)
    raw = W.lower_ascii(raw)
    begins, ends = W.word_spans(raw, rows)
    hashes, one, number = np.unique(W.span_hashes(raw, begins, ends), return_index=True, return_inverse=True)
    return raw, hashes, begins[one], ends[one], number, np.searchsorted(rows, begins, side="right") - 1


def fit_pieces(vocabulary: Vocabulary, texts: pa.Array, rounds: int = 4) -> np.ndarray:
    """Piece probabilities that make ``texts`` likely, by expectation maximisation."""
    raw, _, begins, ends, number, _ = distinct_words(texts)
    times = np.bincount(number, minlength=len(begins)).astype(float)
    parts = [(lattice, times[chosen][lattice.word]) for chosen, lattice in lattices(vocabulary, raw, begins, ends)]

    def smoothed(of_arcs) -> np.ndarray:
        counts = sum((np.bincount(lattice.piece, of_arcs(lattice) * n, len(vocabulary)) for lattice, n in parts),
                     np.zeros(len(vocabulary)))
        return (counts + 0.1) / (counts.sum() + 0.1 * len(vocabulary))

    weights = smoothed(lambda lattice: lattice.end - lattice.begin)
    for _ in range(rounds):
        weights = smoothed(lambda lattice: lattice.shares(weights))
    return weights


def identify_languages(docs: DataFrame, labelled: DataFrame, vocabulary_file: str, id_col: str = "doc_id",
                       text_col: str = "text", lang_col: str = "lang",
                       training_docs: int = 500, training_passages: int = 10_000) -> DataFrame:
    """Predict each text's language: (id, lang_pred, score, fit).

    The model is fitted on about ``training_passages`` passages of up to 20 words, from
    about ``training_docs`` texts, for each language of ``labelled``, all chosen by hash.
    It holds one probability for each piece and language.  ``score`` is the probability of the language given the text, if
    all are equally frequent; ``fit`` is the log-probability in that language per
    character, over the words without a digit: low for a text in none of the languages,
    null if it has no such word.  A null text, a text without a letter, and every text if
    nothing is labelled get ``und``, 0 and no ``fit``.  Repeated rows get equal results.
    """
    spark = docs.sparkSession
    known = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col(lang_col) == lang, min(1.0, training_docs / size)).otherwise(share)
    chosen = known.filter(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000)
    passages = cut_lineage(chosen.select(F.col(lang_col).alias("lang"), F.explode(F.regexp_extract_all(
        text_col, F.lit(r"\S+(?:\s+\S+){0,19}"), F.lit(0))).alias("text")))
    wanted = F.lit(0.0)
    for row in passages.groupBy("lang").count().collect():
        wanted = F.when(F.col("lang") == row["lang"], training_passages / row["count"]).otherwise(wanted)
    texts: dict[str, list[str]] = {}
    for row in passages.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < wanted * 1_000_000).collect():
        texts.setdefault(row[0], []).append(row[1])
    has_letter = F.coalesce(F.col(text_col).rlike("\\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), F.when(has_letter, F.col(text_col)).alias("text"))
    if not texts:
        return rows.select(F.col("id").alias(id_col), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(None).cast("double").alias("fit"))

    vocabulary = Vocabulary(list(read_ranks(vocabulary_file)))
    langs = sorted(texts)
    model = spark.sparkContext.broadcast(
        (vocabulary, [fit_pieces(vocabulary, pa.array(texts[lang])) for lang in langs]))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores_of = word_scores(*model.value)
        for batch in W.chunks(batches, "text", 1 << 19):
            raw, hashes, begins, ends, number, row = distinct_words(batch.column("text"))
            scores = scores_of(raw, hashes, begins, ends)
            logs = np.array([np.bincount(row, of_lang[number], batch.num_rows) for of_lang in scores.T])
            best = logs.argmax(0)
            score = 1 / np.exp(logs - logs.max(0)).sum(0)
            digits, characters = (np.concatenate([[0], np.cumsum(x)]) for x in (
                (raw >= 48) & (raw <= 57), (raw & 0xC0) != 0x80))
            plain = digits[ends] == digits[begins]
            sizes = np.where(plain, characters[ends] - characters[begins] + 1, 0)  # with the space before each word
            sizes = np.bincount(row, sizes[number], batch.num_rows)
            plain_logs = np.array([np.bincount(row, np.where(plain, of_lang, 0)[number], batch.num_rows) for of_lang in scores.T])
            fit = plain_logs[best, np.arange(batch.num_rows)] / np.maximum(sizes, 1)
            known = batch.column("text").is_valid().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.where(known, np.array(langs, object)[best], "und"), pa.string()),
                 pa.array(np.where(known, score, 0.0)), pa.array(fit, mask=~known | (sizes == 0))],
                names=["id", "lang_pred", "score", "fit"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double, fit double")
            .withColumnRenamed("id", id_col))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of them, by checksum."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def language_id_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Languages of all documents, learned from those that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    found = identify_languages(docs.drop("lang"), docs.filter(~held_out(F.col("doc_id"))),
                               tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
