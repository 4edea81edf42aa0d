"""Pack tokenised documents into training sequences by best-fit decreasing.

Best fit only looks at lengths, and there are no more lengths than a sequence has
tokens.  So the plan is made for counts of equally long pieces, with a segment tree over
the remaining capacities, and is small however many documents there are.  Pieces then
take their places by their rank among pieces of their length.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyspark.session import cut_lineage

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose tokens a worker keeps at a time.
CACHED_WORDS = 200_000


class WordTokens(dict):
    """Token ids of words and the space before them, as little-endian bytes."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        super().__init__()
        self.special = tuple(special)
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self.encode(" " + word)
        return ids

    #: Only here may a token cross the border between two words.
    spaces = re.compile(r"\s | \s")

    def text_ids(self, text: str) -> bytes:
        if self.spaces.search(text) or any(token in text for token in self.special):
            return self.encode(text)
        first, *words = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, words))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_special_tokens(rank_file: str) -> dict[str, int]:
    """Special tokens and ids, from the tokenizer's JSON file beside its rank file."""
    with open(os.path.splitext(rank_file)[0] + ".json", encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def cut_pieces(docs: DataFrame, ranks: dict[bytes, int], special: dict[str, int], id_col: str, text_col: str,
               capacity: int, end_id: int) -> DataFrame:
    """Tokenise and cut: (id, piece, start, length, ids_crc32, task, rank), where ``rank``
    counts the pieces of the same length in the same task."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen = WordTokens(shared.value, special), Counter()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = words.text_ids(text.as_py() or "") + end
                total = len(ids) // 4
                start, stop = 0, total % capacity or min(total, capacity)
                piece = 0
                while start < total:
                    length = stop - start
                    rows.append((doc, piece, start, length, zlib.crc32(ids[4 * start:4 * stop]), seen[length]))
                    seen[length] += 1
                    piece, start, stop = piece + 1, stop, stop + capacity
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([
                pa.array(columns[0], batch.schema.field("id").type), pa.array(columns[1], pa.int32()),
                *(pa.array(c, pa.int64()) for c in columns[2:])],
                names=["id", "piece", "start", "length", "ids_crc32", "rank"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        cut, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, rank bigint"
    ).withColumn("task", F.spark_partition_id())


class Capacities:
    """Segment tree over remaining capacities: finds the tightest that is open."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.size)

    def set(self, remaining: int, is_open: bool) -> None:
        k = self.size + remaining
        self.open[k] = is_open
        while k > 1:
            k //= 2
            self.open[k] = self.open[2 * k] or self.open[2 * k + 1]

    def tightest(self, length: int) -> int | None:
        """Smallest open capacity of at least ``length``."""
        k = self.size + length
        while not self.open[k]:
            while k & 1:  # a right child: nothing further right below this parent
                k //= 2
            if k == 0:
                return None
            k += 1
        while k < self.size:
            k = 2 * k if self.open[2 * k] else 2 * k + 1
        return k - self.size


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing for ``counts`` pieces of each length.

    Returns runs (length, first rank, end rank, first sequence, pieces in each sequence,
    offset): the pieces of a length from the first rank on fill sequence after sequence.
    """
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # remaining: (first sequence, number)
    tree, sequences, runs = Capacities(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                each = capacity // length
                room, first, number = capacity, sequences, -(-left // each)
                sequences += number
            else:
                first, number = groups[room].pop()
                if not groups[room]:
                    tree.set(room, False)
                each = room // length
            used = min(number, left // each)
            rests = [(first, used, each)] if used else []
            if used < number and left > used * each:  # the last pieces fill a sequence in part
                rests.append((first + used, 1, left - used * each))
            for begin, many, per in rests:
                runs.append((length, rank, rank + many * per, begin, per, capacity - room))
                rank, left = rank + many * per, left - many * per
                groups[room - per * length].append((begin, many))
                tree.set(room - per * length, True)
            filled = sum(many for _, many, _ in rests)
            if filled < number:
                groups[room].append((first + filled, number - filled))
                tree.set(room, True)
    return runs


def pack_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Place all documents in sequences of at most ``capacity`` tokens.

    Returns (id, piece, start, length, ids_crc32, sequence_id, offset), one row a piece.
    A document is its token ids and then ``end_id``; a null or empty text is ``end_id``
    alone.  A special token that stands in a text is one id.  Only longer documents are cut, into full pieces after a first piece that
    takes the rest.  Repeated rows are packed as often as they come.
    """
    spark = docs.sparkSession
    pieces = cut_lineage(cut_pieces(docs, read_ranks(rank_file), read_special_tokens(rank_file), id_col, text_col,
                                    capacity, end_id))
    tasks = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    # At most one row for each length: no more than a sequence has tokens.
    counts = {r["length"]: r["n"] for r in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.createDataFrame(
        plan_packing(counts, capacity),
        "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, each bigint, filled bigint")

    earlier = F.coalesce(F.expr("sum(n) over (partition by length order by task "
                                "rows between unbounded preceding and 1 preceding)"), F.lit(0))
    ranked = (pieces.join(tasks.select("length", "task", earlier.alias("earlier")), ["length", "task"])
              .withColumn("place", F.col("earlier") + F.col("rank")))
    by_length = runs.groupBy("length").agg(F.sort_array(F.collect_list(F.struct(
        "first_rank", "end_rank", "first_sequence", "each", "filled"))).alias("runs"))
    run = F.element_at(F.filter("runs", lambda r: (r["first_rank"] <= F.col("place")) & (F.col("place") < r["end_rank"])), 1)
    inside = F.col("place") - F.col("run.first_rank")
    return (ranked.join(F.broadcast(by_length), "length").withColumn("run", run)
            .select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
                    (F.col("run.first_sequence") + F.floor(inside / F.col("run.each"))).alias("sequence_id"),
                    (F.col("run.filled") + inside % F.col("run.each") * F.col("length")).alias("offset")))


def packing_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents; the rank file lies in ``tokenizer_dir`` (else $TOKENIZER_DIR)."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
