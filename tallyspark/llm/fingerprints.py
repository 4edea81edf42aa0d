"""Text fingerprints from prefix polynomial hashes.

The hash of a text's first k characters is kept for every k.  Differences of two entries
give the hash of any span, so spans are compared in constant time, the longest common
extension of two places is found by binary search, and the spans at all places are
hashed at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_103_515_245, 1_664_525_013)
SPAN = 12
SKETCH = 64
_powers = [np.ones((2, 1), np.uint64) for _ in PRIMES]


def _power_table(k: int, n: int) -> np.ndarray:
    """Powers of the k-th base and of its inverse, modulo the k-th prime."""
    p = np.uint64(PRIMES[k])
    if _powers[k].shape[1] < n:
        table = np.ones((2, 1), np.uint64)
        bases = np.array([BASES[k], pow(BASES[k], -1, PRIMES[k])], np.uint64)[:, None]
        step = bases
        while table.shape[1] < n:
            table = np.hstack([table, table * step % p])
            step = step * step % p
        _powers[k] = table
    return _powers[k][:, :n]


class PrefixHashes:
    """Prefix hashes of a text, modulo two primes."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.n = len(codes)
        self.sums = []
        for k, p in enumerate(PRIMES):
            terms = codes * _power_table(k, self.n)[0] % np.uint64(p)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)]) % np.uint64(p))

    def spans(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """62-bit hash of each span [begin, end)."""
        parts = []
        for k, p in enumerate(np.array(PRIMES, np.uint64)):
            difference = self.sums[k][ends] + p - self.sums[k][begins]
            parts.append(difference % p * _power_table(k, self.n + 1)[1][begins] % p)
        return (parts[0] << np.uint64(31)) | parts[1]

    def span(self, begin: int, end: int) -> int:
        return int(self.spans(np.array([begin]), np.array([end]))[0])

    def common_extension(self, i: int, other: "PrefixHashes", j: int) -> int:
        """Length of the longest equal text from place ``i`` here and ``j`` in ``other``."""
        low, high = 0, min(self.n - i, other.n - j)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(i, i + middle) == other.span(j, j + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> str:
        """Hash of the whole text, then the ``SKETCH`` smallest of its span hashes."""
        length = min(SPAN, self.n)
        begins = np.arange(self.n - length + 1)
        spans = self.spans(begins, begins + length) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        if len(spans) > 8 * SKETCH:  # few can be among the smallest; the exact choice follows
            smallest = np.unique(np.partition(spans, 4 * SKETCH)[:4 * SKETCH])
            spans = smallest if len(smallest) >= SKETCH else spans
        return f"{self.span(0, self.n):016x}" + np.unique(spans)[:SKETCH].astype(">u4").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Estimated share of their spans that two texts have in common, from 0 to 1."""
    if a == b:
        return 1.0
    x, y = ({f[k:k + 8] for k in range(16, len(f), 8)} for f in (a, b))
    smallest = sorted(x | y)[:SKETCH]
    jaccard = sum(s in x and s in y for s in smallest) / len(smallest)
    return 2 * jaccard / (1 + jaccard)


RESULT = ("id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, same_start bigint")


def _hashed(text: str) -> tuple[PrefixHashes, str]:
    hashes = PrefixHashes(text)
    return hashes, hashes.fingerprint()


def compare_with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint documents and their edited texts, in order: only one document and the
    next are held at a time, wherever the batches end."""
    names = [c.split()[0] for c in RESULT.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int64()]
    here = None
    for batch in batches:
        rows = []
        for block, guest, number, text in zip(*(batch.column(c) for c in ("block", "guest", "id", "text"))):
            after = (block.as_py(), guest.as_py(), number.as_py(), text.as_py())
            hashed = None if here is None and after[1] else _hashed(after[3])
            if here and here[0][0] == after[0] and not here[0][1]:
                (_, _, own_id, own), (hashes, own_print) = here
                half = len(own) // 2
                edited = own[:len(own) - half] + after[3][:half]
                edited_hashes, edited_print = _hashed(edited)
                rows.append((own_id, len(own), hashlib.sha256(edited.encode()).hexdigest(), own_print, edited_print,
                             likeness(own_print, edited_print), likeness(own_print, hashed[1]),
                             hashes.common_extension(0, edited_hashes, 0)))
            here = after, hashed
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=names)


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          blocks: int | None = None) -> DataFrame:
    """Fingerprint each text, the text with its last half replaced by the beginning of
    the next document, and say how alike they are.  ``same_start`` is how many characters
    a text shares with its edited text from the start.

    Documents are put into ``blocks`` of neighbours by id (by default four for each shuffle
    partition), whose borders are quantiles of the ids.  The document at a border is also
    copied to the end of the block before, so every document meets its successor in one
    task and texts move once.  The driver holds the borders only.

    A null text counts as empty.  Rows with the same id follow each other in the order
    of their texts; rows without an id are left out.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text")).filter("id is not null")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = blocks or 4 * parts
    first, quantiles = texts.agg(F.min("id"), F.percentile_approx(
        "id", [k / blocks for k in range(1, blocks)] or [0.5], max(10_000, 4 * blocks))).first()
    borders = np.unique(np.array([q for q in quantiles or [] if q > first], np.int64))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("id").to_numpy()
            block = np.searchsorted(borders, own, side="right")
            begins = np.flatnonzero((own == first) | np.isin(own, borders))
            # The first document of all follows the last one.
            before = np.where(own[begins] == first, len(borders), block[begins] - 1)
            guests = batch.take(pa.array(begins))
            for rows, number, guest in ((batch, block, False), (guests, before, True)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number.astype(np.int64)), pa.array(np.full(len(number), guest)), *rows.columns],
                    names=["block", "guest", "id", "text"])

    dealt = texts.mapInArrow(deal, "block bigint, guest boolean, id bigint, text string")
    return (dealt.repartition(parts, "block").sortWithinPartitions("block", "guest", "id", "text")
            .mapInArrow(compare_with_next, RESULT).withColumnRenamed("id", id_col))


def fingerprint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents."""
    return fingerprint_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
