"""Find benchmark passages in training texts by spaced seeds.

A seed hashes the tokens at the ones of a mask and ignores those at its zeros, so it
still matches where an ignored token was replaced.  Hits are then verified token by
token along their alignment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tallyspark.session import broadcast_if_few

#: Some mask fits into every overlap of 13 tokens of which two are replaced.
MASKS = ("1101011", "1011101", "1110011")
#: One more, for items of 7 to 10 tokens.
SHORT_MASK = "111011"
#: Benchmark seeds up to this number are broadcast (some 50 MB); more are shuffled.
BROADCAST_SEEDS = 1_000_000


def tokens(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), "[^\\p{L}\\p{N}]+", " ")), " ")


def _seeds(texts: DataFrame, masks: Sequence[str]) -> DataFrame:
    """(id, place, seed) for each mask at each token of columns ``id`` and ``text``."""
    hashed = texts.select("id", F.transform(tokens(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))

    def at(mask: str):
        chosen = [k for k, bit in enumerate(mask) if bit == "1"]
        return lambda i: F.struct(i.alias("place"), F.xxhash64(
            F.lit(mask), *[F.get("words", i + k) for k in chosen]).alias("seed"))

    least = max(map(len, masks))
    found = [F.when(F.size("words") >= least, F.transform(
        F.sequence(F.lit(0), F.size("words") - len(m)), at(m))).otherwise(F.array()) for m in masks]
    return hashed.select("id", F.inline(F.concat(*found)))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  masks: Sequence[str] = MASKS, overlap: int = 13,
                  min_share: float = 0.8) -> DataFrame:
    """Overlaps of documents with benchmark items: (id, item, start, matched).

    A document and an item overlap if, along one alignment, at least ``min_share`` of
    some ``overlap`` consecutive tokens are equal (of the whole item if it is shorter).
    ``start`` is the document's token where the item begins (negative if it begins
    before), ``matched`` the number of equal tokens.  Items shorter than the masks and
    null or empty texts overlap with nothing; repeated rows count as one.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).distinct()
    if items.filter(F.size(tokens(F.col("text"))) <= 10).head(1):
        masks = (*masks, SHORT_MASK)
    wanted = _seeds(items, masks).select(F.col("id").alias("item"), F.col("place").alias("item_place"), "seed")
    if wanted.count() <= BROADCAST_SEEDS:
        wanted = F.broadcast(wanted)
    hits = (_seeds(texts, masks).join(wanted, "seed")
            .select("id", "item", (F.col("place") - F.col("item_place")).alias("start")).distinct())
    hits = broadcast_if_few(hits)  # few texts are hit, and only these are looked at again

    item_words = items.select(F.col("id").alias("item"), tokens(F.col("text")).alias("item_words"))
    n = F.size("item_words")
    padding = F.array_repeat(F.lit(None).cast("string"), n)  # an item may begin before the text
    beside = F.slice(F.concat(padding, tokens(F.col("text"))), F.col("start") + n + 1, n)
    equal = F.zip_with("item_words", beside, lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int"))
    aligned = (texts.join(hits, "id").join(item_words, "item")
               .select("id", "item", "start", F.least(n, F.lit(overlap)).alias("length"),
                       F.posexplode(equal).alias("place", "equal")))
    alignment = ["id", "item", "start", "length"]
    window = Window.partitionBy(alignment).orderBy("place").rowsBetween(1 - overlap, 0)
    return (aligned.withColumn("near", F.sum("equal").over(window))
            .groupBy(alignment).agg(F.max("near").alias("near"), F.sum("equal").alias("matched"))
            .filter(F.col("near") >= F.ceil(F.col("length") * min_share))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "start", "matched"))


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contamination(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"),
                         spark.read.parquet(f"{data_dir}/benchmark.parquet"))
