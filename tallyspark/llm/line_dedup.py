"""Remove repeated passages by windows of consecutive lines and sentences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tallyspark.session import cut_lineage

#: Stands between two units while a text is cut: a code point that no text may hold.
CUT = "\ufdd0"
#: The end of a sentence, if white space follows or, in Chinese and Japanese, a character.
SENTENCE_END = "([.!?\u2026][\"')\\]\u00bb\u201d\u2019]{0,2}(?=[ \\t])|[\u3002\uff01\uff1f](?![\\s\u201d\u300d]))"
WHITE = " \t\r\n"
#: Windows in more than one of so many places are looked for, and shuffled in ``SALTS`` parts.
FREQUENT = 1000
SALTS = 64


def units(text: Column) -> Column:
    """Sentences of a text, each with the white space before it.  A line break ends one."""
    return F.split(F.regexp_replace(F.replace(text, F.lit("\n"), F.lit(CUT + "\n")), SENTENCE_END, "$1" + CUT), CUT)


def windows_of(texts: DataFrame, window: int) -> DataFrame:
    """(a, b, id, unit) for each window of (id, text): a hash of 128 bits and its first unit.

    A text with fewer units than ``window`` is one window of all of them.  Windows that
    hold only white space are left out.
    """
    words = F.transform(units(F.col("text")), lambda unit: F.trim(unit, F.lit(WHITE)))
    hashes = texts.select("id", F.transform(words, lambda unit: F.struct(
        F.xxhash64(unit).alias("a"), F.xxhash64(F.lit(1), unit).alias("b"))).alias("units"))
    run = [F.get("units", F.col("unit") + k) for k in range(window)]
    blank = F.xxhash64(F.lit(""))
    return (hashes.select("units", "id", F.explode(F.sequence(F.lit(0), F.greatest(F.size("units") - window, F.lit(0)))).alias("unit"))
            .filter(F.greatest(*[F.coalesce(unit["a"] != blank, F.lit(False)) for unit in run]))
            .select(*[F.xxhash64(*[unit[n] for unit in run]).alias(n) for n in "ab"], "id", "unit"))


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Later occurrences of windows, and first ones that the next one overlaps: (id, unit,
    later).  The first is the one with the smallest id, then unit.

    One shuffle brings equal windows together.  The most frequent ones, estimated on a part
    of the texts, are spread by id, and their parts' first occurrences compared afterwards.
    """
    part = texts.filter(F.pmod(F.xxhash64("id"), F.lit(SALTS)) == 0)
    frequent = (windows_of(part, window).groupBy("a", "b").count().filter("count >= 20")
                .orderBy(F.desc("count"), "a", "b").limit(FREQUENT).select("a", "b", F.lit(True).alias("frequent")))
    salt = F.when(F.col("frequent"), F.pmod(F.xxhash64("id"), F.lit(SALTS)))
    spread = windows_of(texts, window).join(F.broadcast(frequent), ["a", "b"], "left").select("a", "b", salt.alias("salt"), "id", "unit")
    same = Window.partitionBy("a", "b", "salt").orderBy("id", "unit")
    found = cut_lineage(spread.withColumns({"later": F.lag("unit").over(same).isNotNull(), "overlapped": F.coalesce(
        (F.lead("id").over(same) == F.col("id")) & (F.lead("unit").over(same) < F.col("unit") + window), F.lit(False))})
                        .filter("later or overlapped or salt is not null"))
    everywhere = Window.partitionBy("a", "b").orderBy("id", "unit")
    first = found.filter("salt is not null and not later").withColumn(
        "later", F.lag("unit").over(everywhere).isNotNull())
    return (found.filter("salt is null or later").unionByName(first).filter("later or overlapped")
            .select("id", "unit", "later"))


def without(text: Column, covered: Column) -> Column:
    """A text without the units at the sorted places ``covered``.  What stands before and
    after a gap stays on separate lines if a line ended in between."""
    begins = F.filter(covered, lambda k, i: (i == 0) | (F.get(covered, i - 1) != k - 1))
    ends = F.filter(covered, lambda k, i: (i == F.size(covered) - 1) | (F.get(covered, i + 1) != k + 1))

    def part(cut, first, last):
        return F.slice(cut["units"], first + 1, F.greatest(last - first, F.lit(0)))

    def kept(cut, i):
        before, after = F.get(cut["ends"], i - 1) + 1, F.coalesce(F.get(cut["begins"], i), F.size(cut["units"]))
        own = F.array_join(part(cut, F.when(i == 0, 0).otherwise(before), after), "")
        bare = F.regexp_replace(own, "^(\\n|[^\\S\\n]+)", "")
        broken = F.exists(part(cut, F.get(cut["begins"], i - 1), before), lambda unit: unit.startswith("\n"))
        return (F.when((i == 0) | (own == ""), own).when((i == 1) & (F.get(cut["begins"], F.lit(0)) == 0), bare)
                .when(broken, F.concat(F.lit("\n"), bare)).otherwise(own))

    # One element, so that the text is cut once however often its units are named.
    cuts = F.array(F.struct(units(text).alias("units"), begins.alias("begins"), ends.alias("ends")))
    return F.get(F.transform(cuts, lambda cut: F.array_join(
        F.transform(F.sequence(F.lit(0), F.size(cut["begins"])), lambda i: kept(cut, i)), "")), F.lit(0))


def dedupe_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 window: int = 3) -> DataFrame:
    """Return ``docs`` with later occurrences of repeated windows cut from the text.

    A window is ``window`` consecutive lines, or sentences where a line has several, without
    the white space around them.  Overlapping windows are merged, so a repeated passage of
    any length goes as a whole.  The first occurrence stays: the one with the smallest id, then
    the first in the text, and repeats that overlap it are cut only beyond it.
    A text of which nothing is left becomes empty.  Null texts, empty texts and rows without
    an id stay as they are; rows that share an id are treated as one text and keep the same
    units.  All other columns pass through.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id is not null and text is not null")
    places = (repeated_windows(texts, window).groupBy("id")
              .agg(F.collect_set(F.when(F.col("later"), F.col("unit"))).alias("later"),
                   F.collect_set(F.when(~F.col("later"), F.col("unit"))).alias("kept"))
              .filter(F.size("later") > 0))

    def all_units(starts: str) -> Column:
        return F.array_distinct(F.flatten(F.transform(starts, lambda unit: F.sequence(unit, unit + (window - 1)))))

    covered = places.select("id", F.sort_array(F.array_except(all_units("later"), all_units("kept"))).alias("covered"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id")).join(covered.filter(F.size("covered") > 0), "id", "left")
    old = F.col("row")[text_col]
    text = F.when(F.col("covered").isNull(), old).otherwise(without(old, F.col("covered")))
    return rows.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without their repeated passages."""
    return dedupe_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
