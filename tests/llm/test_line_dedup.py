"""Line dedup against a direct version that walks through all texts."""

import random
import re

from pyspark.sql import functions as F

from tallyspark.llm.line_dedup import dedupe_lines

DOCS = "doc_id long, text string, id string, unit int"  # with names that the operator uses itself


def cut(text):
    """Units of a text with the white space before each."""
    marked = re.sub(r"([.!?…][\"')\]»”’]{0,2}(?=[ \t])|[。！？](?![\s”」]))", "\\1\0", text.replace("\n", "\0\n"))
    return marked.split("\0")


def walk(texts, window=3):
    units = {k: cut(t) for k, t in texts.items() if t is not None}
    places = {}
    for k in sorted(units):
        bare = [u.strip(" \t\r\n") for u in units[k]]
        for i in range(max(len(bare) - window, 0) + 1):
            if any(bare[i:i + window]):
                places.setdefault(tuple(bare[i:i + window]), []).append((k, i))
    later = {}
    for first, *rest in places.values():
        for k, i in rest:
            later.setdefault(k, set()).update(range(i, i + window))
    for first, *rest in places.values():  # repeats must not eat into the first occurrence
        if rest and rest[0][0] == first[0] and rest[0][1] < first[1] + window:
            later[first[0]] -= set(range(first[1], first[1] + window))
    out = dict(texts)
    for k, gone in later.items():
        text, broken, started = "", False, True
        for i, unit in enumerate(units[k]):
            if i in gone:
                broken, started = broken or unit.startswith("\n"), False
                continue
            if not started:
                bare = re.sub(r"^(\n|[^\S\n]+)", "", unit)
                unit = bare if set(range(i)) <= gone else "\n" + bare if broken or unit.startswith("\n") else unit
            text, broken, started = text + unit, False, True
        out[k] = text
    return out


def deduped(spark, texts):
    df = spark.createDataFrame([(k, t, "x", 0) for k, t in texts.items()], DOCS).repartition(5)
    return {r.doc_id: r.text for r in dedupe_lines(df).collect()}


def test_equals_walking_through_all_texts(spark):
    random.seed(5)
    # Made-up sentences and lines, few enough to repeat often.
    parts = ["One.", "Two two!", "Three (3.5)?", "”Four.”", "five", "", "  ", "\tsix", "七。", "八。九"]
    texts = {k: "".join(random.choice(parts) + random.choice([" ", "\n", "  ", "\n"]) for _ in range(random.randrange(14)))
             for k in range(400)}
    assert deduped(spark, texts) == walk(texts)


def test_frequent_windows_are_found_wherever_they_are(spark):
    texts = {k: f"own {k}\na\nb\nc\nlast {k}" for k in range(3000)}
    assert deduped(spark, texts) == {k: f"own {k}\nlast {k}" if k else texts[0] for k in texts}


def test_first_occurrences_stay_whole(spark):
    assert deduped(spark, {1: "x\nx\nx\nx\nx"}) == {1: "x\nx\nx"}


def test_a_very_long_text(spark):
    text = "\n".join(f"line {k % 50_000}" for k in range(100_000))
    assert deduped(spark, {1: text, 2: None})[1] == "\n".join(f"line {k}" for k in range(50_000))


def test_no_rows_and_repeated_ids(spark):
    df = spark.createDataFrame([(1, "a\nb\nc", "x", 0), (1, "a\nb\nc", "x", 0), (None, "a\nb\nc", "x", 0)], DOCS)
    assert [r.text for r in dedupe_lines(df).collect()] == ["a\nb\nc"] * 3
    assert dedupe_lines(df.filter(F.lit(False))).collect() == []
