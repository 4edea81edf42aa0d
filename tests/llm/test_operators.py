"""Operators on small made-up rows, odd ones included."""

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyspark.llm.decontaminate import contamination
from tallyspark.llm.fingerprints import PrefixHashes, fingerprint_documents
from tallyspark.llm.language_id import identify_languages, language_id_job
from tallyspark.llm.licence_scan import TEMPLATES, scan_licences
from tallyspark.llm.line_dedup import dedupe_lines
from tallyspark.llm.packing import pack_documents, plan_packing, tokenizer_file
from tallyspark.llm.preferences import format_preferences
from tallyspark.llm.url_filter import filter_urls

DOCS = "doc_id long, text string, id string, line int"  # with names that operators use themselves


def docs(spark, *texts):
    return spark.createDataFrame([(k, t, "x", 0) for k, t in enumerate(texts)], DOCS)


def test_line_dedup(spark):
    df = docs(spark, "a\nb\nc\nd", "x\na\nb\nc\nd\ny", None, "", "one line", "one line", "b\nc\ne", "\n\n\n", "\n\n\n")
    got = {r.doc_id: r.text for r in dedupe_lines(df).collect()}
    assert got == {0: "a\nb\nc\nd", 1: "x\ny", 2: None, 3: "", 4: "one line", 5: "", 6: "b\nc\ne", 7: "\n\n\n", 8: "\n\n\n"}
    assert dedupe_lines(df).columns == df.columns
    assert dedupe_lines(df.limit(0)).count() == 0


def test_line_dedup_inside_long_lines(spark):
    passage = " ".join(" ".join(f"w{s}x{k}" for k in range(13)) + "." for s in range(4))
    other = "Something else that stands in front of it. "
    df = docs(spark, f"Before.\n{passage} After it.", f"{other}{passage} And more!\nlast", f"x\n{other}{passage}", f"{passage} y\n  z")
    got = {r.doc_id: r.text for r in dedupe_lines(df).collect()}
    assert got == {0: f"Before.\n{passage} After it.", 1: f"{other}And more!\nlast", 2: "x", 3: "y\n  z"}


def test_contamination(spark):
    item = [f"w{k}" for k in range(20)]
    changed = ["other" if k in (6, 13) else w for k, w in enumerate(item)]
    df = docs(spark, "some text " + " ".join(item) + " more", " ".join(changed).upper(), "w1 w2 w3 w4 w5 w6 w7 nothing else",
              None, "", " ".join(item[8:]))
    items = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, "w1 w2"), (3, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.start): r.matched for r in contamination(df, items).collect()}
    assert got == {(0, 1, 2): 20, (1, 1, 0): 18, (5, 1, -8): 12}


@pytest.mark.parametrize("n", [7, 10, 13])
def test_contamination_with_any_tokens_replaced(spark, n):
    item = [f"w{k}" for k in range(n)]
    texts = [" ".join("other" if k in replaced else w for k, w in enumerate(item))
             for replaced in itertools.combinations(range(n), n // 5 if n > 9 else 1)]
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert contamination(docs(spark, *texts), items).count() == len(texts)


def test_licences(spark):
    df = docs(spark, "text\nreleased under the  MIT licence!\nReleased under the MIT License.", None, "", "MIT", "no licence here at all")
    assert [(r.doc_id, r.line, r.licence, r.similarity) for r in scan_licences(df).collect()] == [(0, 2, "MIT", 1.0)]


def test_licence_tags(spark):
    df = docs(spark, "# SPDX-License-Identifier: MIT\nimport x", "/* SPDX-License-Identifier: BSD-3-Clause */", "// SPDX-License-Identifier: GPL-2.0-only", "license identifier")
    assert {(r.doc_id, r.licence) for r in scan_licences(df).collect()} == {(0, "MIT"), (1, "BSD-3-Clause"), (2, "GPL-2.0")}


def test_licences_wherever_lines_break(spark):
    full = dict(TEMPLATES)
    df = docs(spark, "Copyright 2020 Example Authors. Released under the MIT License.",
              "Some text\nCopyright Example Authors\n" + full["MIT"] + "\nmore text", full["MIT"].replace("\n", " "),
              full["BSD-2-Clause"], full["ISC"], "first\n" + full["GPL-2.0"], "This is free software\nreleased under\nthe MIT License. End.")
    got = {(r.doc_id, r.licence, r.line) for r in scan_licences(df).collect()}
    assert got == {(0, "MIT", 0), (1, "MIT", 2), (2, "MIT", 0), (3, "BSD-2-Clause", 0), (4, "ISC", 0), (5, "GPL-2.0", 1), (6, "MIT", 1)}


def test_urls(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = ["http://A.Example.NET/en/1?x=1", "http://a.example.net/fr/1", "https://other.org/a?b=1&c#d", "no scheme", None, "http://net", ""]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in filter_urls(df, list(rules.items())).collect()}
    assert got == {0: ("a.example.net", "/en/1", "example.net/en/"), 1: ("a.example.net", "/fr/1", "net/"),
                   2: ("other.org", "/a", None), 3: ("", "", None), 4: ("", "", None), 5: ("net", "", None), 6: ("", "", None)}


def test_spans():
    text = "banana bandana \U0001f600 banana band"
    hashes = PrefixHashes(text)
    for i in range(len(text)):
        for j in range(len(text)):
            n = len(os.path.commonprefix([text[i:], text[j:]]))
            assert hashes.common_extension(i, hashes, j) == n


def test_fingerprints(spark):
    texts = ["same text " * 20, "same text " * 20, None, "", "é", "other words entirely " * 9]
    rows = {r.doc_id: r for r in fingerprint_documents(docs(spark, *texts), blocks=3).collect()}
    assert [rows[k].n_chars for k in range(6)] == [200, 200, 0, 0, 1, 189]
    assert rows[0].fingerprint == rows[1].fingerprint and rows[0].near_next == 1
    assert rows[2].near_next == 1 and rows[1].near_next == 0
    import hashlib
    for k, text in enumerate(texts):
        text, after = text or "", texts[(k + 1) % 6] or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[k].same_start == len(os.path.commonprefix([text, edited]))


def test_fingerprint_likeness_and_order(spark):
    random.seed(6)
    # Made-up words; ids far apart, one very long text.
    texts = {random.randrange(-10 ** 12, 10 ** 12): " ".join(random.choice(["ab", "cde", "fg hi", "j"]) + str(random.randrange(99)) for _ in range(random.randrange(60)))
             for _ in range(60)}
    texts[10 ** 13] = "long text " * 50_000
    rows = sorted(texts.items())
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    for blocks in (1, 4, 500):
        got = sorted(fingerprint_documents(df, blocks=blocks).collect())
        assert [r.doc_id for r in got] == [k for k, _ in rows]
        for r, (_, text), (_, after) in zip(got, rows, rows[1:] + rows[:1]):
            edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
            assert r.same_start == len(os.path.commonprefix([text, edited]))
            spans = [{t[k:k + 12] for k in range(max(len(t) - 11, 1))} for t in (text, edited)]
            true = 2 * len(spans[0] & spans[1]) / sum(map(len, spans)) if text != edited else 1
            assert abs(r.near_edited - true) < 0.3


def best_fit(lengths, capacity):
    bins = []
    for n in sorted(lengths, reverse=True):
        fits = [k for k, room in enumerate(bins) if room >= n]
        if fits:
            bins[min(fits, key=lambda k: bins[k])] -= n
        else:
            bins.append(capacity - n)
    return sorted(bins)


def test_plan_equals_best_fit_one_by_one():
    random.seed(1)
    for _ in range(200):
        capacity = random.randint(1, 40)
        lengths = [random.randint(1, capacity) for _ in range(random.randint(0, 60))]
        rooms = {}
        for length, first, end, sequence, each, filled in plan_packing(Counter(lengths), capacity):
            for k in range(end - first):
                s = sequence + k // each
                assert rooms.get(s, capacity) == capacity - filled - k % each * length
                rooms[s] = rooms.get(s, capacity) - length
        assert sorted(rooms.values()) == best_fit(lengths, capacity)


def test_pieces_hold_the_tokens(spark, odd):
    texts = [None, "", "a  b \n c  d", " x ", "it's 3rd\n\nline ", "word " * 3000,
             "one <|endoftext|> two<|endoftext|>three", "<|endoftext|>"] + [
        r.text for r in spark.read.parquet(f"{odd}/documents.parquet").limit(150).collect()]
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    got = {}
    for r in pack_documents(docs(spark, *texts), tokenizer_file("byte_bpe_50k.tiktoken")).collect():
        got.setdefault(r.doc_id, {})[r.piece] = (r.start, r.length, r.ids_crc32)
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert sum(n for _, n, _ in got[k].values()) == len(ids)
        assert all(zlib.crc32(ids[s:s + n].tobytes()) == c for s, n, c in got[k].values())


def test_languages(spark, sf001):
    found = language_id_job(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    right = [r.lang == r.lang_pred for r in found.filter("held_out").collect()]
    assert sum(right) / len(right) > 0.97
    df = docs(spark, None, "", "123 !?", "the and of")
    labelled = spark.createDataFrame([(1, "the and of " * 9, "en"), (2, "der und die " * 9, "de")], "doc_id long, text string, lang string")
    file = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    assert [r.lang_pred for r in identify_languages(df, labelled, file).orderBy("doc_id").collect()] == ["und", "und", "und", "en"]
    assert identify_languages(df, labelled.limit(0), file).filter("lang_pred != 'und'").count() == 0


def test_preferences(spark):
    kind = "pair_id long, turn int, role string, text string"
    # Made-up chat turns.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "bye"), (1, 3, "assistant", "so long"), (2, 0, "user", None)]
    others = [(1, 0, "user", "hi"), (1, 1, "assistant", "wh\u00e4t?"), (1, 1, "assistant", "zz"), (2, 0, "user", ""), (3, 0, "user", "x"), (None, 0, "user", "y")]
    chosen, rejected = spark.createDataFrame(turns, kind), spark.createDataFrame(others, kind)
    got = {r.pair_id: r for r in format_preferences(chosen, rejected).collect()}
    assert {k: r.prompt for k, r in got.items()} == {1: "<|im_start|>user\nhi<|im_end|>\n", 2: "<|im_start|>user\n<|im_end|>\n", 3: ""}
    assert got[1].chosen == ("<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\nbye<|im_end|>\n"
                             "<|im_start|>assistant\nso long<|im_end|>\n")
    assert [got[1].chosen[s.begin:s.end] for s in got[1].chosen_trained] == ["hello<|im_end|>", "so long<|im_end|>"]
    assert [got[1].rejected[s.begin:s.end] for s in got[1].rejected_trained] == ["wh\u00e4t?<|im_end|>"]
    assert got[2].chosen == got[2].rejected == got[3].chosen == "" and got[3].rejected == "<|im_start|>user\nx<|im_end|>\n"
    assert format_preferences(chosen.limit(0), rejected.limit(0)).count() == 0


def test_preferences_equal_formatting_one_by_one(spark):
    random.seed(3)
    kind = "pair_id long, turn int, role string, text string"
    # Made-up chat turns, few enough that conversations share beginnings.
    pairs = {k: [[(random.choice(["user", "assistant"]), random.choice("ab")) for _ in range(random.randrange(1, 5))] for _ in range(2)] for k in range(300)}
    sides = [spark.createDataFrame([(k, n, *t) for k, both in pairs.items() for n, t in enumerate(both[side])], kind).repartition(4) for side in range(2)]

    def text(turns):
        return "".join(f"<|im_start|>{role}\n{words}<|im_end|>\n" for role, words in turns)

    for r in format_preferences(*sides).collect():
        one, two = pairs[r.pair_id]
        n = len(os.path.commonprefix([one, two]))
        assert (r.prompt, r.chosen, r.rejected) == (text(one[:n]), text(one[n:]), text(two[n:]))


def test_url_trees_learn_what_rules_block(spark):
    # Made-up addresses: the ruled hosts of one kind carry long numbers and parameters.
    def url(host, k, bad):
        return f"https://{host}/{'id' * 3}/{k * 7919}?session={k * 104729}&ref={k}" if bad else f"https://{host}/articles/about-garden-{chr(97 + k % 26)}"

    hosts = {"ads.example": True, "news.example": False, "unknown.example": None}
    rows = [(n, url(f"{'n' * random.randrange(1, 9)}.{host}", n, bad if bad is not None else n % 2 == 0)) for n, (host, bad) in enumerate(
        (h, b) for _ in range(150) for h, b in hosts.items())]
    df = spark.createDataFrame(rows, "page_id long, url string")
    got = filter_urls(df, [("ads.example/", "block"), ("news.example/", "allow")]).filter("host like '%unknown.example'").collect()
    right = [(r.verdict == "block") == (r.page_id % 2 == 0) for r in got]
    assert len(got) == 150 and sum(right) / len(right) > 0.95
    assert filter_urls(df.limit(0)).count() == 0
