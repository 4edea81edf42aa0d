"""URL verdicts from host and path rules, and boosted trees for URLs no rule covers.

The trees learn from the URLs that rules do cover.  They see only lexical features:
lengths, path depth, digit share, character entropy, parameter count, and how often the
host's last label was blocked among the labelled URLs.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyspark.session import cut_lineage

PAGE_RULES = (("net/", "block"), ("example.net/en/", "allow"),
              ("example.com/de/", "block"), ("org/fr/", "allow"))
FEATURES = ("url_length", "host_length", "depth", "digit_share", "entropy", "parameters",
            "suffix_blocked")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null or a URL without ``://``."""
    begin = F.locate("://", url)
    rest = F.when(begin > 0, F.substring(url, begin + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0),
                       string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that covers the URL, else null.

    A rule ``name/prefix`` covers its host and all subdomains where the path starts with
    ``/prefix``.  Of equally long rules the first in alphabetical order wins.
    """
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: (len(r[0]), [-ord(c) for c in r[0]])):
        name, _, prefix = rule.partition("/")
        covers = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{prefix}")
        found = F.when(covers, F.lit(rule)).otherwise(found)
    return found


def _lexical(urls: DataFrame) -> DataFrame:
    """Add the lexical features to columns ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    characters = F.array_distinct(F.split(url, ""))

    def information(c: Column) -> Column:
        share = (length - F.length(F.replace(url, c, F.lit("")))) / length
        return F.when(share > 0, -share * F.log2(share)).otherwise(0.0)

    return urls.withColumns({
        "url_length": length.cast("double"),
        "host_length": F.length("host").cast("double"),
        "depth": (F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit("")))).cast("double"),
        "digit_share": F.when(length > 0, F.length(F.regexp_replace(url, "[^0-9]", "")) / length).otherwise(0.0),
        "entropy": F.when(length > 0, F.aggregate(characters, F.lit(0.0), lambda a, c: a + information(c))).otherwise(0.0),
        "parameters": F.when(url.contains("?"), F.size(F.split(F.substring_index(url, "?", -1), "&"))).otherwise(0).cast("double"),
        "suffix": F.substring_index("host", ".", -1),
    })


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = PAGE_RULES,
                id_col: str = "page_id", url_col: str = "url", trees: int = 10, depth: int = 4,
                max_training_rows: int = 20_000) -> DataFrame:
    """Judge every URL: (id, host, path, rule, verdict).

    ``rules`` is a list of (rule, ``allow`` or ``block``); each becomes a column
    expression, so it is meant for up to some hundred.  The trees are fitted on at most
    ``max_training_rows`` URLs that a rule covers, taken in the order of their hash.
    Repeated rows are judged alike.  Where rules cover URLs of one verdict only, the
    others get that verdict; where they cover none, ``allow``.  A null URL is judged as
    an empty one.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.lit(None).cast("string")
    for rule, verdict in rules:
        verdicts = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(verdicts)
    urls = _lexical(urls.withColumn("ruled", verdicts))

    labelled = cut_lineage(urls.filter("ruled is not null")
                           .withColumn("label", F.when(F.col("ruled") == "block", 1.0).otherwise(0.0))
                           .orderBy(F.xxhash64("url"), "id").limit(max_training_rows)
                           .select("label", "suffix", *FEATURES[:-1]))
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        judged = urls.withColumn("prediction", F.lit(next(iter(counts), 0.0)))
    else:
        base = counts[1.0] / sum(counts.values())
        # At most one row per training row, so it is small enough to broadcast.
        suffixes = F.broadcast(labelled.groupBy("suffix").agg(
            ((F.sum("label") + 10 * base) / (F.count("label") + 10)).alias("suffix_blocked")))
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

        def featured(df: DataFrame) -> DataFrame:
            return assembler.transform(df.join(suffixes, "suffix", "left").fillna(base, ["suffix_blocked"]))

        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1).fit(
            featured(labelled).select("label", "features"))
        judged = model.transform(featured(urls))
    return judged.select(
        F.col("id").alias(id_col), "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("prediction") == 1.0, "block").otherwise("allow")).alias("verdict"))


def url_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL."""
    return filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"))
