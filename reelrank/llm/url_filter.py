"""URL filters: host and path rules, and a classifier for the URLs that no rule covers.

The classifier is a logistic regression on hashed character n-grams of host and path. It
learns from a small labelled URL table, by default the URLs that the rules decide.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.tables import corpus_table

#: Host and path prefixes with their verdict. A rule covers its host and all subdomains.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty for a null or a text without ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    return F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER), F.regexp_extract(url, URL, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that covers the URL, or null."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        covers = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found.append(F.when(covers, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _with_features(urls: DataFrame, n: int = 3, buckets: int = 1 << 16) -> DataFrame:
    """``features``: how often each hashed character n-gram occurs in host and path (columns host, path)."""
    letters = urls.withColumn("letters", F.split(F.concat(F.lit("^"), "host", F.lit("$"), "path", F.lit("$")), ""))
    grams = NGram(n=n, inputCol="letters", outputCol="grams").transform(letters)
    return HashingTF(numFeatures=buckets, binary=True, inputCol="grams", outputCol="features").transform(grams).drop(
        "letters", "grams")


def judge_urls(pages: DataFrame, labelled: DataFrame | None = None, rules: dict[str, str] = RULES,
               sample_rows: int = 4000, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) for every URL.

    ``labelled`` has url and verdict; at most ``sample_rows`` of its distinct hosts and
    paths, chosen by a hash and up to half of them from each verdict, train the classifier.
    Without it, the URLs that a rule decides do. If all of them have one verdict, the other
    URLs get it too; if there are none, they are allowed.
    Null and malformed URLs are judged as an empty host and path, and repeated rows alike.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    decided = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string"))
    urls = urls.withColumn("decided", decided)
    if labelled is None:
        known = urls.where("decided is not null").select("host", "path", F.col("decided").alias("verdict"))
    else:
        host, path = host_and_path(F.col("url"))
        known = labelled.select(host.alias("host"), path.alias("path"), "verdict")
    label = F.when(F.col("verdict") == "block", 1.0).otherwise(0.0).alias("label")
    known = known.select("host", "path", label).distinct()
    blocked, allowed = (known.where(F.col("label") == v).orderBy(F.xxhash64("host", "path"), "host", "path").limit(sample_rows // 2)
                        for v in (1.0, 0.0))
    sample = blocked.union(allowed).cache()
    verdicts = [r.label for r in sample.select("label").distinct().collect()]
    if len(verdicts) < 2:
        guess = F.lit("block" if verdicts == [1.0] else "allow")
        return urls.select("page_id", "host", "path", "rule", F.coalesce("decided", guess).alias("verdict"))
    model = LogisticRegression(maxIter=40, regParam=0.01).fit(_with_features(sample))
    sample.unpersist()
    judged = model.transform(_with_features(urls))
    return judged.select("page_id", "host", "path", "rule", F.coalesce(
        "decided", F.when(F.col("prediction") == 1.0, "block").otherwise("allow")).alias("verdict"))


def page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(corpus_table(spark, sf_dir, "pages"))
