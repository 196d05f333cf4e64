"""Verdicts on URLs: a list of host and path rules, and association rules mined from it.

The list decides the URLs that it covers. These URLs are the labelled examples for the
others: FP-growth finds combinations of URL tokens (words of the host name and of the path)
that occur often and nearly always with the same verdict. An inverted index leads from a
token to the mined rules that need it, and the surest rule whose tokens a URL has gives
the verdict.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_radar.functions.skew import split_hot_join
from renewal_radar.llm.tables import read_table, stored

ALLOW, BLOCK = "allow", "block"
#: Verdict by rule. A rule is a host, with all its subdomains, and the beginning of a path.
RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}
#: A mined rule holds for at least this share of the different labelled URLs, and with this certainty.
LEAST_SUPPORT = 0.005
LEAST_CONFIDENCE = 0.95
#: The verdict where no rule fits.
OTHERWISE = ALLOW

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Marks an item that says the verdict; no token holds a space.
VERDICT = "verdict "


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; without ``://`` an empty text."""
    return F.translate(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What stands between the host and the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null."""
    longest_first = sorted(rules, key=lambda rule: (-len(rule), rule))
    fits = []
    for rule in longest_first:
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_tokens(host: Column, path: Column) -> Column:
    """The different words of a URL's host and path, each marked with where it stands; any number in the path is ``#``."""
    words = F.transform(F.split(host, r"[.\-_ ]+"), lambda x: F.concat(F.lit("host:"), x))
    parts = F.split(F.translate(path, UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    parts = F.transform(parts, lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, r"^\d+$", "#")))
    return F.filter(F.array_distinct(F.concat(words, parts)), lambda x: ~x.endswith(":"))


def mined_rules(examples: DataFrame, least_support: float = LEAST_SUPPORT, least_confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Token combinations that tell the verdict: tokens, the rarest token, verdict, confidence and support.

    ``examples`` has tokens and verdict. Equal examples count once, so a URL that occurs
    very often proves no more than another. Tokens that always occur together are one item.
    Without examples there are no rules.
    """
    different = stored(examples.select(F.array_sort("tokens").alias("tokens"), "verdict").distinct(), "url-examples")
    least = different.count() * least_support
    # Tokens of the same examples have the same count and the same sum of the examples' hashes.
    seen = different.select(F.explode("tokens").alias("token"), F.xxhash64("tokens", "verdict").cast("decimal(38,0)").alias("example"))
    seen = seen.groupBy("token").agg(F.count("*").alias("n"), F.sum("example").alias("examples")).where(F.col("n") >= least)
    items = stored(seen.groupBy("n", "examples").agg(F.min("token").alias("item"), F.array_sort(F.collect_list("token")).alias("tokens")), "url-items")
    kept = different.withColumn("row", F.monotonically_increasing_id()).withColumn("item", F.explode("tokens")).drop("tokens")
    baskets = kept.join(items.select("item"), "item").groupBy("row", "verdict").agg(F.collect_list("item").alias("items"))
    baskets = baskets.select(F.concat("items", F.array(F.concat(F.lit(VERDICT), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(baskets)
    rules = model.associationRules.withColumn("verdict", F.get("consequent", F.lit(0))).where(F.col("verdict").startswith(VERDICT))
    rules = rules.select(F.monotonically_increasing_id().alias("rule"), "antecedent", F.substring("verdict", len(VERDICT) + 1, 99).alias("verdict"), "confidence", "support")
    whole = stored(rules, "url-rules").withColumn("item", F.explode("antecedent")).join(items, "item")
    needed = F.array_sort(F.flatten(F.collect_list("tokens"))).alias("tokens")
    rarest = F.min_by(F.get("tokens", F.lit(0)), "n").alias("token")
    return whole.groupBy("rule", "verdict", "confidence", "support").agg(needed, rarest).drop("rule")


def judged_urls(urls: DataFrame, rules: dict[str, str] | None = None, least_support: float = LEAST_SUPPORT, least_confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """The rows of ``urls`` with host, path, rule (of the list, else null), verdict and confidence (of a mined rule, else null).

    ``urls`` has a column url; columns named like the new ones are replaced. A null or other
    text without ``://`` has an empty host and path, and the verdict ``OTHERWISE``. Of several
    mined rules that fit, the surest decides, then the one with more support, then ``block``.
    """
    rules = RULES if rules is None else rules
    found = urls.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    found = found.withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.lit(None).cast("map<string,string>")
    found = found.withColumn("verdict", verdicts[F.col("rule")])
    tokens = url_tokens(F.col("host"), F.col("path"))
    mined = mined_rules(found.where("verdict IS NOT NULL").select(tokens.alias("tokens"), "verdict"), least_support, least_confidence)

    # The rest is judged by its different token sets, however many URLs share one.
    found = found.withColumn("_tokens", F.when(F.col("verdict").isNull(), F.concat_ws(" ", F.array_sort(tokens))))
    sets = found.select("_tokens").where("_tokens IS NOT NULL").distinct().withColumn("held", F.split("_tokens", " "))
    index = mined.select("token", F.col("tokens").alias("needed"), F.struct("confidence", "support", "verdict").alias("mined"))
    hits = sets.withColumn("token", F.explode("held")).join(index, "token").where(F.size(F.array_except("needed", "held")) == 0)
    surest = hits.groupBy("_tokens").agg(F.max("mined").alias("_mined"))
    judged = split_hot_join(found, surest, "_tokens", "left")
    verdict = F.coalesce("verdict", "_mined.verdict", F.lit(OTHERWISE))
    return judged.withColumns({"verdict": verdict, "confidence": F.col("_mined.confidence")}).select(*found.drop("_tokens").columns, "confidence")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judged_urls(read_table(spark, source_dir, "pages").select("page_id", "url")).drop("url")
