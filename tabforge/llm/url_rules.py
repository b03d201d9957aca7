"""Judge urls by a list of host and path rules, and the others by mined token combinations.

FP-growth finds the combinations of host and path tokens that labelled urls have in
common. Combinations that nearly always go with one verdict, and often enough, become
rules. Each rule is filed under its rarest token, so a url only meets rules that one of
its own tokens points to.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# verdict, host and path prefix
LISTED = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.95
MAX_TOKENS = 3


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without a "://"."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2)


def listed_rule(host: Column, path: Column, rules=LISTED) -> Column:
    """(rule, verdict) of the longest rule that fits the host, or one of its parent hosts, and the path."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        own, _, start = rule.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith("/" + start)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def url_tokens(host: Column, path: Column) -> Column:
    """Host labels with their place from the right, and path segments without digits."""
    labels = F.transform(F.reverse(F.split(host, r"\.")), lambda x, i: F.concat(F.lit("host"), i.cast("string"), F.lit(":"), x))
    segments = F.transform(F.filter(F.split(path, "/"), lambda x: (x != "") & ~x.rlike("[0-9]")), lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.concat(labels, segments))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
               max_tokens: int = MAX_TOKENS) -> DataFrame:
    """(tokens, verdict, confidence, support) mined from rows of (tokens, verdict).

    A rule goes if a rule on fewer of its tokens gives the same verdict, for it decides nothing more.
    """
    baskets = labelled.where("verdict is not null").select(F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    total = baskets.count()
    kind = "tokens array<string>, verdict string, confidence double, support double"
    if not total:
        return labelled.sparkSession.createDataFrame([], kind)
    sets = FPGrowth(itemsCol="items", minSupport=min_support).fit(baskets).freqItemsets.where(F.size("items") <= max_tokens + 1)
    is_verdict = lambda x: x.startswith("verdict:")
    parts = sets.select(F.array_sort(F.filter("items", lambda x: ~is_verdict(x))).alias("tokens"), F.filter("items", is_verdict).alias("v"), "freq")
    with_verdict = parts.where("size(v) = 1 and size(tokens) > 0").select("tokens", F.substring_index(F.col("v")[0], ":", -1).alias("verdict"), "freq")
    alone = parts.where("size(v) = 0").select("tokens", F.col("freq").alias("all"))
    rules = (with_verdict.join(alone, "tokens").select("tokens", "verdict", (F.col("freq") / F.col("all")).alias("confidence"), (F.col("freq") / total).alias("support"))
             .where(F.col("confidence") >= min_confidence))
    general = rules.select(F.col("tokens").alias("fewer"), F.col("verdict").alias("v"))
    part = (F.size("fewer") < F.size("tokens")) & (F.size(F.array_except("fewer", "tokens")) == 0) & (F.col("verdict") == F.col("v"))
    indexed = rules.withColumn("any", F.explode("tokens")).join(general.withColumn("any", F.explode("fewer")), "any").where(part).select("tokens", "verdict").distinct()
    return rules.join(indexed, ["tokens", "verdict"], "left_anti")


def apply_rules(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict of each row of (key, tokens): the most confident rule's, else `default`."""
    index = rules.withColumn("rule_id", F.xxhash64("tokens", "verdict")).withColumn("token", F.explode("tokens"))
    spread = Window.partitionBy("rule_id").orderBy("uses", "token")
    uses = index.groupBy("token").agg(F.count("*").alias("uses"))
    index = index.join(uses, "token").withColumn("place", F.row_number().over(spread)).where("place = 1").select("token", F.col("tokens").alias("need"), "verdict", "confidence", "support")
    strength = F.struct("confidence", "support", F.size("need").alias("size"), "verdict")
    best = (urls.withColumn("token", F.explode("tokens")).join(index, "token").where(F.size(F.array_except("need", "tokens")) == 0)
            .groupBy("key").agg(F.max(strength).alias("best")))
    return urls.select("key").distinct().join(best, "key", "left").select("key", F.coalesce("best.verdict", F.lit(default)).alias("mined"))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules=LISTED) -> DataFrame:
    """One row per input row: id, host, path, rule (of the list, else null) and verdict (allow or block).

    Urls that the list decides are the labelled examples for those that it doesn't. A null url, or one without
    "://", has an empty host and path, and is judged like any url that no rule fits. Repeated rows and null ids stay.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select("id", host.alias("host"), path.alias("path"))
    rows = rows.select("id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"))
    rows = rows.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules)).withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    rows = rows.withColumn("key", F.array_join(F.array_sort("tokens"), " "))
    mined = mine_rules(rows.select("tokens", F.col("listed.verdict").alias("verdict")))
    open_urls = rows.where("listed is null").groupBy("key").agg(F.first("tokens").alias("tokens"))
    judged = apply_rules(open_urls, mined)
    return (rows.join(judged, "key", "left")
            .select(F.col("id").alias(id_col), "host", "path", F.col("listed.rule").alias("rule"), F.coalesce("listed.verdict", "mined", F.lit("allow")).alias("verdict")))
