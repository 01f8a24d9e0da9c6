"""Allowing or blocking urls by a given list, and by rules mined from what the list decides.

A curated list names hosts and paths.  It decides only some urls, and those serve as
labelled examples: FP-growth finds the combinations of url tokens that are frequent
among them, and a combination that nearly always meets one verdict becomes a rule.
The mined rules judge all urls that the list says nothing about.

Tokens are the words of host, path and query; numbers count as one token, since they
tell a page and not its kind.  Tokens that always occur together are mined as one, so
that many copies of a long url don't multiply the combinations.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import cut_lineage
from tidewater.sources.tables import read_table

#: Host and path of each listed rule, with its verdict.
LISTED = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
          "com/fr/": "allow", "com/de/": "block"}
#: Share of the labelled urls that a token or a combination must be found in.
MIN_SUPPORT = 0.01
#: And how many of them at least; fewer could be chance.
MIN_URLS = 10
#: Share of the labelled urls with a combination that must have the rule's verdict.
MIN_CONFIDENCE = 0.9
#: Verdict of urls without any rule: blocking needs a reason.
UNKNOWN = "allow"

RULE = "antecedent array<string>, verdict string, confidence double, support double"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, ASCII lower-cased."""
    found = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, listed: Mapping[str, str]) -> Column:
    """The longest listed rule whose host is ``host`` or a parent domain and whose path begins ``path``."""
    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return F.concat(F.lit("."), host).endswith("." + name) & path.startswith(slash + start)
    by_length = sorted(listed, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in by_length], F.lit(None).cast("string"))


def tokens(url: Column) -> Column:
    """The distinct words of host (``h:``), path (``p:``) and query (``q:``); none for null."""
    def words(part: Column, mark: str) -> Column:
        found = F.regexp_extract_all(F.lower(part), F.lit(r"[\p{L}\p{M}]+|\p{N}+"), F.lit(0))
        return F.transform(found, lambda w: F.concat(F.lit(mark), F.when(w.rlike(r"^\p{N}"), "#").otherwise(w)))
    query = F.regexp_extract(url, r"://[^?#]*\?([^#]*)", 1)
    every = F.concat(words(host(url), "h:"), words(path(url), "p:"), words(query, "q:"))
    return F.coalesce(F.array_distinct(every), F.array().cast("array<string>"))


def _frequent_tokens(labelled: DataFrame, least: float) -> DataFrame:
    """``token, together, urls``: one token for each set of tokens that are always together.

    At most ``tokens of a url / MIN_SUPPORT`` rows, whatever the number of urls.  Tokens
    that all urls have are left out, as they tell none apart.
    """
    kinds = labelled.groupBy("tokens").agg(F.count(F.lit(1)).alias("urls"))
    every = kinds.select(F.explode("tokens").alias("token"), "urls", *[
        F.xxhash64("tokens", F.lit(seed)).alias(f"kind_{seed}") for seed in (1, 2)])
    counted = (every.groupBy("token")
               .agg(F.sum("urls").alias("urls"), F.bit_xor("kind_1").alias("kind_1"), F.bit_xor("kind_2").alias("kind_2"))
               .filter(F.col("urls") >= least))
    return (counted.groupBy("urls", "kind_1", "kind_2").agg(F.array_sort(F.collect_list("token")).alias("together"))
            .select(F.col("together")[0].alias("token"), "together", "urls"))


def mine_rules(labelled: DataFrame, min_urls: int = MIN_URLS, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``antecedent, verdict, confidence, support`` mined from rows of ``tokens, verdict``.

    A rule is dropped when one with a token less says the same as surely.  With fewer
    than ``min_urls`` labelled rows there are no rules.
    """
    spark = labelled.sparkSession
    labelled = cut_lineage(labelled.select("tokens", "verdict"))
    total = labelled.count()
    if total < min_urls:
        return spark.createDataFrame([], RULE)
    min_support = max(MIN_SUPPORT, min_urls / total)
    frequent = cut_lineage(_frequent_tokens(labelled, min_support * total).filter(F.col("urls") < total))
    names = [row["token"] for row in frequent.select("token").collect()]
    verdict = F.concat(F.lit("="), F.col("verdict"))
    baskets = labelled.select(F.concat(F.array_intersect("tokens", F.lit(names).cast("array<string>")), F.array(verdict)).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    found = cut_lineage(model.associationRules.filter(F.col("consequent")[0].startswith("="))
                        .select(F.array_sort("antecedent").alias("antecedent"),
                                F.substring(F.col("consequent")[0], 2, 1 << 30).alias("verdict"), "confidence", "support"))

    shorter = found.select(F.col("antecedent").alias("_less"), "verdict", F.col("confidence").alias("_surer"))
    redundant = (found.select("antecedent", "verdict", "confidence", F.explode("antecedent").alias("_left_out"))
                 .withColumn("_less", F.array_remove("antecedent", F.col("_left_out")))
                 .join(shorter, ["_less", "verdict"]).filter(F.col("_surer") >= F.col("confidence"))
                 .select("antecedent", "verdict").distinct())
    kept = found.join(redundant, ["antecedent", "verdict"], "left_anti")
    return cut_lineage(kept.select("*", F.explode("antecedent").alias("token")).join(frequent, "token")
                       .groupBy("antecedent", "verdict", "confidence", "support")
                       .agg(F.array_sort(F.flatten(F.collect_list("together"))).alias("all"))
                       .select(F.col("all").alias("antecedent"), "verdict", "confidence", "support"))


def judge(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``tokens, verdict, mined_rule`` for each distinct ``tokens`` of ``urls`` that a rule fits.

    Every rule is filed under one of its tokens, the one that fewest rules have.  The
    surest fitting rule decides, then the most frequent one, then the longest.
    """
    named = rules.select("*", F.explode("antecedent").alias("token"))
    common = named.groupBy("token").agg(F.count(F.lit(1)).alias("_rules"))
    index = (named.join(common, "token").groupBy("antecedent", "verdict", "confidence", "support")
             .agg(F.min_by("token", F.struct("_rules", "token")).alias("token")))
    fitting = (urls.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
               .join(index, "token").filter(F.size(F.array_except("antecedent", "tokens")) == 0))
    rank = F.struct("confidence", "support", F.size("antecedent"), "antecedent", "verdict")
    best = fitting.groupBy("tokens").agg(F.max(rank).alias("best"))
    return best.select("tokens", "best.verdict", F.array_join("best.antecedent", " ").alias("mined_rule"))


def filter_urls(pages: DataFrame, listed: Mapping[str, str] = LISTED) -> DataFrame:
    """``page_id, host, path, rule, verdict, mined_rule`` for every row of ``pages``.

    ``rule`` is the listed rule that decides, else null; then ``mined_rule`` names the
    tokens that do, if any.  A null url, or one without ``://``, has no host, path or
    tokens and is allowed.  Rows that repeat stay; other columns are not carried.
    """
    url = F.col("url")
    read = pages.select("page_id", host(url).alias("host"), path(url).alias("path"), tokens(url).alias("tokens"))
    rule = listed_rule(F.col("host"), F.col("path"), listed)
    known = F.create_map(*[F.lit(x) for pair in listed.items() for x in pair])
    stated = cut_lineage(read.withColumn("rule", rule).withColumn("verdict", known[F.col("rule")]))
    rules = mine_rules(stated.filter("verdict IS NOT NULL"))

    used = F.lit([row[0] for row in rules.select(F.explode("antecedent")).distinct().collect()]).cast("array<string>")
    unlisted = (stated.filter("verdict IS NULL").drop("verdict")
                .withColumn("tokens", F.array_sort(F.array_intersect("tokens", used))))
    mined = unlisted.join(judge(unlisted, rules), "tokens", "left").withColumn("verdict", F.coalesce("verdict", F.lit(UNKNOWN)))
    columns = ["page_id", "host", "path", "rule", "verdict", "mined_rule"]
    listed_urls = stated.filter("verdict IS NOT NULL").withColumn("mined_rule", F.lit(None).cast("string"))
    return listed_urls.select(*columns).union(mined.select(*columns))


def filter_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    return filter_urls(read_table(spark, data_dir, "pages"))
