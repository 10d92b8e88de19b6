"""URL filters: given rules first, association rules for everything else.

A given rule such as ``example.net/en/`` allows or blocks a host, its
subdomains and the paths under it. URLs that such rules decide are labelled
examples; FP-growth mines which combinations of URL tokens go with a label,
and the rules that stay after pruning by support and confidence judge the
URLs that no given rule fits.

Everything runs as DataFrame operations and MLlib's FP-growth in the JVM.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.common import stored

LABEL = "verdict="


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without one."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as struct ``rule, verdict``; null where none does.

    ``rules`` holds (``host/path``, verdict) pairs, a short hand-written list.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, _, below = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{below}")
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: host labels (``h:``), top-level domain (``t:``), path words (``p:``) without plain numbers."""
    labels = F.filter(F.split(host, r"\."), lambda x: x != "")
    words = F.filter(F.split(F.lower(path), r"[^\p{L}\p{N}]+"), lambda x: (x != "") & ~x.rlike(r"^\p{N}+$"))
    return F.array_distinct(F.concat(F.transform(labels, lambda x: F.concat(F.lit("h:"), x)),
                                     F.transform(F.slice(F.reverse(labels), 1, 1), lambda x: F.concat(F.lit("t:"), x)),
                                     F.transform(words, lambda x: F.concat(F.lit("p:"), x))))


def token_groups(labelled: DataFrame, min_support: float) -> DataFrame:
    """One row with ``item``, a map from each frequent token to the first of those that occur in exactly the same URLs.

    Item sets double with every token that always comes with the others, as in many copies of one long URL; as
    one item they don't. A frequent token is in at least ``min_support`` of the URLs, which bounds the map.
    """
    rows = labelled.withColumn("row", F.monotonically_increasing_id())
    mark = lambda salt: F.sum(F.xxhash64("row", F.lit(salt)).cast("decimal(20,0)"))
    found = rows.select("row", F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"), F.struct(mark(1), mark(2)).alias("urls"))
    frequent = found.where(F.col("n") >= min_support * labelled.count())
    groups = frequent.groupBy("n", "urls").agg(F.min("token").alias("item"), F.collect_list("token").alias("tokens"))
    pairs = groups.select(F.explode("tokens").alias("token"), "item")
    return pairs.agg(F.map_from_entries(F.collect_list(F.struct("token", "item"))).alias("item"))


def as_items(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the items that their ``tokens`` stand for, in order."""
    named = F.array_intersect("tokens", F.map_keys("item"))
    return (rows.crossJoin(F.broadcast(groups))
            .withColumn("tokens", F.array_sort(F.array_distinct(F.transform(named, lambda t: F.element_at("item", t))))).drop("item"))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Association rules from token sets to a verdict.

    ``labelled`` has ``tokens`` and ``verdict``. Result: ``items`` (sorted),
    ``verdict, confidence, support``. A rule is pruned when a part of its
    items already gives the same verdict with at least its confidence.
    """
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(LABEL), F.col("verdict")))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = (model.associationRules.where(F.element_at("consequent", 1).startswith(LABEL)
                                          & ~F.exists("antecedent", lambda x: x.startswith(LABEL)))
             .select(F.array_sort("antecedent").alias("items"),
                     F.substring(F.element_at("consequent", 1), len(LABEL) + 1, 1000).alias("verdict"), "confidence", "support"))
    rules = stored(rules, "url-rules")
    # Rules with one item fewer are enough to compare with: pruning passes on through them.
    parts = rules.select("*", F.explode(F.transform("items", lambda x: F.array_except("items", F.array(x)))).alias("part"))
    simpler = rules.select(F.col("items").alias("part"), F.col("verdict").alias("v"), F.col("confidence").alias("c"))
    beaten = (parts.join(simpler, "part").where((F.col("v") == F.col("verdict")) & (F.col("c") >= F.col("confidence")))
              .select("items", "verdict").distinct())
    return rules.join(beaten, ["items", "verdict"], "left_anti")


def judge(token_sets: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    """Verdict for every row of ``token_sets`` (``tokens``, distinct rows) from the mined rules.

    Rules are found by an inverted index from their items to the rule; a rule
    matches when all its items are met. The most confident match wins, then
    the better supported one, then the longer one.
    """
    numbered = rules.withColumn("rule_id", F.xxhash64("items", "verdict"))
    index = numbered.select(F.explode("items").alias("token"), "rule_id", F.size("items").alias("needed"), "verdict", "confidence", "support")
    met = (token_sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
           .groupBy("tokens", "rule_id", "needed", "verdict", "confidence", "support").agg(F.count(F.lit(1)).alias("met"))
           .where("met = needed"))
    best = met.groupBy("tokens").agg(F.max(F.struct("confidence", "support", "needed", "verdict")).alias("best"))
    return (token_sets.join(best, "tokens", "left")
            .select("tokens", F.coalesce("best.verdict", F.lit(default)).alias("verdict"), F.col("best.confidence").alias("confidence")))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], min_support: float = 0.02,
                min_confidence: float = 0.8, default: str = "allow") -> DataFrame:
    """Judge every page: ``page_id, host, path, rule, verdict, confidence``.

    Needs ``page_id`` and ``url``; other columns are ignored. A null URL or
    one without ``://`` has empty host and path, fits no rule and gets
    ``default``, as does everything when no URL is labelled. Repeated rows are
    judged alike; ``confidence`` is null where a given rule or the default
    decides.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumns({"host": F.coalesce("host", F.lit("")), "path": F.coalesce("path", F.lit(""))})
    urls = urls.withColumn("given", fitting_rule(F.col("host"), F.col("path"), rules))
    rows = stored(urls.withColumn("tokens", url_tokens(F.col("host"), F.col("path"))), "url-tokens")
    labelled = rows.where("given IS NOT NULL").select("tokens", "given.verdict")
    if labelled.isEmpty():
        return rows.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"),
                           F.lit(None).cast("double").alias("confidence"))
    groups = stored(token_groups(labelled, min_support), "url-token-groups")
    mined = stored(mine_rules(as_items(labelled, groups), min_support, min_confidence), "url-rules-kept")
    # Only tokens that some rule names matter, so URLs fall into few distinct token sets.
    known = mined.select(F.explode("items").alias("token")).agg(F.collect_set("token").alias("known"))
    unruled = (as_items(rows.where("given IS NULL"), groups).crossJoin(F.broadcast(known))
               .withColumn("tokens", F.array_sort(F.array_intersect("tokens", "known"))).drop("known"))
    judged = judge(unruled.select("tokens").distinct(), mined, default)
    ruled = rows.where("given IS NOT NULL").select("page_id", "host", "path", "given.rule", "given.verdict",
                                                   F.lit(None).cast("double").alias("confidence"))
    return ruled.unionByName(unruled.join(judged, "tokens").select("page_id", "host", "path", "given.rule", "verdict", "confidence"))
