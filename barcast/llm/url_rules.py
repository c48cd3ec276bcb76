"""Allow and block decisions for URLs: stated rules first, mined token rules for the rest."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.common import stored


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host (A-Z only) and path of a URL; both empty without ``://``."""
    rest = F.when(url.contains("://"), F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def _fits(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)


def judged_urls(
    pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url",
    min_support: float = 0.01, min_confidence: float = 0.8,
) -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every page.

    ``rules`` maps ``host/path`` prefixes to ``allow`` or ``block``; the longest that
    fits decides. URLs decided so are the labels from which FP-growth mines
    combinations of host and path tokens; they judge the other URLs through an index
    from token to rule, the surest that matches first. Where none matches, a URL is
    allowed. NULL and malformed URLs have an empty host and path.

    Tokens that only ever come together count as one item, as every combination of them
    makes the same rule. A URL with any of them fits the rules of that item.
    """
    host, path = host_and_path(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rule, stated = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=len):
        rule, stated = F.when(_fits(r), r).otherwise(rule), F.when(_fits(r), rules[r]).otherwise(stated)
    words = F.filter(F.split(F.concat_ws("/", F.translate("host", ".", "/"), "path"), "/"), lambda w: (w != "") & ~w.rlike(r"\d"))
    urls = parsed.select("id", "host", "path", rule.alias("rule"), stated.alias("stated"), F.array_sort(F.array_distinct(words)).alias("tokens"))
    labelled = urls.where("stated IS NOT NULL")
    together = (
        labelled.select(F.explode("tokens").alias("token"), F.xxhash64("tokens").alias("url"))
        .groupBy("token", "url").count().groupBy("token")
        .agg(F.sum("count").alias("n"), F.bit_xor("url").alias("urls"), F.bit_xor(F.xxhash64("url")).alias("again"))
        .where(F.col("n") >= min_support * labelled.select(F.count("*")).scalar())
    )
    # Frequent tokens only: at most the mean number of tokens divided by ``min_support``.
    items = together.groupBy("n", "urls", "again").agg(F.collect_list("token").alias("tokens"), F.min("token").alias("item"))
    item_of = items.select(F.explode("tokens").alias("token"), "item").select(
        F.map_from_entries(F.collect_list(F.struct("token", "item")))).scalar()
    urls = urls.withColumn("_item_of", item_of).withColumn(
        "items", F.filter(F.transform("tokens", lambda t: F.try_element_at("_item_of", t)), lambda t: t.isNotNull())
    ).drop("_item_of")
    # No token holds a slash, so a label is never taken for one.
    learned = urls.where("stated IS NOT NULL").select(F.array_append(F.array_distinct("items"), F.concat(F.lit("/"), "stated")).alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(learned).associationRules
    known = stored(
        mined.select("antecedent", F.substring(F.col("consequent")[0], 2, 10).alias("then"), "confidence", "support")
        .where("consequent[0] LIKE '/%' AND NOT exists(antecedent, t -> t LIKE '/%')")
        .withColumn("number", F.xxhash64("antecedent", "then")), "url-rules",
    )
    index = known.select("number", "confidence", "support", "then", F.size("antecedent").alias("needs"), F.explode("antecedent").alias("item"))
    # Judge each combination of tokens once, however many URLs have it.
    sets = urls.where("stated IS NULL").select("tokens", "items").distinct().select("tokens", F.explode("items").alias("item"))
    judged = (
        sets.groupBy("tokens", "item").agg(F.count("*").alias("n")).join(index, "item")
        .groupBy("tokens", "number", "needs", "confidence", "support", "then").agg(F.count("*").alias("found"), F.sum("n").alias("n"))
        .where("found = needs").groupBy("tokens")
        .agg(F.max_by("then", F.struct("confidence", "n", "support", "then")).alias("then"))
    )
    return urls.join(judged, "tokens", "left").select(
        "id", "host", "path", "rule", F.coalesce("stated", "then", F.lit("allow")).alias("verdict")
    )
