"""Posts: deduplication, daily aggregates, search and cleaning.

A post appears once per ``post_id`` in every aggregate (copies of a row share the
id). Deduplication shuffles on ``post_id``, which spreads evenly whatever ticker
dominates; per-day aggregates then combine map-side before their shuffle, so a
ticker holding a large share of all posts never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.columns import nan_to_null, parse_instant, utc_day

POST_COLS = ("post_id", "ticker", "ts", "username", "content", "sentiment")

# Word characters for whole-word matching: letters, decimal digits, underscore.
_WORD = r"[\p{L}\p{Nd}_]"


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per ``post_id``, NaN sentiment as NULL."""
    cols = [c for c in POST_COLS if c in posts.columns]
    out = posts.select(*cols).dropDuplicates(["post_id"])
    if "sentiment" in cols:
        out = out.withColumn("sentiment", nan_to_null("sentiment"))
    return out


def dated_posts(posts: DataFrame) -> DataFrame:
    """Distinct posts with a UTC ``day``; posts without a timestamp are dropped."""
    return distinct_posts(posts).where(F.col("ts").isNotNull()).withColumn("day", utc_day("ts"))


def daily_sentiment(posts: DataFrame) -> DataFrame:
    """Per (ticker, day) with posts: mean of non-null scores and count of non-null content.

    Copies of a post share (post_id, ticker, ts), so deduplicating on that key keeps
    one row per post; the aggregates carry only fixed-width values (a score and a
    has-content flag), so both stages run as hash aggregates with map-side combining.
    """
    one = (
        posts.where(F.col("ts").isNotNull())
        .groupBy("post_id", "ticker", "ts")
        .agg(F.first(nan_to_null("sentiment"), ignorenulls=True).alias("s"),
             F.max(F.col("content").isNotNull().cast("int")).alias("c"))
    )
    return one.groupBy("ticker", utc_day("ts").alias("day")).agg(
        F.avg("s").alias("sentiment"), F.sum("c").cast("long").alias("count")
    )


def resample_daily(posts: DataFrame) -> DataFrame:
    """Mean sentiment on every calendar day between a ticker's first and last post day."""
    daily = daily_sentiment(posts)
    span = daily.groupBy("ticker").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    calendar = span.select("ticker", F.explode(F.sequence("d0", "d1")).alias("day"))
    return calendar.join(daily.select("ticker", "day", "sentiment"), ["ticker", "day"], "left")


def recent_posts(posts: DataFrame, as_of: str = "2024-12-31", days: int = 30) -> DataFrame:
    """Posts whose UTC day lies in ``[as_of - days, as_of)``."""
    d = F.to_date(F.lit(as_of))
    # A bound on the instant lets the scan skip row groups before the day test.
    lo = F.timestamp_micros(F.unix_date(F.date_sub(d, days)).cast("long") * 86_400_000_000)
    hi = F.timestamp_micros(F.unix_date(d).cast("long") * 86_400_000_000)
    pre = posts.where((F.col("ts") >= lo) & (F.col("ts") < hi))
    out = dated_posts(pre)
    return out.where((F.col("day") >= F.date_sub(d, days)) & (F.col("day") < d)).select(*POST_COLS)


def whole_word_pattern(term: str) -> str:
    """Case-insensitive regex matching ``term`` not touching a letter, digit or underscore."""
    return rf"(?iu)(?<!{_WORD})\Q{term}\E(?!{_WORD})"


def search_posts(posts: DataFrame, term: str, since: str | None = None, until: str | None = None) -> DataFrame:
    """Distinct posts mentioning ``term`` as a whole word with ``since <= ts < until``."""
    cond = F.col("content").rlike(whole_word_pattern(term))
    pre = posts
    if since is not None:
        pre = pre.where(F.col("ts") >= parse_instant(F.lit(since)))
    if until is not None:
        pre = pre.where(F.col("ts") < parse_instant(F.lit(until)))
    out = dated_posts(pre.where(cond))
    return out.select("post_id", "ticker", "ts", "username", "content")


def term_matches(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, post_id, ts) for each distinct post mentioning a term as a whole word.

    Posts are split into maximal runs of word characters and joined to the terms
    on their lower-case form; for terms made of word characters this is exactly
    whole-word, case-insensitive matching, and it scales to any number of terms.
    """
    words = (
        dated_posts(posts)
        .select("post_id", "ts", F.explode(F.array_distinct(F.transform(
            F.regexp_extract_all("content", F.lit(f"{_WORD}+"), 0), lambda w: F.lower(w)))).alias("word"))
    )
    run = F.lower(F.regexp_extract("term", f"{_WORD}+", 0))
    t = terms.select("term", run.alias("word"), (run == F.lower("term")).alias("plain")).dropDuplicates(["term"])
    found = words.join(t, "word")
    # A term with punctuation is found by its first run and then matched whole.
    whole = F.expr(f"content RLIKE concat('(?iu)(?<!{_WORD})\\\\Q', term, '\\\\E(?!{_WORD})')")
    texts = dated_posts(posts).select("post_id", "content")
    punctuated = found.where("NOT plain").join(texts, "post_id").where(whole)
    return found.where("plain").select("term", "post_id", "ts").union(punctuated.select("term", "post_id", "ts"))


def cap_posts(posts: DataFrame, terms: DataFrame, max_results: int = 100) -> DataFrame:
    """Per term, the ``max_results`` newest matching posts (ties by ``post_id``).

    The per-term top-k is computed in two stages: first within (term, bucket of
    post ids), then across buckets, so a term matching a large share of all
    posts is never ranked whole in one task.
    """
    m = term_matches(posts, terms)
    order = [F.col("ts").desc(), F.col("post_id").asc()]
    bucket = F.pmod(F.xxhash64("post_id"), F.lit(64))
    w1 = Window.partitionBy("term", "_b").orderBy(*order)
    pre = m.withColumn("_b", bucket).withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= max_results)
    w2 = Window.partitionBy("term").orderBy(*order)
    return (
        pre.withColumn("rank", F.row_number().over(w2).cast("int"))
        .where(F.col("rank") <= max_results)
        .select("term", "rank", "post_id", "ts")
    )


def clean_text(c):
    """Remove links and mentions, collapse white space, trim; NULL stays NULL."""
    s = F.regexp_replace(c, r"(?U)https?://\S*", "")
    s = F.regexp_replace(s, r"@[\p{L}\p{Nd}_]+", "")
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    return F.trim(s)


def clean_posts(posts: DataFrame) -> DataFrame:
    """One row per post with links, mentions and extra white space removed."""
    return distinct_posts(posts).select("post_id", clean_text(F.col("content")).alias("content"))
