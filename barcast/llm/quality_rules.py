"""Text quality as a sparse ensemble of rules over text statistics.

Small decision trees are grown on labelled documents. Every path from a root to
a node is a conjunctive rule such as ``symbol_share > 0.05 AND mean_word <= 9``.
A lasso-penalised logistic regression weighs the rules and drops most of them;
the rest become one Spark column, so scoring stays inside the JVM.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.common import stored

STATISTICS = ["mean_word", "distinct_share", "upper_share", "symbol_share", "break_share"]
BLOCK_WORDS = 100


def _distinct_share(words: Column) -> Column:
    """The share of words that are new within their block of ``BLOCK_WORDS``. Over a whole
    text that share would fall with its length, as any language runs out of new words."""

    def of_blocks(w: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(w) - 1) / BLOCK_WORDS).cast("int"))
        new = F.transform(blocks, lambda i: F.size(F.array_distinct(F.slice(w, i * BLOCK_WORDS + 1, F.lit(BLOCK_WORDS)))))
        return F.aggregate(new, F.lit(0), lambda a, n: a + n) / F.size(w)

    return F.transform(F.array(words), of_blocks)[0]  # splits the text once, not for each block


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text that do not depend on its length."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, " ")
    return {
        "mean_word": F.length(text) / F.size(words),
        "distinct_share": _distinct_share(words),
        "upper_share": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) / chars,
        "symbol_share": F.length(F.regexp_replace(text, r"[\p{L}\s]+", "")) / chars,
        "break_share": (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))) / F.size(words),
    }


@dataclass(frozen=True)
class RuleModel:
    """``rules`` pairs a SQL condition over the statistics with its weight."""

    intercept: float
    rules: list[tuple[str, float]]

    def score(self, docs: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
        """``docs`` with the probability of good quality in ``score_col`` (replaced if present)."""
        kept = [F.col(f"doc.`{c}`") for c in docs.columns if c != score_col]
        stats = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).select(
            "doc", *[c.alias(n) for n, c in text_statistics(F.col(f"doc.`{text_col}`")).items()]
        )
        total = F.lit(self.intercept)
        for condition, weight in self.rules:
            total = total + F.when(F.expr(condition), weight).otherwise(0.0)
        return stats.select(*kept, (1 / (1 + F.exp(-total))).alias(score_col))


def tree_paths(description: str) -> list[str]:
    """The conjunctive rules of a printed tree ensemble, one per node below a root."""
    rules: dict[str, None] = {}
    path: list[str] = []
    for line in description.splitlines():
        if m := re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            # A tree's first split is indented by four spaces, each level by one more.
            path = path[: len(m[1]) - 4] + [f"{STATISTICS[int(m[2])]} {m[3]} {float(m[4])!r}D"]
            rules[" AND ".join(path)] = None
    return list(rules)


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id", label_col: str = "quality",
    max_rows: int = 20_000, trees: int = 12, depth: int = 3, penalty: float = 0.001, seed: int = 7,
) -> RuleModel:
    """Fit the rules on at most ``max_rows`` labelled documents.

    The sample is the labelled ids with the smallest hashes. NULL labels and ids are
    left out; of several labels of one id the smallest counts. With labels of one
    kind only, or none, the model is their constant share (one half for none).
    """
    sample = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("_id")).agg(F.min(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
    )
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(sample), "_id")
    data = stored(rows.select("label", *[c.alias(n) for n, c in text_statistics(F.col("_text")).items()]), "quality-sample")
    n, good = data.agg(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        share = min(max((good or 0) / n, 0.001), 0.999) if n else 0.5
        return RuleModel(math.log(share / (1 - share)), [])
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="all" if len(STATISTICS) < 3 else "0.6", seed=seed,
    ).fit(VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(data))
    rules = tree_paths(forest.toDebugString)
    if not rules:
        return RuleModel(math.log(good / (n - good)), [])
    names = [f"rule_{i}" for i in range(len(rules))]
    fired = data.select("label", *[F.expr(r).cast("double").alias(c) for r, c in zip(rules, names)])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(fired).cache()
    )
    weights = zip(rules, lasso.coefficients.toArray())
    return RuleModel(float(lasso.intercept), [(r, float(w)) for r, w in weights if w])
