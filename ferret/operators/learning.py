"""A ranking learned from judgments: how to weigh several scores of a hit together.

Within each topic, features are standardised, so only differences between its own hits
count.  The learner is Fisher's linear discriminant over topics: it looks for the weights that
pull relevant hits furthest from the others, measured by how much the features vary.  All it
needs of a topic are sums over its hits.  These add up, so one pass over the hits serves every
fold: a fold's training sums are the total less its own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLDS = 5
RIDGE = 0.05  # added to each feature's variance, so that scores that say nearly the same share their weight


def fold_of(topic: Column, folds: int) -> Column:
    """The fold of a topic, by its id alone."""
    return F.pmod(F.xxhash64(topic), F.lit(folds)).cast("int")


def standardised(hits: DataFrame, features: list[str], rank: str) -> DataFrame:
    """Features less their topic's mean, over its deviation; 0 where missing or all alike.

    The window's order fixes the order of the sums, so reruns give the same digits.
    """
    topic = Window.partitionBy("query_id").orderBy(rank).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scaled = [
        F.coalesce(F.round(F.try_divide(F.round(f, 9) - F.avg(F.round(f, 9)).over(topic), F.stddev_pop(F.round(f, 9)).over(topic)), 9), F.lit(0.0)).alias(f)
        for f in features
    ]
    return hits.select(*[c for c in hits.columns if c not in features], *scaled)


def fold_sums(hits: DataFrame, features: list[str], folds: int) -> np.ndarray:
    """Per fold, the sums over its topics that the discriminant needs (folds x (1 + n) x n).

    Row 0 holds the mean features of relevant hits less those of the others, the rest their mean
    products.  Topics without both kinds of hits teach nothing.  Sums are decimal and so exact in any order.
    """
    exact = lambda c: c.cast("decimal(28,9)")
    mean = lambda f, relevant: F.avg(exact(F.when(F.col("relevant") == relevant, F.col(f))))
    pairs = [(i, j) for i in range(len(features)) for j in range(i, len(features))]
    per_topic = hits.groupBy("query_id").agg(
        *[(mean(f, True) - mean(f, False)).alias(f"gap{i}") for i, f in enumerate(features)],
        *[F.avg(exact(F.col(features[i]) * F.col(features[j]))).alias(f"product{i}_{j}") for i, j in pairs],
    ).where(F.col("gap0").isNotNull())
    names = [c for c in per_topic.columns if c != "query_id"]
    rows = per_topic.groupBy(fold_of(F.col("query_id"), folds).alias("fold")).agg(*[F.sum(c).alias(c) for c in names]).collect()
    sums = np.zeros((folds, 1 + len(features), len(features)))
    for row in rows:
        sums[row["fold"], 0] = [row[f"gap{i}"] for i in range(len(features))]
        for i, j in pairs:
            sums[row["fold"], 1 + i, j] = sums[row["fold"], 1 + j, i] = row[f"product{i}_{j}"]
    return sums


def fold_weights(sums: np.ndarray) -> list[list[float] | None]:
    """Each fold's feature weights, learned from the other folds; None if those teach nothing."""
    weights = []
    for own in range(len(sums)):
        gap, products = np.split(np.delete(sums, own, 0).sum(0), [1])
        spread = products.trace() / len(products)
        weights.append(np.linalg.solve(products + RIDGE * spread * np.eye(len(products)), gap[0]).tolist() if spread > 0 else None)
    return weights


def learned_ranking(hits: DataFrame, features: list[str], rank: str, folds: int = FOLDS) -> DataFrame:
    """Re-rank each topic's hits by a mix of ``features`` that other topics taught.

    ``hits`` have a query_id, their present ``rank``, a flag ``relevant`` and the features.  Returns
    them with ``score`` and ``new_rank`` in place of features and flag.  A topic's own judgments have no
    part in its ranking.  If the other folds hold no topic with both relevant and other hits, the present order stays.
    """
    scaled = standardised(hits, features, rank)
    weights = fold_weights(fold_sums(scaled, features, folds))
    fold = fold_of(F.col("query_id"), folds)
    score = -F.col(rank).cast("double")
    for own, learned in enumerate(weights):
        if learned is not None:
            mixed = sum((F.col(f) * w for f, w in zip(features, learned, strict=True)), F.lit(0.0))
            score = F.when(fold == own, mixed).otherwise(score)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), rank)
    return scaled.withColumn("score", F.round(score, 9)).withColumn("new_rank", F.row_number().over(order)).drop(*features, "relevant")
