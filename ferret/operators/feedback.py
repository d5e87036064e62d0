"""Query expansion by the words of a topic's first hits (a relevance model)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferret.functions.text import length_column
from ferret.operators.index import DOC_KEY, Index

COMMON = 10  # a word in more than one of this many documents tells nothing about a topic


def feedback_terms(index: Index, hits: DataFrame, n: int, lengths: str = "exact") -> DataFrame:
    """(query_id, term, feedback): the ``n`` most telling words of each topic's ``hits``; their feedback sums to 1.

    A hit counts by its share of the topic's likelihood, exp(score), and a word by its share of the hit.
    """
    topic = Window.partitionBy("query_id")
    # The best score is taken off first, which leaves the shares as they are and keeps them above zero.
    likelihood = F.exp(F.col("score") - F.max("score").over(topic))
    shares = hits.select("query_id", *DOC_KEY, likelihood.alias("likelihood")).withColumn("share", F.col("likelihood") / F.sum("likelihood").over(topic))
    words = index.documents.select(*DOC_KEY, length_column(F.col("n_tokens"), lengths).alias("dl"), "terms").join(shares, DOC_KEY)
    summed = words.select("query_id", "share", "dl", F.explode("terms").alias("t")).groupBy("query_id", F.col("t.term").alias("term")).agg(
        F.sum(F.col("share") * F.col("t.tf") / F.col("dl")).alias("feedback"))
    telling = index.field_lexicon().where(F.col("df") * COMMON <= index.collection()["N"]).select("term")
    best = topic.orderBy(F.desc(F.round("feedback", 9)), "term")
    kept = summed.where("feedback > 0").join(telling, "term").withColumn("place", F.row_number().over(best)).where(F.col("place") <= n)
    return kept.select("query_id", "term", (F.col("feedback") / F.sum("feedback").over(topic)).alias("feedback"))


def expanded_query(index: Index, query_terms: DataFrame, feedback: DataFrame, mix: float) -> DataFrame:
    """(query_id, term, qtf): the known query terms and the feedback terms, weighted ``1 - mix`` to ``mix``."""
    known = query_terms.join(index.field_lexicon().select("term"), "term")
    asked = known.select("query_id", "term", (F.col("qtf") / F.sum("qtf").over(Window.partitionBy("query_id"))).alias("asked"))
    weight = (1 - mix) * F.coalesce("asked", F.lit(0.0)) + mix * F.coalesce("feedback", F.lit(0.0))
    return asked.join(feedback, ["query_id", "term"], "full").select("query_id", "term", weight.alias("qtf")).where("qtf > 0")
