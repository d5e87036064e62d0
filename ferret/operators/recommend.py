"""Neighbourhood collaborative filtering over a (user_id, item_id, rating) table.

A user's mean is over all of the user's ratings, and similarities are cosines of
mean-centred ratings over co-rated items, so they are computed here from sums
rather than with library correlation functions.  Sums of all pairs are made group by
group (``pair_sums``), so no row per pair is shuffled.  A hot item or a heavy user makes
one join key large; joins split such keys over several tasks (``salted_join``).
Neighbours are chosen per (user, item) with a ranking window limited to the neighbourhood size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferret.context import new_output_dir, session_settings
from ferret.operators.ordering import global_positions
from ferret.operators.pair_sums import pair_sums
from ferret.operators.skew import hot_keys, salted_join
from ferret.scratch import scratch_tables, write_table

NEIGHBOURS = 20
USER_MIN_SIM = 0.1
ITEM_MIN_SIM = 0.0
ZERO = 1e-12
FIRST_TRIED, LAST_TRIED = 64, 1024  # others tried for a request in the first range and, at most, in the last
RATINGS_PER_LIST = 1000  # about as many ratings of one id travel in one row
# For joins whose tables are not small by design: none is sent to the driver for a broadcast, and rows
# that lie together by one id stay where they are in a join on that id and a key.
LARGE_JOINS = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.requireAllClusterKeysForCoPartition": "false"}


def profile_stats(ratings: DataFrame, by: str = "user") -> DataFrame:
    """(id, n, mean, stddev) per user or item; the deviation is 0 for one rating."""
    key = _key(by)
    return ratings.groupBy(F.col(key).alias("id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("mean"),
        F.coalesce(F.stddev_samp("rating"), F.lit(0.0)).alias("stddev"),
    )


def rating_summary(ratings: DataFrame) -> DataFrame:
    """One row: n_users, n_items, n_ratings, mean and sample deviation of the ratings."""
    return ratings.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean"),
        F.stddev_samp("rating").alias("stddev"),
    )


def rating_profiles(ratings: DataFrame, by: str = "user") -> DataFrame:
    """(id, profile): the (other_id, rating) entries of each user or item, sorted by other_id."""
    key = _key(by)
    other = "item_id" if key == "user_id" else "user_id"
    return ratings.groupBy(F.col(key).alias("id")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(other).alias("other_id"), F.col("rating")))).alias("profile")
    )


def lookup_ratings(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """(user_id, item_id, rating, has_rating) for given pairs."""
    return pairs.select("user_id", "item_id").distinct().join(ratings, ["user_id", "item_id"], "left").select(
        "user_id", "item_id", "rating", F.col("rating").isNotNull().alias("has_rating")
    )


def _key(by: str) -> str:
    if by not in ("user", "item"):
        raise ValueError("by must be 'user' or 'item'")
    return f"{by}_id"


def user_means(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id").agg(F.avg("rating").alias("mu"))


def centred(ratings: DataFrame) -> DataFrame:
    """Ratings with c = rating - the user's mean."""
    return ratings.join(user_means(ratings), "user_id").select(
        "user_id", "item_id", "rating", "mu", (F.col("rating") - F.col("mu")).alias("c")
    )


def _cosine(num, na, nb):
    return F.when((F.abs(num) < ZERO) | (na == 0) | (nb == 0), F.lit(-1.0)).otherwise(num / (F.sqrt(na) * F.sqrt(nb)))


def _similarities(rows: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """(a, b, sim) of the ``targets`` (column id; null: all) and every other id of ``rows`` (id, key, c) with a common key."""
    return _from_sums(pair_sums(rows, targets))


def _cosines(pairs: DataFrame) -> DataFrame:
    """(a, b, sim) from the centred ratings (ca, cb) that a and b have in common."""
    return _from_sums(pairs.groupBy("a", "b").agg(
        F.sum(F.col("ca") * F.col("cb")).alias("num"),
        F.sum(F.col("ca") * F.col("ca")).alias("na"),
        F.sum(F.col("cb") * F.col("cb")).alias("nb"),
    ))


def _from_sums(sums: DataFrame) -> DataFrame:
    return sums.select("a", "b", _cosine(F.col("num"), F.col("na"), F.col("nb")).alias("sim"))


def user_similarity(ratings: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """(user_a, user_b, sim) for target users a and every other user b sharing an item."""
    rows = centred(ratings).select(F.col("user_id").alias("id"), F.col("item_id").alias("key"), "c")
    sims = _similarities(rows, None if targets is None else targets.select(F.col("user_id").alias("id")))
    return sims.select(F.col("a").alias("user_a"), F.col("b").alias("user_b"), "sim")


def item_similarity(ratings: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """(item_a, item_b, sim): adjusted cosine over common raters, both directions."""
    rows = centred(ratings).select(F.col("item_id").alias("id"), F.col("user_id").alias("key"), "c")
    sims = _similarities(rows, None if targets is None else targets.select(F.col("item_id").alias("id")))
    return sims.select(F.col("a").alias("item_a"), F.col("b").alias("item_b"), "sim")


def _top_neighbours(df: DataFrame, keys: list[str], other: str, k: int) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.desc(F.round("sim", 9)), F.desc(other))
    return df.withColumn("_nr", F.row_number().over(w)).where(F.col("_nr") <= k).drop("_nr")


def _rating_lists(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """(a, keys, cs): the ratings of each id of ``ids`` (id, n) as lists, several for an id with many ratings."""
    part = F.pmod(F.xxhash64("key"), F.ceil(F.col("n") / RATINGS_PER_LIST))
    lists = rows.join(ids, "id").groupBy("id", part.alias("part")).agg(F.collect_list(F.struct("key", "c")).alias("l"))
    return lists.select(F.col("id").alias("a"), F.col("l.key").alias("keys"), F.col("l.c").alias("cs"))


def _common_ratings(rows: DataFrame, lists: DataFrame, pairs: DataFrame) -> DataFrame:
    """(a, b, key, ca, cb): what the ids of each distinct pair (a, b) have in common.

    The ratings of a travel to those of b as lists, once per pair; only there do they become rows, and
    the sums of a pair need no further shuffle.
    """
    sent = pairs.repartition("a").distinct().join(lists, "a").repartition("b")
    theirs = rows.select(F.col("id").alias("b"), "key", F.col("c").alias("cb")).repartition("b")
    return sent.select("a", "b", F.inline(F.arrays_zip("keys", "cs")).alias("key", "ca")).join(theirs.hint("shuffle_hash"), ["b", "key"])


def _similar_raters(rows: DataFrame, requests: DataFrame, k: int, min_sim: float) -> DataFrame:
    """(id, key, other, sim, value): the k most similar others that share ``key``, for each requested (id, key).

    ``rows`` holds (id, key, c, value) per rating; users with items as keys, or items with users.  No
    similarity exceeds 1 and ties go to the higher id, so the others of a key are tried from the highest
    id down, a range at a time, and a request is settled once k of them reach 1.  Only the pairs tried are
    compared, over the ratings of the one that has fewer.  Requests still open after a few ranges are
    compared with everyone that has another key in common.
    """
    spark = rows.sparkSession
    best = lambda df: _top_neighbours(df, ["id", "key"], "other", k)
    with scratch_tables(spark) as keep, session_settings(spark, LARGE_JOINS):
        rows = keep(rows.where(F.col("id").isNotNull() & F.col("key").isNotNull()), "centred_ratings")
        ids = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.max(F.abs("c")).alias("most"))
        if min_sim > -1:
            ids = ids.where(F.col("most") > 0)  # all others have similarity -1
        ids = keep(ids.select("id", "n"), "raters")
        lists = keep(_rating_lists(rows, ids), "rating_lists")
        others = rows.join(ids, "id").select(F.struct("n", "id").alias("other"), "key", "value")
        placed = keep(global_positions(others, [F.col("key").asc(), F.col("other.id").desc()], "pos"), "placed_ratings")
        ranges = placed.groupBy("key").agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
        waiting = keep(requests.join(ids, "id").join(ranges, "key").select(F.struct("n", "id").alias("own"), "key", "first", "last"), "waiting")
        found, step = None, FIRST_TRIED
        while step <= LAST_TRIED and waiting.head(1):
            end = F.least("last", F.col("first") + (step - 1))
            tried = keep(
                waiting.select("own", "key", F.explode(F.sequence("first", end)).alias("pos")).join(placed.drop("key"), "pos")
                .where(F.col("own.id") != F.col("other.id"))
                .select("own", "key", "other", "value", F.least("own", "other")["id"].alias("a"), F.greatest("own", "other")["id"].alias("b")), "tried")
            sims = _cosines(_common_ratings(rows, lists, tried.select("a", "b"))).where(F.col("sim") >= min_sim)
            near = tried.join(sims, ["a", "b"]).select(F.col("own.id").alias("id"), "key", F.col("other.id").alias("other"), "sim", "value")
            found = keep(best(near if found is None else found.unionByName(near)), "neighbours")
            settled = found.where(F.round("sim", 9) >= 1).groupBy("id", "key").count().where(F.col("count") >= k)
            waiting = keep(
                waiting.where(F.col("first") + step <= F.col("last")).withColumn("first", F.col("first") + step)
                .join(settled.select(F.col("id").alias("settled"), F.col("key").alias("of")), (F.col("own.id") == F.col("settled")) & (F.col("key") == F.col("of")), "left_anti"),
                "waiting")
            step *= 4
        if waiting.head(1):
            # These have little in common with the raters of a popular key: compare them with those they share one with.
            rest = waiting.select(F.col("own.id").alias("id"), "key")
            sims = keep(_similarities(rows, rest.select("id")).where(F.col("sim") >= min_sim), "similarities")
            near = (
                rest.join(sims.select(F.col("a").alias("id"), F.col("b").alias("other"), "sim"), "id")
                .join(rows.select(F.col("id").alias("other"), "key", "value"), ["other", "key"])
            )
            found = found.join(rest, ["id", "key"], "left_anti").unionByName(best(near).select(found.columns))
        if found is None:
            return spark.createDataFrame([], "id long, key long, other long, sim double, value double")
        return write_table(found, new_output_dir(spark, "neighbours"))


def predict_user_knn(ratings: DataFrame, requests: DataFrame, k: int = NEIGHBOURS,
                     min_sim: float = USER_MIN_SIM, most_items: bool = False) -> DataFrame:
    """(user_id, item_id, prediction, used) for distinct requests, user-based.

    Neighbours are other users who rated the item with similarity >= min_sim,
    the k most similar (ties to the higher user id).  The prediction is the
    user's mean plus the similarity-weighted mean offset of the neighbours, the
    user's mean without neighbours, and null for a user without ratings.
    With ``most_items`` requests cover most items of their users: similarities to all users are computed first.
    """
    req = requests.select("user_id", "item_id").distinct()
    means = user_means(ratings)
    if most_items:
        sims = user_similarity(ratings, req.select("user_id")).where(F.col("sim") >= min_sim)
        raters = centred(ratings).select(F.col("user_id").alias("user_b"), "item_id", F.col("c").alias("cv"))
        cand = (
            salted_join(req, raters, "item_id", ["user_id"])
            .where(F.col("user_b") != F.col("user_id"))
            .join(sims.withColumnRenamed("user_a", "user_id"), ["user_id", "user_b"])
        )
        top = _top_neighbours(cand, ["user_id", "item_id"], "user_b", k)
    else:
        rows = centred(ratings).select(F.col("user_id").alias("id"), F.col("item_id").alias("key"), "c", F.col("c").alias("value"))
        top = _similar_raters(rows, req.select(F.col("user_id").alias("id"), F.col("item_id").alias("key")), k, min_sim)
        top = top.select(F.col("id").alias("user_id"), F.col("key").alias("item_id"), "sim", F.col("value").alias("cv"))
    agg = top.groupBy("user_id", "item_id").agg(
        F.sum(F.col("sim") * F.col("cv")).alias("num"),
        F.sum(F.abs("sim")).alias("den"),
        F.count(F.lit(1)).alias("used"),
    )
    out = req.join(means, "user_id", "left").join(agg, ["user_id", "item_id"], "left")
    pred = F.when(F.col("mu").isNull(), F.lit(None).cast("double")).when(
        F.col("used").isNull() | (F.col("den") == 0), F.col("mu")
    ).otherwise(F.col("mu") + F.col("num") / F.col("den"))
    return out.select(
        "user_id", "item_id", pred.alias("prediction"), F.coalesce("used", F.lit(0)).cast("int").alias("used")
    )


def predict_item_knn(ratings: DataFrame, requests: DataFrame, k: int = NEIGHBOURS,
                     min_sim: float = ITEM_MIN_SIM, most_items: bool = False) -> DataFrame:
    """(user_id, item_id, prediction, used) for distinct requests, item-based.

    Neighbours are other items the user rated with similarity >= min_sim to the
    requested item, the k most similar (ties to the higher item id).  The
    prediction is their similarity-weighted mean rating, else the user's mean.
    With ``most_items`` requests cover most items of their users: similarities of all items are computed first.
    """
    req = requests.select("user_id", "item_id").distinct()
    means = user_means(ratings)
    if most_items:
        sims = item_similarity(ratings, req.select("item_id")).where(F.col("sim") >= min_sim)
        rated = ratings.select("user_id", F.col("item_id").alias("item_b"), F.col("rating").alias("r"))
        cand = (
            salted_join(req, rated, "user_id", ["item_id"])
            .where(F.col("item_b") != F.col("item_id"))
            .join(sims.withColumnRenamed("item_a", "item_id"), ["item_id", "item_b"])
        )
        top = _top_neighbours(cand, ["user_id", "item_id"], "item_b", k)
    else:
        rows = centred(ratings).select(F.col("item_id").alias("id"), F.col("user_id").alias("key"), "c", F.col("rating").alias("value"))
        top = _similar_raters(rows, req.select(F.col("item_id").alias("id"), F.col("user_id").alias("key")), k, min_sim)
        top = top.select(F.col("id").alias("item_id"), F.col("key").alias("user_id"), "sim", F.col("value").alias("r"))
    agg = top.groupBy("user_id", "item_id").agg(
        F.sum(F.col("sim") * F.col("r")).alias("num"),
        F.sum("sim").alias("den"),
        F.count(F.lit(1)).alias("used"),
    )
    out = req.join(means, "user_id", "left").join(agg, ["user_id", "item_id"], "left")
    pred = F.when(F.col("mu").isNull(), F.lit(None).cast("double")).when(
        F.col("used").isNull() | (F.col("den") == 0), F.col("mu")
    ).otherwise(F.col("num") / F.col("den"))
    return out.select(
        "user_id", "item_id", pred.alias("prediction"), F.coalesce("used", F.lit(0)).cast("int").alias("used")
    )


def recommend(ratings: DataFrame, users: DataFrame, n: int | None = None, method: str = "user") -> DataFrame:
    """(user_id, position, item_id, prediction): the unrated items of each target user, best first.

    Candidates are the items with any rating that the user has not rated,
    scored by the user- or item-based predictor (the user's mean when no
    neighbour applies), ordered by prediction rounded to 9 decimals and then
    item id.  With ``n`` the first n per user are kept; without it the list of
    every target user and unrated item is itself the output.  Users without
    ratings get no rows.
    """
    targets = users.select("user_id").distinct().join(ratings.select("user_id").distinct(), "user_id", "left_semi")
    if n is None:
        items = ratings.select("item_id").distinct()
        cand = targets.crossJoin(items).join(ratings.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
        predict = predict_user_knn if method == "user" else predict_item_knn
        scored = predict(ratings, cand, most_items=True).select("user_id", "item_id", "prediction")
    else:
        scored = _top_candidates(ratings, targets, int(n), method)
    w = Window.partitionBy("user_id").orderBy(F.desc(F.round("prediction", 9)), "item_id")
    ranked = scored.withColumn("position", F.row_number().over(w).cast("int"))
    if n is not None:
        ranked = ranked.where(F.col("position") <= n)
    return ranked.select("user_id", "position", "item_id", "prediction")


def _reachable(ratings: DataFrame, targets: DataFrame, method: str) -> DataFrame:
    """(user_id, item_id) unrated items of target users that have at least one neighbour."""
    rated = ratings.select("user_id", "item_id")
    if method == "user":
        sims = user_similarity(ratings, targets).where(F.col("sim") >= USER_MIN_SIM)
        pairs = sims.select(F.col("user_a").alias("user_id"), "user_b")
        theirs = ratings.select(F.col("user_id").alias("user_b"), "item_id")
        reach = salted_join(pairs, theirs, "user_b", ["user_id"]).select("user_id", "item_id")
    else:
        sims = item_similarity(ratings).where(F.col("sim") >= ITEM_MIN_SIM)
        own = rated.join(targets, "user_id", "left_semi").select("user_id", F.col("item_id").alias("item_a"))
        reach = salted_join(own, sims.select("item_a", "item_b"), "item_a", ["user_id"]).select(
            "user_id", F.col("item_b").alias("item_id")
        )
    return reach.distinct().join(rated, ["user_id", "item_id"], "left_anti")


def _top_candidates(ratings: DataFrame, targets: DataFrame, n: int, method: str) -> DataFrame:
    """(user_id, item_id, prediction) holding every target user's first n recommendations.

    Items reachable through a neighbour are predicted; every other unrated item
    scores the user's mean, so among those only the n smallest item ids can be
    kept.  They are found without pairing users with all items: the items are
    numbered in id order, and a user with e excluded items (rated or reachable)
    needs only positions 1 .. n + e.  Low positions are wanted by every user, so
    that join splits them over several tasks.
    """
    rated = ratings.select("user_id", "item_id").join(targets, "user_id", "left_semi")
    reach = _reachable(ratings, targets, method)
    predict = predict_user_knn if method == "user" else predict_item_knn
    scored = predict(ratings, reach, most_items=True).select("user_id", "item_id", "prediction")
    excluded = rated.unionByName(reach)
    items = global_positions(ratings.select("item_id").distinct(), [F.col("item_id").asc()], "pos")
    bound = targets.join(excluded.groupBy("user_id").agg(F.count(F.lit(1)).alias("e")), "user_id", "left")
    wanted = bound.select(
        "user_id", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(n) + F.coalesce("e", F.lit(0)))).alias("pos")
    )
    firsts = salted_join(wanted, items, "pos", ["user_id"], hot=hot_keys(wanted, "pos"))
    rest = firsts.select("user_id", "item_id").join(excluded, ["user_id", "item_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy("item_id")
    fallback = (
        rest.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= n)
        .join(user_means(ratings), "user_id")
        .select("user_id", "item_id", F.col("mu").alias("prediction"))
    )
    return scored.unionByName(fallback)


def prediction_errors(known: DataFrame, later: DataFrame) -> DataFrame:
    """How far predictions from ``known`` ratings are off the ``later`` ones, one row per method.

    Methods are the user's mean and the user- and item-based neighbour predictions.  Returned are
    method, n_test, n_predicted, mae and rmse; the errors are null if nothing could be predicted.
    Later ratings have no part in means or similarities.
    """
    requests = later.select("user_id", "item_id")
    predicted = later.join(user_means(known).withColumnRenamed("mu", "user_mean"), "user_id", "left")
    for method, predict in (("user_knn", predict_user_knn), ("item_knn", predict_item_knn)):
        found = predict(known, requests).select("user_id", "item_id", F.col("prediction").alias(method))
        predicted = predicted.join(found, ["user_id", "item_id"], "left")
    names = ("user_mean", "user_knn", "item_knn")
    off = {m: F.col(m) - F.col("rating") for m in names}
    sums = predicted.agg(F.count(F.lit(1)).alias("n_test"), *[
        F.struct(F.lit(m).alias("method"), F.count(m).alias("n_predicted"), F.avg(F.abs(off[m])).alias("mae"), F.sqrt(F.avg(off[m] * off[m])).alias("rmse")).alias(m)
        for m in names])
    return sums.select("n_test", F.explode(F.array(*names)).alias("m")).select("m.method", "n_test", "m.n_predicted", "m.mae", "m.rmse")
