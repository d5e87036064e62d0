"""Near-duplicate embeddings through an inverted file of product-quantised residuals.

Unit vectors whose cosine reaches the threshold lie within a distance d.  Vectors are
kept in the list of their nearest coarse centroid.  The plane between two centroids
separates a linked pair that falls into two lists, so one of the two lies within d / 2
of it: a vector that probes every list whose plane is that close, or is probed in turn,
meets all its partners.  The nearest few of these lists hold nearly all of them.  Within a
list, table lookups give the distance between a vector and the quantised members; with each
member's stored quantisation error this bounds the true distance from below, so no partner
is dropped before the exact cosine decides.

Codebooks come from a bounded sample; every vector is indexed and searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferret.context import new_output_dir, ship_package
from ferret.llm.components import connected_components
from ferret.scratch import write_table

LIST_SIZE = 256  # vectors per list aimed at
MAX_LISTS = 4096
SAMPLE = 65536  # vectors that codebooks are fitted on, at most
SUBSPACE, CODES = 4, 64  # dimensions of a subspace, codes in it
PROBES = 8  # lists that a vector probes besides its own, the nearest ones
BLOCK = 4096  # members or probing vectors of a list that one task compares
DISTANCES = 1 << 21  # distances held at once while looking for nearest centres


@dataclass
class Codebooks:
    """Coarse centroids (lists x dimensions) and residual codewords (subspaces x codes x SUBSPACE)."""

    centroids: np.ndarray
    words: np.ndarray

    def subspaces(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors padded with zeros and cut into subspaces."""
        missing = -vectors.shape[1] % SUBSPACE
        return np.pad(vectors, ((0, 0), (0, missing))).reshape(len(vectors), -1, SUBSPACE)

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes and quantisation errors of residuals."""
        parts = self.subspaces(residuals)
        codes = np.stack([nearest(parts[:, m], self.words[m]) for m in range(parts.shape[1])], 1)
        decoded = self.words[np.arange(parts.shape[1]), codes]
        return codes.astype(np.uint8), np.sqrt(((parts - decoded) ** 2).sum((1, 2)))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    products = a @ b.T
    products *= 2
    np.subtract((a * a).sum(1)[:, None] + (b * b).sum(1), products, out=products)
    return np.maximum(products, 0, out=products)


def nearest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Index of the nearest row of b for each row of a; holds the distances of a few rows at a time."""
    step = max(1, DISTANCES // max(1, len(b)))
    found = np.empty(len(a), np.int64)
    for at in range(0, len(a), step):
        found[at : at + step] = squared_distances(a[at : at + step], b).argmin(1)
    return found


def k_means(vectors: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k centres of the vectors (the distinct vectors themselves when there are no more than k)."""
    distinct = np.unique(vectors, axis=0)
    rng = np.random.default_rng(7)
    centres = distinct[rng.permutation(len(distinct))[:k]]
    for _ in range(rounds if len(distinct) > k else 0):
        home = nearest(vectors, centres)
        held = np.bincount(home, minlength=len(centres))
        sums = np.stack([np.bincount(home, column, len(centres)) for column in vectors.T], 1)
        centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
    return centres


def fit_codebooks(sample: np.ndarray, lists: int) -> Codebooks:
    centroids = k_means(sample, lists)
    books = Codebooks(centroids, np.zeros((0, 0, SUBSPACE)))
    parts = books.subspaces(sample - centroids[nearest(sample, centroids)])
    words = [k_means(parts[:16384, m], CODES) for m in range(parts.shape[1])]
    books.words = np.stack([np.pad(w, ((0, CODES - len(w)), (0, 0)), mode="edge") for w in words])
    return books


def unit_vectors(column: pd.Series) -> np.ndarray:
    vectors = np.array(column.tolist(), np.float64)
    # Scaled by a power of two first, which is exact, so that squares of extreme components stay within range.
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def index_rows(books: Codebooks, reach: float, probes: int | None):
    """Function that adds to each vector its list, the other lists it probes, its codes and their error.

    Probed are the ``probes`` nearest of the lists that may hold a partner (null: all of them).
    """

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        between = np.sqrt(squared_distances(books.centroids, books.centroids))
        for frame in frames:
            for at in range(0, len(frame), 512):
                part = frame.iloc[at : at + 512]
                vectors = unit_vectors(part["embedding"])
                squares = squared_distances(vectors, books.centroids)
                home = squares.argmin(1)
                margin = squares - squares[np.arange(len(home)), home][:, None]
                near = margin <= 2 * reach * between[home] + 1e-9
                near[np.arange(len(home)), home] = False
                if probes is not None and probes < squares.shape[1]:
                    near &= squares <= np.partition(squares, probes, axis=1)[:, probes, None]
                codes, errors = books.encode(vectors - books.centroids[home])
                yield pd.DataFrame({
                    "vec_id": part["vec_id"].to_numpy(), "vector": [v.tobytes() for v in vectors], "home": home.astype(np.int32),
                    "probes": [np.flatnonzero(n).astype(np.int32) for n in near], "codes": [c.tobytes() for c in codes], "error": errors,
                })

    return rows


def local_groups(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n nodes the smallest node connected to it by the links (a, b)."""
    group = np.arange(n)
    while True:
        low = np.minimum(group[a], group[b])
        new = group.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == group).all():
            return group
        group = new


def compare_block(books: Codebooks, cosine: float):
    """Function that links the probing vectors of one list block with its members.

    Returns per vector of a found pair the number of links counted here and a vector that they
    connect it to, so the output grows with the vectors and not with the links.  A vector whose
    links are counted in another block comes with 0: the connection may be found here only.
    """
    radius = math.sqrt(2 - 2 * cosine)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        home = int(frame["list"].iloc[0])
        members, seekers = frame[frame["member"]], frame[~frame["member"]]
        if members.empty or seekers.empty:
            return pd.DataFrame({"vec_id": np.zeros(0, np.int64), "links": np.zeros(0, np.int64), "connected": np.zeros(0, np.int64)})
        read = lambda rows, name, kind: np.frombuffer(b"".join(rows[name]), kind).reshape(len(rows), -1)
        y, codes, errors = read(members, "vector", np.float64), read(members, "codes", np.uint8), members["error"].to_numpy()
        x, x_home = read(seekers, "vector", np.float64), seekers["home"].to_numpy()
        x_id, y_id = seekers["vec_id"].to_numpy(), members["vec_id"].to_numpy()
        # A pair that both sides find counts where the one from the smaller list probes.
        probed = {}
        for place, probes in enumerate(members["probes"]):
            for other in probes:
                probed.setdefault(int(other), []).append(place)
        taken = {h: np.isin(np.arange(len(y)), probed.get(int(h), [])) for h in np.unique(x_home) if h > home}
        found_x, found_y = [], []
        for at in range(0, len(x), 256):
            part = x[at : at + 256]
            cut = books.subspaces(part - books.centroids[home])
            tables = ((cut[:, :, None, :] - books.words) ** 2).sum(3)
            rough = np.zeros((len(part), len(y)))
            for m in range(codes.shape[1]):
                rough += tables[:, m, codes[:, m]]
            likely = np.sqrt(rough) <= radius + errors + 1e-6
            columns = np.flatnonzero(likely.any(0))
            exact = part @ y[columns].T >= cosine
            i, j = np.nonzero(exact & likely[:, columns])
            i, j = i + at, columns[j]
            fresh = x_id[i] != y_id[j]
            for h, both in taken.items():
                fresh &= ~((x_home[i] == h) & both[j])
            found_x.append(i[fresh])
            found_y.append(j[fresh])
        i, j = np.concatenate(found_x), np.concatenate(found_y)
        ids = np.concatenate([x_id, y_id])
        names, place = np.unique(ids, return_inverse=True)
        a, b = place[i], place[len(x) + j]
        # Within a list every pair is met from both sides; between lists one meeting counts for both.
        inner = x_home[i] == home
        links = np.bincount(a, minlength=len(names)) + np.bincount(b[~inner], minlength=len(names))
        group = local_groups(a, b, len(names))
        linked = np.union1d(a, b)
        return pd.DataFrame({"vec_id": names[linked], "links": links[linked], "connected": names[group[linked]]})

    return compare


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors that have a direction: all components finite, not all zero."""
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda v: v != 0), F.lit(False)))


def find_links(fit: DataFrame, rows: int, cosine: float, probes: int | None) -> DataFrame:
    """(``vec_id``, ``connected``, ``n_links``) of the linked ones among ``rows`` usable vectors of one dimension."""
    spark = fit.sparkSession
    keep = lambda df, name: write_table(df, new_output_dir(spark, name))
    lists = min(MAX_LISTS, math.ceil(rows / LIST_SIZE))
    sample = fit.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(SAMPLE, 64 * max(lists, CODES))).select("embedding").toArrow()
    books = fit_codebooks(unit_vectors(sample["embedding"].to_pandas()), lists)
    encoded = keep(fit.mapInPandas(
        index_rows(books, math.sqrt(2 - 2 * cosine) / 2, probes),
        "vec_id long, vector binary, home int, probes array<int>, codes binary, error double",
    ), "vector_codes")
    reached = F.explode(F.array_append("probes", F.col("home"))).alias("list")
    blocks = keep(encoded.select("home", reached).groupBy("list").agg(
        F.ceil(F.count_if(F.col("home") == F.col("list")) / BLOCK).cast("int").alias("member_blocks"),
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("seeker_blocks"),
    ), "list_blocks")
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.greatest(F.col(n), F.lit(1))).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.greatest(F.col(n), F.lit(1)) - 1))
    members = encoded.withColumn("list", F.col("home")).join(blocks, "list").withColumn("of", part("member_blocks")).withColumn("by", every("seeker_blocks")).withColumn("member", F.lit(True))
    seekers = encoded.select("vec_id", "vector", "home", reached).join(blocks, "list").withColumn("by", part("seeker_blocks")).withColumn("of", every("member_blocks")).withColumn("member", F.lit(False))
    return keep(
        members.unionByName(seekers, allowMissingColumns=True).groupBy("list", "of", "by")
        .applyInPandas(compare_block(books, cosine), "vec_id long, links long, connected long")
        .groupBy("vec_id", "connected").agg(F.sum("links").alias("n_links")), "vector_links")


def linked_vectors(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", cosine: float = 0.95,
                   probes: int | None = PROBES) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``cosine``.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links, itself included) and ``kept`` (whether that
    is the vector itself).  Vectors link within their dimension; each that occurs gets an index of its
    own.  A vector looks for partners in its own list and the ``probes`` nearest others, which keeps the
    work in proportion to the table; links to vectors in lists further off are missed.  With null it
    searches every list that can hold a partner and misses none.  Vectors that are null, zero, or hold null or non-finite components link with nothing, as do
    rows without a key.  Keys are expected to be unique; rows that repeat one never link with each
    other.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    named = vectors.select(vectors[key].cast("long").alias("vec_id"), vectors[embedding].cast("array<double>").alias("embedding"))
    fit = usable(named)
    size = F.size("embedding")
    links = spark.createDataFrame([], "vec_id long, connected long, n_links long")
    for dimension, rows in fit.groupBy(size).count().where("count > 1").collect():
        links = links.unionByName(find_links(fit.where(size == dimension), rows, cosine, probes))
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("connected").alias("b")))
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    return (
        named.select("vec_id").join(counts, "vec_id", "left").join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
