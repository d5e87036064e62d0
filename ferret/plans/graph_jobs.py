"""Link-analysis jobs: web archives to link graphs, adjacency files to PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferret.context import new_output_dir, persist_table, work_root, write_text_file
from ferret.functions.html import html_text
from ferret.operators import graph as G
from ferret.plans.common import load
from ferret.sources.adjacency import Graph, read_adjacency
from ferret.sources.warc import read_web_responses


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_web_responses(load(spark, tables_dir, "crawl_records"))


def _graph(spark: SparkSession, tables_dir: str) -> Graph:
    return read_adjacency(load(spark, tables_dir, "graph_lines"))


def web_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived HTTP responses split into status, content type and body, once per record."""
    return _responses(spark, tables_dir)


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw link values of archived HTML responses, in document order."""
    return G.extract_links(_responses(spark, tables_dir))


def link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct page-to-page edges between absolute web URLs."""
    return G.build_link_graph(G.extract_links(_responses(spark, tables_dir)))


def add_dangling_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link targets that are not yet nodes; checks that none is missing once added."""
    edges = link_graph(spark, tables_dir).persist()
    dangling = G.dangling_targets(edges).persist()
    nodes = edges.select(F.col("src").alias("url")).unionByName(dangling).distinct()
    missing = edges.select(F.col("dst").alias("url")).distinct().join(nodes, "url", "left_anti").count()
    if missing:
        raise AssertionError(f"{missing} link targets are still not nodes")
    return dangling


def crawl_to_link_graph(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Adjacency listing of pages and their distinct out-links, every target a node.

    Writes one text line per node (url, then its out-links, tab-separated) and
    checks that no link target is missing as a node.
    """
    out_dir = out_dir or new_output_dir(spark, "crawl_to_link_graph")
    listing = G.adjacency_listing(link_graph(spark, tables_dir))
    listing.write.mode("overwrite").parquet(f"{out_dir}/listing")
    listing = spark.read.parquet(f"{out_dir}/listing")
    missing = G.missing_targets(listing).count()
    if missing:
        raise AssertionError(f"{missing} link targets are missing as nodes")
    listing.select(F.concat_ws("\t", F.col("url"), F.array_join("out_links", "\t")).alias("value")).write.mode(
        "overwrite"
    ).text(f"{out_dir}/adjacency")
    return listing


def encode_node_ids(spark: SparkSession, tables_dir: str, existing: DataFrame | None = None) -> DataFrame:
    """Consecutive integer ids for the crawl's node URLs, continuing an existing mapping."""
    listing = G.adjacency_listing(link_graph(spark, tables_dir))
    return G.encode_node_ids(listing.select("url"), existing)


def adjacency_edges(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Edges of the adjacency files (src, dst, seq); writes the node table with dangling targets."""
    out_dir = out_dir or new_output_dir(spark, "read_adjacency")
    g = _graph(spark, tables_dir)
    g.vertices.write.mode("overwrite").parquet(f"{out_dir}/nodes")
    return g.edges


def node_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-links, out-links and out-degree of every node of the adjacency graph."""
    return G.node_links(_graph(spark, tables_dir))


def transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damped random-surfer transition probabilities in sparse form."""
    return G.transition_matrix(_graph(spark, tables_dir))


def two_step_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse product of the edge part of the transition matrix with itself (two-step weights)."""
    t = G.transition_matrix(_graph(spark, tables_dir)).where(F.col("dst").isNotNull())
    m = t.select(F.col("src").alias("row"), F.col("dst").alias("col"), F.col("p").alias("value"))
    return G.matrix_product(m, m)


def _state_root(spark: SparkSession) -> str:
    """Where rounds are kept by default, so that a job that was stopped goes on when it is run again."""
    return f"{work_root(spark)}/pagerank"


def pagerank(spark: SparkSession, tables_dir: str, rounds: int = G.MAX_ROUNDS, state_dir: str | None = None) -> DataFrame:
    """Unnormalised PageRank after a fixed number of rounds (dangling rank is lost)."""
    state_dir = state_dir or _state_root(spark)
    return G.pagerank(_graph(spark, tables_dir), state_dir, rounds).ranks


def rank_convergence(spark: SparkSession, tables_dir: str, rounds: int = G.MAX_ROUNDS,
                     tolerance: float = G.TOLERANCE, state_dir: str | None = None) -> DataFrame:
    """Per round: the largest rank change, the total rank and whether it is within tolerance."""
    state_dir = state_dir or _state_root(spark)
    res = G.pagerank(_graph(spark, tables_dir), state_dir, rounds)
    return G.rank_history(spark, res, tolerance)


def normalize_ranks(spark: SparkSession, tables_dir: str, rounds: int = G.MAX_ROUNDS,
                    state_dir: str | None = None) -> DataFrame:
    """PageRank scaled to sum to one, with positions best first."""
    return G.normalize_ranks(pagerank(spark, tables_dir, rounds, state_dir))


def _write_ranks(ranks: DataFrame, path: str) -> None:
    ranks.orderBy("position").select(
        F.concat_ws("\t", F.format_string("%.12g", F.col("score")), F.col("node")).alias("value")
    ).write.mode("overwrite").text(path)


def pagerank_job(spark: SparkSession, tables_dir: str, tolerance: float = G.TOLERANCE,
                 max_rounds: int = G.MAX_ROUNDS, state_dir: str | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """Normalised PageRank of the adjacency graph, iterated to convergence, ranked best first.

    Rounds are kept below ``state_dir``: running again over the same graph resumes
    after the last completed block of rounds.  Writes ``score TAB node`` lines best first
    and a log of the rounds run and the final maximum change.
    """
    out_dir = out_dir or new_output_dir(spark, "pagerank_job")
    state_dir = state_dir or _state_root(spark)
    res = G.pagerank(_graph(spark, tables_dir), state_dir, max_rounds, tolerance)
    ranks = persist_table(G.normalize_ranks(res.ranks), f"{out_dir}/ranked")
    _write_ranks(ranks, f"{out_dir}/ranks")
    last = res.history[-1]["max_delta"] if res.history else 0.0
    write_text_file(spark, f"{out_dir}/log.txt", f"rounds {res.rounds}\nmax_delta {last!r}\n")
    return ranks


def pagerank_missing_mass_job(spark: SparkSession, tables_dir: str, rounds: int = G.REDISTRIBUTED_ROUNDS,
                              state_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """PageRank spreading the rank of dangling nodes over all nodes, for a fixed number of rounds."""
    out_dir = out_dir or new_output_dir(spark, "pagerank_missing_mass_job")
    state_dir = state_dir or _state_root(spark)
    res = G.pagerank(_graph(spark, tables_dir), state_dir, rounds, None, redistribute=True)
    ranks = persist_table(res.ranks, f"{out_dir}/scores")
    _write_ranks(G.normalize_ranks(ranks), f"{out_dir}/ranks")
    return ranks


def rank_crawled_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """From web archives to ranked pages: PageRank of the crawl's own link graph with each page's title.

    Pages that are only linked to take part; ``fetched`` tells them from archived ones.  A page's title is that
    of its latest HTML response.  Writes the adjacency listing and ``score TAB url`` lines, best first.
    """
    out_dir = out_dir or new_output_dir(spark, "rank_crawled_pages")
    listing = crawl_to_link_graph(spark, tables_dir, f"{out_dir}/graph")
    edges = listing.select(F.col("url").alias("src"), F.explode("out_links").alias("dst"))
    graph = Graph(listing.select(F.col("url").alias("node")), edges)
    ranks = G.normalize_ranks(G.pagerank(graph, _state_root(spark), G.MAX_ROUNDS, G.TOLERANCE).ranks)
    ranks = persist_table(ranks, f"{out_dir}/ranked")
    _write_ranks(ranks, f"{out_dir}/ranks")
    responses = read_web_responses(load(spark, tables_dir, "crawl_records"), carry=("warc_date",)).where(F.col("url").isNotNull())
    # The latest record of a URL is chosen by its id alone; only then are bodies read for their titles.
    is_page = F.col("content_type") == "text/html"
    latest = responses.groupBy("url").agg(F.max(F.when(is_page, F.struct("warc_date", "record_id"))).alias("latest"))
    titles = responses.join(latest.select(F.col("latest.record_id").alias("record_id")), "record_id", "left_semi").select(
        "url", html_text("body")["title"].alias("title"))
    in_links = edges.groupBy(F.col("dst").alias("url")).agg(F.count(F.lit(1)).alias("in_links"))
    return (
        ranks.select(F.col("node").alias("url"), "score").join(in_links, "url", "left")
        .join(latest.select("url", F.lit(True).alias("fetched")), "url", "left").join(titles, "url", "left")
        .select("url", "score", F.coalesce("in_links", F.lit(0)).cast("long").alias("in_links"), F.coalesce("fetched", F.lit(False)).alias("fetched"), "title")
    )


def stream_crawl_links(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Maintain the crawl's link graph from its archive records read as a stream."""
    from ferret.streaming.crawl_links import stream_crawl_links as run

    return run(spark, tables_dir, out_dir or new_output_dir(spark, "stream_crawl_links"))
