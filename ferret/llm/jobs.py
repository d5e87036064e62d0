"""The operators applied to the tables of a folder, one function per result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferret.context import new_output_dir
from ferret.llm import archives, byte_pairs, exact_dedup, labelled, mixing, near_dedup, page_text, passages, quality, resampling, secrets, toxicity, vector_codes, vectors


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group exact copies among all documents and name the one that stays."""
    groups = exact_dedup.group_copies(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all documents to weighted source targets takes of each document."""
    mix = mixing.mix(table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share most of their four-word shingles."""
    return near_dedup.near_duplicates(table(spark, tables_dir, "documents"), width=4)


def embedding_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group embeddings whose cosine is at least 0.95."""
    return vectors.linked_vectors(table(spark, tables_dir, "embeddings"))


def token_ids(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode all documents with a byte-level BPE vocabulary, decode them and digest both."""
    tokens = byte_pairs.tokenize(table(spark, tables_dir, "documents"), ranks_path or default_ranks(), carry=("doc_id",))
    return tokens.select(
        "row.doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_ranks() -> str:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find credentials in all documents; counts and digest cover the base rules, spans all rules."""
    found = secrets.find_spans(table(spark, tables_dir, "documents"))
    base = [rule.kind for rule in secrets.BASE_RULES]
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents for toxicity with a model learned from the labelled ones outside the held-out fifth."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.learn(docs, table(spark, tables_dir, "labels")).score(docs)
    return scored.select(
        "row.doc_id", labelled.held_out(F.col("row.doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade all documents: 0 low quality, 1 good but toxic, 2 good; kept if at least 1 is the likelier.

    The grades to learn from join both labels, the graver fault lowest.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    ratings = table(spark, tables_dir, "labels").select("doc_id", (F.col("quality") * (2 - F.col("toxic"))).alias("grade"))
    graded = quality.learn(docs, ratings).grade(docs)
    return graded.select(
        "row.doc_id", labelled.held_out(F.col("row.doc_id")).alias("held_out"), "expected_grade",
        F.col("tails")[0].alias("good_chance"), (F.col("tails")[0] >= 0.5).alias("kept"))


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = table(spark, tables_dir, "pages")
    return page_text.extract_text(pages, page_text.learn_nodes(pages)).withColumn("n_chars", F.length("text").cast("long"))


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back and list the records."""
    folder = new_output_dir(spark, "archives")
    files = archives.write_archives(table(spark, tables_dir, "pages"), folder)
    return archives.read_archives(files, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compress all embeddings to four bytes each and sum up what that loses, also by label."""
    embeddings = table(spark, tables_dir, "embeddings")
    codes = spark.createDataFrame([], "vec_id long, label int, code string, error long, codebooks_sha256 string")
    for books, coded in vector_codes.compress(embeddings, carry=("vec_id", "label")):
        digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
        code = F.lower(F.array_join(F.transform("entries", lambda e: F.lpad(F.hex(e), 2, "0")), ""))
        codes = codes.union(coded.select("row.vec_id", "row.label", code.alias("code"), "error", F.lit(digest).alias("codebooks_sha256")))
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def target_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents so that their words come close to those of the benchmark."""
    weighted = resampling.importance(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), carry=("doc_id",))
    return resampling.draw(weighted).select("row.doc_id", "n_features", "weight", "score", "rank")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that occur more than once among all documents."""
    cleaned = passages.drop_repeated_passages(table(spark, tables_dir, "documents"), carry=("doc_id",))
    return cleaned.select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
