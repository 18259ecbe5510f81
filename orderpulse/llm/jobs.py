"""Jobs over tables stored as ``<folder>/<table>.parquet``; each returns a row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm import (
    contamination,
    language,
    near_duplicates,
    packing,
    page_text,
    periodic_runs,
    personal_data,
    prefix_counts,
    quality_model,
    quality_rules,
    token_files,
    vector_clusters,
    web_archives,
)
from orderpulse.llm.shared import new_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Tokens per document, whether they exceed a model's ``limit``, and how many characters fit it."""
    counts = prefix_counts.prefix_token_counts(
        table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), budget=limit, table=False
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fitting_chars")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to seekable files, then describe each document as read back."""
    out = new_folder(spark, "token-files")
    files = token_files.write_token_files(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), out, end_id=0)

    read = token_files.read_token_files(spark, out, files)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=1)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of each kind, and the places of all spans."""
    found = personal_data.personal_data(table(spark, folder, "documents"))
    base = personal_data.KINDS[:4]

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))))

    def of(*kinds):
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(listed(of(*base)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    texts = page_text.extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and of which items."""
    found = contamination.find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)
    return found.select(
        "doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality_rules.apply_quality_rules(table(spark, folder, "documents")).drop("removed_lines")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_duplicates.near_duplicate_classes(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learned from good ones outside the held-out fifth and unlabelled ones."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    good = table(spark, folder, "labels").filter((F.col("quality") == 1) & ~held_out)
    model = quality_model.learn_quality(docs, good, docs.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once, then list the records as read back."""
    out = new_folder(spark, "archives")
    names = web_archives.write_archives(table(spark, folder, "pages"), out, date="2026-12-30T00:00:00Z")
    return web_archives.read_archives(spark, out, names).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def vector_clusters_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, after ten rounds with eight centroids."""
    scaled = vector_clusters.scaled_vectors(table(spark, folder, "embeddings"), size=64, scale=1024)
    assigned, centroids = vector_clusters.cluster_vectors(scaled, n_clusters=8, rounds=10, seed=3)
    total = centroids.select(F.sum("inertia").alias("inertia"))
    written = F.concat_ws(",", F.transform("centroid", lambda x: x.cast("string")))
    named = centroids.select("cluster", F.col("inertia").alias("cluster_inertia"), F.sha2(written, 256).alias("centroid_sha256"))
    described = assigned.join(F.broadcast(named), "cluster").join(F.broadcast(total))
    return described.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Count and longest of every document's periodic runs, with digests of all runs and of the text without repeats."""
    found = periodic_runs.periodic_runs(docs)
    longest = F.reduce(
        "runs",
        F.lit(None).cast("struct<start: long, length: long, period: long>"),
        lambda best, run: F.when(F.coalesce(best.length, F.lit(0)) >= run.length, best).otherwise(run),
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")))
    digest = F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256)
    described = found.withColumn("longest", longest)
    return described.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        digest.alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out fifth."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.learn_languages(docs.filter(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"), language.predicted_language(model, F.col("text")).alias("found"))
    return predicted.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")
