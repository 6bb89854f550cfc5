"""The operators applied to whole tables: functions of ``(spark, data_dir)``.

``tokenizer_dir`` holds the public vocabulary files; by default it is the
folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm import (embedding_dedup, mixing, packing, periodic_runs, piece_codes,
                           quality_model, quality_rules, secret_scan, simhash, token_counts,
                           url_filter, vector_codes)

#: Rules of the crawl policy: host with subdomains, start of the path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality_model.score_documents(table(spark, data_dir, "documents"), labels, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def pack_documents(spark: SparkSession, data_dir: str,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document's tokens lie in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(table(spark, data_dir, "documents"),
                                  vocabulary("word_bpe_49k.json", tokenizer_dir), with_ids=False)
    return packing.pack_pieces(pieces.checkpoint())


def count_document_tokens(spark: SparkSession, data_dir: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4096."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"),
                                     vocabulary("piece_bpe_32k.model", tokenizer_dir))


def judge_page_urls(spark: SparkSession, data_dir: str, listed: DataFrame | None = None) -> DataFrame:
    """Whether the crawl policy lets every page's URL pass, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_filter.judge_urls(table(spark, data_dir, "pages"), rules, listed)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics of every document and whether the rules keep it."""
    return quality_rules.judge_documents(table(spark, data_dir, "documents"))


def find_document_secrets(spark: SparkSession, data_dir: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Secrets of every document: counts, spans and a digest of the patterned ones."""
    found = secret_scan.scan_secrets(table(spark, data_dir, "documents"),
                                     vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir),
                                     with_text=False)
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_random")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a training mix of weighted sources takes."""
    return mixing.mix_sources(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.simhash_components(table(spark, data_dir, "documents"))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings, by cosine."""
    return embedding_dedup.embedding_links(table(spark, data_dir, "embeddings"))


def collapse_periodic_runs(documents: DataFrame) -> DataFrame:
    """Periodic runs of every text: their number, the one repeated most, and digests.

    The digests cover all runs and the text without their repeats.
    """
    found = periodic_runs.collapse_runs(documents)
    # Runs come by start and period, so the first of equally repeated ones stays.
    top = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run.length * best.period > best.length * run.period, run).otherwise(best))
    listed = F.transform("runs", lambda x: F.concat(
        F.concat_ws(",", x.start, x.length, x.period), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), top.start.alias("start"),
        top.length.alias("length"), top.period.alias("period"),
        F.floor(1000 * top.length / top.period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of 16 bytes for every embedding, and what the codes lose per label."""
    rows, books = vector_codes.compress_vectors(table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    lost = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(lost, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def round_trip_texts(spark: SparkSession, data_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's subword ids and of the text they decode to."""
    model = vocabulary("piece_bpe_32k.model", tokenizer_dir)
    encoded = piece_codes.encode_texts(table(spark, data_dir, "documents"), model)
    return piece_codes.decode_ids(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
