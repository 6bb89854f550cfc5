"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote.  All but the last return the
columns of ``documents``.  Run it with ``run(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm import mixing, packing, quality_rules, secret_scan, simhash
from tickforge.llm.queries import vocabulary
from tickforge.session import run_dir


def _marked(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is in ``marks`` (``id``), as often as it is there."""
    return docs.alias("d").join(marks.alias("m"), F.col("d.doc_id").eqNullSafe(F.col("m.id"))
                                ).select("d.*")


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep; repeated rows share a verdict."""
    kept = quality_rules.judge_documents(docs).where("kept").select(F.col("doc_id").alias("id"))
    return _marked(docs, kept.distinct())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = simhash.simhash_components(docs).where("doc_id <=> component_id").groupBy(
        F.col("doc_id").alias("id")).agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    kept = _marked(docs, groups.select("id"))
    repeated = groups.where("rows > 1").limit(1).count()
    return kept.dropDuplicates(["doc_id"]) if repeated else kept


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` brought up to date."""
    masked = secret_scan.redact_documents(docs, vocabulary("byte_bpe_50k.tiktoken", None))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as many times as the mix of weighted sources takes it."""
    copies = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("id")).agg(
        F.max("copies").alias("copies")).where("copies > 0")
    return _marked(docs, copies.select("id", F.explode(F.sequence(F.lit(1), F.col("copies")))))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's tokens and where they lie in training sequences.

    ``packing.join_sequences`` turns the result into one row per sequence.
    Only lengths are needed for packing, so the tokens are joined on afterwards.
    """
    pieces = packing.token_pieces(docs, vocabulary("word_bpe_49k.json", None)).withColumn(
        "row", F.monotonically_increasing_id()).checkpoint()
    places = packing.pack_pieces(pieces.drop("ids"))
    return places.join(pieces.select("row", "ids"), "row").drop("row")


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
