"""Jobs over the corpus tables of a folder, each taking ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .decontamination import benchmark_passages
from .exact_search import exact_top_k
from .language_model import fit_language_model, score_texts
from .licenses import scan_licenses
from .near_duplicates import near_duplicates
from .quality import fit_quality, score_quality
from ..sources.scratch import Scratch
from .sharding import text_bytes, with_slots, write_shards
from .source_mixing import mix_sources
from .toxicity import fit_toxicity, score_toxicity
from .warc import read_archives, write_archives


def fold(folds: int) -> Column:
    """A document's fold, fixed by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; fold 0 of 5 is held out from learning."""
    docs = read_table(spark, folder, "documents")
    index = fit_toxicity(docs, read_table(spark, folder, "labels").where(fold(5) != 0))
    return (score_toxicity(docs, index)
            .select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted", "evidence"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; fold 2 of 4 is held out from learning."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs, read_table(spark, folder, "labels").where(fold(4) != 2))
    return score_quality(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Families of near-copies among all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = read_table(spark, folder, "embeddings")
    return exact_top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes, repeats counted, and where in
    training (0 to 1) the document comes first."""
    return (mix_sources(read_table(spark, folder, "documents"))
            .groupBy("doc_id").agg(F.first("size").alias("size"), F.first("source_size").alias("source_size"),
                                   F.first("target").alias("target"), F.sum("taken").alias("taken"),
                                   F.min("position").alias("first_position")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage and its place."""
    return benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and list the records read back from the archives."""
    scratch = Scratch(spark, "page-archives")
    archives = write_archives(read_table(spark, folder, "pages"), scratch.path("warc"), scratch=scratch)
    return read_archives(archives, scratch.path("warc")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is; fold 0 of 10 is held out from learning."""
    docs = read_table(spark, folder, "documents")
    scratch = Scratch(spark, "language-model")
    model = fit_language_model(docs.where(fold(10) != 0), scratch.path("model"), scratch)
    return score_texts(docs, model).withColumn("held_out", fold(10) == 0)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into eight shards of near-equal bytes and list what each holds."""
    scratch = Scratch(spark, "document-shards")
    text = F.col("doc.text")
    digests = (write_shards(read_table(spark, folder, "documents"), scratch.path("shards"))
               .select("doc.doc_id", text_bytes(text).alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
                       F.lit("bytes").alias("law"), "shard", "place"))
    return with_slots(digests).withColumn("grown_shard", F.lit(None).cast("int"))
