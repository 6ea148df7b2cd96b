"""From raw documents to a training mix: reject, deduplicate, decontaminate, mix.

Each stage takes (spark, docs, folder) and works on all that the stage before kept; its
result is written and read again before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.decontamination import without_benchmark_passages
from vitrine.llm.near_duplicates import one_of_each_family, unused_names
from vitrine.llm.quality import fit_quality, quality_of
from vitrine.sources.scratch import Scratch
from vitrine.llm.source_mixing import mix_sources
from vitrine.llm.toxicity import fit_toxicity, toxicity_of
from vitrine.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_of(model, F.col("text")) >= 0.7)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not look like the labelled toxic ones."""
    index = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity_of(index, F.col("text"))["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each family of near-copies."""
    return one_of_each_family(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return without_benchmark_passages(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: a row per use of a document, by position in training.  ``taken``
    is how many words of the text this use takes.  Documents keep all their columns; where one
    has the name ``taken``, ``pass`` or ``position``, the mix's own gets an underscore behind it."""
    # Ids may repeat or be null, so uses find their document by a number written with it.
    number, *names = unused_names(docs, "row_number", "pass", "taken", "position")
    rows = Scratch(spark, "mix-rows").save(docs.withColumn(number, F.monotonically_increasing_id()), "documents")
    uses = mix_sources(rows, keep=(number,)).where("taken > 0").select(number, "pass", "taken", "position").toDF(number, *names)
    order = [names[-1], "doc_id"]
    return rows.join(uses, number).drop(number).repartitionByRange(*order).sortWithinPartitions(*order)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, folder), str(number))
        if number:
            scratch.drop(str(number - 1))
    return docs
