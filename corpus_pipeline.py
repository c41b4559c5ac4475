"""Prepare a training corpus: filter, deduplicate, decontaminate and mix documents.

Every stage takes the documents that the one before kept and returns documents
with the same columns.  ``run`` stores each stage's result in the shared
checkpoint folder, so a lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.common import fold, read_table, stored
from epiframe.llm.decontamination import without_contamination
from epiframe.llm.language import languages, learn_field
from epiframe.llm.mixing import mixed_documents
from epiframe.llm.simhash import one_per_group
from epiframe.llm.toxicity import labelled_sample, learn_lexicon, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep documents that are more likely clean than toxic."""
    labels = read_table(spark, location, "labels").where(fold(F.col("doc_id"), 5) != 0)
    return docs.where(toxicity(learn_lexicon(labelled_sample(docs, labels, 5000)))("text") < 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep documents whose words surely belong to languages that the corpus names, be it one or several."""
    found = languages(learn_field(docs.where(fold(F.col("doc_id"), 4) != 2)))
    return docs.where(found("text")["sure"] >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep documents that hold no passage of the benchmark."""
    return without_contamination(docs, read_table(spark, location, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of words."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``location``."""
    docs = read_table(spark, location, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), name)
    return docs
