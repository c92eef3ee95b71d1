"""From raw documents to a training corpus, in five stages.

Toxic documents go, one document of each group of near duplicates stays,
documents with benchmark passages go, personal data is masked, and the sources
are mixed to their target weights.  Every stage reads what the stage before it
wrote, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.llm import decontamination, jaccard, mixing, pii, toxicity
from loadsmith.llm.columns import free_name, send_if_small
from loadsmith.session import materialize
from loadsmith.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model does not reject."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    score = free_name(docs, "score")
    return toxicity.score_toxicity(docs, model, score_col=score).where(F.col(score) < toxicity.CUT_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group; of rows with the same id and text, one."""
    groups = jaccard.jaccard_groups(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = groups.groupBy(F.col("doc_id").alias("kept_id")).agg(F.count("*").alias("rows_kept"))
    kept = materialize(kept, "kept-ids")
    same = F.col("doc_id").eqNullSafe(F.col("kept_id"))
    single = docs.join(send_if_small(kept.where("rows_kept = 1"), 32), same, "left_semi")
    repeated = kept.where("rows_kept > 1")
    if repeated.isEmpty():
        return single
    return single.union(docs.join(send_if_small(repeated, 32), same, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no passage of a benchmark item."""
    found = decontamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    leaks = materialize(found.select(F.col("doc_id").alias("leak_id")).distinct(), "leaks")
    return docs.join(send_if_small(leaks, 32), F.col("doc_id").eqNullSafe(F.col("leak_id")), "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    masked = pii.mask_pii(docs, pii.train(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replicate documents until the sources have their target weights."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
