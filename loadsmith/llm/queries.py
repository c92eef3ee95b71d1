"""One query per operator over the tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.

Each function takes the session and the folder that holds the tables and
returns the operator's whole result for its whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.llm import collocations, decontamination, html_text, jaccard, licenses, mixing, neighbours, pii, repeats, resampling, toxicity
from loadsmith.sources.tables import read_table


def held_out(id_col: str, parts: int) -> Column:
    """Whether a row belongs to the part that models never learn from: a fixed share by a hash of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    model = toxicity.train(docs, read_table(spark, root, "labels"), use=~held_out("doc_id", 4))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out("doc_id", 4).alias("held_out"), "score", (F.col("score") >= toxicity.CUT_SCORE).cast("int").alias("predicted")
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The documents replicated so that large sources weigh less, in a random order."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontamination.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document."""
    return licenses.scan_licenses(read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return jaccard.jaccard_groups(read_table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, root, "documents")
    found = pii.find_pii(docs, pii.train(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return neighbours.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """Documents sampled for their likeness to those labelled as good."""
    good = read_table(spark, root, "labels").where("quality = 1").select("doc_id")
    return resampling.resample(read_table(spark, root, "documents"), good)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, root, "pages")
    texts = html_text.extract_text(pages.select("page_id", "url", "html"), html_text.train(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words that every document loses because their passage stands in an earlier one, and a digest of the words it keeps."""
    cut = repeats.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def top_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of every language whose words belong together most."""
    return collocations.find_collocations(read_table(spark, root, "documents"), limit=2000)
