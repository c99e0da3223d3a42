"""From raw documents to training batches.

Every stage takes (spark, docs, data_dir) and works on all documents that the
stage before it kept. All but the last return the columns of ``docs``; the last
returns the batch of each document. Between stages the documents are written to
the shared folder, so a lost executor repeats one stage at most.

Every row of ``docs`` has an id of its own or none; other columns may hold nulls
too, and further columns stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.llm import decontaminate, line_dedup, packing, quality, simhash
from voltgrid.llm.common import read_table, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier finds more likely bad than good."""
    model = quality.trained_on_labels(docs, read_table(spark, data_dir, "labels"))
    return docs.filter(quality.quality_score(F.col("text"), model) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves long lines that three or more documents share in one of them."""
    kept = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs), name="__kept")
    changed = {"text": F.col("__kept.text").alias("text"), "n_chars": F.length("__kept.text").cast(dict(docs.dtypes).get("n_chars", "long")).alias("n_chars")}
    return kept.select(*[changed.get(c, F.col(f"`{c}`")) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every near-duplicate group, and all documents without an id."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    kept = docs.join(groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    return kept.unionByName(docs.filter("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    found = decontaminate.with_leaks(docs, read_table(spark, data_dir, "benchmark"), name="__leaks")
    return found.filter(F.size("__leaks") == 0).select(*docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assigns every remaining document to a training batch of similar lengths."""
    return packing.packed(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages over the documents of ``data_dir`` and returns the batches."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
