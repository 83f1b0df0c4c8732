"""From raw documents to packed training sequences, in five stages over whole tables.

Each stage is a function of (spark, docs, sf_dir). Its result is written as Parquet and read again as
the documents of the next stage, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.line_quality import clean_lines
from fleetpulse.llm.near_duplicates import near_duplicate_groups
from fleetpulse.llm.packing import pack_documents
from fleetpulse.llm.repeated_bytes import remove_repeated_bytes
from fleetpulse.llm.source_mix import draw, mix_sources
from fleetpulse.operators.common import materialize


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    kept = clean_lines(docs).filter("kept").withColumn("text", F.col("cleaned"))
    return _as_documents(kept, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity 0.8 or more."""
    kept = near_duplicate_groups(docs, words=5, percent=80).filter("kept").select("doc_id").distinct()
    # Null ids are in no group and stay.
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the 50-byte strings of earlier ones; those with no word left go."""
    cut = remove_repeated_bytes(docs, width=50)
    return _as_documents(cut.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"[\p{L}\p{N}_]")), docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A mix of the sources by weight, in random order; documents of small sources come up to twice."""
    return draw(mix_sources(docs)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 2048 tokens."""
    return pack_documents(docs)


def _as_documents(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of the input, with the number of characters brought up to date."""
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)


STAGES = [
    ("quality rules", clean),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
