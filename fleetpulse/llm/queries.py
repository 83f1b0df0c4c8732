"""Corpus jobs over the tables of a folder: each runs one operator over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.curve_shards import shard_by_curve
from fleetpulse.llm.languages import learn_dictionaries, predict_language
from fleetpulse.llm.line_quality import clean_lines
from fleetpulse.llm.near_duplicates import near_duplicate_groups
from fleetpulse.llm.packing import pack_documents
from fleetpulse.llm.phrases import best_phrases, collocations
from fleetpulse.llm.repeated_bytes import remove_repeated_bytes
from fleetpulse.llm.repeated_words import remove_repeated_passages
from fleetpulse.llm.source_mix import mix_sources
from fleetpulse.llm.token_counts import count_tokens
from fleetpulse.llm.toxicity import fit_chain, labelled_sample, predict_chain
from fleetpulse.llm.vector_search import nearest_vectors
from fleetpulse.operators.common import materialize


def _documents(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet").select(*columns)


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, what is left without the 50-byte strings that an earlier document holds."""
    cut = remove_repeated_bytes(_documents(spark, sf_dir, "doc_id", "text"), width=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, what is left without the 35-word passages that occur anywhere else."""
    cut = remove_repeated_passages(_documents(spark, sf_dir, "doc_id", "text"), size=35)
    kept = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return cut.select("doc_id", "n_words", "n_removed", kept)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its group of near duplicates: 3-word shingles, similarity 0.85 or more."""
    return near_duplicate_groups(_documents(spark, sf_dir, "doc_id", "text"), words=3, percent=85)


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, measures of its text and whether it passes line-first cleaning."""
    cleaned = clean_lines(_documents(spark, sf_dir, "doc_id", "text"))
    return cleaned.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the words that a mix of all sources with weights 5, 2, 1 takes of it."""
    mixed = mix_sources(_documents(spark, sf_dir, "doc_id", "text", "source"), weights=(5, 2, 1), share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its length in greedy word pieces."""
    return count_tokens(_documents(spark, sf_dir, "doc_id", "text")).select("doc_id", "n_tokens")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of at most 2048 tokens."""
    return pack_documents(_documents(spark, sf_dir, "doc_id", "text"), size=2048, end_id=1)


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its predicted language; a quarter of the documents is held out from learning."""
    docs = _documents(spark, sf_dir, "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    dictionaries = learn_dictionaries(docs.filter(~held_out))
    predicted = predict_language(docs.select("doc_id", "text"), dictionaries)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by integer inner product."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    finite = ~F.exists("embedding", lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True)))
    scaled = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    vectors = table.filter(finite).select("vec_id", scaled.alias("vector"))
    return nearest_vectors(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of each document, of 40 with equally many rows, narrow in source, language and size."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _documents(spark, sf_dir, "doc_id", "text", "source", "lang").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    sharded = shard_by_curve(docs, ["source", "lang", "size"], shards=40, ties=["text_crc32", "doc_id"])
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def common_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in each language."""
    scored = collocations(_documents(spark, sf_dir, "doc_id", "lang", "text"), longest=3, least=10, cover=50)
    return best_phrases(scored, 2000).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the probabilities of good quality and, given that, of toxicity, and the verdict."""
    docs = _documents(spark, sf_dir, "doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality", "toxic")
    chain = ["quality", "toxic"]
    scored = predict_chain(docs, chain, fit_chain(materialize(labelled_sample(docs, labels, chain)), chain))
    return scored.select("doc_id", *[f"p_{c}" for c in chain], (F.col("p_toxic") >= 0.25).alias("toxic"))
