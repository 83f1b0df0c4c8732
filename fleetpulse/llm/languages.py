"""Language of texts by compression with one dictionary per language.

A text is shortest when it is encoded with a dictionary in its own language. The dictionaries are raw
content: pieces of labelled texts. Texts are encoded in short blocks, each from the dictionary alone,
so that a long text cannot become its own dictionary and every part of it counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Labelled texts per language in its dictionary; pieces taken from each, and characters of a piece.
SAMPLES, PIECES, PIECE = 64, 10, 150
BLOCK = 1000
LEVEL = 6
_OTHER = re.compile(r"[\W\d_]+")


def learn_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """A dictionary for each ``lang`` of ``docs``, from the texts of ``texts_to_learn``."""
    content: dict[str, list[str]] = {}
    for row in texts_to_learn(docs).orderBy("lang", "key").collect():  # bounded: SAMPLES per language
        content.setdefault(row.lang, []).append(_letters(row.text))
    return {lang: " ".join(parts).encode() for lang, parts in content.items()}


def texts_to_learn(docs: DataFrame) -> DataFrame:
    """``lang``, ``key`` and ``text`` of ``SAMPLES`` texts at most for each ``lang`` of ``docs``.

    A text gives ``PIECES`` pieces of ``PIECE`` characters, spread evenly from its start to its end; a
    shorter text is taken whole.

    The texts are those with the smallest hash in each of as many parts of the hash range, so a common
    language or text has no more of them. Rows without language or letters are left out.
    """
    key = F.xxhash64("text")
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", key.alias("key"))
    chosen = labelled.groupBy("lang", F.pmod("key", F.lit(SAMPLES)).alias("part")).agg(F.min("key").alias("key"))
    spread = F.transform(
        F.sequence(F.lit(0), F.lit(PIECES - 1)),
        lambda i: F.substring("text", (F.floor(i * (F.length("text") - PIECE) / (PIECES - 1)) + 1).cast("int"), F.lit(PIECE)),
    )
    sample = F.when(F.length("text") > PIECES * PIECE, F.array_join(spread, " ")).otherwise(F.col("text"))
    # The chosen hashes are broadcast, SAMPLES per language at most, so only the texts they name are moved.
    texts = labelled.join(F.broadcast(chosen.select("lang", "key")), ["lang", "key"])
    return texts.select("lang", "key", sample.alias("text")).groupBy("lang", "key").agg(F.min("text").alias("text"))


def _letters(text: str) -> str:
    return _OTHER.sub(" ", text).strip().lower()


def predict_language(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.02) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``.

    ``score`` is the margin: the share by which the best encoding is shorter than the second best, from
    0 to 1 (1 if only one language is known). Below ``min_margin`` the prediction is not accepted. Text
    that is null or has no letter, and any text if no language is known, gives ``und``, score 0 and not
    accepted. Input columns with the name of an added one are replaced.
    """
    added = ("lang_pred", "score", "accepted")
    own = [c for c in docs.columns if c not in added]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), F.col("text").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = {
            lang: zstandard.ZstdCompressor(
                level=LEVEL, write_content_size=False, write_checksum=False,
                dict_data=_dictionary(content),
            )
            for lang, content in sorted(dictionaries.items())
        }
        for batch in batches:
            found = [_classify(text, coders) for text in batch["text"].to_pylist()]
            langs, scores = zip(*found) if found else ((), ())
            accepted = [lang != "und" and score >= min_margin for lang, score in found]
            yield pa.record_batch({
                "row": batch["row"], "lang_pred": pa.array(langs, pa.string()),
                "score": pa.array(scores, pa.float64()), "accepted": pa.array(accepted, pa.bool_()),
            })

    schema = StructType([rows.schema["row"]]).add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    return rows.mapInArrow(run, schema).select(*[F.col(f"row.`{c}`").alias(c) for c in own], *added)


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return dictionary


def _classify(text: str | None, coders: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    letters = _letters(text or "")
    if not any(map(str.isalpha, letters)) or not coders:
        return "und", 0.0
    parts = [letters[a : a + BLOCK].encode() for a in range(0, len(letters), BLOCK)]
    sizes = sorted((sum(len(coder.compress(p)) for p in parts), lang) for lang, coder in coders.items())
    return sizes[0][1], 1.0 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
