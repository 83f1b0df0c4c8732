"""Toxicity of documents in several categories by a classifier chain.

The categories are predicted one after the other by linear models. Each model sees how the words of the
text begin and the probabilities of the categories before it. In training these come from models that
did not see the document (out of fold), as they will for new documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

FEATURES = 1 << 18
FOLDS = 2
# Labelled documents that a chain is fitted on at most.
SAMPLE = 4000
STEPS = 300
# Squared correlation times documents above which a feature counts: chance gets there once in 50,000 times.
CHANCE = 18.0
# Bytes that the features of known words take in a worker, about.
CACHE = 150_000_000
BEGINNINGS = (4, 5, 6, 8)
_WORD = re.compile(r"[^\W\d_]+")
# Scripts that write words without spaces between them; many of their words have two or three letters.
_UNPARTED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


class WordFeatures(dict):
    """Hashed beginnings of a word, of several lengths: they find the stems of words with endings.

    Long words can be compounds, and clauses in scripts without spaces; their pieces count from every place.
    """

    size = 0

    def __missing__(self, word: str) -> np.ndarray:
        if self.size >= CACHE:
            self.clear()
            self.size = 0
        if len(word) > BEGINNINGS[-1]:
            features = _inner_features(word, BEGINNINGS)
        else:
            features = {zlib.crc32(p.encode()) % FEATURES for p in {word[:n] for n in BEGINNINGS}}
        if not word.isascii() and _UNPARTED.search(word):
            features |= _inner_features(word, (2, 3))
        self[word] = found = np.fromiter(features, np.int32, len(features))
        self.size += 300 + len(word) + found.nbytes
        return found

    def of(self, text: str | None) -> np.ndarray:
        """The distinct features of a whole text."""
        words = set(_WORD.findall((text or "").lower()))
        # Sorted, copies stand side by side; -1 is less than any feature.
        found = np.sort(np.concatenate([np.array([-1], np.int32), *map(self.__getitem__, words)]))
        return found[1:][found[1:] != found[:-1]].astype(np.int64)


def _inner_features(word: str, sizes: tuple[int, ...]) -> set[int]:
    """The features of the pieces of these sizes from every place of a word."""
    return {zlib.crc32(word[i : i + n].encode()) % FEATURES for n in sizes for i in range(len(word) - n + 1)}


@dataclass
class LinearModel:
    """Logistic regression over word features and the probabilities of earlier categories."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float

    def probability(self, features: np.ndarray, earlier: list[float]) -> float:
        return float(_sigmoid(self.words[features].sum() + self.earlier @ np.array(earlier, float) + self.bias))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.minimum(np.maximum(x, -30), 30)))


def _fit(docs: list[np.ndarray], earlier: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Logistic regression by gradient descent, on features in proportion to their correlation with the labels.

    Features that could be correlated by chance are left out, or rare words would explain every label.
    """
    n, positive = max(len(docs), 1), labels.sum()
    features = np.concatenate([*docs, np.empty(0, np.int64)])
    owner = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    count, hits = np.bincount(features, None, FEATURES), np.bincount(features, labels[owner], FEATURES)
    spread = np.sqrt(np.maximum(count * (n - count) * positive * (n - positive), 1.0))
    scale = (n * hits - count * positive) / spread
    scale[(scale**2 * n < CHANCE) | (count < 3)] = 0.0
    used = scale[features] != 0
    features, owner = features[used], owner[used]
    dense = np.column_stack([earlier, np.ones(len(docs))])
    words, rest = np.zeros(FEATURES), np.zeros(dense.shape[1])
    norms = np.bincount(owner, scale[features] ** 2, len(docs)) + (dense**2).sum(axis=1)
    pace = 4.0 / max(norms.max(initial=1.0), 1.0)
    ahead, ahead_rest = words, rest
    for step in range(STEPS):
        margin = np.bincount(owner, (ahead * scale)[features], len(docs)) + dense @ ahead_rest
        error = _sigmoid(margin) - labels
        new = ahead - pace * (np.bincount(features, error[owner], FEATURES) * scale / n + 1e-5 * ahead)
        new_rest = ahead_rest - pace * (error @ dense) / n
        push = step / (step + 3)
        ahead, ahead_rest = new + push * (new - words), new_rest + push * (new_rest - rest)
        words, rest = new, new_rest
    return LinearModel(words * scale, rest[:-1], float(rest[-1]))


def labelled_sample(docs: DataFrame, labels: DataFrame, categories: list[str], most: int = SAMPLE) -> DataFrame:
    """``text`` and labels of ``most`` distinct labelled texts: those with the smallest hashes.

    Hashes meet the labels by ``doc_id``; only the chosen texts are moved. Rows with null text or labels are left out.
    """
    keyed = docs.filter("text IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("key"))
    known = keyed.select("doc_id", "key").join(labels.select("doc_id", *categories).dropna(), "doc_id")
    chosen = known.select("key", *categories).distinct().orderBy("key", *categories).limit(most)
    # At most ``most`` rows are broadcast.
    texts = keyed.select("key", "text").join(F.broadcast(chosen), "key").groupBy("key", *categories).agg(F.min("text").alias("text"))
    return texts.select("text", *categories)


def fit_chain(labelled: DataFrame, categories: list[str]) -> list[LinearModel]:
    """One model per category, in order; ``labelled`` has ``text`` and a 0/1 column per category.

    The chain is fitted on ``SAMPLE`` documents at most, those whose texts have the smallest hashes.
    Copies with the same labels count once.
    Rows with null text or labels are left out; without any row all probabilities are a half.
    """
    known = labelled.select("text", *categories).dropna()
    keys = known.select(F.xxhash64("text").alias("key")).distinct().orderBy("key").limit(SAMPLE)
    last = keys.agg(F.max("key")).first()[0]
    near = known.withColumn("key", F.xxhash64("text")).filter(F.col("key") <= F.lit(last).cast("long"))
    distinct = near.groupBy("key", *categories).agg(F.min("text").alias("text"))
    sample = distinct.orderBy("key", *categories).limit(SAMPLE).select("text", *categories)
    schema = StructType(sample.select(*categories).schema.fields).add("features", ArrayType(LongType()))
    featured = sample.mapInArrow(_features_of(categories), schema)
    rows = featured.toPandas()  # bounded by SAMPLE
    docs = [np.asarray(f, np.int64) for f in rows["features"]]
    labels = rows[categories].to_numpy(float).reshape(len(rows), len(categories))
    fold = np.arange(len(rows)) % FOLDS
    earlier, models = np.zeros((len(rows), 0)), []
    for k in range(len(categories)):
        models.append(_fit(docs, earlier, labels[:, k]))
        unseen = np.zeros(len(rows))
        for f in range(FOLDS if k < len(categories) - 1 else 0):
            own = np.flatnonzero(fold != f)
            model = _fit([docs[i] for i in own], earlier[own], labels[own, k])
            for i in np.flatnonzero(fold == f):
                unseen[i] = model.probability(docs[i], earlier[i])
        earlier = np.column_stack([earlier, unseen])
    return models


def _features_of(categories: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordFeatures()
        for batch in batches:
            features = pa.array([words.of(t).tolist() for t in batch["text"].to_pylist()], pa.list_(pa.int64()))
            yield pa.record_batch([*[batch[c] for c in categories], features], [*categories, "features"])

    return run


def predict_chain(docs: DataFrame, categories: list[str], models: list[LinearModel]) -> DataFrame:
    """``docs`` with the probability ``p_<category>`` of each category, in the order of the chain.

    Null and empty text is judged as a text without words. Input columns with the name of an added one
    are replaced.
    """
    added = [f"p_{c}" for c in categories]
    own = [c for c in docs.columns if c not in added]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), F.col("text").cast("string"))
    chain = docs.sparkSession.sparkContext.broadcast(models)  # FEATURES weights per category

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordFeatures()
        for batch in batches:
            found = np.zeros((len(batch), len(categories)))
            for i, text in enumerate(batch["text"].to_pylist()):
                features = words.of(text)
                for k, model in enumerate(chain.value):
                    found[i, k] = model.probability(features, found[i, :k])
            yield pa.record_batch([batch["row"], *[pa.array(c) for c in found.T]], ["row", *added])

    schema = StructType([rows.schema["row"]])
    for name in added:
        schema = schema.add(name, "double")
    return rows.mapInArrow(run, schema).select(*[F.col(f"row.`{c}`").alias(c) for c in own], *added)
