"""Language identification with averaged hashed subword embeddings and a linear softmax.

The subwords of a word are its character n-grams with marked word ends, hashed to a fixed table
of embeddings.  A text is the mean of its subwords' embeddings.  Embeddings and softmax are
trained together by stochastic gradient descent in numpy on a bounded sample of labelled texts;
a part of the sample that training never sees sets the confidence below which a prediction is
marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedway.llm.text import MIX, mixed, owners, slices, words
from feedway.session import ensure_importable

BUCKETS = 1 << 14
DIMENSION = 16
LONGEST_NGRAM = 3
SAMPLE_PER_LANGUAGE = 400
SPAN_WORDS = 24
SPANS = 6
EPOCHS = 4
RATE = 4.0
REJECTED_SHARE = 0.01
UNDETERMINED = "und"


@dataclass
class Model:
    languages: list[str]
    table: np.ndarray  # what each subword bucket adds to each language's score
    bias: np.ndarray
    threshold: float


def subwords(vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and word number of each character n-gram of each word."""
    marked = np.frombuffer("".join(f"<{w}>" for w in vocabulary).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary)) + 2
    word = np.repeat(np.arange(len(vocabulary)), sizes)
    buckets, of = [], []
    value = np.zeros(len(marked), np.uint64)
    for n in range(1, LONGEST_NGRAM + 1):
        count = max(0, len(marked) - n + 1)
        value = value[:count] * MIX + marked[n - 1:] + np.uint64(n)
        inside = word[:count] == word[n - 1:]
        buckets.append((mixed(value[inside]) >> np.uint64(50)).astype(np.int64))
        of.append(word[:count][inside])
    return np.concatenate(buckets), np.concatenate(of)


def _bags(texts: list[str]) -> np.ndarray:
    """Share of each bucket among the subwords of each short text."""
    codes, bounds, vocabulary = words(pa.array(texts))
    bucket, of = subwords(vocabulary)
    order = np.argsort(of, kind="stable")
    bucket, starts = bucket[order], np.searchsorted(of[order], np.arange(len(vocabulary) + 1))
    bags = np.zeros((len(texts), BUCKETS), np.float32)
    for row in range(len(texts)):
        for code in codes[bounds[row]:bounds[row + 1]]:
            np.add.at(bags[row], bucket[starts[code]:starts[code + 1]], 1)
    return bags / np.maximum(bags.sum(1, keepdims=True), 1)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def sample(docs: DataFrame, doc_id: str, text: str, lang: str, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """About ``per_language`` labelled texts of each language, picked by a hash of the id."""
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.crc32(F.concat(F.lit("sample"), F.col(doc_id).cast("string"))).alias("draw"))
    counts = labelled.groupBy("lang").agg((F.lit(float(per_language)) * (1 << 32) / F.count("*")).alias("below"))
    return labelled.join(F.broadcast(counts), "lang").where(F.col("draw") < F.col("below")).select("text", "lang")


def train(labelled: DataFrame, seed: int = 7) -> Model:
    """Fit on the given bounded sample (text, lang); each text gives short spans from all over it."""
    rng = np.random.default_rng(seed)
    rows = sorted((r.lang, r.text) for r in labelled.collect())
    languages = sorted({lang for lang, _ in rows})
    if not languages:
        return Model([], np.zeros((BUCKETS, 0)), np.zeros(0), 0.0)
    spans, targets, unseen = [], [], []
    for lang, text in rows:
        parts = text.lower().split()
        held = rng.random() < 0.2
        for start in rng.integers(0, max(1, len(parts) - SPAN_WORDS // 2), SPANS if len(parts) > SPAN_WORDS else 1):
            spans.append(" ".join(parts[start:start + int(rng.integers(3, SPAN_WORDS + 1))]))
            targets.append(languages.index(lang))
            unseen.append(held)
    target, unseen = np.array(targets), np.array(unseen)
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSION)).astype(np.float32)
    weight, bias = np.zeros((DIMENSION, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    learned = np.flatnonzero(~unseen)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for batch in np.array_split(rng.permutation(learned), max(1, len(learned) // 32)):
            bags = _bags([spans[k] for k in batch])
            mean = bags @ embedding
            error = _softmax(mean @ weight + bias)
            error[np.arange(len(batch)), target[batch]] -= 1
            error /= len(batch)
            back = error @ weight.T
            weight -= rate * mean.T @ error
            bias -= rate * error.sum(0)
            embedding -= rate * 20 * (bags.T @ back)
    confidence = [0.0]
    for batch in np.array_split(np.flatnonzero(unseen), max(1, unseen.sum() // 64)):
        if len(batch):
            chance = _softmax(_bags([spans[k] for k in batch]) @ embedding @ weight + bias)
            confidence += chance.max(1)[chance.argmax(1) == target[batch]].tolist()
    return Model(languages, (embedding @ weight).astype(np.float64), bias.astype(np.float64), float(np.quantile(confidence, REJECTED_SHARE)))


def predict(text: Column, model: Model) -> Column:
    """Struct (lang, score, rejected) for whole texts.

    ``und`` with score 0 stands for NULL, texts without a letter, and a model without languages.
    """
    def scores(texts: pa.Array) -> pa.Array:
        lang, score = [], []
        for start, stop in slices(texts):
            codes, bounds, vocabulary = words(pc.utf8_lower(pc.fill_null(texts[start:stop], "")))
            bucket, of = subwords(vocabulary)
            size = np.bincount(of, minlength=len(vocabulary))[codes]
            total = lambda x: np.diff(np.concatenate([[0.0], np.cumsum(x)])[bounds])
            part = [np.bincount(of, model.table[bucket, k], len(vocabulary))[codes] for k in range(len(model.languages))]
            chance = _softmax(np.stack([total(p) for p in part], 1) / np.maximum(total(size), 1)[:, None] + model.bias)
            lang += [model.languages[k] for k in chance.argmax(1)]
            score += chance.max(1).tolist()
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    empty = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if not model.languages:
        return empty
    found = F.arrow_udf(scores, "struct<lang:string,score:double>")(text)
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), F.struct(
        found["lang"].alias("lang"), found["score"].alias("score"), (found["score"] < model.threshold).alias("rejected"))).otherwise(empty)


def identify(docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Add ``language``, predicted from the text alone by a model fitted to the labelled documents."""
    ensure_importable(docs.sparkSession)
    return docs.withColumn("language", predict(F.col(text), train(sample(labelled, doc_id, text, lang))))
