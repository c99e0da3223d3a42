"""Text quality from trusted good texts and unlabelled web text.

Only good texts carry a label; the rest is a mixture of good and bad. The share
of good texts in the mixture (the class prior) is estimated first, and then the
classifier minimises the non-negative unbiased risk: the loss of calling trusted
texts bad, plus the loss of calling the mixture good, less what its good part
contributes, which may not turn negative.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.llm.common import WordHasher, hash_share, in_split, read_table, text_pieces

MAX_TRAINING_TEXTS = 10_000
HIDDEN = 12
STEPS = 1_000
RATE = 0.01
DECAY = 1e-3

_CLASSES = 12


def _byte_classes() -> np.ndarray:
    """Class of each byte: letters, digits, white space, marks, parts of other characters."""
    kind = np.full(256, 9)
    for code, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:", b"!", b"|", b"?'\"-()")):
        kind[list(members)] = code
    kind[0x80:0xC0], kind[0xC0:] = 10, 11
    return kind


_KIND = _byte_classes()


def text_features(texts: pa.Array, hasher: WordHasher) -> np.ndarray:
    """Surface features of whole texts: shares of byte classes, word lengths and repetition, and size."""
    out = []
    for _, data, offsets in text_pieces(texts):
        n, size = len(offsets) - 1, np.diff(offsets)
        row = np.repeat(np.arange(n), size)
        share = np.bincount(row * _CLASSES + _KIND[data], minlength=n * _CLASSES).reshape(n, _CLASSES) / np.maximum(size, 1)[:, None]
        words, starts, ends, first = hasher.words(data, offsets)
        count = np.diff(first)
        owner, some = np.repeat(np.arange(n), count), np.maximum(count, 1)
        each = lambda values: np.bincount(owner, values, minlength=n) / some
        ordered = np.sort((owner.astype(np.uint64) << np.uint64(40)) | (words >> np.uint64(24)))
        fresh = np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]
        distinct = np.bincount((ordered[fresh] >> np.uint64(40)).astype(np.int64), minlength=n) / some
        again = np.append(False, (words[1:] == words[:-1]) & (owner[1:] == owner[:-1]))[:len(words)]
        length = (ends - starts).astype(float)
        mean = each(length)
        marked = np.isin(_KIND[data[ends - 1]], (6, 7, 9))
        out.append(np.column_stack([np.sqrt(share), mean, np.sqrt(np.maximum(each(length ** 2) - mean ** 2, 0)), each(again), distinct,
                                    each(marked), np.log1p(count), distinct * np.log1p(count), size == 0]))
    return np.concatenate(out) if out else np.zeros((0, _CLASSES + 8))


@dataclass(frozen=True)
class QualityModel:
    """Standardised features into one hidden layer; ``prior`` is the estimated share of good texts."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that a text is good."""
        w1, b1, w2, b2 = self.weights
        hidden = np.tanh(np.clip((features - self.centre) / self.scale, -8, 8) @ w1 + b1)
        return 1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30)))


def _train(good: np.ndarray, mixed: np.ndarray, prior: float) -> tuple[np.ndarray, ...]:
    """Weights that minimise the non-negative unbiased risk with the logistic loss.

    Where the estimated risk on bad texts turns negative, the step goes back up
    that part alone, as it has started to fit the sample.
    """
    rng = np.random.default_rng(0)
    w = [rng.normal(0, good.shape[1] ** -0.5, (good.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    x = np.concatenate((good, mixed))
    is_good = np.arange(len(x)) < len(good)
    share = np.where(is_good, prior / len(good), 1 / len(mixed))
    moment, spread = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w]
    for step in range(1, STEPS + 1):
        hidden = np.tanh(x @ w[0] + w[1])
        margin = np.clip(hidden @ w[2] + w[3], -30, 30)
        chance = 1 / (1 + np.exp(-margin))
        bad_loss = np.logaddexp(0, margin)
        negative = (np.where(is_good, -share, share) * bad_loss).sum()
        slope = np.where(is_good, -share, share) * chance
        slope = slope + np.where(is_good, share * (chance - 1), 0) if negative >= 0 else -slope
        back = slope[:, None] * w[2] * (1 - hidden ** 2)
        grads = [x.T @ back + DECAY * w[0], back.sum(0), hidden.T @ slope + DECAY * w[2], slope.sum(keepdims=True)]
        for k, g in enumerate(grads):
            moment[k] = 0.9 * moment[k] + 0.1 * g
            spread[k] = 0.999 * spread[k] + 0.001 * g * g
            w[k] = w[k] - RATE * (moment[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.999 ** step)) + 1e-8)
    return tuple(w)


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts in a mixture, from scores of trusted and of mixed texts.

    Among high scores the mixture holds good texts only. There, the mixture's
    share above a threshold over the trusted texts' share is the prior; the
    smallest such ratio counts, with an allowance for small samples.
    """
    cuts = np.unique(good)
    above = lambda scores: 1 - np.searchsorted(np.sort(scores), cuts) / len(scores)
    slack = np.sqrt(np.log(40) / 2) * (len(good) ** -0.5 + len(mixed) ** -0.5)
    trusted, found = above(good), above(mixed)
    best = np.argmin((found + slack) / np.maximum(trusted, 1e-9))
    return float(np.clip(found[best] / trusted[best], 0.02, 0.98))


def fit(good: np.ndarray, mixed: np.ndarray, prior: float | None = None) -> QualityModel:
    """Fits on features of trusted and of unlabelled texts; estimates the prior unless it is given.

    For the estimate, one half of both samples trains a first classifier and the
    other half is scored. Without texts of either kind every score is the prior.
    """
    width = max(good.shape[1], mixed.shape[1])
    if len(good) < 4 or len(mixed) < 4:
        share = 0.5 if prior is None else prior
        return QualityModel(np.zeros(width), np.ones(width), (np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.array([np.log(share / (1 - share))])), share)
    both = np.concatenate((good, mixed))
    centre, scale = both.mean(0), both.std(0) + 1e-6
    near = lambda x: np.clip((x - centre) / scale, -8, 8)
    if prior is None:
        first = QualityModel(centre, scale, _train(near(good[::2]), near(mixed[::2]), 0.5), 0.5)
        prior = estimate_prior(first.score(good[1::2]), first.score(mixed[1::2]))
    return QualityModel(centre, scale, _train(near(good), near(mixed), prior), prior)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        found = text_features(batch.column(0), hasher)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([lists, batch.column(1), batch.column(2)], ["features", "good", "mixed"])


def quality_model(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  max_texts: int = MAX_TRAINING_TEXTS, prior: float | None = None) -> QualityModel:
    """Fits a model on the texts named by ``trusted`` and on texts of ``docs`` without any label.

    ``trusted`` holds ids of good texts in its column ``id_col``; null and repeated
    ids count once or not at all. Of either kind about ``max_texts`` texts are
    taken, picked by a hash of the id, so the same ones whatever the partitions.
    Only their features reach Spark's driver.
    """
    known = trusted.select(F.col(id_col).alias("__id")).filter("__id is not null").distinct()
    good = known.filter(hash_share(F.col("__id"), min(1.0, max_texts / max(1, known.count())))).withColumn("good", F.lit(True))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .withColumn("mixed", hash_share(F.coalesce(F.xxhash64("id"), F.lit(0)), min(1.0, max_texts / max(1, docs.count()))))
            .join(F.broadcast(good), F.col("id") == F.col("__id"), "left").withColumn("good", F.coalesce("good", F.lit(False)))
            .filter("good or mixed").select("text", "good", "mixed"))
    table = rows.mapInArrow(_feature_rows, "features array<double>, good boolean, mixed boolean").toArrow()
    order = np.array(table["features"].to_pylist(), float).reshape(table.num_rows, -1) if table.num_rows else np.zeros((0, _CLASSES + 8))
    flags = [table[k].to_numpy().astype(bool) for k in ("good", "mixed")]
    place = np.lexsort(order.T)
    return fit(order[place][flags[0][place]], order[place][flags[1][place]], prior)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that ``text`` is good, from 0 to 1; null and empty texts get one too."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for texts in batches:
            yield pa.array(model.score(text_features(texts, hasher)))
    return score(text)


def trained_on_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The model from texts labelled good, without the third of the documents that is held out."""
    open_docs = docs.filter(~in_split(F.col("doc_id"), 3, 1))
    return quality_model(open_docs, labels.filter(~in_split(F.col("doc_id"), 3, 1)).filter("quality = 1"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = trained_on_labels(docs, read_table(spark, data_dir, "labels"))
    return (docs.select("doc_id", in_split(F.col("doc_id"), 3, 1).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
