"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.llm.common import in_split, read_table, text_pieces

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
MAX_LANGUAGES = 1000
UNKNOWN = "und"

_PRIMES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint64)


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram length: buckets by start character, and each row's first start and end of starts.

    ASCII characters other than letters count as spaces.
    """
    chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    letters = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)
    chars = np.where(chars < 128, letters[np.minimum(chars, 127)], chars).astype(np.uint64)
    edges = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    for n in ORDERS:
        size = max(0, len(chars) - n + 1)
        code = np.full(size, n, np.uint64)
        for k in range(n):
            code = (code ^ chars[k:k + size]) * _PRIMES[k]
            code ^= code >> np.uint64(15)
        yield (code % np.uint64(BUCKETS)).astype(np.int64), edges[:-1], np.maximum(edges[:-1], edges[1:] - n + 1)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of every bucket and of each language by itself."""

    languages: list[str]
    log_buckets: np.ndarray
    log_prior: np.ndarray

    def score(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best language and its probability for each row. Only the buckets that occur are looked up."""
        total = np.tile(self.log_prior, (len(offsets) - 1, 1))
        for buckets, first, end in _grams(data, offsets):
            sums = np.zeros(len(buckets) + 1)
            for k, table in enumerate(self.log_buckets):
                np.cumsum(table[buckets], out=sums[1:])
                total[:, k] += sums[np.minimum(end, len(buckets))] - sums[np.minimum(first, len(buckets))]
        best = total.argmax(1)
        return best, 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per language and bucket that a task has met."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(1).to_pylist()
        for base, data, offsets in text_pieces(batch.column(0)):
            own = langs[base:base + len(offsets) - 1]
            names = sorted(set(own))
            number = np.array([names.index(x) for x in own])
            for buckets, first, end in _grams(data, offsets):
                size = end - first
                start = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
                found = np.bincount(np.repeat(number, size) * BUCKETS + buckets[start], minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
                for name, row in zip(names, found):
                    counts[name] = counts.get(name, 0) + row
    for name, row in counts.items():
        at = np.flatnonzero(row)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(row[at])], ["lang", "bucket", "n"])


def language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Counts the n-grams of every text that has a language and turns them into log-probabilities.

    Rows without text or language are left out. The model holds one number per
    language and bucket; over ``MAX_LANGUAGES`` distinct values mean that the
    column holds no languages, and raise a ValueError.
    """
    rows = docs.select(F.lower(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    prior = {r.lang: r["count"] for r in rows.groupBy("lang").count().orderBy("lang").limit(MAX_LANGUAGES + 1).collect()}
    if len(prior) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has over {MAX_LANGUAGES} distinct values")
    names = sorted(prior)
    counts = np.zeros((len(names), BUCKETS))
    summed = rows.mapInArrow(_bucket_counts, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    row = {name: k for k, name in enumerate(names)}
    counts[[row[x] for x in summed["lang"].to_pylist()], summed["bucket"].to_numpy()] = summed["n"].to_numpy()
    share = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
    total = np.array([prior[x] for x in names], float)
    return LanguageModel(names, np.log(share), np.log(total / max(1, total.sum())))


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang``, a learned language, and ``score``, its probability.

    ``und`` with score 0 where the text is null or has no letter, or nothing was learned.
    """
    shared = None if not model.languages else model

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores = [], []
            for _, data, offsets in text_pieces(texts):
                if shared is None:
                    best, score = [0] * (len(offsets) - 1), np.zeros(len(offsets) - 1)
                else:
                    best, score = shared.score(data, offsets)
                names += [shared.languages[k] if shared else UNKNOWN for k in best]
                scores.append(score)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else np.zeros(0))], ["lang", "score"])
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(text.rlike(r"\p{L}"), predict(F.lower(text))).otherwise(nothing)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_split(F.col("doc_id"), 4, 2)
    model = language_model(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
