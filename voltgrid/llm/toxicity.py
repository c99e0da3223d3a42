"""Toxicity from a weighted lexicon.

Texts are folded first: look-alike letters of other scripts, accents and digits
used as letters become a-z. An Aho-Corasick automaton then finds all terms and
exception phrases in one pass; a term inside an exception phrase does not count.
The weights of the hits, by themselves and per thousand words, give the score.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.llm.common import hash_share, in_split, read_table, stored

MAX_TRAINING_TEXTS = 20_000
STEM_LETTERS = range(4, 13)
MIN_SUPPORT = 4
THRESHOLD = 0.7

# Common English insults; labelled texts give each its weight and add further terms.
TERMS = (
    "bastard", "brainless", "clown", "coward", "cretin", "degenerate", "dimwit", "disgusting", "dumb", "dumbass", "filth", "filthy", "fool",
    "freak", "garbage", "idiot", "idiotic", "imbecile", "jackass", "jerk", "loser", "maggot", "moron", "moronic", "nitwit", "parasite",
    "pathetic", "pig", "repulsive", "retard", "scum", "scumbag", "shithead", "sleazy", "stupid", "trash", "ugly", "vermin", "vile", "worthless",
)
# Harmless phrases that hold one of the terms.
EXCEPTIONS = (
    "class clown", "clown fish", "guinea pig", "idiot proof", "pig iron", "piggy bank", "pond scum", "sore loser", "trash bag", "trash bin",
    "trash can", "clown car", "garbage collection", "garbage collector", "garbage truck", "jerk chicken", "dumb terminal", "parasite drag",
)
# Cyrillic and Greek letters, digits and signs that stand in for a Latin letter.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "ё": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ї": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ԝ": "w", "ӏ": "l", "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k",
    "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɡ": "g",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
}


def _fold_table() -> np.ndarray:
    """Folded character for each of the first 65,536; wider signs of full width fold too."""
    table = np.arange(1 << 16, dtype=np.uint32)
    for code in [*range(0x41, 0x530), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F)]:
        char = unicodedata.normalize("NFKD", chr(code))[:1].lower()[:1] or chr(code)
        table[code] = ord(LOOK_ALIKES.get(char, char))
    for char, plain in LOOK_ALIKES.items():
        table[ord(char)] = ord(plain)
    table[[9, 10, 11, 12, 13]] = 32
    return table


_FOLD = _fold_table()
_LETTER = np.array([chr(c).isalnum() for c in range(1 << 16)])


def fold(text: str) -> tuple[str, np.ndarray]:
    """The folded text, as long as the text, and which of the original characters are letters or digits."""
    chars = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    low = np.minimum(chars, 0xFFFF)
    return np.where(chars < 1 << 16, _FOLD[low], chars).astype(np.uint32).tobytes().decode("utf-32-le"), _LETTER[low]


def build_automaton(terms: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS) -> ahocorasick.Automaton:
    """Terms carry their weight; exception phrases carry none.

    A term that ends in ``*`` is a stem and matches every word that begins with it.
    """
    automaton = ahocorasick.Automaton()
    entries = [(term, weight) for term, weight in terms.items()] + [(phrase, None) for phrase in exceptions]
    found: dict[str, tuple[int, bool, float | None]] = {}
    for term, weight in entries:
        plain = fold(term.rstrip("*"))[0]
        if plain not in found or term.endswith("*"):
            found[plain] = (len(plain), term.endswith("*"), weight)
    for plain, entry in found.items():
        automaton.add_word(plain, entry)
    automaton.make_automaton()
    return automaton


def hit_weights(text: str, automaton: ahocorasick.Automaton) -> list[float]:
    """Weights of the terms that stand as whole words, or of stems as their beginning, outside every exception phrase."""
    folded, letter = fold(text)
    hits, excused = [], []
    for end, (size, stem, weight) in automaton.iter(folded):
        start = end - size + 1
        if (start == 0 or not letter[start - 1]) and (stem or end + 1 == len(letter) or not letter[end + 1]):
            (excused if weight is None else hits).append((start, end, weight))
    if not excused:
        return [w for _, _, w in hits]
    # An exception holds a hit if, of those that begin no later, the one reaching furthest ends no earlier.
    begins, ends = np.array(sorted((a, b) for a, b, _ in excused)).T
    reach = np.concatenate(([-1], np.maximum.accumulate(ends)))[np.searchsorted(begins, [a for a, _, _ in hits], "right")]
    return [w for (_, b, w), end in zip(hits, reach.tolist()) if end < b]


def hit_features(text: str, automaton: ahocorasick.Automaton) -> tuple[float, float]:
    """Summed weight of all hits, and the same per thousand words, both as log(1 + x)."""
    total = sum(hit_weights(text, automaton)) if text else 0.0
    return float(np.log1p(total)), float(np.log1p(1000 * total / (text.count(" ") + text.count("\n") + 1))) if total else 0.0


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights and the logistic curve over :func:`hit_features`."""

    terms: dict[str, float]
    curve: tuple[float, float, float]


def _curve(features: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, held back a little so that separable classes stay finite."""
    x = np.column_stack([np.ones(len(features)), features])
    w, hold = np.zeros(3), np.diag([0.01, 0.1, 0.1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + hold, x.T @ (toxic - chance) - hold @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(v) for v in w)


def _feature_column(terms: dict[str, float]):
    @F.arrow_udf("array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_automaton(terms)
        for texts in batches:
            yield pa.array([hit_features(t.as_py() or "", automaton) for t in texts], pa.list_(pa.float64()))
    return features


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weight of the toxic and of all texts of a task that hold a word with each beginning."""
    bad, every = Counter(), Counter()
    for batch in batches:
        for text, toxic, share in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            folded, letter = fold(text.as_py() or "")
            plain = np.where(letter, np.frombuffer(folded.encode("utf-32-le"), np.uint32), 32).astype(np.uint32).tobytes().decode("utf-32-le")
            stems = {word[:n] for word in set(plain.split()) for n in STEM_LETTERS if n <= len(word)}
            for counts in (every, bad) if toxic else (every,):
                counts.update(stems if share == 1 else dict.fromkeys(stems, share))
    yield pa.RecordBatch.from_arrays([pa.array(list(every), pa.string()), pa.array([bad[s] for s in every], pa.float64()), pa.array(list(every.values()), pa.float64())],
                                     ["stem", "bad", "n"])


def learned_stems(texts: DataFrame) -> dict[str, float]:
    """Word beginnings that mark toxic texts, with their weight.

    ``texts`` has ``text`` and ``toxic`` (0 or 1). A stem counts if its texts are
    toxic more often than chance allows for the best of all stems, by the
    likelihood-ratio bound. Of stems that begin alike the most telling one stays,
    and of equal ones the longest. Texts of a label with the same opening share the
    weight of one, so copies of one toxic text do not make all its words toxic.
    """
    opening = F.xxhash64(F.substring("text", 1, 40))
    alike = texts.groupBy(opening.alias("opening"), "toxic").agg((1 / F.count("*")).alias("share"))
    weighed = texts.withColumn("opening", opening).join(alike, ["opening", "toxic"]).select("text", "toxic", "share")
    counts = weighed.mapInArrow(_stem_counts, "stem string, bad double, n double").groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    bad, total = weighed.agg(F.coalesce(F.sum(F.col("toxic") * F.col("share")), F.lit(0.0)), F.coalesce(F.sum("share"), F.lit(0.0))).first()
    if not 0 < bad < total:
        return {}
    share, rate = bad / total, F.col("bad") / F.col("n")
    other = F.when(rate < 1, (1 - rate) * F.log((1 - rate) / (1 - share))).otherwise(0.0)
    telling = F.col("n") * (rate * F.log(rate / share) + other)
    kept = (counts.filter(F.col("bad") >= MIN_SUPPORT).filter(rate >= (1 + share) / 2).withColumn("telling", telling)
            .filter(F.col("telling") > np.log(1000.0 * total)))
    chosen: dict[str, float] = {}
    for row in sorted(kept.collect(), key=lambda r: (-r.telling, -len(r.stem), r.stem)):
        if not any(row.stem.startswith(s) or s.startswith(row.stem) for s in chosen):
            chosen[row.stem] = float(np.log((row.bad + 0.5) / (row.n - row.bad + 0.5) * (total - bad + 1) / (bad + 1)))
    top = max(chosen.values(), default=1.0)
    return {f"{stem}*": max(0.1, weight / top) for stem, weight in chosen.items()}


def toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_texts: int = MAX_TRAINING_TEXTS) -> ToxicityModel:
    """Learns further terms and fits the curve on about ``max_texts`` labelled texts.

    Labels without id or value and repeated ids are left out. Terms of the built-in
    lexicon start with weight 1 and keep it unless labelled texts say otherwise.
    Without labels of both kinds any hit is toxic.
    """
    known = labels.select(F.col(id_col).alias("__id"), F.col(label_col).cast("double").alias("toxic")).dropna().dropDuplicates(["__id"])
    sample = known.filter(hash_share(F.col("__id"), min(1.0, max_texts / max(1, known.count()))))
    texts = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                   .join(F.broadcast(sample), F.col("id") == F.col("__id")).select("text", "toxic"), "labelled-texts")
    terms = dict.fromkeys(TERMS, 1.0) | learned_stems(texts)
    rows = texts.select(_feature_column(terms)(F.col("text")).alias("features"), "toxic").toArrow()
    features, toxic = np.array(rows["features"].to_pylist(), float).reshape(-1, 2), rows["toxic"].to_numpy()
    return ToxicityModel(terms, _curve(features, toxic) if 0 < toxic.sum() < len(toxic) else (-3.0, 8.0, 0.0))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that ``text`` is toxic, from 0 to 1; null and empty texts count as texts without hits."""
    features = _feature_column(model.terms)(text)
    bias, amount, density = model.curve
    return 1 / (1 + F.exp(-(F.lit(bias) + amount * features[0] + density * features[1])))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_split(F.col("doc_id"), 3, 1)
    model = toxicity_model(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
