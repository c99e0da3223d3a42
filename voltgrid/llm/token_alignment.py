"""Which tokens of two vocabularies stand for the same bytes of a text.

Both vocabularies cut a text into tokens; where both end a token at the same byte, a
group ends. Most groups are one token on each side with the same bytes: for them an
array from one vocabulary to the other is prepared, and they are counted in a vector as
long as the vocabulary. Only the tokens of all other groups are counted as pairs, which
Spark adds up. Counts of frequent pairs then go back to the texts in a table of bounded
size, those of rare pairs by a join.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voltgrid.llm.common import read_table, stored, text_batches

VOCABULARY_A, VOCABULARY_B = "byte_bpe_50k.json", "piece_bpe_32k.model"
FREQUENT_PAIRS = 500_000
KNOWN_CHUNKS = 300_000
KNOWN_CHARS = 20_000_000
SEGMENT_CHARS = 10_000

# Split pattern of byte-level vocabularies: contractions, words, numbers, marks, white space.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Unicode white space, the only place where a text may be cut.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_MARK = "▁"
_LINKS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string, rare array<struct<a:int,b:int,n:long>>"


def _letter_bytes() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: itself if printable, else in order from letter 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}


class Vocabularies:
    """Both tokenizers, the bytes of their tokens and the array from A ids to B ids of the same bytes (-1 if there is none)."""

    def __init__(self, a_json: str, b_model: bytes) -> None:
        self.a = Tokenizer.from_str(a_json)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        letters, special = _letter_bytes(), {t.content for t in self.a.get_added_tokens_decoder().values()}
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [t.encode() if t in special else bytes(letters[c] for c in t) for t in names]
        self._ranked = tiktoken.Encoding("a", pat_str=_PATTERN, special_tokens={}, mergeable_ranks={t: i for i, t in enumerate(self.a_bytes) if names[i] not in special})
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(_MARK, " ").encode() for i, p in enumerate(pieces)]
        by_bytes = {self.b_bytes[i]: i for i in range(len(pieces)) if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))}
        self.same = np.array([by_bytes.get(t, -1) for t in self.a_bytes], np.int64)
        # White space that can stand inside a piece joins what is around it; no other piece reaches over the start of white space.
        inner = "".join({c for p in pieces for c in p[1:] if re.match(f"[{_SPACE}]", c)})
        more = f"(?:[{re.escape(inner)}][{_SPACE}]*[^{_SPACE}]*)*" if inner else ""
        self.chunks = re.compile(f"[{_SPACE}]*[^{_SPACE}]+{more}|[{_SPACE}]+").findall

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of a text that begins with a chunk in both vocabularies.

        Ids of A follow the order of its merges, so the faster library gives the same ones;
        it can't read long runs of white space. Vocabulary B puts a space before what it
        encodes, which the text has already.
        """
        a = self._ranked.encode_ordinary(text) if len(text) < 2 * SEGMENT_CHARS else self.a.encode(text, add_special_tokens=False).ids
        if text == " ":
            return a, [self.b.piece_to_id(_MARK)]
        return a, self.b.encode(text[1:]) if text[0] == " " else self.b.encode(text)[1:]


@lru_cache(maxsize=1)
def _vocabularies(shared) -> Vocabularies:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Vocabularies(*shared.value)


@dataclass
class Links:
    """Aligned chunks: tokens, groups and links of each, and for every link its chunk, both ids and whether it is a regular group."""

    sizes: np.ndarray
    groups: list[str]
    chunk: np.ndarray
    a: np.ndarray
    b: np.ndarray
    regular: np.ndarray


class Aligner:
    """Aligns chunks of text, each once; chunks that either vocabulary does not give back byte by byte are ``broken``."""

    def __init__(self, vocabularies: Vocabularies) -> None:
        self._v = vocabularies
        self._a_sizes, self._b_sizes = (np.array([len(t) for t in ts]) for ts in (vocabularies.a_bytes, vocabularies.b_bytes))
        n_a, n_b = len(self._a_sizes), len(self._b_sizes)
        self._written = [f"{i}{end}" for n, ends in ((n_a, ",|"), (n_b, ",;")) for end in ends for i in range(n)]
        self._places = np.array([0, n_a, 2 * n_a, 2 * n_a + n_b])

    def _encoded(self, chunks: list[str]) -> tuple[list[int], list[int], list[bool]]:
        """Ids of all chunks in one go, without those of broken chunks, and which chunks are whole."""
        text = "".join(chunks)
        a, b = self._v.encode(text)
        if b"".join(map(self._v.a_bytes.__getitem__, a)) == b"".join(map(self._v.b_bytes.__getitem__, b)) == text.encode():
            return a, b, [True] * len(chunks)
        if len(chunks) == 1:
            return [], [], [False]
        parts = [self._encoded([c]) for c in chunks]
        return [i for p in parts for i in p[0]], [i for p in parts for i in p[1]], [p[2][0] for p in parts]

    def align(self, chunks: list[str], written: bool = False) -> tuple[Links, np.ndarray]:
        """The links of all chunks and which chunks are broken; ``written`` also writes the groups as text."""
        a, b, whole, start, chars = [], [], [], 0, 0
        for i, chunk in enumerate(chunks, 1):
            chars += len(chunk)
            if chars > SEGMENT_CHARS or chunk[-1].isspace() or i == len(chunks):
                for out, part in zip((a, b, whole), self._encoded(chunks[start:i])):
                    out += part
                start, chars = i, 0
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        a_end, b_end = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        chunk_end = np.cumsum([len(c.encode()) * ok for c, ok in zip(chunks, whole)])
        in_a, in_b = np.zeros((2, chunk_end[-1] + 1), bool)
        in_a[a_end] = in_b[b_end] = True
        end = np.flatnonzero(in_a | in_b)
        at_a, at_b = np.cumsum(in_a)[end] - in_a[end], np.cumsum(in_b)[end] - in_b[end]
        closed = in_a[end] & in_b[end]
        alone = closed & np.append(True, closed[:-1])[:len(closed)]
        chunk = np.searchsorted(chunk_end, end)
        n_a, n_b = (np.diff(np.searchsorted(ends, chunk_end, side="right"), prepend=0) for ends in (a_end, b_end))
        sizes = np.column_stack([n_a, n_b, np.bincount(chunk, closed, len(chunks)), np.bincount(chunk, minlength=len(chunks))]).astype(np.int64)
        regular = alone & (self._v.same[a[at_a]] == b[at_b])
        return Links(sizes, self._write(a, b, a_end, b_end, end[closed], n_a + n_b) if written else [], chunk, a[at_a], b[at_b], regular), ~np.array(whole, bool)

    def _write(self, a: np.ndarray, b: np.ndarray, a_end: np.ndarray, b_end: np.ndarray, group_end: np.ndarray, tokens: np.ndarray) -> list[str]:
        """``a1,a2|b1;`` for every group of each chunk."""
        group_a, group_b = np.searchsorted(group_end, a_end), np.searchsorted(group_end, b_end)
        last_a, last_b = group_end[group_a] == a_end, group_end[group_b] == b_end
        out = np.empty(len(a) + len(b), np.int64)
        out[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + self._places[last_a.astype(int)]
        out[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = b + self._places[2 + last_b]
        words, ends = list(map(self._written.__getitem__, out.tolist())), np.cumsum(tokens).tolist()
        return ["".join(words[s:e]) for s, e in zip([0, *ends], ends)]


class _Known:
    """Numbers for the chunks of a task, so that every chunk is aligned once; cleared when it grows too large."""

    def __init__(self, vocabularies: Vocabularies) -> None:
        self.find, self.number, self.chars = vocabularies.chunks, {}, 0

    def add(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Chunk numbers of all texts, the number of chunks of each, and the new chunks."""
        cut = [self.find(" " + t) if t else [] for t in texts]
        new = list(set().union(*cut).difference(self.number)) if cut else []
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        self.chars += sum(map(len, new))
        return np.array([i for c in cut for i in map(self.number.__getitem__, c)], np.int64), np.array([len(c) for c in cut], np.int64), new

    def full(self) -> bool:
        return len(self.number) > KNOWN_CHUNKS or self.chars > KNOWN_CHARS


def _per_text(values: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` for runs of the given lengths."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])
    ends = np.cumsum(n)
    return total[ends] - total[ends - n]


def _link_counter(shared):
    """Counts of links of a task: regular groups by their A id alone, with a null ``b``; other links by both ids."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = _vocabularies(shared)
        aligner, known = Aligner(v), _Known(v)
        parts, broken, seen = [], np.zeros(0, bool), np.zeros(0, np.int64)

        def found() -> Iterator[pa.RecordBatch]:
            regular, codes, counts, start = np.zeros(len(v.same), np.int64), [], [], 0
            for links in parts:
                weight = seen[start:start + len(links.sizes)][links.chunk]
                regular += np.bincount(links.a[links.regular], weight[links.regular], len(regular)).astype(np.int64)
                codes.append((links.a << 32 | links.b)[~links.regular])
                counts.append(weight[~links.regular])
                start += len(links.sizes)
            pair, where = np.unique(np.concatenate(codes), return_inverse=True)
            n = np.bincount(where, np.concatenate(counts), len(pair)).astype(np.int64)
            pair, n = pair[n > 0], n[n > 0]
            ids = np.flatnonzero(regular)
            b = pa.concat_arrays([pa.nulls(len(ids), pa.int32()), pa.array((pair & 0xFFFFFFFF).astype(np.int32))])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([ids, pair >> 32]).astype(np.int32)), b, pa.array(np.concatenate([regular[ids], n]))], ["a", "b", "n"])

        for _, texts in text_batches(batches, 0):
            numbers, n, new = known.add(texts)
            if new:
                links, bad = aligner.align(new)
                parts.append(links)
                broken, seen = np.append(broken, bad), np.append(seen, np.zeros(len(new), np.int64))
            good = np.repeat(_per_text(broken[numbers].astype(np.int64), n) == 0, n)
            seen += np.bincount(numbers[good], minlength=len(seen))
            if known.full():
                yield from found()
                known, parts, broken, seen = _Known(v), [], np.zeros(0, bool), np.zeros(0, np.int64)
        if parts:
            yield from found()
    return count


@dataclass
class PairCounts:
    """How often each pair of ids is linked.

    ``same`` counts A ids with the B id of the same bytes and ``best`` is the highest count
    of each B id. ``codes`` and ``counts`` hold frequent other pairs; ``rare`` is the table
    (a, b, count) of the rest.
    """

    same: np.ndarray
    best: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    rare: DataFrame


def count_pairs(docs: DataFrame, shared, text_col: str = "text", frequent: int = FREQUENT_PAIRS) -> PairCounts:
    """Counts all links of the texts of ``docs``; ``shared`` comes from :func:`broadcast_vocabularies`.

    At most ``frequent`` pairs are held outside tables, those of the highest counts.
    """
    v = _vocabularies(shared)
    counted = stored(docs.select(text_col).mapInArrow(_link_counter(shared), "a int, b int, n long"), "task-links")
    regular = counted.filter("b is null").groupBy("a").agg(F.sum("n").alias("n")).toArrow()
    pairs = stored(counted.filter("b is not null").groupBy("a", "b").agg(F.sum("n").alias("n")), "token-pairs")
    twins = docs.sparkSession.createDataFrame([(a, b) for a, b in enumerate(v.same.tolist()) if b >= 0], "a int, b int")
    crossed = pairs.join(F.broadcast(twins), ["a", "b"]).select("a", "n").toArrow()
    same = np.zeros(len(v.same), np.int64)
    for table in (regular, crossed):
        np.add.at(same, table["a"].to_numpy(), table["n"].to_numpy())
    other = pairs.join(F.broadcast(twins), ["a", "b"], "left_anti")
    best = np.zeros(len(v.b_bytes), np.int64)
    np.maximum.at(best, v.same[v.same >= 0], same[v.same >= 0])
    highest = other.groupBy("b").agg(F.max("n").alias("n")).toArrow()
    np.maximum.at(best, highest["b"].to_numpy(), highest["n"].to_numpy())
    least, held = 64, 0
    for row in sorted(other.groupBy(F.floor(F.log2("n")).alias("bits")).count().collect(), reverse=True):
        held += row["count"]
        if held > frequent:
            break
        least = row.bits
    common = F.floor(F.log2("n")) >= least
    table = other.filter(common).toArrow()
    codes = table["a"].to_numpy().astype(np.int64) << 32 | table["b"].to_numpy()
    order = np.argsort(codes)
    return PairCounts(same, best, codes[order], table["n"].to_numpy()[order], other.filter(~common).withColumnRenamed("n", "count"))


def _text_aligner(shared, prices):
    """Aligned texts with the counts of their links; links of rare pairs are listed instead."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, (same, best, codes, counts) = _vocabularies(shared), prices.value
        aligner, known = Aligner(v), _Known(v)
        sums, groups, broken = np.zeros((0, 6), np.int64), [], np.zeros(0, bool)
        rare: dict[int, np.ndarray] = {}

        def price(links: Links, first: int) -> np.ndarray:
            code, twin = links.a << 32 | links.b, v.same[links.a] == links.b
            at = np.minimum(np.searchsorted(codes, code), max(0, len(codes) - 1))
            listed = codes[at] == code if len(codes) else np.zeros(len(code), bool)
            count = np.where(twin, same[links.a], np.where(listed, counts[at] if len(codes) else 0, 0))
            left = np.flatnonzero(~twin & ~listed)
            starts = np.flatnonzero(np.diff(links.chunk[left], prepend=-1))
            rare.update(zip((first + links.chunk[left][starts]).tolist(), np.split(code[left], starts[1:])))
            total = np.zeros(len(links.sizes), np.int64)
            np.add.at(total, links.chunk, count)
            return np.column_stack([links.sizes, np.bincount(links.chunk, (count > 0) & (count == best[links.b]), len(total)).astype(np.int64), total])

        for batch, texts in text_batches(batches, 1):
            numbers, n, new = known.add(texts)
            if new:
                links, bad = aligner.align(new, written=True)
                sums = np.concatenate([sums, price(links, len(groups))])
                broken = np.append(broken, bad)
                groups += links.groups
            good = _per_text(broken[numbers].astype(np.int64), n) == 0
            found = _per_text(sums[numbers], n) * good[:, None]
            texts_out, rare_out, start = [], [], 0
            for size, ok in zip(n.tolist(), good.tolist()):
                own = numbers[start:start + size].tolist() if ok else []
                start += size
                texts_out.append("".join(map(groups.__getitem__, own))[:-1])
                held = [rare[i] for i in own if i in rare] if rare else []
                pairs = np.unique(np.concatenate(held), return_counts=True) if held else ((), ())
                rare_out.append([{"a": int(c) >> 32, "b": int(c) & 0xFFFFFFFF, "n": int(k)} for c, k in zip(*pairs)])
            kind = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))
            columns = [batch.column(0).cast(pa.int64()), *(pa.array(found[:, k]) for k in range(6)), pa.array(texts_out, pa.string()), pa.array(rare_out, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "rare"])
            if known.full():
                known, sums, groups, broken = _Known(v), np.zeros((0, 6), np.int64), [], np.zeros(0, bool)
                rare.clear()
    return rows


def align_texts(docs: DataFrame, shared, counts: PairCounts, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The aligned tokens of every text, one row each, whose ids may repeat.

    ``groups`` writes them as ``a1,a2|b1;a3|b2,b3``. A link is a pair of tokens that share
    bytes: ``count_sum`` adds up how often the pairs of all links are linked, and ``n_best``
    counts links that are the most frequent of their B id. Links of rare pairs are in neither;
    they are listed in ``rare`` for :func:`with_rare_pairs`. Null and empty texts, and those that
    a vocabulary does not give back byte by byte, have no tokens.
    """
    prices = docs.sparkSession.sparkContext.broadcast((counts.same, counts.best, counts.codes, counts.counts))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(_text_aligner(shared, prices), _LINKS)


def with_rare_pairs(found: DataFrame, counts: PairCounts) -> DataFrame:
    """Adds the listed links of rare pairs to ``n_best`` and ``count_sum``."""
    rows = stored(found.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    best = found.sparkSession.createDataFrame(list(enumerate(counts.best.tolist())), "b int, best long")
    priced = (rows.select("row", F.inline("rare")).join(counts.rare, ["a", "b"]).join(F.broadcast(best), "b")
              .groupBy("row").agg(F.sum(F.col("n") * F.col("count")).alias("more"), F.sum(F.when(F.col("count") == F.col("best"), F.col("n"))).alias("more_best")))
    added = {"count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0)), "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0))}
    return rows.join(priced, "row", "left").withColumns(added).select([c for c in rows.columns if c not in ("row", "rare")])


def broadcast_vocabularies(spark: SparkSession, tokenizer_dir: str | None = None):
    """Both vocabulary files, from ``tokenizer_dir`` or the folder that TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, VOCABULARY_A), encoding="utf-8") as a, open(os.path.join(folder, VOCABULARY_B), "rb") as b:
        return spark.sparkContext.broadcast((a.read(), b.read()))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, groups and links of every document in both vocabularies, with a digest of the groups."""
    docs, shared = read_table(spark, data_dir, "documents"), broadcast_vocabularies(spark)
    counts = count_pairs(docs, shared)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return with_rare_pairs(align_texts(docs, shared, counts).withColumn("groups_sha256", digest).drop("groups"), counts)
