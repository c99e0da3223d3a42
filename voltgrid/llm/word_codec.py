"""Encoding and decoding with a lower-case vocabulary of byte pairs and word ends.

Encoding works as a transducer of bounded lookahead: the merge list itself says how
many bytes past a token can still change it, so a word of any length is read through a
window, and every token that lies further back is final. Decoding feeds the tokens'
bytes through a state machine that gives out characters as soon as they are complete.
"""

from __future__ import annotations

import codecs
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.llm.common import read_table, text_batches

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
STEP_BYTES = 2048
SLICE_CHARS = 1_000_000
KNOWN_WORDS = 300_000
SHORT_WORD = 64

# Contractions, words, single digits and runs of marks; white space only separates.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# The same split by the faster standard library, right for texts of common characters only.
_COMMON = re.compile(r"[\t-\r -~\u00c0-\u02af\u0400-\u0481\u2010-\u2027]*+")
_COMMON_WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)|[^\W\d_]++|\d|(?:[^\s\w]|_)++")
_CUT = re.compile(r"[ \n]")
_NONE = 1 << 62


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """``merges`` maps two joined ids to rank and result, also joined; ``letters`` and ``last`` hold the ids of single bytes inside and at the end of a word."""

    merges: dict[int, int]
    letters: tuple[int, ...]
    last: tuple[int, ...]
    tokens: tuple[str, ...]
    special: dict[str, int]
    sizes: np.ndarray
    lookahead: int


def _byte_letters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Bytes after a token that decide whether it is final, from merges in order of rank.

    What follows a text changes its tokens only from the end backwards: a merge (left,
    right) across the last common border moves that border to the start of ``left``. Only
    a later merge whose right side begins with ``left`` can move it on. The longest such
    chain bounds the way. This holds if merges only join what earlier ones made.
    """
    made, reach, longest = set(), {}, 0
    for left, right in merges:
        if any(len(part.removesuffix(WORD_END)) > 1 and part not in made for part in (left, right)) or left + right in made:
            raise ValueError(f"merge of {left!r} and {right!r} is out of order")
        made.add(left + right)
        way = len(left) + max(reach.get(right[:n], 0) for n in range(1, len(right) + 1))
        reach[left] = max(way, reach.get(left, 0))
        longest = max(longest, way)
    return longest


def load_vocabulary(path: str) -> Vocabulary:
    """Reads the merges and special tokens of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    ids = content["model"]["vocab"]
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
    merges = {ids[a] << 16 | ids[b]: rank << 16 | ids[a + b] for rank, (a, b) in enumerate(pairs)}
    tokens = [t for t, _ in sorted([*ids.items(), *special.items()], key=lambda item: item[1])]
    letters = _byte_letters()
    return Vocabulary(merges, tuple(ids[c] for c in letters), tuple(ids[c + WORD_END] for c in letters), tuple(tokens), special,
                      np.array([len(t.removesuffix(WORD_END)) for t in tokens]), sufficient_lookahead(pairs))


def merged(symbols: list[int], merges: dict[int, int]) -> list[int]:
    """Joins neighbours in order of rank, from the left among equals, until no merge fits."""
    if len(symbols) > SHORT_WORD:
        return _merged_long(symbols, merges)
    fits = [merges.get(a << 16 | b, _NONE) for a, b in pairwise(symbols)]
    while fits and (best := min(fits)) < _NONE:
        i = fits.index(best)
        symbols[i:i + 2] = [best & 0xFFFF]
        del fits[i]
        if i:
            fits[i - 1] = merges.get(symbols[i - 1] << 16 | symbols[i], _NONE)
        if i < len(fits):
            fits[i] = merges.get(symbols[i] << 16 | symbols[i + 1], _NONE)
    return symbols


def _merged_long(symbols: list[int], merges: dict[int, int]) -> list[int]:
    """The same by a heap of all fitting merges."""
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(merges[code], i, code) for i in range(n - 1) if (code := symbols[i] << 16 | symbols[i + 1]) in merges]
    heapq.heapify(heap)
    while heap:
        merge, i, code = heapq.heappop(heap)
        j = after[i]
        if j >= n or symbols[i] < 0 or symbols[i] << 16 | symbols[j] != code:
            continue
        symbols[i], symbols[j], after[i] = merge & 0xFFFF, -1, after[j]
        if after[i] < n:
            before[after[i]] = i
        for left in (before[i], i):
            if left >= 0 and after[left] < n and (code := symbols[left] << 16 | symbols[after[left]]) in merges:
                heapq.heappush(heap, (merges[code], left, code))
    return [s for s in symbols if s >= 0]


def word_tokens(word: str, vocabulary: Vocabulary, step: int = STEP_BYTES) -> Iterator[list[int]]:
    """Ids of one word in runs; never holds more symbols than the lookahead and ``step``."""
    data, at, window = word.encode("utf-8", "replace"), 0, vocabulary.lookahead + step
    while len(data) - at > window:
        ids = merged([vocabulary.letters[b] for b in data[at:at + window]], vocabulary.merges)
        ends = np.cumsum(vocabulary.sizes[ids])
        final = int(np.searchsorted(ends, step, side="right"))
        yield ids[:final]
        at += int(ends[final - 1])
    yield merged([*map(vocabulary.letters.__getitem__, data[at:-1]), vocabulary.last[data[-1]]], vocabulary.merges)


def split_words(text: str) -> list[str]:
    """Words of a text after composing its characters and putting each into lower case."""
    plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
    return (_COMMON_WORDS if _COMMON.fullmatch(plain) else _WORDS).findall(plain)


class Encoder:
    """Encodes texts; remembers the ids of recent words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary, self._known = vocabulary, {}
        self._ids = [i.to_bytes(4, "little") for i in range(len(vocabulary.tokens))]
        self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")") if vocabulary.special else None

    def _word(self, word: str) -> bytes:
        return b"".join([b"".join(map(self._ids.__getitem__, ids)) for ids in word_tokens(word, self._vocabulary)])

    def _slices(self, text: str) -> Iterator[str]:
        """Parts of about a million characters that begin with white space, so no word is cut."""
        at = 0
        while len(text) - at > SLICE_CHARS:
            cut = _CUT.search(text, at + SLICE_CHARS)
            end = cut.start() if cut else len(text)
            yield text[at:end]
            at = end
        yield text[at:]

    def encode(self, text: str) -> Iterator[bytes]:
        """Runs of little-endian 32-bit ids; special tokens written out in the text become their own ids."""
        for i, part in enumerate(self._special.split(text) if self._special else [text]):
            if i % 2:
                yield self._ids[self._vocabulary.special[part]]
                continue
            for piece in self._slices(part):
                words = split_words(piece)
                if len(self._known) > KNOWN_WORDS:
                    self._known = {}
                new = list(set(words).difference(self._known))
                self._known.update(zip(new, map(self._word, new)))
                yield b"".join(map(self._known.__getitem__, words))
                for word in new:
                    if len(word) > SHORT_WORD:
                        del self._known[word]


class Decoder:
    """Turns runs of ids into text; bytes of an unfinished character wait for the next run.

    With ``spelled`` tokens stand as the vocabulary writes them, with a space between two.
    Otherwise the text itself comes back: in lower case, with a space after each word.
    """

    def __init__(self, vocabulary: Vocabulary, spelled: bool = False) -> None:
        values = {letter: byte for byte, letter in enumerate(_byte_letters())}
        specials = set(vocabulary.special)

        def raw(token: str) -> bytes:
            if token in specials:
                return token.encode()
            return bytes(values[c] for c in token.removesuffix(WORD_END)) + b" " * token.endswith(WORD_END)

        self._bytes = [b" " + t.encode() if spelled else raw(t) for t in vocabulary.tokens]
        self._state, self._skip = codecs.getincrementaldecoder("utf-8")("replace"), spelled
        self._spelled = spelled

    def feed(self, ids: bytes, final: bool = False) -> str:
        """Characters that the next run of 32-bit ids completes; ``final`` ends the text and starts anew."""
        data = b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        if self._skip and data:
            data, self._skip = data[1:], False
        text = self._state.decode(data, final)
        if final:
            self._state.reset()
            self._skip = self._spelled
        return text


@lru_cache(maxsize=1)
def _encoder(vocabulary: Vocabulary) -> Encoder:
    """One encoder per worker process, so that its known words serve all tasks."""
    return Encoder(vocabulary)


def encoded(text: Column, vocabulary) -> Column:
    """Token ids of the whole text as binary, four little-endian bytes each; ``vocabulary`` is a broadcast :class:`Vocabulary`.

    No begin or end token is added. Null, empty and blank texts have no tokens.
    """
    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(vocabulary.value)
        for texts in batches:
            yield pa.array([b"".join(encoder.encode(t.as_py() or "")) for t in texts], pa.binary())
    return encode(text)


def decoded(ids: Column, vocabulary, spelled: bool = False) -> Column:
    """Text of binary token ids (see :class:`Decoder`); null ids give an empty text."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(vocabulary.value, spelled)
        for rows in batches:
            yield pa.array([decoder.feed(r.as_py() or b"", final=True) for r in rows], pa.string())
    return decode(ids)


def recoded(docs: DataFrame, vocabulary, spelled: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's ``ids`` and what they decode to as ``decoded``, one row each, with its id.

    Works like :func:`encoded` and :func:`decoded` together, in one worker and few texts at a time.
    """
    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _encoder(vocabulary.value), Decoder(vocabulary.value, spelled)
        for batch, texts in text_batches(batches, 1):
            ids = [b"".join(encoder.encode(t)) for t in texts]
            back = [decoder.feed(i, final=True) for i in ids]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array(back, pa.string())], [id_col, "ids", "decoded"])

    rows = docs.select(id_col, F.col(text_col).alias("text"))
    return rows.mapInArrow(recode, f"{id_col} {dict(rows.dtypes)[id_col]}, ids binary, decoded string")


def broadcast_vocabulary(spark: SparkSession, tokenizer_dir: str | None = None):
    """The vocabulary file's content, from ``tokenizer_dir`` or the folder that TOKENIZER_DIR names."""
    return spark.sparkContext.broadcast(load_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the tokens they stand for."""
    both = recoded(read_table(spark, data_dir, "documents"), broadcast_vocabulary(spark), spelled=True)
    return both.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
