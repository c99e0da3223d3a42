"""Document fingerprints as Merkle trees, with column functions only.

A text's leaves are its paragraphs, long ones in pieces. Sections are runs of leaves,
about sixteen each, that end where a leaf's own hash says so: an inserted or deleted
paragraph changes its own section and no other. The root covers all sections. Equal roots
mean equal texts; where roots differ, only sections that the other text lacks need a look.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltgrid.llm.common import pinned, read_table

PIECE_CHARS = 64
SECTION_LEAVES = 16
LEAF_DIGITS = 6


def leaves(text: Column) -> Column:
    """Hash of each paragraph, or of each 64 characters of a longer one; a null text counts as empty."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"[^\n]{{1,{PIECE_CHARS}}}\n?|\n"), F.lit(0))
    return F.transform(pieces, lambda piece: F.xxhash64(piece))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def sections(leaf_hashes: Column) -> Column:
    """Sections as (start, end, hash), where leaf numbers start from 0 and ``end`` is not included.

    A section ends after a leaf whose hash is a multiple of sixteen, but not within a run of equal leaves.
    """
    def cut(own: Column) -> Column:
        last = lambda h, i: ((F.pmod(h, F.lit(SECTION_LEAVES)) == 0) & ~F.get(own, i + 1).eqNullSafe(h)) | (i + 1 == F.size(own))
        ends = F.filter(F.transform(own, lambda h, i: F.when(last(h, i), i + 1)), lambda end: end.isNotNull())
        run = lambda start, end: F.struct(start.alias("start"), end.alias("end"), F.xxhash64(F.slice(own, start + 1, end - start)).alias("hash"))
        return _bound(ends, lambda e: F.zip_with(F.slice(F.concat(F.array(F.lit(0)), e), F.lit(1), F.size(e)), e, run))
    return _bound(leaf_hashes, cut)


def _digits(value: Column, n: int = 16) -> Column:
    return F.lower(F.right(F.lpad(F.hex(value), 16, "0"), F.lit(n)))


def fingerprint(leaf_hashes: Column) -> Column:
    """The tree as text: root, sections and leaves, with 16 hex digits for the root and each section and the last 6 of each leaf."""
    parts = F.transform(sections(leaf_hashes), lambda part: part["hash"])
    return _bound(parts, lambda p: F.concat_ws(".", _digits(F.xxhash64(p, F.size(leaf_hashes))), F.array_join(F.transform(p, _digits), ""),
                                               F.array_join(F.transform(leaf_hashes, lambda h: _digits(h, LEAF_DIGITS)), "")))


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct leaves, by their digits in the fingerprint, that two trees have in common; only equal trees give 1."""
    held = lambda leaf_hashes: F.array_distinct(F.transform(leaf_hashes, lambda h: h.bitwiseAND(F.lit(16 ** LEAF_DIGITS - 1))))
    total = F.size(held(a)) + F.size(held(b))
    return F.when(a == b, 1.0).otherwise(F.least(2.0 * F.size(F.array_intersect(held(a), held(b))) / total, 1 - 1 / (total + 1)))


def new_leaves(a: Column, b: Column) -> Column:
    """Numbers, from 0, of the leaves of ``b`` that ``a`` lacks; swap the two for the leaves that ``b`` has lost.

    Only leaves of sections that the other tree lacks are compared.
    """
    def unmatched(own: Column, other: Column) -> Column:
        return _bound(F.transform(other, lambda part: part["hash"]), lambda known: F.filter(own, lambda part: ~F.array_contains(known, part["hash"])))

    def inside(parts: Column) -> Column:
        return F.flatten(F.transform(parts, lambda part: F.sequence(part["start"], part["end"] - 1)))

    def compare(t: Column) -> Column:
        old = F.transform(inside(unmatched(t["sa"], t["sb"])), lambda i: F.get(t["a"], i))
        return _bound(old, lambda gone: F.filter(inside(unmatched(t["sb"], t["sa"])), lambda i: ~F.array_contains(gone, F.get(t["b"], i))))
    return _bound(F.struct(a.alias("a"), b.alias("b"), sections(a).alias("sa"), sections(b).alias("sb")), compare)


def successors(docs: DataFrame) -> DataFrame:
    """(doc_id, n, next_id) in descending order of ``doc_id``; the last document's next is the first.

    ``docs`` has distinct ids and ``n``. The ids are range-partitioned and pinned;
    each partition finds its own neighbours, and the first row of every partition
    follows the last row of the one before.
    """
    order = F.col("doc_id").desc()
    ranged = pinned(docs.select("doc_id", "n").repartitionByRange(order).withColumn("part", F.spark_partition_id()))
    heads = ranged.groupBy("part").agg(F.max("doc_id").alias("head"))
    top = F.max("head").over(Window.partitionBy())
    after = heads.select("part", F.coalesce(F.lead("head").over(Window.orderBy("part")), top).alias("after"))
    inside = ranged.withColumn("next_id", F.lead("doc_id").over(Window.partitionBy("part").orderBy(order)))
    return inside.join(F.broadcast(after), "part").select("doc_id", "n", F.coalesce("next_id", "after").alias("next_id"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, of an edited form of it, and how alike they are.

    The edit replaces the second half of a text by as much of the beginning of the
    next document in descending order of id. Documents have distinct ids.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = successors(docs.select("doc_id", F.length("text").alias("n")))
    givers = docs.join(order.select(F.col("doc_id").alias("to"), F.col("next_id").alias("doc_id"), F.floor(F.col("n") / 2).cast("int").alias("half")), "doc_id")
    given = givers.select(F.col("to").alias("doc_id"), "half", F.left("text", F.col("half")).alias("beginning"), leaves(F.col("text")).alias("next_leaves"))
    n_chars = F.length("text")
    both = docs.join(given, "doc_id").select("doc_id", n_chars.cast("long").alias("n_chars"), "next_leaves", leaves(F.col("text")).alias("own"),
                                             F.concat(F.left("text", n_chars - F.col("half")), F.col("beginning")).alias("edited"))
    trees = both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own", "next_leaves", leaves(F.col("edited")).alias("changed"))
    return trees.select("doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("changed")).alias("edited_fingerprint"),
                        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next_leaves")).alias("near_next"))
