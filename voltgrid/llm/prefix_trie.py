"""Conversations that begin alike, as a trie: one row per distinct sequence of first turns.

Turns become hashed ids in positional columns, and one ROLLUP over a block of four
such columns aggregates all prefixes that end in it. Longer conversations go on in
further blocks, whose rows are also grouped by the node that the block before ended
in. A first ROLLUP finds the smallest conversation of every node; with it each
conversation knows how far it repeats a smaller one, and a second ROLLUP sums that
over the conversations below a node instead of walking the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.llm.common import pinned, stored

BLOCK_TURNS = 4
SPAN_TURNS = 4096
ID_CHUNK_BITS = 12
NO_IDS_SHA256 = hashlib.sha256().hexdigest()

_SLOTS = range(1, BLOCK_TURNS + 1)
_TURN_COLUMNS = [f"{name}{i}" for i in _SLOTS for name in ("a", "b", "chars")]
_NODES = f"""
    SELECT block, before_a, before_b, before_chars, {", ".join(_TURN_COLUMNS)},
           {BLOCK_TURNS} - CAST(bit_count(grouping_id()) / 3 AS int) AS level, {{totals}}
    FROM {{blocks}}
    GROUP BY block, before_a, before_b, before_chars, ROLLUP ({", ".join(f"(a{i}, b{i}, chars{i})" for i in _SLOTS)})"""
_OWNERS = "min(conv_id) AS conv_id, max(n_turns) AS longest"
_TOTALS = f"""
    count(*) AS n_convs, min(conv_id) AS conv_id, min_by(n_turns, conv_id) AS own_turns, min_by(first_depth, conv_id) AS first_depth,
    min_by(above, conv_id) AS above, min_by(shared, conv_id) AS own_shared, sum(shared) AS shared, sum(leaf) AS n_leaves,
    array({", ".join(f"count_if(first_depth = {BLOCK_TURNS} * block + {i + 1})" for i in (0, *_SLOTS))}) AS branches"""


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, position, id_a, id_b, n_chars) of every turn, positions from 1 in order of ``turn``, nulls first.

    Both ids are hashes of role and text, where null counts as empty. Turns with equal
    numbers are ordered by their ids; repeated rows are turns of their own, and rows
    without a conversation are left out. The rows are numbered in ranges, so a
    conversation may be larger than one task holds.
    """
    said = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    order = ["turn", "id_a", "id_b"]
    turns = conversations.filter("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(*said).alias("id_a"), F.xxhash64(F.lit(1), *said).alias("id_b"), F.length(said[1]).cast("long").alias("n_chars"))
    ranged = pinned(turns.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()))
    held = ranged.groupBy("part", "conv_id").count().groupBy("part").agg(
        F.min("conv_id").alias("head"), F.max("conv_id").alias("tail"), F.max_by("count", "conv_id").alias("n"))
    carried, tail, n = [], None, 0
    for row in sorted(held.collect()):
        if row.head == tail:
            carried.append((row.part, row.head, n))
        tail, n = row.tail, row.n + (n if row.tail == tail else 0)
    earlier = ranged.sparkSession.createDataFrame(carried, f"part int, conv_id {dict(ranged.dtypes)['conv_id']}, earlier long")
    local = F.row_number().over(Window.partitionBy("part", "conv_id").orderBy(*order))
    return (ranged.withColumn("local", local).join(F.broadcast(earlier), ["part", "conv_id"], "left")
            .select("conv_id", (F.col("local") + F.coalesce("earlier", F.lit(0))).alias("position"), "id_a", "id_b", "n_chars"))


def _xor(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a.bitwiseXOR(b), columns)


def _marks(position: Column, id_a: str, id_b: str) -> tuple[Column, Column]:
    """Two hashes of a turn at its place; those of a prefix, joined by XOR, name its node."""
    return F.xxhash64(position, id_a, id_b), F.xxhash64(id_b, position, id_a)


def _node(side: int, level: Column) -> Column:
    """One half of the name of the node that ends at ``level`` of a block row."""
    marks = [F.when((level >= i) & F.col(f"a{i}").isNotNull(), _marks(F.col("block") * BLOCK_TURNS + i, f"a{i}", f"b{i}")[side]).otherwise(F.lit(0).cast("long"))
             for i in _SLOTS]
    return _xor([F.col("before_a" if side == 0 else "before_b"), *marks])


def _blocks(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """One row per conversation and four turns, with the node, the characters before them and the conversation's totals.

    What lies before a block is summed within spans of 4096 turns first and then over
    the spans, so no task has to order all turns of a long conversation.
    """
    place, span = F.col("position") - 1, ["conv_id", "span"]
    mark_a, mark_b = _marks(F.col("position").cast("long"), "id_a", "id_b")
    placed = turns.select("*", F.floor(place / SPAN_TURNS).alias("span"), F.floor(place / BLOCK_TURNS).alias("block"), (place % BLOCK_TURNS + 1).alias("slot"),
                          mark_a.alias("mark_a"), mark_b.alias("mark_b")).repartition(*span)
    slots = [F.max(F.when(F.col("slot") == i, F.col(c))).alias(f"{name}{i}") for i in _SLOTS for c, name in (("id_a", "a"), ("id_b", "b"), ("n_chars", "chars"))]
    sums = {"a": F.bit_xor("mark_a"), "b": F.bit_xor("mark_b"), "chars": F.sum("n_chars"), "turns": F.count("*")}
    blocks = placed.groupBy(*span, "block").agg(*slots, *[v.alias(f"sum_{k}") for k, v in sums.items()])
    spans = placed.groupBy(*span).agg(*[v.alias(f"sum_{k}") for k, v in sums.items()])

    def before(name: str, group: list[str], order: str) -> Column:
        earlier = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        total = F.bit_xor(f"sum_{name}") if name in "ab" else F.sum(f"sum_{name}")
        return F.coalesce(total.over(earlier), F.lit(0).cast("long"))

    whole = Window.partitionBy("conv_id")
    outer = spans.select(*span, *[before(k, ["conv_id"], "span").alias(f"outer_{k}") for k in ("a", "b", "chars")],
                         F.sum("sum_turns").over(whole).alias("n_turns"), F.sum("sum_chars").over(whole).alias("n_chars"))
    inner = blocks.select("*", *[before(k, span, "block").alias(f"inner_{k}") for k in ("a", "b", "chars")])
    full = inner.join(outer, span).select(
        "conv_id", "block", F.col("inner_a").bitwiseXOR(F.col("outer_a")).alias("before_a"), F.col("inner_b").bitwiseXOR(F.col("outer_b")).alias("before_b"),
        (F.col("inner_chars") + F.col("outer_chars")).alias("before_chars"), *_TURN_COLUMNS, "n_turns", "n_chars")
    silent = conv_ids.filter("conv_id is not null").distinct().join(spans.select("conv_id").distinct(), "conv_id", "left_anti")
    zeros = [F.lit(0).cast("long").alias(c) for c in full.columns if c not in ["conv_id", *_TURN_COLUMNS]]
    return full.unionByName(silent.select("conv_id", *zeros), allowMissingColumns=True)


def _rolled_up(blocks: DataFrame, totals: str) -> DataFrame:
    """A row for every node, with its depth, its name and its parent's, and the characters before its last turn."""
    rows = blocks.sparkSession.sql(_NODES.format(totals=totals, blocks="{blocks}"), blocks=blocks)
    level = F.col("level")
    last = reduce(lambda rest, i: F.when(level == i, F.col(f"a{i}").isNotNull()).otherwise(rest), _SLOTS, F.col("block") == 0)
    chars = sum((F.when(level > i, F.col(f"chars{i}")).otherwise(0) for i in _SLOTS), F.col("before_chars"))
    names = [_node(side, at).alias(name) for name, side, at in (("node_a", 0, level), ("node_b", 1, level), ("parent_a", 0, level - 1), ("parent_b", 1, level - 1))]
    kept = [c for c in rows.columns if c not in ("block", "before_a", "before_b", "before_chars", *_TURN_COLUMNS)]
    return rows.filter(last).select((F.col("block") * BLOCK_TURNS + level).alias("depth"), chars.alias("chars_above"), *names, *kept)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined id lists of each node; the rows of a node follow each other in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(c.to_pylist() for c in batch.columns[:3])):
            if (a, b) != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
                                      ["node_a", "node_b", "ends_sha256"])


def _ends(blocks: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at a node, joined by commas."""
    final = blocks.filter(F.col("n_turns") <= (F.col("block") + 1) * BLOCK_TURNS)
    ends = final.select(*[_node(side, F.lit(BLOCK_TURNS)).alias(name) for side, name in enumerate(("node_a", "node_b"))], "conv_id")
    chunks = (ends.groupBy("node_a", "node_b", F.shiftright("conv_id", ID_CHUNK_BITS).alias("chunk"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")))
    sorted_ = chunks.repartition("node_a", "node_b").sortWithinPartitions("node_a", "node_b", "chunk")
    return sorted_.select("node_a", "node_b", "ids").mapInArrow(_digests, "node_a long, node_b long, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """The trie of numbered turns (see :func:`numbered_turns`); ``conv_ids`` also names conversations without turns.

    Every distinct sequence of first turns is a node, from the empty one at depth 0 that
    all conversations share. Returns for each node ``conv_id``, the smallest conversation
    that begins with it; ``depth``; ``parent_conv_id``, the parent's ``conv_id``;
    ``n_convs``; ``n_children``; ``n_leaves``, the childless nodes at or below it;
    ``saved_tokens``, the characters that need no second reading at or below it if equal
    prefixes are read once; and ``ends_sha256`` over the ids of the conversations that end
    there. Conversation ids are whole numbers. Without conversations there are no nodes.
    """
    blocks = stored(_blocks(turns, conv_ids), "turn-blocks")
    nodes = stored(_rolled_up(blocks, _OWNERS), "trie-nodes")
    first = {c: F.min_by(c, "depth").alias(c) for c in ("parent_a", "parent_b", "chars_above")}
    tops = nodes.groupBy("conv_id").agg(F.min("depth").alias("first_depth"), *first.values(), F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf"))
    owners = nodes.select(F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), F.col("conv_id").alias("above"))
    branches = tops.join(owners, ["parent_a", "parent_b"], "left").select(
        "conv_id", "first_depth", F.col("chars_above").alias("first_chars"), "leaf", F.when(F.col("first_depth") > 0, F.col("above")).alias("above"))
    known = blocks.join(branches, "conv_id", "left").withColumns(
        {"shared": F.coalesce("first_chars", "n_chars"), "leaf": F.coalesce("leaf", F.lit(0).cast("long"))})
    depth, own = F.col("depth"), F.col("conv_id")
    parent = F.when(depth == 0, None).when(F.col("first_depth") == depth, F.col("above")).otherwise(own)
    saved = F.col("shared") - F.col("own_shared") - (F.col("n_convs") - 1) * F.col("chars_above")
    totals = _rolled_up(known, _TOTALS).withColumn("grown", (F.col("own_turns") > depth).cast("long"))
    return totals.join(_ends(blocks), ["node_a", "node_b"], "left").select(
        own, depth, parent.alias("parent_conv_id"), "n_convs", (F.get("branches", F.col("level")) + F.col("grown")).alias("n_children"), "n_leaves",
        saved.alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_IDS_SHA256)).alias("ends_sha256"))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The trie of all ``conversations`` (conv_id, turn, role, text); other columns are ignored."""
    return prefix_nodes(numbered_turns(conversations), conversations.select("conv_id"))
