"""The trie of conversation prefixes, with totals for every subtree.

A node stands for one sequence of first turns; the conversations that start with it are its
members. Where many conversations share a beginning, a model needs to read it only once, and
the totals say how many words that saves below each node.

Prefixes get their identity from a distributed scan: the turns are sorted across partitions,
and each turn multiplies and shifts a running 128-bit state. Such steps can be combined in
any grouping, so a conversation may be cut over partitions.

Subtree totals come from parallel tree contraction. Every round rakes all leaves into their
parents and splices nodes with a single child out of their chains, so long chains shrink by
half. Afterwards the spliced nodes are put back in reverse order and get their totals too.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.tables import WORD, stored

IDS_PER_BLOCK = 1000


class Trie(NamedTuple):
    """The nodes of a trie, and the node at which each conversation ends (conv_id, node)."""

    nodes: DataFrame
    ends: DataFrame


def _inverse(odd: np.ndarray) -> np.ndarray:
    """The inverse of odd numbers modulo 2**64."""
    x = (odd * np.uint64(3)) ^ np.uint64(2)
    for _ in range(4):  # each step doubles the number of right bits, from 5 on
        x = x * (np.uint64(2) - odd * x)
    return x


def running_states(factor: np.ndarray, shift: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The combined steps from each run's start up to each turn; ``first`` marks the starts.

    A turn takes state (a, b) to (a * factor, b + a * shift), modulo 2**64; factors are odd.
    """
    product = np.multiply.accumulate(factor)
    before = np.append(np.uint64(1), product[:-1])
    total = np.cumsum(shift * before)
    start = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
    undo = _inverse(before[start])
    return product * undo, (total - np.append(np.uint64(0), total[:-1])[start]) * undo


def _scan(batches):
    """Local depth and states for sorted turns (conv_id, part, factor, shift, words)."""
    last, depth, a, b = None, 0, np.uint64(1), np.uint64(0)
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0)
        first = np.append(True, pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False))
        states = running_states(batch.column(2).to_numpy().view(np.uint64) | np.uint64(1),
                                batch.column(3).to_numpy().view(np.uint64), first)
        rows = np.arange(len(first))
        start = np.maximum.accumulate(np.where(first, rows, 0))
        local = rows - start + 1
        on = (start == 0) & (ids[0].as_py() == last)  # turns that go on with the last batch's conversation
        factor, shift = np.where(on, a * states[0], states[0]), np.where(on, b + a * states[1], states[1])
        local = np.where(on, depth + local, local)
        before = [np.where(first, empty, np.append(empty, x[:-1])) for x, empty in ((factor, np.uint64(1)), (shift, np.uint64(0)))]
        if on[0]:
            before[0][0], before[1][0] = a, b
        last, depth, a, b = ids[-1].as_py(), int(local[-1]), factor[-1], shift[-1]
        yield pa.RecordBatch.from_arrays(
            [ids, batch.column(1), pa.array(local), *(pa.array(x.view(np.int64)) for x in (factor, shift, *before)), batch.column(4)],
            ["conv_id", "part", "depth", "a", "b", "parent_a", "parent_b", "words"])


def _continued(turns: DataFrame) -> dict[int, tuple]:
    """For each partition that starts inside a conversation: its id and the depth and state so far.

    Only a row for each partition is gathered.
    """
    row = F.struct("conv_id", "depth", "a", "b")
    ends = turns.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(row).alias("last")).orderBy("part").collect()
    found, so_far = {}, None
    for part in ends:
        goes_on = so_far is not None and part.first == so_far[0]
        if goes_on:
            found[part.part] = so_far
        so_far = tuple(part.last)
        if goes_on and part.last.conv_id == part.first:
            _, depth, a, b = found[part.part]
            with np.errstate(over="ignore"):
                a, b, more_a, more_b = (np.int64(x).astype(np.uint64) for x in (a, b, part.last.a, part.last.b))
                so_far = (part.first, depth + part.last.depth, int((a * more_a).astype(np.int64)), int((b + a * more_b).astype(np.int64)))
    return found


def prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with the prefix that it completes: conv_id, depth, a, b, parent_a, parent_b, words.

    Equal pairs (a, b) mean equal sequences of roles and texts; (1, 0) is the empty one.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    slim = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("factor"), F.xxhash64(F.lit(1), role, text).alias("shift"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "factor", "shift"]
    id_type = slim.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, part int, depth long, a long, b long, parent_a long, parent_b long, words long"
    local = stored(slim.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.spark_partition_id().alias("part"), "factor", "shift", "words").mapInArrow(_scan, schema), "conversation-scan")
    continued = _continued(local)

    def joined(batches):
        for batch in batches:
            ids, part = batch.column(0), batch.column(1).to_numpy()
            depth, *states = (batch.column(i).to_numpy().copy() for i in range(2, 7))
            for number in set(np.unique(part).tolist()) & continued.keys():
                conv, n, a, b = continued[number]
                on = (part == number) & pc.equal(ids, pa.scalar(conv, ids.type)).to_numpy(zero_copy_only=False)
                a, b = np.int64(a), np.int64(b)
                for i in (0, 2):
                    states[i + 1][on] = b + a * states[i + 1][on]
                    states[i][on] = a * states[i][on]
                depth[on] += n
            yield pa.RecordBatch.from_arrays([ids, batch.column(1), *map(pa.array, (depth, *states)), batch.column(7)], batch.schema.names)

    return (local.mapInArrow(joined, schema) if continued else local).drop("part")


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """The sum of ``values`` over each node's subtree, the node included: id and ``values``.

    ``tree`` has id, parent (null at the root), level (grows from parent to child),
    n_children and the values. A node's ``extra`` holds what was spliced out above it: its
    ancestors get that, the node itself does not.
    """
    extra, base = [f"extra_{v}" for v in values], [f"base_{v}" for v in values]
    state = ["id", "parent", "level", "n_children", *values, *extra, "into", *base]
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    now = stored(tree.select("id", "parent", "level", "n_children", *values, *(zero.alias(e) for e in extra), none.alias("into"),
                             *(none.alias(b) for b in base)), "contraction")
    raked, spliced = [], []
    deepest = now.agg(F.max("level")).first()[0] or 0
    while True:
        alive = now.where("into is null")
        leaves = alive.where("n_children = 0")
        raked.append(leaves.select("id", *values))
        inner, gone = now.agg(F.count_if(F.expr("into is null and n_children > 0")), F.count("into")).first()
        if gone:
            spliced.append(now.where("into is not null").select("id", "into", *base))
        if not inner:
            break
        given = leaves.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(
            F.count("*").alias("raked"), *(F.sum(F.col(v) + F.col(e)).alias(f"given_{v}") for v, e in zip(values, extra)))
        # Of two neighbours in a chain, the upper one goes if only it is marked. The levels'
        # bits halve chains of consecutive levels; what is left after that tosses coins.
        done = len(raked) - 1
        coin = F.shiftright("level", done) if deepest >> done else F.xxhash64("id", F.lit(done))
        left = F.col("n_children") - F.coalesce("raked", zero)
        rest = alive.where("n_children > 0").join(given, "id", "left").select(
            "id", "parent", "level", left.alias("n_children"), *((F.col(v) + F.coalesce(f"given_{v}", zero)).alias(v) for v in values),
            *extra, ((left == 1) & F.col("parent").isNotNull() & (coin.bitwiseAND(1) == 0)).alias("marked"))
        only = rest.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(
            F.min("id").alias("child"), F.max("marked").alias("child_marked"), *(F.min(e).alias(f"child_{e}") for e in extra))
        splice = F.col("marked") & ~F.col("child_marked")
        rest = rest.join(only, "id", "left").withColumn("into", F.when(splice, F.col("child")))
        moved = rest.where("into is not null").select(
            F.col("into").alias("id"), F.col("parent").alias("new_parent"), *((F.col(v) + F.col(e)).alias(f"more_{v}") for v, e in zip(values, extra)))
        now = stored(rest.join(moved, "id", "left").select(
            "id", F.coalesce("new_parent", "parent").alias("parent"), "level", "n_children", *values,
            *((F.col(e) + F.coalesce(f"more_{v}", zero)).alias(e) for v, e in zip(values, extra)), "into",
            *((F.col(v) + F.col(f"child_{e}")).alias(b) for v, e, b in zip(values, extra, base))).select(*state), "contraction")
    known = raked[0]
    for one in raked[1:]:
        known = known.union(one)
    for nodes in reversed(spliced):
        below = known.select(F.col("id").alias("into"), *(F.col(v).alias(f"below_{v}") for v in values))
        known = known.union(stored(nodes.join(below, "into").select(
            "id", *((F.col(b) + F.col(f"below_{v}")).alias(v) for v, b in zip(values, base))), "expansion"))
    return known


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations' prefixes.

    ``turns`` has conv_id, turn, role and text; ``conversations`` (conv_id) may add
    conversations without turns, which end at the root. Turns are ordered by turn, null
    first; turns with equal numbers, repeated rows included, all count and are ordered by a
    hash of role and text. A null role or text counts as empty, rows without conv_id are
    left out, other columns are ignored, and without any conversation there are no nodes.

    ``nodes``: id, parent, conv_id (smallest member), parent_conv_id, depth, n_convs (its
    members), n_children, n_leaves (childless nodes in its subtree) and saved_tokens (the sum,
    over its subtree, of each node's last words times its members but one).
    """
    steps = stored(prefixes(turns), "conversation-prefixes")
    ends = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select("conv_id", "end.a", "end.b")
    everyone = ends.select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.where("conv_id is not null").select("conv_id")).distinct()
    ends = everyone.join(ends, "conv_id", "left").select("conv_id", F.coalesce("a", F.lit(1)).alias("a"), F.coalesce("b", F.lit(0)).alias("b"))
    own = steps.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"), F.min("words").alias("words"),
        F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"))
    none = F.lit(None).cast("long")
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(1).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), "conv_id", F.lit(0).cast("long").alias("depth"), "n_convs",
        F.lit(0).cast("long").alias("words"), none.alias("parent_a"), none.alias("parent_b"))
    numbered = stored(own.union(root).withColumn("id", F.monotonically_increasing_id()), "trie-nodes")
    children = numbered.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    parents = numbered.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("id").alias("parent"),
                              F.col("conv_id").alias("parent_conv_id"))
    nodes = stored(numbered.join(children, ["a", "b"], "left").join(parents, ["parent_a", "parent_b"], "left").select(
        "id", "parent", "conv_id", "parent_conv_id", "depth", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "words"), "trie-links")
    totals = subtree_totals(nodes.select(
        "id", "parent", F.col("depth").alias("level"), "n_children", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    return Trie(nodes.drop("words").join(totals, "id"), ends.join(numbered.select("a", "b", F.col("id").alias("node")), ["a", "b"]).select("conv_id", "node"))


def end_digests(ends: DataFrame) -> DataFrame:
    """For each node at which conversations end: the SHA-256 of their ids, ascending and comma-joined.

    Sorted ids are joined in blocks everywhere; what one task hashes for a node are only
    these blocks, one after another.
    """
    block = F.floor(F.monotonically_increasing_id() / IDS_PER_BLOCK)
    blocks = (ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").select("node", "conv_id", block.alias("block"))
              .groupBy("node", "block").agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def hashed(batches):
        node, digest = None, None
        for batch in batches:
            nodes, digests = [], []
            for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own != node:
                    if digest:
                        nodes.append(node)
                        digests.append(digest.hexdigest())
                    node, digest = own, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    return blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(hashed, "node long, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`conversation_trie`, each with a digest of the conversations that end there."""
    trie = conversation_trie(turns, conversations)
    nothing = hashlib.sha256(b"").hexdigest()
    return trie.nodes.join(end_digests(trie.ends).withColumnRenamed("node", "id"), "id", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
