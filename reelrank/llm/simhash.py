"""SimHash fingerprints, and near copies by a self-join of binary tries.

Two 64-bit fingerprints that differ in at most three bits agree in at least two of five
blocks. So there is one trie for each choice of two blocks, and its paths begin with
them: traversal starts at nodes whose fingerprints have spent none of the bit budget.
From there node pairs go down together. A pair's children differ in more and more bits,
and a pair that exceeds the budget is dropped with everything below it. Nodes with many
fingerprints go down level by level in joins; below the others, each task goes on to the
single fingerprints by itself.

Only distinct fingerprints enter the tries, so exact copies cost nothing, and every node
reports links that connect its near copies, not all their pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.tables import corpus_table, join_spread, stored

SMALL_NODE = 256
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """The unsigned SimHash of a UTF-8 text: majority bits over the XXH64 of its word shingles.

    A-Z count as a-z, words are separated by ASCII white space, and repeated shingles
    count each time. A text with fewer words is one shingle; without words it is zero.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = max(len(words) - shingle, 0)
    spans = zip(starts[:last + 1].tolist(), ends[len(words) - 1 - last:].tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[i:i + _CHUNK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and fingerprint (a long with the 64 bits) of each document; a null text counts as empty."""
    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"))

    def marked(batches):
        for batch in batches:
            marks = np.array([fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    return slim.mapInArrow(marked, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _tries(budget: int) -> list[list[int]]:
    """For each choice of agreeing blocks, the bit masks along the trie: the blocks, then eight bits a level."""
    edges = np.linspace(0, 64, budget + 3).astype(int)
    blocks = [list(range(a, b)) for a, b in zip(edges, edges[1:])]
    tries = []
    for chosen in combinations(range(len(blocks)), 2):
        rest = [bit for i, block in enumerate(blocks) if i not in chosen for bit in block]
        levels = [[bit for i in chosen for bit in blocks[i]], *(rest[i::6] for i in range(6))]
        tries.append([_signed(sum(1 << bit for bit in level)) for level in levels])
    return tries


def _changes(mask: int, budget: int) -> list[int]:
    """All ways to flip up to ``budget`` bits of ``mask``."""
    bits = [1 << i for i in range(64) if mask >> i & 1]
    return [_signed(sum(flips)) for n in range(budget + 1) for flips in combinations(bits, n)]


def _children(pairs: DataFrame, level: int, tries: list[list[int]], budget: int) -> DataFrame:
    """Go one level down: each fingerprint joins its child's pairs with all children within the budget."""
    mask = F.array(*(F.lit(t[level]) for t in tries))[F.col("trie")]
    flips = F.array(*(F.array(*map(F.lit, _changes(t[level], budget))) for t in tries))[F.col("trie")]
    above = F.array(*(F.lit(_signed(sum(m % (1 << 64) for m in t[:level]))) for t in tries))[F.col("trie")]
    own = F.col("fp").bitwiseAND(mask)
    other = own.bitwiseXOR(F.col("flip"))
    on_left = F.when(F.col("left") == F.col("right"), own <= other).otherwise(F.col("fp").bitwiseAND(above) == F.col("left"))
    return (pairs.withColumn("flip", F.explode(flips))
            .withColumn("spent", F.col("spent") + F.bit_count("flip")).where(F.col("spent") <= budget)
            .select("trie", F.col("left").bitwiseOR(F.when(on_left, own).otherwise(other)).alias("left"),
                    F.col("right").bitwiseOR(F.when(on_left, other).otherwise(own)).alias("right"), "spent", "fp",
                    on_left.alias("on_left")))


def _links(batches, budget: int):
    """Links that connect near fingerprints in each node pair; rows arrive sorted by node pair."""
    kept = np.zeros((0, 4), np.int64)
    for batch in batches:
        rows = np.concatenate([kept, np.column_stack([c.to_numpy() for c in batch.columns])])
        new = np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(1)) + 1
        if len(new):  # the last node pair may go on in the next batch
            yield _connect(rows[:new[-1], 3], np.append(0, new), budget)
            rows = rows[new[-1]:]
        kept = rows
    yield _connect(kept[:, 3], np.array([0, len(kept)]), budget)


def _split(marks: np.ndarray, start: np.ndarray, end: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """Where ``bit`` becomes 1 in each range of sorted fingerprints that agree in all higher bits."""
    low, high = start.copy(), end.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        one = (marks[np.minimum(middle, len(marks) - 1)] >> bit & np.uint64(1)).astype(bool)
        high = np.where(open_ & one, middle, high)
        low = np.where(open_ & ~one, middle + 1, low)
    return low


def descend(marks: np.ndarray, bounds: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs within ``budget`` bits, each pair in one of the runs that ``bounds`` separates.

    Every run holds distinct, ascending unsigned fingerprints and is a binary trie whose
    nodes are ranges. It is joined with itself from the root on: bits that all
    fingerprints below a node share are skipped at once, a pair of nodes that already
    differs in more than ``budget`` bits is dropped, and other pairs split at their next bit.
    """
    # a node pair: first and last place on the left, first and last place on the right
    pairs = np.column_stack([bounds[:-1], bounds[1:] - 1] * 2)[np.diff(bounds) > 1]
    found = [np.zeros((0, 2), np.int64)]
    while len(pairs):
        a, a_last, b, b_last = pairs.T
        below = np.maximum(marks[a] ^ marks[a_last], marks[b] ^ marks[b_last])
        for shift in (1, 2, 4, 8, 16, 32):  # ones from the next bit that splits a node downwards
            below |= below >> np.uint64(shift)
        near = np.bitwise_count((marks[a] ^ marks[b]) & ~below) <= budget
        single = below == 0
        found.append(pairs[near & single & (a != b)][:, [0, 2]])
        go_on = near & ~single
        pairs, bit = pairs[go_on], (np.bitwise_count(below[go_on]) - 1).astype(np.uint64)
        a, a_last, b, b_last = pairs.T
        a_one, b_one = _split(marks, a, a_last + 1, bit), _split(marks, b, b_last + 1, bit)
        left, right = ((a, a_one - 1), (a_one, a_last)), ((b, b_one - 1), (b_one, b_last))
        children = []
        for i, (x, x_last) in enumerate(left):
            for j, (y, y_last) in enumerate(right):
                some = (x <= x_last) & (y <= y_last)
                if i > j:  # a node joined with itself has this pair the other way round already
                    some &= a != b
                children.append(np.column_stack([x, x_last, y, y_last])[some])
        pairs = np.concatenate(children)
    both = np.concatenate(found)
    return both[:, 0], both[:, 1]


def _connect(marks: np.ndarray, bounds: np.ndarray, budget: int) -> pa.RecordBatch:
    """Link each fingerprint to the first one that near pairs within its run lead to."""
    marks = np.ascontiguousarray(marks).view(np.uint64)
    marks = marks[np.lexsort((marks, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))))]
    a, b = descend(marks, bounds, budget)
    first = np.arange(len(marks))
    while True:
        lowest, before = np.minimum(first[a], first[b]), first.copy()
        for end in (before[a], before[b]):
            np.minimum.at(first, end, lowest)
        first = first[first]
        if (first == before).all():
            break
    linked = np.flatnonzero(first != np.arange(len(marks)))
    ends = (marks[linked].view(np.int64), marks[first[linked]].view(np.int64))
    return pa.RecordBatch.from_arrays([pa.array(e) for e in ends], ["a", "b"])


def near_links(marks: DataFrame, budget: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``budget`` bits of each other."""
    tries = _tries(budget)
    heads = F.array(*(F.lit(t[0]) for t in tries))
    node = ["trie", "left", "right"]
    pairs = (marks.select("fp", F.posexplode(heads).alias("trie", "mask"))
             .withColumn("left", F.col("fp").bitwiseAND(F.col("mask")))
             .select("trie", "left", F.col("left").alias("right"), F.lit(0).alias("spent"), "fp", F.lit(True).alias("on_left")))
    leaves = []
    for level in range(1, len(tries[0]) + 1):
        sizes = pairs.groupBy(*node).agg(F.count("*").alias("n"), F.count_if("on_left").alias("n_left"))
        sizes = sizes.where((F.col("n") > 1) & ((F.col("left") == F.col("right")) | F.col("n_left").between(1, F.col("n") - 1)))
        pairs = stored(pairs.join(sizes.select(*node, "n"), node), "simhash-nodes")
        leaves.append(pairs.where(F.col("n") <= SMALL_NODE).select(*node, "fp"))
        pairs = pairs.where(F.col("n") > SMALL_NODE).drop("n")
        if level == len(tries[0]) or pairs.isEmpty():
            break
        pairs = _children(pairs, level, tries, budget)
    leaf = leaves[0]
    for one in leaves[1:]:
        leaf = leaf.union(one)
    return (leaf.repartition(*node).sortWithinPartitions(*node)
            .mapInArrow(lambda batches: _links(batches, budget), "a long, b long").distinct())


def near_copies(docs: DataFrame, shingle: int = 3, budget: int = 3, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``budget`` bits.

    Returns one row for each document: doc_id, fingerprint (long) and component_id, the
    smallest doc_id that links reach. Null and empty texts have fingerprint zero and are
    linked like any other; repeated rows stay; other columns are ignored; rows with a
    null doc_id keep it and take the group's id.
    """
    marked = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = marked.select(F.col("fingerprint").alias("fp")).distinct()
    groups = connected_components(near_links(distinct, budget))
    named = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(
        groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = stored(named.withColumn("component", F.coalesce("component", "fingerprint")), "fingerprint-groups")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = stored(join_spread(named, smallest, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return join_spread(marked, ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each near-copy group: the one with the smallest id.

    A row is known by its id and text, so different texts may share an id or have none:
    they stay unless they are near copies. Of exactly repeated rows one stays.
    """
    own = F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text"))
    found = near_copies(docs.select(own.alias("doc_id"), F.col(text_col).alias("text")), **options)
    first = found.select(F.col("component_id").alias("first")).distinct()
    rows = docs.select(F.struct("*").alias("row"), own.alias("own")).join(first, F.col("own") == F.col("first"), "left_semi")
    number = F.row_number().over(Window.partitionBy("own").orderBy("own"))
    return rows.withColumn("number", number).where("number = 1").select("row.*")


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy groups of all documents: three-word shingles, at most three differing bits."""
    found = near_copies(corpus_table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
