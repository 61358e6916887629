"""Best-fit packing of documents into fixed-length token sequences.

A document becomes its token ids and an end mark. Only documents longer than a sequence
are cut. Everything shorter is placed by bulk-synchronous best fit:

1. Sort the waiting pieces and the open gaps together by size, across all partitions.
2. Sweep that order from small to large: each gap takes the largest waiting piece at or
   below its size, and as many more of that size as it has room for. Where pieces or gaps
   are equal, their rank in the order decides who goes where.
3. Shrink the gaps that took pieces, open new sequences if pieces fit nowhere, repeat.

All that a sweep needs to know are the runs of equal size in the order. There are at most
two for each size and one more for each partition, so only that small table is gathered.
The rows find their own place by their rank. Each round is stored on the shared file system.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.encoding import WordIds, in_worker, text_blocks, tokenizer_file
from reelrank.llm.tables import corpus_table, stored

PIECE_SCHEMA = "doc_id {id_type}, piece int, start long, length long, ids binary, ids_crc32 long"
SPARE_SEQUENCES = 0.001
PIECE, GAP = 0, 1
RANKS = 1 << 40  # more than there are rows of one size


def token_pieces(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", capacity: int = 4096, end_id: int = 1,
                 folder: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's token ids plus ``end_id``, cut at ``capacity`` where it is longer.

    ``ids`` holds little-endian unsigned 32-bit integers and ``ids_crc32`` their checksum.
    A null or empty text gives one piece that holds only the end mark.
    """
    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def pieces(batches):
        encoder = in_worker(WordIds, tokenizer_file(tokenizer, folder))
        for batch in batches:
            done = 0
            for texts in text_blocks(batch.column(1)):
                ids, ends = encoder.encode(texts)
                rows, begin = [], 0
                for row, end in enumerate(ends, done):
                    own = np.append(ids[begin:end], end_id).astype("<u4").tobytes()
                    begin = end
                    for number, at in enumerate(range(0, len(own), 4 * capacity)):
                        part = own[at:at + 4 * capacity]
                        rows.append((row, number, at // 4, len(part) // 4, part, zlib.crc32(part)))
                done += len(texts)
                of, *columns = zip(*rows)
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(of)), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                    ["doc_id", "piece", "start", "length", "ids", "ids_crc32"])

    return slim.mapInArrow(pieces, PIECE_SCHEMA.format(id_type=slim.schema["doc_id"].dataType.simpleString()))


def sweep(pieces: dict[int, int], gaps: dict[int, int]) -> list[tuple[int, int, int, int, int, int]]:
    """Which pieces go to which gaps, from how many there are of each size.

    Each match is (size, first, n, gap, gap_first, each): the n pieces of that size from rank
    ``first`` on go to the gaps of size ``gap`` from rank ``gap_first`` on, ``each`` to a gap.
    """
    found, waiting = [], []  # the waiting pieces, largest last: size, first rank, number
    for size in sorted(pieces.keys() | gaps.keys()):
        if size in pieces:
            waiting.append((size, 0, pieces[size]))
        used = 0
        while waiting and used < gaps.get(size, 0):
            own, first, n = waiting.pop()
            each = size // own
            now = min(gaps[size] - used, -(-n // each))
            taken = min(n, now * each)
            found.append((own, first, taken, size, used, each))
            used += now
            if taken < n:
                waiting.append((own, first + taken, n - taken))
    return found


class Round:
    """One sweep over the waiting pieces and gaps (size, kind, id)."""

    def __init__(self, waiting: DataFrame):
        order = ["size", "kind", "id"]
        self.rows = stored(waiting.repartitionByRange(*order).sortWithinPartitions(*order)
                           .withColumn("pos", F.monotonically_increasing_id()), "packing-order")
        # The upper bits of ``pos`` name the partition, so a run's rows have consecutive numbers.
        runs = self.rows.groupBy(F.shiftright("pos", 33).alias("part"), "size", "kind").agg(
            F.min("pos").alias("first"), F.count("*").alias("n")).orderBy("first").collect()
        total: dict = {PIECE: {}, GAP: {}}
        ranks = []  # the rank of each run's first row among all rows of its size and kind
        for run in runs:
            ranks.append(total[run.kind].get(run.size, 0))
            total[run.kind][run.size] = ranks[-1] + run.n
        self.firsts, self.ranks = np.array([r.first for r in runs], np.int64), np.array(ranks, np.int64)
        self.matches = np.array(sweep(total[PIECE], total[GAP]), np.int64).reshape(-1, 6)
        self.left, self.gaps = total[PIECE], total[GAP]
        for size, _, n, gap, _, each in self.matches.tolist():
            self.left[size] -= n
            self.gaps[gap] -= -(-n // each)
            for room, count in ((gap - each * size, n // each), (gap - n % each * size, int(n % each > 0))):
                self.gaps[room] = self.gaps.get(room, 0) + count
        self.left = {size: n for size, n in self.left.items() if n}

    def resolved(self) -> DataFrame:
        """The rows with ``gap``, a number for the gap that a piece goes to (null: none) or that a gap is, and ``room``.

        ``room`` is the place of a piece in its gap, and what a gap has left.
        """
        firsts, ranks, matches = self.firsts, self.ranks, self.matches
        of_piece = matches[np.lexsort((matches[:, 1], matches[:, 0]))]
        of_gap = matches[np.lexsort((matches[:, 4], matches[:, 3]))]

        def found(batches):
            for batch in batches:
                size, kind, pos = (batch.column(i).to_numpy().astype(np.int64) for i in (0, 1, 3))
                run = np.searchsorted(firsts, pos, "right") - 1
                rank = ranks[run] + pos - firsts[run]
                gap, room = np.where(kind == GAP, size * RANKS + rank, -1), size.copy()
                if len(matches):
                    at = np.maximum(np.searchsorted(of_piece[:, 0] * RANKS + of_piece[:, 1], size * RANKS + rank, "right") - 1, 0)
                    own, first, n, whole, gap_first, each = of_piece[at].T
                    on = (kind == PIECE) & (own == size) & (rank < first + n)
                    gap[on] = (whole * RANKS + gap_first + (rank - first) // each)[on]
                    room[on] = ((rank - first) % each * size)[on]
                    at = np.maximum(np.searchsorted(of_gap[:, 3] * RANKS + of_gap[:, 4], size * RANKS + rank, "right") - 1, 0)
                    own, first, n, whole, gap_first, each = of_gap[at].T
                    taken = np.clip(n - (rank - gap_first) * each, 0, each)
                    on = (kind == GAP) & (whole == size)
                    room[on] -= (taken * own)[on]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(size), pa.array(kind), batch.column(2), pa.array(gap, mask=gap < 0), pa.array(room)],
                    ["size", "kind", "id", "gap", "room"])

        return self.rows.mapInArrow(found, "size long, kind long, id long, gap long, room long")


def best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place pieces (id, length up to ``capacity``) into few sequences: id, sequence_id, offset."""
    spark = pieces.sparkSession
    count, volume, large = pieces.agg(F.count("*"), F.sum("length"), F.count_if(F.col("length") * 2 > capacity)).first()
    if not count:
        return pieces.select("id", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    empty = lambda first, n: spark.range(first, first + n).select(
        F.lit(capacity).cast("long").alias("size"), F.lit(GAP).cast("long").alias("kind"), "id")
    opened = max(math.ceil(volume / capacity * (1 + SPARE_SEQUENCES)), large)
    waiting = pieces.select(F.col("length").cast("long").alias("size"), F.lit(PIECE).cast("long").alias("kind"), "id").union(empty(0, opened))
    placed, gaps = [], []
    while True:
        now = Round(waiting)
        rows, number = now.resolved(), F.lit(len(placed)).alias("round")
        placed.append(rows.where((F.col("kind") == PIECE) & F.col("gap").isNotNull()).select(
            number, "gap", "id", (capacity - F.floor(F.col("gap") / RANKS) + F.col("room")).alias("offset")))
        gaps.append(rows.where((F.col("kind") == GAP) & (F.col("room") < F.col("size"))).select(number, "gap", F.col("id").alias("sequence_id")))
        if not now.left:
            break
        waiting = rows.where((F.col("kind") == PIECE) & F.col("gap").isNull()).select("size", "kind", "id").union(
            rows.where((F.col("kind") == GAP) & (F.col("room") >= min(now.left))).select("room", "kind", "id"))
        widest = max((size for size, n in now.gaps.items() if n), default=0)
        homeless = sum(size * n for size, n in now.left.items() if size > widest)
        if homeless:
            more = math.ceil(homeless / capacity)
            waiting = waiting.union(empty(opened, more))
            opened += more
    all_placed, all_gaps = placed[0], gaps[0]
    for one, two in zip(placed[1:], gaps[1:]):
        all_placed, all_gaps = all_placed.union(one), all_gaps.union(two)
    return all_placed.join(all_gaps, ["round", "gap"]).select("id", "sequence_id", F.col("offset").cast("long").alias("offset"))


def pack_documents(docs: DataFrame, capacity: int = 4096, **encoding) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    Returns a row for each piece: doc_id, piece, start (tokens of its document before
    it), length, ids, ids_crc32, sequence_id and offset (its place in the sequence,
    without gaps). Pieces that fill a sequence alone get negative sequence ids. Null and
    empty texts are pieces of one end mark; repeated rows are packed once each; an empty
    table gives an empty result; other columns are ignored. ``encoding`` goes to :func:`token_pieces`.
    """
    pieces = stored(token_pieces(docs, capacity=capacity, **encoding)
                    .withColumn("id", F.monotonically_increasing_id()), "token-pieces")
    whole = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.col("id")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = pieces.where(F.col("length") < capacity)
    placed = short.join(best_fit(short.select("id", "length"), capacity), "id").select(whole.columns)
    return whole.union(placed).drop("id")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum for each piece's ids."""
    return pack_documents(corpus_table(spark, sf_dir, "documents")).drop("ids")
