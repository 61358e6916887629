"""Finding word sequences that repeat on the spot, and collapsing them.

A run is a longest stretch of words in which every word equals the one a fixed period
before it, at least four periods and six words long. Two steps find all runs of a text:

1. Frequency splitting: every word of a run occurs in it at least four times. A word that
   occurs less often in its segment is in no run, so it splits the segment. The parts are
   split again until nothing changes. Ordinary prose falls apart here.
2. Lag scan: the segments left are cut into blocks as long as the lag. A run of that period
   holds three equal blocks in a row wherever it starts, so hashes of the blocks show where
   to look, and the words themselves decide. For n words, all lags together have about
   n log n blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.encoding import text_blocks
from reelrank.llm.quality_rules import Words, split_words

LEAST_PERIODS, LEAST_WORDS = 4, 6
BASE = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start: long, length: long, period: long>>"


def surviving_segments(codes: np.ndarray, text_of: np.ndarray) -> list[np.ndarray]:
    """The positions of the words that frequency splitting leaves, a sorted array for each group of stable segments."""
    at, segment, stable = np.arange(len(codes)), text_of, []
    most = int(codes.max(initial=0)) + 1
    while len(at):
        keys = segment * most + codes[at]
        order = np.argsort(keys, kind="stable")
        new = np.append(True, keys[order[1:]] != keys[order[:-1]])
        counts = np.diff(np.append(np.flatnonzero(new), len(at)))
        often = np.empty(len(at), bool)
        often[order] = np.repeat(counts >= LEAST_PERIODS, counts)
        split = np.bincount(segment[~often], minlength=segment[-1] + 1) > 0
        whole = ~split[segment]
        stable.append(at[whole])
        rest = often & ~whole
        at, segment = at[rest], segment[rest]
        starts = np.append(True, (np.diff(at) != 1) | (np.diff(segment) != 0))[:len(at)]
        segment = np.cumsum(starts) - 1
        long = (np.bincount(segment) >= LEAST_WORDS)[segment]
        at, segment = at[long], segment[long]
    return stable


def _stretch(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words ``lag`` apart are equal: start and end."""
    right, size = at, lag
    while True:
        ahead = words[right + lag:right + lag + size]
        same = words[right:right + len(ahead)] == ahead
        if not same.all() or len(same) < size:
            right += len(same) if same.all() else int(np.argmin(same))
            break
        right, size = right + size, 2 * size
    left, size = at, lag
    while left:
        first = max(0, left - size)
        same = (words[first:left] == words[first + lag:left + lag])[::-1]
        if not same.all():
            left -= int(np.argmin(same))
            break
        left, size = first, 2 * size
    return left, right + lag


def find_runs(codes: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """All runs in texts that stand one after another: rows of first position, length and period, sorted.

    ``codes`` numbers the words, ``text_of`` the text that each belongs to.
    """
    found = []
    at = np.sort(np.concatenate([np.zeros(0, np.int64), *surviving_segments(codes, text_of)]))
    reach = np.zeros(len(codes), np.int64)  # the end of the furthest run so far that holds the word
    lag = 1
    while len(at):
        starts = np.append(True, (np.diff(at) != 1) | (np.diff(text_of[at]) != 0))
        sizes = np.diff(np.append(np.flatnonzero(starts), len(at)))
        long = np.repeat(sizes >= max(LEAST_WORDS, LEAST_PERIODS * lag), sizes)
        at, starts, longest = at[long], starts[long], int(sizes.max())
        if not len(at):
            break
        # The segments with a code of its own after each, and the position of every word.
        place = np.arange(len(at)) + np.cumsum(starts) - 1
        words = -1 - np.arange(place[-1] + 2)
        words[place] = codes[at]
        position = np.zeros(len(words), np.int64)
        position[place] = at
        mixed = words.astype(np.uint64) * BASE
        powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(words), BASE)))
        sums = np.append(np.uint64(0), np.cumsum((mixed ^ (mixed >> np.uint64(29))) * powers[:-1]))
        last = min(2 * lag - 1, longest // LEAST_PERIODS)
        for lag in range(lag, last + 1):
            blocks = np.diff(sums[::lag])
            same = blocks[:-1] * powers[lag] == blocks[1:]
            seen = np.flatnonzero(same[:-1] & same[1:]) * lag
            seen = seen[reach[position[seen]] < position[seen] + 3 * lag]  # else part of a run with a shorter period
            i = 0
            while i < len(seen):
                left, right = _stretch(words, int(seen[i]), lag)
                if right - left >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                    first, size = int(position[left]), right - left
                    found.append((first, size, lag))
                    reach[first:first + size] = np.maximum(reach[first:first + size], first + size)
                i = max(i + 1, int(np.searchsorted(seen, right - 3 * lag, "right")))
        lag += 1
        if lag > longest // LEAST_PERIODS:
            break
    runs = np.array(found, np.int64).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed_texts(words: Words, runs: np.ndarray) -> pa.Array:
    """Each text's words, joined by one space, with every run cut down to its first period."""
    change = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    ends = np.append(0, np.cumsum(kept))[np.append(0, words.ends)]
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.distinct.take(pa.array(words.codes[kept]))), " ")


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, runs (start, length and period in words, from word 0) and collapsed of every document's whole text.

    ``runs`` is ordered by start, then period. ``collapsed`` is the text without the repeats:
    of each run only the first period stays, and one space stands between words. A null or
    empty text has no runs and collapses to an empty one; repeated rows get equal results;
    an empty table gives an empty result; other columns are ignored.
    """
    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def found(batches):
        for batch in batches:
            done = 0
            for texts in text_blocks(pc.fill_null(batch.column(1), "")):
                words = split_words(texts)
                runs = find_runs(words.codes, words.text_of)
                begins = np.append(0, words.ends)
                text = np.searchsorted(words.ends, runs[:, 0], "right")
                fields = (runs[:, 0] - begins[text], runs[:, 1], runs[:, 2])
                offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(list(map(pa.array, fields)), ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), lists, collapsed_texts(words, runs)],
                                                 ["doc_id", "runs", "collapsed"])
                done += len(texts)

    return slim.mapInArrow(found, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """For each document the number of its runs, the one with most periods, and digests of all runs and of the collapsed text."""
    best = F.expr("reduce(runs, runs[0], (best, r) -> if(r.length * best.period > best.length * r.period, r, best))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.when(F.size("runs") > 0, best).alias("best"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
