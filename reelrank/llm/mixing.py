"""Mixing sources to target weights, in Spark SQL functions only.

Each source gets a target number of words. A hash puts its documents in a random order,
cut into equal blocks. The mix takes whole passes over a source and then, from the start
of the order on, every document that still fits below the target. These last documents
are spread over as many blocks as their words fill. The block quotas are exact, and a splitting
tree deals them out to the output shards: each node halves its slots and draws how many
blocks of each source go left from the multivariate hypergeometric distribution, as if
all blocks had been shuffled together. Every shard then takes its own run of each
source's block order and shuffles its documents locally.

Only tables of one row for each source, or for each source and hash range, are gathered.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.tables import WHITE_SPACE, corpus_table, stored

WEIGHTS = (5, 2, 1)
BLOCKS = 1 << 10
ORDER_BITS = 60
SPLIT_BITS = 8
MOST_IN_CUT = 2048


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space; 0 for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, WHITE_SPACE, -1))).cast("long")


def order_key(id_col: str, text_col: str) -> Column:
    """A row's place in the random order of its source, from 0 to 2**60 - 1; equal rows share it."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), id_col, text_col), 64 - ORDER_BITS)


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Each source's target: source, source_size, rows, target.

    Sources in code point order, null last, have the repeating ``weights`` and divide
    ``share`` times all words. A target stops at ``most`` times its source's words; the
    rest is shared out by weight until none is above. Sorted by the ratio of limit and
    weight, the sources at their limit come first, so running sums find them.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = sources.withColumn("weight", F.array(*map(F.lit, weights))[number % len(weights)].cast("double"))
    everything = Window.partitionBy()
    before = Window.orderBy("ratio", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    rest = lambda limits, taken: F.try_divide(share * F.sum("source_size").over(everything) - F.coalesce(limits, F.lit(0.0)),
                                              F.sum("weight").over(everything) - F.coalesce(taken, F.lit(0.0)))
    sources = (sources.withColumn("limit", most * F.col("source_size")).withColumn("ratio", F.col("limit") / F.col("weight"))
               .withColumn("full", rest(F.sum("limit").over(before), F.sum("weight").over(before)) >= F.col("ratio")))
    full = lambda c: F.sum(F.when(F.col("full"), F.col(c))).over(everything)
    return sources.withColumn("unit", rest(full("limit"), full("weight"))).select(
        "source", "source_size", "rows", F.when(F.col("full"), F.col("limit")).otherwise(
            F.col("unit") * F.col("weight")).alias("target"))


def _inside(sizes: DataFrame, cuts: DataFrame) -> DataFrame:
    """The rows with words in each cut's hash range that are no longer than ``most``."""
    return (sizes.select(F.col("source").alias("of"), "key", "size").join(F.broadcast(cuts), F.col("of").eqNullSafe(F.col("source")))
            .where((F.col("key") >= F.col("low")) & (F.col("key") - F.col("low") < F.col("width")) & F.col("size").between(1, F.col("most"))))


def _next_spans(sizes: DataFrame, rest: DataFrame) -> DataFrame:
    """Go on along the order from ``start`` with the words ``left``, to the end of the hash range where they run out.

    Adds to each source with a row that fits: ``most`` (the words left at the start),
    ``low`` (all rows up to this order key with at most ``most`` words are taken),
    ``picked`` (order keys taken from there on) and ``end``, where to go on with ``left``.
    """
    place = ["source", "start", "most", "left", "low"]
    whole = F.lit(1 << ORDER_BITS)
    cuts = rest.select("source", "start", F.col("left").alias("most"), "left", F.col("start").alias("low"), whole.alias("width"))
    cuts = _inside(sizes, cuts).groupBy(*place).agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    runs_out = F.col("words") > F.col("left")
    cuts = stored(cuts.select("source", "start", "most", "left", F.when(runs_out, F.col("low")).otherwise(whole).alias("low"),
                              F.when(runs_out, whole).otherwise(0).alias("width"), F.when(runs_out, F.col("rows")).otherwise(0).alias("rows")), "mix-cuts")
    for _ in range(ORDER_BITS // SPLIT_BITS):
        wide = cuts.where(F.col("rows") > MOST_IN_CUT)
        if wide.isEmpty():
            break
        parts = (_inside(sizes, wide.drop("rows").withColumn("finer", F.shiftright("width", SPLIT_BITS)))
                 .withColumn("range", F.expr("(key - low) div finer")).groupBy(*place, "finer", "range")
                 .agg(F.sum("size").alias("words"), F.count("*").alias("rows")))
        along = Window.partitionBy("source").orderBy("range")
        parts = parts.withColumn("until", F.sum("words").over(along)).where(F.col("until") > F.col("left"))
        parts = parts.withColumn("first", F.row_number().over(along)).where("first = 1")
        parts = parts.select("source", "start", "most", (F.col("left") - F.col("until") + F.col("words")).alias("left"),
                             (F.col("low") + F.col("range") * F.col("finer")).alias("low"), F.col("finer").alias("width"), "rows")
        cuts = stored(cuts.where(F.col("rows") <= MOST_IN_CUT).unionByName(parts), "mix-cuts")
    last = _inside(sizes, cuts).groupBy("source", "left", "key").agg(F.sum("size").alias("size")).groupBy("source", "left").agg(
        F.array_sort(F.collect_list(F.struct("key", "size"))).alias("rows"))
    start = F.struct(F.col("left").alias("left"), F.array().cast("array<bigint>").alias("keys"))
    taken = F.aggregate("rows", start, lambda a, r: F.when(r["size"] <= a["left"], F.struct(
        (a["left"] - r["size"]).alias("left"), F.concat(a["keys"], F.array(r["key"])).alias("keys"))).otherwise(a))
    last = last.select(F.col("source").alias("of"), taken.alias("taken"))
    return stored(cuts.join(last, F.col("of").eqNullSafe(F.col("source")), "left").select(
        "source", "start", "most", "low", (F.col("low") + F.col("width")).alias("end"), F.col("taken.keys").alias("picked"),
        F.coalesce("taken.left", "left").alias("left")), "mix-spans")


def _cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """How often each source is taken whole, and what its last, partial pass takes.

    Adds ``passes`` (whole passes), ``blocks`` (how many blocks the words of the partial
    pass fill) and ``spans`` (what it takes, see ``_next_spans``). A document that does not
    fit is skipped, and the pass goes on behind it until no later document fits.
    """
    passes = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    cuts = targets.withColumn("passes", passes).withColumn("left", F.col("target") - F.col("passes") * F.col("source_size"))
    cuts = stored(cuts.withColumn("blocks", F.coalesce(F.ceil(F.try_divide(F.col("left") * BLOCKS, F.col("source_size"))), F.lit(0))), "mix-cuts")
    spans = found = _next_spans(sizes, cuts.select("source", "left", F.lit(0).cast("long").alias("start")))
    while not found.isEmpty():
        found = _next_spans(sizes, found.select("source", "left", F.col("end").alias("start")))
        spans = spans.union(found)
    spans = spans.groupBy(F.col("source").alias("of")).agg(F.collect_list(F.struct("start", "most", "low", "end", "picked")).alias("spans"))
    return cuts.join(spans, F.col("of").eqNullSafe(F.col("source")), "left").select(
        "source", "source_size", "target", "passes", "blocks", "spans")


def _log_factorial(n: Column) -> Column:
    stirling = n * F.log(n) - n + F.log(2 * math.pi * n) / 2 + 1 / (12 * n) - 1 / (360 * n * n * n)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20.0)).cast("int")).cast("double"))).otherwise(stirling)


def hypergeometric(slots: Column, own: Column, chosen: Column, uniform: Column) -> Column:
    """How many of ``own`` among ``slots`` things fall into ``chosen`` of them, drawn by inverting the distribution.

    The sum runs over twelve standard deviations around the mean.
    """
    slots, own, chosen = (c.cast("double") for c in (slots, own, chosen))
    choose = lambda n, k: _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    mean = F.coalesce(F.try_divide(chosen * own, slots), F.lit(0.0))
    reach = 12 * F.sqrt(F.greatest(mean * F.coalesce(F.try_divide(slots - own, slots), F.lit(0.0)), F.lit(0.0))) + 12
    lowest = F.greatest(F.lit(0.0), chosen - slots + own, F.floor(mean - reach)).cast("long")
    highest = F.least(own, chosen, F.ceil(mean + reach)).cast("long")
    chance = lambda k: F.exp(choose(own, k) + choose(slots - own, chosen - k) - choose(slots, chosen))
    start = F.struct(F.lit(0.0).alias("below"), lowest.alias("k"))
    return F.aggregate(F.sequence(lowest, highest), start, lambda a, k: F.when(a["below"] < uniform, F.struct(
        (a["below"] + chance(k.cast("double"))).alias("below"), k.alias("k"))).otherwise(a))["k"]


def split_quotas(quotas: DataFrame, levels: int, seed: int = 0) -> DataFrame:
    """Deal the quotas (one row, an array of block counts) out to 2**levels shards: shard, quotas.

    Every node's blocks are halved; shard sizes differ by at most one block for each level.
    """
    nodes = quotas.select(F.lit(1).cast("long").alias("node"), F.col("quotas").cast("array<bigint>").alias("quotas"))
    for _ in range(levels):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q)
        start = F.struct(total.alias("slots"), F.floor(total / 2).alias("chosen"), F.array().cast("array<bigint>").alias("left"))

        def draw(a: Column, own: Column) -> Column:
            uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "node", F.size(a["left"])), 11) / float(1 << 53)
            drawn = F.array(hypergeometric(a["slots"], own, a["chosen"], uniform))
            return F.transform(drawn, lambda k: F.struct(
                (a["slots"] - own).alias("slots"), (a["chosen"] - k).alias("chosen"), F.concat(a["left"], F.array(k)).alias("left")))[0]

        halves = nodes.select("node", "quotas", F.aggregate("quotas", start, draw)["left"].alias("left"))
        right = F.zip_with("quotas", "left", lambda q, k: q - k)
        nodes = halves.select(F.explode(F.array(
            F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("quotas")),
            F.struct((F.col("node") * 2 + 1).alias("node"), right.alias("quotas")))).alias("half")).select("half.*")
    return nodes.select((F.col("node") - (1 << levels)).alias("shard"), "quotas")


def plan_mix(docs: DataFrame, levels: int = 4, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             **targets) -> tuple[DataFrame, DataFrame]:
    """What the mix takes from each source, and the size and order key of each row.

    The first table has source, source_size, target, passes, blocks, spans and ``ends``: the
    place in the source's block order where each shard's run ends. The second has doc_id,
    source, size and key.
    """
    sizes = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size"), order_key(id_col, text_col).alias("key")), "mix-sizes")
    cuts = stored(_cuts(sizes, source_targets(sizes, **targets)), "mix-plan")
    drawn = F.col("passes") * BLOCKS + F.col("blocks")
    root = cuts.agg(F.transform(F.array_sort(F.collect_list(F.struct(F.col("source").isNull().alias("last"), "source", drawn.alias("n")))),
                                lambda s: s["n"]).alias("quotas"))
    shards = split_quotas(root, levels).select("shard", F.posexplode("quotas").alias("number", "n"))
    ends = F.sum("n").over(Window.partitionBy("number").orderBy("shard"))
    ends = shards.withColumn("end", ends).groupBy("number").agg(F.array_sort(F.collect_list("end")).alias("ends"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return stored(cuts.withColumn("number", number).join(ends, "number").drop("number"), "mix-plan"), sizes


def _block(key: Column) -> Column:
    return F.shiftright(key, ORDER_BITS - BLOCKS.bit_length() + 1)


def copies(key: Column, size: Column) -> Column:
    """How often the mix takes a row with this order key and number of words."""
    partial = F.exists("spans", lambda s: (key >= s["start"]) & (key < s["end"]) & F.when(
        key < s["low"], size <= s["most"]).otherwise(F.array_contains(s["picked"], key)))
    return F.col("passes") + F.coalesce(partial, F.lit(False)).cast("long")


def shards(key: Column, size: Column) -> Column:
    """The shards that get a row with this order key and number of words, one for each time that the mix takes it.

    Each copy has a place in its source's block order, and the splitting tree has dealt
    that place to a shard.
    """
    place = lambda copy: copy * BLOCKS + F.when(copy < F.col("passes"), _block(key)).otherwise(
        F.pmod(F.xxhash64(F.lit("block"), key), F.col("blocks")))
    taken = copies(key, size)
    numbers = F.when(taken > 0, F.sequence(F.lit(0).cast("long"), taken - 1)).otherwise(F.array().cast("array<bigint>"))
    dealt = F.transform(numbers, lambda copy: F.size(F.filter("ends", lambda end: end <= place(copy))))
    return F.filter(dealt, lambda shard: shard < F.size("ends"))


def mix_documents(docs: DataFrame, levels: int = 4, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", **targets) -> DataFrame:
    """The mix: rows of ``docs``, as often as taken, in 2**levels shards that are shuffled within.

    Columns are those of ``docs``; the rows are sorted by shard across partitions. Null
    texts have no words; rows with a null source are a source; equal rows are taken alike.
    """
    plan, _ = plan_mix(docs, levels, id_col, text_col, source_col, **targets)
    plan = plan.withColumnRenamed("source", "of").select("of", "passes", "blocks", "spans", "ends")
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), order_key(id_col, text_col).alias("key"),
                       word_count(F.col(text_col)).alias("size"))
    taken = rows.join(plan, F.col("of").eqNullSafe(F.col("source"))).select(
        "row", "key", F.posexplode(shards(F.col("key"), F.col("size"))).alias("copy", "shard"))
    mixed = taken.select("row", "shard", F.xxhash64("key", F.col("copy").cast("long")).alias("shuffled"))
    return mixed.repartitionByRange("shard", "shuffled").sortWithinPartitions("shard", "shuffled").select("row.*")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the shards of the mix take from each document, beside its source's size and target.

    ``shards`` names the shard of each copy.
    """
    plan, sizes = plan_mix(corpus_table(spark, sf_dir, "documents"))
    dealt = sizes.join(plan.withColumnRenamed("source", "of"), F.col("of").eqNullSafe(F.col("source"))).withColumn(
        "shards", shards(F.col("key"), F.col("size")))
    return dealt.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")
