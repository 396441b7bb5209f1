"""Mixing the sources of a corpus to target weights, word for word.

Each source's documents are laid end to end in a random order and cut into blocks
of words.  A splitting tree deals every source's block quota out to the output
shards: each node halves its shards and draws, without replacement, how many
blocks of each source go left.  A shard then reads its own stretch of the
source's permuted blocks, so no two shards share one, and shuffles them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.workspace import checkpoint_root

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 4096
SHARD_WORDS = 10_000_000
# Parts a shard is written in, so that later jobs read it with several tasks.
SHARD_PARTS = 8
SEED = 20_240_501
# A prime beyond any number of blocks it permutes; products stay within 63 bits.
STRIDE = 2_654_435_761
# Levels of the splitting tree that one task works off before its nodes are spread, and the most tasks for them.
SPREAD_LEVELS = 5
MAX_TREE_TASKS = 4096
# Documents ranked together when a source is laid end to end.
BUCKET_DOCS = 2_000


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; NULL has none."""
    starts = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(starts, F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Adds each source's target to ``sizes(source, source_size)``, one row per source.

    Sources in code point order, NULL last, weigh 3, 1, 2, 3, ...; they share
    ``TOTAL_SHARE`` times all words.  A target stops at ``MAX_REPEATS`` times the
    source, and the excess is shared out again by weight.  That is the same as
    filling the sources in the order of their limit per weight until the next one
    no longer reaches its own.
    """
    place = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(place) - 1) % len(WEIGHTS) + 1)
    limit = MAX_REPEATS * F.col("source_size")
    everything = Window.partitionBy()
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    total = TOTAL_SHARE * F.sum("source_size").over(everything)
    left = total - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    per_weight = sizes.withColumn("weight", weight).select(
        "*", (left / weights).alias("rate"), F.row_number().over(by_limit).alias("turn"))
    full = F.col("rate") * F.col("weight") > limit
    # The first source that is not full sets the rate of all later ones.
    rate = F.min(F.when(~full, F.struct("turn", "rate"))).over(everything)["rate"]
    return per_weight.select("source", "source_size", F.when(full, limit).otherwise(
        rate * F.col("weight")).cast("double").alias("target"))


def _log_factorial(n: Column) -> Column:
    """The natural logarithm of n!, to 10 places or more (Stirling's series from 10 on)."""
    small = F.element_at(F.array(*(F.lit(math.lgamma(i + 1)) for i in range(10))), (F.least(n, F.lit(9)) + 1).cast("int"))
    x = F.greatest(n, F.lit(10)).cast("double")
    series = x * F.log(x) - x + F.log(x * (2 * math.pi)) / 2 + 1 / (x * 12) - 1 / (F.pow(x, 3) * 360)
    return F.when(n < 10, small).otherwise(series)


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often ``then`` names it."""
    return F.transform(F.array(value), then)[0]


def _draw_left(total: Column, own: Column, slots: Column, uniform: Column) -> Column:
    """A hypergeometric draw: of ``total`` blocks, ``own`` of one source, how many fall in ``slots``.

    Adds up the probabilities from the low end until they pass ``uniform``; values
    more than 9 standard deviations off are left out.  Each probability follows from
    the one before it.
    """
    share = own / F.greatest(total, F.lit(1))
    mean = slots * share
    spread = F.ceil(9 * F.sqrt(mean * (1 - share)) + 9)
    low = F.greatest(F.lit(0), slots - (total - own), F.floor(mean) - spread).cast("bigint")
    high = F.least(own, slots, F.ceil(mean) + spread).cast("bigint")

    def ways(n: Column, k: Column) -> Column:
        return _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)

    def step(state: Column, x: Column) -> Column:
        ratio = (own - x).cast("double") * (slots - x) / ((x + 1).cast("double") * (total - own - slots + x + 1))
        return F.struct((state["sum"] + state["chance"]).alias("sum"), (state["chance"] * ratio).alias("chance"),
                        F.when(state["sum"] < uniform, x).otherwise(state["x"]).alias("x"))

    def add_up(ends: Column) -> Column:
        first = ends["low"]
        chance = F.exp(ways(own, first) + ways(total - own, slots - first) - ways(total, slots))
        start = F.struct(F.lit(0.0).alias("sum"), chance.alias("chance"), first.alias("x"))
        return F.aggregate(F.sequence(first, ends["high"]), start, step)["x"]

    return _let(F.struct(low.alias("low"), high.alias("high")), add_up)


def shard_quotas(quotas: DataFrame, levels: int) -> DataFrame:
    """Deals ``quotas(source, blocks)`` out to 2**levels shards: source, shard, first and quota.

    A multivariate hypergeometric tree: every node knows its stretch of each source's
    blocks and gives half of all its slots to the left child, drawing source after
    source from what is left.  The shards' stretches, ``quota`` blocks from number
    ``first`` on, cover each source without a gap.  The nodes are spread over more
    tasks every ``SPREAD_LEVELS`` levels, and the shards once more at the end.
    """
    entry = F.struct("source", F.lit(0).cast("bigint").alias("first"), F.col("blocks").alias("n"))
    nodes = quotas.where("blocks > 0").agg(F.array_sort(F.collect_list(entry)).alias("held")).select(
        F.lit(1).cast("bigint").alias("node"), "held")
    node = F.col("node")  # numbered from 1 at the root, as in a heap; seeds the node's draws

    def deal(state: Column, x: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), node, x["source"]), 11) / float(1 << 53)
        return _let(_draw_left(state["total"], x["n"], state["slots"], uniform), lambda left: F.struct(
            (state["total"] - x["n"]).alias("total"), (state["slots"] - left).alias("slots"),
            F.concat(state["left"], F.array(left)).alias("left")))

    def child(side: int) -> Column:
        own = F.zip_with("held", "left", lambda x, n: F.struct(
            x["source"].alias("source"), (x["first"] + n * side).alias("first"),
            (n if side == 0 else x["n"] - n).alias("n")))
        return F.struct((node * 2 + side).alias("node"), F.filter(own, lambda x: x["n"] > 0).alias("held"))

    total = F.aggregate("held", F.lit(0).cast("bigint"), lambda a, x: a + x["n"])
    none = F.expr("CAST(array() AS array<bigint>)")
    start = F.struct(total.alias("total"), F.floor(total / 2).alias("slots"), none.alias("left"))
    left, children = F.aggregate("held", start, deal)["left"], F.explode(F.array(child(0), child(1))).alias("child")
    for level in range(1, levels + 1):
        nodes = nodes.withColumn("left", left).select(children).select("child.*")
        if level % SPREAD_LEVELS == 0 or level == levels:
            nodes = nodes.repartition(min(1 << level, MAX_TREE_TASKS), "node")
    return nodes.select(node - (1 << levels), F.explode("held").alias("x")).toDF("shard", "x").select(
        "x.source", "shard", "x.first", F.col("x.n").alias("quota"))


def _laid_out(rows: DataFrame) -> DataFrame:
    """Adds to ``measured_documents`` with their source's n_docs each document's first word in its source.

    Documents lie in random order.  Ranges of that order are summed first, so a
    source of any size is ranked in pieces of about ``BUCKET_DOCS`` documents.
    """
    key = F.xxhash64(F.lit(SEED), F.col("content"))
    buckets = F.floor(F.col("n_docs") / BUCKET_DOCS) + 1
    keyed = rows.withColumn("key", F.shiftrightunsigned(key, 11)).withColumn(
        "bucket", F.floor(F.col("key") / float(1 << 53) * buckets))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy("source", "bucket").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("s"), F.col("bucket").alias("b"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = (Window.partitionBy("source", "bucket").orderBy("key", "content", "row_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = F.coalesce(F.sum("size").over(within), F.lit(0))
    placed = keyed.withColumn("before", before)
    return placed.join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b"))).select(
        "source", "doc_id", "row_id", "content", "size", (F.col("offset") + F.col("before")).alias("begin"))


def _content(docs: DataFrame) -> Column:
    """A digest of a row's id, source and text, by which the row is found again; never NULL."""
    return F.md5(F.concat_ws("\n", F.coalesce(docs["doc_id"].cast("bigint").cast("string"), F.lit("-")),
                             F.coalesce(F.hex(docs["source"].cast("string")), F.lit("-")), docs["text"]).cast("binary"))


def measured_documents(docs: DataFrame) -> DataFrame:
    """doc_id, source, size (words), row_id and content of every document, kept in the checkpoint folder.

    The texts are read once for this; all later steps work on the narrow rows.
    ``row_id`` tells rows apart that share an id or have none.
    """
    checkpoint_root(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"),
                       word_count(F.col("text")).alias("size"), F.monotonically_increasing_id().alias("row_id"),
                       _content(docs).alias("content")).checkpoint()


def measured_sources(sizes: DataFrame) -> DataFrame:
    """source, source_size, n_docs and target of every source in ``measured_documents``."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(totals.select("source", "source_size"))
    return totals.select(F.col("source").alias("s"), "n_docs").join(
        targets, F.col("s").eqNullSafe(F.col("source"))).drop("s").checkpoint()


def draw_mix(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """The mix as stretches of documents: doc_id, row_id, content, size, start, n_words, copy, shard and place.

    ``start`` is the stretch's first word in its document, ``copy`` counts the
    passes over the source before it, and the rows of a shard are in random order
    of blocks when sorted by ``place``.  Every source gives exactly its target,
    rounded; no word is taken more than ``MAX_REPEATS`` times.  The same rows give
    the same mix.  Documents without words are in no mix.
    """
    block = F.lit(BLOCK_WORDS)
    words = F.round("target").cast("bigint")
    size = F.col("source_size")
    plan = sources.where("source_size > 0").select(
        "source", size, words.alias("target"), F.ceil(size / block).alias("n"), F.floor(words / size).alias("passes"))
    plan = plan.withColumn("blocks", F.col("n") * F.col("passes")
                           + F.ceil((F.col("target") - F.col("passes") * size) / block))
    total = plan.agg(F.sum("target")).first()[0] or 0
    levels = max(0, math.ceil(math.log2(max(1, total / SHARD_WORDS))))

    quotas = shard_quotas(plan.select("source", "blocks"), levels)
    stretches = quotas.select(F.col("source").alias("s"), "shard", F.explode(
        F.sequence(F.col("first"), F.col("first") + F.col("quota") - 1)).alias("draw"))
    drawn = stretches.join(F.broadcast(plan) if levels == 0 else plan, F.col("s").eqNullSafe(F.col("source")))
    # The last, shorter block of a source comes last in each pass; the others are permuted.
    rank = F.col("draw") % F.col("n")
    shift = F.pmod(F.xxhash64(F.lit(SEED), F.col("source")), F.lit(1 << 30))
    permuted = (rank * STRIDE + shift) % F.greatest(F.col("n") - 1, F.lit(1))
    drawn = drawn.select(
        F.col("source").alias("s"), "shard", F.floor(F.col("draw") / F.col("n")).alias("copy"),
        F.when(rank == F.col("n") - 1, rank).otherwise(permuted).alias("b"),
        F.least(block, F.when(F.floor(F.col("draw") / F.col("n")) < F.col("passes"), block).otherwise(
            F.col("target") - F.col("passes") * size - rank * block)).alias("words"),
        F.xxhash64(F.lit(SEED), F.col("shard"), F.col("source"), F.col("draw")).alias("place"))

    rows = sizes.where("size > 0").join(sources.select(F.col("source").alias("s"), "n_docs"),
                                        F.col("source").eqNullSafe(F.col("s"))).drop("s")
    pieces = _laid_out(rows).withColumn("block", F.explode(F.sequence(
        F.floor(F.col("begin") / block), F.floor((F.col("begin") + F.col("size") - 1) / block))))
    first = F.greatest(F.col("begin"), F.col("block") * block)
    last = F.least(F.col("begin") + F.col("size"), F.col("block") * block + F.col("words"))
    return pieces.join(drawn, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b"))).select(
        "doc_id", "row_id", "content", "size", (first - F.col("begin")).alias("start"), (last - first).alias("n_words"),
        "copy", "shard", "place").where("n_words > 0")


def mixed_words(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text, source)``: doc_id, size, source_size, target and taken.

    ``taken`` counts the words that the mix takes from the document, repeats
    included; ``target`` is that of its source.  NULL is a source of its own, and a
    NULL text has no words.  Rows that repeat a doc_id or have none are documents of
    their own.  An empty table gives an empty result; other columns are ignored.
    """
    sizes = measured_documents(docs)
    sources = measured_sources(sizes)
    taken = draw_mix(sizes, sources).groupBy(F.col("row_id").alias("id")).agg(F.sum("n_words").alias("words"))
    return (sizes.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
            .join(taken, F.col("row_id") == F.col("id"), "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("words", F.lit(0)).cast("bigint").alias("taken")))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself, in the columns of ``docs``, a row per stretch of a document.

    A document taken whole keeps its text; where a block ends inside one, each
    part holds its own words.  ``n_chars``, where there is such a column, is set to the new
    length.  Rows come by parts of shards, each part's blocks in random order.  Where
    rows agree in doc_id, source and text, one of them gives the other columns of all.
    """
    sizes = measured_documents(docs)
    stretch = F.struct("start", "n_words", "shard", "place", (F.col("n_words") == F.col("size")).alias("whole"))
    mix = draw_mix(sizes, measured_sources(sizes)).groupBy("content", "row_id").agg(
        F.collect_list(stretch).alias("stretches")).select(F.struct("content", "stretches").alias("mix"))
    name = "mix"
    while {name, f"{name}_content", f"{name}_before"} & set(docs.columns):
        name += "_"
    mix = mix.withColumnRenamed("mix", name)
    content = F.col(f"{name}_content")
    # Of equal rows one is joined, or each would bring the stretches of all; the join reuses the window's order.
    before = F.lag(content).over(Window.partitionBy(content).orderBy(content))
    single = docs.withColumn(f"{name}_content", _content(docs)).withColumn(f"{name}_before", before).where(
        F.col(f"{name}_before").isNull())
    stretches = F.col(name)["stretches"]
    # Each element is a word with the white space after it.  A text is split once, for all its stretches,
    # and only if some stretch is a part of it.
    text = F.regexp_replace("text", r"^[\x20\x09-\x0D]+", "")
    by_word = F.when(F.exists(stretches, lambda s: ~s["whole"]), F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"))
    cut = _let(by_word, lambda words: F.transform(stretches, lambda s: F.struct(
        s["shard"].alias("shard"), s["place"].alias("place"), F.when(s["whole"], F.col("text")).otherwise(F.array_join(
            F.slice(words, (s["start"] + 1).cast("int"), s["n_words"].cast("int")), "")).alias("text"))))
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    part = F.col(name)
    out = (single.join(mix, content == part["content"]).select(*others, F.explode(cut).alias(name))
           .withColumn("text", part["text"]))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return (out.repartition(part["shard"], F.pmod(part["place"], F.lit(SHARD_PARTS)))
            .sortWithinPartitions(part["shard"], part["place"], "doc_id", "text")
            .select(*(F.col(f"`{c}`") for c in docs.columns)))
