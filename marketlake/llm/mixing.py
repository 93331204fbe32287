"""Mixing of sources to target weights by a low-discrepancy schedule.

The documents of each source are put in a shuffled order and cut into blocks of equally many
words. The numbers 0, 1, 2, ... of the slots of the mix become van der Corput points between 0
and 1, which a table of cumulative weights maps to sources. So any stretch of the mix has nearly
the target shares. The slots of a source are numbered, and its n-th slot takes its n-th block,
starting over after the last one. Each pass of a document stands at the slot of its first block.
"""

from __future__ import annotations

import re
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import columns_of, documents, land

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLOCK_WORDS = 64
LEAST_BLOCKS = 64
BINS = 4096
BINS_OF_ORDER = 1024
STRETCH = 65_536


def word_count(text: Column) -> Column:
    """Number of words, which white space of the ASCII range separates; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD.pattern)), F.lit(0)).cast("long")


def _first_words(text: str | None, words: int) -> str | None:
    """The beginning of a text, up to the end of its word number ``words``."""
    if text is None:
        return None
    last = next(islice(WORD.finditer(text), words - 1, None))
    return text[: last.end()]


def van_der_corput(number: Column) -> Column:
    """The bits of ``number`` mirrored behind the binary point."""
    bits = number
    for width, mask in ((1, 0x5555555555555555), (2, 0x3333333333333333), (4, 0x0F0F0F0F0F0F0F0F), (8, 0x00FF00FF00FF00FF), (16, 0x0000FFFF0000FFFF)):
        low = F.shiftleft(bits.bitwiseAND(F.lit(mask)), width)
        bits = low.bitwiseOR(F.shiftrightunsigned(bits, width).bitwiseAND(F.lit(mask)))
    bits = F.shiftleft(bits, 32).bitwiseOR(F.shiftrightunsigned(bits, 32))
    return F.shiftrightunsigned(bits, 11).cast("double") / float(1 << 53)


def capped_targets(sources: DataFrame, most_repeats: int) -> DataFrame:
    """Add ``target``: each source's share of all words by ``weight``, at most ``most_repeats`` times its size.

    What a capped source can't take is shared again by weight among the others until none is above.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, None
    while level != before:  # words for each unit of weight; grows until no further source is capped
        before = level
        above = F.col("weight") * level >= F.col("source_size") * most_repeats
        capped, weights = sources.agg(
            F.sum(F.when(above, F.col("source_size") * most_repeats)), F.sum(F.when(~above, F.col("weight")))
        ).first()
        if weights:
            level = max(level, (total - (capped or 0)) / weights)
    return sources.withColumn("target", F.least(F.col("weight") * level, F.col("source_size") * float(most_repeats)))


def schedule(sources: DataFrame) -> DataFrame:
    """Slots of the mix: ``slot``, ``source_id`` and ``nth``, its number within the source from 0.

    ``sources`` has ``source_id`` and ``slots``, how many slots each source gets. A source that the
    points favour stops at that number; one that they leave short gets its last slots at the end.
    """
    order = Window.orderBy("source_id")
    placed = sources.where("slots > 0").withColumn("upto", F.sum("slots").over(order))
    total = sources.agg(F.sum("slots")).first()[0] or 0
    placed = placed.withColumn("low", (F.col("upto") - F.col("slots")) / F.lit(float(total or 1))).withColumn("high", F.col("upto") / F.lit(float(total or 1)))
    last = F.least(F.floor(F.col("high") * BINS), F.lit(BINS - 1))
    spans = placed.select("source_id", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * BINS), last)).alias("bin"))
    points = sources.sparkSession.range(total).withColumnRenamed("id", "slot").withColumn("point", van_der_corput(F.col("slot")))
    points = points.withColumn("bin", F.floor(F.col("point") * BINS))
    drawn = points.join(spans, "bin").where("point >= low and point < high").select("slot", "source_id", F.floor(F.col("slot") / STRETCH).alias("stretch"))
    # numbers within a source: those within a stretch of slots, after the slots of all earlier stretches
    counts = drawn.groupBy("source_id", "stretch").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("source_id", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("source_id", "stretch").orderBy("slot")
    drawn = drawn.withColumn("place", F.row_number().over(within) - 1).join(counts, ["source_id", "stretch"])
    drawn = drawn.select("slot", "source_id", (F.col("before") + F.col("place")).alias("nth"))
    kept = drawn.join(sources.select("source_id", "slots"), "source_id").where("nth < slots").select("slot", "source_id", "nth")
    had = drawn.groupBy("source_id").agg(F.count("*").alias("had"))
    short = sources.join(had, "source_id", "left").withColumn("had", F.coalesce("had", F.lit(0))).where("had < slots")
    short = short.select("source_id", F.explode(F.sequence(F.col("had"), F.col("slots") - 1)).alias("nth"))
    return kept.unionByName(short.select((F.lit(total) + F.col("nth")).alias("slot"), "source_id", "nth"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """How often the mix takes each document.

    Takes ``doc_id``, ``source`` and ``text``. The sources in order of their code points, null last,
    get ``weights`` in turn and share as many words as there are. Returns each row's ``doc_id``,
    ``size`` in words, ``source_size``, the source's ``target``, the words ``taken`` and ``copies``:
    for each pass over the source, how many of the document's first words it takes. ``slots`` has the
    slot where each pass begins the document, null if it doesn't take it, and ``first`` the words that
    stand before it in its source. Texts without words are never taken. Repeated rows are documents of
    their own. The order depends on the rows alone, so reruns agree.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("mark"))
    rows = land(rows, "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array([F.lit(w) for w in weights]), (F.col("source_id") % len(weights) + 1).cast("int"))
    sources = land(sizes.withColumn("source_id", number).withColumn("weight", turn), "sources")
    sources = capped_targets(sources, most_repeats)
    blocks = F.greatest(F.ceil(F.col("source_size") / BLOCK_WORDS), F.least("source_size", F.lit(LEAST_BLOCKS)))
    sources = sources.withColumn("blocks", blocks)
    slots = F.when(F.col("source_size") > 0, F.round(F.col("target") * F.col("blocks") / F.col("source_size"))).otherwise(0)
    sources = land(sources.withColumn("slots", slots.cast("long")), "targets")

    # words of the source before each document in shuffled order: first by bin of the order, then within it
    same = F.col("source").eqNullSafe(F.col("its_source"))
    rows = rows.join(sources.withColumnRenamed("source", "its_source"), same)
    rows = rows.withColumn("bin", F.pmod("mark", F.lit(BINS_OF_ORDER)))
    filled = rows.groupBy("source_id", "bin").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_id").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    filled = filled.select("source_id", "bin", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("source_id", "bin").orderBy("mark", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("upto", F.sum("size").over(within)).withColumn("row", F.row_number().over(within))
    rows = rows.join(filled, ["source_id", "bin"]).withColumn("last", F.col("before") + F.col("upto")).withColumn("first", F.col("last") - F.col("size"))
    rows = land(rows.select("doc_id", "mark", "row", "bin", "size", "source_id", "source_size", "target", "blocks", "first", "last"), "ordered")

    # block b holds the words from b * source_size / blocks on, rounded down
    def start(block: Column) -> Column:
        return F.floor(block * F.col("source_size") / F.col("blocks"))

    def block_of(word: Column) -> Column:
        guess = F.floor(word * F.col("blocks") / F.col("source_size"))
        return F.when(start(guess + 1) <= word, guess + 1).when(start(guess) > word, guess - 1).otherwise(guess)

    spans = rows.where("size > 0").withColumn("block", F.explode(F.sequence(block_of(F.col("first")), block_of(F.col("last") - 1))))
    words = F.least("last", start(F.col("block") + 1)) - F.greatest("first", start(F.col("block")))
    key = ["source_id", "bin", "row"]
    spans = spans.select(*key, "block", words.alias("words"))
    taken = schedule(sources.select("source_id", "slots")).join(sources.select("source_id", "blocks"), "source_id")
    turns = [F.min(F.when(F.floor(F.col("nth") / F.col("blocks")) == i, F.col("slot"))) for i in range(most_repeats)]
    taken = taken.groupBy("source_id", F.pmod("nth", "blocks").alias("block")).agg(F.count("*").alias("times"), F.array(*turns).alias("slots"))
    found = spans.join(taken, ["source_id", "block"])
    passes = [F.sum(F.when(F.col("times") > i, F.col("words")).otherwise(0)) for i in range(most_repeats)]
    begins = [F.min(F.col("slots")[i]) for i in range(most_repeats)]
    found = found.groupBy(*key).agg(
        F.sum(F.col("words") * F.col("times")).alias("taken"), F.array(*passes).alias("copies"), F.array(*begins).alias("slots")
    )
    return rows.join(found, key, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
        F.coalesce("copies", F.array_repeat(F.lit(0).cast("long"), most_repeats)).alias("copies"), "slots", "first", "mark",
    )


def take_mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: one row per pass, with the words that it takes.

    The rows come in the order of the schedule, and each partition holds one stretch of it. A document
    taken twice comes twice, a pass over its source apart. Where a pass ends within a document, its text
    ends there, too. Repeated rows are taken alike.
    """
    mark = F.xxhash64("doc_id", "text")
    taken = mix_sources(docs, weights, most_repeats).groupBy("mark").agg(F.max(F.struct("taken", "copies", "size", "slots", "first")).alias("mix"))
    packed = docs.select(F.struct(*columns_of(docs)).alias("doc"), mark.alias("mark"))
    joined = packed.join(taken, "mark").select("doc", "mix.size", "mix.first", F.explode(F.arrays_zip("mix.copies", "mix.slots")).alias("pass"))
    joined = joined.select("doc", "size", "first", F.col("pass.copies").alias("words"), F.col("pass.slots").alias("slot")).where("words > 0")
    joined = joined.repartitionByRange("slot", "first").sortWithinPartitions("slot", "first")
    part = F.col("words") < F.col("size")
    first_words = F.udf(_first_words, "string", useArrow=True)
    cut = F.when(part, first_words(F.when(part, F.col("doc.text")), "words")).otherwise(F.col("doc.text"))
    return joined.select(*[cut.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def mix_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with the sources weighing 1, 2, 3 in turn."""
    return mix_sources(documents(spark, table_dir)).select("doc_id", "size", "source_size", "target", "taken")
