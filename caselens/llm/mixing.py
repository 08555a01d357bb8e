"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words, and with it a copy rate: how often
each of its documents is taken on average.  The whole part of the rate is
taken outright.  The fractional parts are rounded together: two documents at a
time, one hands probability to the other at random until one of them is a sure
0 or 1.  Each document keeps its expected copies, while the number taken stays
next to the target.

A block folds its documents into decisions and at most one undecided document.
The undecided ones of many blocks are folded again, level by level, until each
source has at most one left, which a last draw decides.  Blocks hold documents
of similar size, so that one replaces another without moving the word count,
and they are bounded, so a source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselens.llm.common import stored, word_count
from caselens.sources.tables import read_table

#: Documents in a block, about, and how many blocks hand their undecided
#: documents to one block of the next level.
BLOCK, FAN_IN = 512, 32

UNIT = "struct<size:bigint,id:bigint,p:double>"


def cycle_weights(sources: DataFrame, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources in code-point
    order, null last.  ``sources`` has one row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(turn, place % len(weights)))


def source_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` words per source.

    The targets share ``share`` times all words by weight.  No target exceeds
    ``most`` times its source's words; what a capped source can't take goes to
    the others by weight.  Sources in order of cap to weight become capped one
    after another, so running sums find the level at which none is above.
    ``sources`` has one row per source with ``source_size`` and ``weight``.
    """
    cap = F.col("source_size") * most
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(all_rows) * share
              - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(after))
    staged = sources.withColumn("_level", level).withColumn("_place", F.row_number().over(order))
    # The first source that stays below its cap sets the level for all after it.
    fits = F.when(F.col("_level") * F.col("weight") <= cap, F.struct("_place", "_level"))
    staged = staged.withColumn("_level", F.min(fits).over(all_rows)["_level"])
    return staged.withColumn("target", F.coalesce(F.least(
        cap, F.col("_level") * F.col("weight")), cap).cast("double")).drop("_level", "_place")


def _uniform(*columns: Column) -> Column:
    """A repeatable number in (0, 1) from the columns' values."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") + 0.5) / F.lit(2.0 ** 53)


def _fold(units: str, seed: int) -> Column:
    """Round the units of an array pair by pair; the result has the decided
    units with ``p`` 0 or 1, and the undecided one (``p`` 0 when none)."""
    return F.expr(f"""
      aggregate({units},
        named_struct('open', cast(null as {UNIT}), 'done', cast(array() as array<{UNIT}>)),
        (a, u) -> if(a.open is null,
          named_struct('open', u, 'done', a.done),
          transform(array(named_struct(
              'sum', a.open.p + u.p,
              'draw', (shiftrightunsigned(xxhash64(a.open.id, u.id, {seed}), 11) + 0.5D)
                      / 9007199254740992D)), x ->
            if(x.sum < 1,
              -- one gives all it has to the other
              if(x.draw * x.sum < u.p,
                named_struct('open', named_struct('size', u.size, 'id', u.id, 'p', x.sum),
                  'done', array_append(a.done,
                    named_struct('size', a.open.size, 'id', a.open.id, 'p', 0D))),
                named_struct('open', named_struct('size', a.open.size, 'id', a.open.id, 'p', x.sum),
                  'done', array_append(a.done, named_struct('size', u.size, 'id', u.id, 'p', 0D)))),
              -- one becomes sure and the other keeps the rest
              if(x.draw * (2 - x.sum) < 1 - u.p,
                named_struct('open', named_struct('size', u.size, 'id', u.id, 'p', x.sum - 1),
                  'done', array_append(a.done,
                    named_struct('size', a.open.size, 'id', a.open.id, 'p', 1D))),
                named_struct('open',
                  named_struct('size', a.open.size, 'id', a.open.id, 'p', x.sum - 1),
                  'done', array_append(a.done, named_struct('size', u.size, 'id', u.id, 'p', 1D))))
            ))[0]))""")


def round_together(units: DataFrame, seed: int = 1) -> DataFrame:
    """Round fractional copies ``p`` within each ``source`` to 0 or 1.

    ``units`` has ``source``, ``id``, ``size`` and ``p`` in [0, 1), the first
    three of which tell them apart; the result has the same columns.
    """
    spark = units.sparkSession
    n = units.count()
    # Similar sizes share a block; a hot source or size is dealt over many.
    parts = max(1, n // BLOCK)
    level = units.withColumn("block", F.struct(
        F.floor(F.log2(F.col("size") + 1.0)).alias("class"),
        F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part")))
    decided = []
    while True:
        folded = stored(level.groupBy("source", "block").agg(
            F.array_sort(F.collect_list(F.struct("size", "id", "p"))).alias("units"))
            .withColumn("fold", _fold("units", seed)).select("source", "block", "fold.*"), "mixing")
        decided.append(folded.select("source", F.explode("done").alias("u")))
        rest = folded.select("source", "block", F.col("open.*"))
        if parts == 0:
            break
        # One undecided unit per block: the next level folds them in groups.
        parts //= FAN_IN
        level = rest.select("source", "size", "id", "p", F.struct(
            F.lit(0).alias("class"), F.pmod(F.xxhash64("id"), F.lit(max(1, parts))).alias("part")
        ).alias("block"))
        seed += 1
    last = rest.select("source", F.struct(
        "size", "id", (_uniform(F.col("id"), F.lit(seed)) < F.col("p")).cast("double").alias("p")
    ).alias("u"))
    for part in decided:
        last = last.unionAll(part)
    return last.select("source", "u.id", "u.size", "u.p")


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """One row per distinct (document, source, size): ``key``, ``source``,
    ``size``, ``source_size``, ``target`` and ``copies``.

    A null source is a source of its own.  Texts that are null or blank have
    size 0 and are never taken.  Repeated rows count in the sizes and share
    one decision.  The result depends on the values only, so reruns agree.
    """
    sized = docs.select(F.col(key).alias("id"), F.col(source).alias("source"),
                        word_count(F.col(text)).alias("size"))
    sized = stored(sized.groupBy("id", "source", "size").agg(F.count("*").alias("rows")), "mixing")
    sources = sized.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    sources = stored(source_targets(cycle_weights(sources, weights), share, most), "mixing")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = sized.alias("d").join(
        sources.select(F.col("source").alias("_source"), "source_size", "target",
                       rate.alias("rate")), F.col("source").eqNullSafe(F.col("_source"))
    ).drop("_source")
    units = rated.where("size > 0").select(
        "source", "id", "size", (F.col("rate") - F.floor("rate")).alias("p"))
    rounded = round_together(units.where("p > 0"))
    extra = rounded.where("p > 0.5").select(
        F.col("id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"),
        F.lit(1).alias("extra"))
    mixed = rated.join(extra, F.col("id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
                       & (F.col("size") == F.col("_size")), "left")
    copies = F.when(F.col("size") > 0, F.floor("rate") + F.coalesce("extra", F.lit(0))).otherwise(0)
    return mixed.select(F.col("id").alias(key), F.col("source").alias(source), "size",
                        "source_size", "target", copies.cast("long").alias("copies"))


def mix_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  source: str = "source") -> DataFrame:
    """``docs`` as the mix takes them: each row as often as decided, columns
    unchanged."""
    taken = (mix_sources(docs, key, text, source).where("copies > 0")
             .select(F.col(key).alias("_key"), F.col(source).alias("_source"),
                     F.col("size").alias("_size"), F.col("copies").alias("_copies")))
    joined = docs.join(taken, F.col(key).eqNullSafe(F.col("_key"))
                       & F.col(source).eqNullSafe(F.col("_source"))
                       & (word_count(F.col(text)) == F.col("_size")))
    repeated = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(*docs.columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 3:1:2 mix of the sources takes from every document."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))
