"""Near-duplicate documents by SuperMinHash signatures.

A document is the set of its distinct word shingles.  Signatures with banding
find families of documents that may be alike, and full sets then confirm each
link, so neither a chance collision nor an estimate decides anything.

In a SuperMinHash signature every element draws its slots without repeats, one
after another and with rising ranks.  That spreads the elements over the slots
more evenly than independent hashes do, which lowers the variance, and all
drawing stops once no slot can fall any further.

Large groups stay cheap: documents with equal sets take part once; in a bucket
a member meets only those that no link has reached yet; and both this and the
exact test of a family run on blocks of bounded size, which report only who
belongs together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.llm.common import shuffle_partitions, stored
from caselens.llm.rolling import Words, chunks, mix, runs
from caselens.sources.tables import read_table

#: Two documents with similarity 0.85 miss all 21 bands of 6 slots with a
#: probability of 5 in 100,000; at 0.9 it is 1 in 10 million.
BANDS, ROWS = 21, 6
SLOTS = BANDS * ROWS
#: Estimated similarity from which a bucket's members form a family.  Estimates
#: are off by about 0.03, and members meet in several buckets.
FAMILY = 0.65
#: Documents of a bucket or family that are compared in one go.
BLOCK = 1024
#: Shingles of the corpus for each group of cells that a task gets.
TASK = 2_000_000

SKETCH = ("key long, text_hash long, n_shingles long, set_a long, set_b long, "
          "bands array<long>, signature binary")


def shingles(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text and where each text's begin.  A text with
    fewer words is one shingle; one without words has none."""
    words = Words(texts, lower=True)
    size = np.diff(words.first)
    count = np.where(size >= length, size - length + 1, np.minimum(size, 1))
    text = np.repeat(np.arange(len(texts)), count)
    begin = np.concatenate([[0], np.cumsum(count)])
    starts = np.arange(begin[-1]) - begin[text] + words.first[text]
    hashes = runs(words.hashes, starts, starts + np.minimum(length, size[text]))
    sets = [np.unique(hashes[a:b]) for a, b in zip(begin, begin[1:])]
    return np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets])


def signatures(elements: np.ndarray, first: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signature of each text's elements, one row per text.

    A value holds the step in its highest byte and a random rank below it.
    Step by step, all elements draw their next slot of a random permutation;
    after a step, texts whose slots are all filled by then are finished.
    """
    texts = len(first) - 1
    text = np.repeat(np.arange(texts), np.diff(first))
    least = np.full((texts, slots), np.iinfo(np.uint64).max, np.uint64)
    places = None
    for step in range(slots):
        draw = mix(elements + np.uint64(step * 0xC2B2AE3D27D4EB4F % 2 ** 64))
        chosen = (step + draw % np.uint64(slots - step)).astype(np.int64)
        row = np.arange(len(elements))
        slot = chosen if places is None else places[row, chosen].astype(np.int64)
        np.minimum.at(least.reshape(-1), text * slots + slot,
                      np.uint64(step << 56) | draw >> np.uint64(8))
        going = (least >= np.uint64((step + 1) << 56)).any(axis=1)[text]
        if not going.any():
            break
        if places is None:
            # The permutation is needed only by texts that go on.
            places = np.tile(np.arange(slots, dtype=np.uint8), (going.sum(), 1))
        else:
            places = places[going]
        elements, text, chosen = elements[going], text[going], chosen[going]
        places[np.arange(len(elements)), chosen] = places[:, step]
    return least


def _sketches(length: int):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            texts = [t.encode() if isinstance(t, str) else b"" for t in docs["text"]]
            for part in chunks(texts):
                elements, first = shingles(texts[part], length)
                found = signatures(elements, first)
                size = np.diff(first)
                weights = np.arange(1, 2 * ROWS, 2, dtype=np.uint64)
                bands = mix((mix(found).reshape(-1, BANDS, ROWS) * weights).sum(axis=2)
                            + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                total = lambda values: np.diff(np.concatenate(
                    [np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])[first]).view(np.int64)
                yield pd.DataFrame({
                    "key": docs["key"].iloc[part].to_numpy(),
                    "text_hash": docs["text_hash"].iloc[part].to_numpy(), "n_shingles": size,
                    "set_a": total(mix(elements)), "set_b": total(mix(~elements)),
                    "bands": [b if n else b[:0] for b, n in zip(bands, size)],
                    "signature": [row.tobytes() for row in found.astype(np.uint8)]})
    return sketch


def connect(links: DataFrame, job: str) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable over ``links`` (``a``,
    ``b``).  Each round every id takes the smallest label around it and then
    that label's own; tables between rounds are stored, nothing is collected."""
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), job)
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label"))
                    .withColumnRenamed("a", "id"), job)
    while True:
        around = (both.join(labels, F.col("b") == F.col("id"))
                  .groupBy("a").agg(F.min("label").alias("near")))
        nearer = labels.join(around, F.col("id") == F.col("a")).select(
            "id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        up = labels.select(F.col("id").alias("up"), F.col("label").alias("above"))
        labels_next = stored(nearer.join(up, F.col("label") == F.col("up"), "left").select(
            "id", "old", F.least("label", F.coalesce("above", "label")).alias("label")), job)
        changed = labels_next.where("label < old").limit(1).count()
        labels = labels_next.select("id", "label")
        if not changed:
            return labels.withColumnRenamed("label", "component")


def agreeing(cell: np.ndarray, signature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that connect all rows of a cell whose signatures agree in
    ``FAMILY`` of their slots, be it directly or through others.

    ``cell`` is sorted.  In each step one row of every cell, a reached one if
    there is any, meets all rows that are not reached yet, and then leaves.  So
    every two rows meet unless others connect them already.
    """
    n = len(cell)
    row, fresh = np.arange(n), np.ones(n, np.int64)
    found = [np.empty((2, 0), np.int64)]
    while len(row):
        begin = np.flatnonzero(np.diff(cell[row], prepend=-1))
        size = np.diff(np.append(begin, len(row)))
        hub = np.repeat(np.minimum.reduceat(fresh * n + row, begin) % n, size)
        met = np.flatnonzero((fresh > 0) & (row != hub))
        same = np.count_nonzero(signature[row[met]] == signature[hub[met]], axis=1)
        near = met[same >= FAMILY * SLOTS]
        found.append(np.stack([row[near], hub[near]]))
        fresh[near] = 0
        open_cells = np.repeat(np.maximum.reduceat(fresh * (row != hub), begin), size) > 0
        going = open_cells & (row != hub)
        row, fresh = row[going], fresh[going]
    return tuple(np.concatenate(found, axis=1))


def meet(group: pd.DataFrame) -> pd.DataFrame:
    """Links ``a``, ``b`` between documents of a cell with agreeing signatures."""
    group = group.sort_values(["cell", "id"])
    ids = group["id"].to_numpy()
    signature = np.frombuffer(b"".join(group["signature"]), np.uint8).reshape(-1, SLOTS)
    a, b = agreeing(pd.factorize(group["cell"])[0], signature)
    return pd.DataFrame({"a": ids[a], "b": ids[b]})


def in_cells(members: DataFrame, group: str) -> DataFrame:
    """``id`` and ``cell`` of ``members``, which has ``id``, ``group`` and its size
    ``n``.  A group is dealt into blocks and a cell holds two of them, so any two
    members of a group share a cell, whose size is bounded."""
    other = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: j != F.col("block")))
    return (members.withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
            .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(other))
            .select("id", F.concat_ws(":", group, F.least("block", "other"),
                                      F.greatest("block", "other")).alias("cell")))


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it is connected with, by links of at
    least ``percent`` similarity between these sets."""
    n, size = len(sets), np.array([len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(n), size)
    times = np.bincount(column)
    shared = np.cumsum(times > 1) - 1
    row, column = row[times[column] > 1], shared[column[times[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        part = np.zeros((n, width), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    link = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    np.fill_diagonal(link, True)
    label = np.arange(n)
    while True:
        lower = np.where(link, label[None, :], n).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                length: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``key``, ``text_hash``, ``n_shingles``,
    ``component_id`` and ``kept``.

    Documents are linked when their shingle sets have a Jaccard similarity of
    at least ``percent``; ``component_id`` is the smallest key that links reach.
    A-Z count as lower case.  Null and blank texts have no shingles and no
    links.  ``key`` is an integer column.  Rows with the same key and text are
    one document; different texts under one key are documents of their own, told
    apart by ``text_hash``.  ``kept`` marks the first document of each group.  A
    row without a key belongs to the group of a text with an equal set, or to
    none, and has no ``kept``.  Sets are held as 64-bit hashes.
    """
    spark, job = docs.sparkSession, "near-copies"
    narrow = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("text_hash"),
                         F.col(text).alias("text"))
    sketches = stored(narrow.mapInPandas(_sketches(length), SKETCH), job)

    # Equal sets are linked anyway: the smallest key stands for them.  Keys may
    # repeat, so each set gets an id of its own, in the order of the keys.
    same = ["n_shingles", "set_a", "set_b"]
    classes = sketches.where("n_shingles > 0 and key is not null").groupBy(*same).agg(
        F.min(F.struct("key", "text_hash", "bands", "signature")).alias("first"))
    classes = stored(classes.select(*same, "first.*").orderBy("key", "text_hash")
                     .withColumn("id", F.monotonically_increasing_id()), job)

    # Members of a bucket meet by their signatures; of buckets with the same members one will do.
    members = classes.select("id", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("who_a"),
        F.bit_xor(F.xxhash64("id", F.lit(1))).alias("who_b"))
    buckets = buckets.where("n > 1").groupBy("n", "who_a", "who_b").agg(F.min("band").alias("band"))
    shingled = sketches.agg(F.sum("n_shingles")).first()[0] or 0
    tasks = max(4 * shuffle_partitions(spark), shingled // TASK)
    task = F.pmod(F.xxhash64("cell"), F.lit(tasks))
    close = (in_cells(members.join(buckets, "band"), "band")
             .join(classes.select("id", "signature").hint("merge"), "id")
             .withColumn("task", task).groupBy("task").applyInPandas(meet, "a long, b long"))
    families = connect(close, job)

    # Families in blocks; two blocks at a time are compared by their full sets.
    sizes = families.groupBy("component").agg(F.count("*").alias("n"))
    cells = in_cells(families.join(sizes, "component"), "component")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        group = group.drop_duplicates(["cell", "id"]).sort_values(["cell", "id"])
        for _, cell in group.groupby("cell", sort=False):
            ids = cell["id"].to_numpy()
            texts = [t.encode() for t in cell["text"]]
            sets = []
            for part in chunks(texts):
                elements, first = shingles(texts[part], length)
                sets += np.split(elements, first[1:-1])
            label = linked(sets, percent)
            found.append(np.stack([ids, ids[label]])[:, label != np.arange(len(ids))])
        a, b = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
        return pd.DataFrame({"a": a, "b": b})

    # Always a merge join: the plan stays the same however many documents have copies.
    names = classes.select("id", "key", "text_hash")
    links = (narrow.join(cells.join(names, "id").hint("merge"), ["key", "text_hash"])
             .withColumn("task", task)
             .groupBy("task").applyInPandas(compare, "a long, b long"))
    components = connect(links, job).join(names.select(
        F.col("id").alias("component"), F.col("key").alias("first_key"),
        F.col("text_hash").alias("first_hash")), "component")
    named = classes.join(components, "id", "left").select(
        *same, F.coalesce("first_key", "key").alias("first_key"),
        F.coalesce("first_hash", "text_hash").alias("first_hash"))
    first = ((F.col("key") == F.coalesce("first_key", "key"))
             & (F.col("text_hash") == F.coalesce("first_hash", "text_hash")))
    return sketches.join(named, same, "left").select(
        F.col("key").alias(key), "text_hash", "n_shingles",
        F.coalesce("first_key", "key").alias("component_id"),
        F.when(F.col("key").isNotNull(), first).alias("kept"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with
    the smallest key; columns unchanged.  Rows that repeat its key and text stay
    one row, and rows without a key stay as they are."""
    kept = near_copies(docs, key, text).where("kept").select(
        F.col(key).alias("_key"), F.col("text_hash").alias("_kept_hash")).distinct()
    named = (docs.where(F.col(key).isNotNull()).withColumn("_hash", F.xxhash64(text))
             .dropDuplicates([key, "_hash"]))
    return (named.join(kept, (F.col(key) == F.col("_key")) & (F.col("_hash") == F.col("_kept_hash")),
                       "left_semi").drop("_hash")
            .unionAll(docs.where(F.col(key).isNull())))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 85% or more."""
    return near_copies(read_table(spark, folder, "documents"), percent=85).drop("text_hash")
