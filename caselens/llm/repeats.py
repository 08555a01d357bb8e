"""Removal of passages that an earlier document already holds.

A passage is a run of at least ``window`` words.  Any such run contains one
whole block of half that length among the blocks cut from its document at
fixed places, so these non-overlapping blocks are the index and every rolling
window of the same length probes it.  Around each hit, the runs of ``window``
words are compared across all documents, which extends the hit to the longest
exact repeat.

Work is dealt twice: documents into shards that fit a task, and hashes into
buckets.  A shard sends each bucket its distinct hashes once, packed, however
often it holds them; so a passage that a third of the corpus shares costs one
entry per shard.  A bucket answers each shard with the hashes that matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.llm.common import shuffle_partitions
from caselens.llm.rolling import Words, chunks
from caselens.sources.tables import read_table

#: Characters of text in a shard, about.
SHARD = 8_000_000
LAST = 2 ** 63 - 1

PACK = "bucket int, shard int, hashes binary, marks binary"


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash: its highest bits, scaled."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _pack(numbers: np.ndarray) -> bytes:
    """Ascending numbers as differences, bytes of equal weight together, which
    makes most of them zeros that the shuffle's compression removes."""
    steps = np.diff(numbers, prepend=numbers.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, steps.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(kind).ravel(), dtype=kind)


def _packs(shard: int, hashes: np.ndarray, marks: np.ndarray, buckets: int) -> pd.DataFrame:
    """One row per bucket with its part of the ascending ``hashes``."""
    edges = np.searchsorted(_bucket(hashes, buckets), np.arange(buckets + 1))
    rows = [(b, shard, _pack(hashes[i:j]), marks[i:j].tobytes())
            for b, (i, j) in enumerate(zip(edges, edges[1:])) if i < j]
    return pd.DataFrame(rows, columns=["bucket", "shard", "hashes", "marks"])


def _texts(docs: pd.DataFrame) -> list[bytes]:
    return [t.encode() if isinstance(t, str) else b"" for t in docs["text"]]


def _answers(packs: pd.DataFrame, mark: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All hashes of a bucket in order, with their marks and shards."""
    parts = [_unpack(h, np.uint64) for h in packs["hashes"]]
    hashes = np.concatenate(parts)
    marks = np.concatenate([np.frombuffer(m, mark) for m in packs["marks"]])
    shards = np.repeat(packs["shard"].to_numpy(), [len(p) for p in parts])
    order = np.lexsort((marks, hashes))
    return hashes[order], marks[order], shards[order]


def _reply(hashes: np.ndarray, shards: np.ndarray) -> pd.DataFrame:
    """One row per shard with its ascending hashes."""
    order = np.argsort(shards, kind="stable")
    hashes, shards = hashes[order], shards[order]
    names, starts = np.unique(shards, return_index=True)
    return pd.DataFrame({"shard": names, "hashes": [
        _pack(part) for part in np.split(hashes, starts[1:])] if len(names) else []})


def _known(replies: pd.DataFrame) -> np.ndarray:
    return np.unique(np.concatenate(
        [np.empty(0, np.uint64), *(_unpack(h, np.uint64) for h in replies["hashes"])]))


def _is_in(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def _merge(hashes: np.ndarray, marks: np.ndarray, combine: np.ufunc) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, with the marks of equal ones combined."""
    order = np.argsort(hashes, kind="stable")
    hashes, marks = hashes[order], marks[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)])
    return hashes[starts], combine.reduceat(marks, starts) if len(starts) else marks


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   window: int = 50, kept_text: bool = False) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words of its
    document that also stand in a document with a smaller key.

    Returns ``key``, ``n_words``, ``n_removed`` and ``kept_sha256``, the digest
    of the kept words joined by single blanks, or with ``kept_text`` that text
    itself as ``kept``.  ``key`` is an integer column; a null key counts as the
    largest.  A null text has no words.  Rows with the same key don't count as
    repeats of each other.  Windows are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    block = window // 2
    size = docs.agg(F.sum(F.length(text))).first()[0] or 0
    parts = max(shuffle_partitions(spark), size // SHARD + 1)
    dealt = docs.select(
        F.col(key).alias("key"), F.coalesce(F.col(key).cast("long"), F.lit(LAST)).alias("order"),
        F.col(text).alias("text"),
        F.pmod(F.xxhash64(key, F.length(text)), F.lit(parts)).cast("int").alias("shard"))

    def windows(docs: pd.DataFrame, length: int) -> Iterator[tuple[slice, Words, np.ndarray]]:
        texts = _texts(docs)
        for part in chunks(texts):
            words = Words(texts[part])
            yield part, words, words.windows(length)

    def probe(group: tuple, docs: pd.DataFrame) -> pd.DataFrame:
        """Every rolling window; mark 1: stands at a block, 2: stands twice."""
        hashes, marks = [np.empty(0, np.uint64)], [np.empty(0, np.uint8)]
        for _, words, found in windows(docs, block):
            text = words.text_of(len(found))
            anchor = (np.arange(len(found)) - words.first[text]) % block == 0
            whole = words.whole(block)
            # The upper 40 bits are enough here, since hits are compared again.
            hashes.append(found[whole] & ~np.uint64(0xFFFFFF))
            marks.append(anchor[whole].astype(np.uint8))
        hashes, marks = np.concatenate(hashes), np.concatenate(marks)
        distinct, any_anchor = _merge(hashes, marks, np.bitwise_or)
        _, times = _merge(hashes, np.ones(len(hashes), np.int64), np.add)
        return _packs(group[0], distinct,
                      any_anchor | (times > 1).astype(np.uint8) << np.uint8(1), parts)

    def hit(packs: pd.DataFrame) -> pd.DataFrame:
        """Hashes that stand at a block and somewhere else as well."""
        hashes, marks, shards = _answers(packs, np.uint8)
        starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        times = np.diff(np.append(starts, len(hashes)))
        marks = np.bitwise_or.reduceat(marks, starts)
        good = np.repeat((marks & 1 > 0) & ((marks & 2 > 0) | (times > 1)), times)
        return _reply(hashes[good], shards[good])

    def extend(group: tuple, docs: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        """Runs of ``window`` words around each hit, with their first document."""
        known = _known(replies)
        order = docs["order"].to_numpy()
        hashes, first = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for part, words, found in windows(docs, block):
            hits = np.concatenate([[0], np.cumsum(_is_in(found & ~np.uint64(0xFFFFFF), known))])
            runs = words.windows(window)
            at = np.arange(len(runs))
            near = words.whole(window) & (hits[at + window - block + 1] > hits[at])
            hashes.append(runs[near])
            first.append(order[part][words.text_of(len(runs))[near]])
        return _packs(group[0], *_merge(np.concatenate(hashes), np.concatenate(first), np.minimum),
                      parts)

    def repeat(packs: pd.DataFrame) -> pd.DataFrame:
        """Runs that another shard holds in a smaller document."""
        hashes, first, shards = _answers(packs, np.int64)
        starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        least = np.repeat(first[starts], np.diff(np.append(starts, len(hashes))))
        return _reply(hashes[first > least], shards[first > least])

    def remove(group: tuple, docs: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        known = _known(replies)
        order, rows = docs["order"].to_numpy(), []
        parts = [(part, words, runs, words.whole(window)) for part, words, runs in windows(docs, window)]
        of = [order[part][words.text_of(len(runs))] for part, words, runs, _ in parts]
        hashes, first = _merge(
            np.concatenate([np.empty(0, np.uint64), *(r[w] for _, _, r, w in parts)]),
            np.concatenate([np.empty(0, np.int64), *(o[w] for o, (_, _, _, w) in zip(of, parts))]),
            np.minimum)
        texts = _texts(docs)
        for (part, words, runs, whole), owner in zip(parts, of):
            gone = _is_in(runs, known)
            if len(hashes):
                place = np.minimum(np.searchsorted(hashes, runs), len(hashes) - 1)
                gone |= first[place] < owner
            starts = np.flatnonzero(gone & whole)
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + window, -1)
            covered = np.cumsum(change)[:-1] > 0
            for i, body in enumerate(texts[part]):
                a, b = words.first[i], words.first[i + 1]
                kept, drop = body.split(), covered[a:b]
                if drop.any():
                    kept = [w for w, d in zip(kept, drop.tolist()) if not d]
                rows.append((b - a, int(drop.sum()), b" ".join(kept)))
        out = pd.DataFrame({"key": docs["key"], "n_words": [r[0] for r in rows],
                            "n_removed": [r[1] for r in rows]})
        out["kept"] = [r[2].decode() if kept_text else hashlib.sha256(r[2]).hexdigest() for r in rows]
        return out

    shards = dealt.groupBy("shard")
    reply = "shard int, hashes binary"
    hits = shards.applyInPandas(probe, PACK).groupBy("bucket").applyInPandas(hit, reply)
    runs = shards.cogroup(hits.groupBy("shard")).applyInPandas(extend, PACK)
    repeats = runs.groupBy("bucket").applyInPandas(repeat, reply)
    result = shards.cogroup(repeats.groupBy("shard")).applyInPandas(
        remove, f"key {dict(docs.dtypes)[key]}, n_words long, n_removed long, kept string")
    return result.withColumnsRenamed({"key": key} if kept_text else {"key": key, "kept": "kept_sha256"})


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that are left once passages of 50 words or more
    that an earlier document holds are removed."""
    return remove_repeats(read_table(spark, folder, "documents"))
