"""Periodic runs of words: passages that repeat themselves several times in a row.

Texts are compressed by Re-Pair: pairs of neighbouring symbols that occur more
than once become new symbols, the most frequent first, until no pair repeats;
what is left of each document is then joined in twos.  So every text is a tree,
and a passage that stands in many places is one symbol.  Each run lies whole in
one smallest subtree, whose two halves meet inside the run.  It is therefore
enough to look once for runs across the middle of each symbol, and to carry
them to all places where the symbol stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.llm.rolling import Words, chunks

#: A run has at least so many words, and its period at least so many times.
LEAST, TIMES = 24, 3
#: Such a run has half of its words or more on one side of any place inside,
#: where at least this many words repeat at the distance of the period.
SEED = 4

_BASE = np.uint64(0xD6E8FEB86659FD93)


def _ramps(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... for each length, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


class Places:
    """The words of several texts, to be compared at a distance."""

    def __init__(self, words: Words):
        n = len(words.hashes)
        self.words, self.seeds = words.hashes, words.windows(SEED)
        self.head = np.zeros(n + 1, bool)
        self.head[words.first] = True
        self.powers = np.full(n + 1, _BASE)
        self.powers[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.words * self.powers[:n], out=self.sums[1:])

    def _reach(self, at: np.ndarray, period: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
        """How many words from ``at`` on, or ahead of it, equal those ``period``
        later; ``room`` at most.  The possible range halves each time."""
        low, high, sums = np.zeros_like(room), room, self.sums
        while (low < high).any():
            half = (low + high + 1) // 2
            a, b = (at - half, at) if back else (at, at + half)
            same = (sums[b] - sums[a]) * self.powers[period] == sums[b + period] - sums[a + period]
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low

    def runs_across(self, start: np.ndarray, middle: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Runs over the ``middle`` of each stretch, as far as they lie in it.
        Columns: number of the stretch, start, stop, period."""
        found = [np.empty((4, 0), np.int64)]
        for right in (True, False):
            side = stop - middle if right else middle - start
            periods = np.maximum(np.minimum(side * 2 // 3, side - SEED), 0)
            which, period = np.repeat(np.arange(len(side)), periods), _ramps(periods) + 1
            seed = middle[which] if right else middle[which] - SEED - period
            alike = self.seeds[seed] == self.seeds[seed + period]
            which, period = which[alike], period[alike]
            at = middle[which] if right else middle[which] - period
            begin = at - self._reach(at, period, at - start[which], back=True)
            end = at + period + self._reach(at, period, stop[which] - at - period, back=False)
            good = end - begin >= np.maximum(LEAST, TIMES * period)
            found.append(np.stack([which, begin, end, period])[:, good])
        return np.concatenate(found, axis=1)

    def unbroken(self, runs: np.ndarray) -> np.ndarray:
        """Each run (start, stop, period) that no neighbouring word extends,
        once and with its smallest period."""
        start, stop, period = runs
        n = len(self.words)
        before = ~self.head[start] & (self.words[start - 1] == self.words[start - 1 + period])
        after = ~self.head[stop] & (self.words[np.minimum(stop, n - 1)] == self.words[stop - period])
        runs = runs[:, ~before & ~after]
        runs = runs[:, np.lexsort(runs[::-1])]
        return runs[:, np.append(True, (runs[:2, 1:] != runs[:2, :-1]).any(axis=0))[:runs.shape[1]]]


def _choose(pair: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Which neighbouring pairs are joined: those more frequent than the pairs
    they overlap.  ``pair`` numbers the pairs, ``count`` is 0 where none may be."""
    rank = np.where(count > 0, count * (pair.max(initial=0) + 2) + pair + 1, 0)
    # A repeated symbol (aaaa) is joined in twos from its first place on.
    at = np.arange(len(rank))
    again = np.append(False, rank[1:] == rank[:-1])[:len(rank)]
    odd = (at - np.maximum.accumulate(np.where(again, 0, at))) % 2 == 1
    rank = np.where(odd, 0, rank)
    around = np.concatenate([[0], rank, [0]])
    return np.flatnonzero((rank > around[:-2]) & (rank > around[2:]))


def find_runs(words: Words) -> np.ndarray:
    """All periodic runs of several texts, in order.  Columns: start, stop
    (counted over all texts) and period."""
    places = Places(words)
    n = len(places.words)
    _, symbols = np.unique(places.words, return_inverse=True)
    at = np.arange(n + 1)                      # first word of each symbol, and the end
    names = int(symbols.max(initial=0)) + 1
    live = np.ones(n, bool)                    # the pair from this symbol on may repeat
    found = [np.empty((3, 0), np.int64)]
    repeats = True
    while True:
        inner = np.append(~places.head[at[1:-1]], False)[:len(symbols)]
        count, pair = np.zeros(len(symbols), np.int64), np.zeros(len(symbols), np.int64)
        if repeats:
            some = np.flatnonzero(live & inner)
            _, pair[some], times = np.unique(symbols[some] << 32 | symbols[some + 1],
                                             return_inverse=True, return_counts=True)
            live[some] = times[pair[some]] > 1
            count[some] = np.where(live[some], times[pair[some]], 0)
            chosen = _choose(pair, count)
            repeats = len(chosen) > 0
        if not repeats:
            heads = np.maximum.accumulate(np.where(places.head[at[:-1]], np.arange(len(symbols)), 0))
            chosen = np.flatnonzero(inner & ((np.arange(len(symbols)) - heads) % 2 == 0))
            if not len(chosen):
                break
            pair[chosen] = np.arange(len(chosen))
        _, first, name = np.unique(pair[chosen], return_index=True, return_inverse=True)
        start = at[chosen]

        rule = chosen[first]
        rule = rule[at[rule + 2] - at[rule] >= LEAST]
        if len(rule):
            which, *runs = places.runs_across(at[rule], at[rule + 1], at[rule + 2])
            # Carry the runs of each new symbol to all its places.
            order = np.argsort(name, kind="stable")
            of = name[np.searchsorted(chosen, rule)][which]
            begin, end = np.searchsorted(name[order], of), np.searchsorted(name[order], of, "right")
            copy = np.repeat(np.arange(len(of)), end - begin)
            shift = start[order[begin[copy] + _ramps(end - begin)]] - at[rule][which[copy]]
            found.append(places.unbroken(np.stack(
                [runs[0][copy] + shift, runs[1][copy] + shift, runs[2][copy]])))

        symbols[chosen] = names + name
        names += len(first)
        live[chosen] = True
        live[chosen[chosen > 0] - 1] = True
        keep = np.ones(len(symbols), bool)
        keep[chosen + 1] = False
        symbols, live, at = symbols[keep], live[keep], at[np.append(keep, True)]
    return places.unbroken(np.concatenate(found, axis=1))


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The text without those words of each run that follow its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[0] + runs[2], 1)
    np.add.at(change, runs[1], -1)
    return b" ".join([w for w, d in zip(words, np.cumsum(change).tolist()) if not d])


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in batches:
        texts = [t.encode() if isinstance(t, str) else b"" for t in docs["text"]]
        for part in chunks(texts):
            words = Words(texts[part])
            runs = find_runs(words)
            edges = np.searchsorted(runs[0], words.first)
            rows = []
            for i, text in enumerate(texts[part]):
                own = runs[:, edges[i]:edges[i + 1]] - [[words.first[i]], [words.first[i]], [0]]
                kept = _collapse(text.split(), own) if own.size else b" ".join(text.split())
                rows.append(([{"start": s, "length": e - s, "period": p} for s, e, p in own.T.tolist()],
                             kept.decode()))
            yield pd.DataFrame({"key": docs["key"].iloc[part], "runs": [r[0] for r in rows],
                                "collapsed": [r[1] for r in rows]})


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Runs of at least 24 words whose period occurs at least three times.

    Words are parted by white space and compared unchanged, by 64-bit hashes.
    One row per row of ``docs``: ``key``, ``runs`` (start, length and smallest
    period in words, by start, then period) and ``collapsed``, the words joined
    by single blanks, without those that repeat the first period of a run.  A
    null or blank text has no runs and an empty ``collapsed``.  Rows are handled
    one by one, so repeated and null keys stay as they are.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = dict(docs.dtypes)[key]
    return rows.mapInPandas(_search, f"key {kind}, runs array<struct<start:long,length:long,period:long>>, "
                            "collapsed string").withColumnRenamed("key", key)


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of runs, the one with the most repetitions (its
    ``exponent_milli`` is a thousand times their number, rounded down), and
    digests of all runs and of the collapsed text.  Ties go to the smaller
    start, then period."""
    ranked = F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"),
        (-r["period"]).alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")),
        F.lit("\n")))
    best = F.col("best")
    return (periodic_runs(docs, key, text).withColumn("best", F.array_max(ranked))
            .select(key, F.size("runs").cast("long").alias("n_runs"), (-best["start"]).alias("start"),
                    best["length"].alias("length"), (-best["period"]).alias("period"),
                    F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
