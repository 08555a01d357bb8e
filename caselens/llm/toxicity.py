"""Toxicity of texts by a small convolutional network.

Each word is the sum of hashed embeddings: one for itself and one for each of
its beginnings, so that unknown forms of a known word still count.  Filters of
several widths slide over the words, and each hands on its greatest response in
the whole text, however long.  The network is trained in numpy on a bounded
sample of labelled texts; scoring is one pass over all documents without a
shuffle.  A threshold for each language is calibrated on texts kept from
training.  The language is told from the text's own function words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.llm.rolling import chunks, mix, runs
from caselens.sources.tables import read_table

#: Rows of the embedding table (the last one is all zeros) and their length.
TABLE, LENGTH = 2 ** 18, 8
#: Bytes of a word's beginnings that have embeddings of their own.
BEGINNINGS = (4, 5, 6)
WIDTHS, FILTERS = (1, 2, 3), 6
GAP = max(WIDTHS) - 1
#: Standard errors at which a word's difference between the kinds counts in full.
SURE = 16
#: Texts of each kind without which nothing can be learnt.
FEWEST = 20

FUNCTION_WORDS = {
    "en": "the and of to in is that it for with was are this be on",
    "de": "der die das und ist nicht ein eine von mit auf den zu sich auch",
    "fr": "le les des et est une dans que qui pour pas sur du au avec",
    "es": "el los las y es una en que por con para del se un como",
}

_BYTES = np.arange(256)
_INSIDE = (_BYTES >= 128) | np.isin(_BYTES, np.frombuffer(b"abcdefghijklmnopqrstuvwxyz0123456789", np.uint8))
_VALUES = np.where(_INSIDE, mix(np.arange(1, 257, dtype=np.uint64)), np.uint64(0))


def _hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte of each word of letters and digits, its end, and its hashes:
    whole word first, then its beginnings (0 for shorter words)."""
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], _INSIDE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, stop = edges[::2], edges[1::2]
    values = _VALUES[data]
    columns = [runs(values, start, stop)]
    for n in BEGINNINGS:
        part = runs(values, start, np.minimum(start + n, stop)) * np.uint64(2 * n + 1)
        columns.append(np.where(stop - start >= n, part, np.uint64(0)))
    return start, stop, np.stack(columns, axis=1)


class Texts:
    """Words of several texts as rows of the embedding table.  Each text ends
    in ``blank`` words, so that filters see no word of the next."""

    def __init__(self, texts: list[str]):
        data = [t.lower().encode() for t in texts]
        start, _, hashes = _hashes(b" ".join(data) + b" ")
        begin = np.cumsum([0] + [len(d) + 1 for d in data])
        first = np.searchsorted(start, begin)
        count = np.diff(first)
        self.first = first[:-1] + GAP * np.arange(len(count))
        text = np.repeat(np.arange(len(count)), count)
        self.blank = ((first[1:] + GAP * np.arange(len(count)))[:, None] + np.arange(GAP)).ravel()
        self.rows = np.full((len(start) + GAP * len(count), hashes.shape[1]), TABLE - 1, np.int32)
        self.rows[np.arange(len(start)) + GAP * text] = np.where(
            hashes == 0, TABLE - 1, hashes % np.uint64(TABLE - 1))
        votes = np.zeros((len(count), len(FUNCTION_WORDS)))
        for i, words in enumerate(FUNCTION_WORDS.values()):
            known = np.sort(_hashes(words.encode())[2][:, 0])
            place = np.minimum(np.searchsorted(known, hashes[:, 0]), len(known) - 1)
            votes[:, i] = np.bincount(text, known[place] == hashes[:, 0], len(count))
        #: Number of the language with most function words; 0 for none.
        self.language = np.where(votes.any(axis=1), votes.argmax(axis=1) + 1, 0)


class Network:
    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        self.table = random.normal(0, 0.05, (TABLE, LENGTH)).astype(np.float32)
        self.table[-1] = 0
        self.filters = {w: random.normal(0, 0.1, (w, LENGTH, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.out = random.normal(0, 0.1, len(WIDTHS) * FILTERS)
        self.bias = np.zeros(1)
        self.thresholds = np.zeros(len(FUNCTION_WORDS) + 1)

    def start_from(self, parts: list[Texts], labels: list[np.ndarray]) -> None:
        """Let the first entry of each embedding say how surely its word stands
        more often in toxic texts, and a filter of each width look at it."""
        seen, total = np.zeros((2, TABLE)), np.zeros(2)
        for texts, toxic in zip(parts, labels):
            of = np.repeat(np.arange(len(toxic)), np.diff(np.append(texts.first, len(texts.rows))))
            once = np.unique((of[:, None] * TABLE + texts.rows).ravel())
            for kind in (0, 1):
                seen[kind] += np.bincount(once[toxic[once // TABLE] == kind] % TABLE, minlength=TABLE)
                total[kind] += (toxic == kind).sum()
        clean, bad = (seen + 0.5) / (total[:, None] + 1)
        spread = np.sqrt((seen.sum(axis=0) + 1) / (total.sum() + 2) * (1 / (total + 1)).sum())
        self.table[:, 0] = np.clip((bad - clean) / spread / SURE, -1, 1)
        self.table[seen.sum(axis=0) == 0] = 0  # unknown words say nothing
        self.table[-1] = 0
        for weights in self.filters.values():
            weights[:, 0, 0] = 1
        self.out[::FILTERS], self.bias[:] = 1, -2

    def _responses(self, texts: Texts) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        words = self.table[texts.rows[:, 0]]
        for column in texts.rows.T[1:]:
            words += self.table[column]
        found = {}
        for width, weights in self.filters.items():
            sums = words @ weights[0]
            for k in range(1, width):
                sums[:-k] += words[k:] @ weights[k]
            sums[texts.blank] = 0
            found[width] = sums
        return words, found

    def logits(self, texts: Texts) -> np.ndarray:
        _, found = self._responses(texts)
        best = np.concatenate([np.maximum.reduceat(r, texts.first) for r in found.values()], axis=1)
        return np.maximum(best, 0) @ self.out + self.bias

    def learn(self, texts: Texts, labels: np.ndarray, memory: dict, rate: float) -> None:
        """One step of gradient descent, with a rate of its own for each weight."""
        words, found = self._responses(texts)
        of = np.repeat(np.arange(len(labels)), np.diff(np.append(texts.first, len(words))))
        best = {w: np.maximum.reduceat(r, texts.first) for w, r in found.items()}
        pooled = np.maximum(np.concatenate(list(best.values()), axis=1), 0)
        error = (1 / (1 + np.exp(-(pooled @ self.out + self.bias))) - labels) / len(labels)
        back = np.split(error[:, None] * self.out * (pooled > 0), len(WIDTHS), axis=1)

        def step(name, weights, gradient, at=slice(None)):
            seen = memory.setdefault(name, np.full(weights.shape, 1e-8, np.float32))
            seen[at] += gradient ** 2
            weights[at] -= rate * gradient / np.sqrt(seen[at])

        rows, steps = [], []
        for (width, weights), part in zip(self.filters.items(), back):
            # Only the place of the greatest response learns.
            place, unit = np.nonzero(found[width] >= best[width][of])
            _, once = np.unique(of[place] * FILTERS + unit, return_index=True)
            place, unit = place[once], unit[once]
            size = part[of[place], unit]
            place, unit, size = place[size != 0], unit[size != 0], size[size != 0, None]
            gradient = np.zeros_like(weights)
            for k in range(width):
                at = np.minimum(place + k, len(words) - 1)
                np.add.at(gradient[k].T, unit, size * words[at])
                rows.append(texts.rows[at].ravel())
                steps.append(np.repeat(size * weights[k].T[unit], texts.rows.shape[1], axis=0))
            step(width, weights, gradient)
        step("out", self.out, error @ pooled)
        step("bias", self.bias, error.sum(keepdims=True))
        at, which = np.unique(np.concatenate(rows), return_inverse=True)
        gradient = np.zeros((len(at), LENGTH), np.float32)
        np.add.at(gradient, which, np.concatenate(steps))
        step("table", self.table, gradient, at)
        self.table[-1] = 0

    def scores(self, texts: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(texts) - self.thresholds[texts.language], -30, 30)))


def _threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """Halfway between what nine in ten toxic texts reach and what one in a
    hundred clean texts does; 0 without texts of both kinds."""
    if toxic.min(initial=1) == toxic.max(initial=0):
        return 0.0
    return float(np.quantile(logits[toxic == 1], 0.1) + np.quantile(logits[toxic == 0], 0.99)) / 2


def train(texts: list[str], toxic: np.ndarray, rounds: int = 4, batch: int = 64, seed: int = 5, rate: float = 0.02) -> Network:
    """A network for the labelled ``texts``, whose order is taken as random.
    Every fifth text calibrates the thresholds instead.  A language with few
    of either kind takes the threshold of all texts."""
    network, memory = Network(seed), {}
    held = np.arange(len(texts)) % 5 == 4
    order = np.flatnonzero(~held)
    cuts = [order[k:k + batch] for k in range(0, len(order), batch)]
    parts = [Texts([texts[i] for i in cut]) for cut in cuts]
    network.start_from(parts, [toxic[cut] for cut in cuts])
    for _ in range(rounds):
        for part, cut in zip(parts, cuts):
            network.learn(part, toxic[cut], memory, rate)
    some = np.flatnonzero(held)
    parts = [Texts([texts[i] for i in some[k:k + batch]]) for k in range(0, len(some), batch)]
    logits = np.concatenate([network.logits(p) for p in parts])
    language = np.concatenate([p.language for p in parts])
    for which in range(len(network.thresholds)):
        own = language == which
        if min(toxic[some][own].sum(), (1 - toxic[some][own]).sum()) < 5:
            own[:] = True
        network.thresholds[which] = _threshold(logits[own], toxic[some][own])
    return network


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        toxic: int = 2_000, clean: int = 4_000, longest: int = 40_000) -> Network | None:
    """Train on at most ``toxic`` and ``clean`` labelled texts of each kind,
    chosen by a hash of the key, none longer than ``longest`` characters.

    ``labels`` has ``key`` and ``toxic`` (0 or 1, or null for unknown).  Returns
    None with fewer than ``FEWEST`` texts of each kind.
    """
    known = labels.select(F.col("key").alias("_key"), F.col("toxic").cast("int").alias("_toxic"))
    chosen = [known.where(F.col("_toxic") == kind).orderBy(F.xxhash64("_key"), "_key").limit(n)
              for kind, n in ((1, toxic), (0, clean))]
    body = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text")).where(F.length("_text") <= longest)
    # Both limits bound what is broadcast.
    rows = body.join(F.broadcast(chosen[0].unionAll(chosen[1])), F.col("_id") == F.col("_key"))
    rows = rows.orderBy(F.xxhash64("_id"), "_text", "_toxic").limit(toxic + clean).select("_text", "_toxic").collect()
    kinds = np.array([r._toxic for r in rows], float)
    if min(kinds.sum(), (1 - kinds).sum()) < FEWEST:
        return None
    return train([r._text for r in rows], kinds)


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``score`` (0 to 1, higher for
    toxic texts) and ``toxic``, whether it is 0.5 or more.

    The score follows from the text alone.  Null and blank texts have no toxic
    words and score low.  With too few labels to learn from (see ``fit``) every
    score is 0.
    """
    network = fit(docs, labels, key, text)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            texts = [t if isinstance(t, str) else "" for t in rows["text"]]
            for part in chunks(texts):
                found = network.scores(Texts(texts[part])) if network else 0.0
                yield pd.DataFrame({"key": rows["key"].iloc[part], "score": found})

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return (rows.mapInPandas(score, f"key {dict(docs.dtypes)[key]}, score double")
            .select(F.col("key").alias(key), "score", (F.col("score") >= 0.5).alias("toxic")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; the
    rest, ``held_out``, measures how well it works."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out).select(F.col("doc_id").alias("key"), "toxic")
    return score_toxicity(read_table(spark, folder, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", F.col("toxic").cast("int").alias("predicted"))
