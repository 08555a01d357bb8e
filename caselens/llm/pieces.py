"""SentencePiece encoding and decoding with an Aho-Corasick Viterbi search.

An Aho-Corasick automaton over all pieces reads a text once.  At each position
its output links name every piece that ends there, and each relaxes the best
score of the text so far, if it may follow the piece before it.  The model
joins characters pair by pair, so two pieces may stand side by side only if
joining their characters anew gives the same two.  Walking back from the end
gives the model's own ids.  Characters that no piece covers fall back to byte
pieces, so every text survives the round trip.

No piece holds a blank after another character, so a text is encoded word by
word, each with the blanks ahead of it.  Most words are searched once per worker
process and then looked up.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caselens.sources.tables import read_table

BLANK = "▁"
#: Distinct words that a worker remembers, and the longest of them; frequent ones come early.
REMEMBERED = 500_000
LONGEST = 40
#: Pairs of pieces of which a worker remembers whether they fit together.
REMEMBERED_PAIRS = 500_000
#: Documents that a worker holds at once, with their ids.
BATCH = 500
#: Columns that take the place of the text.
ENCODED = ("n_tokens", "ids", "exact")


class Vocabulary(NamedTuple):
    """Pieces that may be chosen, with their score and id; ``data`` has the
    bytes that each id stands for, ``byte_ids`` the id of each single byte."""

    pieces: tuple[tuple[str, float, int], ...]
    data: tuple[bytes, ...]
    byte_ids: tuple[int, ...]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a model file with byte fallback.  Its size is fixed by the model,
    a few hundred kilobytes, so it travels with the functions."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, data, byte_ids = [], [], [0] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(piece[3:-1], 16)
            byte_ids[value] = i
            data.append(bytes([value]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            data.append(b"")
        else:
            if BLANK in piece.lstrip(BLANK):
                raise ValueError(f"piece {piece!r} spans words")
            pieces.append((piece, model.get_score(i), i))
            data.append(piece.replace(BLANK, " ").encode())
    return Vocabulary(tuple(pieces), tuple(data), tuple(byte_ids))


class Memory(dict):
    """Ids of the strings met so far, as bytes of 32-bit integers."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, text: str) -> bytes:
        ids = self.find(text)
        if len(self) < REMEMBERED and len(text) <= LONGEST:
            self[text] = ids
        return ids


class Encoder:
    """Encodes texts one by one.  ``words`` remembers whole words, ``parts`` the
    stretches of them that are searched on their own."""

    def __init__(self, vocabulary: Vocabulary):
        self.words, self.parts = Memory(self.word), Memory(lambda part: self.search(part).tobytes())
        self.byte_ids = vocabulary.byte_ids
        self.scores = {piece: score for piece, score, _ in vocabulary.pieces}
        self.names = dict.fromkeys(range(len(vocabulary.data)), "")
        self.edges: tuple[dict, dict] = {}, {}
        self.pairs: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, score, i in vocabulary.pieces:
            self.automaton.add_word(piece, (len(piece), score, i))
            self.names[i] = piece
        self.automaton.make_automaton()
        pieces = [piece for piece, _, _ in vocabulary.pieces]
        self.inside = {piece[k:k + 2].replace(BLANK, " ") for piece in pieces for k in range(len(piece) - 1)}
        known = " " + "".join(re.escape(p) for p in pieces if len(p) == 1 and p != BLANK)
        self.odd = re.compile(f"([^{known}])")

    def joined(self, text: str, fewest: int = 1) -> list[str]:
        """Join characters pair by pair, until ``fewest`` parts are left or none
        fit: always the two neighbours that form the piece of the highest score,
        the first of equal ones."""
        parts = list(text)
        while True:
            if len(parts) <= fewest:
                return parts
            pairs = [self.scores.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((score for score in pairs if score is not None), default=None)
            if best is None:
                return parts
            k = pairs.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def edge(self, piece: str, right: bool) -> list[tuple[str, float]]:
        """What stands at an end of a piece while its characters are joined:
        one character first, the whole piece last, each with the score at which
        it is joined on."""
        known = self.edges[right].get(piece)
        if known is None:
            found = [piece]
            while len(found[-1]) > 1:
                # The last two parts before the piece was whole.
                parts = self.joined(found[-1], 2)
                found.append(parts[-1] if right else parts[0])
            found.reverse()
            known = self.edges[right][piece] = list(zip(
                found, [self.scores[p] for p in found[1:]] + [float("-inf")]))
        return known

    def may_follow(self, first: str, second: str) -> bool:
        """Whether the two pieces stay two when their characters are joined
        anew: nothing at their seam is joined across it before both are whole."""
        left, right, scores = self.edge(first, True), self.edge(second, False), self.scores
        i = j = 0
        while True:
            (a, a_next), (b, b_next) = left[i], right[j]
            across = scores.get(a + b)
            if across is not None and across > a_next and across >= b_next:
                return False
            if a_next == b_next == float("-inf"):
                return True
            if a_next >= b_next:
                i += 1
            else:
                j += 1

    def search(self, text: str) -> array:
        """The ids of the segmentation of ``text`` with the highest total
        score among those whose pieces may follow each other.  Every character
        of it is a piece."""
        n, names, pairs = len(text), self.names, self.pairs
        best, last = [0.0] + [float("-inf")] * n, [0] * (n + 1)
        for stop, (length, score, i) in self.automaton.iter(text.replace(" ", BLANK)):
            stop += 1
            start = stop - length
            total = best[start] + score
            if total > best[stop]:
                if start:
                    pair = last[start] << 32 | i
                    fits = pairs.get(pair)
                    if fits is None:
                        fits = self.may_follow(names[last[start]], names[i])
                        if len(pairs) < REMEMBERED_PAIRS:
                            pairs[pair] = fits
                    if not fits:
                        continue
                best[stop], last[stop] = total, i
        ids = array("i")
        while n:
            ids.append(last[n])
            n -= len(names[last[n]])
        ids.reverse()
        return ids

    def word(self, word: str) -> bytes:
        """The ids of a word with a blank ahead of it.  Characters without a
        piece, and a BLANK of the text's own, become bytes.  The rest is cut
        where no piece holds both neighbours, such as a letter and a full stop."""
        found, inside = [], self.inside
        for k, run in enumerate(self.odd.split(" " + word)):
            if k % 2:
                found.append(array("i", [self.byte_ids[b] for b in run.encode()]).tobytes())
            elif run:
                start = 0
                for stop in range(1, len(run)):
                    if run[stop - 1:stop + 1] not in inside:
                        found.append(self.parts[run[start:stop]])
                        start = stop
                found.append(self.parts[run[start:]])
        return b"".join(found)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text.  A blank is put ahead of it, as the vocabulary
        expects; an empty text has no ids."""
        if not text:
            return np.array([], dtype=np.int32)
        # The first blank ahead of a word goes without saying, others are part of it.
        alone = "  " not in text and text[0] != " " and text[-1] != " "
        words = text.split(" ") if alone else re.findall("(?s) ( *[^ ]*)", " " + text)
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype=np.int32)


@lru_cache(maxsize=1)
def encoder(vocabulary: Vocabulary) -> Encoder:
    """The worker's encoder, kept from task to task."""
    return Encoder(vocabulary)


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of piece ids.  Bytes that are no valid text become replacement
    characters."""
    data = b"".join(map(vocabulary.data.__getitem__, ids.tolist()))
    return data.decode(errors="replace").removeprefix(" ")


def decode_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of piece ids; null for null."""
    @F.pandas_udf(T.StringType())
    def texts(rows: pd.Series) -> pd.Series:
        return rows.map(lambda row: decode(row, vocabulary), na_action="ignore")
    return texts(ids)


def encode_documents(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` (0 for null), ``ids`` and ``exact`` (whether
    decoding the ids gives back the text) in place of the text.  The last two
    are null for null.  Other columns of these names get ``_in`` added to them.
    """
    vocabulary, names = load_vocabulary(model), {}
    for name in docs.columns:
        if name != text:
            new = name
            while new in ENCODED or (new != name and new in docs.columns):
                new += "_in"
            names[name] = new
    rows = docs.select(*[F.col(f"`{name}`").alias(new) for name, new in names.items()], F.col(text).alias("n_tokens"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Looked up once a task: comparing vocabularies takes milliseconds.
        coder = encoder(vocabulary)
        for batch in batches:
            # Texts are long and have many ids, so few are held at once.
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                texts = part.column(len(names)).to_pylist()
                ids = [None if t is None else coder.encode(t) for t in texts]
                exact = [None if t is None else decode(i, vocabulary) == t for t, i in zip(texts, ids)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array([0 if i is None else len(i) for i in ids], pa.int32()),
                     pa.array(ids, pa.list_(pa.int32())), pa.array(exact, pa.bool_())],
                    names=[*names.values(), *ENCODED])

    schema = T.StructType(rows.schema.fields[:-1] + [
        T.StructField(name, kind) for name, kind in zip(
            ENCODED, (T.IntegerType(), T.ArrayType(T.IntegerType()), T.BooleanType()))])
    return rows.mapInArrow(encode, schema)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding gives back its text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_documents(docs, default_model())
