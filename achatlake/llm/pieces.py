"""Encode texts with a SentencePiece BPE model in time linear in their length, and decode them."""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Sequence
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from achatlake.llm.memory import Memory
from achatlake.llm.staging import send_package

SPACE = "▁"
# Longest words that a task remembers.
REMEMBERED_LENGTH = 40


class PieceCodec:
    """Token ids of texts, and texts of token ids, for a BPE model with byte fallback.

    The BPE encoding of a prefix ends in exactly one token, whatever follows. That token is the piece that
    ends there and goes with the last token of the prefix before it, where two tokens go together if BPE
    keeps both when it encodes their joined text. So a table of each prefix's last token is filled from
    left to right with the pieces an automaton finds, and the ids are read off from the end.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = library.vocab_size()
        self.begin, self.end = library.bos_id(), library.eos_id()
        names = [library.id_to_piece(i) for i in range(n)]
        special = {i for i in range(n) if library.is_control(i) or library.is_unknown(i)}
        raw = {int(names[i][3:5], 16): i for i in range(n) if library.is_byte(i)}
        self.bytes = [raw.get(b) for b in range(256)]
        self.ids = {names[i]: i for i in range(n) if i not in special and not library.is_byte(i)}
        self.rank = {p: -library.get_score(i) for p, i in self.ids.items()}
        if None in self.bytes or any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids):
            raise ValueError("needs byte fallback, and pieces that neither span words nor hold line breaks")
        probe = " Aﬁ  é\t① "
        if library.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError("models that normalise texts are not supported")
        self.names = names
        self.surface = [b"" if i in special else names[i].replace(SPACE, " ").encode() for i in range(n)]
        for byte, i in raw.items():
            self.surface[i] = bytes([byte])
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.steps = Memory(self._steps_of)
        self.together = Memory(self._goes_after)
        self.words = Memory(lambda word: array("I", self._encode_word(word.replace(" ", SPACE))).tobytes(),
                             lambda word: len(word) <= REMEMBERED_LENGTH)

    def encode(self, text: str) -> bytes:
        """Ids with begin and end marks, each as a little-endian unsigned 32-bit integer."""
        # Pieces never span a line break or the start of a word, so words are encoded one by one.
        units = _UNITS.findall(" " + text.replace(SPACE, " ")) if text else ()
        marks = array("I", [self.begin]).tobytes(), array("I", [self.end]).tobytes()
        return b"".join((marks[0], *map(self.words.__getitem__, units), marks[1]))

    def decode(self, ids: bytes) -> str:
        """Text of ids as :meth:`encode` returns them, without the space that encoding put in front."""
        text = b"".join(map(self.surface.__getitem__, memoryview(ids).cast("I")))
        return text.removeprefix(b" ").decode("utf-8", "replace")

    def _encode_word(self, word: str) -> list[int]:
        last = [0] * (len(word) + 1)  # of each prefix; 0 at the start and after characters that no piece has
        together = self.together
        found = 0
        for end, (length, piece) in self.automaton.iter(word):  # by end, longest first
            end += 1
            if end != found and together[last[end - length] << 32 | piece]:
                last[end] = piece
                found = end
        ids: list[int] = []
        end = len(word)
        while end:
            if piece := last[end]:
                ids.append(piece)
                end -= len(self.names[piece])
            else:  # its bytes, which merge with nothing
                end -= 1
                ids += [self.bytes[b] for b in reversed(word[end].encode())]
        return ids[::-1]

    def _goes_after(self, pair: int) -> bool:
        """Whether BPE keeps both tokens apart and whole. A first token only has to stay whole.

        BPE builds the two side by side, always taking the best step of either, until both are whole or
        their neighbouring parts make a better step.
        """
        before, piece = self.steps[pair >> 32] if pair >> 32 else _NOTHING, self.steps[pair & 0xFFFFFFFF]
        if not before or not piece:
            return False
        lasts, firsts = before[1], piece[0]
        i = j = 0
        while True:
            (last, left), (first, right) = lasts[i], firsts[j]
            across = self.rank.get(last + first, math.inf) if last else math.inf
            if across < left and across <= right:  # of equal steps, the leftmost comes first
                return False
            if left == right == math.inf:
                return True
            if left <= right:
                i += 1
            else:
                j += 1

    def _steps_of(self, piece: int) -> tuple[list, list] | None:
        """The first and the last part of a piece while BPE builds it, each with the rank of the next step.

        None for a piece whose text BPE encodes otherwise.
        """
        parts = list(self.names[piece])
        firsts, lasts = [], []
        while True:
            rank, i = min(((self.rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                           if a + b in self.rank), default=(math.inf, 0))
            firsts.append((parts[0], rank))
            lasts.append((parts[-1], rank))
            if rank == math.inf:
                return (firsts, lasts) if len(parts) == 1 else None
            parts[i:i + 2] = [parts[i] + parts[i + 1]]


_NOTHING = ([("", math.inf)], [("", math.inf)])
_UNITS = re.compile(" +[^ \n]*|[^ \n]+|\n")


@lru_cache(maxsize=1)
def _codec(name: str) -> PieceCodec:
    with open(SparkFiles.get(name), "rb") as file:
        return PieceCodec(file.read())


def encode_texts(docs: DataFrame, model: str, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id`` and ``ids`` of each text, as packed little-endian 32-bit integers with begin and end marks.

    ``model`` is the path of a SentencePiece BPE model on the driver; executors get a copy. Null texts are
    empty: only the marks. Repeated rows are encoded each; of the other columns, those in
    ``keep`` stay.
    """
    send_package(docs)
    docs.sparkSession.sparkContext.addFile(model)
    name = os.path.basename(model)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        codec = _codec(name)
        return pd.Series([codec.encode(t or "") for t in texts], dtype=object)

    return docs.select("doc_id", *keep, encode("text").alias("ids"))


def decode_ids(tokens: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``. Keeps all columns."""
    send_package(tokens)
    tokens.sparkSession.sparkContext.addFile(model)
    name = os.path.basename(model)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        codec = _codec(name)
        return pd.Series([codec.decode(i) for i in ids], dtype=object)

    return tokens.withColumn("decoded", decode("ids"))


def token_digests(docs: DataFrame, model: str) -> DataFrame:
    """Token count of each document, with SHA-256 digests of its ids and of the text decoded from them."""
    return decode_ids(encode_texts(docs, model), model).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
