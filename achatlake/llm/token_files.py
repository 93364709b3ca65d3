"""Files of token ids, each id in as few bits as the vocabulary needs.

A file is a row of blocks. A block holds whole documents: their number, their doc_ids and lengths, then the ids
of all of them, packed without gaps. The index has a row for each block, with its file, byte offset and the place
of its first id in the corpus, so any document or stretch of ids is found by reading one or two blocks.
"""

from __future__ import annotations

import os
import posixpath
import struct
import uuid
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from achatlake.llm.staging import running_totals, send_package, stored

# Ids after which a block ends. The document that reaches the number is still part of it.
BLOCK_IDS = 1 << 16
# Packed bytes that one task reads back.
TASK_BYTES = 16 << 20
# Texts encoded together.
TEXTS = 100
# Words whose ids a task remembers.
REMEMBERED_WORDS = 400_000
# Marks that a tokenizer splits off the end of a word.
PUNCTUATION = b".,;:!?"
# UTF-8 bytes of the letters from A to ÿ.
_LETTER_BYTES = b"".join(sorted({bytes([b]) for c in map(chr, range(0x100)) if c.isalpha() and c not in "ªµº"
                                 for b in c.encode()}))
# Number of documents, then ids, at the start of a block.
_HEAD = struct.Struct("<QQ")
_INDEX = "part long, nth long, file string, offset long, n_bytes long, n_docs long, n_ids long"


def bits_for(vocabulary: int) -> int:
    """Fewest bits that tell all ids below ``vocabulary`` apart."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive ``bits``-bit numbers, lowest bit first. Eight ids take ``bits`` bytes."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"an id needs more than {bits} bits")
    eights = np.zeros((-(-len(ids) // 8), 8), dtype=np.uint64)
    eights.reshape(-1)[:len(ids)] = ids
    packed = np.zeros((len(eights), bits), dtype=np.uint8)
    for i in range(8):
        first, shift = divmod(i * bits, 8)
        moved = eights[:, i] << np.uint64(shift)
        for byte in range(first, (i * bits + bits - 1) // 8 + 1):
            packed[:, byte] |= (moved >> np.uint64(8 * (byte - first))).astype(np.uint8)
    return packed.tobytes()


def unpack(packed: bytes, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids that :func:`pack` packed."""
    groups = np.frombuffer(packed, dtype=np.uint8).reshape(-1, bits)
    eights = np.zeros((len(groups), 8), dtype=np.uint32)
    for i in range(8):
        first, shift = divmod(i * bits, 8)
        whole = np.zeros(len(groups), dtype=np.uint64)
        for byte in range(first, (i * bits + bits - 1) // 8 + 1):
            whole |= groups[:, byte].astype(np.uint64) << np.uint64(8 * (byte - first))
        eights[:, i] = (whole >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return eights.reshape(-1)[:n]


class WordEncoder:
    """Ids of texts by a byte-level tokenizer that drops white space and so never joins two words.

    A word's ids are then the same wherever it stands, and are worked out once for as long as a task
    remembers them. Most words are letters of Western Europe with closing punctuation. The tokenizer takes
    these apart and puts letters in lower case, so the letters can go straight to its model, spelled as it
    spells them.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.spelling = {ord(c): "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(c))
                         for c in map(chr, range(0x100)) if c.isalpha()}
        if self._ids(["a a", " a\n", "AbÉß,;"]) != [self._ids(["a"])[0] * 2, self._ids(["a"])[0],
                                                   self._letters("abéß") + self._ids([",;"])[0]]:
            raise ValueError("needs a tokenizer that drops white space and case, and splits off punctuation")

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _letters(self, word: str) -> bytes:
        return array("I", [t.id for t in self.tokenizer.model.tokenize(word.translate(self.spelling))]).tobytes()

    def _learn(self, words: set[bytes]) -> None:
        """Remember the ids of words. When there are too many, those not met since the last time go."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.older = {}, self.known
        known, older, others = self.known, self.older, []
        for word in words.difference(known):
            ids = older.get(word)
            if ids is None:
                start = word.rstrip(PUNCTUATION)
                letters = "" if start.translate(None, _LETTER_BYTES) else start.decode()
                if not letters.isalpha():
                    others.append(word)
                    continue
                plain = letters.lower()
                name = plain.encode()
                ids = known.get(name) or older.get(name) or self._letters(plain)
                known[name] = ids
                marks = word[len(start):]
                if marks:
                    if marks not in known:
                        known[marks] = self._ids([marks.decode()])[0]
                    ids += known[marks]
            known[word] = ids
        known.update(zip(others, self._ids([w.decode() for w in others])))

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text as packed little-endian 32-bit integers."""
        split = [t.encode().split() for t in texts]  # for bytes, at ASCII white space only
        self._learn(set(chain.from_iterable(split)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _encoder(name: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordEncoder(SparkFiles.get(name))


def vocabulary_size(tokenizer: str, end_id: int) -> int:
    """One more than the largest id of a tokenizer file or the end id."""
    return max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the token ids of all documents under ``folder``, in ascending order of the long ``doc_id``.

    ``tokenizer`` is the path of a tokenizer file on the driver; executors get a copy. ``end_id`` follows each
    document, and is all that null and empty texts have. Rows without a doc_id come last, and rows with the same
    one are in order of a hash of their texts. Files carry unique names and the index lists only those of
    finished tasks, so a task that runs twice leaves an unused file and no wrong entry. An empty table gives an
    empty index, and other columns are ignored.

    Returns the index, a stored table with a row for each block: ``file``, ``offset`` and ``n_bytes``,
    ``n_docs``, ``n_ids``, and ``start``, the number of ids in all blocks before it.
    """
    send_package(docs)
    docs.sparkSession.sparkContext.addFile(tokenizer)
    tokenizer_name, end = os.path.basename(tokenizer), struct.pack("<I", end_id)
    bits = bits_for(vocabulary_size(tokenizer, end_id))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, file, out, at, nth = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.ids", None, 0, 0
        store, base = fs.FileSystem.from_uri(folder)
        encoder = _encoder(tokenizer_name)
        names, parts, n_ids = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal out, at, nth, names, parts, n_ids
            if out is None:
                store.create_dir(base, recursive=True)
                out = store.open_output_stream(posixpath.join(base, file), compression=None)
            block = _block(names, parts, bits)
            out.write(block)
            line = (part, nth, file, at, len(block), len(names), n_ids)
            at, nth, names, parts, n_ids = at + len(block), nth + 1, [], [], 0
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in line],
                                              names=["part", "nth", "file", "offset", "n_bytes", "n_docs", "n_ids"])

        for some in (b.slice(i, TEXTS) for b in batches for i in range(0, b.num_rows, TEXTS)):
            doc_ids, texts = (c.to_pylist() for c in some.columns)
            for doc_id, ids in zip(doc_ids, encoder.encode([t or "" for t in texts])):
                names.append(doc_id)
                parts.append(ids + end)
                n_ids += len(parts[-1]) // 4
                if n_ids >= BLOCK_IDS:
                    yield flush()
        if names:
            yield flush()
        if out:
            out.close()

    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    in_order = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = stored(in_order.mapInArrow(write, _INDEX), "token-blocks")
    return stored(running_totals(blocks, [], "part", ["nth"], "n_ids").withColumnRenamed("before", "start")
                  .drop("total"), "token-index")


def _block(doc_ids: list[int | None], ids: list[bytes], bits: int) -> bytes:
    """Header, which documents have an id, these ids, the documents' lengths, and all token ids packed."""
    whole = np.frombuffer(b"".join(ids), dtype="<u4")
    named = np.array([d is not None for d in doc_ids], dtype=np.uint8)
    return b"".join((_HEAD.pack(len(ids), len(whole)), named.tobytes(),
                     np.array([d or 0 for d in doc_ids], dtype="<i8").tobytes(),
                     np.array([len(i) // 4 for i in ids], dtype="<i8").tobytes(), pack(whole, bits)))


def read_block(block: bytes, bits: int) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """The doc_ids and lengths of a block's documents, and the ids of all of them in a row."""
    n_docs, n_ids = _HEAD.unpack_from(block)
    named = np.frombuffer(block, np.uint8, n_docs, _HEAD.size)
    doc_ids, lengths = np.frombuffer(block, "<i8", 2 * n_docs, _HEAD.size + n_docs).reshape(2, -1)
    doc_ids = [d if known else None for d, known in zip(doc_ids.tolist(), named)]
    return doc_ids, lengths, unpack(memoryview(block)[_HEAD.size + 17 * n_docs:], bits, n_ids)


def read_token_files(index: DataFrame, folder: str, vocabulary: int) -> DataFrame:
    """All documents of the files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``index`` may be a part of what :func:`write_token_files` returned, to read only some blocks. Blocks
    are dealt out evenly, in order, whatever the size of their files.
    """
    send_package(index)
    bits = bits_for(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        opened, file = None, None
        for batch in batches:
            for line in batch.to_pylist():
                if line["file"] != opened:
                    opened, file = line["file"], store.open_input_file(posixpath.join(base, line["file"]))
                doc_ids, lengths, ids = read_block(file.read_at(line["n_bytes"], line["offset"]), bits)
                ends = np.cumsum(lengths)
                parts = [ids[b - n:b].astype("<u4").tobytes() for b, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(line["start"] + ends - lengths, pa.int64()),
                     pa.array(parts, pa.binary())], names=["doc_id", "start", "ids"])

    n_tasks = index.agg(F.ceil(F.sum("n_bytes") / TASK_BYTES)).first()[0] or 1
    return (index.repartitionByRange(int(n_tasks), "start", "part", "nth").sortWithinPartitions("start")
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def read_ids(index: DataFrame, folder: str, vocabulary: int, start: int, count: int) -> np.ndarray:
    """``count`` token ids from place ``start`` of the corpus on, fewer at its end. Reads only their blocks."""
    bits, (store, base) = bits_for(vocabulary), fs.FileSystem.from_uri(folder)
    found, first = [np.zeros(0, dtype=np.uint32)], start
    for line in index.where((F.col("start") < start + count) & (F.col("start") + F.col("n_ids") > start)).orderBy(
            "start").collect():
        with store.open_input_file(posixpath.join(base, line["file"])) as file:
            found.append(read_block(file.read_at(line["n_bytes"], line["offset"]), bits)[2])
        first = min(first, line["start"])
    return np.concatenate(found)[start - first:start - first + count]


def stored_token_digests(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the ids of all documents under ``folder`` and describe each one by what its file holds."""
    index = write_token_files(docs, folder, tokenizer, end_id)
    return read_token_files(index, folder, vocabulary_size(tokenizer, end_id)).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
