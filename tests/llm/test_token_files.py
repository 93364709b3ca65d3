import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from achatlake.llm import token_files
from achatlake.llm.token_files import (bits_for, pack, read_ids, read_token_files, stored_token_digests, unpack,
                                       write_token_files)

END = 2


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_is_exact_for_every_width():
    chance = random.Random(1)
    for bits in range(1, 33):
        for n in (0, 1, 7, 8, 9, 1000):
            ids = np.array([chance.getrandbits(bits) for _ in range(n)], dtype=np.uint32)
            packed = pack(ids, bits)
            assert len(packed) == -(-n // 8) * bits
            assert (unpack(packed, bits, n) == ids).all()
    assert [bits_for(n) for n in (1, 2, 3, 256, 257, 49408)] == [1, 1, 2, 8, 9, 16]
    with pytest.raises(ValueError):
        pack(np.array([8], dtype=np.uint32), 3)


def expected(docs, tokenizer):
    library, start, found = Tokenizer.from_file(tokenizer), 0, []
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is None, d[0] or 0)):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [END], dtype="<u4")
        found.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return found


def digests(docs, folder, tokenizer):
    rows = stored_token_digests(docs, folder, tokenizer, END).collect()
    return sorted(map(tuple, rows), key=lambda r: r[1])


def test_files_hold_the_ids_of_the_library(spark, data_dir, scratch, tokenizer):
    for folder in ("sf0.001", "odd"):
        docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("doc_id", "text")
        assert digests(docs, f"file://{scratch}/{folder}", tokenizer) == expected(docs.collect(), tokenizer)


def test_odd_rows(spark, make_docs, scratch, tokenizer):
    # Made-up texts: unusual white space, letters that case changes, special tokens, and a very long text.
    rows = [(2**60 + 1, "It's\x1cΣΑΣ x\x85y ǅ é"), (-5, "<|endoftext|>a <|startoftext|>"), (7, ""), (8, None),
            (9, "word, 1234 ünd " * 20_000), (None, "no id")]
    assert digests(make_docs(rows), f"file://{scratch}/odd", tokenizer) == expected(rows, tokenizer)
    same = [(3, "twice"), (3, "twice"), (None, None), (None, None)]
    assert digests(make_docs(same), f"file://{scratch}/same", tokenizer) == expected(same, tokenizer)
    assert digests(make_docs([(1, "a")]).limit(0), f"file://{scratch}/none", tokenizer) == []


def test_any_stretch_of_ids_can_be_read_alone(spark, make_docs, scratch, tokenizer):
    docs = make_docs([(i, f"text number {i} " * (i % 50 * 40)) for i in range(200)])
    folder = f"file://{scratch}/stretch"
    index = write_token_files(docs, folder, tokenizer, END)
    assert index.count() > 2
    library = Tokenizer.from_file(tokenizer)
    whole = np.array([i for r in docs.orderBy("doc_id").collect()
                      for i in library.encode(r.text, add_special_tokens=False).ids + [END]])
    for start, count in ((0, 10), (65_530, 100_000), (len(whole) - 3, 10), (len(whole), 5), (5, 0)):
        assert (read_ids(index, folder, 49408, start, count) == whole[start:start + count]).all()
    last = index.orderBy(index.start.desc()).limit(1)
    assert 0 < read_token_files(last, folder, 49408).count() < 200


def test_forgetting_words_changes_nothing(tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", 3)
    encoder, library = token_files.WordEncoder(tokenizer), Tokenizer.from_file(tokenizer)
    for text in ("one two. three four", "two five!?", "One's six, seven ONE two."):
        want = np.array(library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        assert encoder.encode([text]) == [want]
