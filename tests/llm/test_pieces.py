import os
import random

import pytest
import sentencepiece

from achatlake.llm.pieces import PieceCodec, decode_ids, encode_texts


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_codec_equals_the_library_on_random_texts(model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    with open(model, "rb") as file:
        codec = PieceCodec(file.read())
    rng = random.Random(1)
    parts = ["a", "b", "the", "▁", " ", "  ", "\n", "\t", "é", "①", "</s>", "<s>", "aaa", "in", "er", "00", "😀", "中", "\x00", "=="]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(4000)]
    for text in [*texts, "a" * 3000, " " * 99, "ab" * 2000]:
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert list(memoryview(codec.encode(text)).cast("I")) == ids
        assert codec.decode(codec.encode(text)) == library.decode(ids)


def test_tables_encode_and_decode(spark, data_dir, make_docs, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    odd = make_docs([(1, None), (2, ""), (2, ""), (None, " x "), (3, "word " * 50_000)])
    for docs in (odd, spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")):
        rows = decode_ids(encode_texts(docs, model, keep=["text"]), model).collect()
        assert len(rows) == docs.count()
        for r in rows:
            ids = library.encode(r.text or "", add_bos=True, add_eos=True)
            assert list(memoryview(bytes(r.ids)).cast("I")) == ids and r.decoded == library.decode(ids)
    assert encode_texts(odd.limit(0), model).count() == 0
