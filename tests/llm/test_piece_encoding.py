import random
import tracemalloc

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from streamdex.llm import jobs, piece_encoding
from streamdex.llm.batches import slices_by_bytes

ODD = [None, "", " ", "  ", "a ", " a", "▁", "▁▁a ▁b▁", "a\n\n b\tc\r\n", "<s> </s> <unk> <0x41>", "É é ΣΑΣ 字́ 😀\x00", "x" * 5000, "word " * 9000]


@pytest.fixture(scope="module")
def model_file():
    return jobs.tokenizer_file("piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(documents, model_file):
    chance = random.Random(1)
    texts = ODD + ["".join(chance.choices("abc detion ▁\n.'É1字́ 😀", k=chance.randrange(60))) for _ in range(500)]
    library = SentencePieceProcessor(model_file=model_file)
    rows = documents([*enumerate(texts), (9, texts[9])])
    found = piece_encoding.decode_texts(piece_encoding.encode_texts(rows.withColumn("ids", rows.lang), model_file), model_file).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        ids = library.encode(texts[row["doc_id"]] or "")
        assert row["ids"] == ids
        assert row["text"] == library.decode(ids)


def test_any_ids_decode_as_in_the_library(model_file):
    chance = random.Random(2)
    library = SentencePieceProcessor(model_file=model_file)
    ids = [[chance.randrange(3, 259) if chance.random() < 0.3 else chance.randrange(3, 32000) for _ in range(chance.randrange(9))]
           for _ in range(3000)]
    assert piece_encoding.decode_ids(pa.array([*ids, None], pa.list_(pa.int32())), model_file).to_pylist() == [*library.decode(ids), None]


def test_texts_of_new_words_take_little_memory(model_file):
    texts = pa.record_batch({"text": [" ".join(f"w{k}x{i}" for i in range(25000)) for k in range(12)]})
    encoder = piece_encoding.PieceEncoder(model_file)
    tracemalloc.start()
    try:
        for part in slices_by_bytes(texts, "text", piece_encoding.BATCH_BYTES):
            encoder.encode(part["text"].to_pylist())
        assert tracemalloc.get_traced_memory()[1] < 130 << 20
    finally:
        tracemalloc.stop()


def test_an_empty_table_gives_no_rows(documents, model_file):
    assert piece_encoding.decode_texts(piece_encoding.encode_texts(documents([]), model_file), model_file).count() == 0
