import os
import random
import zlib
from array import array

import pytest
from tokenizers import Tokenizer

from streamdex.llm import jobs, packing, token_counts

ODD = [None, "", " ", "  a  b ", "a\n\n b\tc", "<|endoftext|> x", "don't STOP, it's 12.5%!", "É é ΣΑΣ İ ß K", "▁ a▁b ▁", "<s> </s>",
       "word " * 9000, "x" * 3000]


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(1)
    letters = "abc de ▁\n.,'É1字́ "
    return ODD + ["".join(chance.choices(letters, k=chance.randrange(400))) for _ in range(150)]


def test_counts_equal_the_library(documents, texts):
    from sentencepiece import SentencePieceProcessor

    file = jobs.tokenizer_file("piece_bpe_32k.model")
    plain = SentencePieceProcessor(model_file=file)
    rows = [*enumerate(texts), (7, texts[7])]
    for common in (0, 50):
        found = token_counts.count_tokens(documents(rows), file, max_common=common).collect()
        assert sorted((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in found) == sorted(
            (i, len((t or "").encode()), len(plain.encode(t or ""))) for i, t in rows)


def test_packing_holds_every_id_once(documents, texts):
    file = jobs.tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(file)
    pieces = jobs.packed_pieces(documents(enumerate(texts)), file).collect()
    sequences = {}
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, jobs.SEPARATOR_ID]
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        at = 0
        for piece in own:
            part = array("I", ids[at:at + piece["length"]])
            assert (piece["start"], piece["doc_tokens"], piece["ids_crc32"]) == (at, len(ids), zlib.crc32(part.tobytes()))
            at += piece["length"]
        assert at == len(ids)
    for piece in pieces:
        sequences.setdefault(piece["sequence_id"], []).append((piece["offset"], piece["length"]))
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= jobs.TOKEN_LIMIT


def test_cuts_cost_as_little_as_any():
    chance = random.Random(2)
    for _ in range(100):
        at = [0]
        while len(at) < 25:
            at.append(at[-1] + chance.randint(1, 12))
        penalty = [0, *(chance.choice((0, 3, 7)) for _ in at[1:])]
        cost = [0]
        for j in range(1, len(at)):
            cost.append(min(cost[i] + 20 - at[j] + at[i] + penalty[j] for i in range(j) if at[j] - at[i] <= 20))
        ends = packing.choose_cuts(at, penalty, 20, False)
        spent = sum(20 - (b - a) + penalty[at.index(b)] for a, b in zip([0, *ends], ends))
        assert spent == cost[at.index(ends[-1])] == min(c for c, p in zip(cost[1:], at[1:]) if p >= at[-1] - 20)


def test_tokenizer_folder_is_set():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])
