"""Encoding and decoding texts with a merge-type (BPE) SentencePiece vocabulary.

A text becomes symbols, one a character, with ``▁`` for each blank and one more
in front. An agenda holds every adjacent pair of symbols that forms a piece,
best score first and leftmost first among equals; merging the top pair puts its
new neighbours on the agenda until none is left. Characters outside the
vocabulary become their UTF-8 bytes.

No piece holds a ``▁`` behind another character, so a text is encoded word by
word, and each task keeps the ids of up to ``KEPT_WORDS`` words. Every word that
the agenda encodes is compared with the sentencepiece library in the same Arrow
batch; a difference fails the job.

Null and empty texts have no ids. Equal rows give equal rows; other columns,
whatever their names, are left out.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamdex.llm.batches import slices_by_bytes

BATCH_BYTES = 1 << 20  # encoding new words takes about 80 times their size in memory
KEPT_WORDS = 500_000
SHORT = 64
SHIFT, PLACES = 24, 40  # bits of a piece's id, and of a symbol's place in a word
NEVER, GONE = 1 << 20, -(1 << 23)
BLANK = "▁"
UNKNOWN_TEXT = " ⁇ "
_ESCAPED = re.compile("[\udc80-\udcff]")
_WORDS = re.compile(f"{BLANK}+[^{BLANK}]*")


def words_of(text: str) -> list[str]:
    """The words of a text, each without the one blank that leads it."""
    if BLANK not in text and "  " not in text and not text.startswith(" ") and not text.endswith(" "):
        return text.split(" ") if text else []
    return [word[1:] for word in _WORDS.findall(BLANK + text.replace(" ", BLANK))]


class PieceEncoder:
    """The vocabulary of a model file and the ids of the words met so far."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_file=model_file)
        ids = range(library.get_piece_size())
        pieces = [library.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        if any(BLANK in pieces[i].lstrip(BLANK) for i in plain):
            raise ValueError("Pieces of this model reach over blanks, so words cannot be encoded one by one")
        self.id = {pieces[i]: i for i in plain}
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        place = {score: i for i, score in enumerate(sorted({library.get_score(i) for i in plain}, reverse=True))}
        # For every two pieces that make up a third, by their joined ids: the third's id and where its score ranks.
        self.merged, self.rank = {}, {}
        for piece, i in self.id.items():
            for cut in range(1, len(piece)):
                left, right = self.id.get(piece[:cut]), self.id.get(piece[cut:])
                if left is not None and right is not None:
                    self.merged[left << SHIFT | right] = i
                    self.rank[left << SHIFT | right] = place[library.get_score(i)]
        self.pair_keys = np.array(sorted(self.rank))
        self.pair_ranks, self.pair_pieces = (np.array([table[key] for key in self.pair_keys.tolist()]) for table in (self.rank, self.merged))
        self.symbols = -1 - np.arange(0x110000, dtype=np.int32)
        for piece, i in self.id.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        self.known: dict[str, bytes] = {}

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where the pair table has each two symbols, -1 where they make no piece."""
        keys = left << SHIFT | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), at, -1)

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The merged symbols of many words and each one's end: in each round every word's agenda gives its top pair."""
        symbols = np.frombuffer((BLANK + BLANK.join(words)).encode("utf-32-le"), np.int32)
        symbols = self.symbols[symbols].astype(np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) + 1 for w in words])
        pair = np.append(np.where(word[1:] == word[:-1], self.pairs(symbols[:-1], symbols[1:]), -1), -1)
        done = []
        while len(word):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            agenda = np.where(pair >= 0, self.pair_ranks[pair], NEVER) << PLACES | np.arange(len(word))
            top = np.minimum.reduceat(agenda, starts)
            open_words = top >> PLACES < NEVER
            kept = np.repeat(open_words, np.diff(starts, append=len(word)))
            done.append((word[~kept], symbols[~kept]))
            left = top[open_words] & (1 << PLACES) - 1
            symbols[left] = self.pair_pieces[pair[left]]
            kept[left + 1] = False
            left = (np.cumsum(kept) - 1)[left]
            word, symbols, pair = word[kept], symbols[kept], pair[kept]
            for first in (left, left[left > 0] - 1):
                second = np.minimum(first + 1, len(word) - 1)
                pair[first] = np.where((word[first] == word[second]) & (first < second), self.pairs(symbols[first], symbols[second]), -1)
        word, symbols = map(np.concatenate, zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], np.cumsum(np.bincount(word))

    def merge_long(self, symbols: list[int]) -> list[int]:
        """``symbols`` with adjacent pairs merged in the order of the agenda, a heap; those below 0 merge with nothing."""
        rank, merged = self.rank.get, self.merged
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = []
        for left in range(end - 1):
            if (place := rank(symbols[left] << SHIFT | symbols[left + 1])) is not None:
                agenda.append(place << PLACES | left)
        heapify(agenda)
        while agenda:
            top = heappop(agenda)
            left = top & (1 << PLACES) - 1
            right = after[left]
            if right == end or symbols[left] == GONE:
                continue
            pair = symbols[left] << SHIFT | symbols[right]
            if rank(pair) != top >> PLACES:
                continue  # one of the two has been merged with another neighbour
            symbols[left] = piece = merged[pair]
            symbols[right] = GONE
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                if (place := rank(piece << SHIFT | symbols[following])) is not None:
                    heappush(agenda, place << PLACES | left)
            if (previous := before[left]) >= 0 and (place := rank(symbols[previous] << SHIFT | piece)) is not None:
                heappush(agenda, place << PLACES | previous)
        return [symbol for symbol in symbols if symbol != GONE]

    def encode_word(self, word: str) -> list[int]:
        symbols = self.merge_long(self.symbols[[ord(c) for c in BLANK + word]].tolist())
        return [i for symbol in symbols for i in ([symbol] if symbol >= 0 else [self.byte_ids[b] for b in chr(-1 - symbol).encode()])]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as 32-bit numbers."""
        symbols, ends = self.merge_words(words)
        single = (symbols < 0) & (symbols >= -128)
        symbols[single] = np.array(self.byte_ids)[-1 - symbols[single]]
        several = set(np.searchsorted(ends, np.flatnonzero(symbols < 0), side="right").tolist())  # words with longer characters
        ids = symbols.astype(np.int32).tobytes()
        found = [ids[4 * a:4 * b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        for i in several:
            found[i] = array("i", self.encode_word(words[i])).tobytes()
        return found

    def learn(self, words: set[str]) -> None:
        """Encode the words not met yet and compare them with the library."""
        new = [word for word in words if word not in self.known]
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known.clear()
            new = list(words)
        new.sort(key=len)
        short = bisect_left(new, SHORT, key=len)
        found = self.encode_words(new[:short]) if short else []
        found += [array("i", self.encode_word(word)).tobytes() for word in new[short:]]
        expected = [ids or [self.id[BLANK]] for ids in self.library.encode(new, num_threads=1)]
        sizes = [len(ids) * 4 for ids in expected]
        if list(map(len, found)) != sizes or b"".join(found) != array("i", chain.from_iterable(expected)).tobytes():
            wrong = next(w for w, ids, right in zip(new, found, expected) if ids != array("i", right).tobytes())
            raise ValueError(f"The library encodes {wrong!r} in another way than the agenda")
        self.known.update(zip(new, found))

    def encode(self, texts: list[str]) -> pa.ListArray:
        split = [words_of(text) for text in texts]
        self.learn(set().union(*split))
        parts = [b"".join(map(self.known.__getitem__, words)) for words in split]
        ends = np.cumsum([0, *(len(part) // 4 for part in parts)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), np.int32)))


@lru_cache(maxsize=1)
def encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


@lru_cache(maxsize=1)
def piece_texts(model_file: str) -> pa.Array:
    """The bytes that each id stands for, then once more without a leading blank, as at the start of a text."""
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=model_file)

    def text(i: int) -> bytes:
        if library.is_control(i):
            return b""
        if library.is_unknown(i):
            return UNKNOWN_TEXT.encode()
        piece = library.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if library.is_byte(i) else piece.replace(BLANK, " ").encode()

    texts = [text(i) for i in range(library.get_piece_size())]
    leading = [t.removeprefix(b" ") if not (library.is_unknown(i) or library.is_byte(i)) else t for i, t in enumerate(texts)]
    return pa.array(texts + leading, pa.binary())


def decode_ids(ids: pa.ListArray, model_file: str) -> pa.Array:
    """The texts of lists of ids, without the blank in front; null gives null.

    Each byte that is no valid UTF-8 becomes U+FFFD. Control ids, which ``encode_texts`` never gives, add nothing;
    behind one, the text keeps its first blank.
    """
    table = piece_texts(model_file)
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum([0, *sizes], dtype=np.int32)
    at = np.array(ids.flatten(), np.int32)
    at[ends[:-1][sizes > 0]] += len(table) // 2
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), table.take(pa.array(at))), b"")
    try:
        texts = joined.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = [t.decode("utf-8", "surrogateescape") for t in joined.to_pylist()]
        texts = pa.array([_ESCAPED.sub("\ufffd", t) for t in escaped], pa.string())
    return pc.if_else(ids.is_valid(), texts, None)


def encode_texts(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id and ids for every row of ``documents``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text", BATCH_BYTES):
                ids = encoder(model_file).encode([text or "" for text in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text that its ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], decode_ids(batch["ids"], model_file)],
                                             ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
