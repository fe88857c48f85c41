"""Packing tokenized documents into training sequences, in table order.

Every document's token ids, closed by a separator id, follow one another in a
stream. Cuts between sequences are chosen by dynamic programming: candidates
are document ends (free) and sentence ends (a small penalty); a window costs
its padding plus its cut's penalty. As padding is linear in the window's
length, the best earlier cut is a sliding minimum, kept in a monotone queue, so
each candidate takes constant time. Long sentences get candidates inside,
INSIDE_GAP tokens apart, at a higher penalty.

Each task packs the documents of its own partition, so nothing is shuffled. It
solves one block of tokens after another; the documents behind a block's best
last cut go on into the next. The last tokens of a partition are cut into
lengths that are powers of two where that costs less than padding them, as such
lengths need no padding.

Null and empty texts consist of the separator alone.
"""

from __future__ import annotations

import os
import struct
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamdex.llm.batches import slices_by_bytes

SENTENCE_PENALTY = 4
INSIDE_PENALTY = 32
CANDIDATE_GAP = 8
INSIDE_GAP = 128
BLOCK_TOKENS = 1 << 20
BATCH_BYTES = 8 << 20
CACHED_WORDS = 700_000
PIECE_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
PIECE_TYPES = [pa.int64()] * 6 + [pa.binary()]
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves and the others as the characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(256 + n) for n, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()
_SENTENCE_ENDS = (".", "!", "?", "\n")


class _Words:
    """Token ids of single words, tokenized when first seen and then remembered.

    The tokenizer treats letters and the punctuation behind them as separate
    words and ignores case, so ``Word,`` is looked up as ``word`` and ``,``.
    Words of Latin letters go straight to its merge model.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.known: dict[str, bytes] = {}

    def _remember(self, text: str, ids: list[int]) -> bytes:
        if len(self.known) >= CACHED_WORDS:
            self.known.clear()
        packed = self.known[text] = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def _letters(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = self._remember(word, [t.id for t in self.merge(letters)])
        return ids

    def _other(self, text: str) -> bytes:
        ids = self.known.get(text)
        if ids is None:
            ids = self._remember(text, self.tokenizer.encode(text, add_special_tokens=False).ids)
        return ids

    def ids(self, word: str) -> bytes:
        stem = word.rstrip(".,;:!?")
        if stem.isalpha() and max(stem) < "\u0250" and "\u0130" not in stem:
            ids = self._letters(stem.lower())
            return ids if len(stem) == len(word) else ids + self._other(word[len(stem):])
        return self._other(word)


@lru_cache(maxsize=1)
def _words(path: str) -> _Words:
    return _Words(path)


@dataclass
class _Document:
    doc_id: int | None
    ids: bytes
    cuts: list[int]
    start: int = 0
    tokens: int = field(init=False)

    def __post_init__(self) -> None:
        self.tokens = len(self.ids) // 4


def _encode(doc_ids: list[int | None], texts: pa.Array, words: _Words, separator: bytes) -> list[_Document]:
    """Each text's ids, and the token positions of its sentence ends.

    Splitting and counting words runs in Arrow; each distinct word of the batch is looked up once.
    """
    lines = pc.replace_substring(pc.fill_null(texts, ""), "\n", " \n ")
    split = pc.split_pattern(lines, " ")
    coded = pc.dictionary_encode(split.flatten())
    place = coded.indices.to_numpy()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    found = [words.ids(w) for w in distinct]
    closing = np.fromiter((w[-1:] in _SENTENCE_ENDS for w in distinct), bool, len(distinct))
    flat = np.frombuffer(b"".join(found), "<u4")
    size = np.fromiter(map(len, found), np.int64, len(found)) // 4
    begin = np.cumsum(size) - size

    sizes = size[place]
    ends = np.cumsum(sizes)
    ids = flat[np.repeat(begin[place] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
    ends = np.concatenate(([0], ends))
    word_bounds = split.offsets.to_numpy()
    bounds = ends[word_bounds - word_bounds[0]]
    stops = np.flatnonzero(closing[place])
    cuts = ends[stops + 1]
    cut_bounds = np.searchsorted(stops, word_bounds - word_bounds[0])
    return [
        _Document(doc_id, ids[a:b].tobytes() + separator, (cuts[c:d] - a).tolist())
        for doc_id, a, b, c, d in zip(doc_ids, bounds, bounds[1:], cut_bounds, cut_bounds[1:])
    ]


def choose_cuts(at: list[int], penalty: list[int], limit: int, final: bool) -> list[int]:
    """Ends of the windows, of at most ``limit`` tokens, with the least padding plus penalties.

    ``at`` are the candidate positions, rising from 0 by at most ``limit``.
    With ``final`` the windows reach the last candidate, else the best cut
    within ``limit`` of it.
    """
    # cost[j] + at[j] = min(cost[i] + at[i]) + limit + penalty[j] over the i within reach.
    total, back, queue = [0] * len(at), [0] * len(at), deque([0])
    for j in range(1, len(at)):
        while at[queue[0]] < at[j] - limit:
            queue.popleft()
        back[j] = queue[0]
        value = total[j] = total[queue[0]] + limit + penalty[j]
        while queue and total[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    end, first = at[-1], bisect_left(at, at[-1] - limit)
    ends: list[int] = []
    if final:
        def tail(n: int) -> int:
            return min(limit - n, (n.bit_count() - 1) * INSIDE_PENALTY) if n else 0

        j = min(range(first, len(at)), key=lambda i: total[i] - at[i] + tail(end - at[i]))
        rest = end - at[j]
        if rest and limit - rest > (rest.bit_count() - 1) * INSIDE_PENALTY:
            position = at[j]
            for bit in reversed(range(rest.bit_length())):
                if rest >> bit & 1:
                    position += 1 << bit
                    ends.append(position)
        elif rest:
            ends.append(end)
    else:
        j = min(range(max(1, first), len(at)), key=lambda i: total[i] - at[i])
    before = []
    while j:
        before.append(at[j])
        j = back[j]
    return before[::-1] + ends


def _candidates(documents: list[_Document], limit: int) -> tuple[list[int], list[int]]:
    at, penalty, base, gap = [0], [0], 0, min(INSIDE_GAP, limit)
    for document in documents:
        for cut in [*(c - document.start for c in document.cuts if c > document.start), document.tokens - document.start]:
            if cut < document.tokens - document.start and base + cut - at[-1] < CANDIDATE_GAP:
                continue
            while base + cut - at[-1] > gap:
                at.append(at[-1] + gap)
                penalty.append(INSIDE_PENALTY)
            if base + cut > at[-1]:
                at.append(base + cut)
                penalty.append(SENTENCE_PENALTY)
        base += document.tokens - document.start
        penalty[-1] = 0
    return at, penalty


def _pieces(documents: list[_Document], ends: list[int], first_sequence: int) -> tuple[list[tuple], list[_Document]]:
    """Rows of PIECE_SCHEMA for the windows up to each end, and the documents left over."""
    rows, position, current = [], 0, 0
    for number, end in enumerate(ends):
        offset = 0
        while position < end:
            document = documents[current]
            length = min(end - position, document.tokens - document.start)
            ids = document.ids[4 * document.start:4 * (document.start + length)]
            rows.append((document.doc_id, document.start, length, document.tokens, first_sequence + number, offset, ids))
            document.start += length
            position += length
            offset += length
            if document.start == document.tokens:
                current += 1
    return rows, documents[current:]


def pack_documents(documents: DataFrame, tokenizer_file: str, separator_id: int, max_tokens: int = 4096) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence, and its ids.

    ``tokenizer_file`` is a JSON file of the tokenizers library whose words end
    at white space and which ignores case; every executor reads it. Ids are
    packed as little-endian unsigned 32-bit numbers.
    """
    separator = separator_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 32
        held: list[_Document] = []
        tokens = 0

        def solve(final: bool) -> pa.RecordBatch:
            nonlocal held, tokens, sequence
            ends = choose_cuts(*_candidates(held, max_tokens), max_tokens, final)
            rows, held = _pieces(held, ends, sequence)
            sequence += len(ends)
            tokens = sum(d.tokens - d.start for d in held)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES)], PIECE_COLUMNS)

        for batch in batches:
            for part in slices_by_bytes(batch, "text", BATCH_BYTES):
                for document in _encode(part["doc_id"].to_pylist(), part["text"], words, separator):
                    held.append(document)
                    tokens += document.tokens
                    if tokens >= max(BLOCK_TOKENS, 16 * max_tokens):
                        yield solve(False)
        if held:
            yield solve(True)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECE_SCHEMA)
