"""Packing documents into training sequences by minimum bin slack.

Each task tokenizes its documents and keeps a pool of the pieces that are shorter than a sequence. A subset-sum over
the lengths in the pool, held as the bits of one integer, finds the pieces that fill the next sequence best.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Closing marks that the tokenizer splits from the letters before them.
_TAIL = ".,!?;:*$&%#|\"()-"
#: Remembered words per process. The half that is older is forgotten when there is no more room; words in use move to the newer half.
REMEMBERED = 400_000
#: Longer words, in bytes, are encoded anew each time, which bounds the memory's size.
LONGEST = 64

SCHEMA = "doc_id {key}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordEncoder:
    """Encodes texts word by word and remembers the ids of each word, as little-endian unsigned 32-bit integers.

    This equals encoding the whole text for tokenizers that never join text across white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[bytes, bytes] = {}
        self.stems: dict[str, bytes] = {}
        self.older_words: dict[bytes, bytes] = {}
        self.older_stems: dict[str, bytes] = {}
        self.model = self.tokenizer.model
        self.spelled = self._spelling()
        self.letters = {chr(c) for c in self.spelled}

    def _spelling(self) -> dict[int, str]:
        """How the model sees each small Latin letter. The steps before the model can be left out for words of these letters,
        which they change one by one, and capitals count as small letters."""
        found, encode = {}, lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        for letter in filter(str.islower, map(chr, range(ord("a"), 0x250))):
            seen = self.tokenizer.pre_tokenizer.pre_tokenize_str(letter) if self.tokenizer.pre_tokenizer else [(letter, (0, 1))]
            capital = letter.upper() if letter.upper().lower() == letter else letter
            if len(seen) == 1 and encode(letter) == encode(capital) == [t.id for t in self.model.tokenize(seen[0][0])]:
                found[ord(letter)] = seen[0][0]
        return found

    def _packed(self, text: str) -> bytes:
        if self.letters.issuperset(text):
            ids = [t.id for t in self.model.tokenize(text.translate(self.spelled))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _stem(self, text: str) -> bytes:
        found = self.stems.get(text)
        if found is None:
            found = self.older_stems.get(text) or self._packed(text)
            if len(text) <= LONGEST:
                if len(self.stems) >= REMEMBERED // 2:
                    self.older_stems, self.stems = self.stems, {}
                self.stems[text] = found
        return found

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        stem = text.rstrip(_TAIL)
        if not stem.isalpha() or "İ" in stem:  # its small letter ends in a mark that joins what follows
            return self._packed(text)
        small = stem.lower()
        stem_ids = self._stem(small if self.letters.issuperset(small) else stem)
        return stem_ids + self._stem(text[len(stem):]) if len(stem) < len(text) else stem_ids

    def encode(self, text: str) -> bytes:
        words = text.encode("utf-8", "replace").split()
        if len(self.words) >= REMEMBERED // 2:
            self.older_words, self.words = self.words, {}
        long: dict[bytes, bytes] = {}
        for word in set(words).difference(self.words):
            (self.words if len(word) <= LONGEST else long)[word] = self.older_words.get(word) or self._word(word)
        if long:
            return b"".join([long[w] if len(w) > LONGEST else self.words[w] for w in words])
        return b"".join(map(self.words.__getitem__, words))


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a process, so that each starts with the words that those before it have met."""
    return WordEncoder(path)


@dataclass
class Piece:
    """Consecutive ids of one document."""

    doc_id: object
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` ids and the rest."""
        return (Piece(self.doc_id, self.start, self.ids[:4 * length], self.doc_tokens),
                Piece(self.doc_id, self.start + length, self.ids[4 * length:], self.doc_tokens))


def best_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take for a sum as close to ``capacity`` as possible, never above it.

    Bit s of ``reach`` says that the sum s can be formed. Each length enters in batches of 1, 2, 4, ... pieces, so any
    number up to its count can be formed; the batches used are traced back from the best sum."""
    reach, limit, steps = 1, (1 << capacity + 1) - 1, []
    for length in sorted(counts, reverse=True):
        if reach >> capacity & 1:
            break
        left, batch = min(counts[length], capacity // length), 1
        while left > 0 and not reach >> capacity & 1:
            batch = min(batch, left)
            steps.append((reach, length, batch))
            reach |= reach << length * batch & limit
            left -= batch
            batch *= 2
    total, taken = reach.bit_length() - 1, {}
    for before, length, batch in reversed(steps):
        if not before >> total & 1:
            total -= length * batch
            taken[length] = taken.get(length, 0) + batch
    return taken


@dataclass
class Packer:
    """Fills sequences of ``length`` ids from a pool of pieces."""

    length: int
    pool_size: int = 4096
    pool: dict[int, list[Piece]] = field(default_factory=dict)
    held: int = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece) >= self.length:
            whole, piece = piece.cut(self.length)
            yield [whole]
        self._hold(piece)
        while self.held >= self.pool_size:
            yield self._fill()

    def _hold(self, piece: Piece) -> None:
        if len(piece):
            self.pool.setdefault(len(piece), []).append(piece)
            self.held += 1

    def _take(self, length: int) -> Piece:
        pieces = self.pool[length]
        piece = pieces.pop()
        self.held -= 1
        if not pieces:
            del self.pool[length]
        return piece

    def _fill(self) -> list[Piece]:
        """The next sequence: the longest piece and the best company for it; a gap that no choice of whole pieces
        fills is closed with a part of the longest piece left."""
        chosen = [self._take(max(self.pool))]
        gap = self.length - len(chosen[0])
        wanted = best_fill({n: len(p) for n, p in self.pool.items() if n <= gap}, gap)
        chosen += [self._take(n) for n, count in wanted.items() for _ in range(count)]
        gap = self.length - sum(map(len, chosen))
        if gap and self.pool:
            part, rest = self._take(max(self.pool)).cut(gap)
            chosen.append(part)
            self._hold(rest)
        return chosen

    def finish(self) -> Iterator[list[Piece]]:
        """Empty the pool. What does not fill a last sequence is cut into sequences whose lengths are powers of two, the
        only shorter ones that need no padding."""
        while sum([n * len(p) for n, p in self.pool.items()]) >= self.length:
            yield self._fill()
        rest = [self._take(max(self.pool)) for _ in range(self.held)]
        total = sum(map(len, rest))
        while total:
            gap = 1 << total.bit_length() - 1
            total -= gap
            sequence = []
            while gap:
                part, left = rest.pop(0).cut(gap)
                sequence.append(part)
                gap -= len(part)
                if len(left):
                    rest.insert(0, left)
            yield sequence


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 2048, end_id: int = 1,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize whole documents and pack them: a row per piece with doc_id, start, length, ids, doc_tokens,
    sequence_id and offset.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers. Each document ends with ``end_id``.
    Sequences have ``length`` ids, but for a few at the end of each input partition, whose lengths are powers of two.
    ``tokenizer`` is the path of a tokenizer file present on every executor, by default word_bpe_49k.json in the folder
    TOKENIZER_DIR. Null and empty texts are documents of one id; repeated rows are packed each; other columns are
    ignored. Packing needs no shuffle: a task's memory holds one batch and its pool of pieces.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    end = end_id.to_bytes(4, "little")

    def pack(batches):
        encoder, packer = word_encoder(path), Packer(length)
        first, made, waiting, size = TaskContext.get().partitionId() << 36, 0, [], 0
        kind = None

        def batch():
            table = list(zip(*waiting, strict=True))
            types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(table, types, strict=True)], names)

        def sequences():
            for rows in batches:
                nonlocal kind
                kind = rows.schema.field("doc_id").type
                for doc_id, body in zip(rows.column("doc_id").to_pylist(), rows.column("text"), strict=True):
                    ids = encoder.encode(body.as_py()) + end
                    yield from packer.add(Piece(doc_id, 0, ids, len(ids) // 4))
            yield from packer.finish()

        for sequence in sequences():
            offset = 0
            for piece in sequence:
                waiting.append((piece.doc_id, piece.start, len(piece), piece.ids, piece.doc_tokens, first + made, offset))
                offset += len(piece)
            made, size = made + 1, size + offset
            if size >= 1 << 21:
                yield batch()
                waiting, size = [], 0
        if waiting:
            yield batch()

    return rows.mapInArrow(pack, SCHEMA.format(key=rows.schema["doc_id"].dataType.simpleString()))
