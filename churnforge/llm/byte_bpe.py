"""Byte-level BPE: whole texts to token ids and back.

Text is cut into words before pairs are merged. The cuts are those of a pattern of alternatives (contractions, runs of
letters, numbers or other signs with a space before them, white space), found without running the pattern: every character
becomes a symbol of a small machine, and each symbol is a function from state to state. Such functions can be composed in
any grouping, so the symbols are laid out in rows, all rows are composed side by side, and the state at the start of
every row follows from the rows before it.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space outside the separator categories of Unicode: tab to carriage return, next line.
CONTROL_SPACE = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x85)
#: Letters and numbers that Unicode 16 added, as first and last code point; older character tables lack them.
NEW_LETTERS = """1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B-1138B 1138E-1138E
11390-113B5 113B7-113B7 113D1-113D1 113D3-113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF-18CFF 1E5D0-1E5ED 1E5F0-1E5F0"""
NEW_NUMBERS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"
#: Endings that an apostrophe at the start of a word takes with it.
SHORT_ENDINGS = "stmd"
LONG_ENDINGS = ("re", "ve", "ll")

#: What a character is to the machine. A space before a word is LEAD, other white space before a word is LONE.
LETTER, NUMBER, SIGN, BLANK, LEAD, LONE, SHORT, LONG = range(8)
#: What the characters so far have begun. After FREE every character starts a word; ENDING and ENDINGS owe letters to a contraction.
FREE, SPACE, LETTERS, NUMBERS, SIGNS, BLANKS, ENDING, ENDINGS = range(8)

BLOCK = 1 << 20
_WIDTH = 256
#: Bytes that decide what a character is, from its first one on: itself and the two after it.
_AHEAD = 12
#: Words remembered by a task, and the longest one worth remembering, in bytes.
REMEMBERED, LONGEST = 400_000, 64
#: Above every rank: no token.
NONE = 1 << 40


def _machine() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a word starts, by 8 * symbol + state. Symbols from 8 on also begin a text."""
    after, starts = np.zeros((16, 8), np.uint8), np.ones((16, 8), bool)
    for symbol, state, joined in ((LETTER, LETTERS, (SPACE, LETTERS)), (NUMBER, NUMBERS, (SPACE, NUMBERS)), (SIGN, SIGNS, (SPACE, SIGNS)),
                                  (BLANK, BLANKS, (BLANKS,)), (LEAD, SPACE, ()), (LONE, FREE, ()), (SHORT, ENDING, ()), (LONG, ENDINGS, ())):
        after[symbol], starts[symbol, list(joined)] = state, False
    for apostrophe in (SHORT, LONG):  # after a space or among other signs it is a sign
        after[apostrophe, [SPACE, SIGNS]], starts[apostrophe, [SPACE, SIGNS]] = SIGNS, False
    after[LETTER, [ENDING, ENDINGS]], starts[LETTER, [ENDING, ENDINGS]] = (FREE, ENDING), False
    after[8:], starts[8:] = after[:8, [FREE]], starts[:8, [FREE]]
    return after.ravel(), starts.ravel()


_AFTER, _STARTS = _machine()


@cache
def _kinds() -> np.ndarray:
    """LETTER, NUMBER, SIGN or BLANK for every code point."""
    first = {"L": LETTER, "N": NUMBER, "Z": BLANK}
    kinds = np.array([first.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)], dtype=np.uint8)
    kinds[list(CONTROL_SPACE)] = BLANK
    for kind, ranges in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for first_code, last_code in (r.split("-") for r in ranges.split()):
            kinds[int(first_code, 16):int(last_code, 16) + 1] = kind
    return kinds


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code point and first byte of every character of UTF-8 data."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead, padded = data[at].astype(np.int32), np.append(data, np.zeros(3, np.uint8)).astype(np.int32)
    codes = lead.copy()
    for least, bits in ((0xC0, 0x1F), (0xE0, 0x0F), (0xF0, 0x07)):
        more = np.flatnonzero(lead >= least)
        n = {0xC0: 1, 0xE0: 2, 0xF0: 3}[least]
        codes[more] = lead[more] & bits
        for k in range(1, n + 1):
            codes[more] = codes[more] << 6 | padded[at[more] + k] & 0x3F
    return np.minimum(codes, 0x10FFFF), at


def symbols(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The machine's symbol for each character; ``first`` marks those that begin a text."""
    out = _kinds()[codes]
    blank = out == BLANK
    next_in_text = ~np.append(first[1:], True)
    before_word = blank & next_in_text & ~np.append(blank[1:], True)
    out[before_word] = np.where(codes[before_word] == ord(" "), LEAD, LONE)
    quotes = np.flatnonzero(codes == ord("'"))
    ahead, open_ = np.append(codes, [0, 0]), np.append(next_in_text, False)
    one = np.where(open_[quotes], ahead[quotes + 1], 0)
    two = np.where(open_[quotes] & open_[quotes + 1], ahead[quotes + 2], 0)
    out[quotes[np.isin(one, [ord(c) for c in SHORT_ENDINGS])]] = SHORT
    out[quotes[np.isin(one * 256 + two, [ord(a) * 256 + ord(b) for a, b in LONG_ENDINGS]) & (two < 256)]] = LONG
    return out + 8 * first


def word_starts(symbols: np.ndarray) -> np.ndarray:
    """Whether each symbol starts a word, by a scan over composed transition functions."""
    rows = -(-len(symbols) // _WIDTH)
    padded = np.zeros(rows * _WIDTH, np.intp)
    padded[:len(symbols)] = symbols
    columns = np.ascontiguousarray(padded.reshape(rows, _WIDTH).T) * 8
    through = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for k, column in enumerate(columns, 1):
        through = _AFTER[column[:, None] + through]
        if k % 16 == 0 and (through == through[:, :1]).all():  # every row has forgotten where it began
            state = through[:, 0]
            for rest in columns[k:]:
                state = _AFTER[rest + state]
            through[:] = state[:, None]
            break
    entry = [FREE]
    for row in through[:-1].tolist():
        entry.append(row[entry[-1]])
    state, found = np.array(entry, np.uint8), np.empty(columns.shape, bool)
    for k, column in enumerate(columns):
        here = column + state
        found[k], state = _STARTS[here], _AFTER[here]
    return found.T.ravel()[:len(symbols)]


def split_words(data: np.ndarray, texts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The words of concatenated UTF-8 texts that begin at the bytes ``texts``, block by block: (first byte, edges from there).

    A block ends at the start of a word, where the next one can begin without knowing anything before it."""
    at, size = 0, BLOCK
    while at < len(data):
        piece = data[at:at + size]
        codes, places = _characters(piece)
        first = np.zeros(len(piece) + 1, bool)
        first[texts[np.searchsorted(texts, at):np.searchsorted(texts, at + len(piece))] - at] = True
        starts = places[word_starts(symbols(codes, first[places]))]
        end = len(piece)
        if at + len(piece) < len(data):
            starts = starts[starts < len(piece) - _AHEAD]
            end = int(starts[-1]) if len(starts) else 0
            starts = starts[:-1]
        if end:
            yield at, np.append(starts, end)
            at, size = at + end, BLOCK
        else:  # a word longer than the block
            size *= 2


def merge_pairs(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: the neighbours whose union has the lowest rank are merged first, from left to right."""
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    ends, before = [*range(1, n + 1), 0], [*range(-1, n)]
    pairs = [(ranks[word[i:i + 2]], i, i + 2) for i in range(n - 1) if word[i:i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, left, end = heappop(pairs)
        middle = ends[left]
        if not middle or middle == n or ends[middle] != end:
            continue  # one of the two has been merged with another neighbour
        ends[left], ends[middle], before[end] = end, 0, left
        for a, b in ((left, ends[end]), (before[left], end)):
            if a >= 0 and b and word[a:b] in ranks:
                heappush(pairs, (ranks[word[a:b]], a, b))
    out, at = [], 0
    while at < n:
        out.append(ranks[word[at:ends[at]]])
        at = ends[at]
    return out


class ByteCoder:
    """Encodes and decodes with the ranks of a vocabulary file (a token in base64 and its rank on each line)."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.known: dict[bytes, bytes] = {}
        tokens = {rank: token for token, rank in self.ranks.items()}
        listed = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes = np.array([len(t) for t in listed])
        self.places = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(listed), np.uint8)
        self.single = np.array([self.ranks[bytes([i])] for i in range(256)], np.int64)
        halves = {self.ranks[t[:k]] << 32 | self.ranks[t[k:]]: rank for t, rank in self.ranks.items() for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks}
        self.pairs = np.array(sorted(halves), np.int64)
        self.unions = np.array([halves[p] for p in self.pairs.tolist()], np.int64)
        self.of_bytes = self._union(self.single[:, None], self.single[None, :])

    def _union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that two neighbouring tokens form together, or ``NONE``."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.unions[at], NONE)

    def merge_side_by_side(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """(word, ids) for words of one length. Every round merges the best pair of each word and sets finished words free, so
        the words left always have equally many tokens."""
        words = np.array(words, object)
        ids = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)
        ranks = self.of_bytes[ids[:, :-1], ids[:, 1:]]
        ids = self.single[ids]
        while len(words):
            width, rows = ids.shape[1], np.arange(len(words))
            at = ranks.argmin(axis=1) if width > 1 else np.zeros(len(words), np.intp)
            best = ranks[rows, at] if width > 1 else np.full(len(words), NONE)
            done = best == NONE
            packed = ids[done].astype("<u4").tobytes()
            yield from zip(words[done], (packed[i:i + 4 * width] for i in range(0, len(packed), 4 * width)), strict=True)
            words, ids, ranks, at, best = (x[~done] for x in (words, ids, ranks, at, best))
            if not len(words):
                return
            rows, place = np.arange(len(words)), np.arange(width)
            ids[rows, at] = best
            ids = ids[place != at[:, None] + 1].reshape(len(words), -1)
            ranks = ranks[place[:-1] != at[:, None]].reshape(len(words), -1)
            for left in (at - 1, at):
                some = np.flatnonzero((left >= 0) & (left < width - 2))
                ranks[some, left[some]] = self._union(ids[some, left[some]], ids[some, left[some] + 1])

    def _learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Remember the ids of new words; return those of words too long for that."""
        groups: dict[int, list[bytes]] = {}
        found = {}
        for word in words:
            rank = self.ranks.get(word)
            if rank is not None:
                found[word] = rank.to_bytes(4, "little")
            elif len(word) <= LONGEST:
                groups.setdefault(len(word), []).append(word)
        for group in groups.values():
            found.update(self.merge_side_by_side(group))
        self.known.update(found)
        return {w: np.array(merge_pairs(w, self.ranks), "<u4").tobytes() for w in words if w not in found}

    def encode(self, texts: list[bytes]) -> list[tuple[bytes, bytes]]:
        """For each text its ids and the byte at which each id's part of the text begins, as unsigned 32-bit integers."""
        joined, known = b"".join(texts), self.known
        edges = np.cumsum([0, *map(len, texts)])
        ids, words, counts = [], [], []
        for at, cuts in split_words(np.frombuffer(joined, np.uint8), np.unique(edges[:-1])):
            cuts = cuts + at
            bounds = cuts.tolist()
            pieces = list(map(joined.__getitem__, map(slice, bounds, bounds[1:])))
            if len(known) > REMEMBERED:
                known.clear()
            found = list(map(known.get, pieces))
            new = [i for i, packed in enumerate(found) if packed is None]
            long = self._learn({pieces[i] for i in new})
            for i in new:
                found[i] = known.get(pieces[i]) or long[pieces[i]]
            ids.append(b"".join(found))
            words.append(cuts[:-1])
            counts.append(np.fromiter(map(len, found), np.int64, len(found)))
        ids, none = b"".join(ids), [np.zeros(0, np.int64)]
        upto = np.append(0, np.cumsum(np.concatenate(counts or none)))[np.searchsorted(np.concatenate(words or none), edges)]
        sizes = self.sizes[np.frombuffer(ids, "<u4")]
        begins = np.cumsum(sizes) - sizes
        return [(ids[a:b], (begins[a // 4:b // 4] - start).astype("<u4").tobytes()) for a, b, start in zip(upto, upto[1:], edges, strict=False)]

    def decode(self, ids: bytes, begins: bytes) -> bytes:
        """The bytes of the ids, each placed where it begins."""
        ids, begins = np.frombuffer(ids, "<u4"), np.frombuffer(begins, "<u4").astype(np.int64)
        if not len(ids):
            return b""
        origin, out = begins[0], np.empty(begins[-1] - begins[0] + self.sizes[ids[-1]], np.uint8)
        for at in range(0, len(ids), BLOCK):
            some, to = ids[at:at + BLOCK], begins[at:at + BLOCK] - origin
            sizes = self.sizes[some]
            within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            out[np.repeat(to, sizes) + within] = self.bytes[np.repeat(self.places[some], sizes) + within]
        return out.tobytes()


@cache
def _coder(path: str) -> ByteCoder:
    return ByteCoder(path)


def _path(ranks: str | None) -> str:
    return ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_bytes(text: Column, ranks: str | None = None) -> Column:
    """Struct column ``ids, begins`` of whole texts of any length, both little-endian unsigned 32-bit integers.

    ``begins`` holds the byte of the text at which each token begins. Null counts as empty; an empty text has no ids. Strings
    that other uses of the vocabulary treat as special are ordinary text. ``ranks`` is the path of a rank file present on
    every executor, by default byte_bpe_multi_50k.tiktoken in the folder TOKENIZER_DIR."""
    path, kind = _path(ranks), pa.struct([("ids", pa.binary()), ("begins", pa.binary())])

    def encode(texts: pa.Array) -> pa.Array:
        found, held, size = [], [], 0
        for body in texts.cast(pa.binary()):
            held.append(body.as_py())
            size += len(held[-1])
            if size >= BLOCK:
                found += _coder(path).encode(held)
                held, size = [], 0
        return pa.array([{"ids": a, "begins": b} for a, b in found + _coder(path).encode(held)], kind)

    return F.arrow_udf(encode, "struct<ids:binary,begins:binary>")(F.coalesce(text, F.lit("")))


def decode_bytes(tokens: Column, ranks: str | None = None) -> Column:
    """The UTF-8 bytes of a column made by ``encode_bytes``, or of any run of consecutive tokens of it; null stays null."""
    path = _path(ranks)

    def decode(tokens: pa.Array) -> pa.Array:
        return pa.array([None if t is None else _coder(path).decode(t["ids"], t["begins"]) for t in tokens.to_pylist()], pa.binary())

    return F.arrow_udf(decode, "binary")(tokens)
