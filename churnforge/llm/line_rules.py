"""Line-first cleaning: drop the lines that fail a rule, then reject documents that lose too much of their text."""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Phrases, in lower case, that mark a line as boilerplate.
BOILERPLATE = [
    "accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript", "licensed under",
    "log in", "powered by", "privacy policy", "sign up", "terms of service", "terms of use",
]
_BOILERPLATE = re.compile("|".join(map(re.escape, BOILERPLATE)), re.IGNORECASE)
_SYMBOLS = b"#*$%&|<>"
_SEPARATORS = re.compile(r"[|»›•>]")
_END = re.compile(r"""[.!?…。！？:;]["'”’»)\]]*\s*$""")

RESULT = ("struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
          "failed_lines:long,lost_share:double,rejected:boolean,cleaned:string>")


def line_failure(line: str, words: int, min_words: int = 3, max_symbols: float = 0.1) -> str | None:
    """The rule that a line with ``words`` words breaks, or None.

    - ``navigation``: three or more separators, or one for every three words
    - ``boilerplate``: a stock phrase in a line of at most 40 words
    - ``punctuation``: over ``max_symbols`` of its characters are symbols, every second word ends in an exclamation
      mark, or fewer than ``min_words`` words stand there without closing punctuation
    """
    bars = len(_SEPARATORS.findall(line))
    if bars >= 3 or bars and bars * 3 >= words:
        return "navigation"
    if words <= 40 and _BOILERPLATE.search(line):
        return "boilerplate"
    if sum(map(line.count, "#*$%&<>")) > max_symbols * len(line) or 2 * line.count("!") > words > 2:
        return "punctuation"
    if words < min_words and not _END.search(line):
        return "punctuation"
    return None


def repeated_words(words: list[bytes], window: int = 8) -> int:
    """Words that lie in a window of ``window`` words found at least twice in the text (first occurrence included).

    Windows are compared exactly: equal pairs get equal numbers, then pairs of pairs, and so on. ``window`` is a power
    of two."""
    if len(words) <= window:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    span = 1
    while span < window:
        ids = np.unique(ids[:-span] * (int(ids.max()) + 1) + ids[span:], return_inverse=True)[1]
        span *= 2
    again = np.bincount(ids)[ids] > 1
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[:len(again)] += again
    edges[window:] -= again
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def clean_text(text: str | None, max_lost: float = 0.5) -> tuple:
    """Counts, line verdicts and the cleaned text of one whole text, in the order of ``RESULT``.

    A document is rejected when failing and repeated lines hold more than ``max_lost`` of its word characters. Null
    and empty texts have no words, lose nothing and are not rejected here.
    """
    data = (text or "").encode("utf-8", "replace")
    lines = [(line, line.split()) for line in data.split(b"\n")]
    seen: set[bytes] = set()
    kept, duplicates, failed, lost, total = [], 0, 0, 0, 0
    for line, words in lines:
        if not words:
            kept.append(line)
            continue
        shown = line.decode("utf-8")
        size = len(shown) if len(words) == 1 and len(line) == len(words[0]) else len(b"".join(words).decode("utf-8"))
        total += size
        again = line in seen
        duplicates += again
        seen.add(line)
        if again or line_failure(shown, len(words)):
            failed += 1
            lost += size
        else:
            kept.append(line)
    everything = list(chain.from_iterable(w for _, w in lines))
    share = lost / total if total else 0.0
    return (len(everything), total, sum(data.count(b) for b in _SYMBOLS), duplicates, repeated_words(everything),
            failed, share, share > max_lost, b"\n".join(kept).decode("utf-8"))


def clean_lines(text: str | Column, max_lost: float = 0.5) -> Column:
    """Column of ``RESULT`` structs: cleaned text, verdict and counts for whole texts."""

    @F.arrow_udf(RESULT)
    def clean(column: pa.Array) -> pa.Array:
        fields = RESULT[7:-1].split(",")
        kinds = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string()}
        rows = [clean_text(t, max_lost) for t in column.to_pylist()]
        found = list(zip(*rows, strict=True)) if rows else [[] for _ in fields]
        names, types = zip(*[f.split(":") for f in fields], strict=True)
        return pa.StructArray.from_arrays([pa.array(v, kinds[t]) for v, t in zip(found, types, strict=True)], list(names))

    return clean(F.col(text) if isinstance(text, str) else text)
