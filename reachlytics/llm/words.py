"""The word rule that the corpus operators share, in Spark expressions and for bytes in tasks.

Words are runs of letters and digits: ASCII letters are lower-cased, and every character outside
ASCII belongs to a word.  In UTF-8 those are the bytes from 0x80, so both forms agree.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_BYTES = set(string.ascii_letters.encode() + string.digits.encode()) | set(range(0x80, 0x100))
_FOLD = bytes(b if b in _WORD_BYTES else 0x20 for b in range(256)).lower()
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def word_array(text: Column) -> Column:
    """The words of a text column; none for null."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-/:-`{-\x7F]+"), "")


def words(text: str | None) -> list[bytes]:
    """The words of one text as UTF-8; none for null."""
    return (text or "").encode().translate(_FOLD).split()


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given ascending word spans (first word, end exclusive)."""
    data = text.encode()
    at = [m.span() for m in _WORD.finditer(data)]
    kept, done = [], 0
    for first, end in spans:
        kept.append(data[done : at[first][0]])
        done = at[end - 1][1]
    return b"".join([*kept, data[done:]]).decode()
