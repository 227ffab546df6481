"""Secrets in texts: known credential patterns, and strings that zstandard cannot compress.

A candidate is a long unbroken string near a word such as ``key`` or ``token``.  Its novelty is the
number of bytes that it adds to the compressed text around it, with a dictionary of common
identifiers loaded, per byte of its own.  Names and paths cost little; random keys cost nearly their
full length and are reported, each copy of them too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: "=" only as padding at the end, so that a name before "=" is context and no part of the value.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
#: Words with separators; before "=" and a value they name it.
_NAME = re.compile(r"[A-Za-z]+[0-9]{0,2}(?:[_-]+[A-Za-z]+[0-9]{0,2})*[_-]*")
_CONTEXT = re.compile(r"key|secret|token|passw|passphrase|credential|auth|bearer|private|signature", re.ASCII | re.IGNORECASE)

#: Kinds of spans in the order in which they are listed.
KINDS = ("assign", "access", "hex", "novel")
#: Characters before a candidate that are searched for a sensitive word.
REACH = 60
#: Characters on each side that the candidate is compressed with.
SURROUNDING = 400
#: Added compressed bytes per own byte from which a candidate is reported; random keys add about one.
NOVELTY = 0.85

#: Names that fill code and settings; what is made of them is no secret.
IDENTIFIERS = b" ".join(
    b"""access account address application authorization authentication bearer certificate class client
    config configuration connection content controller credential database default description document
    environment example exception false function getattribute handler header https identifier import
    instance integer interface internal javascript length localhost manager message module number object
    option package parameter password placeholder private process production property provider public
    request required resource response return secret server service session setting signature source
    string system template test timestamp token true undefined update user username value version
    abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789""".split()
)

#: Ordinary text in front of what is measured: short texts alone are too small for zstandard to learn
#: how often letters occur, and names made of words would look random.
PROSE = b"""
The service reads its settings from a file when it starts, and every change is written to the log
before it takes effect. Several departments share one account, so the count of open requests can grow
quickly on busy mornings. Please check /usr/share/doc/examples/readme-first.txt or the other paths that
are listed at the end of this page. Which of these values belong together is explained in the chapter on
quality_of_measurements_and_their_limits. If nothing else helps, ask a colleague who knows the project,
describe what you expected to happen, and add the exact message that was shown on the screen.
"""


@cache
def _compressor() -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=words, write_content_size=False, write_checksum=False)


def novelty(text: str, start: int, end: int) -> float:
    """Compressed bytes that a span adds to the text around it, per byte of the span.

    Copies of the span in that text are blanked, also those that reach beyond it: a secret that
    stands there twice is no less a secret.
    """
    size = _compressor().compress
    copy = text[start:end].strip("+/_=-") or text[start:end]
    blank, reach = " " * len(copy), SURROUNDING + len(copy)
    left = text[max(0, start - reach) : start].replace(copy, blank)[-SURROUNDING:]
    right = text[end : end + reach].replace(copy, blank)[:SURROUNDING]
    before = PROSE + (left + right).encode()
    span = text[start:end].encode()
    return (len(size(before + span)) - len(size(before))) / len(span)


def secret_spans(text: str | None) -> Iterator[tuple[int, str, int]]:
    """Start, kind and end of every secret, in code points; spans of one kind don't overlap."""
    text = text or ""
    known = [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    known += [(m.start(), kind, m.end()) for kind, found in (("access", _ACCESS), ("hex", _HEX)) for m in found.finditer(text)]
    yield from known
    known.sort()
    passed = reached = 0  # known spans that start before the candidate ends, and the furthest end of these
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        while passed < len(known) and known[passed][0] < end:
            reached = max(reached, known[passed][2])
            passed += 1
        if reached > start or (text.startswith("=", end) and _NAME.fullmatch(text, start, end)):
            continue
        if _CONTEXT.search(text, max(0, start - REACH), start) and novelty(text, start, end) >= NOVELTY:
            yield start, "novel", end


def scan_secrets(docs: DataFrame, text: str = "text", secrets: str = "secrets") -> DataFrame:
    """Add (or replace) ``secrets``: an array of (kind, start, end) by start, then kind as in ``KINDS``.

    Offsets count code points and ``end`` is exclusive.  Null and empty texts have none.
    """

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def found(texts: pa.Array) -> pa.Array:
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        rows = (sorted(secret_spans(t.as_py()), key=lambda s: (s[0], KINDS.index(s[1]))) for t in texts)
        return pa.array([[{"kind": k, "start": a, "end": b} for a, k, b in row] for row in rows], pa.list_(span))

    return docs.withColumn(secrets, found(F.col(text).cast("string")))
