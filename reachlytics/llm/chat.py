"""Training text from chat event logs: fold the events into final messages, then render them.

Chat services log what happened, not what stands in the end: replies arrive in streamed deltas,
users edit their messages, and replies are generated anew.  ``final_messages`` replays such a log,
``render`` writes each message in a turn template with its loss mask, and ``read_back`` checks a
rendered table by parsing it again.  A conversation stays one row per message all along, so its
length is not bound by what fits into one value or into memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlytics.functions.ordered import MAX, running

OPEN, CLOSE = "<turn>", "</turn>\n"
#: A control mark, or one that was escaped before: its backslashes are counted up by one.
_MARK = r"<(\\*)(/?turn>)"
_ESCAPED = re.compile(r"<\\(\\*/?turn>)")
LEARNED_ROLE = "assistant"
_READ = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def final_messages(events: DataFrame) -> DataFrame:
    """The messages that stand at the end of each conversation: ``conv_id``, ``seq``, ``role``, ``text``.

    Events have ``conv_id``, ``seq`` (their order in the conversation), ``message`` (the id of the
    message they belong to), ``kind``, ``role`` and ``text``:

    * ``delta`` adds text to the message, and opens it if it is new;
    * ``edit`` replaces what the message said so far;
    * ``regenerate`` does the same and also withdraws all messages opened since this one.

    ``seq`` of a message is that of its first event, null coming first; its role is the first that
    is not null.  Events of equal ``seq`` follow by kind and text, and an event delivered twice
    counts once.  Other kinds, null included, count as ``delta`` and null text as empty; events
    without ``conv_id`` drop.  Other columns are not read.
    """
    log = events.where(F.col("conv_id").isNotNull()).select("conv_id", "seq", "message", "kind", "role", "text")
    event = F.struct("seq", F.coalesce(F.col("kind").isin("edit", "regenerate"), F.lit(False)).alias("resets"), F.coalesce("text", F.lit("")).alias("text"))
    folded = log.groupBy("conv_id", "message").agg(
        F.min(F.struct("seq"))["seq"].alias("seq"),
        F.min_by("role", F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("role"),
        F.array_sort(F.collect_set(event)).alias("events"),
    )
    last_reset = F.array_max(F.transform("events", lambda e, i: F.when(e["resets"], i).otherwise(0)))
    standing = F.slice("events", last_reset + 1, F.size("events"))
    text = F.array_join(F.transform(standing, lambda e: e["text"]), "")
    kept = folded.join(_withdrawn(log), ["conv_id", "message"], "left_anti")
    return kept.select("conv_id", "seq", "role", text.alias("text"))


def _withdrawn(log: DataFrame) -> DataFrame:
    """Messages opened between the start of an earlier message and its regeneration."""
    redone = F.col("kind") == "regenerate"
    affected = log.join(log.where(redone).select("conv_id").distinct(), "conv_id", "left_semi")
    spans = affected.groupBy("conv_id", "message").agg(F.min("seq").alias("seq"), F.max(F.when(redone, F.col("seq"))).alias("redone"))
    earlier = running(spans, ["conv_id"], ["seq"], {"until": (*MAX, F.col("redone"))}, own=False)
    return earlier.where("until > seq").select("conv_id", "message")


def render(messages: DataFrame) -> DataFrame:
    r"""Add ``formatted``, the message in the turn template, and ``loss``, the code points to learn from.

    A turn reads ``<turn>role``, a line end, the text and ``</turn>``, and the turns of a
    conversation follow each other by ``seq``.  Where a text or role holds ``<turn>`` or
    ``</turn>`` itself, a backslash goes after its ``<`` (one more if there are some), so no text
    can open or close a turn and reading gives it back unchanged.  ``loss`` spans the text of
    assistant turns and is null for others.  Null roles and texts count as empty.
    """
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit(OPEN), _escape(role), F.lit("\n"))
    body = _escape(F.coalesce("text", F.lit("")))
    loss = F.struct(F.length(head).alias("start"), (F.length(head) + F.length(body)).alias("end"))
    return messages.withColumns({
        "formatted": F.concat(head, body, F.lit(CLOSE)),
        "loss": F.when(F.col("role") == LEARNED_ROLE, loss),
    })


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, _MARK, r"<\\$1$2")


def _unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


def _unescape_role(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], _unescape(text))


def read_back(rendered: DataFrame) -> DataFrame:
    """Parse rendered conversations again: one row per conversation with what its text holds.

    ``turns_sha256`` covers role, line end, text and line end of every turn, ``loss_chars`` and
    ``loss_sha256`` the text under the loss mask.  Rows pass through the task as a sorted stream
    that is never held at once; malformed text raises ``ValueError``.
    """
    kind = rendered.schema["conv_id"].dataType.simpleString()
    rows = rendered.select("conv_id", "seq", "formatted", F.col("loss.start").alias("start"), F.col("loss.end").alias("end"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "formatted").drop("seq")
    return ordered.mapInArrow(_read_batches, f"conv_id {kind}, {_READ}")


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key = None

    def rows():
        nonlocal key
        for batch in batches:
            key = batch.schema.field(0).type
            yield from zip(*(column.to_pylist() for column in batch.columns))

    done = []
    for conv_id, pieces in groupby(rows(), key=lambda row: row[0]):
        done.append((conv_id, *_read(pieces)))
        if len(done) == 10_000:
            yield _batch(done, key)
            done = []
    if done:
        yield _batch(done, key)


def _batch(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    types = [key, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = ["conv_id", *(field.split()[0] for field in _READ.split(", "))]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _read(pieces: Iterator[tuple]) -> tuple:
    turns, loss = hashlib.sha256(), hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    rest = ""
    for _, formatted, start, end in pieces:
        formatted_chars += len(formatted)
        if start is not None:
            learned = _unescape(formatted[start:end])
            loss_chars += len(learned)
            loss.update(learned.encode())
        *closed, rest = (rest + formatted).split(CLOSE)
        for turn in closed:
            head, line_end, text = turn.partition("\n")
            if not (head.startswith(OPEN) and line_end):
                raise ValueError("A turn without its head")
            n_turns += 1
            turns.update(f"{_unescape_role(head[len(OPEN):])}\n{_unescape(text)}\n".encode())
    if rest:
        raise ValueError("A conversation that ends inside a turn")
    return n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars
