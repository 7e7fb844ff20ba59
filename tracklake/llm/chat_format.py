"""Chat formatting with DataFrame expressions only.

A conversation's turns are sorted, adjacent turns of one role are merged into
a block, and blocks are written as

    <turn ROLE>TEXT</turn>TEXT</turn>

so a merged block keeps its messages apart.  Inside roles and texts, the two
marks and the backslash are written as backslash codes, so no text can open
or close a turn and every text can be read back exactly.  ``loss`` lists the
(start, length) spans of the texts that a model is trained on; the marks
around them are not part of it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn ", "</turn>"
TRAINED_ROLE = "assistant"

_CODES = [(OPEN, "\\o"), (CLOSE, "\\c")]


def escape(text: Column) -> Column:
    """Write the backslash and the marks as codes."""
    text = F.replace(text, F.lit("\\"), F.lit("\\b"))
    for mark, code in _CODES:
        text = F.replace(text, F.lit(mark), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    """Undo :func:`escape`; a backslash is decoded last, so no code is made anew."""
    for mark, code in _CODES:
        text = F.replace(text, F.lit(code), F.lit(mark))
    return F.replace(text, F.lit("\\b"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit(">"), F.lit("\\g"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("\\g"), F.lit(">")))


def format_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    trained_role: str = TRAINED_ROLE,
) -> DataFrame:
    """Return per conversation: its id, ``formatted`` and the ``loss`` spans.

    Null texts and roles are empty.  Turns are ordered by number, nulls
    first, and ties by role and text; repeated rows are turns of their own.
    Rows without a conversation id form one conversation.
    """
    row = F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    written = _once(
        F.sort_array(F.collect_list(row)),
        lambda turns: _once(
            F.flatten(F.transform(_merge(turns), lambda b: _write_block(b, trained_role))),
            lambda parts: F.struct(
                F.array_join(F.transform(parts, lambda p: F.concat(p.head, p.text, F.lit(CLOSE))), "").alias("formatted"),
                _trained_spans(parts).alias("loss"),
            ),
        ),
    )
    return turns.groupBy(F.col(conv_id)).agg(written.alias("_written")).select(conv_id, "_written.*")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Apply ``use`` to a value that is computed once, however often it is named."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _merge(turns: Column) -> Column:
    """Merge adjacent turns of one role into (role, texts) blocks."""
    starts = F.filter(
        F.sequence(F.lit(0), F.size(turns) - 1),
        lambda i: (i == 0) | (F.get(turns, i).role != F.get(turns, F.greatest(i - 1, F.lit(0))).role),
    )
    return _once(
        starts,
        lambda starts: F.transform(
            starts,
            lambda start, k: F.struct(
                F.get(turns, start).role.alias("role"),
                F.transform(
                    F.slice(turns, start + 1, F.coalesce(F.get(starts, k + 1), F.size(turns)) - start), lambda t: t.text
                ).alias("texts"),
            ),
        ),
    )


def _write_block(block: Column, trained_role: str) -> Column:
    """Array of (head, text, trained), one per message of a block."""
    head = F.concat(F.lit(OPEN), _escape_role(block.role), F.lit(">"))
    return F.transform(
        block.texts,
        lambda t, i: F.struct(
            F.when(i == 0, head).otherwise(F.lit("")).alias("head"), escape(t).alias("text"), (block.role == trained_role).alias("trained")
        ),
    )


def _trained_spans(parts: Column) -> Column:
    """(start, length) of the trained texts in the joined parts."""
    nothing = F.struct(
        F.lit(0).cast("bigint").alias("end"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans")
    )

    def add(done: Column, p: Column) -> Column:
        start = done.end + F.length(p.head)
        size = F.length(p.text).cast("bigint")
        span = F.struct(start.alias("start"), size.alias("length"))
        return F.struct(
            (start + size + len(CLOSE)).alias("end"),
            F.when(p.trained, F.array_append(done.spans, span)).otherwise(done.spans).alias("spans"),
        )

    return F.aggregate(parts, nothing, add, lambda done: done.spans)


def read_turns(formatted: Column) -> Column:
    """Array of (role, text) turns read back from a formatted conversation."""
    return _once(
        F.split(formatted, OPEN),
        lambda blocks: F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), _read_block)),
    )


def _read_block(block: Column) -> Column:
    role = _unescape_role(F.substring_index(block, ">", 1))
    return _once(
        F.split(F.substr(block, F.instr(block, ">") + 1), CLOSE),
        lambda texts: F.transform(
            F.slice(texts, F.lit(1), F.size(texts) - 1), lambda t: F.struct(role.alias("role"), unescape(t).alias("text"))
        ),
    )


def read_loss(formatted: Column, loss: Column) -> Column:
    """Array of the texts under the loss mask, read back from the format."""
    return _once(
        formatted,
        lambda f: F.transform(loss, lambda s: unescape(F.substr(f, (s.start + 1).cast("int"), s.length.cast("int")))),
    )
