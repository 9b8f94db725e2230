"""Formatting conversations for training, with a mask of the tokens to learn from.

Whole conversations are rendered and encoded once, with the place of every token.
The spans of the assistant's texts are then found among the tokens by binary
search. No token crosses the edge of a span, so the mask covers exactly these texts.

Control strings begin with ``<|``. Where a text holds that, or that with
backslashes between, one backslash is added, so any text can be read back.

Rows are dealt out in order of conversation and turn. A conversation that is
longer than a task, or than one step of it, is formatted in parts of whole turns;
the parts' tokens in a row are those of the whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.llm.pieces import PieceTexts, read_vocabulary, share_automaton

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
LEARNED = "assistant"
# Text that is formatted at once; a longer conversation gets several parts.
PART_BYTES = 1 << 20

_TURNS = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>", re.DOTALL)
_ESCAPED = re.compile(r"<\\(\\*)\|")

FORMATTED = "conv_id long, part long, complete boolean, n_turns long, text string, tokens binary, learned binary"
PARTS = ("conv_id long, part long, complete boolean, n_turns long, formatted_chars long, loss_chars long, "
         "turns binary, loss binary")


def escaped(text: Column) -> Column:
    """A text without control strings, from which :func:`unescaped` makes the original."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _rendered(rows: list, whole: list[tuple[int, int, int, bool]], automaton) -> pa.RecordBatch:
    """Format groups of rows; ``whole`` has conversation, number of rows, part and whether that is all."""
    texts = [x for head, body, _ in rows for x in (head, body, END.encode())]
    data = b"".join(texts)
    borders = np.append(0, np.cumsum([len(t) for t in texts]))
    tokens, stops = automaton.read(np.frombuffer(data, np.uint8), borders)
    starts = np.append(0, stops[:-1]) if len(stops) else stops
    says = np.array([learned for *_, learned in rows], bool)
    first = np.searchsorted(starts, borders[1:-1:3][says])
    last = np.searchsorted(stops, borders[2::3][says], "right")
    edge = np.zeros(len(tokens) + 1, np.int8)
    np.add.at(edge, first, 1)
    np.add.at(edge, last, -1)
    learned = np.cumsum(edge[:-1]).astype(np.uint8)
    conv, count, part, complete = (np.array(x) for x in zip(*whole))
    ends = borders[3 * np.append(0, np.cumsum(count))]
    at = np.searchsorted(stops, ends, "right")
    column = lambda kind, edges, values: pa.Array.from_buffers(
        kind, len(count), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(values)])
    return pa.RecordBatch.from_arrays(
        [pa.array(conv, pa.int64()), pa.array(part, pa.int64()), pa.array(complete), pa.array(count, pa.int64()),
         column(pa.string(), ends, data), column(pa.binary(), 4 * at, tokens.astype("<i4")), column(pa.binary(), at, learned)],
        ["conv_id", "part", "complete", "n_turns", "text", "tokens", "learned"])


def _format(batches: Iterator[pa.RecordBatch], automaton) -> Iterator[pa.RecordBatch]:
    """Format sorted rows. The first and last conversation of a task may go on in others."""
    rows, groups, size = [], [], 0
    part = TaskContext.get().partitionId() << 32
    conv, count, begun = None, 0, False

    def close(complete: bool) -> None:
        nonlocal part
        if count:
            groups.append((conv, count, part, begun and complete))
            part += 1

    for batch in batches:
        for own, head, body, learned in zip(*(c.to_pylist() for c in batch.columns)):
            if own != conv or size >= PART_BYTES:
                close(own != conv)
                begun, count = conv is not None and own != conv, 0
                conv = own
                if size >= PART_BYTES:
                    yield _rendered(rows, groups, automaton.value)
                    rows, groups, size = [], [], 0
            rows.append((head, body, learned))
            count, size = count + 1, size + len(head) + len(body)
    close(False)
    if rows:
        yield _rendered(rows, groups, automaton.value)


def format_conversations(turns: DataFrame, model: str) -> DataFrame:
    """Render and encode conversations, and mark the tokens of the assistant's texts.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    ``model`` is the path of a SentencePiece file. Returns ``conv_id``, ``part``
    (gives the order of a conversation's parts), ``complete`` (known to be the only
    part), ``n_turns``, ``text``, ``tokens`` (32-bit little-endian ids) and
    ``learned`` (one byte for each token, 1 where it is learned).

    Turns are in ascending order, those without a number first; rows of one turn
    are in a fixed order that depends on role and text. Null roles and texts are
    empty, and repeated rows all stay. Rows without a ``conv_id`` belong to no
    conversation and are left out.
    """
    order = [F.col("conv_id"), F.col("turn"), F.xxhash64("role", "text")]
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(SAYS))
    dealt = turns.filter("conv_id is not null").repartitionByRange(*order).sortWithinPartitions(*order)
    return dealt.select(
        F.col("conv_id").cast("long"), head.cast("binary").alias("head"),
        escaped(F.col("text")).cast("binary").alias("body"), F.col("role").eqNullSafe(LEARNED).alias("learned"),
    ).mapInArrow(partial(_format, automaton=share_automaton(turns.sparkSession, model)), FORMATTED)


def learned_texts(tokens: np.ndarray, learned: np.ndarray, texts: PieceTexts) -> list[str]:
    """The texts under a mask; each run of masked tokens is one."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], learned, [0]]).astype(np.int8))).reshape(-1, 2)
    return [unescaped(texts.join(tokens[a:b]).decode()) for a, b in edges]


def _read_back(batches: Iterator[pa.RecordBatch], texts) -> Iterator[pa.RecordBatch]:
    """Turns and learned texts of formatted parts; of complete conversations only their digests."""
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            turns = "".join(f"{unescaped(role)}\n{unescaped(text)}\n" for role, text in _TURNS.findall(row["text"]))
            loss = "".join(learned_texts(np.frombuffer(row["tokens"], "<i4"), np.frombuffer(row["learned"], np.uint8),
                                         texts.value))
            contents = [turns.encode(), loss.encode()]
            if row["complete"]:
                contents = [hashlib.sha256(c).digest() for c in contents]
            found.append((row["conv_id"], row["part"], row["complete"], row["n_turns"], len(row["text"]), len(loss), *contents))
        yield _batch(found, PARTS)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)],
                                      [name for name, _ in fields])


SUMMARIES = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation from its sorted parts; holds one part at a time."""
    conv, sums, digests = None, [0, 0, 0], []

    def summary() -> list[tuple]:
        if not digests:
            return []
        return [(conv, sums[0], digests[0].hexdigest(), sums[2], digests[1].hexdigest(), sums[1])]

    for batch in batches:
        done = []
        for own, _, complete, *counts, turns, loss in zip(*(c.to_pylist() for c in batch.columns)):
            if complete:
                done.append((own, counts[0], turns.hex(), counts[2], loss.hex(), counts[1]))
                continue
            if own != conv or not digests:
                done += summary()
                conv, sums, digests = own, [0, 0, 0], [hashlib.sha256(), hashlib.sha256()]
            sums = [a + b for a, b in zip(sums, counts)]
            digests[0].update(turns)
            digests[1].update(loss)
        yield _batch(done, SUMMARIES)
    yield _batch(summary(), SUMMARIES)


def summarise_conversations(formatted: DataFrame, model: str) -> DataFrame:
    """Read formatted conversations back: one row each with digests of its turns and of what is learned.

    ``turns_sha256`` is that of role, line feed, text and line feed of every turn,
    ``loss_sha256`` that of all learned texts, both unescaped.
    """
    texts = formatted.sparkSession.sparkContext.broadcast(PieceTexts(read_vocabulary(model)))
    parts = formatted.mapInArrow(partial(_read_back, texts=texts), PARTS)
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(_join_parts, SUMMARIES)
