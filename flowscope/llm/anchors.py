"""Finding passages that occur in an earlier document, without comparing all windows.

A window is a run of ``window`` consecutive units (words or bytes). Inside each
window the short run of ``seed`` units with the smallest hash is its anchor, so
equal windows always have equal anchors at equal places. Neighbouring windows
mostly share an anchor; the stretch of text that their windows cover is the
anchor's context. Only one row per context is shuffled, about two for every
``window - seed`` units.

Rows meet by anchor. Where two documents have the same context, all its windows
are settled at once: the 64-bit hashes of anchor and context and the length must
all agree, so that texts of any size have no chance matches. Anchors that occur in different contexts are open: some of
their windows may be equal and others not, so the caller extends those alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.arrays import Rolling, mix, runs

# What is shuffled for a context: its whole hash, and as ``place`` its start in the document
# times the window, plus its length beyond one window, which is always less than a window.
# The fields and their order keep the rows small when compressed. ``stop`` is 0 until
# the span is settled, which means that it occurs in a document with a smaller id.
ROWS = "place long, anchor long, context long, doc_id long, stop int"
# What settling returns.
SPANS = "anchor long, doc_id long, start int, stop int, settled boolean"


def contexts(values: np.ndarray, offsets: np.ndarray, window: int, seed: int):
    """Anchor hash, context hash, document index and span of every context.

    ``values`` are the units' 64-bit values, ``offsets`` the documents' borders.
    Spans are counted from the start of their document.
    """
    sizes = np.diff(offsets)
    n = len(values) - window + 1
    if n <= 0 or not (sizes >= window).any():
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none
    rolling = Rolling(values)
    seeds = rolling.every(seed)
    low = (seeds & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(seeds), dtype=np.uint64)
    width, reach = window - seed + 1, 1
    while reach < width:  # minima over runs of doubling length; overlapping runs do no harm
        step = min(reach, width - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    anchor = (low[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    whole = np.flatnonzero(doc[:n] == doc[window - 1:])  # windows within one document
    anchor, doc = anchor[whole], doc[whole]
    first = np.flatnonzero(runs(anchor, doc))
    last = np.append(first[1:], len(whole)) - 1
    start, stop = whole[first], whole[last] + window
    context = rolling.of(start, stop) ^ (anchor[first] - start).astype(np.uint64)
    begin = offsets[doc[first]]
    return seeds[anchor[first]], context, doc[first], start - begin, stop - begin


def merged(doc: np.ndarray, start: np.ndarray, stop: np.ndarray):
    """Join overlapping or touching spans of each document; any order of rows."""
    order = np.lexsort((start, doc))
    doc, start, stop = doc[order], start[order], stop[order]
    if not len(doc):
        return doc, start, stop
    # Offsetting each document beyond the last makes one running maximum serve all.
    rank = np.cumsum(runs(doc)) - 1
    shift = rank * (int(stop.max()) + 1)
    far = np.maximum.accumulate(stop + shift)
    new = np.ones(len(doc), bool)
    new[1:] = (start + shift)[1:] > far[:-1]
    new |= runs(doc)
    first = np.flatnonzero(new)
    return doc[first], start[first], (far - shift)[np.append(first[1:], len(doc)) - 1]


def _rows(place, anchor, context, doc, stop) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(place.astype(np.int64)), pa.array(anchor.astype(np.uint64).view(np.int64)),
         pa.array(context.astype(np.uint64).view(np.int64)), pa.array(doc.astype(np.int64)),
         pa.array(stop.astype(np.int32))], ["place", "anchor", "context", "doc_id", "stop"])


def fold(anchor, context, doc, start, stop, window: int) -> Iterator[pa.RecordBatch]:
    """Settle what repeats among these rows, and pass on one document of each context.

    This bounds what a passage that very many documents share sends to one task.
    """
    beyond = stop - start - window
    order = np.lexsort((doc, beyond, context, anchor))
    anchor, context, beyond, doc, start, stop = (x[order] for x in (anchor, context, beyond, doc, start, stop))
    first = np.flatnonzero(runs(anchor, context, beyond))
    later = doc > np.repeat(doc[first], np.diff(np.append(first, len(doc))))
    if later.any():
        d, a, b = merged(doc[later], start[later], stop[later])
        yield _rows(a, mix(d.astype(np.uint64) + a.astype(np.uint64)), np.zeros(len(d)), d, b)
    keep = ~later
    yield _rows((start * window + beyond)[keep], anchor[keep], context[keep], doc[keep], np.zeros(keep.sum()))


def span_rows(anchor, doc, start, stop, settled: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor), pa.array(doc), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32)),
         pa.array(np.full(len(doc), settled))], ["anchor", "doc_id", "start", "stop", "settled"])


def _settle(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Settle sorted rows; keeps one document's rows of one context at most."""
    last = None  # anchor, context (hash and length), smallest document, and whether the anchor is open
    held = [np.zeros(0, np.int64)] * 4
    for batch in batches:
        place, anchor, context, doc, stop = (np.asarray(c) for c in batch.columns)
        known = stop > 0
        if known.any():
            yield span_rows(anchor[known], doc[known], place[known], stop[known], True)
            place, anchor, context, doc = (x[~known] for x in (place, anchor, context, doc))
        if not len(anchor):
            continue
        start, beyond = np.divmod(place, window)
        stop = start + window + beyond
        rows = [anchor, doc, start, stop]
        group, key = runs(anchor), runs(anchor, context, beyond)
        begin = np.flatnonzero(key)
        least = np.repeat(doc[begin], np.diff(np.append(begin, len(doc))))
        goes_on = last is not None and last[0] == anchor[0]
        if goes_on and last[1] == (context[0], beyond[0]):
            least[:begin[1] if len(begin) > 1 else None] = last[2]
        later = doc > least
        borders = np.flatnonzero(group)
        is_open = np.add.reduceat(key.astype(np.int64), borders) > 1
        if goes_on:
            is_open[0] |= last[3] or last[1] != (context[0], beyond[0])
            if is_open[0] and len(held[0]):
                yield span_rows(*held, False)
                held = [x[:0] for x in held]
        if later.any():
            d, a, b = merged(doc[later], start[later], stop[later])
            yield span_rows(np.zeros(len(d), np.int64), d, a, b, True)
        keep = ~later & np.repeat(is_open, np.diff(np.append(borders, len(doc))))
        if keep.any():
            yield span_rows(*(x[keep] for x in rows), False)
        if not (goes_on and len(borders) == 1):
            held = [x[:0] for x in held]
        if not is_open[-1]:
            tail = ~later
            tail[:borders[-1]] = False
            held = [np.concatenate([h, x[tail]]) for h, x in zip(held, rows)]
        last = (anchor[-1], (context[-1], beyond[-1]), least[-1], bool(is_open[-1]))


def settle(rows: DataFrame, window: int) -> DataFrame:
    """Bring equal anchors together and settle equal contexts.

    Returns settled spans, and unsettled ones for anchors with several contexts.
    One shuffle and an external sort; tasks read their rows as a stream.
    """
    return (rows.repartition("anchor").sortWithinPartitions("anchor", "context", F.col("place") % window, "doc_id")
            .mapInArrow(partial(_settle, window=window), SPANS))


def spans_by_document(rows: DataFrame, *more: str) -> DataFrame:
    """One row per document with its spans; as many as the document has room for."""
    return rows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop", *more)).alias("spans"))
