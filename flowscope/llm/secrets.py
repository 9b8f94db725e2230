"""Finding credentials in texts with a trigram index.

Each rule is a regular expression. From it follows a Boolean query: the runs of
three bytes that any match must hold. An index of the texts of one batch answers
the query, and only the texts it names are searched with the expression. Rules
that need no particular trigram read every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _constants as op
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.llm.arrays import slices, text_buffers
from flowscope.sources.tables import read_table


class Rule(NamedTuple):
    """A kind of secret: matches count if ``group`` has ``shortest`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1
    flags: int = re.ASCII


# A key runs to its END line. If that is missing, it runs over the header fields and base64
# text after the BEGIN line. Line ends may be written as backslash and n, as in JSON.
_LINE_END = r"(?:\r?\n|(?:\\r)?\\n)"
_GAP = r"""(?:\s|\\[nrt]|[>#*"',])*+"""
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_GAP}[A-Z][A-Za-z]*-[A-Z][A-Za-z]*:\x20[^\s\\]++)*"
    rf"(?:{_GAP}[A-Za-z0-9+/=]{{24,}}+|{_LINE_END}[\x20\t>]*[A-Za-z0-9+/=]++(?=[\x20\t]*(?:{_LINE_END}|\Z)))*)")

RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, shortest=6, flags=re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", shortest=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

FINDINGS = "array<struct<kind:string,start:int,stop:int>>"

# More alternatives than this are not spelled out; the query then asks for less.
_SPELLED = 64


def trigram_query(pattern: str, flags: int = 0):
    """What a match must hold: a trigram, ``("and", ...)``, ``("or", ...)``, or None for nothing.

    Trigrams are lower-case bytes, since the index ignores the case of A to Z.
    """
    return _sequence(_parser.parse(pattern, flags))[1]


def _all_of(parts):
    parts = list(dict.fromkeys(p for p in parts if p is not None))
    return parts[0] if len(parts) == 1 else ("and", *parts) if parts else None


def _any_of(parts):
    parts = list(dict.fromkeys(parts))
    return None if None in parts or not parts else parts[0] if len(parts) == 1 else ("or", *parts)


def _trigrams(texts: set[bytes]):
    return _any_of(_all_of(t[i:i + 3] for i in range(len(t) - 2)) for t in sorted(texts))


def _sequence(items) -> tuple[set[bytes] | None, object]:
    """The texts that a sequence matches if they are few, and its query."""
    spelled, needs, whole = {b""}, [], True
    for code, value in items:
        texts, query = _single(code, value)
        if texts is not None and len(spelled) * len(texts) <= _SPELLED:
            spelled = {a + b for a in spelled for b in texts}
            continue
        needs += [_trigrams(spelled), query]
        spelled, whole = {b""}, False
    needs.append(_trigrams(spelled))
    return spelled if whole else None, _all_of(needs)


def _single(code, value) -> tuple[set[bytes] | None, object]:
    if code is op.LITERAL and value < 128:
        return {bytes([value]).lower()}, None
    if code is op.IN and all(c is op.LITERAL and v < 128 for c, v in value):
        return {bytes([v]).lower() for _, v in value}, None
    if code is op.SUBPATTERN:
        return _sequence(value[-1])
    if code is op.AT:
        return {b""}, None
    if code is op.BRANCH:
        found = [_sequence(branch) for branch in value[1]]
        if all(texts is not None for texts, _ in found):
            return set().union(*(texts for texts, _ in found)), _any_of(query for _, query in found)
        return None, _any_of(query for _, query in found)
    if code in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        least, most, inner = value
        texts, query = _sequence(inner)
        if (least, most) == (0, 1) and texts is not None:
            return texts | {b""}, None
        return None, query if least else None
    return None, None


def _named(query) -> set[bytes]:
    if query is None:
        return set()
    return {query} if isinstance(query, bytes) else set().union(*map(_named, query[1:]))


class TrigramIndex:
    """Postings of a batch of texts: for each trigram that rules ask for, the texts that hold it."""

    def __init__(self, texts: pa.Array, trigrams: list[bytes]):
        data, offsets = text_buffers(texts)
        self.size = len(texts)
        data = np.where((data >= 0x41) & (data <= 0x5A), data + np.uint8(32), data).astype(np.int32)
        codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        wanted = np.zeros(1 << 24, bool)
        wanted[[int.from_bytes(t) for t in trigrams]] = True
        at = np.flatnonzero(wanted[codes])
        codes, text = codes[at], np.searchsorted(offsets, at, "right") - 1
        self.postings = {t: np.unique(text[codes == int.from_bytes(t)]) for t in trigrams}

    def candidates(self, query) -> np.ndarray:
        """A mask of the texts that may match."""
        if query is None:
            return np.ones(self.size, bool)
        if isinstance(query, bytes):
            mask = np.zeros(self.size, bool)
            mask[self.postings[query]] = True
            return mask
        join = np.logical_and if query[0] == "and" else np.logical_or
        return join.reduce([self.candidates(part) for part in query[1:]])


def search(texts: pa.Array, rules: tuple[Rule, ...] = RULES) -> list[list[tuple[int, int, str]]]:
    """Start, stop and kind of every finding in each text, by start and then by rule."""
    queries = [trigram_query(r.pattern, r.flags) for r in rules]
    index = TrigramIndex(texts, sorted(set().union(*map(_named, queries))))
    found: list[list] = [[] for _ in range(len(texts))]
    for rank, (rule, query) in enumerate(zip(rules, queries)):
        pattern = re.compile(rule.pattern, rule.flags)
        for i in np.flatnonzero(index.candidates(query)).tolist():
            for m in pattern.finditer(texts[i].as_py() or ""):
                if m.end(rule.group) - m.start(rule.group) >= rule.shortest:
                    found[i].append((m.start(), rank, m.end(), rule.kind))
    return [[(start, stop, kind) for start, _, stop, kind in sorted(f)] for f in found]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
    for batch in batches:
        for part in slices(batch, "text", 4 << 20):
            found = [[{"kind": k, "start": a, "stop": b} for a, b, k in f] for f in search(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, kind)], ["doc_id", "findings"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find credentials in every text by ``RULES``.

    Needs ``doc_id`` and ``text``. Returns ``doc_id`` and ``findings``: kind,
    start and stop in characters, by start and then in the order of the rules.
    Matches of one rule do not overlap; those of different rules may. Null and
    empty texts have none. Each row is searched on its own, repeated rows too.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_find, f"doc_id {id_type}, findings {FINDINGS}")


def _mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 4 << 20):
            texts = part.column("text").to_pylist()
            for i, found in enumerate(search(part.column("text"))):
                end, pieces = 0, []
                for start, stop, kind in found:
                    if stop > end:
                        if start >= end:
                            pieces += [texts[i][end:start], f"[{kind}]"]
                        end = stop
                if found:
                    texts[i] = "".join(pieces) + texts[i][end:]
            at = part.schema.get_field_index("text")
            yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Replace every finding in ``text`` by its kind in brackets; other columns stay."""
    return docs.mapInArrow(_mask, docs.schema)


def _digest(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f.kind, f.start, f.stop)), ",")


def secrets_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    found = find_secrets(read_table(spark, sf_dir, "documents"))
    base = F.filter("findings", lambda f: f.kind.isin("assign", "access", "hex"))
    kinds = F.transform("findings", lambda f: f.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}")
              for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(_digest(base), 256).alias("base_sha256"),
                        _digest(F.col("findings")).alias("spans"))
