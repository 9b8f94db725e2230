"""Column-level building blocks, all native Spark expressions.

Every function here takes and returns a ``Column`` so it stays inside
whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowscope.functions import taxonomy as tx

# Numbers as the flow extractor writes them: decimal, exponent, infinite or NaN.
_NUMBER = r"(?i)^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|[+-]?inf(inity)?|nan)\z"

# Largest magnitude for which a double still holds every whole number exactly.
_EXACT_WHOLE = 9.0e15


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_number(col: Column | str) -> Column:
    """Parse text as a double the way the flow extractor writes numbers.

    Decimal or exponent notation after trimming spaces; ``inf`` or
    ``infinity`` with an optional sign (any case) is infinite; ``nan`` is NaN;
    any other text, or NULL, gives NULL.
    """
    text = F.trim(_c(col).cast("string"))
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_whole(col: Column | str, dtype: str = "int") -> Column:
    """Parse text or a number as a whole number of ``dtype``; NULL unless whole.

    Other notations of a whole number, such as ``80.0`` or ``8e1``, count too and
    keep every digit. Values out of the type's range give NULL.
    """
    text = F.trim(_c(col).cast("string"))
    exact = text.try_cast("decimal(38,18)")
    return F.when(text.rlike(_NUMBER), F.coalesce(
        text.try_cast(dtype), F.when(exact % 1 == 0, exact.try_cast(dtype))))


def is_infinite(col: Column | str) -> Column:
    """True when a double is plus or minus infinity; NULL stays NULL."""
    return F.abs(_c(col)) == F.lit(float("inf"))


def is_finite(col: Column | str) -> Column:
    """True for a number that is neither NULL, NaN nor infinite.

    Spark orders NaN above infinity. ``col`` is named once, since a filter works out an expression anew
    wherever it stands, and it may parse text.
    """
    return F.coalesce(F.abs(_c(col)) < F.lit(float("inf")), F.lit(False))


def attack_family(label: Column | str, families: dict[str, str] | None = None) -> Column:
    """Map an original label to its attack family by exact match; else OTHER."""
    families = tx.LABEL_FAMILIES if families is None else families
    label = _c(label)
    expr = None
    for raw, family in families.items():
        expr = (F.when(label == F.lit(raw), F.lit(family)) if expr is None
                else expr.when(label == F.lit(raw), F.lit(family)))
    return expr.otherwise(F.lit(tx.UNMAPPED)) if expr is not None else F.lit(tx.UNMAPPED)


def protocol_name(protocol: Column | str) -> Column:
    """ICMP, TCP or UDP for 1, 6 or 17; otherwise the number as text."""
    p = _c(protocol)
    expr = None
    for num, name in tx.PROTOCOL_NAMES.items():
        expr = F.when(p == num, F.lit(name)) if expr is None else expr.when(p == num, F.lit(name))
    return expr.otherwise(p.cast("string"))


def file_stem(path: Column | str) -> Column:
    """Last path segment (either slash style) without a final ``.csv``.

    The empty string when the value does not end in ``.csv``; no decoding or
    case change.
    """
    return F.regexp_extract(_c(path), r"([^/\\]*)\.csv\z", 1)


def base_name(path: Column | str) -> Column:
    """Last segment of a file URI, percent-decoded, with ``+`` kept as ``+``."""
    last = F.regexp_extract(_c(path), r"([^/]*)$", 1)
    decoded = F.try_url_decode(F.regexp_replace(last, r"\+", "%2B"))
    return F.coalesce(decoded, last)


def class_name(index: Column | str, labels: list[str]) -> Column:
    """Class label at a model index; UNKNOWN for NULL or an index with no label."""
    idx = _c(index)
    arr = F.array(*[F.lit(x) for x in labels]) if labels else F.array().cast("array<string>")
    safe = F.when(
        idx.isNotNull() & (idx >= 0) & (idx < len(labels)) & (idx == F.floor(idx)),
        F.get(arr, idx.cast("int")),
    )
    return F.coalesce(safe, F.lit(tx.UNKNOWN))


def confidence(probability: Column | str) -> Column:
    """Largest class probability, rounded half away from zero to two places."""
    from pyspark.ml.functions import vector_to_array

    p = _c(probability)
    return F.round(F.array_max(vector_to_array(p)), 2)


def split_bucket(key: Column | str, seed: int = tx.SPLIT_SEED) -> Column:
    """Hash bucket 0..99 of a key: the first 8 hex digits of md5('seed:key')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _c(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def snake_case(name: str) -> str:
    """Lower-case a raw column name and join runs of other characters by '_'."""
    return re.sub(r"[^a-z0-9]+", "_", name.strip().lower()).strip("_")


def live_feature_name(raw: str) -> str:
    """Model feature name of a live extractor column."""
    raw = raw.strip()
    if raw == tx.TRAINING_FLOW_TIME:
        raw = tx.LIVE_FLOW_TIME
    return tx.LIVE_FEATURE_RENAMES.get(raw, snake_case(raw))


def json_number(col: Column | str) -> Column:
    """Render a double as JSON number text.

    Whole numbers carry no fraction, infinities are the bare tokens ``Infinity``
    and ``-Infinity``, and NaN or NULL is ``null``.
    """
    d = _c(col).cast("double")
    whole = (F.abs(d) < F.lit(_EXACT_WHOLE)) & (d == F.floor(d))
    return (
        F.when(d.isNull() | F.isnan(d), F.lit("null"))
        .when(d == F.lit(float("inf")), F.lit("Infinity"))
        .when(d == F.lit(float("-inf")), F.lit("-Infinity"))
        .when(whole, d.cast("long").cast("string"))
        .otherwise(d.cast("string"))
    )
