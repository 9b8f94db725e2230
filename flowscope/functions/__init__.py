"""Column functions and fixed vocabularies."""

from flowscope.functions.columns import (
    attack_family,
    base_name,
    class_name,
    confidence,
    file_stem,
    is_finite,
    is_infinite,
    json_number,
    live_feature_name,
    parse_number,
    parse_whole,
    protocol_name,
    snake_case,
    split_bucket,
)

__all__ = [
    "attack_family",
    "base_name",
    "class_name",
    "confidence",
    "file_stem",
    "is_finite",
    "is_infinite",
    "json_number",
    "live_feature_name",
    "parse_number",
    "parse_whole",
    "protocol_name",
    "snake_case",
    "split_bucket",
]
