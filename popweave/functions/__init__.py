"""Scalar column expressions."""

from popweave.functions.text import (
    COMMA,
    COMMA_AND_SPACES,
    LONG_PATTERN,
    TRIM_CHARACTERS,
    field,
    java_trim,
    join_fields,
    parse_long,
    split_dropping_trailing,
    split_limited,
)

__all__ = [
    "COMMA",
    "COMMA_AND_SPACES",
    "LONG_PATTERN",
    "TRIM_CHARACTERS",
    "field",
    "java_trim",
    "join_fields",
    "parse_long",
    "split_dropping_trailing",
    "split_limited",
]
