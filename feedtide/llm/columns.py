"""Text column expressions shared by several operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int>>"


def utf8_bytes(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(name).cast("binary"), F.lit(b""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def content_hash(data: Column) -> Column:
    """Return the first 128 bits of the SHA-256 digest, for use as a compact join key."""
    return F.unhex(F.substring(F.sha2(data, 256), 1, 32))


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of an array of spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given their independently sorted ``starts`` and ``ends``.

    The n-th start and the n-th end need not come from the same span, since the union is the same.
    """
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (F.get(ends, i - 1) < start)
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
