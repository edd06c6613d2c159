"""Spans of a text as (kind, start, end), counted in code points from 0, the end exclusive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string, start:int, end:int>"
SPANS = f"array<{SPAN}>"
PIECE = 1024  # code points of a text, or numbers of an array, that are looked at together


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, where lambdas inside `use` see the value instead of calculating it for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(numbers: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """`merge` of 0 and all numbers up to each place; null from the first null on.

    Appending copies an array, so short pieces are built first and joined at the end.
    """
    no_numbers, no_pieces = F.array().cast("array<int>"), F.array().cast("array<array<int>>")

    def append(state: Column, number: Column) -> Column:
        last = merge(state.last, number)
        return F.struct(last.alias("last"), F.concat(state.all, F.array(last)).alias("all"))

    def append_piece(state: Column, piece: Column) -> Column:
        start = F.struct(state.last.alias("last"), no_numbers.alias("all"))
        return once(
            F.aggregate(piece, start, append),
            lambda part: F.struct(part.last.alias("last"), F.concat(state.all, F.array(part.all)).alias("all")),
        )

    start = F.struct(F.lit(0).alias("last"), no_pieces.alias("all"))
    return once(
        numbers,
        lambda whole: F.aggregate(
            F.transform(
                F.sequence(F.lit(0), F.floor(F.size(whole) / PIECE).cast("int")),
                lambda i: F.slice(whole, i * PIECE + 1, PIECE),
            ),
            start,
            append_piece,
            lambda state: F.flatten(state.all),
        ),
    )


def match_spans(text: Column, pattern: str, kind: str, valid: Callable[[Column], Column] | None = None) -> Column:
    """Spans of the leftmost non-overlapping matches of a pattern that are valid, in time linear in the text."""

    def spans(values: Column) -> Column:
        lengths = F.zip_with(F.split(text, pattern, -1), values, lambda gap, value: F.length(gap) + F.length(value))
        ends = running(F.slice(lengths, 1, F.size(values)), lambda a, b: a + b)

        def span(end: Column, value: Column) -> Column:
            found = F.struct(F.lit(kind).alias("kind"), (end - F.length(value)).alias("start"), end.alias("end"))
            return F.when(valid(value), found) if valid else found

        return F.filter(F.zip_with(ends, values, span), lambda s: s.isNotNull())

    found = once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(F.array()).cast(SPANS)


def with_cuts(text: Column, use: Callable[[Callable[[Column, Column], Column]], Column]) -> Column:
    """`use(cut)`, where `cut(a, b)` is the text between two places, empty unless a < b.

    Spark searches a place from the start of a text, so each cut is made in the pieces around it.
    """

    def cut_pieces(pieces: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            first = F.floor(start / PIECE).cast("int")
            count = F.greatest(F.lit(0), F.floor((end - 1) / PIECE).cast("int") - first + 1)
            near = F.array_join(F.slice(pieces, first + 1, count), "")
            return F.substring(near, start - first * PIECE + 1, F.greatest(F.lit(0), end - start))

        return use(cut)

    return once(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}+"), F.lit(0)), cut_pieces)


def rewrite_spans(text: Column, spans: Column, rewrite: Callable[[Column, Column, Callable], Column]) -> Column:
    """The text with every span rewritten, in time linear in the text.

    `spans` are ordered by start.  `rewrite(span, done, cut)` returns what follows the
    first `done` code points of the text up to the span's end.
    """
    done = F.concat(F.array(F.lit(0)), running(F.transform(spans, lambda s: s.end), F.greatest))

    def rewritten(cut) -> Column:
        # one more place than there are spans: the rest of the text
        parts = F.zip_with(
            spans, done, lambda s, at: F.when(s.isNull(), cut(at, F.length(text))).otherwise(rewrite(s, at, cut))
        )
        return F.array_join(parts, "")

    return with_cuts(text, rewritten)


def ordered_spans(spans: Column, kinds: list[str]) -> Column:
    """Spans by start, those with the same start in the order of `kinds`."""
    order = F.array(*map(F.lit, kinds))
    keyed = F.transform(
        spans, lambda s: F.struct(s.start, F.array_position(order, s.kind).alias("place"), s.kind, s.end.alias("end"))
    )
    return F.transform(
        F.array_sort(keyed), lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))
    )


def span_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s.kind.isin(kinds))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")
