"""Find, sort and redact text spans using built-in Spark functions.

A span has a ``kind``, a ``start`` and an exclusive ``end``, measured in code points. Runtime is
near-linear in text length regardless of the number of spans, since the text is never rescanned per span.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    substring,
    transform,
    upper,
    when,
)

from balancete.llm.expressions import let, make_struct, prefix_scan
from balancete.llm.rows import with_struct_fields

CONTEXT_CHARS = 32

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_matches(
    text: Column, kind: str, pattern: str, needs: str | None = None
) -> Column:
    """Return a pattern's leftmost non-overlapping matches as spans, each with its ``value`` and context.

    ``before`` and ``after`` hold up to ``CONTEXT_CHARS`` characters, truncated at the adjacent
    match. ``needs`` is a cheaper prefilter pattern that must match every text that ``pattern`` matches.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return make_struct(
                kind=lit(kind),
                start=end - length(values[i]),
                end=end,
                value=values[i],
                before=right(gaps[i], lit(CONTEXT_CHARS)),
                after=left(gaps[i + 1], lit(CONTEXT_CHARS)),
            )

        return transform(
            prefix_scan(
                transform(values, lambda value, i: length(gaps[i]) + length(value))
            ),
            build_span,
        )

    def locate_matches(values: Column) -> Column:
        return when(
            size(values) > 0,
            let(split(text, pattern), lambda gaps: build_spans(values, gaps)),
        )

    spans = let(regexp_extract_all(text, lit(pattern), 0), locate_matches)
    return coalesce(when(text.rlike(needs), spans) if needs else spans, array())


def find_overlapping_matches(
    text: Column, kind: str, pattern: str, needs: str
) -> Column:
    """Like :func:`find_matches`, but match at every start position and don't truncate context at adjacent matches."""
    # Consume only the first character of each match, so the next match can start inside it.
    lookahead_pattern = f"(?=({pattern})((?s:.{{0,{CONTEXT_CHARS}}})))(?s:.)"

    def locate_spans(values: Column, gaps: Column, right_contexts: Column) -> Column:
        def build_spans(left_segments: Column) -> Column:
            def build_span(chars_consumed: Column, i: Column) -> Column:
                context_segments = F.slice(
                    left_segments,
                    greatest(i + 1 - CONTEXT_CHARS, lit(1)),
                    least(i, context_size) + 1,
                )
                return make_struct(
                    kind=lit(kind),
                    start=chars_consumed - 1,
                    end=chars_consumed - 1 + length(values[i]),
                    value=values[i],
                    before=right(concat_ws("", context_segments), context_size),
                    after=right_contexts[i],
                )

            return transform(
                prefix_scan(transform(values, lambda value, i: length(gaps[i]) + 1)),
                build_span,
            )

        def build_left_segment(gap: Column, i: Column) -> Column:
            return concat_ws(
                "", left(get(values, i - 1), lit(1)), right(gap, context_size)
            )

        return let(transform(gaps, build_left_segment), build_spans)

    def locate_matches(values: Column) -> Column:
        context_parts = make_struct(
            gaps=split(text, lookahead_pattern),
            afters=regexp_extract_all(text, lit(lookahead_pattern), 2),
        )
        return when(
            size(values) > 0,
            let(
                context_parts,
                lambda parts: locate_spans(values, parts.gaps, parts.afters),
            ),
        )

    context_size = lit(CONTEXT_CHARS)
    return coalesce(
        when(
            text.rlike(needs),
            let(regexp_extract_all(text, lit(lookahead_pattern), 1), locate_matches),
        ),
        array(),
    )


def find_valid_matches(
    text: Column,
    kind: str,
    pattern: str,
    is_valid: Callable[[Column], Column],
    needs: str | None = None,
) -> Column:
    """Return the :func:`find_matches` spans whose value passes ``is_valid``. Rejected matches aren't rescanned."""
    return F.filter(
        find_matches(text, kind, pattern, needs), lambda match: is_valid(match.value)
    )


def combine_spans(
    confirmed: Column, candidates: Column, kinds: Sequence[str]
) -> Column:
    """Combine all ``confirmed`` spans with the ``candidates`` that aren't contained in a preceding span.

    The result is sorted by start, then by the order of ``kinds``. Candidates have a ``score``, and the
    higher score wins between spans with the same offsets. Confirmed spans have a null score.
    """

    def with_longest_first_key(span: Column, score: Column) -> Column:
        return make_struct(
            start=span.start,
            short=-span.end,
            doubt=-score,
            kind=span.kind,
            end=span.end,
            score=score,
        )

    def drop_contained_candidates(spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: span.score.isNull()
                | (i == 0)
                | (span.end > get(max_ends, i - 1)),
            )

        return let(prefix_scan(spans.end, greatest), filter_by_max_end)

    def with_output_order_key(span: Column) -> Column:
        output_span = make_struct(
            kind=span.kind, start=span.start, end=span.end, score=span.score
        )
        return make_struct(
            start=span.start,
            place=array_position(lit(list(kinds)), span.kind),
            span=output_span,
        )

    all_spans = concat(
        transform(
            confirmed,
            lambda span: with_longest_first_key(span, lit(None).cast("double")),
        ),
        transform(candidates, lambda span: with_longest_first_key(span, span.score)),
    )
    return sort_array(
        transform(
            let(sort_array(all_spans), drop_contained_candidates), with_output_order_key
        )
    ).span


def with_redactions(docs: DataFrame, spans: Column) -> DataFrame:
    """Add ``spans``, evaluated once per row, and ``redacted``, the ``text`` with those spans masked."""
    spans_df = with_struct_fields(docs, make_struct(spans=spans), ["spans"])
    return spans_df.withColumn("redacted", redact(col("text"), col("spans")))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``, merging overlapping spans. ``spans`` must be sorted by start."""

    def build_redacted_text(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            # The decoder strips a leading byte order mark, so prepend one to preserve any in the text itself.
            return decode(concat(lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= prev_end,
                concat(slice_text(prev_end, span.start), placeholder),
            )

        tail = slice_text(
            element_at(max_ends, -1), (length(utf32_bytes) / 4).cast("int")
        )
        return concat_ws("", transform(spans, build_segment), tail)

    # UTF-32 uses four bytes per code point, so slicing doesn't need to scan from the start of the text.
    utf32_bytes = encode(text, "UTF-32")
    max_ends = prefix_scan(spans.end, greatest)
    return when(
        size(spans) > 0,
        let(
            utf32_bytes,
            lambda encoded: let(
                max_ends, lambda ends: build_redacted_text(encoded, ends)
            ),
        ),
    ).otherwise(text)
