r"""Format conversations into token-budgeted training windows using only built-in Spark functions.

Each turn is rendered as ``### role: text</turn>`` on its own line. Within roles and texts, backslashes
are doubled, ``###`` becomes ``#\##`` and ``</turn>`` becomes ``<\/turn>``; a colon in a role becomes ``\:``.
This prevents text from being parsed as a turn delimiter, and unescaping restores the original.

Window boundaries are computed from prefix sums of token counts and always fall between turns. Each
subsequent window repeats the system turn and a limited amount of history. The loss mask covers only
assistant texts that are new in a window, so each one is trained on exactly once.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from balancete.llm.expressions import (
    count_matches,
    let,
    empty_if_null,
    make_struct,
    prefix_scan,
)
from balancete.operators.lookup import Lookup
from balancete.operators.ranking import with_position

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
TEMPLATE_TOKENS = 7

_CONTROL_PATTERN = r"\\|(?<=#)#(?=#)|(?<=<)/(?=turn>)"
_TURN_PATTERN = rf"(?s)\A{TURN_START}((?:[^\\:]++|\\.)*+){ROLE_END}(.*)"
_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")


class Budget(NamedTuple):
    """Per-window limits on total ``tokens`` and on repeated history, which excludes the system turn."""

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256


def estimate_tokens(text: Column) -> Column:
    """Estimate a turn's subword tokens: one per symbol or up to four alphanumerics, plus template overhead."""
    return count_matches(empty_if_null(text), r"[A-Za-z0-9]{1,4}|\S") + TEMPLATE_TOKENS


def format_windows(
    turns: DataFrame,
    budget: Budget | None = None,
    tokens: Column | None = None,
    turns_per_chunk: int = 1024,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per training window.

    The output has ``conv_id``, ``first_turn`` (zero-based index of the first new turn), ``n_repeated``
    (number of repeated turns), ``n_tokens``, the ``formatted`` text, and ``loss_spans`` with a ``start``
    and exclusive ``end`` in code points. ``tokens`` is the per-turn token count including the template,
    and defaults to an estimate. A conversation's first turn is its system turn if the role is ``system``.

    Turns are never truncated or dropped, so an oversized turn produces a window that exceeds the budget.
    Null roles and texts are treated as empty, null token counts as 0, and a null ``conv_id`` as a regular
    key. Null turn numbers sort last, ties are broken by role and text, and duplicate rows are retained.
    Extra columns are ignored, and empty input produces empty output.

    Conversations are processed in chunks of ``turns_per_chunk`` turns, each starting a new window,
    which bounds per-task memory regardless of conversation length.
    """
    budget = budget or Budget()
    if turns_per_chunk <= budget.history_turns:
        raise ValueError("A piece must have more turns than a window's history.")
    tokens = estimate_tokens(col("text")) if tokens is None else tokens
    normalized = turns.select(
        "conv_id",
        struct("conv_id").alias("conversation"),
        isnull("turn").alias("unnumbered"),
        "turn",
        empty_if_null("role").alias("role"),
        empty_if_null("text").alias("text"),
        greatest(tokens.cast("long"), lit(0)).alias("tokens"),
    )
    sorted_turns = sort_array(
        collect_list(struct("is_new", *_TURN_SORT_COLUMNS, "tokens", "may_open"))
    )
    chunked_turns = _chunk_turns(normalized, turns_per_chunk, budget.history_turns)
    chunks = chunked_turns.groupBy("conv_id", "piece").agg(sorted_turns.alias("all"))
    windows = chunks.select(
        "conv_id", "piece", inline(_build_windows(col("all"), budget))
    )
    rendered_turns = transform(
        "turns",
        lambda turn: make_struct(
            role=turn.role, head=_turn_header(turn.role), body=escape(turn.text)
        ),
    )
    lines = transform(
        "written", lambda turn: concat(turn.head, turn.body, lit(TURN_END))
    )
    return windows.withColumn("written", rendered_turns).select(
        "conv_id",
        (col("piece") * turns_per_chunk + col("first_turn")).alias("first_turn"),
        "n_repeated",
        "n_tokens",
        concat_ws("", lines).alias("formatted"),
        _loss_spans(col("written"), col("n_repeated")).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted window into an array of structs with each turn's unescaped ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        return make_struct(
            role=unescape(regexp_extract(turn, _TURN_PATTERN, 1)),
            text=unescape(regexp_extract(turn, _TURN_PATTERN, 2)),
        )

    return transform(array_remove(split(formatted, TURN_END), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the concatenated, unescaped text covered by a window's loss mask."""
    span_texts = transform(
        loss_spans,
        lambda span: substring(formatted, span.start + 1, span.end - span.start),
    )
    return concat_ws("", transform(span_texts, unescape))


def escape(text: Column, pattern: str = _CONTROL_PATTERN) -> Column:
    """Escape the template's control sequences with backslashes."""
    return regexp_replace(text, pattern, r"\\$0")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return regexp_replace(text, r"\\(.)", "$1")


def _turn_header(role: Column) -> Column:
    return concat(lit(TURN_START), escape(role, f":|{_CONTROL_PATTERN}"), lit(ROLE_END))


def _chunk_turns(
    turns: DataFrame, turns_per_chunk: int, history_turns: int
) -> DataFrame:
    """Assign each turn to a chunk (``piece``) with ``is_new`` set, and copy it to later chunks that may repeat it."""
    single_chunk_columns = {
        "piece": lit(0).cast("long"),
        "is_new": lit(True),
        "may_open": lit(True),
    }
    long_conversations = Lookup(
        turns.groupBy("conversation").count().filter(col("count") > turns_per_chunk),
        "conversation",
    )
    if not long_conversations.count:
        # No conversation needs splitting, so partition by conv_id alone, which downstream operations can reuse.
        return turns.repartition("conv_id").withColumns(single_chunk_columns)

    position = col("position")
    turn_chunk = floor((position - 1) / turns_per_chunk)
    last_chunk = floor((col("count") - 1) / turns_per_chunk)
    is_system = (position == 1) & (col("role") == "system")
    max_chunk = when(is_system, last_chunk).otherwise(
        least(last_chunk, floor((position - 1 + history_turns) / turns_per_chunk))
    )
    numbered = with_position(
        long_conversations.join(turns), _TURN_SORT_COLUMNS, ["conversation"]
    )
    exploded = numbered.withColumn("piece", explode(sequence(turn_chunk, max_chunk)))
    chunked = exploded.withColumns(
        {"is_new": col("piece") == turn_chunk, "may_open": position == 1}
    ).drop("count", "position")
    return (
        long_conversations.join(turns, "anti")
        .withColumns(single_chunk_columns)
        .unionByName(chunked)
    )


def _build_windows(turns: Column, budget: Budget) -> Column:
    """Build the windows for one chunk. Turns copied from earlier chunks must precede the new ones."""
    n_system = (turns[0].may_open & (turns[0].role == "system")).cast("int")

    def pack_turns(token_offsets: Column, n_copied: Column) -> Column:
        def window_tokens(history_start: Column, end: Column) -> Column:
            return (
                token_offsets[n_system]
                + token_offsets[end]
                - token_offsets[history_start]
            )

        def start_window(start: Column) -> Column:
            def fits_budget(history_start: Column) -> Column:
                history_fits = (
                    token_offsets[start] - token_offsets[history_start]
                    <= budget.history_tokens
                )
                return (
                    (history_start >= n_system)
                    & history_fits
                    & (window_tokens(history_start, start + 1) <= budget.tokens)
                )

            candidate_starts = sequence(
                greatest(start - budget.history_turns, lit(0)), start
            )
            earliest_start = array_min(F.filter(candidate_starts, fits_budget))
            return make_struct(
                history=coalesce(earliest_start, greatest(start, n_system)), start=start
            )

        def add_turn(spans: Column, turn_index: Column) -> Column:
            is_first = turn_index <= greatest(n_copied, n_system)
            exceeds_budget = ~is_first & (
                window_tokens(element_at(spans, -1).history, turn_index + 1)
                > budget.tokens
            )
            return when(
                exceeds_budget, concat(spans, array(start_window(turn_index)))
            ).otherwise(spans)

        def spans_to_windows(spans: Column) -> Column:
            def build_window(span: Column, index: Column) -> Column:
                end = coalesce(get(spans, index + 1).start, size(turns))
                return make_struct(
                    first_turn=span.start - n_copied,
                    n_repeated=n_system + span.start - span.history,
                    n_tokens=window_tokens(span.history, end),
                    turns=concat(
                        F.slice(turns, 1, n_system),
                        F.slice(turns, span.history + 1, end - span.history),
                    ),
                )

            return transform(spans, build_window)

        return aggregate(
            sequence(n_copied, size(turns) - 1),
            array(start_window(n_copied)),
            add_turn,
            spans_to_windows,
        )

    prefix_sums = array_prepend(prefix_scan(turns.tokens), lit(0).cast("long"))
    bindings = make_struct(
        before=prefix_sums, n_copied=size(F.filter(turns, lambda turn: ~turn.is_new))
    )
    return let(bindings, lambda values: pack_turns(values.before, values.n_copied))


def _loss_spans(rendered_turns: Column, n_repeated: Column) -> Column:
    def assistant_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        return when(
            turn.role == "assistant",
            make_struct(start=end - length(turn.body), end=end),
        )

    turn_ends = prefix_scan(
        transform(
            rendered_turns,
            lambda turn: length(turn.head) + length(turn.body) + len(TURN_END),
        )
    )
    return F.filter(
        zip_with(rendered_turns, turn_ends, assistant_span),
        lambda span, index: span.isNotNull() & (index >= n_repeated),
    )
