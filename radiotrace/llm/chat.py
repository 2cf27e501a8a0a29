"""Deduplicate logged conversation snapshots and render the conversations as training text.

A chat service that logs the full history with every request stores each conversation many times,
once at every length. A rolling hash over the turns gives each conversation prefix a 128-bit key.
A conversation whose full hash matches a proper prefix of another is an earlier snapshot, and is
dropped with an anti join. This shuffles only digests; message text is shuffled once, for rendering.

Each conversation is one output row, so like a document it must fit in a task. Duplicate messages
and the hashes of prefixes shared by many conversations are deduplicated before the shuffle.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiotrace.llm.rows import let, text_or_empty

# Tie-break order for messages with the same turn number.
_ROLES = ["system", "user", "assistant"]


class ChatTemplate(NamedTuple):
    """A turn is rendered as ``opener``, role, ``separator``, text, ``closer`` and ``trailer``."""

    opener: str
    separator: str
    closer: str
    trailer: str = ""


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>", "\n")


def render_maximal_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Deduplicate snapshots and render each remaining conversation as one row."""
    return render_conversations(deduplicate_snapshots(turns), template).select(
        "conv_id", "text", "assistant_spans", "n_turns", "n_copies"
    )


def deduplicate_snapshots(turns: DataFrame) -> DataFrame:
    """Drop conversations that are a prefix of a longer one, and keep the lowest id of duplicates.

    Messages are ordered by ``turn``, nulls last. Ties are broken by role (system, user, assistant,
    any other) and then by a hash of the text. Duplicate rows count once. Null text is treated as
    empty, a null role becomes ``unknown``, and rows with a null ``conv_id`` are dropped. Texts and
    conversations are compared in full, without truncation. Other columns are ignored, and empty
    input returns no rows.

    Args:
        turns: One row per message, with integer ``conv_id`` and ``turn``, ``role`` and ``text``.

    Returns:
        ``conv_id``; ``messages``, an array of ``role`` and ``text`` structs; ``n_turns``, the
        message count; and ``n_copies``, the number of identical logged conversations.
    """
    grouped = _build_messages(turns).groupBy("conv_id")
    digests = grouped.agg(F.expr("sort_array(collect_set(place)).digest AS digests"))
    messages = grouped.agg(
        F.expr("sort_array(collect_set(struct(place, message))) AS placed")
    )
    return messages.join(
        _filter_maximal_conversations(_compute_prefix_hashes(digests)), "conv_id"
    ).selectExpr(
        "conv_id",
        "placed.message AS messages",
        "bigint(size(placed)) AS n_turns",
        "n_copies",
    )


def split_between_exchanges(
    conversations: DataFrame, exchanges_per_part: int
) -> DataFrame:
    """Split the ``messages`` from ``deduplicate_snapshots`` into rows with a zero-based ``part``.

    A new exchange starts when a user message follows an assistant message, so a response is never
    separated from its prompt. A conversation with at most ``exchanges_per_part`` exchanges is
    returned unsplit as part 0.
    """
    if exchanges_per_part < 1:
        raise ValueError("A part must hold at least one exchange.")
    is_start = "i = 0 OR m.role = 'user' AND get(messages, i - 1).role = 'assistant'"
    exchange_starts = (
        f"array_compact(transform(messages, (m, i) -> if({is_start}, i, NULL)))"
    )
    part_length = "nvl(get(cuts, i + 1), size(messages)) - cut"
    parts = f"transform(cuts, (cut, i) -> slice(messages, cut + 1, {part_length}))"
    return conversations.selectExpr(
        "*",
        f"filter({exchange_starts}, (_, i) -> i % {exchanges_per_part:d} = 0) AS cuts",
    ).selectExpr(
        "conv_id", f"posexplode({parts}) AS (part, messages)", "n_turns", "n_copies"
    )


def render_conversations(
    conversations: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Replace ``messages`` with the rendered ``text`` and its ``assistant_spans``.

    The spans are the character ranges to train on, including the closer. Template markers inside a
    message are escaped with a zero-width space so that the message cannot inject a turn.
    """
    markers = [marker for marker in template if marker.strip()]
    marker_pattern = f"(?s)(?={'|'.join(map(re.escape, markers)) or '(?!)'})."

    def format_turn(message: Column) -> Column:
        role, text = (
            F.regexp_replace(message[f], marker_pattern, "$0\u200b")
            for f in ("role", "text")
        )
        return F.struct(
            F.concat(F.lit(template.opener), role, F.lit(template.separator)).alias(
                "head"
            ),
            F.concat(text, F.lit(template.closer)).alias("body"),
            (message["role"] == "assistant").alias("trained"),
        )

    def get_assistant_span(turn: Column, line_end: Column) -> Column:
        end = line_end - len(template.trailer)
        span = F.struct((end - F.length(turn["body"])).alias("start"), end.alias("end"))
        return F.when(turn["trained"], span)

    def concat_turns(turns: Column) -> Column:
        trailer = F.lit(template.trailer)
        lines = F.transform(
            turns, lambda turn: F.concat(turn["head"], turn["body"], trailer)
        )
        line_ends = _prefix_scan(
            F.transform(lines, lambda line: F.length(line)), operator.add
        )
        spans = F.array_compact(F.zip_with(turns, line_ends, get_assistant_span))
        return F.struct(
            F.array_join(lines, "").alias("text"), spans.alias("assistant_spans")
        )

    rendered = let(F.transform("messages", format_turn), concat_turns)
    return conversations.select("*", F.inline(F.array(rendered))).drop("messages")


def _build_messages(turns: DataFrame) -> DataFrame:
    role = F.coalesce(F.col("role").cast("string"), F.lit("unknown"))
    sort_key = F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit((1 << 63) - 1)).alias("turn"),
        F.pmod(F.array_position(F.lit(_ROLES), role) - 1, F.lit(len(_ROLES) + 1)).alias(
            "rank"
        ),
        F.sha2(F.concat_ws(":", F.length(role), role, text_or_empty()), 256).alias(
            "digest"
        ),
    )
    message = F.struct(role.alias("role"), text_or_empty().alias("text"))
    return turns.filter("conv_id IS NOT NULL").select(
        "conv_id", sort_key.alias("place"), message.alias("message")
    )


def _compute_prefix_hashes(conversations: DataFrame) -> DataFrame:
    """Return one row per ``prefix`` hash, with ``whole`` marking the full conversation.

    Each 64-bit half of the hash is the cumulative XOR of the messages hashed with their positions.
    """
    hash_template = "transform(digests, (digest, i) -> xxhash64('{}', i, digest))"
    hash_halves = (
        _prefix_scan(
            F.expr(hash_template.format(half)), lambda a, b: a.bitwiseXOR(b)
        ).alias(half)
        for half in ("low", "high")
    )
    return conversations.select(
        "conv_id",
        F.size("digests").alias("length"),
        F.posexplode(F.arrays_zip(*hash_halves)),
    ).selectExpr("conv_id", "col AS prefix", "pos + 1 = length AS whole")


def _filter_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` for conversations that are not a prefix of a longer one.

    Both sides of the anti join have one row per hash, so common prefixes do not cause skew.
    """
    full_hashes = (
        prefixes.filter("whole")
        .groupBy("prefix")
        .agg(F.expr("min(conv_id) AS conv_id"), F.expr("count(*) AS n_copies"))
    )
    proper_prefixes = prefixes.filter("NOT whole").select("prefix").distinct()
    return full_hashes.join(proper_prefixes, "prefix", "left_anti").drop("prefix")


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive scan of a non-empty array by recursive doubling, in ``O(n log n)``."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc, lambda x, i: F.coalesce(combine(x, F.get(acc, i - stride)), x)
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(initial)))), initial, scan_step
        )

    return let(values, scan)
