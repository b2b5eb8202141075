"""Format conversations with typed content parts as training text, in the JVM.

A turn is rendered as ``<s>[INST]role[/INST]content</s>``. The content is the turn's parts joined by
newlines, with an ``<image>``, ``<audio>`` or ``<document>`` placeholder for each attachment.
Control strings in a text or role are escaped by inserting a backslash after the first character,
even if there are backslashes there already. This keeps them distinct from markup and is reversible.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from callgauge.functions.clock import floor_div

PART_SCHEMA = """struct<
    type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int
>"""

_TURN_START = "<s>"
_ROLE_START = "[INST]"
_ROLE_END = "[/INST]"
_TURN_END = "</s>"
_PLACEHOLDERS = {
    part_type: f"<{part_type}>"
    for part_type in ("image", "audio", "document", "attachment")
}
_CONTROL_STRINGS = (
    _TURN_START,
    _ROLE_START,
    _ROLE_END,
    _TURN_END,
    *_PLACEHOLDERS.values(),
)


@dataclass(frozen=True)
class PartVisitor:
    """Renders each part type and computes the number of tokens the model will expand it to.

    An attachment with a missing or invalid size counts as one patch, second or page. Override a
    ``visit_`` method to follow another model's rules.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Return ``text, type, uri, tokens``. Treat untyped parts as text, null parts as empty."""
        part_type = coalesce(part["type"], lit("text"))
        return (
            when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.visit_other(part))
        )

    def visit_text(self, part: Column) -> Column:
        return _flattened_part(part, escape(coalesce(part["text"], lit(""))), lit(None))

    def visit_image(self, part: Column) -> Column:
        x_patches, y_patches = (
            _unit_count(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return _flattened_part(part, lit(_PLACEHOLDERS["image"]), x_patches * y_patches)

    def visit_audio(self, part: Column) -> Column:
        n_tokens = _unit_count(part["seconds"]) * self.tokens_per_second
        return _flattened_part(part, lit(_PLACEHOLDERS["audio"]), n_tokens)

    def visit_document(self, part: Column) -> Column:
        n_tokens = _unit_count(part["pages"]) * self.tokens_per_page
        return _flattened_part(part, lit(_PLACEHOLDERS["document"]), n_tokens)

    def visit_other(self, part: Column) -> Column:
        return _flattened_part(part, lit(_PLACEHOLDERS["attachment"]), lit(1))


def text_parts(text: Column) -> Column:
    """Wrap a plain-text message in a single-element array of parts."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


def format_turns(turns: DataFrame, visitor: PartVisitor = PartVisitor()) -> DataFrame:
    """Map ``conv_id, turn, role, parts`` rows to ``conv_id, turn, role, content, attachments``.

    ``content`` holds the flattened and escaped parts. A null role or parts array is treated as
    empty. There is no shuffle or aggregation, so this works for a conversation of any length.
    """
    role = coalesce(col("role").cast("string"), lit("")).alias("role")
    parts = transform(coalesce("parts", array()), visitor.visit).alias("parts")
    attachments = transform(
        F.filter("parts", lambda part: part["tokens"].isNotNull()),
        lambda part: struct(
            "turn", *(part[key].alias(key) for key in ("type", "uri", "tokens"))
        ),
    )
    content = array_join("parts.text", "\n").alias("content")
    rendered = turns.select("conv_id", "turn", role, parts)
    return rendered.select(
        "conv_id", "turn", "role", content, attachments.alias("attachments")
    )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_roles: Sequence[str] = ("assistant",),
    segment_turns: int | None = None,
) -> DataFrame:
    """Aggregate ``conv_id, turn, role, parts`` rows into one row per conversation.

    - ``text`` is the formatted conversation.
    - ``loss_spans`` has the content's ``start, length`` per ``loss_roles`` turn, in UTF-8 bytes.
    - ``attachments`` has ``turn, type, uri, tokens`` for each placeholder, in order.
    - ``attachment_tokens`` is the total number of tokens the placeholders expand to.

    Turns are ordered by number (nulls last), then role and content. Duplicate rows are retained,
    and rows with a null ``conv_id`` form one conversation. :func:`format_turns` runs before the
    only shuffle. The remaining work is linear in the length of a conversation, which must fit in
    one row because it is a single training example.

    For conversations that may not fit, set ``segment_turns`` to emit one row per ``segment`` of
    that many turn numbers and distribute the segments across tasks. Concatenating their texts in
    order gives the full text. Turns with a null number form the null segment, which comes last.
    """
    formatted = format_turns(turns, visitor)
    group_keys = ["conv_id"]
    if segment_turns is not None:
        if segment_turns < 1:
            raise ValueError("segment_turns must be positive")
        formatted = formatted.withColumn(
            "segment", floor_div(col("turn"), segment_turns)
        )
        group_keys.append("segment")
    sorted_turns = sort_array(
        collect_list(struct("end", "text", "span", "attachments"))
    )
    conversations = (
        _with_text_offsets(formatted, group_keys, loss_roles)
        .groupBy(group_keys)
        .agg(sorted_turns.alias("turns"))
    )
    all_attachments = flatten("turns.attachments")
    n_tokens = aggregate(
        all_attachments["tokens"], lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return conversations.select(
        *group_keys,
        array_join("turns.text", "").alias("text"),
        array_compact("turns.span").alias("loss_spans"),
        all_attachments.alias("attachments"),
        n_tokens.alias("attachment_tokens"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into an unescaped ``role, text`` struct per turn."""

    def parse_turn(turn: Column) -> Column:
        body = substr(turn, lit(len(_TURN_START + _ROLE_START) + 1))
        return struct(
            unescape(substring_index(body, _ROLE_END, 1)).alias("role"),
            unescape(split_part(body, lit(_ROLE_END), lit(2))).alias("text"),
        )

    return transform(array_remove(split(text, re.escape(_TURN_END)), ""), parse_turn)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Extract, unescape and concatenate the text covered by ``loss_spans``."""

    def concat_spans(encoded: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return unescape(
                substr(encoded, span["start"] + 1, span["length"]).cast("string")
            )

        return array_join(transform(loss_spans, extract_span), "")

    # Pass the bytes as an argument so the cast is evaluated once rather than once per span.
    return transform(array(text.cast("binary")), concat_spans)[0]


def escape(text: Column) -> Column:
    patterns = (
        rf"{re.escape(token[0])}(?=\\*{re.escape(token[1:])})"
        for token in _CONTROL_STRINGS
    )
    return regexp_replace(text, "|".join(patterns), r"$0\\")


def unescape(text: Column) -> Column:
    token_parts = (
        (re.escape(token[0]), re.escape(token[1:])) for token in _CONTROL_STRINGS
    )
    lookarounds = (rf"(?<={prefix}\\)(?=\\*{suffix})" for prefix, suffix in token_parts)
    return regexp_replace(text, rf"\\(?:{'|'.join(lookarounds)})", "")


def _with_text_offsets(
    turns: DataFrame, group_keys: list[str], loss_roles: Sequence[str]
) -> DataFrame:
    """Add each turn's formatted ``text``, ``end`` byte offset in its group, and loss ``span``."""
    cumulative_window = (
        Window.partitionBy(group_keys)
        .orderBy(asc_nulls_last("turn"), "role", "content", "attachments")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    header = lit(_TURN_START + _ROLE_START), escape(col("role")), lit(_ROLE_END)
    length = octet_length("content")
    start = (col("end") - len(_TURN_END) - length).cast("int")
    span = struct(start.alias("start"), length.alias("length"))
    return (
        turns.withColumn("text", concat(*header, "content", lit(_TURN_END)))
        .withColumn("end", F.sum(octet_length("text")).over(cumulative_window))
        .withColumn("span", when(col("role").isin(*loss_roles), span))
    )


def _flattened_part(part: Column, text: Column, n_tokens: Column) -> Column:
    metadata = part["type"].alias("type"), part["uri"].alias("uri")
    return struct(
        text.alias("text"), *metadata, n_tokens.cast("bigint").alias("tokens")
    )


def _unit_count(size: Column) -> Column:
    return when(size.between(1, 2**31), ceil(size)).otherwise(1)
