"""Render conversations as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmart.llm.chat_layouts import LAYOUTS, Layout, normalize_turns
from trendmart.operators.ordering import number_rows
from trendmart.operators.skew import HotKeys, skew_join
from trendmart.scratch import materialize, materialize_and_count


@dataclass(frozen=True)
class ChatTemplate:
    """The control tokens that delimit each turn, as ``role, opening, closing``.

    Any other role name is written between the first two tokens of ``other``. Roles and texts are
    escaped by doubling backslashes and inserting one after the first character of each control
    token, so content cannot open or close a turn. A token must not overlap the start of another.
    """

    markers: tuple[tuple[str, str, str], ...] = (
        ("system", "<<SYS>>", "<</SYS>>"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "<s>", "</s>"),
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained_role: str = "assistant"

    def escape(self, text: Column) -> Column:
        tokens = [*self.other, *(token for _, *pair in self.markers for token in pair)]
        token_start_pattern = "|".join(
            f"{re.escape(t[0])}(?={re.escape(t[1:])})" for t in tokens
        )
        # A lookahead on the first character skips the full alternation at most positions.
        first_chars = re.escape("".join(sorted({token[0] for token in tokens})))
        return F.regexp_replace(
            text, rf"(?=[\\{first_chars}])(?:\\|{token_start_pattern})", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def opening(self, role: Column) -> Column:
        fallback = F.concat(
            F.lit(self.other[0]), self.escape(role), F.lit(self.other[1])
        )
        return F.coalesce(
            *(F.when(role == name, token) for name, token, _ in self.markers), fallback
        )

    def closing(self, role: Column) -> Column:
        role_cases = (F.when(role == name, token) for name, _, token in self.markers)
        return F.coalesce(*role_cases, F.lit(self.other[2]))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``role, text`` structs, one per turn."""
        role_start, text_start, role_end = map(re.escape, self.other)
        openings = "|".join(re.escape(opening) for _, opening, _ in self.markers)
        closings = "|".join(
            [role_end, *(re.escape(closing) for _, _, closing in self.markers)]
        )
        header_pattern = rf"(?s)\A(?:{openings}|{role_start}(.*?){text_start})"

        def parse_turn(segment: Column) -> Column:
            role_cases = (
                F.when(segment.startswith(token), name)
                for name, token, _ in self.markers
            )
            role = F.coalesce(
                *role_cases, self.unescape(F.regexp_extract(segment, header_pattern, 1))
            )
            text = self.unescape(F.regexp_extract(segment, f"{header_pattern}(.*)", 2))
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(F.array_remove(F.split(formatted, closings), ""), parse_turn)

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text covered by the loss mask, unescaped and concatenated."""

        def extract_span(span: Column) -> Column:
            return self.unescape(
                formatted.substr(span["start"] + 1, span["end"] - span["start"])
            )

        return F.array_join(F.transform(loss_spans, extract_span), "")


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render records in any of ``layouts`` as ``conv_id, part, n_parts, formatted, loss_spans``.

    Conversations with more than ``turns_per_part`` turns are split into consecutive parts, numbered
    from 0, so no task has to hold a whole one in memory. ``loss_spans`` are the offsets of the
    assistant's texts in ``formatted``, in code points, zero-based and end-exclusive.

    Turns are ordered by ``turn`` with nulls last, with ties broken by role and then text.
    Duplicate rows are kept. Null roles and texts become empty strings, and all rows with a null id
    form one conversation.
    """
    role = F.col("role")
    body = template.escape(F.col("text"))
    closing = template.closing(role)
    rendered = F.concat(template.opening(role), body, closing)
    group_cols = ["conv_id", "part", "n_parts"]
    turn_window = Window.partitionBy(*group_cols).orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    turn_end = F.sum("length").over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    span = F.struct((F.col("end") - F.length(body)).alias("start"), "end")
    turns = F.array_sort(F.collect_list(F.struct("end", rendered.alias("rendered"))))
    return (
        _assign_parts(normalize_turns(records, layouts), turns_per_part)
        .withColumn("length", F.length(rendered))
        .withColumn("end", (turn_end - F.length(closing)).cast("int"))
        .groupBy(*group_cols)
        .agg(
            F.array_join(turns["rendered"], ""),
            F.array_sort(F.collect_list(F.when(role == template.trained_role, span))),
        )
        .toDF(*group_cols, "formatted", "loss_spans")
    )


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``n_parts`` columns to the turns.

    Turns of long conversations are numbered with a range-partitioned sort, so even a single
    conversation is distributed across tasks.
    """
    # Wrap the id in a struct to make the join key null-safe.
    turns = turns.withColumn("chat", F.struct("conv_id"))
    long_chats, n_long_chats = materialize_and_count(
        turns.groupBy("chat")
        .agg(F.ceil(F.count("*") / turns_per_part).alias("n_parts"))
        .filter(F.col("n_parts") > 1)
    )
    parts = turns.withColumns(
        {"part": F.lit(0).cast("bigint"), "n_parts": F.lit(1).cast("bigint")}
    )
    if n_long_chats:
        hot_keys = HotKeys(turns, "chat")
        sort_keys = {
            "unnumbered": F.col("turn").isNull(),
            "origin": F.spark_partition_id(),
        }
        numbered, _ = number_rows(
            materialize(hot_keys.join(turns, long_chats).withColumns(sort_keys)),
            "position",
            ["conv_id", "unnumbered", "turn", "role", "text", "origin"],
        )
        first_positions = materialize(
            numbered.groupBy("chat").agg(F.min("position").alias("first"))
        )
        part = F.floor((F.col("position") - F.col("first")) / turns_per_part)
        parts = hot_keys.join(
            parts, long_chats.select("chat"), "left_anti"
        ).unionByName(
            skew_join(numbered, first_positions, "chat")
            .withColumn("part", part)
            .select(*parts.columns)
        )
    return parts.drop("chat")
