"""A chat template whose output can be parsed back losslessly, regardless of message content."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    first,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
)

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``<s>role<sep>text</s>``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each control string, so parsers and tokenizers cannot mistake content for a
    delimiter. ``reserved`` lists the model's other control strings. The loss mask covers the texts
    of ``learnt_role``.
    """

    turn_start: str = "<s>"
    role_end: str = "<sep>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<unk>", "[INST]", "[/INST]")
    learnt_role: str = "assistant"

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if (
                len(control) < 2
                or _ESCAPE in control
                or first_chars.intersection(control[1:])
            ):
                raise ValueError(
                    f"{control!r} cannot be escaped, or may overlap a control string"
                )
        if any(a.startswith(b) for a, b in permutations(self.controls, 2)):
            raise ValueError("No control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings that must be escaped in roles and texts."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def format(
        self,
        turns_df: DataFrame,
        key_cols: Sequence[str],
        attribute_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Concatenate turns (``position``, ``role``, ``text``) into one row per conversation.

        Groups by ``key_cols`` and keeps ``attribute_cols``, which must be constant within a
        conversation. Adds ``n_turns``, ``formatted`` and ``loss_spans``: the zero-based UTF-8 byte
        offsets at which each ``learnt_role`` text starts and ends. A null role or text is treated
        as empty.
        """
        role, text = (self.escape(coalesce(name, lit(""))) for name in ("role", "text"))
        parts_df = turns_df.select(
            *key_cols,
            *attribute_cols,
            "position",
            (col("role") == self.learnt_role).alias("is_learnt"),
            concat(lit(self.turn_start), role, lit(self.role_end)).alias("head"),
            text.alias("body"),
        )
        turn = concat("head", "body", lit(self.turn_end))
        running_window = Window.partitionBy(*key_cols).orderBy("position")
        end = F.sum(octet_length(turn)).over(running_window) - len(
            self.turn_end.encode()
        )
        span = struct((col("end") - octet_length("body")).alias("start"), "end")
        sorted_turns = sort_array(collect_list(struct("position", turn.alias("turn"))))
        return (
            parts_df.withColumn("end", end)
            .groupBy(*key_cols)
            .agg(
                *(first(name).alias(name) for name in attribute_cols),
                count("*").alias("n_turns"),
                array_join(sorted_turns.turn, "").alias("formatted"),
                sort_array(collect_list(when(col("is_learnt"), span))).alias(
                    "loss_spans"
                ),
            )
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

        def parse_turn(turn: Column) -> Column:
            header, text = (
                split_part(turn, lit(self.role_end), lit(n)) for n in (1, 2)
            )
            role = substr(header, lit(len(self.turn_start) + 1))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = split(formatted, rf"\Q{self.turn_end}\E")
        return transform(array_remove(turns, ""), parse_turn)

    def read_learnt_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the texts covered by the loss mask."""

        def extract_span(span: Column) -> Column:
            escaped = substr(
                formatted.cast("binary"), span.start + 1, span.end - span.start
            )
            return self.unescape(escaped.cast("string"))

        return transform(loss_spans, extract_span)

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings."""
        text = replace(text, lit(_ESCAPE), lit(2 * _ESCAPE))
        for control in self.controls:
            text = replace(text, lit(control), lit(control[0] + _ESCAPE + control[1:]))
        return text

    @staticmethod
    def unescape(text: Column) -> Column:
        """Undo :meth:`escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")
