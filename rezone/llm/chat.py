"""Format and parse conversations for chat fine-tuning using only native Spark expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    flatten,
    floor,
    get,
    inline,
    isnull,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from rezone.llm.expressions import let, running_totals

ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


def _alternation_pattern(strings: Iterable[str]) -> str:
    return "|".join(re.escape(string) for string in sorted(set(strings)))


@dataclass(frozen=True)
class ChatTemplate:
    r"""Control strings that delimit turns: ``<s>[INST]Hi[NEXT]Anyone there?[/INST][REPLY]Yes.</s>``.

    Consecutive turns with the same role share one pair of markers and are separated by ``joiner``. For a role
    without markers, its name goes between the first two strings of ``other_role``. Control strings in the text
    are escaped with a backslash after the opening bracket, as in ``[\INST]``, even if backslashes are already there.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(default_factory=ROLE_MARKERS.copy)
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    joiner: str = "[NEXT]"
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        controls = self.control_strings
        well_formed = all(
            re.fullmatch(r"[\[<][^\[\]<>\\]+[\]>]", control) for control in controls
        )
        if not well_formed or len(set(controls)) < len(controls):
            raise ValueError(
                "Control strings must all differ, and look like [NAME] or <name>."
            )

    @property
    def control_strings(self) -> list[str]:
        """All strings reserved by the template."""
        return [
            self.begin,
            self.joiner,
            *self.other_role,
            *(marker for pair in self.markers.values() for marker in pair),
        ]

    @property
    def _before_control(self) -> str:
        return rf"(?=\\*+(?:{_alternation_pattern(control[1:] for control in self.control_strings)}))"

    def escape(self, text: Column) -> Column:
        """Escape the control strings in ``text``."""
        return regexp_replace(text, rf"([\[<]){self._before_control}", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Invert ``escape``."""
        return regexp_replace(text, rf"([\[<])\\{self._before_control}", "$1")

    def opener(self, role: Column) -> Column:
        """Return the opening marker for ``role``."""
        fallback = concat(
            lit(self.other_role[0]), self.escape(role), lit(self.other_role[1])
        )
        return coalesce(
            *(when(role == name, marker) for name, (marker, _) in self.markers.items()),
            fallback,
        )

    def closer(self, role: Column) -> Column:
        """Return the closing marker for ``role``."""
        role_cases = (
            when(role == name, marker) for name, (_, marker) in self.markers.items()
        )
        return coalesce(*role_cases, lit(self.other_role[2]))


TEMPLATE = ChatTemplate()


def _merge_adjacent_turns(turns: Column) -> Column:
    """Group sorted turns into one struct of ``role`` and ``texts`` per consecutive run of the same role."""

    def index_if_run_start(turn: Column, index: Column) -> Column:
        return when(~turn["role"].eqNullSafe(get(turns, index - 1)["role"]), index)

    def build_runs(starts: Column) -> Column:
        def build_run(start: Column, run_index: Column) -> Column:
            end = coalesce(get(starts, run_index + 1), size(turns))
            texts = transform(
                sequence(start, end - 1), lambda index: turns[index]["text"]
            )
            return struct(turns[start]["role"].alias("role"), texts.alias("texts"))

        return transform(starts, build_run)

    return let(array_compact(transform(turns, index_if_run_start)), build_runs)


def _add_role_markers(run: Column, template: ChatTemplate) -> Column:
    """Escape each ``text`` in a run and attach its ``before`` and ``after`` markers and ``trained`` flag."""

    def build_segment(text: Column, index: Column) -> Column:
        return struct(
            when(index == 0, template.opener(run["role"]))
            .otherwise(template.joiner)
            .alias("before"),
            template.escape(text).alias("text"),
            when(index == size(run["texts"]) - 1, template.closer(run["role"]))
            .otherwise("")
            .alias("after"),
            (run["role"] == template.trained_role).alias("trained"),
        )

    return transform(run["texts"], build_segment)


def _concat_with_loss_spans(segments: Column, template: ChatTemplate) -> Column:
    """Concatenate segments into a struct of the full ``text`` and its ``loss_spans``."""
    rendered = transform(
        segments,
        lambda segment: concat(segment["before"], segment["text"], segment["after"]),
    )

    def build_span(segment: Column, end: Column) -> Column:
        length = F.length(segment["text"])
        start = len(template.begin) + end - F.length(segment["after"]) - length
        return when(
            segment["trained"], struct(start.alias("start"), length.alias("length"))
        )

    spans = array_compact(
        zip_with(segments, running_totals(transform(rendered, F.length)), build_span)
    )
    return struct(
        concat(lit(template.begin), array_join(rendered, "")).alias("text"),
        spans.alias("loss_spans"),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = TEMPLATE,
    turns_per_part: int | None = None,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one training text per conversation.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans``: the zero-based ``start`` and ``length``, in code
    points, of each text from the trained role. Each conversation is collected into one value and must fit in task
    memory. For longer conversations, set ``turns_per_part`` to emit one ``part`` per range of that many turn numbers.

    Null texts and roles are treated as empty, null turns sort last, and rows with a null id form one conversation.
    Rows with duplicate turn numbers are all kept, ordered by role and text.
    """
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("bigint")
    )
    message_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    entries = turns.select(
        "conv_id",
        part.alias("part"),
        struct(isnull("turn"), "turn", *message_cols).alias("entry"),
    )
    conversations = entries.groupBy("conv_id", "part").agg(
        sort_array(collect_list("entry")).alias("turns")
    )
    segments = flatten(
        transform(
            let(col("turns"), _merge_adjacent_turns),
            lambda run: _add_role_markers(run, template),
        )
    )
    formatted = let(
        segments,
        lambda bound_segments: _concat_with_loss_spans(bound_segments, template),
    )
    return conversations.select("conv_id", "part", inline(array(formatted)))


def parse_turns(text: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """Parse formatted text into the ``role`` and ``text`` of each turn, splitting merged turns."""
    name_start, name_end, other_closer = template.other_role

    def parse_run(run: Column) -> Column:
        role_name = template.unescape(
            substr(substring_index(run, name_end, 1), lit(len(name_start) + 1))
        )
        role_cases = (
            when(
                run.startswith(opener),
                array(lit(role), substr(run, lit(len(opener) + 1))),
            )
            for role, (opener, _) in template.markers.items()
        )
        return let(
            coalesce(*role_cases, array(role_name, substring_index(run, name_end, -1))),
            split_run,
        )

    def split_run(role_and_body: Column) -> Column:
        return transform(
            split(role_and_body[1], re.escape(template.joiner)),
            lambda message: struct(
                role_and_body[0].alias("role"), template.unescape(message).alias("text")
            ),
        )

    closer_pattern = _alternation_pattern(
        [other_closer, *(closer for _, closer in template.markers.values())]
    )
    runs = array_remove(
        split(substr(text, lit(len(template.begin) + 1)), closer_pattern), ""
    )
    return flatten(transform(runs, parse_run))


def extract_loss_texts(
    text: Column, loss_spans: Column, template: ChatTemplate = TEMPLATE
) -> Column:
    """Extract and unescape the text of each loss span."""

    # UTF-32 is fixed-width, so a span can be located without scanning from the start. Also decode the
    # preceding character so that a leading U+FEFF is not mistaken for a byte-order mark.
    def extract_span(utf32: Column, span: Column) -> Column:
        decoded = decode(
            substring(utf32, 4 * span["start"] - 3, 4 * span["length"] + 4), "UTF-32"
        )
        return template.unescape(substr(decoded, lit(2)))

    return let(
        encode(text, "UTF-32"),
        lambda utf32: transform(loss_spans, lambda span: extract_span(utf32, span)),
    )
