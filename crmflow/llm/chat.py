"""Format conversations for training as text segments, each with a loss flag.

A template defines the markers around each role's text and a finite-state machine whose state is
the previous role. Each transition depends only on the preceding turn, so very long conversations
can be split into slices and formatted by separate tasks.
"""

import hashlib
import re
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    map_from_arrays,
    md5,
    posexplode,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crmflow.llm.frames import to_sortable_string
from crmflow.llm.tasks import SLICE_ROWS, prepare_tasks, sanitize_text
from crmflow.operators.timeline import (
    Timeline,
    next_value,
    previous_value,
    running_total,
)

# Initial state of the state machine, before the first turn.
START = None

_SUMMARY_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, turns_out_of_order long"
)


@dataclass(frozen=True)
class Role:
    """A role's opening and closing markers, with loss flags for its text and closing marker."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A conversation format and its valid role transitions.

    ``transitions`` maps ``START`` and each role to the roles that may follow it, and
    ``final_roles`` lists the roles that may end a conversation. Undeclared roles are written by
    name, using the ``other_role`` markers: before the name, after the name and after the text.
    Every marker starts with one of ``controls``, which input text must not be able to inject.
    """

    beginning: str
    roles: Mapping[str, Role]
    other_role: tuple[str, str, str]
    transitions: Mapping[str | None, Collection[str]]
    final_roles: Collection[str]
    controls: Sequence[str]

    def __post_init__(self) -> None:
        openings = [self.other_role[0], *(role.opening for role in self.roles.values())]
        closings = [
            *self.other_role[1:],
            *(role.closing for role in self.roles.values()),
        ]
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string has two characters or more, and no backslash"
            )
        if not all(
            marker.startswith(tuple(self.controls)) for marker in openings + closings
        ):
            raise ValueError("Every marker must begin with a control string")
        if any(
            sum(marker.startswith(prefix) for prefix in openings) > 1
            for marker in openings
        ):
            raise ValueError("No opening marker may begin with another")
        if any(
            marker.startswith(marker[i:])
            for marker in closings
            for i in range(1, len(marker))
        ):
            raise ValueError("A closing marker may not end as it begins")
        referenced_roles = {
            *self.transitions,
            *chain(*self.transitions.values()),
            *self.final_roles,
        }
        if referenced_roles - {START, *self.roles}:
            raise ValueError("The state machine names a role that is not declared")

    def escape(self, text: Column) -> Column:
        """Insert a backslash after each backslash and each control string's first character."""
        control_pattern = "|".join(rf"\Q{control}\E" for control in self.controls)
        return regexp_replace(text, rf"(?s)\\|(?={control_pattern}).", r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse ``escape`` to recover the original text."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse_turn(self, formatted: str) -> tuple[str, str] | None:
        """Parse one formatted turn into ``(role, text)``, or return ``None`` if incomplete."""
        turn = formatted.removeprefix(self.beginning)
        for name, role in self.roles.items():
            remainder = turn.removeprefix(role.opening)
            if turn.startswith(role.opening) and remainder.endswith(role.closing):
                return name, self.unescape(remainder.removesuffix(role.closing))
        fallback_match = self._other_turn.fullmatch(turn)
        return (
            (self.unescape(fallback_match[1]), self.unescape(fallback_match[2]))
            if fallback_match
            else None
        )

    @cached_property
    def _other_turn(self) -> re.Pattern:
        return re.compile("(.*?)".join(map(re.escape, self.other_role)), re.DOTALL)


INSTRUCTION_TEMPLATE = ChatTemplate(
    beginning="<s>",
    roles={
        "system": Role("<<SYS>>\n", "<</SYS>>\n"),
        "user": Role("[INST] ", "[/INST]\n"),
        "assistant": Role("[REPLY] ", "</s>\n", loss=True),
    },
    other_role=("[ROLE] ", "[TURN] ", "[/TURN]\n"),
    transitions={
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    },
    final_roles=("user", "assistant"),
    controls=(
        *("<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]"),
        *("[REPLY]", "[ROLE]", "[TURN]", "[/TURN]"),
    ),
)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Explode each row of ``conv_id``, ``turn``, ``role`` and ``text`` into three segments.

    Each segment has ``conv_id``, a zero-based ``position`` in the conversation, ``text``, ``loss``
    and its turn's ``error``: null, ``unknown_role``, ``unexpected_role`` or ``unfinished``. Invalid
    turns are still formatted, and the state machine continues from their role.

    Null roles and texts become empty strings, and text length is unlimited. Null turn numbers sort
    last. Rows sharing a turn number, including duplicates, are all kept and ordered by role and
    text hash. Rows with a null ``conv_id`` form a single conversation. Extra columns are ignored,
    and empty input produces an empty result.
    """
    role = sanitize_text("role")
    text = sanitize_text("text")
    prepared_df = turns_df.select(
        struct("conv_id").alias("conversation"),
        role.alias("role"),
        text.alias("text"),
        concat_ws(" ", to_sortable_string(col("turn")), role, md5(text)).alias("place"),
    )
    annotated_df = Timeline(prepared_df, ["conversation"], "place").annotate(
        prepared_df,
        state=previous_value("role"),
        next_role=next_value("role"),
        number=running_total(lit(1)),
    )
    segments_df = annotated_df.withColumn("error", _transition_error(template)).select(
        "*", posexplode(_build_turn_segments(template)).alias("part", "segment")
    )
    return segments_df.selectExpr(
        "conversation.conv_id",
        "3 * (number - 1) + part AS position",
        "segment.*",
        "error",
    )


def summarize_conversations(
    segments_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Re-parse each formatted conversation and compute counts and checksums of its training text.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text of segments flagged for loss. Segments are hashed
    incrementally in order, so only one turn is buffered at a time.
    """
    prepare_tasks(segments_df.sparkSession)
    schema = StructType(
        [segments_df.schema["conv_id"], *StructType.fromDDL(_SUMMARY_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        summaries = (
            (conv_id, *_summarize_conversation(segments, template))
            for conv_id, segments in groupby(rows, itemgetter(0))
        )
        while summary_batch := list(islice(summaries, SLICE_ROWS)):
            yield pa.record_batch(list(zip(*summary_batch, strict=True)), arrow_schema)

    sorted_df = segments_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_df.select("conv_id", "text", "loss", "error").mapInArrow(
        summarize_partition, schema
    )


def _transition_error(template: ChatTemplate) -> Column:
    """Return a turn's error code from ``role``, ``state`` and ``next_role``, or null if valid."""
    role, is_allowed = col("role"), lit(False)
    for state, successors in template.transitions.items():
        is_allowed |= col("state").eqNullSafe(state) & role.isin(*successors)
    return (
        when(~role.isin(*template.roles), "unknown_role")
        .when(~is_allowed, "unexpected_role")
        .when(
            col("next_role").isNull() & ~role.isin(*template.final_roles), "unfinished"
        )
    )


def _build_turn_segments(template: ChatTemplate) -> Column:
    """Build an array of a turn's opening marker, escaped text and closing marker segments."""

    def get_role_attribute(attribute: str, default: Column | str | bool) -> Column:
        values = lit([getattr(role, attribute) for role in template.roles.values()])
        values_by_role = map_from_arrays(lit(list(template.roles)), values)
        return coalesce(values_by_role[col("role")], lit(default))

    def build_segment(text: Column, loss: Column) -> Column:
        return struct(text.alias("text"), loss.alias("loss"))

    name_prefix, name_suffix, text_suffix = template.other_role
    fallback_opening = concat(
        lit(name_prefix), template.escape(col("role")), lit(name_suffix)
    )
    bos_marker = when(col("number") == 1, template.beginning).otherwise("")
    return array(
        build_segment(
            concat(bos_marker, get_role_attribute("opening", fallback_opening)),
            lit(False),
        ),
        build_segment(template.escape(col("text")), get_role_attribute("loss", False)),
        build_segment(
            get_role_attribute("closing", text_suffix),
            get_role_attribute("closing_loss", False),
        ),
    )


def _summarize_conversation(segments: Iterable[tuple], template: ChatTemplate) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    turn_count = loss_chars = formatted_chars = error_count = 0
    buffer = ""
    for conv_id, text, loss, error in segments:
        formatted_chars += len(text)
        if loss:
            unescaped = template.unescape(text)
            loss_hash.update(unescaped.encode())
            loss_chars += len(unescaped)
        buffer += text
        if turn := template.parse_turn(buffer):
            turns_hash.update("{}\n{}\n".format(*turn).encode())
            turn_count = turn_count + 1
            error_count = error_count + (error is not None)
            buffer = ""
    if buffer:
        raise ValueError(f"Conversation {conv_id} was not formatted with this template")
    return (
        turn_count,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        error_count,
    )
