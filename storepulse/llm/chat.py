"""Format conversations for supervised training using only DataFrame functions.

A template defines a finite-state machine and the markers for each role. The state is the role of the
previous turn. For each turn, the machine validates the transition and emits text segments with a loss
mask flag. After an invalid transition it continues from that turn's role, so every error is reported
and no conversation is dropped.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    regexp_extract_all,
    regexp_replace,
    row_number,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from storepulse.operators.ordered import with_preceding_aggregates

# The initial state, and the state after a turn with an unknown role.
START, LOST = "<start>", "<lost>"
# Conversations are processed in buckets of 2 ** SLICE_BITS turn numbers to spread very large ones across tasks.
SLICE_BITS = 12
_NULLS_LAST_SORT_KEY = (1 << 63) - 1
_SORT_COLUMNS = ("place", "role", "text")


@dataclass(frozen=True)
class Role:
    """The markers around a role's text, and the loss mask flags for the text and the closing marker."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format defined by its ``roles``, allowed ``transitions`` and ``final`` states.

    An unknown role is rendered as ``stranger.opening``, its name, ``name_end``, its text and
    ``stranger.closing``. ``reserved`` lists additional strings that must be escaped in text.
    """

    roles: Mapping[str, Role]
    transitions: Mapping[str, tuple[str, ...]]
    final: tuple[str, ...]
    begin: str = "<s>"
    stranger: Role = Role("[ROLE]", "[/ROLE]")
    name_end: str = "[SAYS]"
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        referenced_states = {
            *self.transitions,
            *self.final,
            *(role for roles in self.transitions.values() for role in roles),
        }
        if unknown := referenced_states - {START, LOST, *self.roles}:
            raise ValueError(f"The template has no markers for {sorted(unknown)}.")
        openings = [role.opening for role in (*self.roles.values(), self.stranger)]
        if len({*openings, self.begin}) <= len(openings):
            raise ValueError("Each role needs an opening marker of its own.")
        if any(
            len(token) < 2 or "\\" in token for token in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "Control strings need two or more characters, and no backslash."
            )
        for left, right in product(self.markers, repeat=2):
            overlaps = any(left.endswith(right[:size]) for size in range(1, len(right)))
            if overlaps or (left != right and left in right):
                raise ValueError(
                    f"The markers {left!r} and {right!r} overlap, so a text could not be read back."
                )

    @property
    def markers(self) -> list[str]:
        """All delimiter strings used in a formatted conversation."""
        role_markers = [
            marker
            for role in (*self.roles.values(), self.stranger)
            for marker in (role.opening, role.closing)
        ]
        return sorted({*role_markers, self.name_end, *filter(None, [self.begin])})


INSTRUCT_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>"),
        "user": Role("[INST]", "[/INST]"),
        "assistant": Role("[ANSWER]", "</s>", loss=True),
    },
    transitions={
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    },
    final=("assistant",),
)


def _build_alternation_pattern(literals: Iterable[str]) -> str:
    return "|".join(rf"\Q{literal}\E" for literal in literals)


def escape(text: Column, template: ChatTemplate) -> Column:
    """Double every backslash and insert a backslash after the first character of every control string."""
    control_pattern = _build_alternation_pattern(
        [*template.markers, *template.reserved]
    )
    return regexp_replace(text, rf"(?s)(?=\\|{control_pattern}).", r"$0\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _lookup_or_default(
    key: Column, values: Mapping[str, object], default: object
) -> Column:
    case_expr = when(lit(False), lit(default))
    for name, value in values.items():
        case_expr = case_expr.when(key == name, lit(value))
    return case_expr.otherwise(lit(default))


def _build_segments(template: ChatTemplate) -> Column:
    """Build the array of segments for a turn, given its ``state``."""
    role = col("role")

    def get_role_attribute(attribute: str) -> Column:
        values = {
            key: getattr(role_config, attribute)
            for key, role_config in template.roles.items()
        }
        return _lookup_or_default(role, values, getattr(template.stranger, attribute))

    def build_segment(kind: str, text: Column, loss: Column | bool = False) -> Column:
        return struct(
            lit(kind).alias("kind"), text.alias("text"), lit(loss).alias("loss")
        )

    unknown_role_label = when(
        ~role.isin(*template.roles),
        concat(escape(role, template), lit(template.name_end)),
    )
    segments = array(
        build_segment("begin", when(col("state") == START, template.begin)),
        build_segment(
            "opening", concat_ws("", get_role_attribute("opening"), unknown_role_label)
        ),
        build_segment(
            "text", escape(col("text"), template), get_role_attribute("loss")
        ),
        build_segment(
            "closing", get_role_attribute("closing"), get_role_attribute("closing_loss")
        ),
    )
    return F.filter(segments, lambda segment: segment["text"].isNotNull())


def _normalize_turns(turns: DataFrame) -> DataFrame:
    return turns.select(
        "conv_id",
        col("turn").cast("long"),
        coalesce(col("turn").cast("long"), lit(_NULLS_LAST_SORT_KEY)).alias("place"),
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )


def _apply_transition(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Validate each turn's transition and build its segments. Requires the ``position`` and ``previous`` columns."""
    previous_role = col("previous.role")
    state = (
        when(previous_role.isNull(), START)
        .when(previous_role.isin(*template.roles), previous_role)
        .otherwise(LOST)
    )
    allowed_by_state = {
        from_state: col("role").isin(*roles)
        for from_state, roles in template.transitions.items()
    }
    error_code = (
        when(col("turn").isNull(), "missing_turn")
        .when(col("place") == col("previous.place"), "repeated_turn")
        .when(~col("role").isin(*template.roles), "unknown_role")
        .when(
            ~_lookup_or_default(col("state"), {LOST: True, **allowed_by_state}, False),
            "unexpected_role",
        )
    )
    return turns.withColumn("state", state).select(
        "conv_id",
        "position",
        "turn",
        "role",
        "state",
        error_code.alias("fault"),
        _build_segments(template).alias("segments"),
    )


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Validate and format ``turns`` (conv_id, turn, role, text) for conversations of any size.

    Returns each row's conv_id, zero-based ``position``, turn, role, ``state`` before the turn,
    ``segments`` (kind, text, loss) and ``fault``, if any: ``missing_turn``, ``repeated_turn``,
    ``unknown_role`` or ``unexpected_role``. A null role or text is treated as empty. Turns are ordered by
    turn number (nulls last), then by role and text. Rows with a null conv_id form one conversation.
    """
    aggregates = {
        "previous": (F.max, struct("place", "role")),
        "position": (F.sum, lit(1)),
    }
    indexed_df = with_preceding_aggregates(
        _normalize_turns(turns),
        ["conv_id"],
        _SORT_COLUMNS,
        shiftright("place", SLICE_BITS),
        **aggregates,
    )
    return _apply_transition(indexed_df.fillna({"position": 0}), template)


def _build_validation_aggregates(template: ChatTemplate) -> list[Column]:
    return [
        count("*").alias("n_turns"),
        (count("fault") == 0).alias("valid"),
        max_by("role", "position").isin(*template.final).alias("complete"),
        min_by("fault", when(isnotnull("fault"), col("position"))).alias("first_fault"),
    ]


def validate_conversations(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Return ``n_turns``, the ``valid`` and ``complete`` flags, and ``first_fault`` for each conversation."""
    return formatted_df.groupBy("conv_id").agg(*_build_validation_aggregates(template))


def build_transcripts(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Return one row per conversation with the ``validate_conversations`` columns, ordered ``segments`` and joined ``text``.

    Segments match those of ``format_turns``. Each conversation must fit in a single row, so it is not
    bucketed and its text is shuffled only once.
    """
    window = Window.partitionBy("conv_id").orderBy(*_SORT_COLUMNS)
    window_cols = {
        "previous": lag(struct("place", "role")).over(window),
        "position": row_number().over(window),
    }
    formatted_df = _apply_transition(
        _normalize_turns(turns).withColumns(window_cols), template
    )
    sorted_turns = sort_array(collect_list(struct("position", "segments")))
    transcripts_df = formatted_df.groupBy("conv_id").agg(
        *_build_validation_aggregates(template),
        flatten(sorted_turns["segments"]).alias("segments"),
    )
    return transcripts_df.withColumn("text", array_join("segments.text", ""))


def parse_transcript(
    text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Parse a formatted conversation back into an array of turns (role, text)."""
    roles_by_marker = {role.opening: name for name, role in template.roles.items()}
    unknown_role_pattern = rf"{_build_alternation_pattern([template.stranger.opening])}(.*?){_build_alternation_pattern([template.name_end])}"
    closing_pattern = _build_alternation_pattern(
        role.closing for role in (*template.roles.values(), template.stranger)
    )
    pattern = lit(
        rf"(?s)({_build_alternation_pattern(roles_by_marker)}|{unknown_role_pattern})(.*?)(?:{closing_pattern})"
    )
    groups = [
        regexp_extract_all(text, pattern, n).alias(name)
        for n, name in enumerate(("mark", "name", "text"), 1)
    ]
    return transform(
        arrays_zip(*groups),
        lambda turn: struct(
            _lookup_or_default(
                turn["mark"], roles_by_marker, unescape(turn["name"])
            ).alias("role"),
            unescape(turn["text"]).alias("text"),
        ),
    )


def extract_loss_text(segments: Column) -> Column:
    """Concatenate and unescape the text of all segments that contribute to the loss."""
    return unescape(
        array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )
