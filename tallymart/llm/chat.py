"""Conversations as training text that provably reads back as the same turns. Built-in functions only.

A turn that quotes a control string could pose as another speaker, or end the loss mask early. So each rendered
conversation is parsed again and compared with its source. While they differ, it is rendered with the next
stronger escaping: none, then of the conflicting strings only, then of every character that could begin one.
"""

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions import ColumnOrName

VERBATIM, CONFLICTS, EVERYTHING = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """A grammar: ``begin``, then each turn between the opening and closing marker of its role.

    A role that is not listed is spelled out after the first of the ``other`` markers. Closing markers must all
    differ, since they tell the parser the role. No marker may begin with a character that escapes consist of.
    """

    begin: str = "<s>"
    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "<<SYS>>", "<</SYS>>"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "", "</s>"),
    )
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    trained_role: str = "assistant"

    def __post_init__(self):
        closings = [*(closing for _, _, closing in self.roles), self.other[2]]
        if (
            not all(closings)
            or len(set(closings)) < len(closings)
            or set(self._leads) & set("&#;0123456789")
        ):
            raise ValueError(
                "closing markers must all differ, and no marker may begin with &, #, ; or a digit"
            )

    def segments(self, turns: ColumnOrName, level: int) -> Column:
        """The rendered conversation as runs of ``text``, each under the ``loss`` mask or not."""

        def of_turn(turn: Column) -> Column:
            opening = F.concat(
                F.lit(self.other[0]),
                self.escape(turn["role"], level),
                F.lit(self.other[1]),
            )
            closing = F.lit(self.other[2])
            for role, opens, closes in self.roles:
                opening = F.when(turn["role"] == role, opens).otherwise(opening)
                closing = F.when(turn["role"] == role, closes).otherwise(closing)
            body = _make_segment(
                self.escape(turn["text"], level), turn["role"] == self.trained_role
            )
            return F.array(_make_segment(opening), body, _make_segment(closing))

        return F.concat(
            F.array(_make_segment(F.lit(self.begin))),
            F.flatten(F.transform(turns, of_turn)),
        )

    def parse(self, text: ColumnOrName) -> Column:
        """The ``role`` and unescaped ``text`` of each turn, up to the first place that breaks the grammar.

        The pattern's quantifiers are possessive, so it never backtracks within a turn and takes linear time.
        """
        leads = re.escape("".join(self._leads))
        body = f"(?:[^{leads}]++|(?!{self._any_marker})[{leads}])*+"
        forms = [
            body.join(map(re.escape, markers))
            for markers in (*(role[1:] for role in self.roles), self.other)
        ]
        pattern = rf"(?:\A{re.escape(self.begin)}|\G(?!\A))({'|'.join(forms)})"

        def read(turn: Column) -> Column:
            def between(opening: str, closing: str) -> Column:
                return F.substr(
                    turn,
                    F.lit(len(opening) + 1),
                    F.length(turn) - len(opening) - len(closing),
                )

            spelled_out = F.split(
                between(self.other[0], self.other[2]), re.escape(self.other[1])
            )
            role = self.unescape(F.get(spelled_out, 0))
            said = F.get(spelled_out, 1)
            for name, opening, closing in self.roles:
                role = F.when(turn.endswith(closing), name).otherwise(role)
                said = F.when(
                    turn.endswith(closing), between(opening, closing)
                ).otherwise(said)
            return F.struct(role.alias("role"), self.unescape(said).alias("text"))

        return F.transform(F.regexp_extract_all(text, F.lit(pattern), 1), read)

    def escape(self, text: Column, level: int) -> Column:
        """Write the first character of conflicting strings as a numeric reference, such as ``&#91;INST]``."""
        if level == VERBATIM:
            return text
        references = "|".join(
            _to_char_reference(character) for character in ["&", *self._leads]
        )
        for character, conflict in [
            ("&", references),
            *((lead, self._any_marker) for lead in self._leads),
        ]:
            where = f"(?={conflict})" if level == CONFLICTS else ""
            text = F.regexp_replace(
                text, where + re.escape(character), _to_char_reference(character)
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`, whatever its level."""
        characters = [*self._leads, "&"]
        return reduce(
            lambda done, one: F.replace(
                done, F.lit(_to_char_reference(one)), F.lit(one)
            ),
            characters,
            text,
        )

    @property
    def _markers(self) -> list[str]:
        markers = [
            self.begin,
            *self.other,
            *(marker for role in self.roles for marker in role[1:]),
        ]
        return [marker for marker in markers if marker]

    @property
    def _any_marker(self) -> str:
        return "|".join(map(re.escape, self._markers))

    @property
    def _leads(self) -> list[str]:
        return sorted({marker[0] for marker in self._markers})


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """One row per ``conv_id``: its ``text``, the same as ``segments`` with the loss mask, and its ``escape_level``.

    Rows are ordered by ``turn``, nulls last, and ties by role and text; repeated rows are repeated turns. A null
    role or text is empty, rows without ``conv_id`` form one conversation, and other columns are ignored. If a
    template is so ambiguous that no escaping reads back, the job fails rather than emit a wrong example.

    A conversation is one training example, so it has to fit in one row. Where one may not, ``turns_per_part`` makes
    an example of each range of so many turn numbers, with its number in ``part`` (null for the turns without one).
    No turn is lost, and the parts of a huge conversation spread over all tasks.
    """
    parts = (
        [F.floor(F.col("turn") / turns_per_part).alias("part")]
        if turns_per_part
        else []
    )
    keys = ["conv_id", "part"] if parts else ["conv_id"]
    said = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    ordered = F.sort_array(
        F.collect_list(
            F.struct(F.isnull("turn"), "turn", F.struct(*said).alias("said"))
        )
    )
    conversations = turns.groupBy("conv_id", *parts).agg(ordered["said"].alias("turns"))

    def attempt(level: int) -> Column:
        rendered = F.array(
            F.struct(
                template.segments("turns", level).alias("segments"),
                F.lit(level).alias("level"),
            )
        )
        return F.get(
            F.filter(
                rendered,
                lambda one: template.parse(_concat_segments(one["segments"]))
                == F.col("turns"),
            ),
            0,
        )

    failure = F.raise_error(
        F.format_string(
            "conversation %s does not read back under this template", "conv_id"
        )
    )
    accepted = F.coalesce(*map(attempt, (VERBATIM, CONFLICTS, EVERYTHING)), failure)
    # As a generator's output, the accepted attempt is computed once however many columns use it.
    formatted = conversations.select(
        *keys, F.inline(F.array(accepted)).alias("segments", "escape_level")
    )
    return formatted.select(
        *keys,
        _concat_segments(F.col("segments")).alias("text"),
        "segments",
        "escape_level",
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Audit formatted conversations: counts and SHA-256 digests of their parsed turns and of the text under loss."""
    trained = F.filter("segments", lambda segment: segment["loss"])
    parsed = formatted.select(
        "conv_id",
        template.parse("text").alias("turns"),
        F.array_join(
            F.transform(trained["text"], lambda text: template.unescape(text)), ""
        ).alias("trained"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _make_segment(text: Column, loss: Column | bool = False) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def _concat_segments(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"
