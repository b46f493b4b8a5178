"""Round-trip tests for conversation formatting. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from tallymart.llm.chat import (
    CONFLICTS,
    EVERYTHING,
    VERBATIM,
    ChatTemplate,
    format_conversations,
    audit_conversations,
)
from tests.test_plans import get_query_plan

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "[ROLE]",
    "[SAYS]",
    "[/ROLE]",
    "<",
    "[",
    "&",
]
FRAGMENTS += ["&#60;", "&#38;", "#91;", "/s>", "\n", " ", "\\", "$1", "ok", "🙂"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_escapes_only_conflicting_markers(spark):
    rows = [
        (1, 2, "assistant", "Yes & no."),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Is a[0] < 1?"),
    ]
    rows += [(2, 0, "user", "a[0] </s>"), (2, 1, "assistant", "[INST]")]
    plain, adversarial = (
        format_conversations(spark.createDataFrame(rows, SCHEMA))
        .orderBy("conv_id")
        .collect()
    )
    assert (
        plain.text
        == "<s><<SYS>>Be brief.<</SYS>>[INST]Is a[0] < 1?[/INST]Yes & no.</s>"
    )
    assert adversarial.text == "<s>[INST]a[0] &#60;/s>[/INST]&#91;INST]</s>"
    assert (plain.escape_level, adversarial.escape_level) == (VERBATIM, CONFLICTS)
    assert [segment.text for segment in plain.segments if segment.loss] == ["Yes & no."]


def test_adversarial_and_edge_case_conversations_round_trip(spark):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "system", "tool", "[SAYS]", "", None]
    rows = [
        (
            conv_id,
            rng.choice([0, 1, 2, 3, None]),
            rng.choice(roles),
            "".join(rng.choices(FRAGMENTS, k=size)) or None,
        )
        for conv_id in [None, *range(300)]
        for size in rng.choices(range(5), k=rng.randint(1, 5))
    ]
    rows += (
        rows[:20]
        + [(400, 0, "assistant", "<[ long " * 50_000)]
        + [(401, n, "user", "hi") for n in range(3000)]
    )
    turns_by_conv_id, expected = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        turns_by_conv_id[conv_id].append(
            (turn is None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in turns_by_conv_id.items():
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        expected[conv_id] = (
            len(turns),
            digest(transcript),
            len(assistant_text),
            digest(assistant_text),
        )

    source_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS turns", "2 AS segments", "3 AS said"
    )
    assert {
        row.conv_id: row[1:5]
        for row in audit_conversations(format_conversations(source_df)).collect()
    } == expected


def test_splits_long_conversation_without_losing_turns(spark):
    messages = [
        (("user", "assistant")[turn % 2], f"{turn} </s>") for turn in range(1000)
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)] + [
        (1, None, "user", "late")
    ]
    formatted = format_conversations(
        spark.createDataFrame(rows, SCHEMA), turns_per_part=64
    )
    parts = dict(formatted.select("part", ChatTemplate().parse("text")).collect())
    assert parts == {None: [("user", "late")]} | {
        part: messages[64 * part : 64 * part + 64] for part in range(16)
    }


def test_conflict_across_marker_boundary_uses_full_escaping(spark):
    template = ChatTemplate(
        begin="@@", roles=(("user", "@U", "@@!"), ("assistant", "@A", "@."))
    )
    formatted = format_conversations(
        spark.createDataFrame([(1, 0, "assistant", "mail me@")], SCHEMA), template
    )
    row = formatted.select(
        "escape_level", template.parse("text").alias("turns")
    ).first()
    assert (row.escape_level, row.turns) == (EVERYTHING, [("assistant", "mail me@")])


def test_rejects_ambiguous_templates():
    with pytest.raises(ValueError, match="differ"):
        ChatTemplate(roles=(("user", "[U]", "[END]"), ("assistant", "[A]", "[END]")))


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    audited = audit_conversations(
        format_conversations(spark.createDataFrame([], SCHEMA))
    )
    assert audited.isEmpty() and "EvalPython" not in get_query_plan(audited)
