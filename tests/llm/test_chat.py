"""All conversations in these tests are synthetic."""

import hashlib
import random
import re

from callgauge.llm.chat import PART_SCHEMA, format_conversations
from callgauge.llm.queries import compute_chat_digests
from tests.llm.corpora import with_clashing_columns

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TURN_SCHEMA = f"conv_id bigint, turn bigint, role string, parts array<{PART_SCHEMA}>"
FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<image>",
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    "s>",
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def generate_adversarial_text(rng):
    return "".join(
        rng.choices([*FRAGMENTS, "\n", "é", "\U0001f600", "$0"], k=rng.randint(0, 12))
    )


def test_attachments_render_as_placeholders_in_order(spark):
    question = [
        {"type": "text", "text": "Is <image> é?"},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        None,
        {"type": "document", "uri": "c.pdf", "pages": 2},
    ]
    answer = [{"text": "Yes"}, {"type": "image"}, {"type": "video", "uri": "d.mp4"}]
    rows = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, None, None, None),
    ]
    (chat,) = format_conversations(spark.createDataFrame(rows, TURN_SCHEMA)).collect()
    assert chat.text == (
        "<s>[INST]user[/INST]Is <\\image> é?\n<image>\n<audio>\n\n<document></s>"
        "<s>[INST]assistant[/INST]Yes\n<image>\n<attachment></s><s>[INST][/INST]</s>"
    )
    assert list(map(tuple, chat.attachments)) == [
        (0, "image", "a.png", 6),
        (0, "audio", "b.wav", 50),
        (0, "document", "c.pdf", 512),
        (1, "image", None, 1),
        (1, "video", "d.mp4", 1),
    ]
    assert chat.attachment_tokens == 570
    ((start, length),) = chat.loss_spans
    assert chat.text.encode()[start : start + length] == b"Yes\n<image>\n<attachment>"


def test_text_and_role_cannot_inject_special_tokens(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            0,
            generate_adversarial_text(rng),
            [{"text": generate_adversarial_text(rng)}] * 2,
        )
        for n in range(300)
    ]
    for chat in format_conversations(
        spark.createDataFrame(rows, TURN_SCHEMA)
    ).collect():
        special_tokens = re.findall(r"</?s>|\[/?INST]|<image>", chat.text)
        assert special_tokens == ["<s>", "[INST]", "[/INST]", "</s>"]


def test_turns_and_loss_text_round_trip(spark):
    rng = random.Random(1)
    ids, turns = [None, *range(60)], [None, *range(6)]
    roles = ["assistant", "assistant", "user", None, "[/INST]"]
    rows = [
        (*map(rng.choice, (ids, turns, roles)), generate_adversarial_text(rng) or None)
        for _ in range(400)
    ]
    rows += rows[:20] + [(99, n, "assistant", f"é{n} " * 20) for n in range(20_000)]
    rows.append((98, 0, "assistant", "<" + "\\" * 300_000 + "s>"))

    expected = {}
    for conv_id in {row[0] for row in rows}:
        messages = sorted(
            (t is None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in messages)
        loss_text = "".join(text for *_, role, text in messages if role == "assistant")
        expected[conv_id] = (
            len(messages),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        )
    digests_df = compute_chat_digests(
        with_clashing_columns(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    )
    assert {row[0]: row[1:5] for row in digests_df.collect()} == expected


def test_long_conversation_is_segmented_losslessly(spark):
    turn_numbers = [*range(-3, 1000), 5, None]
    rows = [
        (1, n, "assistant" if n else "user", [{"text": f"é{n}"}]) for n in turn_numbers
    ]
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA)
    (unsegmented,) = format_conversations(turns_df).collect()
    segments = format_conversations(turns_df, segment_turns=100).collect()
    segments.sort(key=lambda row: (row.segment is None, row.segment))
    assert [row.segment for row in segments] == [*range(-1, 10), None]
    assert "".join(row.text for row in segments) == unsegmented.text

    def extract_loss_texts(row):
        return [
            row.text.encode()[start : start + length]
            for start, length in row.loss_spans
        ]

    assert [
        text for row in segments for text in extract_loss_texts(row)
    ] == extract_loss_texts(unsegmented)


def test_empty_input_returns_no_rows_with_one_shuffle_and_no_python_udfs(spark):
    digests_df = compute_chat_digests(spark.createDataFrame([], MESSAGE_SCHEMA))
    plan = digests_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
    assert digests_df.isEmpty()
