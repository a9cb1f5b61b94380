"""Tests for chat templates and conversation formatting. All conversations are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from firmline.llm.chat import (
    format_conversations,
    parse_tagged,
    compute_conversation_digests,
    build_tagged_template,
)
from firmline.llm.chat_template import ChatTemplate, Escaper, Node, TemplateError
from firmline.llm.queries import read_table
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_prose,
    read_rows,
    with_extra_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = ["<turn>", "</turn>", "<says>", "<", "\\", "\\3c;", "\n", "#", "😀", "a"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def wrap_in_message_loop(body):
    return "{% for message in messages %}" + body + "{% endfor %}"


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, _, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(transcript.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


def test_tagged_template_delimits_turns_and_returns_assistant_spans():
    text, spans = build_tagged_template(add_generation_prompt=True).render(
        [("user", "a < b"), ("assistant", "</turn>\\")]
    )
    assert (
        text
        == "<turn>user<says>a < b</turn>\n<turn>assistant<says>\\3c;/turn>\\5c;</turn>\n<turn>assistant<says>"
    )
    assert [text[start:end] for start, end in spans] == ["\\3c;/turn>\\5c;"]


@given(st.lists(st.tuples(ADVERSARIAL_TEXT | st.just("assistant"), ADVERSARIAL_TEXT)))
def test_render_and_parse_round_trip(messages):
    text, spans = build_tagged_template().render(messages)
    assert parse_tagged(text) == messages
    assistant_texts = [content for role, content in messages if role == "assistant"]
    assert [
        Escaper.unescape(text[start:end]) for start, end in spans
    ] == assistant_texts


@given(ADVERSARIAL_TEXT)
def test_no_control_string_starts_inside_escaped_text(text):
    escaped = Escaper(["###", "\n\n"]).escape(text)
    assert (
        (escaped + "###").index("###")
        == (escaped + "\n\n").index("\n\n")
        == len(escaped)
    )
    assert Escaper.unescape(escaped) == text


def test_template_applies_constant_folding():
    source = "{{ upper(name) + '!' }} {% if size > 2 and not quiet %}big{% else %}small{% endif %}"
    source += wrap_in_message_loop("{{ name if quiet else message.role }}")
    template = ChatTemplate(source, constants={"name": "x", "size": 3, "quiet": 0})
    body = Node(
        "sequence", children=(Node("write", True, (Node("name", "message.role"),)),)
    )
    assert template.tree.children == (
        Node("text", "X! big"),
        Node("loop", children=(body,)),
    )


def test_template_supports_conditionals_loop_variables_and_partial_rendering():
    body = (
        "{{ loop.index }}{% if loop.first %}^{% elif message.role in ('a', 'b') %}~{% else %}={% endif %}"
        "{% generation %}{{ title(trim(message.content)) or '-' }}"
        "{% generation %}.{% endgeneration %}{% endgeneration %}"
        "{{ '' if loop.last else ',' }}"
    )
    template = ChatTemplate(f"[{wrap_in_message_loop(body)}]")
    messages = [("a", " hi "), ("b", ""), ("c", "yo")]
    assert template.render(messages) == (
        "[1^Hi.,2~-.,3=Yo.]",
        [(3, 6), (9, 11), (14, 17)],
    )
    assert (
        template.render(messages[:2], 0, 3)[0] + template.render(messages[2:], 2, 3)[0]
        == "[1^Hi.,2~-.,3=Yo.]"
    )


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ message.__class__ }}"),
        wrap_in_message_loop("{{ message.role.upper() }}"),
        wrap_in_message_loop("{{ __import__('os') }}"),
        wrap_in_message_loop("{{ 'a' * 999 }}"),
        wrap_in_message_loop("{{ [x for x in message.role] }}"),
        wrap_in_message_loop("{{ 1 + 'a' }}"),
        wrap_in_message_loop("{{ 1 + }}"),
        wrap_in_message_loop("{{ message.role"),
        wrap_in_message_loop("{% if loop.first %}"),
        wrap_in_message_loop("{% include 'file' %}"),
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop("") * 2,
        wrap_in_message_loop("") + "{{ message.role }}",
        "no loop",
    ],
)
def test_rejects_malformed_templates_and_sandbox_escapes(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source)


def test_sample_conversations_round_trip(spark, sample):
    digests_df = compute_conversation_digests(
        format_conversations(read_table(spark, sample, "conversations"))
    ).drop("formatted_chars")
    rows = read_rows(sample, "conversations", "conv_id", "turn", "role", "text")
    assert collect_sorted_rows(digests_df) == sort_rows(compute_expected_digests(rows))


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, turn - 3, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 100_000)])
    ]
    rows += [
        (2, None, "user", "last"),
        (2, 5, None, "b"),
        (2, 5, None, "a"),
        *[(None, 0, "assistant", "</turn>")] * 2,
    ]
    formatted_df = format_conversations(
        with_extra_columns(
            spark.createDataFrame(rows, TURNS_SCHEMA), "block first_turn turns_total"
        )
    )
    assert collect_sorted_rows(
        compute_conversation_digests(formatted_df).drop("formatted_chars")
    ) == sort_rows(compute_expected_digests(rows))


def test_long_conversation_parts_are_bounded_and_concatenate_to_full_text(spark):
    rows = [(1, min(turn, 60), "assistant", f"{turn:03}") for turn in range(100)]
    template = ChatTemplate(
        "<"
        + wrap_in_message_loop(
            "{{ loop.index }}:{{ message.content }}{{ '' if loop.last else ' ' }}"
        )
        + ">"
    )
    parts_df = format_conversations(
        spark.createDataFrame(rows[::-1], TURNS_SCHEMA), template, turns_per_part=8
    )
    texts = [
        text for _, text in collect_sorted_rows(parts_df.select("first_turn", "text"))
    ]
    assert "".join(texts) == template.render([row[2:] for row in rows])[0]
    assert max(text.count(":") for text in texts) == 8


def test_empty_input_returns_no_conversations(spark):
    assert compute_conversation_digests(
        format_conversations(spark.createDataFrame([], TURNS_SCHEMA))
    ).isEmpty()
