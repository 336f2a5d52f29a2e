"""Formatting of conversations: escaping, loss flags and turn order."""

from hypothesis import given, settings
from hypothesis import strategies as st

from webfunnel.llm.chat_format import ChatTemplate, conversation_digests, format_conversations

TEMPLATE = ChatTemplate()


@settings(max_examples=300)
@given(st.text(alphabet="<|\\turnend>\n ", max_size=40))
def test_escaping_is_reversible(text):
    escaped = TEMPLATE.escape(text)
    assert TEMPLATE.unescape(escaped) == text
    assert TEMPLATE.begin not in escaped and TEMPLATE.end not in escaped


def test_segments_and_odd_rows(spark):
    # Made-up turns: a system prompt, a missing text, and a conversation that starts with the assistant.
    rows = [(1, 0, "system", "be brief"), (1, 1, "user", None), (1, 2, "assistant", "<|end|>\n hi"), (2, 0, "assistant", "x"), (2, None, None, "y"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, loss string")
    segments = format_conversations(turns)
    first = segments.where("conv_id = 1").orderBy("segment").collect()
    assert "".join(s.text for s in first) == "<|turn|>system\nbe brief<|end|>\n<|turn|>user\n<|end|>\n<|turn|>assistant\n<\\|end|>\n hi<|end|>\n"
    assert [TEMPLATE.unescape(s.text) for s in first if s.loss] == ["<|end|>\n hi"]
    assert {r.conv_id: (r.n_turns, r.in_order) for r in conversation_digests(segments).collect()} == {1: (3, True), 2: (2, False)}
    assert format_conversations(turns.limit(0)).count() == 0
