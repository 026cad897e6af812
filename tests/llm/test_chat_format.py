"""Conversations come back from their rendered text exactly, whatever they say."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from leiledger.llm.chat_format import ChatFormat, Template, format_conversations, read_conversations

#: Made up for the test: pieces of marks, from which texts that imitate turns are put together.
PIECES = ["[INST]", "[/INST]", "[", "]", "<", ">", "\\", "/INST]", "<<SYS>>\n", "\n<</SYS>>\n\n", "</s>", "/s>", "[ROLE]", "[/ROLE]",
          " ", "\n", "ok", "é", "[\\INST]", "<\\\\/s>"]
TEXT = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)
ROLE = st.one_of(st.sampled_from(["user", "assistant", "system", ""]), TEXT)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.tuples(ROLE, TEXT), max_size=5))
def test_round_trip(turns):
    chat = ChatFormat()
    text, learned = chat.format(turns)
    assert chat.parse(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in learned] == [t for r, t in turns if r == "assistant"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(ROLE, st.lists(st.sampled_from(["<|user|>", "<|end|>", "<", "|", "\\", "\n", "a"]), max_size=6).map("".join)), max_size=4))
def test_round_trip_with_another_template(turns):
    chat = ChatFormat(Template({"user": ("<|user|>\n", "<|end|>\n"), "assistant": ("<|bot|>\n", "<|end|>\n")},
                               named=("<|other|>", "<|named|>"), end="<|end|>"))
    assert chat.parse(chat.format(turns)[0]) == turns


def test_plain_texts_are_not_escaped():
    text, learned = ChatFormat().format([("system", "Be brief."), ("user", "Hi \\ [there]"), ("assistant", "Hello")])
    assert text == "<<SYS>>\nBe brief.\n<</SYS>>\n\n[INST] Hi \\ [there] [/INST] Hello</s>"
    assert [text[a:b] for a, b in learned] == ["Hello"]


def test_tables(spark):
    rows = [(1, 1, "assistant", "b", 0), (1, 0, "user", None, 0), (2, 0, None, "[INST] x", 0), (2, None, "user", "</s>", 0),
            (None, 0, "user", "q", 0), (3, 0, "assistant", "same", 0), (3, 0, "assistant", "same", 0), (4, 0, "user", "x" * 500_000, 0)]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, turns int")
    back = {r.conv_id: r for r in read_conversations(format_conversations(table)).collect()}
    assert {k: [tuple(t) for t in r.turns] for k, r in back.items()} == {
        1: [("user", ""), ("assistant", "b")], 2: [("user", "</s>"), ("", "[INST] x")], None: [("user", "q")],
        3: [("assistant", "same")] * 2, 4: [("user", "x" * 500_000)]}
    assert {k: r.learned_text for k, r in back.items()} == {1: "b", 2: "", None: "", 3: "samesame", 4: ""}
    assert read_conversations(format_conversations(table.limit(0))).count() == 0
