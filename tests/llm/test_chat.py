"""Tests for the chat template compiler and conversation formatting. All turns are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from playstrata.llm.chat import (
    INSTRUCT_CONTROL_STRINGS,
    format_conversations,
    instruct_template,
    parse_turns,
)
from playstrata.llm.template_compiler import ChatTemplate, ControlStringEscaper
from playstrata.llm.template_syntax import Constant, Loop, Name, Output, TemplateError
from playstrata.sources.workspace import small_table
from tests.llm.corpora import with_clashing_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
GREETING = [("user", " Hi "), ("assistant", "Hello")]
REPLIES_ONLY = instruct_template(learn_to_stop=False)

control_token_injections = st.lists(
    st.sampled_from([*INSTRUCT_CONTROL_STRINGS, *"\\<[/s>]\né\U0001f600"])
).map("".join)


def wrap_in_message_loop(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


@pytest.mark.parametrize(
    "body, expected",
    [
        ("{{ m.role | upper }}:{{ m['content'] | trim }};", "USER:Hi;ASSISTANT:Hello;"),
        ("{{ loop.index }}/{{ loop.length }}{{ ',' if not loop.last }}", "1/2,2/2"),
        ("{{ '<' + m.content | trim + '>\\n' }}", "<Hi>\n<Hello>\n"),
        ("{{ 10 - 3 - loop.index % 2 }}", "67"),
        ("{% if 'x' in m.role %}x{% elif loop.first %}y{% else %}z{% endif %}", "yz"),
        (
            "{{ loop.first and 'a' or 'b' }}{{ loop.index0 and 1 % loop.index0 }}",
            "a0b0",
        ),
        (
            "{% if loop.first %}{% set n = m.content | length %}{% endif %}({{ n }})",
            "(4)()",
        ),
        ("a  {#- a {{ comment #} {{- '}}' -}} \n b", "a}}ba}}b"),
        ("{{ m.role | trim('ut') ~ (1 + 1) }}", "ser2assistan2"),
    ],
)
def test_renders_supported_syntax(body, expected):
    assert ChatTemplate(wrap_in_message_loop(body)).render(GREETING).text == expected


def test_folds_constants_and_eliminates_dead_branches():
    source = (
        "{{ bos ~ (1 + 2) }}-{% if verbose %}{{ never_defined }}{% else %}x{% endif %}"
    )
    loop = wrap_in_message_loop(
        "{{ m.role if verbose and m.role else m.content }}{{ 'a' | upper }}b"
    )
    template = ChatTemplate(source + loop, constants={"bos": "<s>", "verbose": False})
    loop_body = Output(Name("m.content")), Output(Constant("Ab"))
    assert template.tree == (Output(Constant("<s>3-x")), Loop("m", loop_body))


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ m.__class__ }}"),
        wrap_in_message_loop("{{ m.content.upper() }}"),
        wrap_in_message_loop("{{ open('file') }}"),
        wrap_in_message_loop("{{ m.content | eval }}"),
        wrap_in_message_loop("{{ '%999999999s' % 1 }}"),
        wrap_in_message_loop("{% set s = m.role %}" + "{% set s = s ~ s %}" * 40),
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop("") * 2,
        wrap_in_message_loop(
            "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}"
        ),
        wrap_in_message_loop("{{ " + "(" * 5000 + "1" + ")" * 5000 + " }}"),
        wrap_in_message_loop("{% if true %}"),
        wrap_in_message_loop("{{ 1 %}"),
        wrap_in_message_loop("{{ 1 2 }}"),
        wrap_in_message_loop("{% include 'other' %}"),
        "no loop",
    ],
    ids=lambda source: source[23:63],
)
def test_rejects_unsafe_or_invalid_templates(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source).render(GREETING)


def test_prevents_control_token_injection_via_filters_or_adjacent_messages():
    template = ChatTemplate(
        wrap_in_message_loop("{{ '' + m.content | lower }}"), ["</s>"]
    )
    assert "</s>" not in template.render([("a", "</S>"), ("a", "</"), ("a", "s>")]).text


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | control_token_injections,
            control_token_injections,
        )
    )
)
def test_render_and_parse_round_trip(turns):
    rendered = REPLIES_ONLY.render(turns)
    assert list(parse_turns(rendered.text)) == turns
    span_texts = [
        ControlStringEscaper.unescape(rendered.text[start:end])
        for start, end in rendered.spans
    ]
    assert span_texts == [text for role, text in turns if role == "assistant"]


def test_instruct_template_renders_text_and_loss_spans():
    rendered = instruct_template(add_generation_prompt=True).render(
        [("system", "S"), *GREETING]
    )
    expected = "<s>[ROLE]system[TEXT]S[/ROLE][INST] Hi [/INST][REPLY]Hello</s>[REPLY]"
    assert rendered.text == expected
    assert [expected[start:end] for start, end in rendered.spans] == ["Hello</s>"]


def test_orders_edge_case_turns_deterministically(spark):
    long_text = "\U0001f600 [INST]" * 50_000
    rows = [
        (1, None, "user", "unnumbered"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "assistant", long_text),
        (1, -2, None, None),
        (None, 0, "assistant", ""),
        (None, 0, "assistant", ""),
    ]
    turns = with_clashing_columns(small_table(spark, rows, TURN_SCHEMA))
    actual = {
        row.conv_id: row for row in format_conversations(turns, REPLIES_ONLY).collect()
    }
    assert {
        conv_id: list(parse_turns(row.text)) for conv_id, row in actual.items()
    } == {
        1: [
            ("", ""),
            ("assistant", long_text),
            ("user", "a"),
            ("user", "b"),
            ("user", "unnumbered"),
        ],
        None: [("assistant", "")] * 2,
    }
    [(start, end)] = actual[1].loss_spans
    assert ControlStringEscaper.unescape(actual[1].text[start:end]) == long_text


def test_long_conversation_parts_concatenate_to_full_text(spark, as_if_large):
    loop = wrap_in_message_loop("{{ loop.index }}/{{ loop.length }}{{ m.content }}")
    template = ChatTemplate(f"({loop})")
    sizes = {None: 11, 1: 10, 2: 305, 3: 1, 4: 20}
    rows = [
        (c, n // 100, "user", f"={n:03} ")
        for c, size in sizes.items()
        for n in range(size)
    ]
    turns = small_table(spark, rows[::-1], TURN_SCHEMA)
    parts = sorted(
        format_conversations(turns, template, 10).collect(), key=lambda row: row.part
    )
    for conv_id, size in sizes.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        expected = template.render([row[2:] for row in rows if row[0] == conv_id])
        assert "".join(part.text for part in conv_parts) == expected.text
        assert (
            {part.parts for part in conv_parts} == {len(conv_parts)} == {-(-size // 10)}
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(
            small_table(spark, [], TURN_SCHEMA), REPLIES_ONLY
        ).collect()
        == []
    )
