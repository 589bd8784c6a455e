"""Format conversations as training text, with spans for loss masking."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    floor,
    lit,
    size,
    sort_array,
    struct,
    substring,
)

from playstrata.llm.corpus import null_to_empty
from playstrata.llm.ranges import with_positions
from playstrata.llm.template_compiler import ChatTemplate, ControlStringEscaper
from playstrata.sources.workspace import stage

TURNS_PER_PART = 4096

# Length of the text prefix used to spread rows with the same turn number across range partitions.
SORT_PREFIX_LENGTH = 32

INSTRUCT_SOURCE = """
{{- bos_token -}}
{% for message in messages -%}
    {% if message.role == 'user' -%}
        [INST]{{ message.content }}[/INST]
    {%- elif message.role == 'assistant' -%}
        [REPLY]{% generation %}{{ message.content }}{{ eos_token if learn_to_stop }}
        {%- endgeneration %}
        {{- eos_token if not learn_to_stop }}
    {%- else -%}
        [ROLE]{{ message.role }}[TEXT]{{ message.content }}[/ROLE]
    {%- endif %}
{%- endfor %}
{{- '[REPLY]' if add_generation_prompt -}}
"""
INSTRUCT_CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[ROLE]",
    "[TEXT]",
    "[/ROLE]",
)
INSTRUCT_TURN_PATTERN = re.compile(
    r"\[INST\](?P<user>.*?)\[/INST\]"
    r"|\[REPLY\](?P<assistant>.*?)</s>"
    r"|\[ROLE\](?P<role>.*?)\[TEXT\](?P<other>.*?)\[/ROLE\]",
    re.DOTALL,
)

RENDERED_SCHEMA = "text string, loss_spans array<struct<start: int, end: int>>"
SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
RENDERED_TYPE = pa.struct({"text": pa.string(), "loss_spans": pa.list_(SPAN_TYPE)})


def instruct_template(
    learn_to_stop: bool = True, add_generation_prompt: bool = False
) -> ChatTemplate:
    """Build a chat template that supports any role and round-trips through ``parse_turns``.

    The loss applies to assistant replies. ``learn_to_stop`` also includes each reply's EOS token in
    the loss, and ``add_generation_prompt`` appends the opening marker of a new reply.
    """
    constants = {
        "bos_token": "<s>",
        "eos_token": "</s>",
        "learn_to_stop": learn_to_stop,
        "add_generation_prompt": add_generation_prompt,
    }
    return ChatTemplate(INSTRUCT_SOURCE, INSTRUCT_CONTROL_STRINGS, constants)


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and original content of each turn rendered with ``instruct_template``."""
    for turn in INSTRUCT_TURN_PATTERN.finditer(text):
        role = turn["role"] if turn.lastgroup == "other" else turn.lastgroup
        yield ControlStringEscaper.unescape(role), ControlStringEscaper.unescape(
            turn[turn.lastgroup]
        )


def format_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text`` as each conversation's ``text``.

    ``loss_spans`` holds the ``start`` and ``end`` code point offsets of the template's generation
    blocks. A conversation with more than ``turns_per_part`` turns is sorted and rendered across
    multiple tasks and returned as ``parts`` rows with a 0-based ``part`` index. Concatenating their
    texts in order gives the full conversation.

    Rows are ordered by ``turn`` (nulls last), then role, then text. A null role or text is treated
    as an empty string, and texts are never truncated. Rows with a null ``conv_id`` form one
    conversation. Duplicate rows are kept as separate turns. Other columns are ignored, and empty
    input produces no rows.
    """
    rows = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    turn_counts = rows.groupBy("conversation").agg(count("*").alias("total"))
    long_conversations = stage(turn_counts.filter(col("total") > turns_per_part))
    grouped = _group_whole_conversations(
        rows.join(long_conversations, "conversation", "left_anti")
    )
    if not long_conversations.isEmpty():
        grouped = grouped.unionByName(
            _group_conversation_parts(rows, long_conversations, turns_per_part)
        )

    @arrow_udf(RENDERED_SCHEMA)
    def render(messages: pa.Array, parts: pa.Array, totals: pa.Array) -> pa.Array:
        results = []
        for part_messages, part, total in zip(
            messages, parts.to_pylist(), totals.to_pylist()
        ):
            pairs = [
                (message["role"], message["text"]) for message in part_messages.as_py()
            ]
            rendered_part = template.render(pairs, part * turns_per_part, total)
            results.append((rendered_part.text, rendered_part.spans))
        return pa.array(results, RENDERED_TYPE)

    rendered = grouped.withColumn("rendered", render("messages", "part", "total"))
    return rendered.select("conversation.conv_id", "part", "parts", "rendered.*")


def _collect_sorted_messages() -> Column:
    sorted_messages = sort_array(
        collect_list(struct("unnumbered", "turn", "role", "text"))
    )
    return sorted_messages.alias("messages")


def _group_whole_conversations(rows: DataFrame) -> DataFrame:
    # Repartition first, since map-side aggregation of lists would not reduce the shuffle size.
    grouped = (
        rows.repartition("conversation")
        .groupBy("conversation")
        .agg(_collect_sorted_messages())
    )
    part_columns = {"part": lit(0), "parts": lit(1), "total": size("messages")}
    return grouped.withColumns(
        {name: value.cast("bigint") for name, value in part_columns.items()}
    )


def _group_conversation_parts(
    rows: DataFrame, long_conversations: DataFrame, turns_per_part: int
) -> DataFrame:
    """Number the turns of long conversations with a distributed sort and group them into parts."""
    rows = rows.join(long_conversations, "conversation", "left_semi")
    rows = stage(rows.withColumn("opening", substring("text", 1, SORT_PREFIX_LENGTH)))
    sort_keys = ["conversation", "unnumbered", "turn", "role", "opening"]
    numbered_turns = with_positions(rows, sort_keys, lit(1), ties=["text"])
    start_offsets = with_positions(long_conversations, ["conversation"], col("total"))
    part = floor((col("position") - col("first")) / turns_per_part)
    return (
        numbered_turns.join(
            start_offsets.withColumnRenamed("position", "first"), "conversation"
        )
        .groupBy("conversation", "total", part.alias("part"))
        .agg(_collect_sorted_messages())
        .withColumn("parts", ceil(col("total") / turns_per_part))
    )
