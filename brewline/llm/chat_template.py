r"""Chat template for formatting a conversation as one training text and parsing it back.

    <s>[SYS]Be brief.[/SYS][INST]Hello?[/INST][ASST]Hello.</s>[ROLE]tool[/ROLE]42[/TURN]

Control strings in a text or role are escaped with a backslash after the first character, so
``</s>`` becomes ``<\/s>`` and can't end a turn. Already escaped control strings get an additional
backslash, which makes the escaping reversible. All other text is left unchanged.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    first,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from brewline.llm.corpus import null_to_empty

BOS_TOKEN = "<s>"
TRAINED_ROLE = "assistant"

# Opening and closing turn delimiters for the standard roles, followed by those for any other role.
TURN_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ASST]", "</s>"),
}
ROLE_OPENER = "[ROLE]"
ROLE_CLOSER = "[/ROLE]"
OTHER_CLOSER = "[/TURN]"

_OPENERS = [opener for opener, _ in TURN_DELIMITERS.values()]
_CLOSERS = [*(closer for _, closer in TURN_DELIMITERS.values()), OTHER_CLOSER]
CONTROL_STRINGS = [BOS_TOKEN, *_OPENERS, ROLE_OPENER, ROLE_CLOSER, *_CLOSERS]

# Matches the first character of an escaped or unescaped control string.
_CONTROL_START = r"(?=[<\[])({})".format(
    "|".join(
        rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
)


def escape(text: Column) -> Column:
    return regexp_replace(text, _CONTROL_START, r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, _CONTROL_START + r"\\", "$1")


def format_turns(
    turns: DataFrame, conversation_keys: Sequence[str], carried: Sequence[str] = ()
) -> DataFrame:
    """Aggregate turns (``position``, ``role``, ``text``) into one row per conversation.

    Adds the ``formatted`` text and its ``loss_spans``: the zero-based ``start`` and the ``length``,
    in UTF-8 bytes, of each assistant text. Null roles and texts are treated as empty. The
    ``carried`` columns are passed through and must be constant within a conversation.
    """
    role = null_to_empty("role")
    custom_role_opener = concat(lit(ROLE_OPENER), escape(role), lit(ROLE_CLOSER))
    opener = custom_role_opener
    closer = lit(OTHER_CLOSER)
    for name, delimiters in TURN_DELIMITERS.items():
        opener = when(role == name, delimiters[0]).otherwise(opener)
        closer = when(role == name, delimiters[1]).otherwise(closer)
    delimited_turns = turns.select(
        *conversation_keys,
        *carried,
        "position",
        (role == TRAINED_ROLE).alias("trained"),
        opener.alias("opener"),
        escape(null_to_empty("text")).alias("body"),
        closer.alias("closer"),
    )

    turn = concat("opener", "body", "closer")
    window_spec = Window.partitionBy(*conversation_keys).orderBy("position")
    end = F.sum(octet_length(turn)).over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    start = len(BOS_TOKEN) + end - octet_length("closer") - octet_length("body")
    span = struct(
        start.cast("int").alias("start"), octet_length("body").alias("length")
    )
    sorted_turns = sort_array(collect_list(struct("position", turn.alias("turn"))))
    return (
        delimited_turns.withColumn("span", when(col("trained"), span))
        .groupBy(*conversation_keys)
        .agg(
            *(first(name).alias(name) for name in carried),
            concat(lit(BOS_TOKEN), array_join(sorted_turns["turn"], "")).alias(
                "formatted"
            ),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of turns with ``role`` and unescaped ``text``."""
    raw_turns = split(
        substr(formatted, lit(len(BOS_TOKEN) + 1)), _regex_alternation(_CLOSERS)
    )
    opener_pattern = rf"(?s)^(?:{_regex_alternation(_OPENERS)}|{re.escape(ROLE_OPENER)}(.*?){re.escape(ROLE_CLOSER)})"

    def parse_turn(turn: Column) -> Column:
        role = unescape(regexp_extract(turn, opener_pattern, 1))
        for name, (opener, _) in TURN_DELIMITERS.items():
            role = when(turn.startswith(opener), name).otherwise(role)
        text = unescape(regexp_replace(turn, opener_pattern, ""))
        return struct(role.alias("role"), text.alias("text"))

    return transform(array_remove(raw_turns, ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span, in order."""

    def extract_spans(encoded: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return unescape(
                substring(encoded, span["start"] + 1, span["length"]).cast("string")
            )

        return transform(loss_spans, extract_span)

    # Wrap the conversation in a single-element array so that it is copied once, not once per span.
    return transform(array(formatted.cast("binary")), extract_spans)[0]


def _regex_alternation(strings: Sequence[str]) -> str:
    return "|".join(map(re.escape, strings))
