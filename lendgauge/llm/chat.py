"""Conversations as training text with a loss mask, with built-in functions only.

A conversation reads ``<s>[ROLE]user[/ROLE]Hello</s>[ROLE]assistant[/ROLE]Hi</s>``. Within roles
and texts, every control string is replaced by the escape character and a digit, so no message can
pose as a turn, and the original can always be restored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.llm.reply_trees import select_best_paths

BEGIN = "<s>"
ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
TURN_END = "</s>"
ESCAPE = "\N{SYMBOL FOR ESCAPE}"
# What is escaped, each by its place here. Common tokenizers reserve the last two as well.
CONTROL_STRINGS = (ESCAPE, BEGIN, TURN_END, ROLE_OPEN, ROLE_CLOSE, "[INST]", "[/INST]")

_PAGE_SIZE = 512


def format_reply_trees(
    messages: DataFrame,
    branches: int | None = 1,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """One conversation for each of the :func:`~lendgauge.llm.reply_trees.best_paths`.

    That function says what becomes of nulls, ties and repeats. The result has ``conv_id``,
    ``branch``, ``path_score``, the formatted ``text`` and its ``loss_spans``: the ``start`` from 0
    and ``length``, in code points, of every text of the ``loss_roles``, without any marker. An
    empty text gives an empty span. Nothing is truncated, so one path must fit in one row.
    """
    path = ("conv_id", "branch")
    turns = select_best_paths(messages, branches).select(
        *path,
        "path_score",
        "position",
        F.col("role").isin(*loss_roles).alias("has_loss"),
        F.concat(F.lit(ROLE_OPEN), escape(F.col("role")), F.lit(ROLE_CLOSE)).alias(
            "head"
        ),
        escape(F.col("text")).alias("body"),
    )
    tail = F.length("body") + len(TURN_END)
    end = F.sum(F.length("head") + tail).over(
        Window.partitionBy(*path).orderBy("position")
    )
    span = F.struct(
        (len(BEGIN) + end - tail).alias("start"), F.length("body").alias("length")
    )
    written = F.struct(
        "position", F.concat("head", "body", F.lit(TURN_END)).alias("text")
    )
    joined = F.array_join(F.sort_array(F.collect_list(written))["text"], "")
    return (
        turns.withColumn("span", F.when(F.col("has_loss"), span))
        .groupBy(*path)
        .agg(
            F.max("path_score").alias("path_score"),
            F.concat(F.lit(BEGIN), joined).alias("text"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def escape(text: Column) -> Column:
    """``text`` without any control string."""
    for digit, control in enumerate(CONTROL_STRINGS):
        text = F.replace(text, F.lit(control), F.lit(f"{ESCAPE}{digit}"))
    return text


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    for digit, control in reversed(list(enumerate(CONTROL_STRINGS))):
        text = F.replace(text, F.lit(f"{ESCAPE}{digit}"), F.lit(control))
    return text


def parse_turns(conversation: Column) -> Column:
    """The original ``role`` and ``text`` of each turn of a formatted conversation."""

    def parsed(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, ROLE_CLOSE, 1), ROLE_OPEN, -1)
        text = F.substring_index(turn, ROLE_CLOSE, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(conversation, TURN_END), ""), parsed)


def extract_loss_text(conversation: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans.

    Finding a code point means counting from the start, so spans are looked up in short pages.
    """

    def masked(pages: Column) -> Column:
        def covered(span: Column) -> Column:
            page = (span["start"] / _PAGE_SIZE).cast("int")
            within = (span["start"] % _PAGE_SIZE).cast("int")
            touched = F.slice(
                pages,
                page + 1,
                ((within + span["length"]) / _PAGE_SIZE).cast("int") + 1,
            )
            return F.array_join(touched, "").substr(within + 1, span["length"])

        return F.array_join(F.transform(spans, covered), "")

    paged = F.regexp_extract_all(conversation, F.lit(f"(?s).{{1,{_PAGE_SIZE}}}"), 0)
    # As the element of an array, the pages are cut once instead of once per span.
    return unescape(F.transform(F.array(paged), masked)[0])
