"""Chat formatting that is proved by reading the rendered text back.

Every turn is rendered with the template's marks, the rendered text is parsed by
a deterministic grammar, and the turns it yields are compared with the source.
Turns that do not come back identical have their control strings escaped: one
``~`` goes behind the first character of each control string (``</s>`` becomes
``<~/s>``, ``<~/s>`` becomes ``<~~/s>``), which the parser undoes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, END = "<|im_start|>", "<|im_end|>\n"
CONTROL = r"([<\[])(~*)(\|im_start\|>|\|im_end\|>|/?s>|/?INST\])"
"""Control strings of common chat templates; a tokenizer may turn any of them into a control token."""


def escaped(text: Column) -> Column:
    """``text`` with every control string made harmless, reversibly."""
    return F.regexp_replace(text, CONTROL, "$1~$2$3")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, r"([<\[])~(~*)(\|im_start\|>|\|im_end\|>|/?s>|/?INST\])", "$1$2$3")


def rendered(role: Column, text: Column) -> Column:
    """One turn in the template; roles are percent-encoded, which leaves plain names as they are."""
    return F.concat(F.lit(TURN), F.url_encode(role), F.lit("\n"), text, F.lit(END))


def parsed(formatted: Column) -> Column:
    """Turns (``role, text``) of a rendered text.

    A text part that still holds a control string is not in the grammar and comes
    back as null.
    """
    parts = F.split(formatted, r"<\|im_end\|>\n")

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.length(head) + 2)
        return F.struct(
            F.url_decode(F.substr(head, F.lit(len(TURN) + 1))).alias("role"),
            F.when(~text.rlike(r"[<\[](\|im_start\|>|\|im_end\|>|/?s>|/?INST\])"), unescaped(text)).alias("text"),
        )

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, turns, loss_spans``.

    ``turns`` are read back from ``formatted``; ``loss_spans`` are the start and
    length, in characters of ``formatted``, of the assistant texts.  Turns are
    ordered by ``turn``, then role and text, so ties and repeated rows have one
    order.  Null roles and texts count as empty; rows without a ``conv_id`` form
    one conversation.  A text that cannot be read back identically even when
    escaped is an error.  A conversation is one string, so its turns meet in one task.
    """
    source = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def survives(shown: str) -> Column:
        back = F.col(f"_{shown}")
        return (F.size(back) == 1) & (back[0]["role"] == F.col("role")) & back[0]["text"].eqNullSafe(F.col("text"))

    shown = source.withColumn("plain", rendered(F.col("role"), F.col("text"))).withColumn("_plain", parsed(F.col("plain")))
    shown = shown.withColumn("body", F.when(survives("plain"), F.col("text")).otherwise(escaped(F.col("text"))))
    shown = shown.withColumn("segment", rendered(F.col("role"), F.col("body"))).withColumn("_segment", parsed(F.col("segment")))
    shown = shown.withColumn("segment", F.when(survives("segment"), F.col("segment")).otherwise(
        F.raise_error(F.lit("a turn cannot be read back from its rendered form"))))

    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = (shown.withColumn("place", F.row_number().over(order))
              .withColumn("until", F.sum(F.length("segment")).over(order.rowsBetween(Window.unboundedPreceding, 0))))
    span = F.struct((F.col("until") - len(END) - F.length("body")).alias("start"), F.length("body").cast("bigint").alias("length"))
    whole = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "segment"))).alias("segments"),
        F.array_sort(F.collect_list(F.when(F.col("role") == "assistant", span))).alias("loss_spans"))
    whole = whole.select("conv_id", F.concat_ws("", F.col("segments")["segment"]).alias("formatted"), "loss_spans")
    return whole.select("conv_id", "formatted", parsed(F.col("formatted")).alias("turns"), "loss_spans")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the text under the loss mask, both read from the formatted text."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    masked = F.transform("loss_spans", lambda s: unescaped(F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return (format_conversations(conversations)
            .withColumn("loss_text", F.concat_ws("", masked))
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                    F.sha2(F.concat_ws("", said).cast("binary"), 256).alias("turns_sha256"),
                    F.length("loss_text").cast("bigint").alias("loss_chars"),
                    F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars")))
