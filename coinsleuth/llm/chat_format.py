"""Formatting conversations as training text, and reading them back.

A conversation becomes ``<|turn|>role<|text|>...<|end|>`` blocks. Turns of one role in a
row share a block, with ``<|more|>`` between their texts. Inside roles and texts ``<|`` is
written ``<\\|`` (and ``<\\|`` as ``<\\\\|``, and so on), so no text can pose as a mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(df: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``df`` (conv_id, turn, role, text): its text and loss mask.

    Returns conv_id, ``formatted`` and ``loss_spans``: the (start, length) in code points of
    each text of ``trained_role``, in order. Turns are sorted by turn, then role and text;
    null turns come first, repeated rows stay, null roles and texts are empty. Rows without
    conv_id form one conversation. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    talks = df.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    # Adjacent turns of one role merge into a block with several texts.
    def merge(blocks: Column, turn: Column) -> Column:
        last = F.try_element_at(blocks, F.lit(-1))
        joined = F.struct(last.role.alias("role"),
                          F.array_append(last.texts, turn.text).alias("texts"))
        opened = F.struct(turn.role.alias("role"), F.array(turn.text).alias("texts"))
        others = F.slice(blocks, 1, F.greatest(F.size(blocks) - 1, F.lit(0)))
        return (F.when(last.role == turn.role, F.array_append(others, joined))
                .otherwise(F.array_append(blocks, opened)))

    empty = F.array().cast("array<struct<role:string,texts:array<string>>>")
    blocks = F.aggregate("turns", empty, merge)

    # Pieces of the output in order; only texts of the trained role carry loss.
    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def pieces(block: Column) -> Column:
        opening = piece(F.concat(F.lit(TURN), escaped(block.role), F.lit(TEXT)), F.lit(False))
        texts = F.flatten(F.transform(block.texts, lambda t, i: F.array(
            piece(F.when(i > 0, MORE).otherwise(""), F.lit(False)),
            piece(escaped(t), block.role == trained_role))))
        return F.concat(F.array(opening), texts, F.array(piece(F.lit(END), F.lit(False))))

    laid = (talks.select("conv_id", blocks.alias("blocks"))
            .select("conv_id", F.flatten(F.transform("blocks", pieces)).alias("pieces")))
    start = F.struct(F.lit(1).alias("at"),
                     F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def advance(state: Column, p: Column) -> Column:
        length = F.char_length(p.text)
        span = F.struct(state.at.alias("start"), length.alias("length"))
        spans = F.when(p.loss, F.array_append(state.spans, span)).otherwise(state.spans)
        return F.struct((state.at + length).alias("at"), spans.alias("spans"))

    return laid.select("conv_id", F.array_join("pieces.text", "").alias("formatted"),
                       F.aggregate("pieces", start, advance, lambda s: s.spans).alias("loss_spans"))


def read_conversations(df: DataFrame) -> DataFrame:
    """``df`` plus ``turns`` (role, text) and ``loss_text``, read back from its formatted text."""
    def turns(block: Column) -> Column:
        role = F.substring_index(block, TEXT, 1)
        body = F.substring(block, F.char_length(role) + len(TEXT) + 1,
                           F.char_length(block) - F.char_length(role) - len(TEXT + END))
        return F.transform(F.split(body, r"<\|more\|>", -1), lambda t: F.struct(
            unescaped(role).alias("role"), unescaped(t).alias("text")))

    def lost(span: Column) -> Column:
        return unescaped(F.substring(F.col("formatted"), span.start, span.length))

    blocks = F.filter(F.split("formatted", r"<\|turn\|>", -1), lambda b: b != "")
    return df.withColumns({"turns": F.flatten(F.transform(blocks, turns)),
                           "loss_text": F.array_join(F.transform("loss_spans", lost), "")})


def conversation_digests(df: DataFrame) -> DataFrame:
    """Format all conversations of ``df``, read them back and digest what was read."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read_conversations(format_conversations(df)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
