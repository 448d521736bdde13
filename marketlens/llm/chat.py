"""Training text of conversations, formatted and read back with Spark expressions only."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run of turns with one role is ``BEGIN role \n text JOINT text ... END``.
BEGIN, JOINT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
#: Strings that models may take for control tokens. Inside texts, a backslash after their first character disarms them.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
#: The role whose texts a model learns to write.
LEARNT = "assistant"

_TURNS = "array<struct<role:string,text:string>>"
_BLOCKS = "array<struct<role:string,texts:array<string>>>"


def _pattern(before: str, after: str) -> str:
    return "|".join(f"(?<={re.escape(c[0])}){before}(?={after}{re.escape(c[1:])})" for c in CONTROLS)


def escape(text: Column) -> Column:
    """Disarm control strings; one that has backslashes already gets one more, so that ``unescape`` gives the same text back."""
    return F.regexp_replace(text, _pattern(r"\\*", ""), r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _pattern(r"\\", r"\\*"), "")


def _merge(blocks: Column, turn: Column) -> Column:
    """Add a turn to the last block if that has the same role, else as a new block."""
    last = F.try_element_at(blocks, F.lit(-1))
    same = F.coalesce(last["role"] == turn["role"], F.lit(False))
    longer = F.concat(F.slice(blocks, 1, F.size(blocks) - 1), F.array(F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))))
    return F.when(same, longer).otherwise(F.concat(blocks, F.array(F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))))).cast(_BLOCKS)


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` text and ``loss``, the parts that a model learns to write.

    ``loss`` lists the texts of ``LEARNT`` as byte offsets ``start`` and ``end`` in the UTF-8 form of ``formatted``; markers
    are not in it. Neighbouring turns of one role share a block, with a mark between them, so ``read_conversations`` gives back
    every turn.

    Turns are sorted by ``turn_col``, those without a number first, then by role and text; repeated rows are turns of their own.
    Null texts and roles count as empty, and line breaks in a role become spaces. Rows without an id form one conversation. Other
    columns are not read. A conversation is one row, so its text must stay below 2 GB.
    """
    role = F.translate(escape(F.coalesce(F.col(role_col).cast("string"), F.lit(""))), "\n", " ")
    turn = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), escape(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("text"))
    sorted_turns = turns.groupBy(F.col(id_col)).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    blocks = sorted_turns.select(id_col, F.aggregate("turns", F.expr(f"cast(array() as {_BLOCKS})"), _merge).alias("blocks"))
    # Pieces of the text in order, each with whether it is learnt.
    pieces = F.flatten(F.transform("blocks", lambda b: F.concat(
        F.array(F.struct(F.concat(F.lit(BEGIN), b["role"], F.lit("\n")).alias("text"), F.lit(False).alias("learnt"))),
        F.flatten(F.transform(b["texts"], lambda t, i: F.array(
            F.struct(F.when(i > 0, JOINT).otherwise("").alias("text"), F.lit(False).alias("learnt")),
            F.struct(t.alias("text"), (b["role"] == LEARNT).alias("learnt"))))),
        F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("learnt"))))))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)").alias("spans"))

    def place(done: Column, piece: Column) -> Column:
        end = done["at"] + F.octet_length(piece["text"])
        span = F.array(F.struct(done["at"].alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["learnt"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return blocks.select(id_col, pieces.alias("pieces")).select(
        id_col, F.array_join(F.col("pieces.text"), "").alias("formatted"), F.aggregate("pieces", start, place)["spans"].alias("loss"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Append ``turns`` (role and text of each, as they were before formatting) and ``learnt`` (the texts under ``loss``)."""
    def block(b: Column) -> Column:
        body = F.substring_index(b, BEGIN, -1)
        role = F.substring_index(body, "\n", 1)
        texts = F.split(F.substr(body, F.length(role) + 2), re.escape(JOINT), -1)
        return F.transform(texts, lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    blocks = F.filter(F.split("formatted", re.escape(END), -1), lambda b: b != "")
    raw = F.col("formatted").cast("binary")
    learnt = F.transform("loss", lambda s: unescape(F.substring(raw, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")).cast("string")))
    return formatted.select("*", F.flatten(F.transform(blocks, block)).cast(_TURNS).alias("turns"), learnt.alias("learnt"))
