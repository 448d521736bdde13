"""Formatted conversations must give back what went in. All turns are made up for the test."""

import random

from marketlens.llm.chat import BEGIN, CONTROLS, END, JOINT, format_conversations, read_conversations

SCHEMA = "conv_id long, turn int, role string, text string, turns string"


def _read(spark, rows):
    got = read_conversations(format_conversations(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))).collect()
    return {r.conv_id: r for r in got}


def test_neighbouring_turns_share_a_block(spark):
    got = _read(spark, [(1, 3, "assistant", "four"), (1, 0, "user", "one"), (1, 2, "assistant", "thrée"), (1, 1, "user", "two")])[1]
    assert got.formatted == f"{BEGIN}user\none{JOINT}two{END}{BEGIN}assistant\nthrée{JOINT}four{END}"
    assert [tuple(t) for t in got.turns] == [("user", "one"), ("user", "two"), ("assistant", "thrée"), ("assistant", "four")]
    assert [got.formatted.encode()[s.start : s.end].decode() for s in got.loss] == got.learnt == ["thrée", "four"]


def test_control_strings_inside_texts_come_back(spark):
    rng = random.Random(3)
    parts = [*CONTROLS, BEGIN, JOINT, END, "\\", "<", "|", "[", "s>", "\n", "é", "$0", " "]
    rows = [(i, t, rng.choice(["user", "assistant", "<|x"]), "".join(rng.choices(parts, k=rng.randrange(9)))) for i in range(60) for t in range(4)]
    got = _read(spark, rows)
    for i in range(60):
        own = [(r, t) for c, _, r, t in rows if c == i]
        assert [tuple(t) for t in got[i].turns] == own and got[i].learnt == [t for r, t in own if r == "assistant"]
        plain = got[i].formatted.replace(BEGIN, "").replace(JOINT, "").replace(END, "")
        assert not any(c in plain for c in CONTROLS)


def test_nulls_ties_and_repeated_rows(spark):
    got = _read(spark, [(None, 1, "user", "a"), (2, None, "user", None), (2, 1, None, "b"), (2, 1, "assistant", "c"), (2, 1, "assistant", "c"), (3, 0, "a\nb", "")])
    assert [tuple(t) for t in got[None].turns] == [("user", "a")]
    assert [tuple(t) for t in got[2].turns] == [("user", ""), ("", "b"), ("assistant", "c"), ("assistant", "c")]
    assert [tuple(t) for t in got[3].turns] == [("a b", "")] and not got[3].loss
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_very_long_conversation(spark):
    rows = [(1, t, "assistant" if t % 3 else "user", f"{t} é" * 20) for t in range(3000)]
    got = _read(spark, rows)[1]
    assert [t.text for t in got.turns] == [r[3] for r in rows] and got.learnt == [r[3] for r in rows if r[2] == "assistant"]
