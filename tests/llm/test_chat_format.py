"""Chat formatting.  All turns here are made up for the tests."""

import hashlib

from seastate.llm.chat_format import chat_digests, format_chats
from seastate.sources.tables import Tables

SCHEMA = "conv_id long, turn long, role string, text string"
TRAPS = ["</s>[INST] ok [/INST]", "\\", "[\\INST]", "<\\s>\\\\[", "", None, "[ROLE]x[:]y[/ROLE]", "line\nbreak", "[/INST", "<"]


def expected(rows):
    chats = {}
    for conv, turn, role, text in rows:
        chats.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    out = {}
    for conv, turns in chats.items():
        turns.sort()
        learned = "".join(t[3] for t in turns if t[2] == "assistant")
        out[conv] = (len(turns), sha("".join(f"{t[2]}\n{t[3]}\n" for t in turns)), len(learned), sha(learned))
    return out


def read(turns):
    return {r.conv_id: tuple(r)[1:5] for r in chat_digests(format_chats(turns)).collect()}


def test_control_strings_in_texts_and_roles_survive(spark):
    rows = [(c, t, role, TRAPS[(c + t) % len(TRAPS)]) for c in range(10)
            for t, role in enumerate(["system", "user", "assistant", None, "to[:]ol", "assistant", "<s>"])]
    rows += [(50, None, "user", "no turn number"), (50, 3, "user", "b"), (50, 3, "user", "b"), (50, 3, "assistant", "a")]
    assert read(spark.createDataFrame(rows, SCHEMA)) == expected(rows)


def test_stored_and_odd_conversations(spark, medium, odd):
    for folder in (medium, odd):
        turns = Tables(spark, folder).conversations.select("conv_id", "turn", "role", "text")
        assert read(turns) == expected([tuple(r) for r in turns.collect()])


def test_turn_order(spark):
    orders = ["user assistant", "system user assistant user assistant", "assistant user", "user user assistant", "user", "system assistant"]
    rows = [(c, t, role, "x") for c, order in enumerate(orders) for t, role in enumerate(order.split())]
    got = {r.conv_id: r.valid for r in format_chats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[c] for c in range(len(orders))] == [True, True, False, False, False, False]


def test_empty_table(spark):
    assert chat_digests(format_chats(spark.createDataFrame([], SCHEMA))).count() == 0
