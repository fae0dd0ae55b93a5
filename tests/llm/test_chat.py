from hypothesis import given
from hypothesis import strategies as st

from tillpoint.llm import chat

PIECES = st.lists(st.sampled_from(["[", "<", "\\", "/", "INST]", "s>", "SYS]", "ROLE=", "/ROLE]", " ", "]", "\n", "é", "ok"]), max_size=12)
TURNS = st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "tool ]x", ""]), PIECES.map("".join)), max_size=5)


@given(TURNS)
def test_formatting_can_be_read_back(turns):
    formatted, spans = chat.render(turns)
    assert chat.parse(formatted) == turns
    assert [chat.unescape(formatted[s["start"] : s["end"]]) for s in spans] == [t for r, t in turns if r == "assistant"]


def test_ordinary_text_is_not_changed():
    assert chat.escape("a [x] <b> \\ c") == "a [x] <b> \\ c"


def test_events_are_folded_in_sequence(spark):
    # Made-up chat events: out of order, with an edit, a regeneration, nulls and an extra column.
    log = [
        (1, 3, "delta", 1, None, " there"), (1, 1, "delta", 0, "user", "hi"), (1, 2, "delta", 1, "assistant", "hello"),
        (1, 4, "edit", 0, None, "hey"), (1, 5, "regenerate", 1, None, None), (1, 6, "delta", 1, None, "good"),
        (1, 7, "delta", 1, None, " day"), (2, 1, "delta", 0, None, None), (None, 1, "delta", None, "user", "x"),
    ]
    rows = spark.createDataFrame([(*e, "extra") for e in log], "conv_id long, seq long, event string, message long, role string, text string, formatted string")
    read = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(rows)).collect()}
    assert {k: [tuple(t) for t in r["turns"]] for k, r in read.items()} == {
        1: [("user", "hey"), ("assistant", "good day")], 2: [("", "")], None: [("user", "x")],
    }
    assert read[1]["loss_text"] == "good day"
    assert chat.format_conversations(rows.limit(0)).count() == 0
