from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import chat_format as cf

EVENTS = "conv_id long, message long, seq int, event string, role string, text string"
control = st.lists(st.sampled_from(["\\", "#", "###", "### ", "</turn>", "\n", ":", ": ", "<", "a", "é"]), max_size=12).map("".join)


@given(st.lists(st.tuples(control, control), max_size=4))
@settings(max_examples=300, deadline=None)
def test_any_text_survives_the_round_trip(turns):
    formatted = "".join(cf.render(role, text)[0] for role, text in turns)
    assert cf.read_turns(formatted) == turns
    for role, text in turns:
        whole, start, stop = cf.render(role, text)
        assert cf.unescape(whole[start:stop]) == text


def test_events_fold_to_final_messages(spark):
    # Made up for the test: deltas, an edit, a regeneration, nulls and an unknown event.
    log = [(1, 1, 0, "delta", "user", "Hello"), (1, 1, 1, "edit", None, "Hi"), (1, 1, 2, "delta", None, " there"),
           (1, 2, 0, "delta", "assistant", "Wrong"), (1, 2, 1, "regenerate", None, None), (1, 2, 3, "delta", None, "ht"),
           (1, 2, 2, "delta", None, "Rig"), (1, 2, 4, "seen", None, "x"), (2, 1, 0, "delta", None, None), (None, 1, 0, "edit", "user", "?")]
    out = cf.format_conversations(spark.createDataFrame(log, EVENTS))
    rows = {(r["conv_id"], r["message"]): r for r in out.collect()}
    assert rows[1, 1]["formatted"] == "### user: Hi there</turn>\n" and rows[1, 1]["loss_start"] is None
    reply = rows[1, 2]
    assert reply["formatted"][reply["loss_start"]:reply["loss_stop"]] == "Right"
    assert rows[2, 1]["formatted"] == "### : </turn>\n"
    read = {r["conv_id"]: r for r in cf.read_back(out).collect()}
    assert read[1]["n_turns"] == 2 and read[1]["loss_chars"] == 5 and read[None]["n_turns"] == 1


def test_no_events(spark):
    assert cf.read_back(cf.format_conversations(spark.createDataFrame([], EVENTS))).count() == 0


def test_a_long_conversation_streams_through(spark):
    log = spark.range(20_000).selectExpr("3L conv_id", "id message", "0 seq", "'delta' event", "'assistant' role", "repeat('<#', 50) text")
    read = cf.read_back(cf.format_conversations(log)).first()
    assert read["n_turns"] == 20_000 and read["loss_chars"] == 2_000_000
