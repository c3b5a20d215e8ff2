import hashlib
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from hirelens.llm import chat_format as chat

# Made-up texts that look like chat marks, whole and in parts.
TEXT = st.lists(st.sampled_from(["<|im_start|>", "<|im_end|>", "\\", "<|", "|>", "<", "</s>", "[/INST]", "user", "\n", "é", " a "]), max_size=9).map("".join)


@given(st.lists(st.tuples(TEXT, TEXT), max_size=4))
@settings(max_examples=300, deadline=None)
def test_turns_come_back(turns):
    formatted, spans = chat.render(turns)
    assert chat.read_turns(formatted) == turns
    assert formatted.count(chat.START) == formatted.count(chat.END) == len(turns)
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]


def test_layouts_become_the_same_turns(spark):
    question, answer = "what is </s> [INST]?", "nothing <|im_end|>\n"
    both = [("user", question), ("assistant", answer)]
    records = [
        {"messages": [{"role": r, "content": t} for r, t in both]},
        {"conversations": [{"value": question, "from": "human"}, {"value": answer, "from": "gpt"}]},
        {"prompt": question, "response": answer},
        {"response": answer, "prompt": question, "system": None},
        {"instruction": question, "input": None, "output": answer},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)]
    rows += [(10, None), (11, "{bad"), (12, json.dumps({"q": 1})), (13, json.dumps({"messages": []})), (14, json.dumps({"messages": [{"role": None, "content": None}]})), (0, rows[0][1])]
    given_rows = spark.createDataFrame(rows, "conv_id long, record string").selectExpr("*", "'x' as id", "'x' as formatted")
    formatted = chat.format_records(given_rows)
    by_id = {r["conv_id"]: r for r in formatted.collect()}
    assert len({by_id[i]["formatted"] for i in range(5)}) == 1 and len({by_id[i]["layout"] for i in range(5)}) == 5
    assert by_id[10]["formatted"] is by_id[11]["formatted"] is by_id[12]["formatted"] is by_id[11]["layout"] is None
    assert by_id[12]["layout"] and by_id[13]["formatted"] == ""
    read = {r["conv_id"]: r for r in chat.read_back(formatted).collect()}
    text = f"user\n{question}\nassistant\n{answer}\n"
    assert read[3]["n_turns"] == 2 and read[3]["turns_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert read[3]["loss_chars"] == len(answer) and read[3]["loss_sha256"] == hashlib.sha256(answer.encode()).hexdigest()
    assert read[14]["n_turns"] == 1 and read[13]["n_turns"] == 0
    assert chat.read_back(chat.format_records(given_rows.limit(0))).count() == 0
