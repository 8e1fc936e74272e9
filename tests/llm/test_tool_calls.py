import json

from histolog.llm import tool_calls


def test_calls_are_linked_ordered_and_checked(spark):
    # Calls and results made up for the test.
    calls = [
        (1, "a", "find", {"q": '"x é"', "n": "3"}, []), (1, "b", "find", {"n": "1"}, ["a"]), (1, "c", "open", {"q": "null", "z": "1"}, ["b", "a", "gone"]),
        (1, "d", "find", {"q": "1"}, ["e"]), (1, "e", "none", None, ["d"]), (2, "a", "find", {"q": '"' + "y" * 50_000 + '"'}, None), (2, None, "find", {"q": "1"}, []), (2, "a", "find", {"q": "2"}, None),
    ]
    c = spark.createDataFrame(calls, "conv_id long, call_id string, tool string, arguments map<string, string>, depends_on array<string>")
    r = spark.createDataFrame([(1, "a", 'say "hi"\n'), (1, "a", "t"), (2, "x", "no"), (None, None, "n")], "conv_id long, call_id string, content string")
    s = spark.createDataFrame([("find", ["q"], ["n", "q"]), ("open", [], ["q"])], "tool string, required array<string>, allowed array<string>")
    got = tool_calls.link_tool_calls(c, r, s).collect()
    assert len(got) == len(calls)
    by = {(x.conv_id, x.call_id): x for x in got if x.conv_id == 1}
    assert [by[1, k].level for k in "abcde"] == [0, 1, 2, None, None]
    assert [by[1, k].valid for k in "abcde"] == [True, False, False, True, False]
    want = {"arguments": {"n": 3, "q": "x é"}, "id": "a", "result": 'say "hi"\n', "tool": "find"}
    assert by[1, "a"].message == json.dumps(want, ensure_ascii=False, separators=(",", ":"), sort_keys=True)
    assert all(json.loads(x.message)["id"] == x.call_id for x in got)
    assert tool_calls.link_tool_calls(c.limit(0), r, s).count() == 0


def test_levels_along_chains_branches_and_cycles(spark):
    needs = {k: [k - 1] for k in range(1, 40)} | {0: [], 50: [39, 7], 51: [50], 52: [51, 0], 53: [52], 60: [61], 61: [62], 62: [60], 63: [62], 64: [63, 1], 65: [64], 70: [70], 71: [99]}
    rows = [(1, str(k), [str(x) for x in v]) for k, v in needs.items()]
    got = tool_calls.call_levels(spark.createDataFrame(rows, "conv_id long, call_id string, depends_on array<string>")).collect()
    want = {k: k for k in range(40)} | {50: 40, 51: 41, 52: 42, 53: 43, 71: 0} | dict.fromkeys([60, 61, 62, 63, 64, 65, 70])
    assert len(got) == len(rows) and {int(r.call_id): r.level for r in got} == want


def test_values_have_their_type_and_one_form(spark):
    # Arguments made up for the test; some are no JSON.
    big = "1" * 44
    cases = [
        ("n", "3", True, "3"), ("n", '"3"', False, '"3"'), ("n", "2.50", True, "2.5"), ("i", "2.0", True, "2"), ("i", "2.5", False, "2.5"), ("n", big, True, big), ("n", "1e400", True, "1e400"),
        ("o", '{"b" : [1, {"y":"n1","x":null}],\n "a":"\\u00e9 \\"s"}', True, '{"a":"é \\"s","b":[1,{"x":null,"y":"n1"}]}'), ("o", "[]", False, "[]"), ("any", " true ", True, "true"),
        ("any", "1 2", False, '"1 2"'), ("any", "{1:2}", False, '"{1:2}"'), ("any", "no", False, '"no"'), ("n", None, True, "null"),
    ]
    rows = [(1, str(k), "t", {name: value}, None) for k, (name, value, *_) in enumerate(cases)]
    c = spark.createDataFrame(rows, "conv_id long, call_id string, tool string, arguments map<string, string>, depends_on array<string>")
    s = spark.createDataFrame([("t", [], ["n", "i", "o", "any"], ["number", "integer", "object", None])], "tool string, required array<string>, allowed array<string>, types array<string>")
    got = {int(x.call_id): x for x in tool_calls.link_tool_calls(c, spark.createDataFrame([], "conv_id long, call_id string, content string"), s).collect()}
    for k, (name, value, valid, json_) in enumerate(cases):
        assert (got[k].valid, got[k].message) == (valid, f'{{"arguments":{{"{name}":{json_}}},"id":"{k}","result":null,"tool":"t"}}'), value
