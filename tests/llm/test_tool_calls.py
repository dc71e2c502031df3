"""Tool calls with odd arguments. Tools, calls and results are made up for the test."""

import json

from errorscope.llm.tool_calls import link_tool_calls

SCHEMAS = {"note": {"properties": {"text": {"type": ["string", "null"]}, "n": {"type": "number"}, "when": {"type": "date"}}}}
ARGUMENTS = {
    '{"text":null,"n":1.5}': None,
    '{"text":"a"}': None,
    '{"text":1}': "$.text is not of type string or null",
    '{"n":true}': "$.n is not of type number",
    '{"when":"today"}': "$.when is not of type date",
    '{"n":NaN}': "arguments are not JSON",
    '{"n":1e400}': "arguments are not JSON",
    '{"text":"\\ud800"}': "arguments hold half a character",
    "[" * 100_000 + "]" * 100_000: "arguments are nested too deeply",
    None: "arguments are not JSON",
}


def test_odd_arguments_are_reported(spark):
    calls = spark.createDataFrame([("chat", i, f"c{i}", "note", a, []) for i, a in enumerate(ARGUMENTS)],
                                  "conv_id string, turn int, call_id string, name string, arguments string, uses array<string>")
    results = spark.createDataFrame([("chat", f"c{i}", "done") for i in range(len(ARGUMENTS))], "conv_id string, call_id string, content string")
    rows = link_tool_calls(calls, results, SCHEMAS).collect()
    assert {r["turn"]: r["problem"] for r in rows} == dict(enumerate(ARGUMENTS.values()))

    def refuse(constant):
        raise AssertionError(constant)

    for r in rows:
        assert json.loads(r["message"], parse_constant=refuse)["result"] == "done"
