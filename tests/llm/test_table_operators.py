"""Operators on pages, vectors and chats, against brute force and expected rows. All contents are made up."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import functions as F

from storelens.llm import hosts, neighbours, tool_calls


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(0).normal(size=(600, 16)).round(3)
    vectors[100:130] = vectors[0]  # more copies of one vector than a result holds
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (None, [1.0] * 16), (1004, [1.0, 2.0])]
    frame = spark.createDataFrame(rows + odd + rows[:2], "vec_id bigint, embedding array<double>").withColumn("block", F.lit("clash"))
    found = neighbours.nearest(frame, frame.where("vec_id % 100 = 0"), chance=0.9999).orderBy("query_id", "rank").collect()
    for query in range(0, 600, 100):
        distances = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distances[query] = np.inf
        nearest = np.lexsort((np.arange(600), distances))[:10]
        assert [(r.rank, r.vec_id, r.score) for r in found if r.query_id == query] == [(k, i, distances[i]) for k, i in enumerate(nearest.tolist(), 1)]
    assert {r.query_id for r in found} == set(range(0, 600, 100))


def test_rules_and_host_reputation(spark):
    pages = [(i, f"http://bad.site.net/{i}", i % 10 > 0) for i in range(200)] + [(200 + i, f"https://M.Good.net/{i}?x", False) for i in range(200)]
    pages += [(400, "http://new.net/a", None), (401, None, None), (402, "no scheme", None), (403, "ftp://a.Shop.com/de/x#y", None), (404, "ftp://shop.com/DE/x", None), (405, "ftp://shop.com", None)]
    rules = [hosts.Rule("block", "com", "/de/"), hosts.Rule("allow", "shop.com", "/de/x"), hosts.Rule("block", "com")]
    found = {r.page_id: r for r in hosts.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string, bad boolean"), rules).collect()}
    assert len(found) == 406
    assert {found[i].verdict for i in range(200)} == {"block"} and {found[i].verdict for i in range(200, 403)} == {"allow"}
    assert (found[200].host, found[200].path) == ("m.good.net", "/0")
    assert [(found[i].host, found[i].path) for i in (401, 402)] == [("", "")] * 2
    assert [(found[i].rule, found[i].verdict) for i in (403, 404, 405)] == [("shop.com/de/x", "allow"), ("com/", "block"), (None, "allow")]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    def call(name, arguments, after=(), **more):
        return {"id": more.pop("id"), "name": name, "arguments": arguments, "after": list(after)}

    calls = {"tool_calls": [
        call("add", {"b": 2, "a": 1}, ["z"], id="y"), call("add", {"a": "1", "c": None}, id="z"),
        call("fly", {}, id="x"), call("add", {"a": 1, "b": 1}, ["q"], id="p"), call("add", {"a": 1, "b": 1}, ["p"], id="q"),
    ]}
    messages = [(1, 0, "assistant", json.dumps(calls)), (1, 1, "tool", json.dumps({"tool_call_id": "y", "content": {"sum": 3, "ok": True}})),
                (1, 2, "tool", json.dumps({"tool_call_id": "lost", "content": 1})), (1, 3, "assistant", "tool_calls, but no JSON"), (2, 0, None, None)]
    tools = {"add": {"a": tool_calls.Argument("integer"), "b": tool_calls.Argument("integer")}}
    rows = {r.call_id: r for r in tool_calls.link_tool_calls(spark.createDataFrame(messages, "conv_id bigint, turn bigint, role string, text string"), tools).collect()}
    assert {k: (r.level, r.status) for k, r in rows.items()} == {
        "y": (1, "linked"), "z": (0, "no_result"), "x": (0, "no_result"), "p": (None, "cyclic"), "q": (None, "cyclic"), "lost": (None, "no_call")}
    assert rows["y"].call_json == '{"arguments":{"a":1,"b":2},"id":"y","name":"add","result":{"ok":true,"sum":3}}'
    assert rows["z"].errors == ["a is not integer", "missing b", "unknown c"] and rows["x"].errors == ["unknown tool"] and rows["y"].errors == []


def test_tool_call_ids_used_again(spark):
    # A made-up chat.
    def asks(turn, *calls):
        return 1, turn, "assistant", json.dumps({"tool_calls": [{"name": "add", "arguments": {"a": a}, **more} for a, more in calls]})

    def says(turn, content):
        return 1, turn, "tool", json.dumps({"tool_call_id": "call_0", "content": content})

    messages = [
        says(0, "early"), asks(1, (1, {"id": "call_0"})), says(2, "one"), asks(3, (2, {"id": "call_0", "after": ["call_0"]}), (3, {})), says(4, "two"), says(5, "more"),
        asks(6, (4, {"id": "call_0"})), asks(6, (4, {"id": "call_0"})), asks(6, (5, {"id": "call_0"})), says(5, "more"),
    ]
    found = tool_calls.link_tool_calls(spark.createDataFrame(messages, "conv_id bigint, turn bigint, role string, text string"), {"add": {"a": tool_calls.Argument("integer")}})
    rows = [(r.turn, json.loads(r.call_json)["arguments"].get("a"), json.loads(r.call_json)["result"], r.level, r.status) for r in found.collect()]
    assert sorted(rows, key=str) == [
        (0, None, "early", None, "no_call"), (1, 1, "one", 0, "linked"), (3, 2, "two", 1, "linked"), (3, 3, None, 0, "no_id"), (5, 2, "more", 1, "further_result"),
        (6, 4, None, 0, "no_result"), (6, 5, None, 0, "no_result"),
    ]
