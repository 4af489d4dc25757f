"""Vector search against all products, and tool chats worked out by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlens.llm import vector_search
from fundlens.llm.tool_calls import format_tool_chats
from fundlens.llm.vector_search import nearest_vectors


@pytest.mark.parametrize("block", [4096, 40])
def test_vector_search_equals_all_products(spark, block, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", block)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", block // 8)
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(0, 0.3, (300, 10)), 2)
    vectors[50:90] = vectors[7]  # equal vectors tie
    odd = [(900, None), (901, [1.0, None] + [0.0] * 8), (902, [float("nan")] * 10), (903, [1.0])]
    data = [(k, v.tolist()) for k, v in enumerate(vectors)] + odd
    data += data[:30]  # repeated rows count once
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>").withColumn("rank", F.lit("x"))
    found = nearest_vectors(frame, F.col("vec_id") % 25 == 0).toPandas()
    whole = np.floor(256 * vectors).astype(int)
    for query in range(0, 300, 25):
        scores = whole @ whole[query]
        best = [k for k in np.lexsort((np.arange(300), -scores)) if k != query][:5]
        own = found[found.query_id == query].sort_values("rank")
        assert list(own.vec_id) == best and list(own.score) == list(scores[best]) and list(own["rank"]) == [1, 2, 3, 4, 5]
    assert set(found.query_id) == set(range(0, 300, 25))
    assert nearest_vectors(frame.limit(0), F.lit(True)).isEmpty()


def test_tool_chats(spark):
    # Made-up chats; the second call stands first but needs the first one's result.
    calls = '{"tool_calls":[{"id":"b","name":"read","arguments":{"source":"$a"}},{"id":"a","name":"search","arguments":{"query":"x","limit":"many","extra":1}}]}'
    turns = [
        (1, 0, "user", "hello"),
        (1, 1, "assistant", calls),
        (1, 2, "tool", '{"tool_call_id":"a","content":{"z":1,"b":[true]}}'),
        (1, 3, "tool", '{"tool_call_id":"c","content":"lost"}'),
        (1, 4, "assistant", '{"tool_calls": broken'),
        (2, 0, "assistant", '{"tool_calls":[{"id":"p","name":"read","arguments":{"source":"$q"}},{"id":"q","name":"read","arguments":{"source":"$p"}}]}'),
        (3, 0, "user", None),
    ]
    frame = spark.createDataFrame(turns + turns[:1], "conv_id long, turn int, role string, text string").withColumn("level", F.lit("x"))
    schemas = spark.createDataFrame([("search", "query", "string", True), ("search", "limit", "integer", False), ("read", "source", "string", True)], "tool string, parameter string, type string, required boolean")
    found = format_tool_chats(frame, schemas)
    first = [(r.turn, r.call_id, r.part, r.json, r.problems) for r in found.where("conv_id = 1").orderBy("turn", "level", "call_index", "part").collect()]
    wrong = ["unknown argument extra", "wrong type of limit"]
    assert first == [
        (0, None, 0, '{"content":"hello","role":"user"}', []),
        (1, "a", 0, '{"arguments":{"extra":1,"limit":"many","query":"x"},"id":"a","name":"search","role":"assistant"}', wrong),
        (1, "a", 1, '{"content":{"b":[true],"z":1},"role":"tool","tool_call_id":"a"}', wrong),
        (1, "b", 0, '{"arguments":{"source":"$a"},"id":"b","name":"read","role":"assistant"}', ["no result"]),
        (3, "c", 1, '{"content":"lost","role":"tool","tool_call_id":"c"}', ["result without call"]),
        (4, None, 0, '{"content":"{\\"tool_calls\\": broken","role":"assistant"}', []),
    ]
    assert {tuple(r.problems) for r in found.where("conv_id = 2").collect()} == {("no result", "waits for a call that never comes first")}
    assert [r.json for r in found.where("conv_id = 3").collect()] == ['{"content":null,"role":"user"}']
    assert format_tool_chats(frame.limit(0), schemas).isEmpty()


def test_text_with_a_dollar_sign_is_no_reference(spark):
    # Made-up chat; only "$a" names a call of the conversation.
    calls = '{"tool_calls":[{"id":"a","name":"search","arguments":{"query":"$5 lunch","limit":"$5"}},{"id":"b","name":"search","arguments":{"query":"x","limit":"$a"}}]}'
    turns = spark.createDataFrame([(1, 0, "assistant", calls)], "conv_id long, turn int, role string, text string")
    schemas = spark.createDataFrame([("search", "query", "string", True), ("search", "limit", "integer", False)], "tool string, parameter string, type string, required boolean")
    found = {r.call_id: (r.level, r.problems) for r in format_tool_chats(turns, schemas).collect()}
    assert found == {"a": (0, ["wrong type of limit", "no result"]), "b": (1, ["no result"])}
