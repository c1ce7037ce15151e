"""Score texts, user ids and categories that only look valid."""

from __future__ import annotations

from pyspark.sql import functions as F

from driftlens.functions.decode import score_vector
from driftlens.functions.sql import register_sql_functions
from driftlens.operators.evaluation import user_id


def test_only_whole_valid_json_gives_scores(spark):
    """The texts are damaged on purpose."""
    good = ['{"concatenate":[0.1]}', ' {"model":"m","concatenate":["0.1"],"end":7} ']
    bad = ['{"concatenate":[0.1]}] junk', "{'concatenate':[0.1]}", '{"concatenate":[0.1]}, {"end":1}] x', '{"concatenate":[0.1]} x',
           '{"concatenate":[0.1]', '{"concatenate":0.1}', "", None]
    df = spark.createDataFrame([(t,) for t in good + bad], "json string")
    register_sql_functions(spark)
    rows = df.select("json", score_vector("json").alias("scores"), F.expr("score_at(json, 0)").alias("first")).collect()
    assert {r.json for r in rows if r.scores == [0.1]} == {r.json for r in rows if r.first == 0.1} == {*good}
    assert all(r.scores is None and r.first is None for r in rows if r.json in bad)


def test_id_with_a_line_feed_is_invalid(spark):
    df = spark.createDataFrame([({"id": " 12 "},), ({"id": "12\n"},), ({"id": "x"},)], "param map<string,string>")
    assert [r[0] for r in df.select(user_id()).collect()] == [12, None, None]
