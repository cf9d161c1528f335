"""Which texts count as one valid JSON object. All bodies are made up for the test."""

from __future__ import annotations

from roadpulse.sources import feed

VALID = ['{"code": "SUCCESS", "list": [{"speed": "80"}]}', ' {"code": "SUCCESS"}\n', "{}", '{"code": null, "list": []}', '{"code": "SUCCESS", "list": 5}']
INVALID = [
    None, "", " ", "null", "5", "[]", '"text"', '{"code": "SUCCESS", "list": [{"speed": "80"}', '{"code": "SUCC',
    '{"code": "SUCCESS"} tail', '{"code": "SUCCESS"} {"code": "SUCCESS"}', '{"code": "SUCCESS"},', '{"code": "SUCCESS"}, {}',
    "{'code': 'SUCCESS'}", '{"code": NaN}',
]


def test_only_one_whole_object_is_valid(spark):
    bodies = VALID + INVALID
    polls = spark.createDataFrame(list(enumerate(bodies)), "poll_id long, body string")
    got = {r.poll_id: r for r in feed.parse_envelopes(polls).collect()}
    assert [b for i, b in enumerate(bodies) if got[i].parsed] == VALID
    assert [got[i].code for i in range(5)] == ["SUCCESS", "SUCCESS", None, None, "SUCCESS"]
    assert [got[i].n_readings for i in range(5)] == [1, 0, 0, 0, 0] and got[len(VALID)].n_readings is None


def test_numbers_keep_their_text_and_mixed_lists_their_readings(spark):
    """The bodies are made up for the test."""
    values = ['{"speed": 12.70, "timeAvg": 1e2, "grade": "a: 5, \\": 7", "vdsId": -1}', '{"speed":01}', '{"speed":1.}', '{"speed": [1, 2.50], "grade":3}']
    rows = [(i, 0, None, v) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "msg_offset long, topic_partition int, arrived_at timestamp, value string")
    got = {r.msg_offset: r for r in feed.parse_messages(messages).collect()}
    assert (got[0].speed, got[0].timeAvg, got[0].grade, got[0].vdsId) == ("12.70", "1e2", 'a: 5, ": 7', "-1")
    assert [got[i].is_object for i in range(4)] == [True, False, False, True] and got[3].grade == "3"

    body = '{"code": "SUCCESS", "list": [{"speed": 80.0}, 5, null, "x", {"speed": "7"}]}'
    long = '{"code": "SUCCESS", "count": 1, "list": [' + ",".join(['{"speed": "80", "grade": 1}'] * 20_000) + "]}"
    polls = spark.createDataFrame([(1, body), (2, long)], "poll_id long, body string").selectExpr("*", "current_timestamp() AS polled_at")
    found = feed.parse_envelopes(polls)
    assert {r.poll_id: r.n_readings for r in found.collect()} == {1: 5, 2: 20_000}
    speeds = [(r.pos, r.speed) for r in feed.explode_readings(found.where("poll_id = 1")).orderBy("pos").collect()]
    assert speeds == [(0, "80.0"), (1, None), (2, None), (3, None), (4, "7")]
