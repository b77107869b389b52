"""Tests for the message wire format and topics. All malformed payloads are synthetic."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, expr, lit, now

from tests.comparing import assert_same_rows
from textpulse import schemas
from textpulse.operators import messages
from textpulse.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)

ACCEPTED_PAYLOADS = {
    b'{"id":"a","title":"t","selftext":"s","x":[1,{}]}': ("a", "t", "s"),
    b' {\n"selftext" : " s\\n", "id":""}\r\n': ("", None, " s\n"),
    b'{"id":7,"title":true,"selftext":{"k": [1, null]}}': (
        "7",
        "true",
        '{"k":[1,null]}',
    ),
    b'{"id":"a","id":"b","title":"t","title":null}': ("b", None, None),
    b'{"id":"a","title":"\\u00e9\\ud83d\\ude00","Title":"other"}': ("a", "é😀", None),
    b'{"id":"a","title":"Caf\xe9 \xe3\x81"}': ("a", "Caf� �", None),
    b'{"id":"a","broken":"x","seal":1,"items":[]}': ("a", None, None),
    b'{"id":1e400,"title":0.1234567890123456789012 ,"selftext":-0}': (
        "1e400",
        "0.1234567890123456789012",
        "-0",
    ),
    b'{"id":"\\" 1.50,","title":[1.50, {"id": 2E-3}]}': (
        '" 1.50,',
        '[1.50,{"id":2E-3}]',
        None,
    ),
    b'{"title":"' + b"\\n" * 50_000 + b'","id":1}': ("1", "\n" * 50_000, None),
}
MISSING_ID_PAYLOADS = [
    b"{}",
    b'{"title":"t"}',
    b'{"id":null}',
    b'{"ID":"a"}',
    b'{"id":"a","id":null}',
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"7",
    b'"a"',
    b'""',
    b"plain",
    b"[]",
    b'[{"id":"a"}]',
    b'{"id":',
    b'{"id":"a"',
]
MALFORMED_PAYLOADS += [
    b'{id:"a"}',
    b"{'id':'a'}",
    b'{"id":"a",}',
    b'{"id":"a"} x',
    b'{"id":"a"}]',
    b'{"id":"a"},{"id":"b"}',
]
MALFORMED_PAYLOADS += [
    b'{"id":"a"}{"id":"b"}',
    b'{"id":"a","x":NaN}',
    b'{"id":"a\nb"}',
    b'{"id":"a"}],"x":[',
    b"\xff\xfe",
]
MALFORMED_PAYLOADS += [
    b'{"id":"a"}],"x":[{}',
    b'{"id":"a"}],"items":[{},{"id":"b"}',
    b'{"id":"a","title":"\\q,"x":1}',
]
MALFORMED_PAYLOADS += [
    b'{"id":"a"}],"items":[{"id":"b"}',
    b'{"id":01}',
    b'{"id":1.}',
    b'{"id":+1}',
    b'{1:2,"id":"a"}',
]


def decode_payloads(spark, payloads):
    decoded_df = messages.decode(
        spark.createDataFrame(list(enumerate(payloads)), "n int, payload binary")
    )
    return [row[2:] for row in sorted(decoded_df.collect())]


def test_json_objects_with_id_are_accepted(spark):
    assert decode_payloads(spark, ACCEPTED_PAYLOADS) == [
        ("accepted", *post) for post in ACCEPTED_PAYLOADS.values()
    ]


@pytest.mark.parametrize(
    "outcome, payloads",
    [("missing_id", MISSING_ID_PAYLOADS), ("malformed", MALFORMED_PAYLOADS)],
)
def test_invalid_payloads_are_rejected(spark, outcome, payloads):
    assert dict(zip(payloads, decode_payloads(spark, payloads))) == dict.fromkeys(
        payloads, (outcome, None, None, None)
    )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0x41, *range(0x80, 0x100)])).map(bytes),
        min_size=100,
        max_size=100,
    )
)
def test_invalid_utf8_decodes_to_replacement_characters(spark, raw_ids):
    decoded_rows = decode_payloads(
        spark, [b'{"id":"' + raw_id + b'"}' for raw_id in raw_ids]
    )
    assert [row[1] for row in decoded_rows] == [
        raw_id.decode(errors="replace") for raw_id in raw_ids
    ]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.text(), st.none() | st.text(), st.none() | st.text()),
        min_size=40,
        max_size=40,
    )
)
def test_posts_round_trip_through_topic(spark, tmp_path_factory, posts):
    topic = FolderTopic(spark, str(tmp_path_factory.mktemp("topic")))
    assert topic.publish(
        spark.createDataFrame(posts, schemas.POST), attributes=True
    ) == len(posts)
    assert_same_rows(
        messages.decode(topic.read()).select(*schemas.POST.names).collect(), posts
    )
    for message in topic.read().collect():
        fields = json.loads(message.payload)
        assert list(fields) == schemas.POST.names
        assert message.attributes == {
            name: value for name, value in fields.items() if value is not None
        }


def test_publish_appends_atomically(spark, path):
    topic = open_topic(spark, path("topic"))
    posts_df = spark.createDataFrame([("a", None, ""), ("b", "t", "s")], schemas.POST)
    topic.publish(posts_df)
    topic.publish(posts_df)
    with pytest.raises(Exception, match="made to fail"):
        topic.publish(
            posts_df.withColumn(
                "title", expr("if(id = 'b', raise_error('made to fail'), title)")
            )
        )
    assert (
        topic.read().select("message_id").distinct().count()
        == topic.read().count()
        == 4
    )


def test_messages_round_trip_through_kafka_records(spark):
    assert isinstance(
        open_topic(spark, "kafka://broker.example:9092/posts"), KafkaTopic
    )
    messages_df = spark.createDataFrame(
        [("a", b"{}", {"id": "a"})], ["id", "payload", "attributes"]
    )
    records_df = to_kafka(messages_df).withColumns(
        {"partition": lit(1), "offset": lit(5), "timestamp": now()}
    )
    (message,) = from_kafka(
        records_df.withColumn("headers", concat("headers", "headers"))
    ).collect()
    assert (message.message_id, message.payload, message.attributes) == (
        2**48 + 5,
        b"{}",
        {"id": "a"},
    )
