"""Tests for parsing dumps, archives and log records. All input, valid or malformed, is synthetic."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, get_physical_plan, table
from topicmill import Endpoint
from topicmill.functions import json_values as js
from topicmill.sources import comments, messages
from topicmill.sources.endpoints import LINE_SCHEMA, read_lines

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e30, 1e30)
    | st.text(max_size=8),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=2), children),
    max_leaves=5,
)


def create_lines_df(spark, *lines):
    return table(
        spark,
        LINE_SCHEMA,
        [(line_id, "file", line) for line_id, line in enumerate(lines)],
    )


def test_validate_lines_assigns_first_matching_outcome(spark):
    cases = {
        '{"text":"a","lang":"en"}': "accepted",
        '\x0b\t {"lang" : "en", "te\\u0078t":""}\r\x0c': "accepted",
        '{"text":1,"text":"a","lang":"fr","lang":"en"}': "accepted",
        '{"id":{"a":{"b":1,"b":2},"c":3},"text":"a","lang":"en"}': "accepted",
        " \t\r": "blank",
        '{"text":"a","lang":"en"': "malformed",
        '{"text":"a","lang":"en"} and more': "malformed",
        '{"text":"a","lang":"en"}{"text":"b"}': "malformed",
        '{"text":"a","lang":"en"},{"_seal":1}]': "malformed",
        '[{"text":"a","lang":"en"}]': "malformed",
        "{'text':'a','lang':'en'}": "malformed",
        '{"text":"a","lang":"en",}': "malformed",
        '{"text":"a","lang":"en","n":NaN}': "malformed",
        '{"text":"raw\ttab","lang":"en"}': "malformed",
        ' {"text":"a","lang":"en"}': "malformed",
        '{"id":[?],"text":"a","lang":"en"}': "malformed",
        "null": "malformed",
        '{"Text":"a","shared":{"text":"a"},"lang":"en"}': "no_text",
        '{"text":"a","text":null,"lang":"en"}': "bad_text",
        '{"text":5,"lang":"en"}': "bad_text",
        '{"text":"a","user":{"lang":"en"}}': "no_lang",
        '{"text":"a","lang":["en"]}': "no_lang",
        '{"text":"a","lang":"EN"}': "other_lang",
        '{"text":"a","lang":"en "}': "other_lang",
    }
    validated = messages.validate_lines(create_lines_df(spark, *cases))
    assert_rows_equal(validated.select("line", "outcome"), cases.items())


def test_parses_json_once_when_selecting_multiple_fields(spark):
    validated = messages.validate_lines(spark.range(1).selectExpr("string(id) AS line"))
    accepted = validated.filter(messages.is_accepted()).select("text", "msg_id")
    assert get_physical_plan(accepted).count("from_json") == 1


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(JSON_VALUES, min_size=25, max_size=40), st.booleans())
def test_typed_values_match_stdlib_json(spark, values, ensure_ascii):
    lines = [json.dumps({"v": value}, ensure_ascii=ensure_ascii) for value in values]
    value = F.col("record.v")
    parsed = js.with_parsed_record(
        create_lines_df(spark, *lines), F.col("line"), ["v"]
    ).select("line_id", js.as_string(value), js.as_boolean(value), js.as_integer(value))
    expected = [
        (
            line_id,
            v if type(v) is str else None,
            v if type(v) is bool else None,
            v if type(v) is int and -(2**63) <= v < 2**63 else None,
        )
        for line_id, v in enumerate(values)
    ]
    assert_rows_equal(parsed, expected)


def test_object_validation_matches_stdlib_json_on_mutated_lines(spark):
    valid_line = '{"id":[1.5,{"a":-2}],"text":"a\\n","other":{"b":[true,null]},"text":{"c":1,"c":2}}'
    mutated_lines = {
        valid_line[:pos] + replacement + valid_line[pos + n_deleted :]
        for pos in range(len(valid_line) + 1)
        for replacement in ["", *",:{}[]\"'\\ \t\x000.e-"]
        for n_deleted in (0, 1)
    }

    def is_json_object(line):
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    for fields in (["id", "text"], None):
        parsed = js.with_parsed_record(
            create_lines_df(spark, *mutated_lines), F.col("line"), fields
        )
        result = parsed.select("line", F.col("record").isNotNull())
        assert_rows_equal(
            result, [(line, is_json_object(line)) for line in mutated_lines]
        )


def test_parse_comments_nulls_only_fields_with_invalid_types(spark):
    parsed = comments.parse_comments(
        create_lines_df(
            spark,
            '{"id":"a","score":-2,"edited":false,"stickied":true}',
            '{"id":"b","score":"007","edited":0,"stickied":1}',
            '{"id":3,"score":1.0,"edited":"true","stickied":null}',
            '{"id":"d","score":"-2"}',
            '{"id":"e","score":"12\\n"}',
            '{"id":"f","score":9223372036854775808}',
            '{"id":"g","score":"9223372036854775808"}',
            "[]",
        ),
        required="id",
    )
    assert_rows_equal(
        parsed.select("id", "score", "edited", "stickied", "problem"),
        [
            ("a", -2, False, True, None),
            ("b", 7, True, None, None),
            (None, None, None, None, "no_id"),
            *((comment_id, None, None, None, None) for comment_id in "defg"),
            (None, None, None, None, "malformed"),
        ],
    )


def test_profile_field_types_uses_last_value_of_duplicate_key(spark):
    objects = ['{"a":1,"a":"x","":[]}', '{"a":"y","A":{"b":null}}', "{}", '{"a":null}']
    dump = create_lines_df(spark, *objects, "[")
    expected = [
        ("a", "string", 2),
        ("a", "null", 1),
        ("", "array", 1),
        ("A", "object", 1),
    ]
    assert_rows_equal(
        comments.profile_field_types(dump), [(*row, row[2] / 4) for row in expected]
    )


def test_records_decode_to_typed_messages(spark):
    payloads = [
        '{"id":1,"text":"é","timestamp_ms":"1500","user":{"id":2,"id":3}}'.encode(),
        b'{"id":"1","text":"","timestamp_ms":1500,"user":{"id":2},"user":7}',
        b'{"text":null}',
        b'{"text":"\xc3"}',
        '{"text":"a"}'.encode("utf-16"),
        None,
    ]
    decoded = messages.decode_records(table(spark, "payload binary", zip(payloads)))
    assert_rows_equal(
        decoded.select(
            "msg_id", "text", F.unix_millis("created_at"), "user_id", "problem"
        ),
        [
            (1, "é", 1500, 3, None),
            (None, "", None, None, None),
            (None, None, None, None, "no_text"),
            *[(None, None, None, None, "malformed")] * 3,
        ],
    )


def test_normalizes_kafka_records(spark):
    timestamp = dt.datetime(2024, 3, 18, tzinfo=dt.timezone.utc)
    schema = """
        key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp
    """
    kafka_df = table(spark, schema, [(None, b"{}", "messages", 2, 40, timestamp)])
    assert_rows_equal(
        messages.normalize_kafka_records(kafka_df), [(2, 40, timestamp, b"{}")]
    )


def test_kafka_output_has_only_value_column(spark):
    validated = messages.validate_lines(
        create_lines_df(spark, ' {"text":"a","lang":"en"} ', "junk")
    )
    published = messages.prepare_for_publish(
        validated, Endpoint.kafka("broker.example:9092", "messages")
    )
    assert published.columns == ["value"]
    assert_rows_equal(published, [('{"text":"a","lang":"en"}',)])


def test_read_lines_splits_only_on_line_feed(spark, tmp_path):
    (tmp_path / "dump.json").write_bytes(b"one\rline\r\n\nlast")
    lines_df = read_lines(spark, Endpoint(str(tmp_path), "text"))
    assert_rows_equal(
        lines_df.drop("file_name"), enumerate(["one\rline\r", "", "last"])
    )
    assert lines_df.first().file_name == "dump.json"
