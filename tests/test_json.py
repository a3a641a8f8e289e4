"""Tests for JSON parsing of oversized and malformed input. All request bodies and log lines are synthetic."""

import json
import random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from fleetgauge.functions.exact_json import canonical_json, parse_json_strict
from fleetgauge.operators.log_parsing import parse_json_events
from fleetgauge.sources import entity_json
from fleetgauge.sources.entity_json import parse_entity_posts
from fleetgauge.sources.metric_json import parse_metric_posts
from tests.support import make_df, collect_sorted


def posts(spark, endpoint, *bodies):
    rows = [
        {"post_id": post_id, "endpoint": endpoint, "body": body}
        for post_id, body in enumerate(bodies)
    ]
    return make_df(spark, "collector_posts", rows)


def with_value(value):
    entity = f'"entitytype":"t","entity":"e","otherinfo":{{"v":{value}}},"primaryfilters":{{"p":[{value}]}}'
    return f'{{"entities":[{{{entity},"events":[{{"eventinfo":{{"i":{value}}}}}]}}]}}'


def random_json_value(rng, depth=0):
    numbers = [
        "1",
        "-0",
        "-0.0",
        "1.50",
        "100.0",
        "0.000000001",
        "1e2",
        "1E-7 ",
        "9" * 25,
        "0." + "3" * 45,
        "1" * 40,
    ]
    strings = [
        '"é😀"',
        r'"é\/\n\"\\"',
        r'"\u001f"',
        r'"\u007f "',
        r'"\ud83d"',
        '"Ａ"',
        '"😀"',
        '"a"',
        '""',
    ]
    kind = rng.randrange(5 if depth < 3 else 3)
    if kind < 3:
        return rng.choice([numbers, strings, ["null", "true", "false"]][kind])
    members = [random_json_value(rng, depth + 1) for _ in range(rng.randrange(3))]
    if kind == 3:
        return f"[ {', '.join(members)}]"
    return (
        "{" + ",".join(f"{rng.choice(strings)} : {member}" for member in members) + "}"
    )


def test_parses_metric_bodies_exceeding_fast_parser_limits(spark):
    elements = [
        f'"metrics":{{"1":0.{"5" * 1100}}}',
        '"starttime":"x","starttime":5,"metrics":{"1":1,"1":2}',
        f'"unknown":{"[" * 3000}{"]" * 3000},"{"k" * 60_000}":1,"metrics":{{"1":"3"}}',
        '"starttime":5,"starttime":"x"',
    ]
    bodies = [f'{{"metrics":[{{"metricname":"m",{element}}}]}}' for element in elements]
    parsed = parse_metric_posts(posts(spark, "metrics", *bodies))
    expected = [
        (0, None, 0, [5 / 9]),
        (1, None, 5, [2]),
        (2, None, 0, [3]),
        (3, "bad_body", 0, []),
    ]
    assert (
        collect_sorted(parsed, "post_id", "reason", "start_ms", "points.value")
        == expected
    )


@pytest.mark.parametrize(
    "tail", [',{"_end":1}]} junk', '],"parts":[{}', " {}", ",{}", "]}"]
)
def test_rejects_trailing_content_after_json_object(spark, tail):
    assert collect_sorted(
        parse_metric_posts(posts(spark, "metrics", '{"metrics":[]}' + tail)), "reason"
    ) == [("bad_body",)]


def test_parses_log_events_with_huge_message_or_duplicate_key(spark):
    huge_event = json.dumps({"time": 1, "level": "INFO", "message": "x" * 20_000_001})
    content = (
        f'{huge_event}\n{{"time":"x","time":2,"level":"WARN","stack":["a",1]}}'.encode()
    )
    events = parse_json_events(make_df(spark, "log_files", [{"content": content}]))
    actual = collect_sorted(
        events, "ts_ms", "level", F.length("message"), "stack", "reason"
    )
    assert actual == [
        (1, "INFO", 20_000_001, None, None),
        (2, "WARN", None, ["a", "1"], None),
    ]


def test_parses_deeply_nested_and_long_entity_values(spark):
    values = [
        "[" * 600 + "]" * 600,
        '{"a":' * 50_000 + "1" + "}" * 50_000,
        "7" * 4400,
        "1e401",
        "10e400",
    ]
    parsed = parse_entity_posts(posts(spark, "entities", *map(with_value, values)))
    actual = [
        value
        for _, (value,) in collect_sorted(parsed, "post_id", "other_info.value_json")
    ]
    assert actual == [*values[:3], "1" + "0" * 401, "1" + "0" * 401]


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (["0", "-0.0", "0e99999"], "0"),
        (["1.50", "15e-1", "0.0015E+3"], "1.5"),
        (["-25e-4", "-0.00250"], "-0.0025"),
        (["1e999999999999", "0.10e1000000000000"], "1e999999999999"),
    ],
)
def test_equal_numbers_share_canonical_form_at_any_magnitude(texts, expected):
    assert {canonical_json(parse_json_strict(text)) for text in texts} == {expected}


def test_entity_parsers_agree_and_typical_bodies_skip_python_fallback(
    spark, awkward_dir
):
    rng = random.Random(1)
    random_posts = posts(
        spark, "entities", *[with_value(random_json_value(rng)) for _ in range(600)]
    )
    all_posts = random_posts.union(
        spark.read.parquet(f"{awkward_dir}/collector_posts.parquet")
    )
    parsed = parse_entity_posts(all_posts).collect()
    with mock.patch.object(entity_json, "_UNUSUAL", ""):
        assert parse_entity_posts(all_posts).collect() == parsed
    with mock.patch.object(entity_json, "_listed_in_python", lambda _: None):
        typical_posts = posts(
            spark, "entities", with_value('{"b":[1.0,"é 3e5"],"a":null}')
        )
        assert collect_sorted(
            parse_entity_posts(typical_posts), "other_info.value_json"
        ) == [(['{"a":null,"b":[1,"é 3e5"]}'],)]
