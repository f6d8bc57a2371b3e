"""Refining rules on small hand-made lines, including broken and odd ones.

All posts here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from trendlake.functions.eventtime import epoch_ms, epoch_ms_to_date, epoch_ms_to_timestamp
from trendlake.functions.tags import extract_hashtags
from trendlake.operators.keywords import keyword_hits
from trendlake.operators.refine import parse_post_fields, project_silver, with_post_fields

D = dt.date

CASES = [
    ('{"timestamp_ms":"1704067200000","text":"hi #spark #Spark","user":{"location":"Lima"}}',
     ("1704067200000", D(2024, 1, 1), "hi #spark #Spark", "Lima", "#spark,#Spark")),
    ('{"timestamp_ms":"1704067260000","text":"cut #sp","extended_tweet":{"full_text":"whole #spark #spark"},"user":{"location":null}}',
     ("1704067260000", D(2024, 1, 1), "whole #spark #spark", "", "#spark,#spark")),
    ('{"timestamp_ms":"1704067320000","text":"#lost","extended_tweet":{"full_text":""}}',
     ("1704067320000", D(2024, 1, 1), "", "", "")),
    ('{"timestamp_ms":"1704153599999","text":"#kept","extended_tweet":{"full_text":null}}',
     ("1704153599999", D(2024, 1, 1), "#kept", "", "#kept")),
    ('{"timestamp_ms":1704153600000,"text":"no tags"}',
     ("1704153600000", D(2024, 1, 2), "no tags", "", "")),
    ('{"timestamp_ms":"1704067380000","text":"RT #outer","quoted":{"extended_tweet":{"full_text":"#inner"}}}',
     ("1704067380000", D(2024, 1, 1), "RT #outer", "", "#outer")),
    ('{"timestamp_ms":"soon","text":"#untimed"}', ("soon", None, "#untimed", "", "#untimed")),
    ('{"timestamp_ms":"9223372036854775807","text":"#huge"}', ("9223372036854775807", None, "#huge", "", "#huge")),
    ('{"notice":{"timestamp_ms":"1704067200000"}}', (None, None, "", "", "")),
    ("not json", (None, None, "", "", "")),
    ('{"timestamp_ms":"1704067440000","text":"#first"}{"timestamp_ms":"1704067440001","text":"#second"}',
     ("1704067440000", D(2024, 1, 1), "#first", "", "#first")),
    ('{"timestamp_ms":"1704067500000","text":"#edge","user":"bob"}',
     ("1704067500000", D(2024, 1, 1), "#edge", "", "#edge")),
    # A line cut short after complete fields still counts as broken.
    ('{"timestamp_ms":"1704067500000","text":"#cut","user":{"loc', (None, None, "", "", "")),
    (None, (None, None, "", "", "")),
    ("", (None, None, "", "", "")),
    ("   ", (None, None, "", "", "")),
    ('[{"text":"#inarray"}]', (None, None, "", "", "")),
    (' {"timestamp_ms":"0","text":"#pad"}\r', ("0", D(1970, 1, 1), "#pad", "", "#pad")),
    ('{"timestamp_ms":"-5000","text":"#neg"}', ("-5000", None, "#neg", "", "#neg")),
    ('{"timestamp_ms":"1.778e12","text":"#exp"}', ("1.778e12", None, "#exp", "", "#exp")),
    ('{"timestamp_ms":" 1778000000000","text":"#sp"}', (" 1778000000000", None, "#sp", "", "#sp")),
    ('{"timestamp_ms":"253402300799999","text":"#last"}', ("253402300799999", D(9999, 12, 31), "#last", "", "#last")),
    ('{"timestamp_ms":"253402300800000","text":"#over"}', ("253402300800000", None, "#over", "", "#over")),
    ('{"text":"caf\\u00e9 #caf\\u00e9 \\u6570\\u636e","user":{"location":"  padded  "}}',
     (None, None, "café #café 数据", "  padded  ", "#caf")),
]


def test_silver_rows_of_hand_made_lines(spark):
    df = spark.createDataFrame([(v,) for v, _ in CASES], "value string")
    got = [tuple(r) for r in project_silver(df).collect()]
    assert got == [expected for _, expected in CASES]


def test_silver_keeps_every_row_and_order_of_columns(spark):
    df = spark.createDataFrame([(v,) for v, _ in CASES] * 3, "value string")
    out = project_silver(df)
    assert out.columns == ["timestamp_ms", "created_at", "text", "location", "hashtags"]
    assert out.count() == 3 * len(CASES)


def test_post_fields_keep_nulls_as_found(spark):
    rows = [
        ('{"timestamp_ms":"1","text":null,"extended_tweet":{"full_text":""},"user":"bob"}',),
        ('{"timestamp_ms":12,"text":"t","user":{"location":"x"},"retweeted_status":{"text":"no"}}',),
        ("{}",),
        (None,),
    ]
    got = [tuple(r) for r in parse_post_fields(spark.createDataFrame(rows, "value string")).collect()]
    assert got == [
        (rows[0][0], "1", None, "", None),
        (rows[1][0], "12", "t", None, "x"),
        ("{}", None, None, None, None),
        (None, None, None, None, None),
    ]


TAG_CASES = [
    ("#bb #Aa #bb", ["#bb", "#Aa", "#bb"]),
    ("# #a #_a #a_ #___", []),
    ("#a_b #_ab #ab__", ["#a_b", "#_ab", "#ab"]),
    ("#2024 #7", ["#2024"]),
    ("#ab#cd ##ef", ["#ab", "#cd", "#ef"]),
    ("#big-data, #ab,cd", ["#big", "#ab"]),
    ("example.org/p#intro", ["#intro"]),
    ("#café #año #数据", ["#caf"]),
    ("", []),
]


@pytest.mark.parametrize("text,tags", TAG_CASES)
def test_hashtag_rule(spark, text, tags):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(extract_hashtags(F.col("t"))).first()[0] == tags


def _tag_rule_by_hand(text: str) -> list[str]:
    """The tag rule without regular expressions: after '#', the longest run of ASCII
    letters, digits and underscores, trailing underscores stripped, kept when at least
    two letters or digits remain."""
    out, i = [], 0
    word = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_")
    while i < len(text):
        if text[i] != "#":
            i += 1
            continue
        j = i + 1
        while j < len(text) and text[j] in word:
            j += 1
        run = text[i + 1 : j].rstrip("_")
        if sum(c != "_" for c in run) >= 2:
            out.append("#" + run)
            i = i + 1 + len(run)
        else:
            i += 1
    return out


def test_hashtag_rule_against_hand_rule(spark):
    import itertools

    alphabet = ["#", "a", "1", "_", " ", "é"]
    texts = ["".join(p) for n in range(1, 6) for p in itertools.product(alphabet, repeat=n)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: list(r.tags) for r in df.select("t", extract_hashtags(F.col("t")).alias("tags")).collect()}
    assert all(got[t] == _tag_rule_by_hand(t) for t in texts)


def test_event_time_validity(spark):
    values = ["1704067200123", "0", "00001704067200000", "-1", "1.5", "1e3", " 1", "1 ", "1\n", "",
              None, "253402300799999", "253402300800000", "99999999999999999999999", "１２３"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [tuple(r) for r in df.select(epoch_ms(F.col("t")), epoch_ms_to_date(F.col("t"))).collect()]
    assert got == [
        (1704067200123, D(2024, 1, 1)), (0, D(1970, 1, 1)), (1704067200000, D(2024, 1, 1)),
        (None, None), (None, None), (None, None), (None, None), (None, None), (None, None), (None, None),
        (None, None), (253402300799999, D(9999, 12, 31)), (None, None), (None, None), (None, None),
    ]
    ts = df.select(epoch_ms_to_timestamp(F.col("t"))).first()[0]
    assert ts == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)


def test_encoded_lines_parse_back_to_the_row(spark):
    from trendlake.functions.posts import encode_json

    rows = [("1", D(2024, 1, 1), "line\nbreak \"q\" é", "", ""), (None, None, "", "", "#a,#b")]
    df = spark.createDataFrame(rows, "timestamp_ms string, created_at date, text string, location string, hashtags string")
    for (value,), row in zip(df.select(encode_json(*df.columns)).collect(), rows):
        assert "\n" not in value
        parsed = json.loads(value)
        assert list(parsed) == ["timestamp_ms", "created_at", "text", "location", "hashtags"]
        assert (parsed["timestamp_ms"], parsed["created_at"], parsed["text"], parsed["location"], parsed["hashtags"]) == (
            row[0], row[1].isoformat() if row[1] else None, row[2], row[3], row[4])


# Made-up lines; only those of JSON objects and white space throughout count.
WHOLE_LINES = {
    '{"text":"#aa"} \t\r\n': True,
    '{"text":"#aa"}{"text":"#bb"}': True,
    '{"text":"#aa"} {"text":"#bb"}\r\n{}': True,
    '{"text":"#aa"}{"text":"} { }{ \' }{"}': True,
    '{"text":"#aa","user":"bob"}': True,
    '{"text":"#aa"} trailing': False,
    "{'text':'#single'}": False,
    '{"text":"#aa"} x {"text":"#bb"}': False,
    '{"text":"#aa"}}': False,
    '{"text":"#aa"},{"text":"#bb"}': False,
    '{"text":"#aa"},"b":{}': False,
    '{"text":"#aa"}]{}': False,
    '{"text":"#aa"}{"text":"#bb","user":{"id":1}': False,
    '{"text":"#aa"}{"a":[{}{}]}': False,
    '{"text":"#aa"}{"a":{}{}}': False,
    '{"text":"#aa"} 5 {}': False,
}


def test_only_whole_json_objects_have_fields(spark):
    rows = with_post_fields(spark.createDataFrame([(v,) for v in WHOLE_LINES], "value string")).collect()
    assert {r.value: r.text for r in rows} == {v: "#aa" if whole else None for v, whole in WHOLE_LINES.items()}


def test_only_strings_are_locations_and_full_texts(spark):
    """Made-up values of other JSON types beside strings that look like them."""
    values = {'7': None, '"7"': "7", "-1.5e3": None, '"1 Main St"': "1 Main St", "true": None, '"true"': "true", '["x"]': None, '"[x]"': "[x]", '{"a":1}': None, '"{}"': "{}"}
    lines = [f'{{"text":"t","extended_tweet":{{"full_text":{v}}},"user":{{"location":{v}}}}}{after}' for v in values for after in ("", '{"x":1}')]
    rows = with_post_fields(spark.createDataFrame([(v,) for v in lines], "value string")).collect()
    assert [(r.full_text, r.location) for r in rows] == [(text, text) for text in values.values() for _ in range(2)]


def test_a_word_matches_itself_in_any_script(spark):
    posts = spark.createDataFrame([(1, "Merhaba İstanbul!"), (2, "istanbul")], "row_key long, post_text string")
    lists = spark.createDataFrame([(7, "İstanbul")], "list_id long, keywords string")
    assert [tuple(r) for r in keyword_hits(posts, lists).collect()] == [(1, 7)]
