"""Which texts count as one JSON object, and what is read from them.  All payloads are made up."""

from pyspark.sql import functions as F

from pagefeed import session
from pagefeed.functions import json_fields


def test_only_whole_objects_are_read(spark):
    session.use_utc(spark)
    good = ['{"id": 1}', ' {"id": 1}\r', '{"id": 1, "id": 1}', '{"id": 1, "more": {"a": 1, "a": 2}}',
            '{"id": 1, "more": [{"a": "]}"}, []]}', '{"id": 1, "more": "}],[{"}',
            '{"id": 1, "more": {"a": "' + "x" * 25_000_000 + '"}}']
    bad = ['{"id": 1} trailing', '{"id": 1}{"id": 2}', '{"id": 1}}', "[1]", '"id"', "1", "null", "", None, '{"id": 1',
           "{'id': 1}", '{"id": NaN}', '{"id": 1},"digest":0', '{"id": 1},{"id": 2}',
           '{"id": 1}],"x":[{}', '{"id": 1}],"x":[', '{"id": 1}],"payload":[{"id": 2}', '{"id": 1} ] , "x" : [ 1',
           '{"id": 1},"x":{}', '{"id": 1}}, {"payload": [{}', '{"id": 1}],"x":{"y":[{}]}']
    rows = spark.createDataFrame([(at, text) for at, text in enumerate(good + bad)], "at int, text string")
    parsed = rows.select("at", json_fields.parse(F.col("text"), ["id"]).alias("parsed"))
    found = parsed.select("at", json_fields.is_object(F.col("parsed")),
                          json_fields.typed_field(F.col("parsed"), "$.id", "bigint")).orderBy("at").collect()
    assert [tuple(row)[1:] for row in found] == [(True, 1)] * len(good) + [(False, None)] * len(bad)
