from pyspark.sql import functions as F

from tidemark.functions.json import json_decimal, json_long, map_get, object_keys_kept, parse_object_map, strict_object


def test_strict_object_accepts_only_one_object(spark):
    # Made-up texts, most of them deliberately malformed.
    texts = ['{"a":1}', '  {"a":1}  ', '{"a":1} trailing', '{"a":1}}', '{"a":1},{"b":2}', "", "  ", "[1]", "null",
             "{'a':1}", '{"a":', "7", '{"a":1}] junk', '{"a":1}],[2', '{"a":1}} junk']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ok for r in df.select(strict_object(F.col("t")).isNotNull().alias("ok")).collect()]
    assert got == [True, True] + [False] * 13


def test_typed_getters_coerce_quoted_numbers_and_keep_decimals(spark):
    df = spark.createDataFrame([('{"n":"5","d":12345678901234.25,"z":null}',)], "t string")
    v = strict_object(F.col("t"))
    r = df.select(json_long(v, "$.n").alias("n"), json_decimal(v, "$.d").alias("d"),
                  json_long(v, "$.z").alias("z"), json_long(v, "$.missing").alias("m")).first()
    assert (r.n, str(r.d), r.z, r.m) == (5, "12345678901234.25", None, None)


def test_true_is_no_number(spark):
    v = strict_object(F.lit('{"a":true}'))
    assert spark.range(1).select(json_long(v, "$.a"), json_decimal(v, "$.a")).first() == (None, None)


def test_keep_columns_is_exact_and_untrimmed(spark):
    df = spark.createDataFrame([('{"id":1,"a":2,"b":3}', "id, a")], "t string, cols string")
    out = df.select(F.to_json(object_keys_kept(parse_object_map(F.col("t")), F.col("cols"))).alias("j")).first().j
    assert out == '{"id":1}'
    one = df.select(map_get(parse_object_map(F.col("t")), "b", "bigint").alias("b")).first().b
    assert one == 3


def test_camel_case_and_fill_missing(spark):
    from tidemark.functions.text import camel_case_columns, fill_missing
    df = spark.createDataFrame([(1, None, "a", "b")], "Sku_ID long, sku_name string, o_sku_name string, x string")
    assert camel_case_columns(df.select("Sku_ID", "sku_name")).columns == ["skuId", "skuName"]
    filled = fill_missing(df, "o_", ["sku_name"]).first()
    assert filled.sku_name == "a" and "o_sku_name" not in filled.asDict()


def test_map_values_read_as_numbers_only_if_they_are(spark):
    row = spark.createDataFrame([('{"a": true, "b": "2", "c": null, "d": 3.25}',)], "text string").select(parse_object_map(F.col("text")).alias("m"))
    got = row.select(*[map_get(F.col("m"), k, t).alias(f"{k}{i}") for i, t in enumerate(("bigint", "string", "decimal(16,2)")) for k in "abcde"]).first()
    assert [str(v) for v in got] == ["None", "2", "None", "3", "None", "true", "2", "None", "3.25", "None", "None", "2.00", "None", "3.25", "None"]


def test_strict_object_sees_text_that_closes_early(spark):
    texts = ['{"a":1}] x', '{"a":1},"b"] x', '{"a":1},2', '{"a":1}} x', ' \t{"a":1}\n', '"{"', '[{"a":1}]', '{"a":1},"']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(strict_object("t").isNotNull()).collect()] == [t.strip() == '{"a":1}' for t in texts]
