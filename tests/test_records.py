from pyspark.sql import functions as F

from sparkwell.functions.text import tokenize
from sparkwell.operators import records, summaries


def test_labeled_lines_quoted_and_cut(spark):
    # Made-up corpus lines, with a repeated header.
    lines = spark.createDataFrame(
        [("id,label,source,text",), ('2,1,web,"good, really good"',), ("id,label,source,text",),
         ('5,0,web,"say ""hi"" now"',)], "value string")
    body = lines.where(lines.value != "id,label,source,text")
    quoted = records.parse_labeled_lines(body).collect()
    assert [(r.label, r.text) for r in quoted] == [("1", "good, really good"), ("0", 'say "hi" now')]
    cut = records.parse_labeled_lines(body, quoted=False).select("label", tokenize("text").alias("t")).collect()
    assert [(r.label, r.t) for r in cut] == [("1", ["good"]), ("0", ["say", "hi", "now"])]


def test_line_filters_and_summaries(spark):
    # Made-up daily trip lines.
    rows = ["base,day,vehicles,trips", "B02512,2015-01-01,190,1100", "B02598,2015-01-01,870,20000",
            "B02617,2015-01-01,1200,16000", "B02617,2015-01-02,1300,16001", "B026170,2015-01-01,5,7"]
    lines = spark.createDataFrame([(r,) for r in rows], "value string")
    data = records.split_fields(records.drop_lines_containing(lines, "base", "value"), "value")
    assert records.filter_any_field(data, "B02617").count() == 2
    typed = records.project_fields(data, {"base": (0, "string"), "trips": (3, "bigint")})
    ranked = summaries.top_k(summaries.sum_by_key(typed, "base", "trips"), 2,
                             [F.col("total").desc(), F.col("base")]).collect()
    assert [(r["rank"], r.base, r.total) for r in ranked] == [(1, "B02617", 32001), (2, "B02598", 20000)]
    assert summaries.count_above(typed, "trips", 16000).first().n == 2
    assert summaries.count_distinct_keys(typed, "base").first().n == 4
