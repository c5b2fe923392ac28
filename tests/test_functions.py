"""Column expressions: type mapping, nullability, names, URLs."""

from pyspark.sql import functions as F

from lakeload.functions import dialects as D
from lakeload.functions import naming as N


def test_nullability_tokens(spark):
    tokens = ["YES", "y", "'NULL'", "NULL", " 1 ", "TRUE", "true", "NO", "N", "0", "FALSE", None, ""]
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    got = [r[0] for r in df.select(N.is_nullable("t")).collect()]
    assert got == [True, True, False, True, True, True, True, False, False, False, False, False,
                   False]


def test_final_name_and_lists(spark):
    df = spark.createDataFrame([("A", None, " a, b ,,c "), ("B", "  ", None), ("C", " c2 ", "x")],
                               "c string, t string, l string")
    got = df.select(N.final_name("t", "c").alias("f"), N.split_list("l").alias("s")).collect()
    assert [r.f for r in got] == ["A", "B", "c2"]
    assert [r.s for r in got] == [["a", "b", "c"], [], ["x"]]


def test_jdbc_urls_and_catalog_text(spark):
    rows = [("oracle", "h", 1521, "D", "s"), ("sqlserver", "h", 1433, "D", "dbo"),
            ("snowflake", "acct", None, "DB", "SCH"), ("bigquery", None, 443, "proj", "ds"),
            ("hana", "h", 30015, "X", "S"), ("db2", "h", None, "D", "S"), ("sybase", "h", 1, "D", "S")]
    df = spark.createDataFrame(rows, "d string, h string, p int, db string, s string")
    urls = [r[0] for r in df.select(D.jdbc_url(F.col("d"), F.col("h"), F.col("p"), F.col("db"),
                                               F.col("s"))).collect()]
    assert urls == ["jdbc:oracle:thin:@h:1521/D", "jdbc:sqlserver://h:1433;databaseName=D",
                    "jdbc:snowflake://acct/?db=DB&schema=SCH",
                    "jdbc:bigquery://https://www.googleapis.com/bigquery/v2:443;ProjectId=proj;",
                    "jdbc:sap://h:30015", None, None]
    # A schema holding a quote stays one literal: the quote is doubled.
    q = df.limit(1).select(D.tables_query(F.lit("oracle"), F.lit("ops'arch"))).first()[0]
    assert q.endswith("WHERE owner = 'OPS''ARCH'")
