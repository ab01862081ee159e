"""Readers and writers: workbook ingestion, the dwelling report, CSV round trips.

The workbook and report contents here are made up for the tests."""

import datetime as dt
import os
import zipfile
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.csv_tables import read_csv_table, write_csv_table

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _book(path, sheet_xml, strings, sheet="Data"):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   f'<sheet name="Other" sheetId="1" r:id="rId9"/>'
                   f'<sheet name="{sheet}" sheetId="2" r:id="rId3"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">'
                   f'<Relationship Id="rId9" Type="{REL}/worksheet" Target="worksheets/sheet9.xml"/>'
                   f'<Relationship Id="rId3" Type="{REL}/worksheet" Target="/xl/worksheets/data.xml"/>'
                   '</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(
            f'<si><t xml:space="preserve">{s}</t></si>' for s in strings)
            + f'<si><r><t>rich </t></r><r><t>text</t></r></si></sst>')
        z.writestr("xl/worksheets/sheet9.xml", f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>')
        z.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_xml}</sheetData></worksheet>')


SCHEMA = T.StructType([T.StructField("code", T.StringType()), T.StructField("name", T.StringType()),
                       T.StructField("n1", T.LongType()), T.StructField("n2", T.LongType()),
                       T.StructField("when", T.DateType()), T.StructField("time", T.StringType()),
                       T.StructField("x", T.DoubleType())])


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("s", T.StringType()),
                           T.StructField("n", T.IntegerType())])
    rows = [(1, ' quoted "x", comma ', 4), (2, None, None), (3, "", 0), (4, "line\nbreak", 1)]
    df = spark.createDataFrame(rows, schema)
    write_csv_table(df, str(tmp_path / "t"))
    back = read_csv_table(spark, str(tmp_path / "t"), schema).collect()
    assert sorted(back, key=lambda r: r["k"]) == [tuple(r) for r in rows]


def test_orphans_count_by_row(spark):
    from starloom.sources.csv_tables import orphan_count
    fact = spark.createDataFrame([(1,)] * 2 + [(9,)] * 50 + [(8,), (None,)], "crash_id long")
    crashes = spark.createDataFrame([(1,), (2,)], "crash_id long")
    assert orphan_count(fact, [("crash_id", crashes, "crash_id")]) == 51
    assert orphan_count(fact.filter("crash_id = 1"), [("crash_id", crashes, "crash_id")]) == 0


def test_signature_follows_changes_only(spark, scratch):
    from starloom.sources.files import file_signature
    assert file_signature(spark, f"{scratch}/t") == ""
    spark.range(20).withColumn("part", F.col("id") % 2).repartition(3).write.partitionBy("part").parquet(f"{scratch}/t")
    before = file_signature(spark, f"{scratch}/t")
    spark.read.parquet(f"{scratch}/t").collect()
    assert file_signature(spark, f"{scratch}/t") == before
    file = next(Path(scratch, "t", "part=1").glob("*.parquet"))
    assert file_signature(spark, str(file)) not in ("", before)
    os.utime(file, (1, 1))
    assert file_signature(spark, f"{scratch}/t") != before
