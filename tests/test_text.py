from pyspark.sql import functions as F

from cellsheaf.functions import text


def test_header_names_and_kinds(spark):
    df = spark.createDataFrame([("Comment [ENA_RUN]",), ("Characteristics[organism  part]",),
                                ("Factor Value[disease]",), ("Source Name",), ("Comment[cDNA read size]",),
                                ("Protocol REF",)], "h string")
    got = {r["h"]: (r["k"], r["n"]) for r in df.select(
        "h", text.header_kind("h").alias("k"), text.header_name("h").alias("n")).collect()}
    assert got["Comment [ENA_RUN]"] == ("comment", "ena run")
    assert got["Characteristics[organism  part]"] == ("characteristic", "organism part")
    assert got["Factor Value[disease]"] == ("factor", "disease")
    assert got["Source Name"] == ("other", "source name")
    assert got["Comment[cDNA read size]"] == ("comment", "cdna read size")
    assert got["Protocol REF"] == ("other", "protocol ref")


def test_value_cleaning(spark):
    df = spark.createDataFrame([("Homo  sapiens ", " Smart-Like", "not  OK", "R#1", " NA ")],
                               "o string, p string, q string, r string, m string")
    r = df.select(text.species_name("o").alias("s"), text.protocol_name("p").alias("p"),
                  text.quality_value("q").alias("q"), text.run_name("r").alias("r"),
                  text.is_filled("m").alias("m"), text.is_filled(F.lit("x")).alias("x")).first()
    assert (r["s"], r["p"], r["q"], r["r"], r["m"], r["x"]) == ("homo_sapiens", "smart-seq", "not ok", "R_1",
                                                                 False, True)


def test_as_int_rejects_non_numbers(spark):
    df = spark.createDataFrame([("98",), (" 12 ",), ("9.5",), ("abc",), (None,)], "v string")
    assert [r["i"] for r in df.select(text.as_int("v").alias("i")).collect()] == [98, 12, None, None, None]
