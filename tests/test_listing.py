import datetime as dt

from cellsheaf.operators import listing as L

from helpers import rows_of

D = dt.datetime


def listing(spark, rows):
    return L.parse_listing(spark.createDataFrame([(p, t, 0) for p, t in rows], "path string, modified timestamp, "
                                                                              "bytes bigint"))


def test_freshness_lock_and_times(spark):
    p = listing(spark, [
        ("metadata/E-1/E-1.idf.txt", D(2024, 1, 2)), ("metadata/E-1/E-1.sdrf.txt", D(2024, 1, 5)),
        ("bundles/E-1/hs/bundle/MANIFEST", D(2024, 1, 3)),
        ("metadata/E-2/E-2.idf.txt", D(2024, 1, 2)), ("bundles/E-2/hs/bundle/MANIFEST", D(2024, 1, 3)),
        ("metadata/E-3/E-3.idf.txt", D(2024, 1, 9)), ("bundles/E-3/hs/bundle/MANIFEST", D(2024, 1, 3)),
        ("bundles/E-3/.load.lock", D(2024, 1, 3)),
        ("metadata/E-4/E-4.idf.txt", D(2024, 1, 9)),
    ])
    studies = L.discover_studies(p)
    assert rows_of(L.study_freshness(p, studies), "experiment", "status", "locked") == [
        ("E-1", "new", False), ("E-2", "old", False), ("E-3", "old", True), ("E-4", "new", False)]
    assert rows_of(L.study_freshness(p, studies, overwrite=True), "status").count(("new",)) == 3


def test_completed_bundles_sorted_less_excluded(spark):
    p = listing(spark, [("bundles/E-2/mm/bundle/MANIFEST", D(2024, 1, 1)), ("bundles/E-1/zz/bundle/MANIFEST", D(2024, 1, 1)),
                        ("bundles/E-1/hs/bundle/MANIFEST", D(2024, 1, 1)), ("bundles/E-10/hs/bundle/MANIFEST", D(2024, 1, 1))])
    excluded = spark.createDataFrame([("E-1", "r")], "experiment string, reason string")
    assert rows_of(L.completed_bundles(p, excluded), "ord", "experiment", "species") == [
        (1, "E-10", "hs"), (2, "E-2", "mm")]


def test_failed_runs_join_exclusions(spark):
    reg = spark.createDataFrame([
        ("registry/excluded_1.txt", 1, "E-1\tNot public "), ("registry/excluded_1.txt", 2, "E-1 \tA reason"),
        ("logs/E-2.log", 1, "job Exited with code 1"), ("logs/E-3.log", 1, "exited with"),
        ("logs/E-1.log", 1, "Exited with code 2")], "file_name string, line_no int, line string")
    assert rows_of(L.failed_studies(reg), "experiment", "reason") == [("E-1", "A reason"), ("E-2", "Failed run")]
