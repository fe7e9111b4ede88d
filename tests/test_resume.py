from cellsheaf.plans.sweep_jobs import STAGE_ORDER, resume_plan

PARSED = "path string, area string, experiment string, species string, stage string"


def test_resume_plan_reuses_only_fresh_stages(spark):
    changes = spark.createDataFrame(
        [("E1", "hs", "changed_for_tertiary"), ("E2", "mm", "unchanged"), ("E3", "hs", "changed_for_quantification")],
        "experiment string, species string, change_class string")
    parsed = spark.createDataFrame([
        ("results/E1/hs/quantification/a", "results", "E1", "hs", "quantification"),
        ("results/E1/hs/quantification/b", "results", "E1", "hs", "quantification"),
        ("results/E1/hs/scanpy/clusters.tsv", "results", "E1", "hs", "scanpy"),
        ("bundles/E2/mm/bundle/MANIFEST", "bundles", "E2", "mm", "bundle"),
        ("metadata/E3/E3.sdrf.txt", "metadata", "E3", None, "sdrf"),
    ], PARSED)
    got = {(r["experiment"], r["stage"]): (r["action"], r["reused_files"], r["replaced_files"])
           for r in resume_plan(changes, parsed).collect()}
    assert len(got) == 3 * len(STAGE_ORDER)
    assert got[("E1", "quantification")] == ("reuse", 2, 0)
    assert got[("E1", "aggregation")] == ("reuse", 0, 0)
    assert got[("E1", "scanpy")] == ("run", 0, 1)
    assert got[("E1", "bundle")] == ("run", 0, 0)
    assert {got[("E2", s)][0] for s in STAGE_ORDER} == {"reuse"} and got[("E2", "bundle")][1] == 1
    assert {got[("E3", s)][0] for s in STAGE_ORDER} == {"run"}
