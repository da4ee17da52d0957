"""Company ids in their one form."""

from __future__ import annotations

from starforge.plans.company_ids import id_findings, repair_ids

# Made-up ids: two with right check digits in several spellings, and some that can't be repaired.
IDS = {
    "11.222.333/0001-81": "11222333000181",
    "11222333000181": "11222333000181",
    " 11 222 333 0001 81 ": "11222333000181",
    "191": "00000000000191",
    "0.000.191": "00000000000191",
    "11222333000182": "11222333000182",
    "11222333000171": "11222333000171",
    "011222333000181": "011222333000181",
    "191\n": "191\n",
    "A191": "A191",
    "": "",
    "./-": "./-",
    None: None,
}


def test_spellings_of_one_id_become_equal(spark):
    df = spark.createDataFrame([(i, n) for n, i in enumerate(IDS)], "cd_cnpj string, n int")
    once = repair_ids(df)
    assert [r[0] for r in once.orderBy("n").collect()] == list(IDS.values())
    assert repair_ids(once).exceptAll(once).count() == 0
    found = {r["cd_cnpj"]: r["repaired"] for r in id_findings({"companies": df}).collect()}
    changed = {old: new for old, new in IDS.items() if old != new}
    lost = ["11222333000182", "11222333000171", "011222333000181", "191\n", "A191", "./-"]
    assert found == changed | dict.fromkeys(lost)


def test_listing_ids_reads_each_one_a_few_times_only(spark, tmp_path):
    path = str(tmp_path / "ids")
    spark.createDataFrame([("191",)], "cd_cnpj string").write.parquet(path)
    found = id_findings({"companies": spark.read.parquet(path)}).where("repaired IS NOT NULL")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("translate(") < 20
