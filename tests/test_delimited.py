"""Delimited text: round trips, file reads and landed-line reads agree."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest

from starforge.plans.cleaning import COMPANY_COLUMNS
from starforge.plans.deliveries import quarantine_lines, read_deliveries
from starforge.sources.delimited import BOM, parse_landed_lines, read_delimited, write_delimited

# Made-up company rows for these tests, with the awkward values a file can hold.
ODD_ROWS = [
    ("00000000000191", "1", "2020-01-01", 'A "QUOTED"; NAME', "2062", "SOCIEDADE", " RUA X ", None, "", "SÃO PAULO",
     "SP", "ATIVA", "PRIVADO"),
    ("00000000000272", None, None, "LINE\nBREAK", None, None, None, None, None, None, None, None, None),
    ("00000000000353", "0", "31/02/2019", "SÃO", "2062", "SOCIEDADE", "RUA;Y", "01001-000", "CENTRO", "são x",
     "sp ", "ativa", "Privado"),
]


def companies(spark):
    return spark.createDataFrame(ODD_ROWS, ", ".join(f"{c} string" for c in COMPANY_COLUMNS))


def test_write_then_read_gives_same_rows(spark, scratch):
    path = os.path.join(scratch, "roundtrip")
    write_delimited(companies(spark), path)
    write_delimited(companies(spark), path)
    back = read_delimited(spark, path, COMPANY_COLUMNS, multiline=True)
    expected = [tuple(None if v == "" else v for v in r) for r in ODD_ROWS]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(expected, key=str)


def test_quoting_on_disk(spark, scratch):
    path = os.path.join(scratch, "quoting")
    write_delimited(companies(spark).limit(1), path, single_file=True)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".csv"))
    assert '"A ""QUOTED""; NAME"' in text
    assert "; RUA X ;" in text.replace('" RUA X "', " RUA X ")


def test_bom_header_and_required_names(spark, scratch):
    path = os.path.join(scratch, "bom.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(BOM + 'cod_divisao;nome_divisao\n05;"A; B"\n;""\n')
    df = read_delimited(spark, path, ["nome_divisao", "cod_divisao"])
    assert [tuple(r) for r in df.collect()] == [("A; B", "05"), (None, None)]
    try:
        read_delimited(spark, path, ["missing"])
    except ValueError as e:
        assert "missing" in str(e)
    else:
        raise AssertionError("a missing header name must raise")


def landed(spark, files):
    rows = []
    for delivery_id, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((delivery_id, f"empresas_2026-01-0{delivery_id}_000.csv", i, line))
    return spark.createDataFrame(rows, "delivery_id bigint, file_name string, line_no bigint, line string")


def test_landed_lines_follow_each_files_header(spark):
    # Made-up landed files: the second one has its columns in another order and a BOM.
    header = ";".join(COMPANY_COLUMNS)
    other = list(reversed(COMPANY_COLUMNS))
    row = ["00000000000191", "1", "", '"X;Y ""Z"""', "", "", "", "", "", "", "SP", "", "\r"]
    files = {
        1: [header, ";".join(row[:-1]) + "\r", "", "00000000000272;0"],
        2: [BOM + ";".join(other), ";".join(reversed(["00000000000353"] + [""] * 12))],
    }
    got = parse_landed_lines(landed(spark, files), COMPANY_COLUMNS, keep=["delivery_id"]).collect()
    by_id = {r.cd_cnpj: r for r in got}
    assert set(by_id) == {"00000000000191", "00000000000272", "00000000000353"}
    assert by_id["00000000000191"].nm_razao_social == 'X;Y "Z"'
    assert by_id["00000000000191"].sg_uf == "SP" and by_id["00000000000191"].fl_matriz == "1"
    assert by_id["00000000000272"].fl_matriz == "0" and by_id["00000000000272"].sg_uf is None
    assert by_id["00000000000353"].delivery_id == 2


def test_quarantine_reasons(spark):
    header = ";".join(COMPANY_COLUMNS)
    good = ";".join(["00000000000191"] + ["x"] * 12)
    files = {1: [header, good, "00000000000272;0", ";".join(["12.345.678/0001-90"] + ["x"] * 12), "  "]}
    got = {(r.line_no, r.reason) for r in quarantine_lines(landed(spark, files).withColumn(
        "received_at", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None).cast("timestamp_ntz"))).collect()}
    assert got == {(3, "field_count"), (4, "cnpj_format")}


def test_files_and_landed_lines_agree(spark, sf001, scratch):
    lines = spark.read.parquet(os.path.join(sf001, "delivery_lines.parquet"))
    from_lines = read_deliveries(lines)
    folder = os.path.join(scratch, "landed_files")
    for r in lines.select("delivery_id").distinct().collect():
        text = [x.line for x in lines.filter(f"delivery_id = {r.delivery_id}").orderBy("line_no").collect()]
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"{r.delivery_id}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(text) + "\n")
    from_files = read_delimited(spark, folder, COMPANY_COLUMNS)
    assert sorted(map(tuple, from_files.collect()), key=str) == sorted(map(tuple, from_lines.collect()), key=str)


def test_landed_file_without_a_required_name_fails(spark):
    import pytest

    # Made-up landed file whose header lacks the state column.
    header = ";".join(c for c in COMPANY_COLUMNS if c != "sg_uf")
    files = {1: [header, ";".join(["00000000000191"] + ["x"] * 11)]}
    with pytest.raises(Exception, match="required header name"):
        parse_landed_lines(landed(spark, files), COMPANY_COLUMNS).collect()


def test_landed_lines_without_their_header_fail(spark):
    import pytest

    # Made-up landed files: the header line of the second one is missing.
    header = ";".join(COMPANY_COLUMNS)
    row = ";".join(["00000000000191"] + ["x"] * 12)
    lines = landed(spark, {1: [header, row], 2: [header, row]}).filter("delivery_id = 1 OR line_no > 1")
    with pytest.raises(Exception, match="no header"):
        parse_landed_lines(lines, COMPANY_COLUMNS).collect()


def test_each_file_is_read_by_its_own_header(spark):
    folder = tempfile.mkdtemp(prefix="headers-")
    texts = {"a b.csv": "\ufeffid;name\n1;x\n", "b.csv": "name;id\r\ny;2\r\n", "c.csv": "id;name\n3;z\n", "d.csv": ""}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    with gzip.open(os.path.join(folder, "e.csv.gz"), "wt", encoding="utf-8") as f:
        f.write("more;name;id\n!;w;4\n")
    got = read_delimited(spark, folder, ["id", "name"]).collect()
    assert sorted(map(tuple, got)) == [("1", "x"), ("2", "y"), ("3", "z"), ("4", "w")]
    every = {r["id"]: r["more"] for r in read_delimited(spark, folder).collect()}
    assert every == {"1": None, "2": None, "3": None, "4": "!"}
    with pytest.raises(ValueError, match="more"):
        read_delimited(spark, folder, ["id", "more"])
