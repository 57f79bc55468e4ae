"""Readers: CSV folders (line numbers across file splits), workbooks, staged CSV lines."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

from starledger.sources.csv_extract import parse_csv_lines, read_csv_lines, scan_csv
from starledger.sources.workbook import decode_workbook

HEADER = "transaction_id,account_id,transaction_date,amount,transaction_type,branch_id"


def _write(folder, name, text, newline="\n"):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text.replace("\n", newline))


def test_csv_folder_parsing(spark, scratch):
    # Made-up extract lines covering quoting, CRLF, blanks, tokens and malformed lines.
    _write(
        scratch,
        "extract/a.csv",
        "\n".join([HEADER, '1,10,18-01-2024 09:00:00,"1,250.00",Deposit,1', "", "2,NA,,null,\"Payment, batch\",3",
                   "3,4,5", "4,10,2024-01-18,5,Fee,1,extra,x"]),
        newline="\r\n",
    )
    _write(scratch, "extract/b.csv", "\n".join([HEADER, "5.0,10,18/01/2024,7,Deposit,2"]))
    rows = {(r["file_name"], r["line_no"]): r for r in scan_csv(spark, scratch).collect()}
    assert set(rows) == {("extract/a.csv", n) for n in (2, 4, 5, 6)} | {("extract/b.csv", 2)}
    first = rows[("extract/a.csv", 2)]
    assert (first["amount"], first["transaction_type"], first["corrupt"]) == ("1,250.00", "Deposit", False)
    second = rows[("extract/a.csv", 4)]
    assert second["account_id"] is None and second["amount"] is None and second["transaction_date"] is None
    assert second["transaction_type"] == "Payment, batch"
    assert rows[("extract/a.csv", 5)]["corrupt"] and rows[("extract/a.csv", 6)]["corrupt"]
    assert rows[("extract/a.csv", 5)]["transaction_id"] is None
    assert rows[("extract/b.csv", 2)]["transaction_id"] == "5.0"


def test_line_numbers_survive_file_splits(spark, scratch):
    lines = [HEADER] + [f"{i},1,2024-01-01,{i}.00,Deposit,1" for i in range(1, 20001)]
    _write(scratch, "big.csv", "\n".join(lines))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_csv_lines(spark, scratch)
        assert df.rdd.getNumPartitions() > 1
        got = {r["line_no"]: r["line"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {i + 1: line for i, line in enumerate(lines)}


def test_staged_lines_match_files(spark, scratch):
    text = "\n".join([HEADER, "1,10,18-01-2024 09:00:00,5,Deposit,1", "", "x"])
    _write(scratch, "c.csv", text)
    from_files = sorted(tuple(r) for r in scan_csv(spark, scratch).collect())
    staged = spark.createDataFrame(
        [("c.csv", i + 1, line) for i, line in enumerate(text.split("\n"))], "file_name string, line_no int, line string"
    )
    assert from_files == sorted(tuple(r) for r in parse_csv_lines(staged).collect())


def _xlsx(sheet_rows: str, shared: list[str], date1904: bool = False, custom_date: bool = True) -> bytes:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><workbookPr date1904="{1 if date1904 else 0}"/>'
                   '<sheets><sheet name="Data" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId7" Type="{rel}/worksheet" Target="/xl/worksheets/data.xml"/></Relationships>')
        fmt = '<numFmts count="1"><numFmt numFmtId="170" formatCode="dd/mm/yyyy hh:mm"/></numFmts>' if custom_date else ""
        z.writestr("xl/styles.xml", f'<styleSheet {ns}>{fmt}<cellXfs count="3"><xf numFmtId="0"/>'
                   f'<xf numFmtId="{170 if custom_date else 22}"/><xf numFmtId="2"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/data.xml", f'<worksheet {ns}><sheetData>{sheet_rows}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_decoder_handles_shared_strings_sparse_cells_and_epochs():
    header = "".join(f'<c r="{c}1" t="s"><v>{i}</v></c>' for i, c in enumerate("ABCDEF"))
    shared = ["transaction_id", "account_id", "transaction_date", "amount", "transaction_type", "branch_id", "Deposit"]
    rows = (
        f'<row r="1">{header}</row>'
        '<row r="2"><c r="A2"><v>7000000000001</v></c><c r="C2" s="1"><v>45309.5</v></c>'
        '<c r="D2" s="2"><v>1.25E14</v></c><c r="E2" t="s"><v>6</v></c><c r="F2"><v>3</v></c></row>'
        '<row r="4"><c r="E4" t="inlineStr"><is><t>Fee </t></is></c></row>'
        '<row r="9"></row>'
    )
    frame = decode_workbook("w.xlsx", _xlsx(rows, shared))
    got = frame.to_dict("records")
    assert [r["row_num"] for r in got] == [2, 4]
    assert got[0]["transaction_id"] == 7000000000001 and got[0]["account_id"] is None or str(got[0]["account_id"]) == "<NA>"
    assert got[0]["transaction_date"] == dt.datetime(1899, 12, 30) + dt.timedelta(days=45309.5)
    assert got[0]["transaction_date"] == dt.datetime(2024, 1, 18, 12, 0)
    assert got[0]["amount"] == 1.25e14 and got[0]["transaction_type"] == "Deposit" and got[0]["branch_id"] == 3
    assert got[1]["transaction_type"] == "Fee "
    frame1904 = decode_workbook("w.xlsx", _xlsx(rows, shared, date1904=True, custom_date=False))
    assert frame1904.iloc[0]["transaction_date"] == dt.datetime(1904, 1, 1) + dt.timedelta(days=45309.5)
