"""Transaction workbooks (.xlsx) decoded on the executors.

Spark has no workbook reader, so every file under a folder is read as bytes
(``binaryFile``) and decoded by ``mapInPandas`` on the executors: many files in parallel,
each file whole in one task (a workbook is a zip archive and cannot be split). Only the
standard library is used: ``zipfile`` and an incremental XML parse of the first sheet.

Decoding rules: row 1 holds the column names; each later row with at least one cell gives one
output row with its sheet row number. Shared and inline strings, sparse cells, date styles
(built-in and custom number formats) and both date systems (1900 and 1904) are handled. Date
cells become zone-less timestamps rounded to the millisecond; numbers stay doubles except in
the ID columns, which are whole numbers.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.sources.paths import folder_path, relative_name

# The decoder runs on the executors; ship this module with the task so workers need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORKBOOK_SCHEMA = (
    "file_name string, row_num int, transaction_id bigint, account_id bigint, "
    "transaction_date timestamp_ntz, amount double, transaction_type string, branch_id bigint"
)
ID_COLUMNS = ("transaction_id", "account_id", "branch_id")
DATE_COLUMNS = ("transaction_date",)
NUMBER_COLUMNS = ("amount",)
TEXT_COLUMNS = ("transaction_type",)

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that show dates or times (ECMA-376 part 1, 18.8.30).
_BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_DATE_CODE = re.compile(r"[dmyhs]", re.IGNORECASE)


def _column_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    idx = 0
    for ch in letters.upper():
        idx = idx * 26 + (ord(ch) - ord("A") + 1)
    return idx - 1


def _is_date_format(code: str) -> bool:
    cleaned = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(_DATE_CODE.search(cleaned)) and "General" not in cleaned


def _text_of(elem) -> str:
    return "".join(t.text or "" for t in elem.iter(f"{_NS}t"))


class _Workbook:
    def __init__(self, data: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(data))
        names = set(self.zip.namelist())
        self.shared = self._shared_strings(names)
        self.date_styles = self._date_styles(names)
        self.epoch, self.sheet = self._first_sheet()

    def _shared_strings(self, names) -> list[str]:
        if "xl/sharedStrings.xml" not in names:
            return []
        root = ET.fromstring(self.zip.read("xl/sharedStrings.xml"))
        return [_text_of(si) for si in root.iter(f"{_NS}si")]

    def _date_styles(self, names) -> set[int]:
        if "xl/styles.xml" not in names:
            return set()
        root = ET.fromstring(self.zip.read("xl/styles.xml"))
        custom = {}
        for fmt in root.iter(f"{_NS}numFmt"):
            custom[int(fmt.get("numFmtId"))] = fmt.get("formatCode", "")
        out = set()
        xfs = root.find(f"{_NS}cellXfs")
        if xfs is None:
            return out
        for i, xf in enumerate(xfs.findall(f"{_NS}xf")):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _BUILTIN_DATE_FORMATS or (fid in custom and _is_date_format(custom[fid])):
                out.add(i)
        return out

    def _first_sheet(self) -> tuple[dt.datetime, str]:
        wb = ET.fromstring(self.zip.read("xl/workbook.xml"))
        pr = wb.find(f"{_NS}workbookPr")
        date1904 = pr is not None and pr.get("date1904") in ("1", "true")
        epoch = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
        sheet = wb.find(f"{_NS}sheets").find(f"{_NS}sheet")
        rid = sheet.get(f"{_REL_NS}id")
        rels = ET.fromstring(self.zip.read("xl/_rels/workbook.xml.rels"))
        target = None
        for rel in rels.iter(f"{_PKG_REL_NS}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target")
        target = target.lstrip("/")
        if not target.startswith("xl/"):
            target = "xl/" + target
        return epoch, target

    def cells(self) -> Iterator[tuple[int, dict[int, object]]]:
        """(sheet row number, {column index: value}) for every row that has cells."""
        with self.zip.open(self.sheet) as fh:
            for _, elem in ET.iterparse(fh, events=("end",)):
                if elem.tag != f"{_NS}row":
                    continue
                row_num = int(elem.get("r"))
                values = {}
                for pos, c in enumerate(elem.findall(f"{_NS}c")):
                    ref = c.get("r")
                    col = _column_index(ref) if ref else pos
                    value = self._value(c)
                    if value is not None:
                        values[col] = value
                elem.clear()
                if values:
                    yield row_num, values

    def _value(self, c):
        kind = c.get("t", "n")
        if kind == "inlineStr":
            is_ = c.find(f"{_NS}is")
            return _text_of(is_) if is_ is not None else None
        v = c.find(f"{_NS}v")
        if v is None or v.text is None:
            return None
        if kind == "s":
            return self.shared[int(v.text)]
        if kind in ("str", "e"):
            return v.text
        if kind == "b":
            return v.text == "1"
        number = float(v.text)
        if int(c.get("s", "0")) in self.date_styles:
            return self.epoch + dt.timedelta(milliseconds=round(number * 86_400_000))
        return number


def _as_int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, float):
        return int(v) if v.is_integer() else None
    if isinstance(v, str) and re.fullmatch(r"-?\d+(\.0)?", v.strip()):
        return int(float(v)) if "." in v else int(v)
    return None


def _as_date(v):
    return v if isinstance(v, dt.datetime) else None


def _as_float(v):
    if isinstance(v, bool) or v is None or isinstance(v, dt.datetime):
        return None
    if isinstance(v, float):
        return v
    try:
        return float(v)
    except ValueError:
        return None


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def decode_workbook(name: str, data: bytes) -> pd.DataFrame:
    """Decode one workbook into the typed transaction rows (one per sheet data row)."""
    book = _Workbook(data)
    header: dict[int, str] = {}
    rows = []
    for row_num, values in book.cells():
        if row_num == 1:
            header = {i: str(v).strip() for i, v in values.items()}
            continue
        named = {header.get(i): v for i, v in values.items() if header.get(i)}
        rows.append(
            {
                "file_name": name,
                "row_num": row_num,
                **{c: _as_int(named.get(c)) for c in ID_COLUMNS},
                **{c: _as_date(named.get(c)) for c in DATE_COLUMNS},
                **{c: _as_float(named.get(c)) for c in NUMBER_COLUMNS},
                **{c: _as_text(named.get(c)) for c in TEXT_COLUMNS},
            }
        )
    frame = pd.DataFrame(
        rows,
        columns=["file_name", "row_num", "transaction_id", "account_id", "transaction_date",
                 "amount", "transaction_type", "branch_id"],
    )
    for c in (*ID_COLUMNS, "row_num"):
        frame[c] = pd.array(frame[c].tolist(), dtype="Int64")
    frame["transaction_date"] = pd.to_datetime(frame["transaction_date"])
    frame["amount"] = frame["amount"].astype("float64")
    return frame


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, content in zip(batch["name"], batch["content"]):
            yield decode_workbook(name, bytes(content))


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every ``*.xlsx`` under ``folder``; ``file_name`` is relative to ``folder``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(relative_name(F.col("path"), folder_path(spark, folder, False), False).alias("name"), "content")
    )
    return files.mapInPandas(_decode_batches, WORKBOOK_SCHEMA).select(
        *[F.col(c) for c in WORKBOOK_SCHEMA.replace(",", "").split()[::2]]
    )
