"""CSV and spreadsheet workbook sources and sinks for the customer tables.

CSV is written and read with a declared schema (no inference pass), keeping
leading and trailing spaces and writing nulls as empty fields. Workbooks are
read in parallel, one task per file: ``binaryFile`` hands each file's bytes to
``mapInPandas``, which walks the sheet XML with the standard library, a row at
a time, and emits one row of cell texts per sheet row; Spark then maps header names to
positions and casts to the declared types.
"""

from __future__ import annotations

import io
import itertools
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.functions.columns import nan_to_null
from churnkit.spec import ECOM, read_table, spec_for

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "multiLine": "true",
}

DICTIONARY_SCHEMA = T.StructType([T.StructField("variable", T.StringType()), T.StructField("description", T.StringType())])

DATA_SHEET = "E Comm"
DICTIONARY_SHEET = "Data Dict"
ROWS_AT_ONCE = 5_000


# ---------------------------------------------------------------- CSV


def export_csv(df: DataFrame, path: str) -> None:
    """Headed UTF-8 CSV without an index; nulls (and NaN) as empty fields."""
    nan_to_null(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder with a declared schema; empty numbers are null."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def scan_dataset_csv(spark: SparkSession, path: str, dataset: int) -> DataFrame:
    """A dataset's CSV export; an unknown dataset number gives zero rows."""
    spec = spec_for(dataset)
    if spec is None:
        return spark.createDataFrame([], ECOM.schema).limit(0)
    return scan_csv(spark, path, spec.schema)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Multiset equality (NaN read as null), by two distributed differences."""
    a, b = nan_to_null(a), nan_to_null(b.select(*a.columns))
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0


def export_dataset_csv(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Export the e-commerce table and its dictionary as CSV and check the round trip."""
    rows = []
    for name in (ECOM.table, "data_dictionary"):
        df = read_table(spark, root, name)
        path = f"{out}/{name}"
        export_csv(df, path)
        back = scan_csv(spark, path, df.schema)
        rows.append((name, df.count(), ",".join(df.columns), same_rows(df, back)))
    return spark.createDataFrame(rows, "name string, n_rows bigint, header string, roundtrip_equal boolean")


def export_dataset_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the e-commerce table and dictionary as CSV and confirm the round trip."""
    from churnkit.session import new_work_dir

    return export_dataset_csv(spark, root, new_work_dir(spark, "csv-export"))


# ---------------------------------------------------------------- workbooks

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _part(z: zipfile.ZipFile, name: str, tag: str) -> Iterator[ET.Element]:
    """The ``tag`` elements of one part of a workbook, each dropped once the next is asked for."""
    above = []
    with z.open(name) as part:
        for event, node in ET.iterparse(part, ("start", "end")):
            if event == "start":
                above.append(node)
                continue
            above.pop()
            if node.tag == f"{{{_NS['m']}}}{tag}":
                yield node
                above[-1].clear()


def _cells(row: ET.Element, shared: list[str]) -> list[str | None]:
    cells: dict[int, str | None] = {}
    for c in row.iter(f"{{{_NS['m']}}}c"):
        m = _CELL_REF.match(c.get("r", ""))
        idx = _column_index(m.group(1)) if m else len(cells)
        kind = c.get("t")
        v = c.find("m:v", _NS)
        if kind == "s":
            cells[idx] = shared[int(v.text)] if v is not None else None
        elif kind == "inlineStr":
            is_node = c.find("m:is", _NS)
            cells[idx] = _text(is_node) if is_node is not None else ""
        elif kind == "b":
            cells[idx] = "TRUE" if v is not None and v.text == "1" else "FALSE"
        else:
            cells[idx] = v.text if v is not None else None
    return [cells.get(i) for i in range(max(cells) + 1 if cells else 0)]


def sheet_rows(content: bytes, sheet: str) -> Iterator[list[str | None]]:
    """Cell texts of one named sheet, row by row (missing cells as None).

    Holds one row at a time and the workbook's table of shared texts.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels}
        rid = None
        for s in wb.iter(f"{{{_NS['m']}}}sheet"):
            if s.get("name") == sheet:
                rid = s.get(_REL)
        if rid is None:
            return
        target = targets[rid].lstrip("/")
        target = target if target.startswith("xl/") else f"xl/{target}"
        shared = [_text(si) for si in _part(z, "xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in z.namelist() else []
        for row in _part(z, target, "row"):
            yield _cells(row, shared)


def _sheet_cells(sheet: str, n_rows: int | None):
    def run(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                name = path.rsplit("/", 1)[-1]
                rows = enumerate(itertools.islice(sheet_rows(content, sheet), n_rows))
                while part := list(itertools.islice(rows, ROWS_AT_ONCE)):
                    yield pd.DataFrame([(name, i, cells) for i, cells in part], columns=["source", "row", "cells"])

    return run


def sheet_cells(spark: SparkSession, folder: str, sheet: str, glob: str = "*.xlsx", n_rows: int | None = None) -> DataFrame:
    """(source, row, cells) for one sheet of every workbook in ``folder``, or for its first ``n_rows`` rows."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")
    return files.mapInPandas(_sheet_cells(sheet, n_rows), "source string, row int, cells array<string>")


def typed_sheet(spark: SparkSession, folder: str, sheet: str, schema: T.StructType) -> DataFrame:
    """Data rows of one sheet cast to ``schema``, columns found by header name per file."""
    header = sheet_cells(spark, folder, sheet, n_rows=1).select("source", F.col("cells").alias("_header"))
    # One header row per file: a small, file-count-bounded broadcast.
    data = sheet_cells(spark, folder, sheet).where("row > 0").join(F.broadcast(header), "source")
    out = [F.col("source")]
    for f in schema.fields:
        pos = F.array_position(F.col("_header"), f.name).cast("int")
        raw = F.when(pos > 0, F.try_element_at(F.col("cells"), pos))
        if not isinstance(f.dataType, T.StringType):
            raw = F.when(raw != "", raw).cast(f.dataType)
        out.append(raw.alias(f.name))
    return data.select(*out)


def scan_workbooks(spark: SparkSession, folder: str, schema: T.StructType = ECOM.schema) -> tuple[DataFrame, DataFrame]:
    """Data sheet rows (with ``source``) and the dictionary sheet of every workbook."""
    data = typed_sheet(spark, folder, DATA_SHEET, schema)
    dictionary = typed_sheet(spark, folder, DICTIONARY_SHEET, DICTIONARY_SCHEMA)
    return data, dictionary



# ---------------------------------------------------------------- reference SQL (DuckDB)

EXPORT_DATASET_CSV_SQL = (
    "SELECT 'ecom_customers' AS name, count(*) AS n_rows, '" + ",".join(ECOM.columns) + "' AS header, true AS roundtrip_equal FROM ecom_customers\n"
    "UNION ALL SELECT 'data_dictionary', count(*), 'variable,description', true FROM data_dictionary"
)
