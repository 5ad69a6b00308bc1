"""Reading XLSX workbooks on executors.

Spark has no workbook reader, so this is the one Python source: files are
listed with the ``binaryFile`` source and each one is opened on an executor
with ``zipfile`` and an incremental XML parser (``mapInArrow``). Worksheets
keep their position in the workbook; rows keep their sheet row number (0 is
the header). Shared strings, inline strings and escaped control characters
are decoded; every cell comes back as text, and an empty cell is null.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
WORKBOOK_SCHEMA = "file_path string, sheet int, row_no bigint, cells array<string>"
BATCH_ROWS = 10_000  # a workbook's rows leave its task in batches
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_REF = re.compile(r"([A-Z]+)([0-9]+)")


def decode_text(s: str) -> str:
    """Undo the ``_xHHHH_`` escaping workbooks use for characters XML cannot hold."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), s) if "_x" in s else s


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    letters = _REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(el) -> str:
    return "".join(t.text or "" for t in el.iter(NS + "t"))


def _sheet_targets(z: zipfile.ZipFile) -> list[str]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter(PKG_REL_NS + "Relationship")}
    out = []
    for s in wb.iter(NS + "sheet"):
        t = target[s.get(REL_NS + "id")]
        out.append(t.lstrip("/") if t.startswith("/") else "xl/" + t)
    return out


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [decode_text(_text_of(si)) for si in root.iter(NS + "si")]


def workbook_rows(path: str, content: bytes):
    """Yield (path, sheet, row_no, cells) for every row with a non-empty cell."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        sst = _shared_strings(z)
        for sheet_no, target in enumerate(_sheet_targets(z)):
            with z.open(target) as fh:
                for _, el in ET.iterparse(fh, events=("end",)):
                    if el.tag != NS + "row":
                        continue
                    cells: dict[int, str] = {}
                    for c in el.iter(NS + "c"):
                        kind = c.get("t")
                        if kind == "inlineStr":
                            value = decode_text(_text_of(c))
                        else:
                            v = c.find(NS + "v")
                            raw = v.text if v is not None and v.text is not None else None
                            if raw is None:
                                value = None
                            elif kind == "s":
                                value = sst[int(raw)]
                            else:
                                value = decode_text(raw)
                        if value not in (None, ""):
                            cells[column_index(c.get("r"))] = value
                    if cells:
                        width = max(cells) + 1
                        yield path, sheet_no, int(el.get("r")) - 1, [cells.get(i) for i in range(width)]
                    el.clear()


def _parse_batches(batches):
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            for rows in batched(workbook_rows(path.as_py(), content.as_py()), BATCH_ROWS):
                cols = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cols[0], pa.string()), pa.array(cols[1], pa.int32()), pa.array(cols[2], pa.int64()),
                     pa.array(cols[3], pa.list_(pa.string()))],
                    names=["file_path", "sheet", "row_no", "cells"])


def read_workbooks(spark: SparkSession, paths: str | list[str], glob: str = "*.xlsx") -> DataFrame:
    """All rows of all worksheets of the workbooks under ``paths`` (files or folders).

    Spark's file listing skips names starting with '_' or '.' below a root,
    and staging folders are named like ``_darkfeed``; pass such folders (or
    the files) as roots, for example the folders of the current object
    listing. Each file is one task input (a workbook is a zip archive and
    cannot be split), so many workbooks spread over the cluster;
    ``file_path`` is the full path the file source reports.
    """
    roots = [paths] if isinstance(paths, str) else list(paths)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(roots).select("path", "content"))
    return files.mapInArrow(_parse_batches, WORKBOOK_SCHEMA)


def _list_workbooks(root: str, glob: str) -> list[str]:
    """Workbook files under ``root`` (a file or a folder, local or any filesystem pyarrow knows)."""
    import fnmatch

    from pyarrow import fs as pafs
    filesystem, base = pafs.FileSystem.from_uri(root) if "://" in root else (pafs.LocalFileSystem(), root)
    info = filesystem.get_file_info(base)
    if info.type == pafs.FileType.File:
        return [root]
    scheme = root[: root.index("://") + 3] if "://" in root else ""
    found = filesystem.get_file_info(pafs.FileSelector(base, recursive=True))
    return sorted(scheme + f.path for f in found
                  if f.type == pafs.FileType.File and fnmatch.fnmatch(f.base_name, glob))


def _read_bytes(path: str) -> bytes:
    from pyarrow import fs as pafs
    filesystem, inner = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
    with filesystem.open_input_file(inner) as fh:
        return fh.read()


try:
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
except ImportError:
    DataSource = None


if DataSource is not None:
    class WorkbookDataSource(DataSource):
        """``spark.read.format("xlsx_feed").option("paths", "a,b").load()``: one partition per workbook.

        Unlike the ``binaryFile`` route, folder names starting with '_' are
        listed too, so staging folders need no special handling.
        """

        @classmethod
        def name(cls):
            return "xlsx_feed"

        def schema(self):
            return WORKBOOK_SCHEMA

        def reader(self, schema):
            return _WorkbookReader(self.options)

    class _WorkbookReader(DataSourceReader):
        def __init__(self, options):
            raw = options.get("paths") or options.get("path") or ""
            self.roots = [p.strip() for p in raw.split(",") if p.strip()]
            self.glob = options.get("glob", "*.xlsx")

        def partitions(self):
            files = [f for r in self.roots for f in _list_workbooks(r, self.glob)]
            return [InputPartition(f) for f in files]

        def read(self, partition):
            path = partition.value
            for row in workbook_rows(path, _read_bytes(path)):
                yield row


def register_workbook_source(spark: SparkSession) -> None:
    """Make ``format("xlsx_feed")`` available in this session."""
    if DataSource is None:
        raise RuntimeError("this Spark version has no Python data sources")
    spark.dataSource.register(WorkbookDataSource)
