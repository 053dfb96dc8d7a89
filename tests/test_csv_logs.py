"""CSV export parsing against Python's csv module and the normalisation rules."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from table_compare import data_root
from ipwarden.plans import ingest
from ipwarden.schemas import EVENT_FIELDS
from test_messages import py_time

INTEGER = re.compile(r"^-?[0-9]+$")
TEXT = [f for f in EVENT_FIELDS if f not in ("timestamp", "bytes_transferred")]


def split(line):
    return next(csv.reader([line]))


def py_records(data_dir):
    lines = pq.read_table(f"{data_dir}/csv_lines.parquet").to_pylist()
    files = {}
    for r in lines:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    out = []
    for name, rows in files.items():
        rows.sort()
        header = None
        for no, line in rows:
            text = line[:-1] if line.endswith("\r") else line
            if no == 1:
                header = split(text.removeprefix("\ufeff"))
                continue
            if text == "" or header is None:
                continue
            cells = split(text)
            rec = {}
            for f in EVENT_FIELDS:
                i = header.index(f) if f in header else -1
                rec[f] = cells[i] if 0 <= i < len(cells) else None
            bad_bytes = bad_ts = False
            b = rec["bytes_transferred"]
            if b is None or b == "":
                nbytes = 0
            elif INTEGER.match(b.strip(" ")):
                nbytes = int(b.strip(" "))
            else:
                nbytes, bad_bytes = None, True
            t = rec["timestamp"]
            if t is None or t == "":
                ts = None
            elif re.match(r"^[0-9]+$", t):
                ts = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(t))
            else:
                ts, ok = py_time(t)
                bad_ts = ts is None
            row = {"file_name": name, "line_no": no, "timestamp": ts, "bytes_transferred": nbytes,
                   **{f: (rec[f] if rec[f] is not None else "") for f in TEXT},
                   "bad_row": bad_bytes or bad_ts, "bad_bytes": bad_bytes, "bad_timestamp": bad_ts,
                   "line": line}
            out.append(row)
    return out


def _naive(v):
    return v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_ingest_matches_csv_module(spark, dataset):
    data_dir = f"{data_root()}/{dataset}"
    cols = ["file_name", "line_no", *EVENT_FIELDS, "bad_row"]
    got = {(r.file_name, r.line_no): tuple(_naive(v) for v in r)
           for r in ingest.ingest_csv_logs(spark, data_dir).collect()}
    want = {(r["file_name"], r["line_no"]): tuple(r[c] for c in cols) for r in py_records(data_dir)}
    assert got.keys() == want.keys()
    diff = [k for k in want if got[k] != want[k]]
    assert not diff, (diff[:3], [got[k] for k in diff[:2]], [want[k] for k in diff[:2]])


def test_bad_rows_keep_the_raw_line(spark, small_dir):
    got = {(r.file_name, r.line_no): (r.bad_bytes, r.bad_timestamp, r.line)
           for r in ingest.csv_bad_rows(spark, small_dir).collect()}
    want = {(r["file_name"], r["line_no"]): (r["bad_bytes"], r["bad_timestamp"], r["line"])
            for r in py_records(small_dir) if r["bad_row"]}
    assert got == want and want


def test_header_profile(spark, small_dir):
    prof = {r.file_name: r for r in ingest.csv_header_profile(spark, small_dir).collect()}
    lines = pq.read_table(f"{small_dir}/csv_lines.parquet").to_pylist()
    for name, p in prof.items():
        rows = sorted((r["line_no"], r["line"]) for r in lines if r["file_name"] == name)
        first = rows[0][1]
        header = split(first.removeprefix("\ufeff").removesuffix("\r"))
        assert p.has_bom == first.startswith("\ufeff")
        assert p.crlf == any(line.endswith("\r") for _, line in rows)
        assert list(p.columns) == header
        assert list(p.missing) == sorted(set(EVENT_FIELDS) - set(header))
        assert list(p.extra) == [h for h in header if h not in EVENT_FIELDS]
        data = [line.removesuffix("\r") for no, line in rows if no > 1]
        data = [line for line in data if line != ""]
        assert p.data_rows == len(data)
        assert p.short_rows == sum(1 for line in data if len(split(line)) < len(header))


def test_published_messages_decode_to_the_records(spark, small_dir):
    from pyspark.sql import functions as F
    from ipwarden.sources import messages
    published = ingest.publish_log_messages(spark, small_dir)
    decoded = messages.decode_messages(published, keep=("file_name", "line_no"))
    assert decoded.where("malformed").count() == 0
    records = ingest.ingest_csv_logs(spark, small_dir).select("file_name", "line_no", *EVENT_FIELDS)
    back = decoded.select("file_name", "line_no", *EVENT_FIELDS)
    assert back.exceptAll(records).count() == 0 and records.exceptAll(back).count() == 0
    keys = published.select(F.col("key").cast("string").alias("k"), F.spark_partition_id().alias("p"))
    assert keys.groupBy("k").agg(F.countDistinct("p").alias("n")).where("n > 1").count() == 0


def _write_exports(folder: str) -> dict[str, str]:
    """Made-up CSV exports: one large file, a reordered header with a byte
    order mark and CRLF ends, an empty file and a header-only file."""
    import os
    header = ",".join(EVENT_FIELDS)
    rows = []
    for i in range(600):
        t = f"2024-03-04T00:{i // 60 % 60:02d}:{i % 60:02d}Z" if i % 7 else str(1709510400 + i)
        size = "12x" if i % 97 == 0 else str(i * 37)
        agent = '"Mozilla/5.0, (test)"' if i % 5 == 0 else "curl/8.0"
        rows.append(f"{t},10.0.{i % 9}.{i % 13},192.0.2.1,TCP,"
                    f"{'blocked' if i % 3 else 'allowed'},benign,{size},{agent},/p/{i}")
        if i % 50 == 0:
            rows.append("")
    files = {
        "big.csv": header + "\n" + "\n".join(rows) + "\n",
        "sub/reordered.csv": "\ufeffbytes_transferred,source_ip,timestamp,action\r\n"
                             "5,10.9.9.9,2024-03-04T01:00:00Z,blocked\r\n"
                             " 7 ,10.9.9.8,,allowed\r\n",
        "empty.csv": "",
        "header_only.csv": header,
    }
    for name, text in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return files


def _python_lines(spark, files: dict[str, str]):
    rows = [(name, n, line) for name, text in files.items()
            for n, line in enumerate(text.split("\n"), start=1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
