"""A plain-Python reading of uploaded trip files, the brute-force check of
the Spark landing readers."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re

COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "fare_amount",
           "pickup_zip", "dropoff_zip", "notes"]


def ext(path):
    m = re.search(r"\.([^./]*)$", path)
    return m.group(1).lower() if m else ""


def csv_rows(body):
    try:
        recs = list(csv.reader(io.StringIO(body, newline=""), strict=True))
    except csv.Error:
        return None
    if recs and not body.endswith(("\n", "\r")):
        recs = recs[:-1]
    return recs


def csv_scan(files):
    out = []
    for f in files:
        if ext(f["path"]) != "csv":
            continue
        recs = csv_rows(f["body"])
        if not recs:
            continue
        header = recs[0]
        for i, rec in enumerate(recs[1:], start=1):
            vals = []
            for c in COLUMNS:
                vals.append(rec[header.index(c)] if c in header and header.index(c) < len(rec) else "")
            out.append((f["file_id"], i, *vals))
    return out


def json_array(body):
    try:
        data = json.loads(body)
    except ValueError:
        return None
    if not isinstance(data, list) or not all(isinstance(x, dict) for x in data):
        return None
    return data


def json_scan(files):
    out = []
    for f in files:
        if ext(f["path"]) != "json":
            continue
        data = json_array(f["body"])
        if data is None:
            continue
        for i, obj in enumerate(data, start=1):
            def num(v):
                return None if v is None else float(v)
            out.append((f["file_id"], i, obj.get("tpep_pickup_datetime"), obj.get("tpep_dropoff_datetime"),
                        num(obj.get("trip_distance")), num(obj.get("fare_amount")),
                        obj.get("pickup_zip"), obj.get("dropoff_zip"), obj.get("notes")))
    return out


def _ts(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        raise ValueError(text)
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").isoformat(sep=" ")


def _num(text):
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", text):
        raise ValueError(text)
    return round(float(text), 6)


def _zip(text):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        raise ValueError(text)
    v = int(text)
    if not -2**31 <= v < 2**31:
        raise ValueError(text)
    return v


def ingest(files):
    """Loaded records of the latest upload per path."""
    latest = {}
    for f in files:
        k = f["path"]
        if k not in latest or (f["arrived_at"], f["file_id"]) > (latest[k]["arrived_at"], latest[k]["file_id"]):
            latest[k] = f
    out = []
    for f in latest.values():
        e = ext(f["path"])
        m = re.search(r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$", f["path"])
        bdate = m.group(1) if m else None
        rows = []
        if e == "csv":
            recs = csv_rows(f["body"])
            if not recs:
                continue
            header = recs[0]
            for i, rec in enumerate(recs[1:], start=1):
                short = len(rec) < len(header)
                vals = {c: (rec[header.index(c)] if c in header and header.index(c) < len(rec) else "")
                        for c in COLUMNS}
                rows.append((i, vals, short))
        elif e == "json":
            data = json_array(f["body"])
            if data is None:
                continue
            for i, obj in enumerate(data, start=1):
                vals = {c: (None if obj.get(c) is None else (obj[c] if isinstance(obj[c], str) else json.dumps(obj[c])))
                        for c in COLUMNS}
                rows.append((i, vals, False))
        else:
            continue
        for i, vals, short in rows:
            if short:
                continue
            try:
                conv = []
                for c, fn in zip(COLUMNS[:6], [_ts, _ts, _num, _num, _zip, _zip]):
                    v = vals[c]
                    conv.append(None if v in (None, "") else fn(v))
            except ValueError:
                continue
            out.append((f["file_id"], i, bdate, *conv, vals["notes"]))
    return out
