"""A plain-Python CSV line parser used as a brute-force check of the Spark loaders."""

from __future__ import annotations

import datetime as dt
import re

_INT = re.compile(r"[+-]?[0-9]+")
_TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def split_line(line: str) -> list | None:
    """Fields of a CSV line (None for an unquoted empty field), or None if malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if line[j] != ",":
                return None
            i = j + 1
        else:
            j = line.find(",", i)
            raw = line[i:] if j < 0 else line[i:j]
            if '"' in raw:
                return None
            fields.append(raw if raw != "" else None)
            if j < 0:
                return fields
            i = j + 1


def parse_value(v, typ):
    """(ok, value) for one field."""
    if v is None:
        return True, None
    if typ in ("bigint", "int"):
        if not _INT.fullmatch(v):
            return False, None
        x = int(v)
        bits = 63 if typ == "bigint" else 31
        return (-(2**bits) <= x < 2**bits), x
    if typ == "timestamp_ntz":
        if not _TS.fullmatch(v):
            return False, None
        try:
            return True, dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False, None
    raise ValueError(typ)


def parse_file_lines(rows, prefix, fields):
    """(good rows as tuples with FileName and LineNo, rejected (FileName, LineNo)) of landed lines."""
    pat = re.compile(rf"(^|/){prefix}_[^/]*\.csv$")
    good, bad = [], []
    for name, no, line in rows:
        if not pat.search(name) or no <= 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        parts = split_line(text)
        if parts is None or len(parts) != len(fields):
            bad.append((name, no))
            continue
        parsed = [parse_value(v, t) for v, (_, t) in zip(parts, fields)]
        if all(ok for ok, _ in parsed):
            good.append((name, no, *[v for _, v in parsed]))
        else:
            bad.append((name, no))
    return good, bad
