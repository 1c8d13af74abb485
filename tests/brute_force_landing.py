"""A plain-Python parser of landed lines, written independently of Spark, for tests."""

from __future__ import annotations

import re

import pandas as pd

STANDARD = [
    "NU_INSCRICAO", "NU_ANO", "TP_FAIXA_ETARIA", "TP_SEXO", "CO_MUNICIPIO_PROVA",
    "NO_MUNICIPIO_PROVA", "SG_UF_PROVA", "TP_PRESENCA_CN", "TP_PRESENCA_CH", "TP_PRESENCA_LC",
    "TP_PRESENCA_MT", "NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_MT", "NU_NOTA_REDACAO", "Q006",
]
TYPES = {c: "string" for c in STANDARD}
TYPES.update({"NU_INSCRICAO": "bigint", "CO_MUNICIPIO_PROVA": "bigint", "NU_ANO": "int", "TP_FAIXA_ETARIA": "int"})
TYPES.update({f"TP_PRESENCA_{a}": "int" for a in ["CN", "CH", "LC", "MT"]})
TYPES.update({f"NU_NOTA_{a}": "double" for a in ["CN", "CH", "LC", "MT", "REDACAO"]})
INT = re.compile(r"-?[0-9]+")
DEC = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def clean(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def split(text: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == ";" and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]


def parse(lines: pd.DataFrame) -> list[dict]:
    """One dict per data line: file, line_no, raw, blank, accepted and the bound text fields."""
    headers = {r.file_name: split(clean(r.line)) for r in lines.itertuples() if r.line_no == 1}
    out = []
    for r in lines.itertuples():
        if r.line_no == 1 or r.file_name not in headers:
            continue
        header = headers[r.file_name]
        text = clean(r.line)
        fields = split(text)
        rec = {"file_name": r.file_name, "line_no": r.line_no, "line": r.line, "blank": text == "",
               "accepted": text != "" and len(fields) == len(header)}
        for c in STANDARD:
            v = fields[header.index(c)] if c in header and header.index(c) < len(fields) else None
            rec[c] = None if v == "" else v
        out.append(rec)
    return out


def typed(value: str | None, kind: str):
    if value is None or kind == "string":
        return value
    if kind in ("int", "bigint"):
        if not INT.fullmatch(value):
            return None
        n = int(value)
        limit = 2**31 if kind == "int" else 2**63
        return n if -limit <= n < limit else None
    return float(value) if DEC.fullmatch(value) else None


def narrowest(values: list[str]) -> str:
    if not values:
        return "string"
    for kind in ("int", "bigint"):
        if all(typed(v, kind) is not None for v in values):
            return kind
    if all(DEC.fullmatch(v) for v in values):
        return "double"
    return "string"


def reason(rec: dict) -> str | None:
    if not rec["accepted"]:
        return "field_count"
    for c, kind in TYPES.items():
        v = rec[c]
        if kind != "string" and v is not None and not (DEC if kind == "double" else INT).fullmatch(v):
            return "bad_number"
    if rec["NU_INSCRICAO"] is None:
        return "missing_id"
    if rec["TP_SEXO"] not in ("M", "F"):
        return "bad_sex"
    for c in ["NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_MT", "NU_NOTA_REDACAO"]:
        v = rec[c]
        if v is not None and DEC.fullmatch(v) and not (0 <= float(v) <= 1000):
            return "bad_score"
    return None
