"""A plain-Python decoder of security payloads, written from the decoding rules
independently of the Spark implementation, for comparison in tests."""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation

_NUM = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_NAME = re.compile(r"[A-Za-z_$][A-Za-z0-9_$]*")
_WS = " \t\r\n"


class Bad(ValueError):
    pass


class Num:
    def __init__(self, text):
        self.text = text


class _Parser:
    def __init__(self, s: str):
        self.s = s
        self.i = 0

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in _WS:
            self.i += 1

    def peek(self):
        return self.s[self.i] if self.i < len(self.s) else ""

    def value(self):
        self.ws()
        c = self.peek()
        if c == "{":
            return self.obj()
        if c == "[":
            return self.arr()
        if c in "\"'":
            return self.string(c)
        m = _NUM.match(self.s, self.i)
        if m and m.end() > self.i:
            self.i = m.end()
            return Num(m.group(0))
        for word, val in (("true", True), ("false", False), ("null", None)):
            if self.s.startswith(word, self.i):
                self.i += len(word)
                return val
        raise Bad("value")

    def string(self, q):
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise Bad("eof in string")
            c = self.s[self.i]
            if c == q:
                self.i += 1
                return "".join(out)
            if c == "\\":
                e = self.s[self.i + 1: self.i + 2]
                if e == "u":
                    out.append(chr(int(self.s[self.i + 2: self.i + 6], 16)))
                    self.i += 6
                    continue
                out.append({"n": "\n", "t": "\t", "r": "\r", "b": "\b", "f": "\f"}.get(e, e))
                self.i += 2
                continue
            if ord(c) < 32:
                raise Bad("control")
            out.append(c)
            self.i += 1

    def obj(self):
        self.i += 1
        d = {}
        self.ws()
        if self.peek() == "}":
            self.i += 1
            return d
        while True:
            self.ws()
            c = self.peek()
            if c in "\"'":
                k = self.string(c)
            else:
                m = _NAME.match(self.s, self.i)
                if not m:
                    raise Bad("name")
                k = m.group(0)
                self.i = m.end()
            self.ws()
            if self.peek() != ":":
                raise Bad("colon")
            self.i += 1
            d[k] = self.value()
            self.ws()
            c = self.peek()
            self.i += 1
            if c == "}":
                return d
            if c != ",":
                raise Bad("comma")

    def arr(self):
        self.i += 1
        out = []
        self.ws()
        if self.peek() == "]":
            self.i += 1
            return out
        while True:
            out.append(self.value())
            self.ws()
            c = self.peek()
            self.i += 1
            if c == "]":
                return out
            if c != ",":
                raise Bad("comma")


def parse(text: str):
    p = _Parser(text)
    v = p.value()
    p.ws()
    if p.i != len(text):
        raise Bad("trailing")
    return v


def _text(v):
    if v is None:
        return None
    if isinstance(v, Num):
        return v.text
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return "<json>"


def _int(v):
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return None
    try:
        d = Decimal(v.text if isinstance(v, Num) else v.strip())
    except (InvalidOperation, AttributeError):
        return None
    if not d.is_finite() or d != d.to_integral_value() or not (-(2**31) <= d <= 2**31 - 1):
        return None
    return int(d)


def decode(text: str | None) -> dict:
    """status and fields of one payload."""
    empty = dict(status=None, id=None, cusip=None, isin=None, security_type=None, value=None, currency=None)
    if text is None or text.strip() == "":
        return {**empty, "status": "empty_payload"}
    try:
        obj = parse(text)
    except (Bad, ValueError, IndexError):
        return {**empty, "status": "malformed_json"}
    if not isinstance(obj, dict):
        return {**empty, "status": "malformed_json"}
    raw_value = obj.get("value")
    value = None if raw_value is None else _int(raw_value)
    rec = dict(
        id=_text(obj.get("id")),
        cusip=_text(obj.get("cusip")),
        isin=_text(obj.get("isin")),
        security_type=_text(obj.get("securityType")),
        value=value,
        currency=_text(obj.get("currency")),
    )
    if raw_value is not None and value is None:
        status = "bad_value"
    elif rec["security_type"] is None:
        status = "missing_type"
    elif rec["id"] is None:
        status = "missing_id"
    else:
        status = "ok"
    return {**rec, "status": status}
