"""A plain-Python statement of the decision semantics, record by record, used as the expected
result for the Spark jobs on small tables.  It shares no code with the library."""

from __future__ import annotations

import json
import math
import re

WS = "".join(chr(c) for c in [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
AMOUNT = re.compile(r"\s*([+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[nN][aA][nN]|[iI][nN][fF](?:[iI][nN][iI][tT][yY])?))\s*")
MISSING = object()


def amount(text):
    if not isinstance(text, str):
        return None
    m = AMOUNT.fullmatch(text[1:])
    return float(m.group(1)) if m else None


def parse(text):
    """('blank'|'malformed'|'scalar'|'object'|'empty_array'|'array', elements)"""
    if text is None or not text.strip(WS):
        return "blank", []
    try:
        v = json.loads(text.strip(WS))
    except ValueError:
        return "malformed", []
    if isinstance(v, dict):
        return "object", [v]
    if isinstance(v, list):
        return ("array" if v else "empty_array"), v
    return "scalar", []


def profile_key(rec):
    if not isinstance(rec, dict) or "User" not in rec:
        return None
    u = rec["User"]
    if isinstance(u, bool):
        return None
    if isinstance(u, int):
        return f"User{u}"
    if isinstance(u, str):
        return "User" + u
    return None


def profile_object(store, key):
    if key is None or key not in store:
        return None
    try:
        v = json.loads(store[key].strip(WS))
    except (ValueError, AttributeError):
        return None
    return v if isinstance(v, dict) else None


def view(rec, prof, dim_row, atomic=True):
    """The field lookup the rules see: name -> value, or MISSING."""
    sources = [rec if isinstance(rec, dict) else {}]
    if atomic:
        if prof is not None:
            sources.append(prof)
            sources.append({"Category": dim_row[0] if dim_row else None,
                            "Description": dim_row[1] if dim_row else None})
    else:
        if prof is not None:
            sources.append(prof)
        if dim_row is not None:
            sources.append({"Category": dim_row[0], "Description": dim_row[1]})

    def get(name):
        holders = [s for s in sources if name in s]
        return holders[0][name] if len(holders) == 1 else MISSING
    return get


def compare(x, op, v):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return False
    return {">": x > v, "<": x < v, "==": x == v, ">=": x >= v, "<=": x <= v}.get(op, False)


def predicate(scope, test, get, field, typed=False):
    if not isinstance(test, dict) or "value" not in test:
        return False
    lit = test["value"]
    op = test.get("operator")
    op = op if isinstance(op, str) else None
    f = get(field)
    is_num = lambda y: isinstance(y, (int, float)) and y is not MISSING
    if isinstance(lit, bool) or isinstance(lit, int) or (typed and isinstance(lit, float)):
        n = lit  # Python compares integers with floats exactly
        if typed and is_num(f):
            x = f
        elif scope == "conditions":
            x = amount(f) if isinstance(f, str) else None
        else:
            x = f if is_num(f) else None
        return op is not None and compare(x, op, n)
    if isinstance(lit, str):
        return op == "==" and isinstance(f, str) and f == lit
    return True


def list_holds(rule, scope, get, typed=False):
    lst = rule.get(scope, MISSING)
    if lst is MISSING:
        return True
    if not isinstance(lst, list) or any(not isinstance(e, dict) for e in lst):
        return False
    return all(predicate(scope, test, get, field, typed) for e in lst for field, test in e.items())


def rule_matches(rule, topic, get, typed=False, scopes=("conditions", "customerProfile")):
    if rule.get("triggerEvent") != topic:
        return False
    return all(list_holds(rule, s, get, typed) for s in scopes)


class Model:
    def __init__(self, rules, store, dim):
        self.rules = rules
        self.store = store
        self.dim = dim

    def records(self, topic, text, atomic=True):
        shape, elements = parse(text)
        for i, rec in enumerate(elements):
            prof = profile_object(self.store, profile_key(rec))
            mcc = rec.get("MCC") if isinstance(rec, dict) else None
            mcc = mcc if isinstance(mcc, int) and not isinstance(mcc, bool) else None
            yield i, rec, view(rec, prof, self.dim.get(mcc), atomic)

    def matches(self, topic, text, atomic=True, typed=False):
        out = []
        for i, rec, get in self.records(topic, text, atomic):
            for j, rule in enumerate(self.rules):
                if rule_matches(rule, topic, get, typed):
                    out.append((i, j))
        return out

    def decision(self, topic, text):
        shape, _ = parse(text)
        if shape == "blank":
            return "Error", "Empty input"
        if shape == "scalar":
            return "Error", "Invalid input format - expected JSON object or array"
        if shape == "malformed":
            return "Error", "Unexpected error: malformed JSON"
        m = self.matches(topic, text)
        if not m:
            return "None", "No matching rules found"
        _, j = min(m)
        msg = (self.rules[j].get("action") or {}).get("message")
        return self.rules[j]["triggerEvent"], msg if isinstance(msg, str) else ""


def load_model(con, folder, set_name="core"):
    """Read the small tables with DuckDB and build the model."""
    doc = con.execute(f"select document from '{folder}/rule_sets.parquet' where set_name = ? "
                      f"order by version desc limit 1", [set_name]).fetchall()[0][0]
    rules = json.loads(doc).get("businessRules", [])
    store = dict(con.execute(f"select key, value from '{folder}/profile_store.parquet'").fetchall())
    dim = {}
    for mcc, cat, desc, _ in con.execute(
            f"select MCC, Category, Description, row_id from '{folder}/merchant_categories.parquet' "
            f"order by row_id").fetchall():
        dim.setdefault(mcc, (cat, desc))
    return Model(rules, store, dim)


def messages(con, folder):
    rows = con.execute(f'select topic, "partition", "offset", value from '
                       f"'{folder}/topic_messages.parquet'").fetchall()
    return [(t, p, o, None if v is None else bytes(v).decode("utf-8", "replace")) for t, p, o, v in rows]
