"""Testing enriched records against the active rules.

A rule applies to a record when its trigger event equals the record's topic.  It matches when every
predicate of its ``conditions`` and ``customerProfile`` lists holds.  A predicate is decided by the
JSON kind of the rule's literal:

* integer or boolean (1 / 0) - a numeric test.  In ``conditions`` the field must be a JSON string,
  read as money (``parse_amount``); in ``customerProfile`` it must be a JSON number or boolean.
  Operators ``> < == >= <=``; anything else, a missing field, or an unreadable or NaN value fails.
* string - exact, case-sensitive ``==`` against a JSON string field; any other operator fails.
* float, null, array or object - skipped: the test holds without reading the field.
* no value at all - fails.

An absent list holds, a null or non-array list fails.  ``typed=True`` switches numeric tests to the
field's own type: numbers and booleans compare in both lists, float literals are compared too, and
text is read as money only in ``conditions``.  Integers of up to 64 bits compare exactly, longer ones
as doubles.

Two physical forms produce the same matches:

* the expression form compiles each rule into a Column expression - best for tens of rules;
* the join form groups rules of the same shape (same fields and operators) into a small table
  and joins it, broadcast, to the records on the equality tests - best for thousands of rules.  Rules that
  only compare amounts are looked up in sorted lists of their thresholds.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from math import isfinite

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ruleweave.functions.columns import parse_amount, readable
from ruleweave.operators.enrich import CATEGORY_FIELDS, RECORD_KEY
from ruleweave.sources.rules import NUMERIC_OPERATORS, Predicate, Rule, RuleSet

# Rule counts above this use the join form by default.
EXPRESSION_FORM_MAX_RULES = 64

_NUMERIC_KINDS = ("integer", "float", "boolean")
# A whole number beyond all 64-bit integers.
_BEYOND = 10**20 - 1


# ---------------------------------------------------------------------------------------------
# Field resolution and single predicates

def resolve(field: str | Column) -> Column:
    """The enriched record's value of ``field`` as ``STRUCT<kind, txt, num>``; null when absent,
    or when the name is found in more than one source."""
    static = isinstance(field, str)
    f = F.lit(field) if static else field
    if static and field not in CATEGORY_FIELDS:
        # Decoded fields are never null themselves, so that a null value means an absent field.
        in_rec, in_prof = F.col("rec")[f], F.col("prof")[f]
        return F.when(in_prof.isNull(), in_rec).when(in_rec.isNull(), in_prof)
    rec_has = F.coalesce(F.map_contains_key(F.col("rec"), f), F.lit(False))
    prof_has = F.coalesce(F.map_contains_key(F.col("prof"), f), F.lit(False))
    dim_has = F.col("dim_on") & f.isin(*CATEGORY_FIELDS)
    dim_text = F.when(f == "Category", F.col("Category")).otherwise(F.col("Description"))
    dim_val = F.struct(F.when(dim_text.isNull(), F.lit("null")).otherwise(F.lit("string")).alias("kind"),
                       dim_text.alias("txt"), F.lit(None).cast("double").alias("num"))
    n = rec_has.cast("int") + prof_has.cast("int") + F.coalesce(dim_has, F.lit(False)).cast("int")
    return (F.when(n != 1, F.lit(None))
            .when(rec_has, F.col("rec")[f])
            .when(prof_has, F.col("prof")[f])
            .otherwise(dim_val))


def numeric_operand(f: Column, scope: str | Column, typed: bool = False) -> Column:
    """The number a numeric test reads from a resolved field, or null when the field fails."""
    is_number = f.kind.isin(*_NUMERIC_KINDS)
    amount = F.when(f.kind == "string", parse_amount(f.txt))
    if isinstance(scope, str):
        if scope == "conditions":
            return F.when(is_number, f.num).otherwise(amount) if typed else amount
        return F.when(is_number, f.num)
    in_conditions = scope == "conditions"
    if typed:
        return F.when(is_number, f.num).when(in_conditions, amount)
    return F.when(in_conditions, amount).when(is_number, f.num)


def whole_operand(f: Column, scope: str | Column, typed: bool = False) -> Column:
    """As ``numeric_operand``, but exact for integers of 64 bits and without a fraction; for tests
    against integers so large that doubles have no fraction there either."""
    x = numeric_operand(f, scope, typed)
    digits = F.when(f.kind == "integer", f.txt.try_cast("decimal(20,0)"))
    whole = F.when(F.abs(x) < 2.0**63, x.try_cast("bigint").cast("decimal(20,0)"))
    beyond = F.when(x > 0, F.lit(str(_BEYOND))).otherwise(F.lit(str(-_BEYOND))).cast("decimal(20,0)")
    return F.when(readable(x), F.coalesce(digits, whole, beyond))


def compare(x: Column, op: str | Column, value: Column) -> Column:
    """``x op value`` for the five numeric operators; false for any other operator or an
    unreadable ``x``."""
    if isinstance(op, str):
        if op not in NUMERIC_OPERATORS:
            return F.lit(False)
        fn = {">": x > value, "<": x < value, "==": x == value, ">=": x >= value, "<=": x <= value}[op]
        return F.coalesce(readable(x) & fn, F.lit(False))
    test = (F.when(op == ">", x > value).when(op == "<", x < value).when(op == "==", x == value)
            .when(op == ">=", x >= value).when(op == "<=", x <= value).otherwise(F.lit(False)))
    return F.coalesce(readable(x) & test, F.lit(False))


def string_test(f: Column, op: str | Column | None, text: Column) -> Column:
    same = F.coalesce((f.kind == "string") & (f.txt == text), F.lit(False))
    if op is None:
        return F.lit(False)
    if isinstance(op, str):
        return same if op == "==" else F.lit(False)
    return F.coalesce(op == "==", F.lit(False)) & same


def _literal_class(kind: str, typed: bool) -> str:
    """``num``, ``str``, ``skip`` or ``fail`` for a literal kind."""
    if kind in ("integer", "boolean") or (typed and kind == "float"):
        return "num"
    if kind == "string":
        return "str"
    if kind == "missing":
        return "fail"
    return "skip"


def _predicate_class(p: Predicate, typed: bool) -> str:
    """The literal's class, with ``whole`` for integers that must be compared exactly."""
    return "whole" if p.exact is not None else _literal_class(p.kind, typed)


def predicate_result_column(typed: bool = False) -> Column:
    """Predicate outcome when the predicate itself is a row (``scope, field, operator,
    literal_kind, num_value, str_value, number_value, exact_value``) joined to the record."""
    kind = F.col("literal_kind")
    f = resolve(F.col("field"))
    value = F.col("number_value") if typed else F.col("num_value")
    numeric_kinds = ["integer", "boolean"] + (["float"] if typed else [])
    exact = F.col("exact_value")
    numeric = (F.when(exact.isNull(), compare(numeric_operand(f, F.col("scope"), typed), F.col("operator"), value))
               .otherwise(compare(whole_operand(f, F.col("scope"), typed), F.col("operator"), exact)))
    text = string_test(f, F.col("operator"), F.col("str_value"))
    return (F.when(kind.isin(*numeric_kinds), numeric)
            .when(kind == "string", text)
            .when(kind == "missing", F.lit(False))
            .otherwise(F.lit(True)))


# ---------------------------------------------------------------------------------------------
# Operands: each (field, reading) a rule set needs is derived once per record, so rules compare
# plain columns and the generated code stays small however many rules test the same field.

def _operand_key(p: Predicate, typed: bool):
    cls = _predicate_class(p, typed)
    if cls == "str":
        return ("str", "", p.field)
    if cls in ("num", "whole"):
        return (cls, p.scope, p.field)
    return None


def operand_expr(key, f: Column, typed: bool) -> Column:
    """The operand of ``key`` from its resolved field ``f``."""
    cls, scope, _ = key
    if cls == "str":
        return F.when(f.kind == "string", f.txt)
    if cls == "whole":
        return whole_operand(f, scope, typed)
    return F.nanvl(numeric_operand(f, scope, typed), F.lit(None).cast("double"))


class Operands:
    """Names of the operand columns a rule set needs; ``add`` derives them on a frame."""

    def __init__(self, rule_set: RuleSet, typed: bool = False):
        self.typed = typed
        self.names = {}
        for r in rule_set.rules:
            for p in r.predicates:
                key = _operand_key(p, typed)
                if key is not None and key not in self.names:
                    self.names[key] = f"_o{len(self.names)}"

    def add(self, df: DataFrame) -> DataFrame:
        """Add the operands.  Fields are resolved first: with each lookup repeated wherever its value is used, the
        generated code outgrows what the JVM compiles, and is interpreted."""
        fields = {field: f"_f{i}" for i, field in enumerate(dict.fromkeys(field for _, _, field in self.names))}
        resolved = df.select("*", *[resolve(field).alias(n) for field, n in fields.items()])
        return resolved.select(*df.columns, *[operand_expr(k, F.col(fields[k[2]]), self.typed).alias(n)
                                              for k, n in self.names.items()])

    def drop(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.names.values())

    def holds(self, p: Predicate) -> Column:
        """One predicate over the operand columns."""
        cls = _predicate_class(p, self.typed)
        if cls == "skip":
            return F.lit(True)
        if cls == "fail" or p.operator is None:
            return F.lit(False)
        o = F.col(self.names[_operand_key(p, self.typed)])
        if cls == "str":
            return F.coalesce(o == F.lit(p.text), F.lit(False)) if p.operator == "==" else F.lit(False)
        if p.operator not in NUMERIC_OPERATORS:
            return F.lit(False)
        value = F.lit(p.exact if cls == "whole" else p.number if self.typed else p.num)
        test = {">": o > value, "<": o < value, "==": o == value, ">=": o >= value,
                "<=": o <= value}[p.operator]
        return F.coalesce(test, F.lit(False))

    def rule_holds(self, rule: Rule, scopes=("conditions", "customerProfile")) -> Column:
        """All predicates of the given lists hold (the trigger is not tested here)."""
        out = F.lit(True)
        for scope in scopes:
            ok = rule.conditions_ok if scope == "conditions" else rule.profile_ok
            if not ok:
                return F.lit(False)
            for p in rule.predicates:
                if p.scope == scope:
                    out = out & self.holds(p)
        return out


# ---------------------------------------------------------------------------------------------
# Expression form

def _by_topic(rule_set: RuleSet):
    groups = defaultdict(list)
    for r in rule_set.rules:
        if r.trigger is not None:
            groups[r.trigger].append(r)
    return groups


def matched_rules(rule_set: RuleSet, ops: Operands,
                  scopes=("conditions", "customerProfile")) -> Column:
    """``ARRAY<INT>`` of the rules that match the record, in rule order (needs ``ops`` added)."""
    out = None
    for topic, rules in _by_topic(rule_set).items():
        arr = F.array_compact(F.array(*[F.when(ops.rule_holds(r, scopes), F.lit(r.rule_idx))
                                        for r in rules]))
        out = (F.when(F.col("topic") == topic, arr) if out is None
               else out.when(F.col("topic") == topic, arr))
    empty = F.array().cast("array<int>")
    return empty if out is None else out.otherwise(empty)


def first_matched_rule(rule_set: RuleSet, ops: Operands) -> Column:
    """The least ``rule_idx`` that matches the record, or null; a ``CASE`` chain per topic that
    stops at the first match (needs ``ops`` added)."""
    out = None
    for topic, rules in _by_topic(rule_set).items():
        chain = None
        for r in rules:
            cond = ops.rule_holds(r)
            chain = (F.when(cond, F.lit(r.rule_idx)) if chain is None
                     else chain.when(cond, F.lit(r.rule_idx)))
        out = (F.when(F.col("topic") == topic, chain) if out is None
               else out.when(F.col("topic") == topic, chain))
    return F.lit(None).cast("int") if out is None else out


def match_by_expression(enriched: DataFrame, rule_set: RuleSet, typed: bool = False,
                        scopes=("conditions", "customerProfile"), carry=()) -> DataFrame:
    """``(topic, partition, offset, record_idx, rule_idx)`` per matching record and rule, plus the
    ``carry`` columns of the record."""
    ops = Operands(rule_set, typed)
    topics = list(rule_set.topics())
    base = ops.add(enriched.filter(F.col("topic").isin(*topics)).select(
        *RECORD_KEY, *carry, "rec", "prof", "dim_on", "Category", "Description"))
    return base.select(*RECORD_KEY, *carry,
                       F.explode(matched_rules(rule_set, ops, scopes)).alias("rule_idx"))


# ---------------------------------------------------------------------------------------------
# Join form

def _tested(rule: Rule, typed: bool):
    """Predicates that read a field, as (scope, field, op, class, number, text); None when the
    rule can never match."""
    if not (rule.conditions_ok and rule.profile_ok) or rule.trigger is None:
        return None
    out = []
    for p in rule.predicates:
        cls = _predicate_class(p, typed)
        if cls == "skip":
            continue
        if cls == "fail" or p.operator is None:
            return None
        if cls in ("num", "whole") and p.operator not in NUMERIC_OPERATORS:
            return None
        if cls == "str" and p.operator != "==":
            return None
        out.append(("" if cls == "str" else p.scope, p.field, p.operator, cls,
                    p.exact if cls == "whole" else p.number if typed else p.num,
                    str(p.exact) if cls == "whole" else p.text))
    out.sort(key=lambda t: (t[0], t[1], t[2], t[3]))
    return out


def place_of(literal: int | float) -> float:
    """Where a literal stands among others: zero has no sign, and NaN is the largest."""
    return float("inf") if literal != literal else float(literal) + 0.0


class ThresholdIndex:
    """Finds the rules of a shape that only compares amounts, without testing each of them.

    All literals that an operand is compared with form one sorted list.  A binary search gives an
    operand's place in it, and the place tells how many of a shape's rules hold for each comparison: these
    are the first ones in the order of their literals.  The comparison with the fewest rules gives the
    candidates; the others are tested on the joined pairs.
    """

    def __init__(self, shapes: dict[tuple, list], names: dict):
        self.names = names
        self.shapes = {s: rules for s, rules in shapes.items() if s and all(x[2] != "==" for x in s)}
        found = defaultdict(set)
        for shape, rules in self.shapes.items():
            for _, tests in rules:
                for (scope, field, _, cls), test in zip(shape, tests):
                    found[cls, scope, field].add(place_of(test[4]))
        finite = lambda x: sorted({0.0, *filter(isfinite, x)})
        self.literals = {key: [float("-inf"), *finite(x)] for key, x in found.items()}
        self.places = {key: f"{names[key]}_place" for key in self.literals}

    def add(self, df: DataFrame) -> DataFrame:
        """Add each operand's place among its literals."""
        if not self.literals:
            return df
        amounts = {f"{self.names[k]}_amount": F.col(self.names[k]).cast("double") for k in self.literals}
        search = Bucketizer(splitsArray=[[*x, float("inf")] for x in self.literals.values()], inputCols=list(amounts),
                            outputCols=list(self.places.values()), handleInvalid="keep")
        return search.transform(df.withColumns({n: F.when(x == 0, 0.0).otherwise(x) for n, x in amounts.items()})).drop(*amounts)

    def candidates(self, shape: tuple) -> Column:
        """Positions of the shape's rules for the record's topic that its most selective comparison allows."""
        out = None
        for trigger in {r.trigger for r, _ in self.shapes[shape]}:
            rules = [(r.rule_idx, tests) for r, tests in self.shapes[shape] if r.trigger == trigger]
            options = []
            for j, (scope, field, op, cls) in enumerate(shape):
                least_first = op in (">", ">=")
                order = sorted((place_of(tests[j][4]), i) for i, tests in rules)
                literals, starts = [x for x, _ in order], self.literals[cls, scope, field]
                allowed = ([bisect_right(literals, x) for x in starts[:-1]] + [len(order)] if least_first
                           else [len(order) - bisect_left(literals, x) for x in starts])
                n = F.coalesce(F.get(F.lit(allowed), F.col(self.places[cls, scope, field]).cast("int")), F.lit(0))
                options.append((n, F.slice(F.lit([i for _, i in (order if least_first else order[::-1])]), 1, n)))
            fewest = options[0][0] if len(options) == 1 else F.least(*[n for n, _ in options])
            chosen = options[-1][1]
            for n, found in options[-2::-1]:
                chosen = F.when(n == fewest, found).otherwise(chosen)
            out = F.when(F.col("topic") == trigger, chosen) if out is None else out.when(F.col("topic") == trigger, chosen)
        return out.otherwise(F.array().cast("array<int>"))


def match_by_join(enriched: DataFrame, rule_set: RuleSet, typed: bool = False, carry=(),
                  keep_all: bool = False) -> DataFrame:
    """Same result as ``match_by_expression``, as a single broadcast equi-join with the rules.

    Rules with the same shape (same fields, operators and literal classes) share a join key made
    of their equality literals (string ``==`` and numeric ``==``).  Each record is paired with one
    probe row per shape, carrying its own values of those fields in the same key form, so a record
    meets only the rules whose equality literals it carries; inequalities are checked on the
    joined pairs.  Rules without equality tests are found by a ``ThresholdIndex`` and joined by position.
    The records are read once, and the rule table holds one row per rule.

    With ``keep_all``, each record also has one row with null in ``rule_idx``.
    """
    spark: SparkSession = enriched.sparkSession
    ops = Operands(rule_set, typed)
    shapes = defaultdict(list)
    for r in rule_set.rules:
        t = _tested(r, typed)
        if t is not None:
            shapes[tuple(x[:4] for x in t)].append((r, t))
    shape_list = list(shapes)
    index = ThresholdIndex(shapes, ops.names)
    read = enriched if keep_all else enriched.filter(F.col("topic").isin(*rule_set.topics()))
    probe = ops.add(read.select(*RECORD_KEY, *carry, "rec", "prof", "dim_on", "Category", "Description"))
    probe = probe.select(*RECORD_KEY, *carry, *ops.names.values())
    if not shape_list:
        return probe.select(*RECORD_KEY, *carry, F.lit(None).cast("int").alias("rule_idx")).filter(F.lit(keep_all))

    def key_of(values, n_text):
        # One text form for both sides; null when a value is missing, so it never joins.
        if not values:
            return F.lit("")
        values = [F.when(v == 0, F.lit(0.0)).otherwise(v) if i >= n_text else v    # -0.0 equals 0.0
                  for i, v in enumerate(values)]
        present = values[0].isNotNull()
        for v in values[1:]:
            present = present & v.isNotNull()
        return F.when(present, F.to_json(F.struct(*[v.alias(f"e{i}") for i, v in enumerate(values)])))

    width = max(len(shape) for shape in shape_list)
    rows = []
    for s, shape in enumerate(shape_list):
        for r, t in shapes[shape]:
            eq_s = [x[5] for x in t if x[2] == "==" and x[3] != "num"]
            eq_n = [x[4] for x in t if x[2] == "==" and x[3] == "num"]
            bounds = [x for x in t if x[2] != "=="]
            lits = [x[4] if x[3] == "num" else None for x in bounds]
            wholes = [x[4] if x[3] == "whole" else None for x in bounds]
            rest = [None] * (width - len(bounds))
            rows.append((r.trigger, s, r.rule_idx, eq_s, eq_n, lits + rest, wholes + rest))
    rules_df = spark.createDataFrame(
        rows, "_trigger STRING, _shape INT, rule_idx INT, _eqs ARRAY<STRING>, _eqn ARRAY<DOUBLE>, "
              "_lits ARRAY<DOUBLE>, _wholes ARRAY<BIGINT>")
    n_str = {s: sum(1 for x in shape if x[2] == "==" and x[3] != "num") for s, shape in enumerate(shape_list)}
    n_num = {s: sum(1 for x in shape if x[2] == "==" and x[3] == "num") for s, shape in enumerate(shape_list)}
    rule_key = F.lit(None).cast("string")
    for s, shape in enumerate(shape_list):
        if shape in index.shapes:
            rule_key = F.when(F.col("_shape") == s, F.col("rule_idx").cast("string")).otherwise(rule_key)
            continue
        vals = ([F.col("_eqs")[i] for i in range(n_str[s])] + [F.col("_eqn")[i] for i in range(n_num[s])])
        rule_key = F.when(F.col("_shape") == s, key_of(vals, n_str[s])).otherwise(rule_key)
    rules_df = F.broadcast(rules_df.select("_trigger", "_shape", "rule_idx", "_lits", "_wholes",
                                           rule_key.alias("_rkey")))

    # A record that is kept without a match needs one row that meets no rule.
    probe_keys = [F.struct(F.lit(-1).alias("_s"), F.lit(None).cast("string").alias("_k"))] if keep_all else []
    found_keys = []
    residual = F.lit(False)
    for s, shape in enumerate(shape_list):
        strs = [F.col(ops.names[(c, sc, f)]).cast("string") for sc, f, op, c in shape if op == "==" and c != "num"]
        nums = [F.col(ops.names[(c, sc, f)]) for sc, f, op, c in shape if op == "==" and c == "num"]
        if shape in index.shapes:
            found_keys.append(F.transform(index.candidates(shape), lambda i: F.struct(
                F.lit(s).alias("_s"), i.cast("string").alias("_k"))))
        else:
            probe_keys.append(F.struct(F.lit(s).alias("_s"), key_of(strs + nums, len(strs)).alias("_k")))
        cond = F.lit(True)
        j = 0
        for sc, f, op, c in shape:
            if op == "==":
                continue
            o, lit_col = F.col(ops.names[(c, sc, f)]), F.col("_wholes" if c == "whole" else "_lits")[j]
            cond = cond & {">": o > lit_col, "<": o < lit_col, ">=": o >= lit_col, "<=": o <= lit_col}[op]
            j += 1
        residual = F.when(F.col("_s") == s, cond).otherwise(residual)
    keys = F.concat(*([F.array(*probe_keys)] if probe_keys else []), *found_keys)
    exploded = (index.add(probe).select("*", F.explode(keys).alias("_p"))
                .select("*", F.col("_p._s").alias("_s"), F.col("_p._k").alias("_k")).drop("_p")
                .filter(F.col("_k").isNotNull() | (F.col("_s") == -1)))
    joined = exploded.join(rules_df, (F.col("topic") == F.col("_trigger")) & (F.col("_s") == F.col("_shape"))
                           & (F.col("_k") == F.col("_rkey")) & F.coalesce(residual, F.lit(False)),
                           "left" if keep_all else "inner")
    if keep_all:
        joined = joined.where(F.col("rule_idx").isNotNull() | (F.col("_s") == -1))
    return joined.select(*RECORD_KEY, *carry, "rule_idx")


def match_rules(enriched: DataFrame, rule_set: RuleSet, typed: bool = False,
                form: str | None = None, carry=()) -> DataFrame:
    """Every matching (record, rule) pair, by the form suited to the number of rules."""
    if form is None:
        form = "expression" if len(rule_set.rules) <= EXPRESSION_FORM_MAX_RULES else "join"
    if form == "expression":
        return match_by_expression(enriched, rule_set, typed, carry=carry)
    return match_by_join(enriched, rule_set, typed, carry=carry)


def with_rule_actions(matches: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds ``tag`` (the trigger event) and ``message`` ('' when the action has none)."""
    return (matches.join(F.broadcast(rules.select("rule_idx", "trigger_event", "rule_message")),
                         "rule_idx")
            .withColumn("tag", F.col("trigger_event"))
            .withColumn("message", F.coalesce(F.col("rule_message"), F.lit("")))
            .drop("trigger_event", "rule_message"))


# ---------------------------------------------------------------------------------------------
# Pair- and predicate-level views

def trigger_pairs(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Each record paired with every active rule whose trigger equals its topic."""
    return records.join(F.broadcast(rules.select("rule_idx", F.col("trigger_event").alias("_t"))),
                        F.col("topic") == F.col("_t")).drop("_t")


def predicate_rows(enriched: DataFrame, predicates: DataFrame, typed: bool = False) -> DataFrame:
    """One row per (record, applicable rule, predicate) with its outcome ``result``."""
    p = predicates.withColumnRenamed("trigger_event", "_t")
    return (enriched.join(F.broadcast(p), F.col("topic") == F.col("_t"))
            .withColumn("result", predicate_result_column(typed)))
