"""Rule documents: validation, the rules table, the predicates table and lint warnings.

A rule document is ``{"businessRules": [rule, ...]}`` where each rule has a ``triggerEvent``, two
predicate lists (``conditions`` and ``customerProfile``) and an ``action``.  Each list entry maps
field names to tests ``{"operator": ..., "value": ...}``; file order is the only priority.

Documents are walked with Spark's VARIANT functions, so the JSON kind of every literal survives
(``100`` is an integer, ``100.0`` a float, ``"100"`` a string, ``true`` a boolean), which decides how
the literal is tested.  Only the small rule list of the one active set is ever collected to the
driver, to compile the rules into Column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ruleweave.functions.json_values import plain_json

SCOPES = ("conditions", "customerProfile")
NUMERIC_OPERATORS = (">", "<", "==", ">=", "<=")
# Literal kinds that are tested; the other kinds are skipped (the test holds without reading).
TESTED_KINDS = ("integer", "boolean", "string")
SKIPPED_KINDS = ("float", "null", "array", "object")
# Fields the transaction records hold as JSON numbers, so an amount test on them never passes.
NUMERIC_RECORD_FIELDS = ("User", "Card", "Year", "Month", "Day", "Merchant Name", "Zip", "MCC")


class InvalidRuleSet(ValueError):
    """Raised before any message is read when the chosen rule set cannot be used."""


def read_rule_sets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_rule_file(spark: SparkSession, path: str, set_name: str = "core") -> DataFrame:
    """One JSON file of rules as a table like that of ``read_rule_sets``, with one set."""
    file = spark.read.text(path, wholetext=True)
    if len(file.inputFiles()) != 1:
        raise InvalidRuleSet(f"{path} is not a single rule file")
    return file.select(F.lit(1).cast("long").alias("set_id"), F.lit(set_name).alias("set_name"),
                       F.lit(1).alias("version"), F.col("value").alias("document"))


def variant_kind(v: Column) -> Column:
    """JSON kind of a VARIANT value; null when the value is absent (SQL NULL)."""
    schema = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(F.is_variant_null(v), F.lit("null"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit("integer"))
            .when(schema.rlike(r"^DECIMAL\((19|[23]\d),0\)$"), F.lit("integer"))     # more than 64 bits
            .when(schema.startswith("DECIMAL") | schema.isin("FLOAT", "DOUBLE"), F.lit("float"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .otherwise(F.lit("other")))


def _get(v: Column, path: str, type_: str = "variant") -> Column:
    return F.try_variant_get(v, path, type_)


def _text_if_string(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", _get(v, "$", "string"))


def _is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def _parsed(rule_sets: DataFrame) -> DataFrame:
    return (rule_sets
            .select("set_id", "set_name", "version", plain_json(F.col("document")).alias("plain"))
            .select("set_id", "set_name", "version", F.col("plain.kind").alias("doc_kind"),
                    F.when(F.col("plain.kind") == "object", F.try_parse_json("plain.text")).alias("doc"))
            .withColumn("br", _get(F.col("doc"), "$.businessRules"))
            .withColumn("rules_arr", _get(F.col("doc"), "$.businessRules", "array<variant>")))


def validate_rule_sets(rule_sets: DataFrame) -> DataFrame:
    """One row per rule set: ``valid``, ``n_rules`` and a ``reason`` when invalid.

    A set is valid when its document is a JSON object whose ``businessRules`` is absent or an array
    of objects, and no rule's action is JSON null.
    """
    p = _parsed(rule_sets)
    rules = F.col("rules_arr")
    not_object = F.exists(rules, lambda r: ~_is_object(r))
    null_action = F.exists(rules, lambda r: F.coalesce(F.is_variant_null(_get(r, "$.action")),
                                                       F.lit(False)))
    reason = (F.when(F.col("doc_kind").isNull(), F.lit("document is null"))
              .when(F.col("doc_kind") == "malformed", F.lit("document is not valid JSON"))
              .when(F.col("doc_kind") != "object", F.lit("document is not a JSON object"))
              .when(F.col("doc").isNull(), F.lit("document could not be read as a JSON object"))
              .when(F.col("br").isNotNull() & rules.isNull(), F.lit("businessRules is not an array"))
              .when(F.coalesce(not_object, F.lit(False)), F.lit("a rule is not a JSON object"))
              .when(F.coalesce(null_action, F.lit(False)), F.lit("a rule has a null action")))
    return p.select(
        "set_id", "set_name", "version",
        reason.isNull().alias("valid"),
        F.when(reason.isNull(), F.coalesce(F.size(rules), F.lit(0))).cast("int").alias("n_rules"),
        reason.alias("reason"),
    )


def _valid_rules(rule_sets: DataFrame, assume_valid: bool = False) -> DataFrame:
    parsed = _parsed(rule_sets)
    if not assume_valid:
        valid = validate_rule_sets(rule_sets).filter("valid").select("set_id")
        parsed = parsed.join(valid, "set_id", "left_semi")
    return parsed.select("set_id", F.posexplode("rules_arr").alias("rule_idx", "rule"))


def _list_state(rule: Column, scope: str):
    """(count, ok) of a predicate list: count is 0 when absent and null when not an array; ok is
    true when the list is absent, or an array whose entries are all JSON objects."""
    raw = _get(rule, f"$.{scope}")
    arr = _get(rule, f"$.{scope}", "array<variant>")
    count = F.when(raw.isNull(), F.lit(0)).when(arr.isNotNull(), F.size(arr))
    ok = (raw.isNull() | (arr.isNotNull() & ~F.exists(arr, lambda e: ~_is_object(e))))
    return count.cast("int"), F.coalesce(ok, F.lit(False))


def rule_catalog(rule_sets: DataFrame, assume_valid: bool = False) -> DataFrame:
    """One row per rule of each valid set, with its 0-based position as priority.

    ``assume_valid`` skips the validity filter for sets already checked by the caller.
    """
    r = F.col("rule")
    n_cond, cond_ok = _list_state(r, "conditions")
    n_prof, prof_ok = _list_state(r, "customerProfile")
    return _valid_rules(rule_sets, assume_valid).select(
        "set_id",
        F.col("rule_idx").cast("int").alias("rule_idx"),
        _text_if_string(_get(r, "$.ruleName")).alias("rule_name"),
        _text_if_string(_get(r, "$.triggerEvent")).alias("trigger_event"),
        _text_if_string(_get(r, "$.action.type")).alias("action_type"),
        _text_if_string(_get(r, "$.action.message")).alias("message"),
        _text_if_string(_get(r, "$.action.recommendationType")).alias("recommendation_type"),
        n_cond.alias("n_conditions"),
        n_prof.alias("n_profile"),
        cond_ok.alias("conditions_ok"),
        prof_ok.alias("profile_ok"),
    )


CATALOG_COLUMNS = ["set_id", "rule_idx", "rule_name", "trigger_event", "action_type", "message",
                   "recommendation_type", "n_conditions", "n_profile"]


def rule_predicates(rule_sets: DataFrame, assume_valid: bool = False) -> DataFrame:
    """One row per predicate of each valid set, keeping the literal's JSON kind.

    ``num_value`` holds integer literals and booleans as 1/0, ``str_value`` string literals;
    ``number_value`` additionally holds float literals, for the typed comparison mode.
    ``exact_value`` holds integers that a double can't tell from their neighbours, up to 64 bits.
    """
    rules = _valid_rules(rule_sets, assume_valid)
    parts = []
    for scope in SCOPES:
        entries = rules.select(
            "set_id", F.col("rule_idx").cast("int").alias("rule_idx"), F.lit(scope).alias("scope"),
            F.posexplode(_get(F.col("rule"), f"$.{scope}", "array<variant>")).alias("pred_idx", "entry"))
        parts.append(entries.select(
            "set_id", "rule_idx", "scope", F.col("pred_idx").cast("int").alias("pred_idx"),
            F.explode(_get(F.col("entry"), "$", "map<string,variant>")).alias("field", "test")))
    preds = parts[0].unionByName(parts[1])
    test = F.col("test")
    value = _get(test, "$.value")
    kind = F.coalesce(variant_kind(value), F.lit("missing"))
    whole = _get(value, "$", "bigint")
    boolean_num = F.when(_get(value, "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0))
    return (preds
            .withColumn("literal_kind", kind)
            .select(
                "set_id", "rule_idx", "scope", "pred_idx", "field",
                _text_if_string(_get(test, "$.operator")).alias("operator"),
                "literal_kind",
                F.when(F.col("literal_kind") == "integer", _get(value, "$", "double"))
                 .when(F.col("literal_kind") == "boolean", boolean_num).alias("num_value"),
                F.when(F.col("literal_kind") == "string", _get(value, "$", "string")).alias("str_value"),
                F.when(F.col("literal_kind").isin("integer", "float"), _get(value, "$", "double"))
                 .when(F.col("literal_kind") == "boolean", boolean_num).alias("number_value"),
                F.when((F.col("literal_kind") == "integer") & ~whole.between(1 - 2**53, 2**53 - 1), whole)
                 .alias("exact_value"),
            ))


PREDICATE_COLUMNS = ["set_id", "rule_idx", "scope", "pred_idx", "field", "operator",
                     "literal_kind", "num_value", "str_value"]


def rule_set_lint(rule_sets: DataFrame) -> DataFrame:
    """Warnings about tests that are silently ignored or can never pass."""
    p = rule_predicates(rule_sets)
    kind, op = F.col("literal_kind"), F.col("operator")
    numeric = kind.isin("integer", "boolean")
    checks = [
        ("float_ignored", kind == "float"),
        ("skipped_literal", kind.isin("null", "array", "object")),
        ("missing_value", kind == "missing"),
        ("unsupported_operator",
         (numeric & (op.isNull() | ~op.isin(*NUMERIC_OPERATORS)))
         | ((kind == "string") & (op.isNull() | (op != "==")))),
        ("numeric_on_number",
         numeric & (F.col("scope") == "conditions") & F.col("field").isin(*NUMERIC_RECORD_FIELDS)),
    ]
    warnings = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return (p.select("set_id", "rule_idx", "scope", "pred_idx", "field",
                     F.explode(warnings).alias("warning")))


# ---------------------------------------------------------------------------------------------
# The active rule set, collected once per run as plain Python values.

@dataclass(frozen=True)
class Predicate:
    scope: str
    pred_idx: int
    field: str
    operator: str | None
    kind: str
    num: float | None
    text: str | None
    number: float | None
    exact: int | None = None


@dataclass(frozen=True)
class Rule:
    rule_idx: int
    rule_name: str | None
    trigger: str | None
    message: str
    conditions_ok: bool
    profile_ok: bool
    predicates: tuple[Predicate, ...]


@dataclass(frozen=True)
class RuleSet:
    set_id: int
    set_name: str
    version: int
    rules: tuple[Rule, ...]

    def fields(self) -> frozenset:
        """Every field name any rule tests."""
        return frozenset(p.field for r in self.rules for p in r.predicates)

    def topics(self) -> frozenset:
        return frozenset(r.trigger for r in self.rules if r.trigger is not None)


def load_rule_set(rule_sets: DataFrame, set_name: str = "core",
                  version: int | None = None) -> RuleSet:
    """Validate and collect the named set at the given (default: greatest) version; it is fixed for
    the rest of the run.

    After the set is chosen, one job gives its status, its rules and their predicates.  Raises ``InvalidRuleSet`` when the
    set does not exist or is invalid.
    """
    chosen = rule_sets.filter(F.col("set_name") == set_name)
    if version is not None:
        chosen = chosen.filter(F.col("version") == version)
    newest = chosen.orderBy(F.col("version").desc(), "set_id").select("set_id").first()
    if newest is None:
        raise InvalidRuleSet(f"no rule set named {set_name!r}")
    one = rule_sets.filter(F.col("set_id") == newest.set_id)
    parts = {"status": validate_rule_sets(one), "rule": rule_catalog(one, assume_valid=True),
             "predicate": rule_predicates(one, assume_valid=True)}
    found = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True),
                   [df.select(F.struct(*df.columns).alias(name)) for name, df in parts.items()]).collect()
    status = next(r.status for r in found if r.status)
    if not status.valid:
        raise InvalidRuleSet(f"rule set {set_name!r} (id {status.set_id}) is invalid: {status.reason}")
    preds: dict[int, list[Predicate]] = {}
    for p in sorted((r.predicate for r in found if r.predicate), key=lambda p: (p.rule_idx, p.scope, p.pred_idx, p.field)):
        preds.setdefault(p.rule_idx, []).append(Predicate(
            p.scope, p.pred_idx, p.field, p.operator, p.literal_kind, p.num_value, p.str_value,
            p.number_value, p.exact_value))
    rules = tuple(Rule(r.rule_idx, r.rule_name, r.trigger_event, r.message or "",
                       bool(r.conditions_ok), bool(r.profile_ok), tuple(preds.get(r.rule_idx, ())))
                  for r in sorted((r.rule for r in found if r.rule), key=lambda r: r.rule_idx))
    return RuleSet(status.set_id, status.set_name, status.version, rules)


def active_rules_frame(spark: SparkSession, rule_set: RuleSet) -> DataFrame:
    """The collected active rules as a small DataFrame (at most one row per rule)."""
    rows = [(r.rule_idx, r.rule_name, r.trigger, r.message) for r in rule_set.rules]
    return spark.createDataFrame(
        rows, "rule_idx INT, rule_name STRING, trigger_event STRING, rule_message STRING")


def active_predicates_frame(spark: SparkSession, rule_set: RuleSet) -> DataFrame:
    rows = [(r.rule_idx, r.trigger, p.scope, p.pred_idx, p.field, p.operator, p.kind, p.num,
             p.text, p.number, p.exact) for r in rule_set.rules for p in r.predicates]
    return spark.createDataFrame(
        rows, "rule_idx INT, trigger_event STRING, scope STRING, pred_idx INT, field STRING, "
              "operator STRING, literal_kind STRING, num_value DOUBLE, str_value STRING, "
              "number_value DOUBLE, exact_value BIGINT")
