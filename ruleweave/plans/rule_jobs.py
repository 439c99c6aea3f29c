"""Jobs over the rule documents: validation, the rules and predicates tables, lint warnings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ruleweave.plans.tables import Tables
from ruleweave.sources import rules


def rule_set_validation(spark: SparkSession, folder: str) -> DataFrame:
    return rules.validate_rule_sets(Tables(spark, folder).rule_sets)


def rule_catalog_load(spark: SparkSession, folder: str) -> DataFrame:
    return rules.rule_catalog(Tables(spark, folder).rule_sets).select(*rules.CATALOG_COLUMNS)


def rule_predicates_load(spark: SparkSession, folder: str) -> DataFrame:
    return rules.rule_predicates(Tables(spark, folder).rule_sets).select(*rules.PREDICATE_COLUMNS)


def rule_set_lint(spark: SparkSession, folder: str) -> DataFrame:
    return rules.rule_set_lint(Tables(spark, folder).rule_sets)
