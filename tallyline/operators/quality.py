"""Data-quality primitives: row rules, repeated keys, orphan references and typed conformance.

A database would abort a statement on the first violation. These operators
instead return the violating rows with the rule's name, so a load can either
fail (the default) or quarantine them and carry on.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructType


class RuleViolation(Exception):
    """Raised when a load finds rows that break its rules and quarantine was not chosen."""


def rule_violations(df: DataFrame, record_key: Column, rules: Mapping[str, Column]) -> DataFrame:
    """``record_key, rule`` for every rule a row breaks, in one pass over the rows.

    Each rule is a predicate that must hold; a predicate that evaluates to NULL
    passes, as a SQL ``CHECK`` does.
    """
    broken = F.array_compact(F.array(*[F.when(~pred, F.lit(name)) for name, pred in rules.items()]))
    return (df.select(record_key.cast("string").alias("record_key"), broken.alias("_broken"))
            .where(F.size("_broken") > 0)
            .select("record_key", F.explode("_broken").alias("rule")))


def unique_violations(df: DataFrame, key: Column, check: str, counted: Column | None = None) -> DataFrame:
    """``check, key_value, n`` for keys that occur more than once; NULL keys never collide.

    ``counted`` counts distinct values of an expression per key instead of rows.
    """
    keyed = df.select(key.cast("string").alias("key_value"), *([counted.alias("_c")] if counted is not None else []))
    keyed = keyed.where(F.col("key_value").isNotNull())
    n = F.count_distinct("_c") if counted is not None else F.count(F.lit(1))
    return (keyed.groupBy("key_value").agg(n.cast("long").alias("n"))
            .where(F.col("n") > 1).select(F.lit(check).alias("check"), "key_value", "n"))


def orphan_rows(child: DataFrame, child_key: Column, reference: Column, parent: DataFrame, parent_key: str,
                name: str) -> DataFrame:
    """``reference, child_key, parent_value`` for non-NULL references with no parent row."""
    refs = (child.select(child_key.cast("string").alias("child_key"), reference.cast("string").alias("parent_value"))
            .where(F.col("parent_value").isNotNull()))
    parents = parent.select(F.col(parent_key).cast("string").alias("parent_value")).distinct()
    return (refs.join(parents, "parent_value", "left_anti")
            .select(F.lit(name).alias("reference"), "child_key", "parent_value").distinct())


def conform_types(df: DataFrame, schema: StructType, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Cast every column to its declared type (ANSI casts fail on overflow) and fill omitted columns.

    Values are rounded half up to the scale of a decimal column and to whole
    numbers for an integer column before the cast; a column the input lacks
    takes its default, or NULL.
    """
    defaults = defaults or {}
    out = []
    for field in schema.fields:
        if field.name in df.columns:
            col = F.col(f"`{field.name}`")
            if field.dataType.typeName() == "decimal":
                col = F.round(col, field.dataType.scale)
            elif isinstance(field.dataType, IntegralType) and isinstance(df.schema[field.name].dataType, FractionalType):
                col = F.round(col, 0)
            out.append(col.cast(field.dataType).alias(field.name))
        else:
            out.append(defaults.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name))
    return df.select(*out)


def raise_on_violations(violations: DataFrame, what: str) -> None:
    """Fail a load that found violations, naming the rules broken."""
    first = violations.limit(5).collect()
    if first:
        raise RuleViolation(f"{what}: rows break rules, e.g. {[tuple(r) for r in first]}")
