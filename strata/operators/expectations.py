"""Data-quality rules: warn, drop, fail, quarantine and exclusive split.

A rule set is a list of ``(action, rule_name, predicate)`` with Spark SQL predicates.  Each
predicate is parsed as its own expression and rules are combined as Columns, so a top-level
``OR`` in one rule never captures another.

Actions
* ``expect``               warn: count rows where the predicate is not TRUE, keep every row.
* ``expect_or_drop``       keep a row only when every drop predicate is TRUE.
* ``expect_or_fail``       abort the load when a predicate is not TRUE on any row.
* ``expect_or_quarantine`` the predicate describes a *bad* row; a row is copied to quarantine
                           when it is TRUE (a NULL outcome does not quarantine).
* ``expect_all``           the predicate describes a *good* row; a row is quarantined unless
                           every such predicate is TRUE (NULL counts as failure).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.once import select_once

WARN = "expect"
DROP = "expect_or_drop"
FAIL = "expect_or_fail"
QUARANTINE = "expect_or_quarantine"
GOOD = "expect_all"
ACTIONS = (WARN, DROP, FAIL, QUARANTINE, GOOD)


@dataclass(frozen=True)
class Rule:
    action: str
    name: str
    predicate: str

    def column(self) -> Column:
        return F.expr(self.predicate)

    def holds(self) -> Column:
        """TRUE only when the predicate is TRUE (FALSE or NULL give FALSE)."""
        return F.coalesce(self.column(), F.lit(False))


@dataclass(frozen=True)
class RuleSet:
    name: str | None
    rules: tuple[Rule, ...] = field(default_factory=tuple)

    def of(self, *actions: str) -> list[Rule]:
        return [r for r in self.rules if r.action in actions]

    def with_rule(self, rule: Rule) -> "RuleSet":
        return RuleSet(self.name, self.rules + (rule,))

    # Row predicates -------------------------------------------------------------------------
    def passes_drop(self) -> Column:
        """TRUE when every drop rule holds (TRUE when there is none)."""
        return _all([r.holds() for r in self.of(DROP)])

    def is_bad(self) -> Column:
        """TRUE when some bad-row (quarantine) predicate is TRUE."""
        return _any([F.coalesce(r.column(), F.lit(False)) for r in self.of(QUARANTINE)])

    def is_quarantined(self) -> Column:
        """TRUE unless every good-row predicate is TRUE."""
        return ~_all([r.holds() for r in self.of(GOOD)])

    def has_quarantine(self) -> bool:
        return bool(self.of(QUARANTINE))

    def has_target_rules(self) -> bool:
        """Whether the set defines rules for the main table (anything but quarantine)."""
        return bool(self.of(WARN, DROP, FAIL, GOOD))

    # Metrics --------------------------------------------------------------------------------
    def failure_counts(self, actions: tuple[str, ...] = ACTIONS) -> list[Column]:
        """One ``count_if`` per rule of the given actions, aliased by rule name.

        For quarantine rules the count is of rows where the bad-row predicate is TRUE; for the
        others of rows where the predicate is not TRUE.
        """
        out = []
        for r in self.of(*actions):
            failed = F.coalesce(r.column(), F.lit(False)) if r.action == QUARANTINE else ~r.holds()
            out.append(F.count_if(failed).alias(_metric_name(r)))
        return out


def _metric_name(rule: Rule) -> str:
    return f"{rule.action}:{rule.name}"


def _all(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, cols) if cols else F.lit(True)


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols) if cols else F.lit(False)


def rule_sets_from(rule_table: DataFrame) -> dict[str, RuleSet]:
    """All rule sets of a ``rule_set, action, rule_name, predicate`` table.

    Rule tables are metadata (a handful of rows), so they are collected.  Copies of a row count
    once; rules keep a stable order by action and name.
    """
    rows = (rule_table.select("rule_set", "action", "rule_name", "predicate").distinct()
            .orderBy("rule_set", "action", "rule_name").collect())
    sets: dict[str, list[Rule]] = {}
    for row in rows:
        if row.action not in ACTIONS:
            raise ValueError(f"rule {row.rule_set}.{row.rule_name}: unknown action {row.action!r}")
        sets.setdefault(row.rule_set, []).append(Rule(row.action, row.rule_name, row.predicate))
    return {name: RuleSet(name, tuple(rules)) for name, rules in sets.items()}


def load_rule_set(rule_table: DataFrame, name: str | None) -> RuleSet:
    """The named rule set; an empty set for ``None``; an error for an unknown name."""
    if name is None:
        return RuleSet(None)
    sets = rule_sets_from(rule_table.where(F.col("rule_set") == name))
    if name not in sets:
        raise KeyError(f"unknown rule set {name!r}")
    return sets[name]


# DataFrame operators ---------------------------------------------------------------------------
def expect_fail(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Abort evaluation when a fail rule is not TRUE on some row; the error names the rule.

    The assertions are computed for every row inside an evaluate-once step, below any filter, so
    a later drop rule can neither run first nor hide a violation.
    """
    fails = rules.of(FAIL)
    if not fails:
        return df
    checks = [F.assert_true(r.holds(), F.lit(f"expect_or_fail rule {r.name} violated")).alias(f"__fail_{i}")
              for i, r in enumerate(fails)]
    checked = select_once(df, *[F.col(f"`{c}`") for c in df.columns], *checks)
    names = [f"__fail_{i}" for i in range(len(fails))]
    return checked.where(reduce(lambda a, b: a & b, [F.col(n).isNull() for n in names])).drop(*names)


def expect_or_drop(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Rows passing every drop rule."""
    return df.where(rules.passes_drop())


def quarantine_rows(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Rows some bad-row predicate marks TRUE (parallel quarantine)."""
    return df.where(rules.is_bad())


def flag_quarantine(df: DataFrame, rules: RuleSet, flag: str = "is_quarantined") -> DataFrame:
    """Add a boolean flag, never NULL: TRUE unless every good-row predicate is TRUE."""
    return df.withColumn(flag, rules.is_quarantined())


def split_quarantine(df: DataFrame, rules: RuleSet, flag: str = "is_quarantined"
                     ) -> tuple[DataFrame, DataFrame]:
    """Exclusive split into (valid, quarantined); the helper flag is dropped from both."""
    flagged = flag_quarantine(df, rules, flag)
    return (flagged.where(~F.col(flag)).drop(flag), flagged.where(F.col(flag)).drop(flag))


def observe_rules(df: DataFrame, rules: RuleSet, name: str) -> DataFrame:
    """Attach per-rule failure counts and the row count as named observed metrics."""
    metrics = [F.count(F.lit(1)).alias("rows")] + rules.failure_counts()
    return df.observe(name, *metrics)


def rule_metrics(df: DataFrame, rules: RuleSet, by: tuple[str, ...] = ()) -> DataFrame:
    """A table ``*by, rule_name, action, rows, passed, failed`` from one aggregate over ``df``.

    Each rule is counted on its own, over every row of ``df`` (of each ``by`` group).  All rules
    are counted in the same pass, reduced map-side per group, and unfolded afterwards.
    """
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), *rules.failure_counts())
    entries = [F.struct(F.lit(r.name).alias("rule_name"), F.lit(r.action).alias("action"),
                        F.col(f"`{_metric_name(r)}`").alias("failed")) for r in rules.rules]
    if not entries:
        schema = "".join(f"{df.schema[c].simpleString().replace(':', ' ')}, " for c in by)
        return df.sparkSession.createDataFrame(
            [], schema + "rule_name string, action string, rows bigint, passed bigint, failed bigint")
    return (counts.select(*by, "rows", F.explode(F.array(*entries)).alias("m"))
            .select(*by, "m.rule_name", "m.action", F.col("rows").cast("bigint"),
                    (F.col("rows") - F.col("m.failed")).cast("bigint").alias("passed"),
                    F.col("m.failed").cast("bigint").alias("failed")))


def metrics_rows(observed: dict, rules: RuleSet) -> list[tuple[str, str, int, int]]:
    """``(rule_name, action, passed, failed)`` from summed observed metrics of :func:`observe_rules`."""
    rows = int(observed.get("rows", 0))
    out = []
    for r in rules.rules:
        failed = int(observed.get(_metric_name(r), 0))
        out.append((r.name, r.action, rows - failed, failed))
    return out
