"""Silver projections and filters declared as SQL text."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Transformation:
    """A target's ordered select expressions and filter predicates (all must hold)."""

    target_table: str
    select_exp: tuple[str, ...] = field(default_factory=tuple)
    where_clause: tuple[str, ...] = field(default_factory=tuple)

    def apply(self, df: DataFrame) -> DataFrame:
        return where_clauses(select_expressions(df, self.select_exp), self.where_clause)


def select_expressions(df: DataFrame, exprs: tuple[str, ...] | list[str]) -> DataFrame:
    """Project the SQL expressions in order (``*`` when there is none)."""
    return df.selectExpr(*exprs) if exprs else df


def where_clauses(df: DataFrame, predicates: tuple[str, ...] | list[str]) -> DataFrame:
    """Keep rows where every predicate is TRUE; each predicate is parsed on its own."""
    for p in predicates:
        df = df.where(F.expr(p))
    return df


def select_drop_columns(df: DataFrame, keep: list[str], drop: list[str] = ()) -> DataFrame:
    """Keep ``keep`` in that order, after removing helper columns ``drop``."""
    return df.drop(*drop).select(*keep)


def transformations_from(table: DataFrame) -> dict[str, Transformation]:
    """All targets of a ``target_table, position, kind, expression`` table (metadata, collected).

    Selects apply in position order; copies of a row count once.
    """
    rows = (table.select("target_table", "position", "kind", "expression").distinct()
            .orderBy("target_table", "kind", "position").collect())
    sel: dict[str, list[str]] = {}
    whr: dict[str, list[str]] = {}
    for row in rows:
        if row.kind == "select":
            sel.setdefault(row.target_table, []).append(row.expression)
        elif row.kind == "where":
            whr.setdefault(row.target_table, []).append(row.expression)
        else:
            raise ValueError(f"{row.target_table}: unknown transformation kind {row.kind!r}")
    targets = set(sel) | set(whr)
    return {t: Transformation(t, tuple(sel.get(t, [])), tuple(whr.get(t, []))) for t in targets}


def load_transformation(table: DataFrame, target: str) -> Transformation:
    found = transformations_from(table.where(F.col("target_table") == target))
    if target not in found:
        raise KeyError(f"no silver transformation for {target!r}")
    return found[target]
