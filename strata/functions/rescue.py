"""Rescued data: what did not fit the declared schema, kept as compact JSON beside the typed row.

The rescue column is NULL for a clean row.  Otherwise it is a JSON object with keys sorted
ascending, mapping to the raw text of

* every declared field whose non-NULL text failed its type,
* every field or cell the declared schema does not know (``_extra``; JSON fields by their JSON text,
  so a string keeps its quotes), and
* ``_corrupt_record`` holding the whole line when the line could not be parsed at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.once import select_once
from strata.functions.typing import typed

EXTRA = "_extra"
CORRUPT = "_corrupt"
CORRUPT_KEY = "_corrupt_record"


def sorted_json(entries: Column) -> Column:
    """Compact JSON of a map<string,string>, keys ascending; NULL when the map is empty or NULL."""
    ordered = F.map_from_entries(F.array_sort(F.map_entries(entries)))
    return F.when(F.size(entries) > 0, F.to_json(ordered))


def _raw(name: str) -> str:
    return f"__raw_{name}"


def recover_fields(df: DataFrame, fields: list[T.StructField], rescue_column: str = "_rescued_data",
                   where: Column | None = None) -> DataFrame:
    """Rows of a JSON feed with ``fields`` that were declared after the rows were typed, taken from their rescued data.

    The outcome is that of typing the landed lines by all fields at once: a value that fits leaves the rescue
    column, one that doesn't stays there as raw text.  Recover a field once per row: raw text can look like the
    JSON text of another value.  Rows for which ``where`` isn't TRUE stay as they are.
    """
    raw = F.from_json(F.col(rescue_column), "map<string,string>")
    names = [f.name for f in fields]
    due = F.lit(True) if where is None else where
    held = select_once(df, *[F.col(f"`{c}`") for c in df.columns], F.when(due & ~F.map_contains_key(raw, CORRUPT_KEY), raw).alias("__held"))

    def content(name: str) -> Column:
        # Members that no field declared are kept as JSON text, in which strings have quotes.
        text = F.col("__held")[name]
        return F.when(text.startswith('"') & text.endswith('"') & (F.length(text) > 1), F.coalesce(
            F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string")["v"], text)).otherwise(text)

    found = select_once(held, *[F.col(f"`{c}`") for c in df.columns], F.col("__held"),
                        *[content(n).alias(_raw(n)) for n in names], *[typed(content(f.name), f.dataType).alias(f"__new_{f.name}") for f in fields])
    left = F.map_filter(F.col("__held"), lambda k, v: ~k.isin(*names))
    misfits = F.map_filter(F.create_map(*[part for n in names for part in (
        F.lit(n), F.when(F.col(f"__new_{n}").isNull(), F.col(_raw(n))))]), lambda k, v: v.isNotNull())
    touched = reduce(lambda a, b: a | b, [F.col(_raw(n)).isNotNull() for n in names])
    rescue = F.when(touched, sorted_json(F.map_concat(left, misfits))).otherwise(F.col(rescue_column))
    kept = [rescue.alias(c) if c == rescue_column else F.col(f"`{c}`") for c in df.columns if c not in names]
    present = [F.coalesce(F.col(n), F.col(f"__new_{n}")) if n in df.columns else F.col(f"__new_{n}") for n in names]
    return found.select(*kept, *[p.alias(n) for p, n in zip(present, names)])


def apply_schema(
    raw: DataFrame,
    schema: T.StructType,
    rescue_column: str | None = "_rescued_data",
    keep: list[str] | None = None,
    once: bool = True,
) -> DataFrame:
    """Type a raw feed (declared text columns, ``_extra``, ``_corrupt``) by ``schema``.

    Returns the typed declared columns, then the rescue column (if named), then ``keep``.
    With ``once`` (for parsed landing lines), typing and the rescue JSON are evaluated once per
    row however often later filters refer to them; without it (plain record columns) Catalyst
    stays free to prune unused columns down to the scan.
    """
    project = select_once if once else (lambda df, *cols: df.select(*cols))
    keep = list(keep or [])
    names = [f.name for f in schema.fields]
    checked = [f for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    staged = project(
        raw,
        *[typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields],
        *[F.col(f.name).alias(_raw(f.name)) for f in checked],
        F.col(EXTRA), F.col(CORRUPT), *[F.col(c) for c in keep])
    if not rescue_column:
        return staged.select(*names, *keep)
    misfits = F.map_filter(
        F.create_map(*[part for f in checked for part in (
            F.lit(f.name),
            F.when(F.col(_raw(f.name)).isNotNull() & F.col(f.name).isNull(), F.col(_raw(f.name))))]),
        lambda k, v: v.isNotNull()) if checked else F.create_map().cast("map<string,string>")
    # A JSON null is an absent value, known field or not.
    extra = F.map_filter(F.coalesce(F.col(EXTRA), F.create_map().cast("map<string,string>")), lambda k, v: v.isNotNull())
    parts = staged.select(
        *names, F.col(CORRUPT), *[F.col(c) for c in keep],
        F.map_concat(misfits, extra).alias("__parts"))
    rescue = F.when(F.col(CORRUPT).isNotNull(), F.to_json(F.create_map(F.lit(CORRUPT_KEY), F.col(CORRUPT)))) \
        .otherwise(sorted_json(F.col("__parts")))
    return project(parts, *[F.col(n) for n in names], rescue.alias(rescue_column), *[F.col(c) for c in keep])
