"""Raw feeds: landed rows as text, before typing.

A raw feed is a DataFrame holding one text column per declared field, ``_extra`` (a
``map<string,string>`` of fields or cells the schema does not declare) and ``_corrupt`` (the whole
line when it could not be parsed), plus lineage columns.  Landing files and record tables both
become raw feeds, so typing and rescue (:func:`strata.functions.rescue.apply_schema`) are written
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.once import select_once
from strata.functions.parse import csv_cells, is_csv_line, json_members, json_texts, parse_json
from strata.functions.rescue import CORRUPT, EXTRA



def json_raw(lines: DataFrame, line_col: str, schema: T.StructType, keep: list[str]) -> DataFrame:
    """Raw feed of JSON lines: declared members, other members, and the line when unparseable.

    The line is parsed once; every field is then a lookup in the map of its members.
    """
    names, kept = [f.name for f in schema.fields], [F.col(c) for c in keep]
    parsed = select_once(lines, F.col(line_col).alias("__line"), parse_json(F.col(line_col)).alias("__parsed"), *kept)
    read = select_once(parsed, "__line", json_members(F.col("__parsed")).alias("__members"),
                       json_texts(F.col("__parsed"), names).alias(EXTRA), *kept)
    members = F.col("__members")
    return read.select(*[members[name].alias(name) for name in names], EXTRA,
                       F.when(members.isNull(), F.col("__line")).alias(CORRUPT), *kept)


def json_records(records: DataFrame, schema: T.StructType, extra_col: str, line_col: str,
                 keep: list[str]) -> DataFrame:
    """Raw feed of a record table that stores JSON lines by field.

    ``extra_col`` holds the JSON object text of undeclared members, ``line_col`` the verbatim
    line when it was not a JSON object (then every field is NULL).
    """
    cols = [F.col(f.name).cast("string").alias(f.name) for f in schema.fields]
    cols.append(json_texts(parse_json(F.col(extra_col)), []).alias(EXTRA))
    cols.append(F.col(line_col).alias(CORRUPT))
    return records.select(*cols, *[F.col(c) for c in keep])


def empty_as_null(text: Column) -> Column:
    """An empty CSV cell is a NULL value."""
    return F.when(text != "", text)


def surplus_cells(cells: Column, first_position: int) -> Column:
    """map ``_c<position>`` -> raw text for surplus cells starting at 0-based ``first_position``."""
    keyed = F.transform(
        cells, lambda c, i: F.struct(F.concat(F.lit("_c"), (i + first_position).cast("string")), c)
    )
    return F.when(F.size(cells) > 0, F.map_from_entries(keyed))


def csv_records(records: DataFrame, schema: T.StructType, extra_col: str,
                keep: list[str]) -> DataFrame:
    """Raw feed of a record table that stores CSV rows by column name.

    ``extra_col`` is an array of the cells beyond the declared fields; the first surplus cell sits
    at position ``len(schema)`` of its line.
    """
    cols = [empty_as_null(F.col(f.name).cast("string")).alias(f.name) for f in schema.fields]
    cols.append(surplus_cells(F.col(extra_col), len(schema.fields)).alias(EXTRA))
    cols.append(F.lit(None).cast("string").alias(CORRUPT))
    return records.select(*cols, *[F.col(c) for c in keep])


def csv_raw(lines: DataFrame, line_col: str, header_col: str, schema: T.StructType, source_col: str,
            keep: list[str]) -> DataFrame:
    """Raw feed of CSV data lines, each bound to its file's header by column name.

    A declared field missing from the header fails the load with an error naming the file.
    Cells at positions no declared field binds are surplus, keyed ``_c<position>``.  A line that does
    not parse to its end is kept whole as corrupt, without cells.  The line and the header are split
    once per row; fields are then index lookups.
    """
    parsed = is_csv_line(F.col(line_col))
    split = select_once(lines, F.when(parsed, csv_cells(F.col(line_col))).alias("__cells"),
                        F.when(~parsed, F.col(line_col)).alias("__corrupt"),
                        csv_cells(F.col(header_col)).alias("__names"),
                        F.col(source_col).alias("__source"), *[F.col(c) for c in keep])
    positions = []
    for f in schema.fields:
        pos = F.array_position(F.col("__names"), f.name).cast("int")
        positions.append(F.when(pos > 0, pos).otherwise(
            F.raise_error(F.concat(F.lit(f"header has no column {f.name}: "), F.col("__source")))
        ).alias(f"__pos_{f.name}"))
    bound = split.select("__cells", "__corrupt", *positions, *[F.col(c) for c in keep])
    cells = F.col("__cells")
    taken = F.array(*[F.col(f"__pos_{f.name}") - 1 for f in schema.fields])
    indexed = F.transform(cells, lambda c, i: F.struct(i.alias("i"), c.alias("c")))
    rest = F.filter(indexed, lambda e: ~F.array_contains(taken, e["i"]))
    keyed = F.transform(rest, lambda e: F.struct(F.concat(F.lit("_c"), e["i"].cast("string")), e["c"]))
    return bound.select(
        *[empty_as_null(F.try_element_at(cells, F.col(f"__pos_{f.name}"))).alias(f.name) for f in schema.fields],
        F.when(F.size(rest) > 0, F.map_from_entries(keyed)).alias(EXTRA),
        F.col("__corrupt").alias(CORRUPT),
        *[F.col(c) for c in keep])
