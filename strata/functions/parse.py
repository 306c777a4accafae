"""Parsing landed lines into raw text fields, JVM-side.

JSON lines become maps of their members through the variant type, which rejects duplicate keys and
non-objects; numbers keep their text as landed.  CSV lines are split into cells with standard
double-quote quoting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV cell after its comma (the line gets a leading comma, so no match is ever empty): a quoted
# cell with doubled quotes inside, or plain text.  Possessive runs keep the matcher iterative, so
# cells of any length do not deepen the regex engine's stack.
CSV_CELL = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
CSV_LINE = r'^(?:,(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+))++$'


# Spark's JSON readers rewrite numbers (1.50 as 1.5, 1e3 as 1000.0), so numbers are read as strings that begin
# with this character of the private use area.
NUMBER_MARK = "\ue000"
# Text up to the next number outside of strings, and that number.  A match begins where the last one ended.
JSON_NUMBER = (r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)'
               r'(-?+(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=[\s,}\]]|$)')


def parse_json(text: Column) -> Column:
    """A variant of one JSON object, NULL for any other text; read it with the functions below.

    The parser stops after the first value, so the text is read as the first member of a list that a word
    ends: text left over after the object then breaks the list.
    """
    marked = F.regexp_replace(text, F.lit(JSON_NUMBER), F.lit(f'$1"{NUMBER_MARK}$2"'))
    return F.try_parse_json(F.concat(F.lit("["), marked, F.lit(',"end"]')))


def _is_object(parsed: Column) -> Column:
    return F.try_variant_get(parsed, "$[1]", "string") == "end"


def _numbers_restored(json: Column) -> Column:
    return F.regexp_replace(json, f'"{NUMBER_MARK}([^"]*)"', "$1")


def json_members(parsed: Column) -> Column:
    """map<string,string> of an object's members: strings by their content, others by their JSON text, null as NULL."""
    members = F.try_variant_get(parsed, "$[0]", "map<string,string>")
    plain = F.transform_values(members, lambda k, v: F.replace(_numbers_restored(v), F.lit(NUMBER_MARK), F.lit("")))
    return F.when(_is_object(parsed), plain)


def json_texts(parsed: Column, declared: list[str]) -> Column:
    """map<string,string> of the JSON texts of an object's members, except the ``declared`` ones and JSON nulls.

    Strings keep their quotes and numbers their digits.  White space between tokens goes.
    """
    members = F.try_variant_get(parsed, "$[0]", "map<string,variant>")
    names = F.array(*map(F.lit, declared)).cast("array<string>")
    others = F.map_filter(members, lambda k, v: ~F.array_contains(names, k) & ~F.is_variant_null(v))
    return F.when(_is_object(parsed), F.transform_values(others, lambda k, v: _numbers_restored(F.to_json(v))))


def unquote(cell: Column) -> Column:
    """Remove the enclosing quotes of a quoted CSV cell and undouble its inner quotes."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


def is_csv_line(line: Column) -> Column:
    """Whether the whole line is cells: no quote is left open or stands inside an unquoted cell."""
    return F.concat(F.lit(","), line).rlike(CSV_LINE)


def csv_cells(line: Column) -> Column:
    """array<string> of the cells of one CSV line, unquoted; empty cells are empty strings."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_CELL), 1), unquote)
