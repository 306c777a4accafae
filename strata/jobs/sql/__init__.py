"""Reference SQL (DuckDB dialect) stating what some record-table reports return.

Each ``.sql`` file beside this module computes one report over the source tables registered as
views under their own names.  ``{typed_orders}`` and ``{typed_customers}`` expand to the shared
typing steps.  The statements are used by the tests to cross-check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

# Report name -> file of the statement computing it.
STATEMENTS = {
    "expect_or_drop": "bronze_passing_orders.sql",
    "check_not_null": "null_counts_per_order_field.sql",
    "group_max_dedupe": "distinct_customer_details.sql",
    "latest_per_key": "newest_customer_rows.sql",
}


def _fragment(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def statement(name: str) -> str:
    text = (HERE / STATEMENTS[name]).read_text()
    return text.replace("{typed_orders}", _fragment("typed_orders")).replace(
        "{typed_customers}", _fragment("typed_customers"))


def statements() -> dict[str, str]:
    return {name: statement(name) for name in STATEMENTS}
