import pytest
from pyspark.sql import functions as F

from strata.operators import expectations as ex

# Rules of the shape the shop uses: drop rules, a bad-row rule, and good-row split rules.
RULES = ex.RuleSet("orders", (
    ex.Rule(ex.DROP, "has_id", "id IS NOT NULL"),
    ex.Rule(ex.QUARANTINE, "bad", "id IS NULL OR amount < 0 OR status NOT IN ('ok', 'done')"),
    ex.Rule(ex.GOOD, "amount_ok", "amount IS NULL OR amount >= 0"),
    ex.Rule(ex.GOOD, "status_ok", "status IN ('ok', 'done')"),
    ex.Rule(ex.WARN, "has_status", "status IS NOT NULL"),
))
ROWS = [("1", 0, "ok"), ("2", -5, "ok"), ("3", 10, None), (None, 3, "done"), ("5", None, "nope")]


@pytest.fixture()
def df(spark):
    return spark.createDataFrame(ROWS, "id string, amount int, status string")


def test_parallel_quarantine_is_independent_of_drop_rules(df):
    bronze = {r.id for r in ex.expect_or_drop(df, RULES).collect()}
    bad = {r.id for r in ex.quarantine_rows(df, RULES).collect()}
    assert bronze == {"1", "2", "3", "5"}
    assert bad == {"2", None, "5"}  # a NULL status alone does not quarantine


def test_split_is_exclusive_and_null_counts_as_failure(df):
    valid, bad = ex.split_quarantine(df, RULES)
    assert {r.id for r in valid.collect()} == {"1", None}
    assert {r.id for r in bad.collect()} == {"2", "3", "5"}
    assert valid.count() + bad.count() == df.count()
    assert "is_quarantined" not in valid.columns


def test_rules_are_combined_as_columns_not_text(spark):
    rules = ex.RuleSet("c", (ex.Rule(ex.GOOD, "email", "email IS NULL OR email LIKE '%@%'"),
                            ex.Rule(ex.GOOD, "age", "age >= 0")))
    df = spark.createDataFrame([("a@b", -1)], "email string, age int")
    assert ex.split_quarantine(df, rules)[1].count() == 1


def test_metrics_count_each_rule_over_all_rows(df):
    m = {r.rule_name: (r.passed, r.failed) for r in ex.rule_metrics(df, RULES).collect()}
    assert m["has_id"] == (4, 1)
    assert m["bad"] == (2, 3)
    assert m["status_ok"] == (3, 2)
    assert m["has_status"] == (4, 1)


def test_fail_rule_aborts_even_when_a_drop_rule_would_remove_the_row(df):
    rules = RULES.with_rule(ex.Rule(ex.FAIL, "id_present", "id IS NOT NULL"))
    with pytest.raises(Exception, match="rule id_present violated"):
        ex.expect_or_drop(ex.expect_fail(df, rules), rules).collect()
