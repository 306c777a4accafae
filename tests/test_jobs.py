import os
from collections import Counter

import duckdb
import pytest

from strata.jobs import history, quality


def folders(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def normal(value):
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def test_current_dimension_equals_current_state(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    dim = history.customer_current_dimension(spark, folder).drop("since")
    cur = history.scd1_upsert(spark, folder)
    assert Counter(map(tuple, dim.collect())) == Counter(map(tuple, cur.select(*dim.columns).collect()))
    keys = dim.select("customer_id")
    assert keys.count() == keys.distinct().count()


def test_split_labels_every_row_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    split = quality.quarantine_split(spark, folder)
    flags = quality.quarantine_flag(spark, folder)
    assert split.count() == flags.count()
    assert split.where("target = 'quarantine'").count() == flags.where("is_quarantined").count()
