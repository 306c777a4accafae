import os
from collections import Counter

import pandas as pd
import pytest

from strata import feeds
from strata.jobs import history


def folders(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_version_lifetimes_summarize_the_history(spark, data_dir, sub):
    folder = os.path.join(data_dir, sub)
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    hist = history.scd2_history(spark, folder).select("customer_id", "valid_from", "valid_to").toPandas()
    got = history.customer_version_lifetimes(spark, folder).toPandas().set_index("customer_id")
    assert len(got) == hist["customer_id"].nunique(dropna=False)
    for key, versions in hist.groupby("customer_id", dropna=False):
        row = got.loc[key]
        closed = versions.dropna(subset=["valid_to"])
        assert row.versions == len(versions)
        assert bool(row.current) == bool(versions["valid_to"].isna().any())
        assert row.first_valid_from == versions["valid_from"].min()
        if len(closed):
            secs = (closed["valid_to"] - closed["valid_from"]).dt.total_seconds()
            assert row.longest_closed_seconds == pytest.approx(secs.max())
            assert row.mean_closed_seconds == pytest.approx(secs.mean())
        else:
            assert pd.isna(row.longest_closed_seconds)
