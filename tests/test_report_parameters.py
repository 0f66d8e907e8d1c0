"""Report operators with their optional parameters, against plain pandas."""

import pytest

from natalis.operators import reports as R
from natalis.plans.layers import StoredLayers


@pytest.fixture(scope="module")
def fact(spark, odd_dir):
    return StoredLayers(spark, odd_dir).fact


@pytest.fixture(scope="module")
def pdf(fact):
    return fact.select("uf", "mes", "peso", "idade_mae").toPandas()


@pytest.mark.parametrize("uf,quarter", [("SP", 1), ("RJ", None), (None, 4), ("XX", 2)])
def test_slices_match_pandas(fact, pdf, uf, quarter):
    part = pdf
    if uf is not None:
        part = part[part["uf"] == uf]
    if quarter is not None:
        part = part[part["mes"].between(3 * quarter - 2, 3 * quarter)]
    kpis = R.slice_kpis(fact, uf, quarter).first()
    assert kpis["total_nascimentos"] == len(part)
    assert kpis["total_estados"] == part["uf"].dropna().nunique()
    assert kpis["baixo_peso"] == (None if part.empty else int((part["peso"] < 2500).sum()))
    months = {r["mes"]: r["nascimentos"] for r in R.slice_by_month(fact, uf, quarter).collect()}
    assert sum(months.values()) == len(part)
    if quarter is not None:
        assert None not in months


def test_top_states_breaks_ties_by_state(fact, pdf):
    got = [(r["uf"], r["nascimentos"]) for r in R.slice_top_states(fact, k=5).collect()]
    counts = pdf.groupby("uf", dropna=False).size().reset_index(name="n")
    counts["key"] = counts["uf"].fillna("￿")
    want = counts.sort_values(["n", "key"], ascending=[False, True]).head(5)
    assert got == [(None if pd_isna(u) else u, n) for u, n in zip(want["uf"], want["n"])]


def pd_isna(v):
    return v is None or v != v


def test_state_risk_map_top_k_keeps_highest_rates(fact):
    full = R.state_risk_map(fact).collect()
    top = R.state_risk_map(fact, k=3).collect()
    rate = {r["uf"]: r["nascimentos_baixo_peso"] / r["total_nascimentos"] for r in full}
    assert len(top) == 3
    cut = min(rate[r["uf"]] for r in top)
    assert all(rate[u] <= cut for u in rate if u not in {r["uf"] for r in top})


def test_invalid_quarter_is_rejected(fact):
    with pytest.raises(ValueError):
        R.slice_kpis(fact, quarter=5)
