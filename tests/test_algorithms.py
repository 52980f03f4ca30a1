"""Exact quantiles, name families, imputation and clustering against brute force."""

import math
import random

import pytest

from shoal.operators.families import commodity_name_families


def brute_quantile(values, p):
    values = sorted(values)
    k = math.ceil(round(p * len(values), 9))
    return values[k - 1]


def test_name_families_link_transitively(spark):
    # Invented codes: C1-C2 share an English name (case and spaces differ),
    # C2-C3 share a French name, C4 is alone, C5 has no names.
    codes = spark.createDataFrame(
        [
            ("C1", "Cod fillets, frozen", "Morue A"),
            ("C2", " cod fillets, FROZEN ", "Morue B"),
            ("C3", "Other", "Morue B"),
            ("C4", "Hake", "Merlu"),
            ("C5", None, None),
            ("C6", "Other ", "x"),
        ],
        "Code string, Name_En string, Name_Fr string",
    )
    got = {r.Code: (r.family_id, r.family_size) for r in commodity_name_families(codes).collect()}
    assert got == {
        "C1": ("C1", 4),
        "C2": ("C1", 4),
        "C3": ("C1", 4),
        "C6": ("C1", 4),
        "C4": ("C4", 1),
        "C5": ("C5", 1),
    }


def test_long_chain_converges(spark):
    # A path C00-C01-...-C29 through alternating English and French names.
    rows = []
    for i in range(30):
        rows.append((f"C{i:02d}", f"en{i // 2}", f"fr{(i + 1) // 2}"))
    codes = spark.createDataFrame(rows, "Code string, Name_En string, Name_Fr string")
    got = {r.family_id for r in commodity_name_families(codes).collect()}
    assert got == {"C00"}


def _combined_rows(spark, rows):
    from shoal.schemas import COMBINED_SCHEMA

    full = []
    for flow, code, year, flag, usd, tonnes in rows:
        full.append((flow, "001", code, year, flag, "Official", usd / 1000, usd, tonnes,
                     None if tonnes is None else usd / tonnes, "X", "XXX",
                     {"E": "Export", "I": "Import"}[flow], f"name {code}", "1"))
    return spark.createDataFrame(full, COMBINED_SCHEMA)


def test_imputation_recovers_held_out_tonnes(spark):
    from shoal.operators.imputation import impute_quantities

    rnd = random.Random(5)
    rows, held = [], {}
    price = {("P1", 2020): 5000.0, ("P2", 2020): 800.0, ("P1", 2021): 6000.0}
    for (code, year), p in price.items():
        for i in range(20):
            tonnes = float(rnd.randint(1, 100))
            if i % 5 == 0:
                held[(code, year, tonnes * p)] = tonnes
                rows.append(("E", code, year, "A", tonnes * p, None))
            else:
                rows.append(("E", code, year, "A", tonnes * p, tonnes))
    out = impute_quantities(_combined_rows(spark, rows)).collect()
    assert len(out) == len(held)
    for r in out:
        assert r.method == "code_flow_year"
        assert r.imputed_tonnes == pytest.approx(held[(r.commodity_fao_code, r.trade_year, r.value_usd)])


def test_imputation_falls_back_to_coarser_levels(spark):
    from shoal.operators.imputation import impute_quantities

    rows = [("E", "P1", 2020, "A", 1000.0, 1.0), ("I", "P1", 2020, "A", 500.0, None), ("E", "Q9", 1999, "A", 5.0, None)]
    got = {(r.trade_flow_code, r.commodity_fao_code): (r.method, r.imputed_tonnes) for r in
           impute_quantities(_combined_rows(spark, rows)).collect()}
    assert got[("I", "P1")] == ("code_year", 0.5)
    assert got[("E", "Q9")] == (None, None)


def test_clusters_separate_distinct_mixes(spark):
    from shoal.operators.clusters import country_export_clusters
    from shoal.schemas import COMBINED_SCHEMA

    rows = []
    for c in range(12):
        code = f"{c:03d}"
        group_a, group_b = ("10", "20") if c < 6 else ("30", "40")
        for grp, usd in ((group_a, 900.0), (group_b, 100.0)):
            rows.append(("E", code, f"K{grp}", 2020, "A", "Official", usd / 1000, usd, 1.0, usd,
                         f"Country {c}", None, "Export", f"name {grp}", grp))
    combined = spark.createDataFrame(rows, COMBINED_SCHEMA)
    out = {r.country_un_code: r for r in country_export_clusters(combined, k=2).collect()}
    first = {out[f"{c:03d}"].cluster for c in range(6)}
    second = {out[f"{c:03d}"].cluster for c in range(6, 12)}
    assert len(first) == 1 and len(second) == 1 and first != second
    assert out["000"].leading_group == "10"
    assert out["000"].leading_group_share == pytest.approx(0.9)
