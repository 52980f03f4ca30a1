"""Partner trade, growth and repairs against plain Python over whole small tables."""

import math
import os
import re
from collections import Counter, defaultdict

import pytest

from shoal import jobs
from shoal.schemas import NULL_TOKENS
from shoal.sources.files import source_path
from tests.helpers import rows_close, sorted_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def source(spark, folder, name):
    clean = lambda row: {k: None if v in NULL_TOKENS else v for k, v in row.asDict().items()}
    return [clean(r) for r in spark.read.parquet(source_path(folder, name)).collect()]


def staged(rows):
    """Rows that staging keeps, with the year and the value as numbers."""
    for row in rows:
        if row["STATUS"] not in (None, "N") and row["VALUE"] is not None and float(row["VALUE"]) > 0:
            yield {**row, "year": None if row["PERIOD"] is None else int(row["PERIOD"]), "value": float(row["VALUE"])}


def padded(code):
    return code.zfill(3) if code and re.fullmatch("[0-9]{1,2}", code) else code


def same(found, expected):
    return rows_close(sorted_rows(rounded(found.collect())), sorted_rows(rounded(expected)))


def rounded(rows):
    """Sums in another order differ in their last digits, which would sort rows differently."""
    return [tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in rows]


@pytest.fixture(scope="module")
def partner_values(spark, folder):
    return [r for r in staged(source(spark, folder, "partner_value")) if r["STATUS"] in ("A", "E")]


def test_partner_flows(spark, folder, partner_values):
    key = lambda r: (r["TRADE_FLOW_CODE"], r["COUNTRY_UN_CODE"], r["PARTNER_UN_CODE"], r["COMMODITY_FAO_CODE"], r["year"])
    tonnes = defaultdict(list)
    for row in staged(source(spark, folder, "partner_quantity")):
        tonnes[key(row)].append(row["value"])
    names = {r["UN_Code"]: r["Name_En"] for r in source(spark, folder, "country_groups")}
    sums = {}
    for row in partner_values:
        if row["TRADE_FLOW_CODE"] == "E":
            own = sums.setdefault((row["COUNTRY_UN_CODE"], row["PARTNER_UN_CODE"], row["year"]), [0.0, None])
            for quantity in (None not in key(row) and tonnes.get(key(row))) or [None]:
                own[0] += row["value"] * 1000
                own[1] = own[1] if quantity is None else (own[1] or 0) + quantity
    expected = [(c, names.get(c), p, names.get(p), y, v, q) for (c, p, y), (v, q) in sums.items()]
    assert expected and same(jobs.partner_flows(spark, folder), expected)


@pytest.fixture(scope="module")
def mirrored(partner_values):
    sides = defaultdict(lambda: [None, None])
    for row in partner_values:
        if row["TRADE_FLOW_CODE"] in ("E", "I") and row["PARTNER_UN_CODE"] and row["year"] is not None:
            buys = row["TRADE_FLOW_CODE"] == "I"
            pair = [padded(row["COUNTRY_UN_CODE"]), padded(row["PARTNER_UN_CODE"])][:: -1 if buys else 1]
            own = sides[(*pair, row["COMMODITY_FAO_CODE"], row["year"])]
            own[buys] = (own[buys] or 0) + row["value"] * 1000
    return sides


def who(e, m):
    return "both" if e and m else "exporter" if e else "importer"


def test_mirror_trade_gaps(spark, folder, mirrored):
    expected = [(*k, e, m, m - e if e and m else None, who(e, m)) for k, (e, m) in mirrored.items()]
    assert same(jobs.mirror_trade_gaps(spark, folder), expected)


def test_reconciled_trade_matrix(spark, folder, mirrored):
    both = {k: (e, m) for k, (e, m) in mirrored.items() if e and m}
    ratios = sorted(m / e for e, m in both.values())
    freight = ratios[math.ceil(len(ratios) / 2) - 1]
    misses = defaultdict(list)
    for (seller, buyer, *_), (e, m) in both.items():
        for code in {seller, buyer}:
            misses[code].append(abs(math.log(m / freight / e)))
    error = {code: sum(m) / len(m) for code, m in misses.items()}
    expected = []
    for k, (e, m) in mirrored.items():
        f = m and m / freight
        if e and m:
            a, b = error[k[1]], error[k[0]]
            figure = (e * a + f * b) / (a + b) if a + b else (e + f) / 2
        expected.append((*k, figure if e and m else e or f, who(e, m)))
    assert same(jobs.reconciled_trade_matrix(spark, folder), expected)


def test_import_dependence(spark, folder, partner_values):
    groups = {r["Code"]: r["ISSCAAP_Group"] for r in source(spark, folder, "commodity_codes")}
    supplied = defaultdict(Counter)
    for row in partner_values:
        if row["TRADE_FLOW_CODE"] == "I" and row["year"] is not None:
            key = padded(row["COUNTRY_UN_CODE"]), groups.get(row["COMMODITY_FAO_CODE"]), row["year"]
            supplied[key][padded(row["PARTNER_UN_CODE"])] += row["value"] * 1000
    expected = []
    for key, values in supplied.items():
        total, known = sum(values.values()), {p: v for p, v in values.items() if p}
        top = min(known, key=lambda p: (-known[p], p), default=None)
        shares = [v / total for v in known.values()]
        expected.append((*key, total, len(known), top, top and known[top] / total, top and sum(s * s for s in shares)))
    assert any(not r[4] for r in expected) and same(jobs.import_dependence(spark, folder), expected)


@pytest.fixture(scope="module")
def combined(spark, folder):
    return [r.asDict() for r in jobs.build_trade_combined(spark, folder).collect()]


def exports(combined, *needed, flags=("A", "E")):
    return [r for r in combined if r["trade_flow_code"] == "E" and r["data_quality_flag"] in flags and all(r[n] is not None for n in needed)]


def test_export_growth_drivers(spark, folder, combined):
    sums = defaultdict(lambda: [0.0, 0.0])
    for r in exports(combined, "country_name", "trade_year", "quantity_tonnes"):
        own = sums[r["country_name"], r["trade_year"], r["commodity_fao_code"]]
        own[0] += r["value_usd"]
        own[1] += r["quantity_tonnes"]
    years = defaultdict(dict)
    for (country, year, code), vq in sums.items():
        years[country, year][code] = vq
    expected = {}
    for (country, year), now in years.items():
        if before := years.get((country, year - 1)):
            price = volume = 0.0
            for code in now.keys() & before.keys():
                (v0, q0), (v1, q1) = before[code], now[code]
                price += (v1 / q1 - v0 / q0) * (q0 + q1) / 2
                volume += (q1 - q0) * (v0 / q0 + v1 / q1) / 2
            new = sum(v for c, (v, _) in now.items() if c not in before)
            dropped = -sum(v for c, (v, _) in before.items() if c not in now)
            expected[country, year] = (sum(v for v, _ in now.values()) - sum(v for v, _ in before.values()), price, volume, new, dropped)
    found = {(r.country_name, r.trade_year): tuple(r)[2:] for r in jobs.export_growth_drivers(spark, folder).collect()}
    assert expected and found.keys() == expected.keys()
    for key, parts in found.items():
        assert all(math.isclose(a, b, rel_tol=1e-6, abs_tol=1) for a, b in zip(parts, expected[key]))
        assert math.isclose(parts[0], sum(parts[1:]), rel_tol=1e-6, abs_tol=1)


def test_export_specialisation(spark, folder, combined):
    rows = exports(combined, "commodity_name", "trade_year")
    sums = [Counter() for _ in range(4)]
    for r in rows:
        keys = (r["country_name"], r["commodity_name"], r["trade_year"]), (r["country_name"], r["trade_year"]), (r["commodity_name"], r["trade_year"]), r["trade_year"]
        for total, key in zip(sums, keys):
            total[key] += r["value_usd"]
    own, country, world, years = sums
    expected = []
    for (c, n, y), v in own.items():
        if c is not None:
            a, b = v / country[c, y], world[n, y] / years[y]
            expected.append((c, n, y, v, a, b, a / b))
    assert same(jobs.export_specialisation(spark, folder), expected)


def test_exports_by_flag_choice(spark, folder, combined):
    expected = []
    for flags in (("A",), ("A", "E"), ("A", "E", "X")):
        totals = Counter()
        for r in exports(combined, "country_name", "trade_year", flags=flags):
            totals[r["trade_year"], r["country_name"]] += r["value_usd"]
        for (year, country), value in totals.items():
            rank = 1 + sum(y == year and v > value for (y, _), v in totals.items())
            expected.append((",".join(flags), year, country, value, rank))
    assert same(jobs.exports_by_flag_choice(spark, folder), expected)
