"""Where traded goods came from, traced back through the countries that resold them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.operators.joins import commodity_lookup
from shoal.operators.marts import filter_trusted_flags
from shoal.operators.partners import PARTNER, padded_partners

ORIGIN_SCHEMA = "country_un_code string, origin_un_code string, isscaap_group string, trade_year long, origin_value_usd double, direct_value_usd double"
#: Smaller flows get no row.
LEAST_USD = 1.0


def traced_supply(own: np.ndarray, resold: np.ndarray) -> np.ndarray:
    """Each buyer's supply (rows) by origin (columns); the last column is the unknown origin.

    ``own[b, s]`` is what seller s sold to b of its own goods, ``resold[b, s]`` of
    goods it had bought. Resold goods have the mix of origins of the seller's
    supply, so the mixes solve a system of linear equations.
    """
    size = len(own)
    supply = own.sum(axis=1) + resold.sum(axis=1)
    whole = np.where(supply > 0, supply, 1)[:, None]
    traceless = np.append(supply == 0, True)
    ends = own / whole
    ends[:, size] += (resold[:, traceless] / whole).sum(axis=1)
    passed = np.where(traceless[:size], 0, resold[:, :size]) / whole
    # A trail that reaches no end runs in circles for ever: its origin is unknown.
    ending = ends.sum(axis=1) > 0
    while (more := ~ending & (passed[:, ending].sum(axis=1) > 0)).any():
        ending |= more
    circling = ~ending & (supply > 0)
    passed[circling], ends[circling, size] = 0, 1
    return np.linalg.solve(np.eye(size) - passed, ends) * supply[:, None]


def import_origins(value: DataFrame, commodities: DataFrame) -> DataFrame:
    """Each country's supply of a species group by country of origin, per year.

    ``value`` holds staged rows with a partner; trusted rows of flow E (own goods)
    and R (goods bought abroad) count. ``direct_value_usd`` is what the origin
    sold to the buyer itself. The origin is NULL where the trail is lost.

    Flows are summed by pair of countries first, so a task gets one row for each
    pair at most, whatever the size of the facts.
    """
    sales = padded_partners(filter_trusted_flags(value)).filter(F.col("trade_flow_code").isin("E", "R") & F.col(PARTNER).isNotNull() & F.col("trade_year").isNotNull())
    groups = commodity_lookup(commodities).select(F.col("_fao_code").alias("commodity_fao_code"), "isscaap_group")
    usd = lambda flow: F.sum(F.when(F.col("trade_flow_code") == flow, F.col("value_usd")).otherwise(0.0))
    pairs = sales.join(groups, "commodity_fao_code", "left").groupBy("isscaap_group", "trade_year", "country_un_code", PARTNER).agg(usd("E").alias("own"), usd("R").alias("resold"))

    def traced(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        sellers, buyers = rows.column("country_un_code").to_pylist(), rows.column(PARTNER).to_pylist()
        names = sorted({*buyers, *sellers} - {None})
        place = {name: i for i, name in enumerate([*names, None])}
        at = [place[b] for b in buyers], [place[s] for s in sellers]
        own, resold = np.zeros((2, len(names), len(names) + 1))
        own[at], resold[at] = rows.column("own").to_numpy(), rows.column("resold").to_numpy()
        found = traced_supply(own, resold)
        own[:, -1] = 0  # an unknown seller isn't an origin that sold something itself
        buyer, origin = np.nonzero(found >= LEAST_USD)
        group, year = (k.as_py() for k in key)
        columns = [[names[b] for b in buyer], [[*names, None][o] for o in origin], [group] * len(buyer), [year] * len(buyer), found[buyer, origin], own[buyer, origin]]
        kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.float64(), pa.float64()]
        labels = ["country_un_code", "origin_un_code", "isscaap_group", "trade_year", "origin_value_usd", "direct_value_usd"]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=labels)

    return pairs.groupBy("isscaap_group", "trade_year").applyInArrow(traced, ORIGIN_SCHEMA)
