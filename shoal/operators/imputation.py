"""Estimating the tonnes of combined rows that carry a value but no quantity.

A row's missing tonnes are its value divided by a reference price: the
volume-weighted price (total USD over total tonnes) of trusted rows that have
both, taken at the most specific level that has such rows:

    1. same commodity code, flow and year
    2. same commodity code and year
    3. same commodity name and year
    4. same species group, flow and year
    5. same flow and year

Each level is one grouped aggregate joined back on its keys, so the work is
a handful of shuffles whatever the data size. The combined rows feed all levels,
so the columns in use are stored once in the shared folder. A row with no reference price
at any level keeps NULL tonnes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.functions import ratio, trusted
from shoal.schemas import NATURAL_KEY
from shoal.session import stored_once

LEVELS: Sequence[tuple[str, Sequence[str]]] = (
    ("code_flow_year", ("commodity_fao_code", "trade_flow_code", "trade_year")),
    ("code_year", ("commodity_fao_code", "trade_year")),
    ("name_year", ("commodity_name", "trade_year")),
    ("group_flow_year", ("isscaap_group", "trade_flow_code", "trade_year")),
    ("flow_year", ("trade_flow_code", "trade_year")),
)


def reference_prices(priced: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Weighted price per group of ``keys`` over rows with value and positive tonnes."""
    # NULL keys never match in the join back, so their groups go unused.
    return priced.groupBy(*keys).agg(ratio(F.sum("value_usd"), F.sum("quantity_tonnes")).alias(f"_p_{name}"))


def impute_quantities(combined: DataFrame, levels=LEVELS) -> DataFrame:
    """Rows lacking tonnes, with imputed_tonnes, the reference price used and its level.

    Columns: the natural key, commodity_name, isscaap_group, data_quality_flag,
    value_usd, reference_price, imputed_tonnes, method.
    """
    used = [*NATURAL_KEY, "commodity_name", "isscaap_group", "data_quality_flag", "value_usd", "quantity_tonnes"]
    combined = stored_once(combined.select(*used), "imputation")
    priced = combined.filter(trusted() & (F.col("quantity_tonnes") > 0))
    missing = combined.filter(F.col("quantity_tonnes").isNull())
    out = missing
    for name, keys in levels:
        prices = reference_prices(priced, keys, name)
        out = out.join(prices, on=list(keys), how="left")
    price = F.coalesce(*[F.col(f"_p_{name}") for name, _ in levels])
    method = F.coalesce(*[F.when(F.col(f"_p_{name}").isNotNull(), F.lit(name)) for name, _ in levels])
    return out.select(
        "trade_flow_code",
        "country_un_code",
        "commodity_fao_code",
        "trade_year",
        "commodity_name",
        "isscaap_group",
        "data_quality_flag",
        "value_usd",
        price.alias("reference_price"),
        ratio(F.col("value_usd"), price).alias("imputed_tonnes"),
        method.alias("method"),
    )
