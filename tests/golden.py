"""A small hand-made trade dataset whose results were worked out by hand.

All rows are invented for the tests. Each value line below is one value row
and, unless its quantity is None, one quantity row on the same key.
"""

from __future__ import annotations

COUNTRIES = [
    # UN_Code, Name_En, ISO2_Code, ISO3_Code, Continent_Group
    ("578", "Norway", "NO", "NOR", "Europe"),
    ("152", "Chile", "CL", "CHL", "Americas"),
    ("356", "India", "IN", "IND", "Asia"),
    ("516", "Namibia", "NA", "NAM", "Africa"),
    ("036", "Australia", "AU", "AUS", "Oceania"),
]

COMMODITIES = [
    # Code, Name_En, Name_Fr, ISSCAAP_Group
    ("S1", "Salmon, fresh", "Saumon, frais", "23"),
    ("S2", "Salmon, fresh", "Saumon, frais", "23"),
    ("P1", "Shrimps, frozen", "Crevettes, congelées", "45"),
    ("T1", "Tuna, canned", "Thon, en conserve", "36"),
]

# flow, country, commodity, year, value status, value, quantity status, quantity
FACTS = [
    ("E", "578", "S1", "2010", "A", "100", "A", "20"),
    ("E", "578", "S2", "2010", "E", "300", "A", "30"),
    ("E", "152", "S1", "2010", "A", "100", None, None),
    ("E", "578", "S1", "2022", "A", "600", "X", "50"),
    ("E", "152", "S1", "2022", "A", "400", "E", "50"),
    ("E", "356", "P1", "2022", "A", "900", "A", "100"),
    ("E", "999", "P1", "2022", "A", "100", "A", "25"),
    ("I", "036", "P1", "2020", "A", "2.5", "A", "0.5"),
    ("R", "516", "T1", "1999", "A", "10", "A", "0"),
    ("E", "356", "T1", "2022", "X", "70", "A", "7"),
    ("E", "356", "Z9", "2022", "A", "5", "N", "0.2"),
    ("P", "578", "T1", "2022", "A", "8", None, None),
    ("E", "578", "P1", "2022", "N", "0.3", "A", "1"),
    ("E", "152", "P1", "2022", None, "50", None, None),
    ("E", "516", "P1", "2022", "A", None, None, None),
    ("E", "036", "P1", "2022", "A", "0", None, None),
    ("E", "036", "T1", "2022", "A", "-4", None, None),
]

FACT_SCHEMA = (
    "TRADE_FLOW_CODE string, COUNTRY_UN_CODE string, COMMODITY_FAO_CODE string, MEASURE string, "
    "PERIOD string, STATUS string, VALUE string"
)


#: Series with worked trends: a price that doubles for five years, a jump, an outlier, a repeated row.
SERIES = [
    ("E", "578", "S1", "2000", "A", "1", "A", "1"),
    ("E", "578", "S1", "2001", "A", "2", "A", "1"),
    ("E", "578", "S1", "2002", "A", "4", "A", "1"),
    ("E", "578", "S1", "2003", "A", "8", "A", "1"),
    ("E", "578", "S1", "2004", "A", "16", "A", "1"),
    ("E", "578", "P1", "2020", "A", "1048576", None, None),
    ("E", "152", "S1", "2010", "A", "10", None, None),
    ("E", "152", "S1", "2011", "A", "100", None, None),
    *[("E", country, "T1", "2015", "A", "1", "A", "100") for country in ("578", "152", "356", "516")],
    ("E", "036", "T1", "2015", "A", "10", "A", "100"),
    ("I", "036", "P1", "2012", "A", "5", None, None),
    ("I", "036", "P1", "2012", "A", "5", None, None),
]


def value_rows(facts=FACTS):
    return [(f, c, k, "V_USD_1000", y, s, v) for f, c, k, y, s, v, _, _ in facts]


def quantity_rows(facts=FACTS):
    return [(f, c, k, "Q_TPW", y, qs, q) for f, c, k, y, _, _, qs, q in facts if q is not None]


def write_sources(spark, folder: str, facts=FACTS) -> str:
    """Write the four source tables as Parquet into ``folder``; returns it."""
    spark.createDataFrame(value_rows(facts), FACT_SCHEMA).coalesce(1).write.parquet(f"{folder}/trade_value.parquet")
    spark.createDataFrame(quantity_rows(facts), FACT_SCHEMA).coalesce(1).write.parquet(f"{folder}/trade_quantity.parquet")
    spark.createDataFrame(
        COMMODITIES, "Code string, Name_En string, Name_Fr string, ISSCAAP_Group string"
    ).coalesce(1).write.parquet(f"{folder}/commodity_codes.parquet")
    spark.createDataFrame(
        COUNTRIES, "UN_Code string, Name_En string, ISO2_Code string, ISO3_Code string, Continent_Group string"
    ).coalesce(1).write.parquet(f"{folder}/country_groups.parquet")
    return folder
