"""Declared schemas of the raw inputs and of the warehouse tables.

Raw tables are read with a declared ``StructType``. Parquet binds columns by
name, so a schema that lists only the columns a job needs is also a
projection that reaches the scan (``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COUNTRY_CODES = struct(("country", S), ("iso_code", S), ("continent", S))

NAME_ALIASES = struct(("alias", S), ("canonical", S), ("domain", S))

ENERGY_CO2 = struct(
    ("_c0", L), ("Country", S), ("Energy_type", S), ("Year", I),
    ("Energy_consumption", D), ("Energy_production", D), ("GDP", D),
    ("Population", D), ("Energy_intensity_per_capita", D),
    ("Energy_intensity_by_GDP", D), ("CO2_emission", D),
)

# Per-source measure columns of the wide energy table: the sources the
# warehouse unpivots, in their output order, with the four wide columns that
# feed consumptionElectricity, productionElectricity, energyPerCapita and
# elecPerCapita. None marks a measure the table lacks (coal has no
# energy-per-capita column); such measures are 0.
WIDE_SOURCES: list[tuple[str, tuple[str, str, str | None, str]]] = [
    ("coal", ("coal_consumption", "coal_electricity", None, "coal_elec_per_capita")),
    ("gas", ("gas_consumption", "gas_electricity", "gas_energy_per_capita", "gas_elec_per_capita")),
    ("hydro", ("hydro_consumption", "hydro_electricity", "hydro_energy_per_capita", "hydro_elec_per_capita")),
    ("nuclear", ("nuclear_consumption", "nuclear_electricity", "nuclear_energy_per_capita", "nuclear_elec_per_capita")),
    ("oil", ("oil_consumption", "oil_electricity", "oil_energy_per_capita", "oil_elec_per_capita")),
    ("other_renewables", ("other_renewable_consumption", "other_renewable_electricity",
                          "other_renewables_energy_per_capita", "other_renewables_elec_per_capita")),
    ("renewables", ("renewables_consumption", "renewables_electricity", "renewables_energy_per_capita",
                    "renewables_elec_per_capita")),
    ("solar", ("solar_consumption", "solar_electricity", "solar_energy_per_capita", "solar_elec_per_capita")),
    ("wind", ("wind_consumption", "wind_electricity", "wind_energy_per_capita", "wind_elec_per_capita")),
]

# The 44 columns the clean wide table keeps, in output order.
CLEAN_WIDE_COLUMNS: list[str] = [
    "country", "year", "population", "carbon_intensity_elec", "electricity_demand",
    "electricity_generation", "energy_per_capita", "greenhouse_gas_emissions",
    "per_capita_electricity",
    "coal_consumption", "coal_electricity", "coal_elec_per_capita",
    "gas_consumption", "gas_electricity", "gas_energy_per_capita", "gas_elec_per_capita",
    "hydro_consumption", "hydro_electricity", "hydro_energy_per_capita", "hydro_elec_per_capita",
    "nuclear_consumption", "nuclear_electricity", "nuclear_energy_per_capita", "nuclear_elec_per_capita",
    "oil_consumption", "oil_electricity", "oil_energy_per_capita", "oil_elec_per_capita",
    "renewables_consumption", "renewables_electricity", "renewables_energy_per_capita",
    "renewables_elec_per_capita",
    "solar_consumption", "solar_electricity", "solar_energy_per_capita", "solar_elec_per_capita",
    "wind_consumption", "wind_electricity", "wind_energy_per_capita", "wind_elec_per_capita",
    "other_renewable_consumption", "other_renewable_electricity",
    "other_renewables_energy_per_capita", "other_renewables_elec_per_capita",
]

_WIDE_TEXT = {"country": S, "iso_code": S, "year": I}

# Columns of the wide energy table that the jobs read; the others are pruned.
ENERGY_WIDE = struct(
    *[(c, _WIDE_TEXT.get(c, D)) for c in
      ["country", "year", "iso_code"] + CLEAN_WIDE_COLUMNS[2:] + ["gdp", "primary_energy_consumption"]]
)

CO2_WIDE = struct(
    ("iso_code", S), ("country", S), ("year", I), ("co2", D), ("co2_per_capita", D),
    ("population", D), ("gdp", D),
)

PLANT_COLUMNS = [
    "country", "country_long", "name", "gppd_idnr", "capacity_mw", "latitude", "longitude",
    "primary_fuel", "other_fuel1", "commissioning_year", "owner", "source", "url",
    "geolocation_source", "year_of_capacity_data", "generation_gwh_2019",
]
PLANTS_RAW = struct(*[(c, S) for c in PLANT_COLUMNS])

ENERGY_DELTAS = struct(
    ("record_id", L), ("file_name", S), ("loaded_at", TS), ("changed_at", TS),
    ("changed_by", S), ("country", S), ("year", I), ("source", S),
    ("consumption", D), ("production", D), ("co2emissions", D),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "country_codes": COUNTRY_CODES,
    "name_aliases": NAME_ALIASES,
    "energy_co2": ENERGY_CO2,
    "energy_wide": ENERGY_WIDE,
    "co2_wide": CO2_WIDE,
    "plants_raw": PLANTS_RAW,
    "energy_deltas": ENERGY_DELTAS,
}

RAW_TABLES = ["country_codes", "name_aliases", "energy_co2", "energy_wide", "co2_wide",
              "plants_raw", "energy_deltas"]

# Warehouse output schemas.
DIM_COUNTRY = struct(("idCountry", I), ("iso_code", S), ("country", S))
DIM_SOURCE = struct(("idSource", I), ("source", S))
DIM_REGION = struct(("idRegion", I), ("region", S))

# The current-state fact kept from the delta feed.
FEED_FACT_COLUMNS = ["country", "year", "source", "consumption", "production", "co2emissions",
                     "changed_at", "record_id"]
