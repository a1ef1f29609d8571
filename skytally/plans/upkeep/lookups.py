"""Deduplicate the carrier and airport lookup tables and upsert new snapshots into them."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when

from skytally.functions.rows import nulls_last_key, explode_projections, zero_if_null
from skytally.operators.lineage import materialize
from skytally.sources.csv_files import AIRPORT_CSV, CARRIER_CSV
from skytally.sources.parquet_table import save_table
from skytally.sources.tables import (
    read_airports,
    read_carriers,
    read_flights,
    read_table,
)
from skytally.sources.workspace import resolve_output_dir


@dataclass(frozen=True)
class LookupTable:
    """A lookup table's code and name columns, and the flight column that references it."""

    table: str
    code: str
    name: str
    flight_column: str

    def one_per_code(self, df: DataFrame) -> DataFrame:
        """Keep the first row per non-null code, ordered by name then other columns, nulls last."""
        value_columns = [
            self.name,
            *(name for name in df.columns if name not in (self.code, self.name)),
        ]
        return (
            df.filter(col(self.code).isNotNull())
            .groupBy(self.code)
            .agg(
                min_by(struct(*value_columns), nulls_last_key(value_columns)).alias(
                    "first"
                )
            )
            .select(self.code, "first.*")
        )


CARRIER_LOOKUP = LookupTable(
    "carriers", code="Code", name="Description", flight_column="UniqueCarrier"
)
AIRPORT_LOOKUP = LookupTable(
    "airports", code="iata", name="airport", flight_column="Origin"
)


def get_carrier_names(carriers: DataFrame) -> DataFrame:
    """Return one ``carrier_name`` per ``UniqueCarrier`` to prevent join fan-out."""
    names = CARRIER_LOOKUP.one_per_code(carriers.select("Code", "Description"))
    return names.toDF("UniqueCarrier", "carrier_name")


def get_airport_names(airports: DataFrame) -> DataFrame:
    """Return one ``airport`` and ``city`` per ``iata`` to prevent join fan-out."""
    return AIRPORT_LOOKUP.one_per_code(airports.select("iata", "airport", "city"))


def upsert_lookup(
    lookup: LookupTable, existing: DataFrame, incoming: DataFrame, path: str
) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, save the result and return the change per code.

    Incoming rows take precedence. Retired codes are kept because old flights still reference them.
    """

    def as_struct(df: DataFrame, alias: str) -> DataFrame:
        record = struct(*existing.columns).alias(alias)
        return lookup.one_per_code(df).select(col(lookup.code).alias("code"), record)

    joined = materialize(
        as_struct(existing, "old").join(as_struct(incoming, "new"), "code", "full")
    )
    old, new = col("old"), col("new")
    current = coalesce(new, old)
    save_table(joined.select(current.alias("current")).select("current.*"), path)

    change = (
        when(old.isNull(), "added")
        .when(new.isNull(), "retired")
        .when(old[lookup.name].eqNullSafe(new[lookup.name]), "unchanged")
        .otherwise("renamed")
    )
    return joined.select(
        lit(lookup.table).alias("lookup"),
        "code",
        change.alias("change"),
        old[lookup.name].alias("previous_name"),
        current[lookup.name].alias("name"),
    )


def refresh_lookups(
    snapshots: dict[LookupTable, tuple[DataFrame, DataFrame]],
    flights: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Merge each lookup's (existing, incoming) pair; return each code's change and flight count."""
    changes = [
        upsert_lookup(lookup, existing, incoming, f"{output_dir}/{lookup.table}")
        for lookup, (existing, incoming) in snapshots.items()
    ]
    code_projections = [
        {"lookup": lookup.table, "code": col(lookup.flight_column)}
        for lookup in snapshots
    ]
    flight_counts = (
        flights.groupBy(*(lookup.flight_column for lookup in snapshots))
        .count()
        .select(explode_projections(*code_projections), "count")
        .groupBy("lookup", "code")
        .agg(F.sum("count").alias("flights"))
    )
    return (
        reduce(DataFrame.unionByName, changes)
        .join(flight_counts, ["lookup", "code"], "left")
        .select(*changes[0].columns, *zero_if_null("flights"))
    )


def run_refresh_lookups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the archived carrier and airport files into the lookups and list the changes."""
    new_carriers = CARRIER_CSV.parse(read_table(spark, data_dir, "carriers_csv"))
    new_airports = AIRPORT_CSV.parse(read_table(spark, data_dir, "airports_csv"))
    snapshots = {
        CARRIER_LOOKUP: (read_carriers(spark, data_dir), new_carriers),
        AIRPORT_LOOKUP: (read_airports(spark, data_dir), new_airports),
    }
    flights = read_flights(spark, data_dir)
    return refresh_lookups(snapshots, flights, resolve_output_dir(spark, output_dir))
