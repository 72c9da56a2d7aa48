"""Maintain the VAT rate table: built-in rates, validated loads and upserts."""

from collections.abc import Iterable
from datetime import date
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tillbook.operators import vat_rates
from tillbook.operators.vat_rates import RATE_COLUMNS, RATE_KEY
from tillbook.policy import LAST_POSTCODE, NO_POSTCODE
from tillbook.sources.store import StoredTable
from tillbook.sources.tables import table_ddl
from tillbook.sources.workspace import materialize

# Spain's standard rate by inclusive postcode range. The Canary Islands (35, 38) have their own
# rate, and Ceuta (51) and Melilla (52) have no VAT.
SPANISH_RANGES = (
    (NO_POSTCODE, 34999, "0.21"),
    (35000, 35999, "0.07"),
    (36000, 37999, "0.21"),
    (38000, 38999, "0.07"),
    (39000, 50999, "0.21"),
    (51000, 51999, "0.00"),
    (52000, 52999, "0.00"),
    (53000, LAST_POSTCODE, "0.21"),
)

# Standard rates for the other EU countries, each covering all postcodes.
NATIONAL_RATES = {
    "AT": "0.20",
    "BE": "0.21",
    "BG": "0.20",
    "HR": "0.25",
    "CY": "0.19",
    "CZ": "0.21",
    "DK": "0.25",
    "EE": "0.22",
    "FI": "0.24",
    "FR": "0.20",
    "DE": "0.19",
    "GR": "0.24",
    "HU": "0.27",
    "IE": "0.23",
    "IT": "0.22",
    "LV": "0.21",
    "LT": "0.21",
    "LU": "0.17",
    "MT": "0.18",
    "NL": "0.21",
    "PL": "0.23",
    "PT": "0.23",
    "RO": "0.19",
    "SK": "0.20",
    "SI": "0.22",
    "SE": "0.25",
}


class VatTable:
    """Manage standard VAT rates by country and postcode range.

    `rates` holds the rates, and `refused` holds the rows rejected by the latest load or merge.
    A missing `updated_date` is set to `run_date`, which defaults to the current date.
    """

    def __init__(
        self, spark: SparkSession, location: str, run_date: date | None = None
    ):
        self.spark = spark
        self.run_date = run_date
        self.rates = StoredTable(spark, f"{location}/rates")
        self.refused = StoredTable(spark, f"{location}/refused")

    def read(self) -> DataFrame:
        """Return the stored rates."""
        return self.rates.read()

    def recreate(self) -> None:
        """Recreate the rates table with no rows."""
        self.rates.recreate(StructType.fromDDL(table_ddl("vat_rates")))

    def insert(self, df: DataFrame) -> None:
        """Insert rates atomically, rejecting the whole batch on a constraint violation or duplicate key."""
        if "updated_date" not in df.columns:
            df = df.withColumn("updated_date", lit(None).cast("date"))
        df = df.select(*RATE_COLUMNS)
        if violation := vat_rates.find_violations(self.read().unionByName(df)).first():
            raise ValueError(f"the VAT table refuses {violation.asDict()}")
        self.rates.append(self._as_stored(df))

    def load_built_in(self) -> None:
        """Recreate the table with the built-in rates: Spain's ranges, then the other countries."""
        spanish_rates = [("ES", *rate_range) for rate_range in SPANISH_RANGES]
        national_rates = [
            (code, NO_POSTCODE, LAST_POSTCODE, rate)
            for code, rate in NATIONAL_RATES.items()
        ]
        self.recreate()
        self.insert(self._rows(spanish_rates + national_rates))

    def load(self, changes: DataFrame) -> DataFrame:
        """Overwrite the table from `changes`, and return each input row with its `status` and stored values."""
        validated_df = materialize(vat_rates.with_load_status(changes))
        is_loaded = col("status") == "loaded"
        self.refused.replace(validated_df.filter(~is_loaded))
        self.rates.replace(self._as_stored(validated_df.filter(is_loaded)))
        normalized_columns = vat_rates.normalized_rate_columns(self.run_date)
        return validated_df.withColumns(
            {name: when(is_loaded, value) for name, value in normalized_columns.items()}
        )

    def merge(self, changes: DataFrame) -> DataFrame:
        """Upsert valid changes, and return the updated table with each row's `outcome`."""
        merged_df = materialize(
            vat_rates.upsert_rates(self.read(), changes, self.run_date)
        )
        self.refused.replace(vat_rates.invalid_changes(changes))
        self.rates.replace(merged_df.select(*RATE_COLUMNS))
        return merged_df

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumns(vat_rates.normalized_rate_columns(self.run_date))
            .select(*RATE_COLUMNS)
            .hint("rebalance")
        )

    def _rows(self, rate_ranges: Iterable[tuple[str, int, int, str]]) -> DataFrame:
        *key_columns, rates = zip(*rate_ranges, strict=True)
        columns = [*map(list, key_columns), list(map(Decimal, rates))]
        return self.spark.createDataFrame(
            pa.table(columns, names=[*RATE_KEY, "standard_rate"])
        )
