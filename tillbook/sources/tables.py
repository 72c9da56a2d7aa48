"""Input tables, each read from `<data_dir>/<name>.parquet` with an explicit schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.labels import FLAGS

_AMOUNT_TYPE = "decimal(18,6)"

SCHEMAS = {
    "json_orders": {
        "order_id": "bigint",
        "customer_id": "bigint",
        "loaded_at": "timestamp",
        "raw_json": "string",
    },
    "order_updates": {
        "event_id": "bigint",
        "order_id": "bigint",
        "change_type": "string",
        "updated_at": "timestamp",
        "received_at": "timestamp",
        "raw_json": "string",
    },
    "flat_orders": {
        "order_id": "bigint",
        "mes_yyyymm": "string",
        "created_at": "timestamp",
        "customer_id": "bigint",
        "source_name": "string",
        "financial_status": "string",
        "shipping_country_code": "string",
        "shipping_zip": "string",
        "currency": "string",
        "subtotal_price": _AMOUNT_TYPE,
        "total_tax": _AMOUNT_TYPE,
        "units": "int",
    },
    "closed_reports": {
        "order_id": "bigint",
        "order_name": "string",
        "order_month_yyyymm": "string",
        "order_date": "string",
        "shipping_country_code": "string",
        "shipping_state_code": "string",
        "payment_currency": "string",
        "tax_rate": _AMOUNT_TYPE,
        "subtotal_presentment_original": _AMOUNT_TYPE,
        "shipping_presentment_original": _AMOUNT_TYPE,
        "tax_presentment_original": _AMOUNT_TYPE,
        "gross_presentment_original": _AMOUNT_TYPE,
        "net_presentment_original": _AMOUNT_TYPE,
        "shown_gross_presentment": _AMOUNT_TYPE,
        "shown_tax_presentment": _AMOUNT_TYPE,
        "shown_net_presentment": _AMOUNT_TYPE,
        **dict.fromkeys(FLAGS, "int"),
        "tags": "string",
        "payment_gateway_names": "string",
        "order_note": "string",
        "same_month_refund_date": "string",
        "same_month_refund_yyyymm": "string",
        "same_month_refund_amount_presentment": _AMOUNT_TYPE,
    },
    "vat_rates": {
        "shipping_country_code": "string",
        "zip_ini": "bigint",
        "zip_fin": "bigint",
        "standard_rate": "decimal(5,4)",
        "updated_date": "date",
    },
    "vat_rate_changes": {
        "change_id": "bigint",
        "shipping_country_code": "string",
        "zip_ini": "bigint",
        "zip_fin": "bigint",
        "standard_rate": "decimal(12,6)",
        "updated_date": "date",
    },
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in column_types.items())


def table_ddl(name: str) -> str:
    """Return an input table's schema as a DDL string."""
    return to_ddl(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    """Return an input table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(table_ddl(name)).parquet(table_path(data_dir, name))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reports for closed months."""
    return read_table(spark, data_dir, "closed_reports")


def read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the VAT rate table."""
    return read_table(spark, data_dir, "vat_rates")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order documents, repartitioning if needed for parallel parsing."""
    return ensure_parallelism(read_table(spark, data_dir, "json_orders"))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed as a batch, repartitioning if needed for parallel parsing."""
    return ensure_parallelism(read_table(spark, data_dir, "order_updates"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave at least half the cores idle. Larger scans are returned unchanged.

    Documents compress about 10x, so a file that Spark reads in a single task can be expensive to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )
