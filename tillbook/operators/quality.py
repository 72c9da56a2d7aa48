"""Data quality checks for stored documents, and reconciliation against the flat export."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from tillbook.operators.sizes import prepare_lookup_side
from tillbook.operators.versions import (
    current_orders,
    find_duplicate_keys,
    flag_possible_duplicates,
)
from tillbook.sources.documents import parse_orders

# Maps each missing-value defect to the parsed field that is checked for null.
_MISSING_FIELD_CHECKS = {
    "no_order_time": "order_at",
    "no_currency": "payment_currency",
    "no_country": "shipping_country_code",
    "no_subtotal": "subtotal",
}
_MALFORMED_FLAGS = ("unreadable_number", "not_a_list", "undated_refund")
DEFECTS = ("unusable", "repeated_order", *_MISSING_FIELD_CHECKS, *_MALFORMED_FLAGS)

# Parsed fields required by `parse_errors`.
PARSE_ERROR_FIELDS = ("usable", "order_at", *_MALFORMED_FLAGS, "inner_not_a_list")


def _matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def find_defects(documents: DataFrame) -> DataFrame:
    """Return one row for each defect (see `DEFECTS`) found in each stored document."""
    is_usable = col("usable")
    conditions = {
        "unusable": ~is_usable,
        **{
            defect: is_usable & col(field).isNull()
            for defect, field in _MISSING_FIELD_CHECKS.items()
        },
        **{defect: col(defect) for defect in _MALFORMED_FLAGS},
    }
    parsed = parse_orders(
        documents, "usable", *_MISSING_FIELD_CHECKS.values(), *_MALFORMED_FLAGS
    )
    defects = parsed.select(
        "order_id",
        "loaded_at",
        explode(_matching_condition_names(conditions)).alias("defect"),
    )
    duplicate_ids = prepare_lookup_side(find_duplicate_keys(documents, ["order_id"]))
    duplicates = documents.select("order_id", "loaded_at").join(
        duplicate_ids, "order_id", "left_semi"
    )
    return defects.unionByName(duplicates.withColumn("defect", lit("repeated_order")))


def count_defects(findings: DataFrame, total_documents: int) -> DataFrame:
    """Count documents per defect, including defects with a count of zero."""
    counts = findings.agg(
        *(count_if(col("defect") == defect).alias(defect) for defect in DEFECTS)
    )
    per_defect = counts.unpivot([], list(DEFECTS), "defect", "documents")
    return per_defect.withColumn("total_documents", lit(total_documents).cast("bigint"))


def parse_errors() -> Column:
    """Return an array of parse error names for an order parsed with `PARSE_ERROR_FIELDS`."""
    conditions = {
        "unusable": ~col("usable"),
        "no_order_time": col("usable") & col("order_at").isNull(),
        **{flag: col(flag) for flag in (*_MALFORMED_FLAGS, "inner_not_a_list")},
    }
    return _matching_condition_names(conditions)


def find_duplicate_orders(documents: DataFrame) -> DataFrame:
    """Find orders stored more than once and summarize how their copies differ.

    Only the JSON payloads of likely duplicates are shuffled, and each distinct payload is parsed once.
    """
    payloads = (
        flag_possible_duplicates(documents)
        .filter("may_match")
        .groupBy("order_id", "raw_json")
        .agg(
            count("*").alias("copies"),
            F.min("loaded_at").alias("first"),
            F.max("loaded_at").alias("last"),
        )
    )
    is_usable = col("usable")
    refund_count = when(is_usable, col("refund_count"))
    return (
        parse_orders(payloads, "usable", "refund_count", "gross")
        .groupBy("order_id")
        .agg(
            F.sum("copies").alias("copies"),
            count("raw_json").alias("distinct_texts"),
            F.min("first").alias("first_loaded_at"),
            F.max("last").alias("last_loaded_at"),
            F.min(refund_count).alias("fewest_refunds"),
            F.max(refund_count).alias("most_refunds"),
            max_by("gross", when(is_usable, struct("last", "raw_json"))).alias(
                "current_gross"
            ),
        )
        .filter("copies > 1")
    )


def reconcile_flat_orders(documents: DataFrame, flat_orders: DataFrame) -> DataFrame:
    """Reconcile the flat export with the current documents, returning one row per order and discrepancy.

    An order's flat rows all match the document's value if and only if their minimum and maximum do, so
    both sides of the join have one row per order. Values are wrapped in structs so nulls aren't skipped.
    """
    # Maps each finding to the parsed field and flat export column to compare.
    col_pairs = {
        "month": ("order_month", "mes_yyyymm"),
        "currency": ("payment_currency", "currency"),
        "subtotal": ("subtotal", "subtotal_price"),
        "tax": ("tax", "total_tax"),
    }
    orders = current_orders(documents, *(field for field, _ in col_pairs.values()))
    flat_summary = flat_orders.groupBy("order_id").agg(
        count("*").alias("flat_rows"),
        *(
            array(F.min(struct(name)), F.max(struct(name)))[name].alias(name)
            for _, name in col_pairs.values()
        ),
    )
    joined = orders.withColumn("has_document", lit(True)).join(
        flat_summary, "order_id", "full"
    )

    def has_mismatch(field: str, min_max_col: str) -> Column:
        return exists(min_max_col, lambda value: ~value.eqNullSafe(col(field)))

    conditions = {
        "only_document": col("flat_rows").isNull(),
        "only_flat": col("has_document").isNull(),
        "repeated_flat": col("flat_rows") > 1,
        **{
            finding: col("has_document") & has_mismatch(*pair)
            for finding, pair in col_pairs.items()
        },
    }
    return joined.select(
        "order_id",
        explode(_matching_condition_names(conditions)).alias("finding"),
        coalesce("flat_rows", lit(0)).alias("flat_rows"),
        col("order_month").alias("document_month"),
    )
