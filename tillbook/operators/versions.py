"""Order deduplication and version resolution across stored documents and change feed events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, struct, when, xxhash64

from tillbook.operators.sizes import prepare_lookup_side, with_may_match
from tillbook.operators.skew import last_per_key, with_next_value
from tillbook.sources.documents import parse_orders
from tillbook.sources.workspace import materialize, materialize_as_parquet

TIE_BREAK_COLUMN = "text_if_tied"

# Session config key for tables with enough duplicates to saturate the `with_may_match` filter.
DIGEST_SETTING = "spark.tillbook.digestTies"


def current_orders(
    documents: DataFrame, *columns: str, search: Column | None = None
) -> DataFrame:
    """Return each order's current document as `order_id` plus the requested parsed fields or input columns.

    The current document is the most recently loaded usable row. Ties are broken by the greatest
    `raw_json`, then the greatest `customer_id`. Documents are parsed before the shuffle, so only
    parsed fields are shuffled, plus the raw JSON of duplicated orders.

    An order whose only row fails the `search` predicate (see `preselection`) may be dropped without
    parsing. All rows of a duplicated order are kept, since a non-matching row can supersede a matching one.
    """
    if "raw_json" in columns:
        flagged = flag_possible_duplicates(documents)
        unique_orders = _parse_usable_orders(
            flagged.filter("not may_match"), columns
        ).select("order_id", *columns)
        return unique_orders.union(
            _latest_per_order(flagged.filter("may_match"), columns, "raw_json")
        )
    if search is not None and "raw_json" in documents.columns:
        flagged = flag_possible_duplicates(documents).filter(col("may_match") | search)
        return _latest_per_order(
            _with_text_if_flagged(flagged), columns, TIE_BREAK_COLUMN
        )
    return _latest_per_order(with_tie_break(documents), columns, TIE_BREAK_COLUMN)


def with_tie_break(documents: DataFrame) -> DataFrame:
    """Add `TIE_BREAK_COLUMN`, set to the raw JSON at least where differing documents share an order and load time.

    Ties are detected by scanning only IDs and timestamps. With `DIGEST_SETTING` enabled, content hashes
    also exclude exact duplicates, at the cost of an extra scan of the raw JSON. False positives are
    harmless: those rows just carry JSON that isn't needed.
    """
    if TIE_BREAK_COLUMN in documents.columns:
        return documents
    load_key = ["order_id", "loaded_at"]
    if documents.sparkSession.conf.get(DIGEST_SETTING, "false").lower() == "true":
        candidates = documents.select(*load_key, xxhash64("raw_json")).distinct()
    else:
        candidates = documents
    return _with_text_if_flagged(
        with_may_match(documents, find_duplicate_keys(candidates, load_key))
    )


def select_candidate_versions(
    documents: DataFrame, predicate: Column, *fields: str
) -> DataFrame:
    """Return the parsed rows that match `predicate` or may supersede a matching row.

    The result is materialized so that `current_orders` and other consumers don't parse it again.
    """
    parsed = parse_orders(
        flag_possible_duplicates(with_tie_break(documents), among=documents),
        "usable",
        *fields
    )
    columns = dict.fromkeys(
        ["order_id", "loaded_at", TIE_BREAK_COLUMN, "usable", *fields]
    )
    return materialize(parsed.filter(predicate | col("may_match")).select(*columns))


def flag_possible_duplicates(
    documents: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Add `may_match`, which is true for every row of a duplicated order and for a few false positives."""
    return with_may_match(
        documents,
        find_duplicate_keys(documents if among is None else among, ["order_id"]),
    )


def _with_text_if_flagged(flagged: DataFrame) -> DataFrame:
    return flagged.withColumn(
        TIE_BREAK_COLUMN, when(col("may_match"), col("raw_json"))
    ).drop("may_match")


def _parse_usable_orders(documents: DataFrame, columns: Sequence[str]) -> DataFrame:
    fields = [name for name in columns if name not in documents.columns]
    return parse_orders(documents, "usable", *fields).filter("usable")


def _latest_per_order(
    documents: DataFrame, columns: Sequence[str], tie_break_col: str
) -> DataFrame:
    sort_cols = [
        "loaded_at",
        tie_break_col,
        *(["customer_id"] if "customer_id" in columns else []),
    ]
    candidates = _parse_usable_orders(documents, columns).select(
        *dict.fromkeys(["order_id", *sort_cols, *columns])
    )
    return last_per_key(candidates, ["order_id"], sort_cols).select(
        "order_id", *columns
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key values that occur in more than one row."""
    return df.groupBy(*keys).count().filter("count > 1").select(*keys)


def parse_events(events: DataFrame, *fields: str) -> DataFrame:
    """Add `deleted`, `valid` and the requested parsed fields to change feed events.

    An event is valid if it is a delete, or an upsert with a usable document. Any payload on a
    delete event is discarded.
    """
    change_type = col("change_type")
    flagged = events.withColumns(
        {
            "deleted": change_type == "delete",
            "raw_json": when(change_type != "delete", col("raw_json")),
        }
    )
    is_valid = col("deleted") | ((change_type == "upsert") & col("usable"))
    return (
        parse_orders(flagged, "usable", *fields)
        .withColumn("valid", is_valid)
        .drop("usable")
    )


def invalid_events(parsed_events: DataFrame) -> DataFrame:
    """Return the invalid events with their original columns and a rejection `reason`."""
    reason = when(col("change_type") == "upsert", "unusable_document").otherwise(
        "unknown_change_type"
    )
    return parsed_events.filter(~col("valid")).select(
        "event_id",
        "order_id",
        "change_type",
        "updated_at",
        "received_at",
        "raw_json",
        reason.alias("reason"),
    )


def get_latest_events(parsed_events: DataFrame, *columns: str) -> DataFrame:
    """Return each order's latest valid event as `order_id`, `updated_at`, `event_id`, `deleted` and `columns`."""
    valid_events = parsed_events.filter("valid").select(
        "order_id", "updated_at", "event_id", "deleted", *columns
    )
    return last_per_key(valid_events, ["order_id"], ["updated_at", "event_id"])


def get_superseding_events(
    latest_events: DataFrame, stored_versions: DataFrame
) -> DataFrame:
    """Return the events that supersede their order's stored version, with that version, if any, in `stored`.

    `stored_versions` has one row per order with `version_at` and `event_id`. A loaded document has a
    null `event_id`, so an event with the same timestamp supersedes it.
    """
    joined = latest_events.join(
        stored_versions.select("order_id", struct("*").alias("stored")),
        "order_id",
        "left",
    )
    event_version = struct(col("updated_at").alias("version_at"), "event_id")
    return joined.filter(
        col("stored").isNull()
        | (event_version > struct("stored.version_at", "stored.event_id"))
    )


def as_loaded_version(current_documents: DataFrame) -> DataFrame:
    """Convert current documents to versions by renaming `loaded_at` to `version_at` and adding a null `event_id`."""
    versions = current_documents.withColumnRenamed("loaded_at", "version_at")
    return versions.withColumn("event_id", lit(None).cast("bigint"))


def build_version_history(documents: DataFrame, events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of order documents, each version valid from `valid_from` until `valid_to`.

    On equal timestamps, an event supersedes the stored document and a higher `event_id` supersedes a
    lower one. Orders absent from the feed have a single version and skip the window. Validity periods
    for the rest are computed from IDs and timestamps only, which keeps the raw JSON out of the window.
    """
    payload_cols = ["gross", "refund_count", "raw_json"]
    version_key = ["order_id", "version_at"]
    flagged = with_may_match(documents, events.select("order_id")).withColumnRenamed(
        "may_match", "in_feed"
    )
    unchanged, base_versions = (
        as_loaded_version(
            current_orders(flagged.filter(predicate), "loaded_at", *payload_cols)
        )
        for predicate in ("not in_feed", "in_feed")
    )
    changes = parse_events(events, "gross", "refund_count").filter("valid")
    changes = changes.select(
        "order_id", col("updated_at").alias("version_at"), "event_id", *payload_cols
    )
    versions = materialize_as_parquet(
        base_versions.unionByName(last_per_key(changes, version_key, ["event_id"]))
    )

    timeline = versions.groupBy(*version_key).agg((count("*") > 1).alias("contested"))
    periods = with_next_value(timeline, ["order_id"], "version_at", "valid_to")
    superseded = prepare_lookup_side(
        periods.filter(col("contested") | col("valid_to").isNotNull())
    )
    is_deleted = col("raw_json").isNull()
    return (
        versions.join(superseded, version_key, "left")
        .filter(col("event_id").isNotNull() | ~col("contested").eqNullSafe(True))
        .unionByName(unchanged, allowMissingColumns=True)
        .select(
            "order_id",
            col("version_at").alias("valid_from"),
            "valid_to",
            "event_id",
            is_deleted.alias("deleted"),
            "gross",
            when(~is_deleted, col("refund_count")).alias("refund_count"),
            "raw_json",
        )
    )
