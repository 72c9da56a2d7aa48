"""Connected components of a document graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tillbook.operators.sizes import prepare_lookup_side
from tillbook.sources.workspace import materialize_as_parquet

_EDGES_PER_FILE = 2_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root document to the smallest ID in its component, given edges from `doc_id` to a smaller `root`.

    Each iteration links a document's smaller neighbours to the smallest of them and then applies pointer
    jumping, as in small-star and large-star steps (Kiveris et al., 2014), until every component is a star.
    The neighbours of a high-degree node are never collected; they go through a join, which Spark can split.
    """
    edges = materialize_as_parquet(edges.select("doc_id", "root").distinct())
    # The session's shuffle partition count is sized for text data and would write tiny files on every iteration.
    num_files = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        edges.count() // _EDGES_PER_FILE,
    )
    while True:
        parents = prepare_lookup_side(
            edges.groupBy("doc_id")
            .agg(F.min("root").alias("parent"))
            .coalesce(num_files)
        )
        with_ancestors = edges.join(parents, "doc_id").join(
            parents.toDF("parent", "grandparent"), "parent", "left"
        )
        is_non_parent_edge = col("root") != col("parent")
        if with_ancestors.filter(
            is_non_parent_edge | col("grandparent").isNotNull()
        ).isEmpty():
            return edges
        updated_edges = with_ancestors.select(
            when(is_non_parent_edge, col("root"))
            .otherwise(col("doc_id"))
            .alias("doc_id"),
            coalesce("grandparent", "parent").alias("root"),
        )
        edges = materialize_as_parquet(updated_edges.distinct().coalesce(num_files))
