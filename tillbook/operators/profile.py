"""Profile every JSON path in the documents, including keys that no report reads."""

import json
import sys
from collections import defaultdict
from collections.abc import Iterator
from json.scanner import py_make_scanner

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_JSON_TYPE_NAMES = {
    dict: "object",
    list: "list",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def profile_json_paths(documents: DataFrame) -> DataFrame:
    """Count occurrences and documents by JSON path (such as `refunds[].id`) and value type.

    No built-in function traverses JSON to an arbitrary depth, and exploding level by level would shuffle
    one row per value. Instead, each task pre-aggregates its batches in Python to one row per path and type.
    """

    # These functions are nested so they are pickled by value and executors don't need this package.
    def create_decoder() -> json.JSONDecoder:
        # `int` rejects NaN and Infinity, which Python would otherwise accept as valid JSON.
        return json.JSONDecoder(parse_int=float, parse_constant=int)

    def decode_json(decoder: json.JSONDecoder, text: str) -> object:
        try:
            return decoder.decode(text)
        except RecursionError:
            # The pure-Python scanner is slower, but is bounded only by the configurable recursion limit.
            fallback_decoder = create_decoder()
            original_limit = sys.getrecursionlimit()
            fallback_decoder.scan_once = py_make_scanner(fallback_decoder)
            sys.setrecursionlimit(
                original_limit + 2 * (text.count("[") + text.count("{"))
            )
            try:
                return fallback_decoder.decode(text)
            finally:
                sys.setrecursionlimit(original_limit)

    def iter_valid_documents(batch: pa.RecordBatch) -> Iterator[dict]:
        decoder = create_decoder()
        for text in batch.column("raw_json").drop_null().to_pylist():
            try:
                document = decode_json(decoder, text)
            except ValueError:
                continue
            if isinstance(document, dict):
                yield document

    def build_path_index(batch: pa.RecordBatch) -> dict[tuple[str, type], list[int]]:
        path_index = defaultdict(list)
        for doc_id, document in enumerate(iter_valid_documents(batch)):
            nodes = list(document.items())
            for path, value in nodes:
                value_type = type(value)
                path_index[path, value_type].append(doc_id)
                if value_type is dict:
                    nodes += [(f"{path}.{key}", child) for key, child in value.items()]
                elif value_type is list:
                    nodes += [(f"{path}[]", child) for child in value]
        return path_index

    def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path_index in map(build_path_index, batches):
            yield pa.record_batch(
                {
                    "json_path": pa.array(
                        [path.encode(errors="replace") for path, _ in path_index],
                        pa.string(),
                    ),
                    "kind": pa.array(
                        [_JSON_TYPE_NAMES[value_type] for _, value_type in path_index],
                        pa.string(),
                    ),
                    "occurrences": pa.array(
                        [len(doc_ids) for doc_ids in path_index.values()], pa.int64()
                    ),
                    "documents": pa.array(
                        [len(set(doc_ids)) for doc_ids in path_index.values()],
                        pa.int64(),
                    ),
                }
            )

    payloads = documents.select("raw_json")
    counts = payloads.mapInArrow(
        count_paths, "json_path string, kind string, occurrences long, documents long"
    )
    return counts.groupBy("json_path", "kind").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents")
    )
