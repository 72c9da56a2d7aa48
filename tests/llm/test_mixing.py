"""Tests for source mixing: targets against a reference implementation, sampling rates and copy counts."""

import math
from collections import Counter
from itertools import cycle

import pytest

from tests.compare import assert_tables_equal, collect_sorted_rows
from tests.llm.corpora import (
    WORD,
    make_corpus,
    make_doc,
    disable_auto_broadcast,
    make_edge_case_corpus,
    read_sample_rows,
)
from tillbook.llm.mixing import cyclic_weights, mix, named_weights, plan_mix
from tillbook.llm.queries import source_mix
from tillbook.operators.sizes import BROADCAST_LIMIT_SETTING


def compute_expected_targets(sizes):
    weights, targets = (
        dict(
            zip(
                sorted(sizes, key=lambda source: (source is None, source)),
                cycle((5, 2, 1)),
            )
        ),
        {},
    )
    while weights:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source, weight in weights.items()
            if weight * scale > 2 * sizes[source]
        }
        targets |= capped or {
            source: weight * scale for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_near_targets(plan, rows, tolerance):
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row["source"]] += len(WORD.findall(row["text"] or ""))
    targets = compute_expected_targets(sizes)
    plan_rows = plan.collect()
    assert len(plan_rows) == len(rows)
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size and math.floor(
            row.rate
        ) <= row.copies <= min(row.rate + 1, 2)
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=tolerance)


def test_sample_sources_meet_targets_within_tolerance(spark, sample_tables):
    assert_near_targets(
        source_mix(spark, sample_tables), read_sample_rows(sample_tables), 0.03
    )


def test_skewed_sources_meet_targets_regardless_of_partitioning(spark, setting):
    sources = ["b"] * 6 + ["a", "B", "é", "～", "🎁", None, ""]
    rows = [make_doc(i, "w " * (i * 7 % 90), sources[i % 13]) for i in range(4000)]
    rows.append(make_doc(-1, None, "c"))
    plan = plan_mix(make_corpus(spark, rows), cyclic_weights((5, 2, 1)))
    assert_near_targets(plan, rows, 0.001)
    disable_auto_broadcast(setting)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_tables_equal(
        plan_mix(
            make_corpus(spark, rows[::-1]).repartition(3), cyclic_weights((5, 2, 1))
        ),
        plan,
    )


def test_sampling_rates_are_exponential_in_size_and_satisfy_constraints(spark):
    rows = [make_doc(i, "w " * (1 + i // 3), "abc"[i % 3]) for i in range(120)]
    plan = plan_mix(
        make_corpus(spark, rows),
        named_weights({"a": 1, "b": 3}),
        budget=1,
        max_copies=3,
    ).toPandas()
    expected_sizes = (
        (plan["rate"] * plan["size"]).groupby(plan["source"]).sum().to_dict()
    )
    assert expected_sizes == pytest.approx({"a": 615, "b": 1845, "c": 0}, abs=0.5)
    for _, uncapped in plan.query("0 < rate < 3").groupby("source"):
        multipliers = uncapped["rate"].map(math.log) / uncapped["size"]
        assert multipliers.max() == pytest.approx(multipliers.min(), rel=1e-5)


def test_mix_matches_plan_without_shuffle_when_only_sources_fit_broadcast_limit(
    spark, setting
):
    setting(BROADCAST_LIMIT_SETTING, 2000)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = make_corpus(
        spark,
        [make_doc(i, "w " * (i * 7 % 90), ("a", "b", None)[i % 3]) for i in range(900)],
    )
    weight_fn = cyclic_weights((5, 2, 1))
    mixed_docs = mix(docs, weight_fn, budget=1)
    plan = plan_mix(docs, weight_fn, budget=1).where("copies > 0")
    assert collect_sorted_rows(
        mixed_docs.groupBy("doc_id").count()
    ) == collect_sorted_rows(plan, "doc_id", "copies")
    assert (
        "Exchange hashpartitioning"
        not in mixed_docs._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_edge_cases(spark):
    docs = make_edge_case_corpus(spark)
    non_blank_docs = docs.where("doc_id is null or doc_id > 3")
    assert_tables_equal(
        mix(docs, cyclic_weights((5, 2, 1)), budget=3),
        non_blank_docs.union(non_blank_docs),
    )


def test_handles_empty_input(spark):
    assert mix(make_corpus(spark, []), cyclic_weights((5, 2, 1))).isEmpty()
