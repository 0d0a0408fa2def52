"""Physical plan checks: no Python in JVM-only jobs, no Cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from tessera.plans import graph, learn, text


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [text.anagram_groups_per_file, text.token_frequencies, graph.edge_triplets,
                                 graph.graph_edge_stats,
                                 learn.example_margins, learn.feature_frequencies])
def test_no_python_and_no_cartesian(spark, small_folder, job):
    p = plan(job(spark, small_folder))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in p


def test_scan_reads_only_needed_columns(spark, small_folder):
    p = plan(text.text_file_stats(spark, small_folder))
    assert "ReadSchema: struct<file_name:string,value:string>" in p
    p = plan(learn.model_error_rate(spark, small_folder))
    assert "PushedFilters: [IsNotNull(file_no), EqualTo(file_no,22)]" in p


def test_tokens_are_counted_before_the_shuffle(spark, small_folder):
    # a frequent word must be pre-summed inside each task: a partial aggregate sits below the exchange
    p = plan(text.anagram_group_size_histogram(spark, small_folder))
    lines = p.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(token" in line)
    assert any("HashAggregate" in line and "partial_count" in line for line in lines[exchange:])
