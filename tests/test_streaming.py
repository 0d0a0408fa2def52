"""Streaming jobs: any arrival order and batch size, repeated deliveries, and stop/restart."""

from __future__ import annotations

import functools
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tessera.plans import graph, learn, records, text
from tessera.streaming import jobs
from tests.conftest import spark_rows


def split_table(src: str, dest: str, parts: int, repeat_first: bool = True) -> list[str]:
    """Write a table as several Parquet files (shuffled rows), optionally delivering some rows twice."""
    table = pq.read_table(src)
    n = table.num_rows
    order = list(range(n))[::-1]
    os.makedirs(dest, exist_ok=True)
    paths = []
    for p in range(parts):
        chunk = table.take(order[p::parts])
        path = os.path.join(dest, f"part-{p:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    if repeat_first:
        pq.write_table(table.take(order[0::parts][:50]), os.path.join(dest, f"part-{parts:03d}.parquet"))
    return paths


def test_anagram_counts_in_batches_with_restart(spark, small_folder, tmp_out):
    src = os.path.join(small_folder, "text_lines.parquet")
    landing = os.path.join(tmp_out, "landing")
    table = pq.read_table(src)
    os.makedirs(landing)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(landing, "a.parquet"))
    state = os.path.join(tmp_out, "state")
    jobs.stream_anagram_counts(spark, landing, state_dir=state)
    pq.write_table(table.slice(half), os.path.join(landing, "b.parquet"))
    pq.write_table(table.slice(0, 20), os.path.join(landing, "c.parquet"))
    got = spark_rows(jobs.stream_anagram_counts(spark, landing, state_dir=state))
    want = spark_rows(text.anagram_classes(spark, small_folder).select("signature", "n_words", "n_spellings"))
    got_classes = [r for r in got if r[2] >= 2]
    assert got_classes == want


def test_degrees_any_order(spark, small_folder, tmp_out):
    landing = os.path.join(tmp_out, "landing")
    split_table(os.path.join(small_folder, "edge_lines.parquet"), landing, 4)
    got = spark_rows(jobs.stream_out_degrees(spark, landing, state_dir=os.path.join(tmp_out, "s"), max_files_per_trigger=2))
    from tessera.operators.graph import degrees, parse_edge_lines, valid_edges
    lines = spark.read.parquet(os.path.join(small_folder, "edge_lines.parquet"))
    assert got == spark_rows(degrees(valid_edges(parse_edge_lines(lines))))


def test_heldout_error_matches_batch(spark, small_folder, tmp_out):
    landing = os.path.join(tmp_out, "landing")
    split_table(os.path.join(small_folder, "click_examples.parquet"), landing, 3)
    got = spark_rows(jobs.stream_heldout_error(spark, landing, state_dir=os.path.join(tmp_out, "s"),
                                               weights_folder=small_folder))
    want = spark_rows(learn.error_rate_per_file(spark, small_folder).select("file_no", "n", "n_errors", "error_pct"))
    assert got == want


def test_record_ingest_once_per_path(spark, small_folder, tmp_out):
    landing = os.path.join(tmp_out, "landing")
    split_table(os.path.join(small_folder, "record_files.parquet"), landing, 2)
    state = os.path.join(tmp_out, "s")
    first = spark_rows(jobs.stream_record_ingest(spark, landing, state_dir=state))
    again = spark_rows(jobs.stream_record_ingest(spark, landing, state_dir=state))
    want = spark_rows(records.record_file_ingest(spark, small_folder, out_dir=os.path.join(tmp_out, "batch")))
    assert first == want and again == want


def test_table_of_several_files_gives_the_batch_result(spark, small_folder, tmp_out):
    """A large table is a folder of part files under its own name."""
    for table in ("text_lines", "edge_lines", "click_examples", "record_files", "model_weights"):
        split_table(os.path.join(small_folder, f"{table}.parquet"), os.path.join(tmp_out, f"{table}.parquet"), 3, repeat_first=False)
    for job in (jobs.stream_anagram_counts, jobs.stream_out_degrees, jobs.stream_heldout_error, jobs.stream_record_ingest):
        rows = spark_rows(job(spark, tmp_out))
        assert rows and rows == spark_rows(job(spark, small_folder))


@pytest.mark.parametrize("table, job", [("text_lines", jobs.stream_anagram_counts), ("edge_lines", jobs.stream_out_degrees),
                                        ("click_examples", jobs.stream_heldout_error), ("record_files", jobs.stream_record_ingest)])
def test_rows_that_arrive_after_idle_restarts_count(spark, small_folder, tmp_out, table, job):
    """Many small batches, two restarts with nothing new, then a late row."""
    landing, state = os.path.join(tmp_out, "landing"), os.path.join(tmp_out, "state")
    whole = pq.read_table(os.path.join(small_folder, f"{table}.parquet"))
    os.makedirs(landing)
    if table == "click_examples":
        job = functools.partial(job, weights_folder=small_folder)
    last = whole.num_rows - 1
    for i in range(5):
        pq.write_table(whole.slice(0, last).take(list(range(i, last, 5)) or pa.array([], pa.int64())), os.path.join(landing, f"{i}.parquet"))
    first = spark_rows(job(spark, landing, state_dir=state, max_files_per_trigger=1))
    for _ in range(2):
        assert spark_rows(job(spark, landing, state_dir=state)) == first
    pq.write_table(whole.slice(last), os.path.join(landing, "late.parquet"))
    pq.write_table(whole.slice(0, 2), os.path.join(landing, "again.parquet"))
    want = spark_rows(job(spark, small_folder, state_dir=os.path.join(tmp_out, "at-once")))
    assert spark_rows(job(spark, landing, state_dir=state)) == want


def test_invalid_lines_are_quarantined_once(spark, small_folder, tmp_out):
    landing, state = os.path.join(tmp_out, "landing"), os.path.join(tmp_out, "state")
    split_table(os.path.join(small_folder, "edge_lines.parquet"), landing, 3)
    for _ in range(2):
        jobs.stream_out_degrees(spark, landing, state_dir=state, max_files_per_trigger=1)
    want = graph.graph_line_rejects(spark, small_folder).where("source = 'edge'").select("line_no", "value", "reason")
    assert spark_rows(spark.read.parquet(f"{state}/rejects")) == spark_rows(want)
