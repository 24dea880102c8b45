"""Streams give the same result whether they run once or are stopped and resumed."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from nestnorm.session import new_run_dir
from nestnorm.sources.tables import read_table, table_path
from nestnorm.streaming.page_landing import land_pages_stream, landed_rows
from tests.compare import spark_rows


def _split_by_run(tables: str, folder: str) -> list[str]:
    """Write the document table as one file per run, oldest first (input built by the test)."""
    docs = pq.read_table(table_path(tables, "patent_docs"))
    os.makedirs(folder, exist_ok=True)
    files = []
    runs = sorted(set(docs.column("run_date").to_pylist()))
    for i, run in enumerate(runs):
        part = docs.filter(pc.equal(docs.column("run_date"), run))
        path = f"{folder}/staged_{i:03d}.parquet"
        pq.write_table(part, path)
        files.append(path)
    return files


def _move_into(files: list[str], target: str) -> None:
    os.makedirs(target, exist_ok=True)
    for f in files:
        os.replace(f, f"{target}/{os.path.basename(f)}")
        time.sleep(0.01)


@pytest.fixture()
def staged(spark, tables):
    root = new_run_dir(spark, "test_stream_input")
    files = _split_by_run(tables, f"{root}/staging")
    return root, files


def _stats(store):
    return sorted((r.table_name, r.rows_after, r.null_key_rows, r.max_duplicates) for r in store.stats())


def test_page_landing_resumes_to_the_same_output(spark, tables, staged):
    root, files = staged
    schema = read_table(spark, tables, "patent_docs").schema
    headers = read_table(spark, tables, "page_headers")
    half = len(files) // 2
    _move_into(files[:half], f"{root}/parts")
    land_pages_stream(spark, f"{root}/parts", schema, headers, f"{root}/out", f"{root}/cp", max_files_per_trigger=1)
    _move_into(files[half:], f"{root}/parts")
    resumed = land_pages_stream(spark, f"{root}/parts", schema, headers, f"{root}/out", f"{root}/cp", max_files_per_trigger=3)
    once = land_pages_stream(spark, f"{root}/parts", schema, headers, f"{root}/out2", f"{root}/cp2")
    a = sorted(spark_rows(landed_rows(resumed)), key=repr)
    b = sorted(spark_rows(landed_rows(once)), key=repr)
    assert a == b and len(a) > 0
    keys = [(r[0], r[1], r[2]) for r in a]
    assert len(keys) == len(set(keys))
