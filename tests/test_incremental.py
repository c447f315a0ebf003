"""Streams, upserts, the merged copy and the typed load: restarts and laws."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from beatline.plans import releases, suite
from beatline.streaming import incidents as streaming


@pytest.fixture(scope="module")
def tiny():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.001")


def _split_release(sf_dir: str, out_dir: str, parts: int) -> list[str]:
    """Write the newer release as `parts` files, shuffled, with one row repeated
    across two files so de-duplication must look across batches."""
    table = pq.read_table(os.path.join(sf_dir, "incidents_2020s.parquet"))
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    chunks = [order[k::parts] for k in range(parts)]
    chunks[-1] = chunks[-1] + [chunks[0][0]]
    paths = []
    for k, idx in enumerate(chunks):
        path = os.path.join(out_dir, f"part-{k:03d}.parquet")
        pq.write_table(table.take(idx), path)
        paths.append(path)
    return paths


def test_unfinished_copy_is_refused(spark, scratch_dir):
    half = os.path.join(scratch_dir, "half")
    spark.range(3).write.parquet(half)
    os.remove(os.path.join(half, "_SUCCESS"))
    with pytest.raises(FileNotFoundError):
        releases.read_merged_copy(spark, half)


def test_typed_load_accounts_for_every_row(spark, tiny, scratch_dir):
    typed, quarantine, counts = releases.split_typed_load(spark, tiny)
    c = {r.release: r for r in counts.collect()}
    raw = {t: spark.read.parquet(os.path.join(tiny, f"incidents_{t}.parquet")).count() for t in ("2010s", "2020s")}
    for t in raw:
        assert c[t].n_read == raw[t] == c[t].n_kept + c[t].n_quarantined
    assert typed.count() == sum(r.n_kept for r in c.values())
    assert quarantine.count() == sum(r.n_quarantined for r in c.values())
    assert dict(typed.dtypes)["date_occ"] == "timestamp_ntz"
    out = releases.incident_typed_load(spark, tiny, os.path.join(scratch_dir, "typed"))
    assert out.count() == typed.count()


def test_suite_resumes_without_rerunning(spark, tiny, scratch_dir):
    base = os.path.join(scratch_dir, "suite")
    listed = suite.question_suite_run(spark, tiny, base).collect()
    assert sorted(r.question for r in listed) == sorted(suite.QUESTIONS)
    assert all(r.n_rows > 0 for r in listed)
    assert suite.run_suite(spark, tiny, base) == []


def one_table(spark, tiny, folder, as_folder):
    """The newer release as one file or as a folder of part files."""
    target = os.path.join(folder, "incidents_2020s.parquet")
    if as_folder:
        spark.read.parquet(os.path.join(tiny, "incidents_2020s.parquet")).repartition(3).write.parquet(target)
    else:
        os.makedirs(folder, exist_ok=True)
        shutil.copyfile(os.path.join(tiny, "incidents_2020s.parquet"), target)
    return folder


@pytest.mark.parametrize("as_folder", [False, True])
def test_streams_read_a_file_or_a_folder(spark, tiny, scratch_dir, as_folder):
    folder = one_table(spark, tiny, os.path.join(scratch_dir, "t"), as_folder)
    raw = spark.read.parquet(os.path.join(folder, "incidents_2020s.parquet"))
    want = raw.distinct().filter("dr_no != 'DR_NO'").count()
    assert streaming.streaming_incident_ingest(spark, folder).count() == want
    assert streaming.streaming_incident_ingest(spark, folder).count() == want


def test_stream_follows_a_republished_file(spark, tiny, scratch_dir):
    folder = one_table(spark, tiny, os.path.join(scratch_dir, "t"), False)
    path = os.path.join(folder, "incidents_2020s.parquet")
    whole = pq.read_table(path)
    pq.write_table(whole.slice(0, 100), path)
    first = streaming.streaming_incident_ingest(spark, folder).count()
    pq.write_table(whole, path)
    assert first <= 100 < streaming.streaming_incident_ingest(spark, folder).count()
