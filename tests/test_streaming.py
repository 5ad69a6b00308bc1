"""Streaming jobs: exactly once across restarts and repeated notices."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sluice.streaming.arrival import loaded_versions, notice_stream, run_ingest
from sluice.streaming.feed_sets import batch_states, run_feed_sets


def split_notices(data_dir, out_dir, parts):
    """Write the notification table as several files, in event order, to stream them in pieces."""
    table = pq.read_table(os.path.join(data_dir, "feed_files.parquet")).sort_by("event_id")
    n = table.num_rows
    os.makedirs(out_dir, exist_ok=True)
    step = max(1, (n + parts - 1) // parts)
    names = []
    for i in range(0, n, step):
        name = os.path.join(out_dir, f"part-{i // step:03d}.parquet")
        names.append((name, table.slice(i, step)))
    return names


def test_released_batches_are_loaded_once(spark, small, tmp_path):
    from sluice.plans.loads import load_comment_feed
    from sluice.streaming.feed_sets import loaded_comments
    src, state = str(tmp_path / "notices"), str(tmp_path / "state")
    for name, t in split_notices(small, src, 3):
        pq.write_table(t, name)
    run_feed_sets(spark, src, small, state, max_files_per_trigger=1)
    run_feed_sets(spark, src, small, state, max_files_per_trigger=1)
    released = [r.comments_path for r in batch_states(spark, state).collect() if r.ready]
    got = loaded_comments(spark, state)
    assert got.count() == got.select("file_path", "line_no").distinct().count()
    want = load_comment_feed(spark, small).where(F.col("file_path").isin(released))
    assert got.count() == want.count()


def test_a_reupload_replaces_the_records_of_its_file(spark, small, tmp_path):
    from sluice.plans.loads import load_book_catalog
    from sluice.streaming.arrival import loaded_records
    src, state = tmp_path / "notices", str(tmp_path / "state")
    src.mkdir()
    notices = pq.read_table(os.path.join(small, "feed_files.parquet"))
    files = load_book_catalog(spark, small).groupBy("file_path").count().collect()
    rows = notices.filter([row["path"] == files[0].file_path and row["event_type"].startswith("ObjectCreated")
                           for row in notices.to_pylist()]).slice(0, 1)
    pq.write_table(rows, src / "first.parquet")
    run_ingest(spark, str(src), small, state)
    later = rows.to_pylist()[0]
    later |= {"event_id": later["event_id"] + 10**9, "modification_time": later["modification_time"].replace(year=2027)}
    pq.write_table(rows.from_pylist([later], rows.schema), src / "second.parquet")
    run_ingest(spark, str(src), small, state)
    assert loaded_versions(spark, state).count() == 2
    assert loaded_records(spark, state, "books").count() == files[0]["count"]


def test_waiting_batches_name_their_missing_files(spark, small, tmp_path):
    from sluice.plans.markets import load_markets
    from sluice.streaming.feed_sets import waiting_batches
    src, state = tmp_path / "notices", str(tmp_path / "state")
    src.mkdir()
    notices = pq.read_table(os.path.join(small, "feed_files.parquet"))
    kept = notices.filter(["labels_" not in path for path in notices["path"].to_pylist()])
    pq.write_table(kept, src / "comments.parquet")
    run_feed_sets(spark, str(src), small, state)
    waiting = waiting_batches(spark, state, load_markets(spark, small)).collect()
    assert waiting and all(len(r.present) == 1 and len(r.missing) == 1 and "labels" in r.missing[0] for r in waiting)


@pytest.mark.parametrize("as_folder", [False, True])
def test_notices_of_one_table_are_found_as_a_file_or_a_folder(spark, tmp_path, as_folder):
    """The two notices are made up for the test, as is the table beside them that must not be read."""
    notice = {"event_id": 1, "path": "a/b.csv", "length": 1, "modification_time": None, "event_time": None, "event_type": "ObjectCreated:Put"}
    schema = pa.schema([("event_id", pa.int64()), ("path", pa.string()), ("length", pa.int64()), ("modification_time", pa.timestamp("us", "UTC")),
                        ("event_time", pa.timestamp("us", "UTC")), ("event_type", pa.string())])
    tables, state = tmp_path / "tables", str(tmp_path / "state")
    (tables / "notices.parquet").mkdir(parents=True) if as_folder else tables.mkdir()
    target = tables / "notices.parquet" / "part-0.parquet" if as_folder else tables / "notices.parquet"
    pq.write_table(pa.Table.from_pylist([notice, notice | {"event_id": 2}], schema), target)
    pq.write_table(pa.Table.from_pylist([notice | {"event_id": 3}], schema), tables / "other.parquet")
    found = []
    query = (notice_stream(spark, str(tables), "notices.parquet").writeStream
             .foreachBatch(lambda df, _: found.extend(row.event_id for row in df.collect()))
             .option("checkpointLocation", state).trigger(availableNow=True).start())
    query.awaitTermination()
    assert sorted(found) == [1, 2]
