"""Store batches, replays and streaming runs against the batch result."""

import os
import tempfile

import pyarrow.parquet as pq

from pricetrail.plans import sightings
from pricetrail.plans.ingest import ingest_observations
from pricetrail.plans.store import ListingStore
from pricetrail.plans.streams import stream_observation_ingest
from pricetrail.sources import read_known_listings, read_known_prices, read_sightings
from pricetrail.streaming.ingest import stream_sightings


def _store(spark, root, path):
    return ListingStore(spark, path, base_listings=read_known_listings(spark, root),
                        base_prices=read_known_prices(spark, root))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_missing_store_reads_empty(spark):
    store = ListingStore(spark, tempfile.mkdtemp() + "/none")
    assert store.listings().count() == 0 and store.prices().count() == 0
    assert store.max_committed_seq() is None


def test_rerun_changes_nothing(spark, sf001):
    path = tempfile.mkdtemp() + "/store"
    store = _store(spark, sf001, path)
    first = _rows(ingest_observations(read_sightings(spark, sf001), store),
                  ["batch_date", "rows_in", "late_rows", "new_listings", "max_seq"])
    counts = (store.listings().count(), store.prices().count(), store.rejects().count())
    again = _rows(ingest_observations(read_sightings(spark, sf001), _store(spark, sf001, path)),
                  ["batch_date", "rows_in", "late_rows", "new_listings", "max_seq"])
    assert first == again
    assert counts == (store.listings().count(), store.prices().count(), store.rejects().count())


def _land_in_pieces(spark, root, pieces_per_chunk: int, chunks: int = 3):
    """Split the sightings file into a few files of consecutive landing
    days; with several pieces a landing day spans files and triggers."""
    table = pq.read_table(os.path.join(root, "sightings.parquet")).to_pandas()
    table["_day"] = table["landed_at"].dt.tz_convert("UTC").dt.date
    days = sorted(table["_day"].unique())
    out = tempfile.mkdtemp(prefix="landing-")
    files = []
    for i in range(chunks):
        chunk_days = set(days[i * len(days) // chunks:(i + 1) * len(days) // chunks])
        part = table[table["_day"].isin(chunk_days)].drop(columns="_day")
        for j in range(pieces_per_chunk):
            name = os.path.join(out, f"{i:05d}-{j}.parquet")
            part.iloc[j::pieces_per_chunk].to_parquet(name, index=False)
            files.append(name)
    return out, files


def test_stream_equals_batch(spark, sf001):
    batch_store = _store(spark, sf001, tempfile.mkdtemp() + "/batch")
    ingest_observations(read_sightings(spark, sf001), batch_store)
    want = _rows(batch_store.table("price_history", include_base=False),
                 ["id", "car_id", "price", "date"])
    for pieces in (2,):
        landing, _ = _land_in_pieces(spark, sf001, pieces)
        store = _store(spark, sf001, tempfile.mkdtemp() + "/stream")
        stream_sightings(spark, landing, store, tempfile.mkdtemp() + "/ckpt",
                         max_files_per_trigger=2)
        got = _rows(store.table("price_history", include_base=False),
                    ["id", "car_id", "price", "date"])
        assert got == want


def test_stream_restart_resumes(spark, sf001):
    landing, files = _land_in_pieces(spark, sf001, 1)
    hidden = tempfile.mkdtemp()
    later = files[len(files) // 2:]
    for f in later:
        os.rename(f, os.path.join(hidden, os.path.basename(f)))
    store_path, ckpt = tempfile.mkdtemp() + "/stream", tempfile.mkdtemp() + "/ckpt"
    stream_sightings(spark, landing, _store(spark, sf001, store_path), ckpt,
                     max_files_per_trigger=1)
    for f in later:
        os.rename(os.path.join(hidden, os.path.basename(f)), f)
    store = _store(spark, sf001, store_path)
    stream_sightings(spark, landing, store, ckpt, max_files_per_trigger=5)
    batch_store = _store(spark, sf001, tempfile.mkdtemp() + "/batch")
    ingest_observations(read_sightings(spark, sf001), batch_store)
    cols = ["id", "car_id", "price", "date"]
    assert _rows(store.table("price_history", include_base=False), cols) == \
        _rows(batch_store.table("price_history", include_base=False), cols)


def test_stream_equals_batch_when_days_span_triggers(spark, sf001):
    """Three interleaved files, one per trigger, redo every landing day twice."""
    table = pq.read_table(os.path.join(sf001, "sightings.parquet"))
    landing = tempfile.mkdtemp(prefix="landing-")
    for j in range(3):
        pq.write_table(table.take(list(range(j, table.num_rows, 3))), f"{landing}/{j}.parquet")
    store = _store(spark, sf001, tempfile.mkdtemp() + "/stream")
    stream_sightings(spark, landing, store, tempfile.mkdtemp() + "/ckpt",
                     max_files_per_trigger=1, with_alerts=True)
    batch = _store(spark, sf001, tempfile.mkdtemp() + "/batch")
    ingest_observations(read_sightings(spark, sf001), batch, with_alerts=True)
    for name, cols in (("listings", ["id", "url"]), ("price_history", ["id", "car_id", "price", "date"]),
                       ("rejects", ["seq", "reason"]), ("alerts", ["url", "new_price"])):
        got, want = (s.table(name, include_base=False) for s in (store, batch))
        cols = [c for c in cols if c in got.columns]
        assert _rows(got.fillna(0), cols) == _rows(want.fillna(0), cols), name


def test_streams_read_a_table_of_part_files(spark, sf001):
    root = tempfile.mkdtemp(prefix="tables-")
    for name in ("known_listings", "known_prices"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), f"{root}/{name}.parquet")
    os.mkdir(f"{root}/sightings.parquet")
    table = pq.read_table(os.path.join(sf001, "sightings.parquet"))
    for j in range(2):
        pq.write_table(table.take(list(range(j, table.num_rows, 2))), f"{root}/sightings.parquet/part-{j}.parquet")
    cols = ["id", "car_id", "price", "date"]
    whole = _rows(stream_observation_ingest(spark, sf001), cols)
    assert whole and _rows(stream_observation_ingest(spark, root), cols) == whole


def test_one_run_per_day_then_compacted(spark, sf001):
    found = {r.table_name: r for r in sightings.compact_store(spark, sf001).collect()}
    tracked = sightings.tracked_store(spark, sf001)
    runs = tracked.runs()
    for name, wrote in (("listings", "new_listings > 0"), ("price_history", "new_listings + updated_prices > 0")):
        assert found[name].rows == tracked.table(name).count()
        # One file of the stored table and one for each run that added rows.
        assert found[name].files_before == 1 + runs.where(wrote).count() > 50
        assert found[name].files_after <= 10


def test_runs_kept_apart_equal_runs_together(spark, sf001):
    together, apart = (_store(spark, sf001, tempfile.mkdtemp() + "/store") for _ in range(2))
    ingest_observations(read_sightings(spark, sf001), together)
    ingest_observations(read_sightings(spark, sf001), apart, apart=True)
    for name in ("listings", "price_history", "rejects", "latest"):
        rows = [sorted(map(str, s.table(name).collect())) for s in (together, apart)]
        assert rows[0] == rows[1]
    apart.compact()
    apart.compact()
    assert sorted(map(str, apart.table("listings").collect())) == sorted(map(str, together.table("listings").collect()))
