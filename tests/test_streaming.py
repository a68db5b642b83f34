"""Streaming jobs: results equal the batch jobs, across restarts and in any batch split."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from toxtrend.plans import audits as A
from toxtrend.plans import clean as C
from toxtrend.plans import prevalence as P
from toxtrend.plans import revisions as RV
from toxtrend.streaming import deliveries as SD
from toxtrend.streaming.csv_ingest import quarantined, stream_csv_ingest
from toxtrend.streaming import untested as untested_counts
from toxtrend.streaming.runner import folder_stream, write_batch
from toxtrend.streaming.untested import stream_untested_counts

from fixtures import EDGE_ROWS, edge_frame


def _deliveries(spark):
    """Edge rows plus a later revision and a repeat, spread over three delivery times."""
    base = edge_frame(spark)
    stamps = [dt.datetime(2000, 3, 1), dt.datetime(2004, 6, 1), dt.datetime(2012, 1, 5)]
    rows = base.withColumn("received_at", F.lit(stamps[0]))
    revised = list(EDGE_ROWS[0])
    revised[11] = 600
    revision = edge_frame(spark, [revised]).withColumn("received_at", F.lit(stamps[1]))
    repeat = edge_frame(spark, EDGE_ROWS[6:8]).withColumn("received_at", F.lit(stamps[2]))
    return [rows, revision, repeat]


def _land(batches, folder, first=0):
    for i, b in enumerate(batches, start=first):
        b.coalesce(1).write.mode("overwrite").parquet(f"{folder}/delivery={i}")


def _stream(spark, folder, schema):
    return folder_stream(spark, folder, schema, 1).drop("delivery")


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_clean_survives_restart_and_matches_batch(spark, scratch):
    batches = _deliveries(spark)
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    schema = batches[0].schema
    _land(batches[:1], landing)
    SD.stream_clean(spark, _stream(spark, landing, schema), out, ck)
    _land(batches[1:], landing, first=1)
    got = SD.stream_clean(spark, _stream(spark, landing, schema), out, ck)
    all_rows = batches[0].unionByName(batches[1]).unionByName(batches[2])
    assert _multiset(got) == _multiset(C.clean_long(all_rows))
    # the revision replaced the first person's rows: cannabinoid is now found
    flags = {r["positive_for_drug"] for r in got.collect()
             if r["unique_id"] == "1_1_1_1999" and r["drug_type"] == "Cannabinoid"}
    assert flags == {True, False}


def test_stream_prevalence_and_snapshot_match_batch(spark, scratch):
    batches = _deliveries(spark)
    landing = f"{scratch}/landing"
    _land(batches, landing)
    schema = batches[0].schema
    all_rows = batches[0].unionByName(batches[1]).unionByName(batches[2])
    prev = SD.stream_prevalence(spark, _stream(spark, landing, schema),
                                f"{scratch}/p_out", f"{scratch}/p_ck")
    assert _multiset(prev) == _multiset(P.prevalence_by_drug_year(C.clean_long(all_rows)).select(
        "drug_type", "year", "n_non_missing", "positive_test", "perc_positive"))
    snap = SD.stream_latest_snapshot(spark, _stream(spark, landing, schema),
                                     f"{scratch}/s_out", f"{scratch}/s_ck")
    assert _multiset(snap) == _multiset(RV.latest_per_key(all_rows))
    late = {r["year"]: (r["rows"], r["late_rows"]) for r in SD.stream_late_arrivals(
        spark, _stream(spark, landing, schema), f"{scratch}/l_out", f"{scratch}/l_ck").collect()}
    assert late[1999] == (7, 1) and late[2010] == (12, 2)


def test_merge_is_order_free_and_idempotent(spark):
    batches = _deliveries(spark)
    one = RV.merge_latest(RV.merge_latest(RV.merge_latest(None, batches[0]), batches[1]), batches[2])
    other = RV.merge_latest(RV.merge_latest(RV.merge_latest(None, batches[2]), batches[1]), batches[0])
    again = RV.merge_latest(one, batches[2])
    assert _multiset(one) == _multiset(other) == _multiset(again)
    latest = {(r["st_case"], r["year"]): r for r in one.collect()}
    assert latest[(1, 1999)]["drugres1"] == 600


def test_merged_masks_do_not_depend_on_the_batch_split(spark):
    batches = _deliveries(spark)
    all_rows = batches[0].unionByName(batches[1]).unionByName(batches[2])
    per_batch = [C.person_masks(b) for b in batches]
    merged = C.merge_masks(per_batch[0].unionByName(per_batch[1]).unionByName(per_batch[2]))
    # merging the same batch twice changes nothing (a replayed batch)
    replayed = C.merge_masks(merged.unionByName(per_batch[1]))
    assert _multiset(merged.drop("n_rows")) == _multiset(C.person_masks(all_rows).drop("n_rows"))
    assert _multiset(replayed.drop("n_rows")) == _multiset(merged.drop("n_rows"))
    assert _multiset(C.clean_from_masks(merged)) == _multiset(C.clean_long(all_rows))


def test_compaction_keeps_the_same_table_across_runs(spark, scratch):
    batches = _deliveries(spark)
    landing, schema = f"{scratch}/landing", batches[0].schema
    _land(batches[:2], landing)
    for name, reduce, merge in (("late", SD.late_arrivals, SD.merge_late_arrivals),
                                ("masks", C.person_masks, C.merge_masks)):
        SD.append_reduced(spark, _stream(spark, landing, schema), f"{scratch}/{name}_out",
                          f"{scratch}/{name}_ck", reduce, merge, compact_every=2)
        assert any(p.name.startswith("compacted_through=")
                   for p in Path(f"{scratch}/{name}_out").iterdir())
    _land(batches[2:], landing, first=2)
    all_rows = batches[0].unionByName(batches[1]).unionByName(batches[2])
    late = SD.append_reduced(spark, _stream(spark, landing, schema), f"{scratch}/late_out",
                             f"{scratch}/late_ck", SD.late_arrivals, SD.merge_late_arrivals,
                             compact_every=2)
    masks = SD.append_reduced(spark, _stream(spark, landing, schema), f"{scratch}/masks_out",
                              f"{scratch}/masks_ck", C.person_masks, C.merge_masks, compact_every=2)
    # yearly sums are not idempotent: rows merged into the compaction must not count again
    assert _multiset(late) == _multiset(SD.late_arrivals(all_rows).select(*late.columns))
    assert _multiset(C.clean_from_masks(masks)) == _multiset(C.clean_long(all_rows))


def test_merge_into_table_rewrites_only_touched_years(spark, scratch):
    batches = _deliveries(spark)
    table = f"{scratch}/table"
    RV.merge_into_table(spark, table, batches[0], f"{scratch}/staging_0")
    years = sorted(r["year"] for r in batches[0].select("year").distinct().collect())
    revision_years = {r["year"] for r in batches[1].select("year").distinct().collect()}
    untouched = [y for y in years if y not in revision_years]
    assert untouched
    before = {y: sorted(p.name for p in Path(f"{table}/year={y}").iterdir()) for y in untouched}
    RV.merge_into_table(spark, table, batches[1], f"{scratch}/staging_1")
    after = {y: sorted(p.name for p in Path(f"{table}/year={y}").iterdir()) for y in untouched}
    assert after == before
    want = RV.latest_per_key(batches[0].unionByName(batches[1]))
    assert _multiset(spark.read.parquet(table).select(*want.columns)) == _multiset(want)


def test_merging_a_batch_again_leaves_all_files(spark, scratch):
    first, second, *_ = _deliveries(spark)
    year, case, person = F.col("year"), F.col("st_case"), F.col("per_no")
    # Rows without a year, without a key or without a delivery time, some of them twice, and a later column that decides a tie.
    odd = second.limit(3).withColumn("year", F.lit(None).cast("int")).unionByName(second.limit(2).withColumn("veh_no", F.lit(None).cast("int")))
    untimed = first.limit(2).withColumn("per_no", person + 900).withColumn("received_at", F.lit(None).cast("timestamp"))
    tie = first.orderBy(year, case, person).limit(1).withColumn("drugs", F.lit(99))
    batch = second.unionByName(odd).unionByName(odd).unionByName(untimed).unionByName(tie).localCheckpoint()
    table = f"{scratch}/table"
    files = lambda: sorted(str(p) for p in Path(table).rglob("*.parquet"))
    RV.merge_into_table(spark, table, first.limit(0), f"{scratch}/staging_none")
    assert not Path(table).exists()
    RV.merge_into_table(spark, table, first, f"{scratch}/staging_0")
    assert not Path(f"{scratch}/staging_0").exists()  # a new table replaces nothing
    RV.merge_into_table(spark, table, batch, f"{scratch}/staging_1")
    merged, want = files(), _multiset(RV.latest_per_key(first.unionByName(batch)))
    assert _multiset(spark.read.parquet(table).select(*RV.RECORD_COLUMNS)) == want
    RV.merge_into_table(spark, table, batch, f"{scratch}/staging_2")
    assert files() == merged
    RV.merge_into_table(spark, table, first, f"{scratch}/staging_3")
    assert files() == merged


def test_an_unfinished_compaction_is_ignored_and_redone(spark, scratch):
    batches = _deliveries(spark)
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    schema = batches[0].schema
    _land(batches, landing)
    want = _multiset(SD.stream_late_arrivals(spark, _stream(spark, landing, schema), out, ck))
    # A job died while it wrote this folder: some rows are there, the record of success isn't.
    left = Path(out) / "compacted_through=000000000002"
    SD.late_arrivals(batches[0]).write.parquet(str(left))
    (left / "_SUCCESS").unlink()
    again = SD.append_reduced(spark, _stream(spark, landing, schema), out, ck, SD.late_arrivals, SD.merge_late_arrivals, compact_every=2)
    assert _multiset(again) == want
    assert (left / "_SUCCESS").exists()


def _csv_rows(name, lines, first=0):
    return [(name, n, line, dt.datetime(2011, 5, 1)) for n, line in enumerate(lines, first)]


@pytest.mark.parametrize("halves", [(0, 1, 2), (1, 0, 2), (2, 1, 0)])
def test_a_csv_file_split_over_batches_is_whole(spark, scratch, halves):
    whole = ["AGE,SEX", "30,1", "31,2", "32", "33,1", "34,2"]
    parts = [_csv_rows("person_1999_000.csv", whole[i:i + 2], i) for i in (0, 2, 4)]
    schema = "file_name string, line_no bigint, line string, arrived_at timestamp"
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    for step, half in enumerate(halves):
        spark.createDataFrame(parts[half], schema).coalesce(1).write.parquet(f"{landing}/file={step}")
        got = stream_csv_ingest(spark, _stream(spark, landing, spark.createDataFrame([], schema).schema).drop("file"), out, ck)
        if halves[0] != 0 and 0 not in halves[:step + 1]:
            assert got.count() == 0  # the header has not come yet
    assert sorted((r["line_no"], r["age"], r["sex"]) for r in got.collect()) == [(1, 30, 1), (2, 31, 2), (4, 33, 1), (5, 34, 2)]
    assert [(r["line_no"], r["reason"]) for r in quarantined(spark, out).collect()] == [(3, "field_count")]


def test_untested_counts_fall_and_survive_a_stop_in_mid_write(spark, scratch, monkeypatch):
    untested, tested = list(EDGE_ROWS[4]), list(EDGE_ROWS[4])
    tested[10], tested[11] = 5, 600
    batches = [edge_frame(spark), edge_frame(spark, [tested, untested]), edge_frame(spark, EDGE_ROWS[:3])]
    landing, out, ck, schema = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck", batches[0].schema
    run = lambda: stream_untested_counts(spark, _stream(spark, landing, schema), out, ck)
    _land(batches[:1], landing)
    assert _multiset(run()) == _multiset(A.untested_person_counts(batches[0]))
    before = {r["year"]: r["neither"] for r in run().collect()}
    _land(batches[1:], landing, first=1)

    def stop(rows, root, batch_id, partition_by=()):
        write_batch(rows, root, batch_id, partition_by)
        (Path(root) / f"batch_id={batch_id:012d}" / "_SUCCESS").unlink()
        raise RuntimeError("stopped")
    with monkeypatch.context() as broken:
        broken.setattr(untested_counts, "write_batch", stop)
        with pytest.raises(Exception, match="stopped"):
            run()
    after = run()
    assert _multiset(after) == _multiset(A.untested_person_counts(batches[0].unionByName(batches[1]).unionByName(batches[2])))
    assert {r["year"]: r["neither"] for r in after.collect()}[1999] == before[1999] - 1


def test_untested_counts_keep_their_state_by_an_aggregation(spark, scratch):
    rows = edge_frame(spark)
    _land([rows], f"{scratch}/landing")
    stream_untested_counts(spark, _stream(spark, f"{scratch}/landing", rows.schema), f"{scratch}/out", f"{scratch}/ck")
    assert [r["operatorName"] for r in spark.read.format("state-metadata").load(f"{scratch}/ck").collect()] == ["stateStoreSave"]
