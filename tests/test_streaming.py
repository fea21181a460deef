"""Results are independent of arrival order, batch boundaries, duplicates and restarts."""

import os
import random
from datetime import timedelta
from functools import partial
from itertools import islice
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from returnrisk.errors import SourceError
from returnrisk.models.bundle import load_bundle
from returnrisk.session import run_concurrently, temporary_settings
from returnrisk.sources.batches import BatchTable, UpsertTable, DeduplicatedTable
from returnrisk.sources.store import Store
from returnrisk.sources.tables import as_source
from returnrisk.streaming import lines, results_sql, scores
from returnrisk.streaming.feeds import BATCH_ROWS_SETTING, Feed, resolve_feed
from returnrisk.streaming.ledger import Ledger
from returnrisk.streaming.refresh import HistoryTable, incremental_feature_refresh
from returnrisk.streaming.tables import read_output_snapshot
from tests.made_up import (
    START,
    make_edge_case_rows,
    make_learnable_rows,
    make_line,
    write_table,
    write_tables,
)
from tests.support import (
    SMALL_MODELS,
    assert_matches_sql,
    assert_same_rows,
    metric_total,
    collect_rows,
    run_sql,
    table,
)

LINES, SCORES = "transaction_lines", "score_log"

# Each entry is (job, input feed, reference SQL, last table written).
ORDER_INDEPENDENT_JOBS = [
    (lines.stream_line_ingest, LINES, results_sql.CLEAN_LINES, "clean_lines"),
    (lines.stream_daily_activity, LINES, results_sql.DAILY_ACTIVITY, "daily_activity"),
    (lines.stream_void_detection, LINES, results_sql.VOIDS, "voids"),
    (
        lines.stream_customer_profiles,
        LINES,
        results_sql.CUSTOMER_PROFILES,
        "customer_profiles",
    ),
    (scores.stream_review_queue, SCORES, results_sql.REVIEW_QUEUE, "review_queue"),
    (
        scores.stream_model_metrics,
        SCORES,
        results_sql.DAILY_MODEL_METRICS,
        "daily_model_outcomes",
    ),
]
INCREMENTAL_JOBS = [
    *ORDER_INDEPENDENT_JOBS,
    (
        lines.stream_true_return_counts,
        LINES,
        results_sql.COUNTS_ON_ARRIVAL,
        "arrival_counts",
    ),
]
JOBS_WITH_STATIC_TABLES = (lines.stream_customer_profiles, scores.stream_model_metrics)


def fail_once_after_batch(monkeypatch, table_name: str, failing_batch_id: int) -> None:
    """Inject one failure after a batch is written but before the stream commits it."""
    original_write, failures = BatchTable.write, []

    def write_then_fail(self, batch_id, df):
        result = original_write(self, batch_id, df)
        if (self.name, batch_id) == (table_name, failing_batch_id) and not failures:
            failures.append(True)
            raise RuntimeError("made-up stop")
        return result

    monkeypatch.setattr(BatchTable, "write", write_then_fail)


def write_feed_files(folder, table_name, rows, parts, first=0):
    size = len(rows) // parts + 1
    for part in range(parts):
        write_table(
            folder / f"{first + part}.parquet",
            table_name,
            rows[part * size : (part + 1) * size],
        )
        os.utime(folder / f"{first + part}.parquet", (0, 1_700_000_000 + first + part))


@pytest.mark.parametrize(
    ("job", "feed", "sql", "output"),
    ORDER_INDEPENDENT_JOBS,
    ids=[entry[3] for entry in ORDER_INDEPENDENT_JOBS],
)
def test_shuffled_and_duplicated_input_matches_sql_after_restart(
    spark, awkward_tables, tmp_path, monkeypatch, job, feed, sql, output
):
    rows = make_edge_case_rows()[feed]
    random.Random(6).shuffle(rows)
    write_feed_files(tmp_path / "feed", feed, rows + rows[:80], parts=3)
    job_args = [spark, Feed(tmp_path / "feed", files_per_batch=1), tmp_path / "out"]
    job_args += [awkward_tables] if job in JOBS_WITH_STATIC_TABLES else []
    fail_once_after_batch(monkeypatch, output, 1)
    with pytest.raises(StreamingQueryException, match="made-up stop"):
        job(*job_args)
    assert_matches_sql(job(*job_args), sql, awkward_tables)


def test_arrival_counts_match_sql_when_loads_span_batches(spark, tmp_path, monkeypatch):
    tables = make_edge_case_rows(seed=2)
    quarterly_rows = [
        (*fields, START + timedelta((loaded_at - START).days // 90))
        for *fields, loaded_at in tables[LINES]
    ]
    source = write_tables(tmp_path / "in", **tables | {LINES: quarterly_rows})
    quarterly_rows.sort(key=lambda row: row[7])
    early_rows = [row for row in quarterly_rows if row[7] < START + timedelta(6)]
    job_args = (
        spark,
        Feed(tmp_path / "feed", files_per_batch=1),
        tmp_path / "out",
        source,
    )

    write_feed_files(tmp_path / "feed", LINES, early_rows, parts=2)
    fail_once_after_batch(monkeypatch, "arrival_counts", 2)
    with pytest.raises(StreamingQueryException, match="made-up stop"):
        lines.stream_true_return_counts(*job_args)
    early_counts = collect_rows(lines.stream_true_return_counts(*job_args))
    assert len(early_counts) == len({row[:4] for row in early_rows if row[4] == "N"})

    write_feed_files(
        tmp_path / "feed",
        LINES,
        quarterly_rows[len(early_rows) :] + early_rows[:50],
        parts=1,
        first=2,
    )
    final_df = lines.stream_true_return_counts(*job_args)
    assert_matches_sql(final_df, results_sql.COUNTS_ON_ARRIVAL, source)
    assert set(early_counts) <= set(collect_rows(final_df))


def test_late_arriving_return_still_gets_a_count(spark, tmp_path):
    source = write_tables(tmp_path / "in", customer_links=[("A", 1, 9), ("A", 2, 9)])
    feed = Feed(tmp_path / "feed", files_per_batch=5)
    loaded_at = START + timedelta(9)
    for transaction_id in (1, 2):
        new_rows = [
            make_line(
                transaction_id, START + timedelta(transaction_id), loaded=loaded_at
            )
        ]
        write_feed_files(feed.folder, LINES, new_rows, parts=1, first=transaction_id)
        counts_df = lines.stream_true_return_counts(
            spark, feed, tmp_path / "out", source
        )
    assert_same_rows(counts_df["transaction_id", "num_true_ret"], [(1, 0), (2, 1)])


def test_compaction_preserves_rows_and_lets_readers_skip_earlier_batches(
    spark, tmp_path
):
    schema = {"day": "bigint", "total": "bigint"}
    totals = UpsertTable(
        Store(spark, tmp_path), "totals", schema, ["day"], compact_after=3
    )
    for batch_id in range(4):
        totals.accumulate(
            batch_id,
            spark.range(batch_id, batch_id + 2).selectExpr("id day", "1L total"),
        )
    assert_same_rows(
        totals.state(4), [(0, 1, 0), (1, 2, 1), (2, 2, 2), (3, 2, 3), (4, 1, 3)]
    )
    scanned_dirs = {
        file.split(f"{tmp_path}/")[1].rsplit("/", 1)[0]
        for file in totals.read().inputFiles()
    }
    assert scanned_dirs == {"compacted/totals/batch=2", "totals/batch=3"}


def test_small_batch_with_late_row_scans_and_shuffles_few_history_rows(spark, tmp_path):
    history_df = spark.range(0, 400_000, 1, 2).selectExpr(
        "id",
        "id DIV 4 AS customer",
        "timestampadd(DAY, id % 400, TIMESTAMP_NTZ '2023-01-01') AS at",
    )
    schema = dict(history_df.dtypes)
    store = Store(spark, tmp_path)
    by_day = DeduplicatedTable(store, "by_day", schema, ["id"], "at")
    by_customer = BatchTable(store, "by_customer", schema, ["customer"])
    by_day.write(0, history_df.filter("id != 399"))
    by_customer.write(0, history_df)
    batch_df = history_df.filter("id IN (8000, 399)")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for result_df, expected_count in (
            (by_day.unseen(1, batch_df), 1),
            (by_customer.find(1, batch_df), 8),
        ):
            assert len(result_df.collect()) == expected_count
            assert (
                0 < metric_total(result_df, "Scan parquet", "numOutputRows") <= 12_000
            )
            assert metric_total(result_df, "Exchange", "shuffleRecordsWritten") <= 20


def test_void_is_emitted_updated_and_retracted_as_purchase_lines_arrive(
    spark, tmp_path
):
    def ingest_and_get_gaps(file_index, *new_rows):
        write_feed_files(tmp_path / "feed", LINES, new_rows, parts=1, first=file_index)
        voids_df = lines.stream_void_detection(
            spark, Feed(tmp_path / "feed"), tmp_path / "out"
        )
        return [row["gap_seconds"] for row in voids_df.collect()]

    def make_purchase(item, seconds_earlier):
        return make_line(1, START - timedelta(seconds=seconds_earlier), item, "Y")

    assert ingest_and_get_gaps(0, make_line(2, START, original=1)) == []
    assert ingest_and_get_gaps(1, make_purchase(1, 10)) == [10]
    assert ingest_and_get_gaps(2, make_purchase(2, 299)) == [299]
    assert ingest_and_get_gaps(3, make_purchase(3, 300)) == []


def grow_and_compare(
    spark, folder: Path, job, feed: str, sql: str, output: str
) -> None:
    tables = make_edge_case_rows()
    source = Path(write_tables(folder / "in", **tables))
    (source / f"{feed}.parquet").unlink()
    timestamps = sorted({row[-1] for row in tables[feed]})
    for file_index in range(4):
        file_rows = [
            row
            for row in tables[feed]
            if 4 * timestamps.index(row[-1]) // len(timestamps) == file_index
        ]
        write_table(
            source / f"{feed}.parquet" / f"{file_index}.parquet", feed, file_rows
        )
        result_df = job(spark, source, folder / "out")
        assert_matches_sql(result_df, sql, source)
    snapshot_df = read_output_snapshot(spark, folder / "out", output)
    assert_same_rows(snapshot_df, result_df.select(*snapshot_df.columns))


def test_streams_match_batch_results_as_source_files_are_added(spark, tmp_path):
    cases = [
        partial(grow_and_compare, spark, tmp_path / case[3], *case)
        for case in INCREMENTAL_JOBS
    ]
    run_concurrently(spark, cases)


def test_rows_are_scored_exactly_once_as_source_files_are_added(spark, tmp_path):
    rows = make_learnable_rows()
    for file_index in range(4):
        write_table(
            tmp_path / "feature_rows" / f"{file_index}.parquet",
            "feature_rows",
            rows[file_index::4],
        )
        scored_df = scores.stream_score_returns(
            spark, tmp_path, tmp_path / "out", None, SMALL_MODELS
        )
        assert_same_rows(
            scored_df.select("row_id"),
            [(n,) for n in range(600) if n % 4 <= file_index],
        )
    with pytest.raises(SourceError, match="has changed"):
        scores.stream_score_returns(
            spark, Feed(tmp_path / "feature_rows"), tmp_path / "out"
        )


def test_batch_size_is_configurable_and_invalid_sale_codes_are_quarantined(
    spark, awkward_tables, tmp_path
):
    with temporary_settings(
        spark, {BATCH_ROWS_SETTING: str(len(make_edge_case_rows()[LINES]) // 5 + 1)}
    ):
        lines.stream_line_ingest(spark, awkward_tables, tmp_path)
    assert len(list((tmp_path / "clean_lines").glob("batch=*"))) == 5
    invalid_sale_sql = f"SELECT DISTINCT transaction_id, sale FROM {LINES} WHERE sale NOT IN ('Y', 'N')"
    quarantined_df = read_output_snapshot(spark, tmp_path, "quarantined_lines")
    assert quarantined_df.count() == quarantined_df.distinct().count() > 0
    assert_matches_sql(
        quarantined_df["transaction_id", "sale"].distinct(),
        invalid_sale_sql,
        awkward_tables,
    )
    with pytest.raises(SourceError, match="read it with current_rows"):
        Store(spark, tmp_path).read("clean_lines")


def test_streamed_scores_match_batch_scores_after_restart(
    spark, learnable_tables, tmp_path
):
    scores.stream_score_returns(
        spark, learnable_tables, tmp_path, settings=SMALL_MODELS
    )
    # Delete the last batch's commit file so it is reprocessed, as it would be after a crash.
    for commit_file in (tmp_path / "checkpoints" / "scored_rows" / "commits").glob(
        "*2*"
    ):
        commit_file.unlink()
    streamed_df = scores.stream_score_returns(spark, learnable_tables, tmp_path)
    features_df = as_source(spark, learnable_tables).feature_rows("submitted_at")
    batch_scores_df = load_bundle(Store(spark, tmp_path), scores.STREAM_BUNDLE).score(
        features_df
    )
    expected_df = batch_scores_df.selectExpr(
        "*", "int(days_since_last_return IS NULL) AS is_first_return"
    )
    assert_same_rows(streamed_df, expected_df.select(*streamed_df.columns))


def test_replay_resumes_after_interrupted_staging_or_delivery(
    spark, awkward_tables, tmp_path
):
    replay = resolve_feed(awkward_tables, LINES, Store(spark, tmp_path))
    partial_write_path = (
        tmp_path / "replay" / LINES / "rows-0" / "delivery=0" / "torn.parquet"
    )
    write_table(partial_write_path, LINES, [make_line(1, START)])
    assert len(list(islice(replay.deliveries(), 2))) == 2
    assert len(list(replay.deliveries())) == 2
    delivered_df = spark.read.parquet(replay.folder, recursiveFileLookup=True)
    assert_same_rows(delivered_df, as_source(spark, awkward_tables).read(LINES))


@pytest.mark.parametrize("job", [lines.stream_line_ingest, incremental_feature_refresh])
def test_rerun_rejects_changed_source_table(spark, tmp_path, job):
    rows = [make_line(1, START), make_line(2, START)]
    job(
        spark,
        write_tables(tmp_path / "before", transaction_lines=rows[:1]),
        tmp_path / "out",
    )
    with pytest.raises(SourceError, match="has changed"):
        job(
            spark,
            write_tables(tmp_path / "after", transaction_lines=rows),
            tmp_path / "out",
        )


def test_rejects_checkpoint_without_feed_and_ledger_with_missing_batch(spark, tmp_path):
    (tmp_path / "checkpoints" / "clean_lines").mkdir(parents=True)
    with pytest.raises(SourceError, match="names no feed"):
        lines.stream_line_ingest(spark, Feed(tmp_path), tmp_path)
    with pytest.raises(SourceError, match="lacks batch 2"):
        Ledger(Store(spark, tmp_path), "voids").add(3, table(spark, LINES, []))


def test_missing_feed_or_lookup_tables_raise_source_error(spark, tmp_path):
    with pytest.raises(SourceError, match="Feed folder not found"):
        lines.stream_line_ingest(spark, Feed(tmp_path / "feed"))
    with pytest.raises(SourceError, match="besides its feed"):
        lines.stream_customer_profiles(spark, Feed(tmp_path))


def test_refresh_recovers_from_failure_and_is_idempotent(
    spark, awkward_tables, tmp_path, monkeypatch
):
    fail_once_after_batch(monkeypatch, "ledgers/history_features/returns", 1)
    with pytest.raises(RuntimeError, match="made-up stop"):
        incremental_feature_refresh(spark, awkward_tables, tmp_path)
    for _ in range(2):
        merged_df = incremental_feature_refresh(spark, awkward_tables, tmp_path)
        assert_matches_sql(merged_df, results_sql.REFRESHED_FEATURES, awkward_tables)
    tables = as_source(spark, awkward_tables)
    history = HistoryTable(Store(spark, tmp_path), tables)
    with pytest.raises(ValueError, match="Load 2 has to be merged"):
        history.apply(3, tables.read(LINES))
    history.apply(2, tables.read(LINES))
    assert_same_rows(
        history.read(), [(*row[:-1], "unchanged") for row in collect_rows(merged_df)]
    )


def test_refresh_with_shuffled_loads_matches_full_rebuild(spark, awkward_tables):
    rows = make_edge_case_rows()[LINES]
    random.Random(7).shuffle(rows)
    history = HistoryTable(Store(spark), as_source(spark, awkward_tables))
    for load_id, load_rows in enumerate([rows[60:], rows[20:60], rows[:20]]):
        history.apply(load_id, table(spark, LINES, load_rows))
    expected = run_sql(results_sql.REFRESHED_FEATURES, awkward_tables).drop_columns(
        "merge_action"
    )
    assert_same_rows(history.read().drop("merge_action"), expected)
