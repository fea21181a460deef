"""Check that lookups scan only the data they need and always reflect the current source table."""

import pytest

from returnrisk.schemas import TABLE_SCHEMAS, TRANSACTION_KEY
from returnrisk.session import temporary_settings
from returnrisk.sources.batches import BatchTable
from returnrisk.sources.lookups import LookupTable
from returnrisk.sources.store import Store
from returnrisk.sources.tables import as_source
from tests.made_up import write_table
from tests.support import assert_same_rows, metric_total, table

LINKS = "customer_links"


def lookup_links(spark, source, destination, *transaction_ids):
    """Look up customer links for retailer A's transactions, simulating a new run on each call."""
    store = Store(spark, destination)
    tables = as_source(spark, source)
    links = LookupTable(
        store, "links", tables, LINKS, list(TABLE_SCHEMAS[LINKS]), TRANSACTION_KEY
    )
    return links.find(
        table(spark, LINKS, [("A", txn_id) for txn_id in transaction_ids])
    )


@pytest.fixture
def copied_rows(monkeypatch) -> list[int]:
    """Record the row count of every BatchTable part written during the test."""
    row_counts, original_write = [], BatchTable.write

    def write_and_count(self, part, df):
        row_counts.append(original_write(self, part, df).count())

    monkeypatch.setattr(BatchTable, "write", write_and_count)
    return row_counts


def test_lookup_scans_and_shuffles_few_rows_of_large_partitioned_table(spark, tmp_path):
    links_df = spark.range(0, 400_000, 1, 2).selectExpr(
        "'A' AS retailer_id", "id AS transaction_id", "id DIV 4 AS customer_id"
    )
    links_df.write.partitionBy("retailer_id").parquet(str(tmp_path / LINKS))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = lookup_links(spark, tmp_path, tmp_path / "out", 8, 399_999)
        assert sorted(result.collect()) == [("A", 8, 2), ("A", 399_999, 99_999)]
    assert 0 < metric_total(result, "Scan parquet", "numOutputRows") <= 12_000
    assert metric_total(result, "Exchange", "shuffleRecordsWritten") <= 20


def test_loads_incrementally_until_file_is_modified_or_deleted(
    spark, tmp_path, copied_rows
):
    source = tmp_path / "with space, 100%"
    first_file, second_file = (
        source / LINKS / f"{number}.parquet" for number in (1, 2)
    )

    def get_customer_ids():
        result = lookup_links(spark, source, tmp_path / "out", 1, 2, 3)
        return sorted(row.customer_id for row in result.collect())

    write_table(first_file, LINKS, [("A", 1, 10), ("A", 2, 20)])
    assert get_customer_ids() == get_customer_ids() == [10, 20]
    write_table(second_file, LINKS, [("A", 3, 30)])
    assert get_customer_ids() == [10, 20, 30]
    assert copied_rows == [2, 1]
    write_table(first_file, LINKS, [("A", 1, 11), ("A", 2, 20)])
    assert get_customer_ids() == [11, 20, 30]
    second_file.unlink()
    assert get_customer_ids() == [11, 20]
    assert copied_rows == [2, 1, 3, 2]


def test_failure_before_manifest_write_does_not_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    def fail_manifest_write(self, copied):
        raise RuntimeError("made-up stop")

    rows = [("A", 1, 10), ("A", 2, 20)]
    write_table(tmp_path / LINKS / "1.parquet", LINKS, rows[:1])
    lookup_links(spark, tmp_path, tmp_path / "out", 1)
    write_table(tmp_path / LINKS / "2.parquet", LINKS, rows[1:])
    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patched.setattr(LookupTable, "_record", fail_manifest_write)
        lookup_links(spark, tmp_path, tmp_path / "out", 1)
    assert_same_rows(lookup_links(spark, tmp_path, tmp_path / "out", 1, 2), rows)


def test_source_without_file_listing_is_reloaded_on_every_run(spark, tmp_path):
    source = Store(spark, tmp_path / "in")
    for customer_id in (10, 11):
        source.replace(LINKS, table(spark, LINKS, [("A", 1, customer_id)]))
        assert_same_rows(
            lookup_links(spark, source, tmp_path / "out", 1), [("A", 1, customer_id)]
        )
