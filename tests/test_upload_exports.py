from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from returnrisk.schemas import FEATURES, LABEL
from returnrisk.sources import exports
from returnrisk.sources.store import Store


@pytest.fixture
def flagged(spark) -> DataFrame:
    """Return flagged rows for 40 uploads, with synthetic notes ending in an invalid UTF-8 byte."""
    return spark.range(200).selectExpr(
        "id % 40 - 3 AS upload_id",
        "if(id % 2 = 0, 0.5D, 1E-4D) AS threshold",
        "id % 4 = 0 AS has_labels",
        "array('note') AS extra_names",
        r"""array(concat('é, "', id, '"\r\n', string(X'FF'))) AS extra_values""",
        "id div 40 + 1 AS review_rank",
        "id AS record_no",
        f"1 AS {LABEL}",
        "1 - id / 1000 AS fraud_probability",
        "1 AS fraud_prediction",
        *[f"id / 7 AS {name}" for name in FEATURES],
    )


def read_file_contents(folder: Path) -> list[tuple[Path, bytes]]:
    files = folder.glob("*/*/*/part-*")
    return sorted(
        (file.parent.relative_to(folder), file.read_bytes()) for file in files
    )


def test_direct_export_matches_spark_writer(spark, flagged, tmp_path, monkeypatch):
    direct_dir = tmp_path / "a folder 100%"
    spark_dir = tmp_path / "plain"
    exports.export_uploads(flagged, Store(spark, direct_dir), rows_per_file=3)
    monkeypatch.setattr(exports, "_write_on_mounted_disk", lambda lines, root: lines)
    exports.export_uploads(flagged, Store(spark, spark_dir), rows_per_file=3)
    assert len(read_file_contents(direct_dir)) == 80 and read_file_contents(
        direct_dir
    ) == read_file_contents(spark_dir)


def test_export_writes_one_file_per_upload_and_overwrites_previous_export(
    spark, flagged, tmp_path
):
    store = Store(spark, f"file://{tmp_path}")
    exports.export_uploads(flagged, store)
    exports.export_uploads(flagged.filter("upload_id < 7"), store)
    assert len(list(tmp_path.glob("*/*/upload=*/*"))) == 10
    assert store.path(exports.UPLOAD_EXPORTS).is_committed()
