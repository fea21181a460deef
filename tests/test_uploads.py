"""Upload parsing matches Python's built-in CSV reader."""

import csv
import io
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from returnrisk.errors import MissingColumnsError, SourceError
from returnrisk.functions.csv import records
from returnrisk.plans.intake import check_upload_columns, parse_feature_uploads
from returnrisk.schemas import FEATURES, LABEL
from returnrisk.session import temporary_settings
from returnrisk.sources.csv_records import read_csv_records
from returnrisk.sources.store import Store
from returnrisk.sources.uploads import read_feature_csv
from tests.made_up import START, write_tables
from tests.support import assert_same_rows, collect_rows, run_sql

BOM = "\N{BYTE ORDER MARK}"
HEADER = ",".join(FEATURES)
ALL_ONES_ROW = ",".join("1" * 12)

csv.field_size_limit(10_000_000)


def split(text):
    reader = csv.reader(io.StringIO((text or "").removeprefix(BOM), newline=""))
    return [record for record in reader if record] or [[]]


def number(field):
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", field, re.ASCII):
        return float(field) if math.isfinite(float(field)) else None
    return None


def expected_header_check(upload_id, text):
    header = split(text)[0]
    missing = [name for name in FEATURES if name not in header]
    extra_count = sum(name not in (*FEATURES, LABEL) for name in header)
    return (
        upload_id,
        len(header),
        ",".join(missing),
        not missing,
        LABEL in header,
        extra_count,
    )


def expected_records(upload_id, text):
    header, *rows = split(text)
    for record_no, record in enumerate(
        rows if set(FEATURES) <= set(header) else [], start=1
    ):
        padded = [field.strip(" ") for field in record] + [""] * len(header)
        fields = [padded[header.index(name)] for name in FEATURES]
        label = number(padded[header.index(LABEL)]) if LABEL in header else None
        null_markers = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")
        has_parse_error = any(
            number(field) is None and field not in null_markers for field in fields
        )
        is_malformed = has_parse_error or len(record) > len(header)
        yield upload_id, record_no, *map(number, fields), {0: 0, 1: 1}.get(
            label
        ), is_malformed


def random_csv(rng):
    """Generate CSV text with shuffled, duplicate and extra columns and edge-case values."""
    valid_values = [
        "1",
        "0",
        "-0",
        "1.0",
        "-2.50",
        ".5",
        "5.",
        "+1e-3",
        " 7 ",
        "",
        "NA",
        "nan",
        "NULL",
    ]
    invalid_values = [
        "1e999",
        "inf",
        "$4.20",
        "1,5",
        "1d",
        "0x1",
        "\t1",
        "1\n",
        "٣",
        ".",
        "Na",
    ]
    invalid_values += ['"', 'a"",\r\n"b']
    header = [
        *FEATURES,
        *rng.choices([LABEL, "note", "a,\nb", "amount", " amount", ""], k=3),
    ]
    rng.shuffle(header)
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer, lineterminator=line_ending, quoting=rng.choice([0, csv.QUOTE_ALL])
    )
    buffer.write(rng.choice(["", BOM]) + rng.choice(["", line_ending * 2]))
    writer.writerow(header[rng.random() < 0.1 :])
    for _ in range(rng.randrange(12)):
        field_count = len(header) + rng.choice([0, 0, 0, 0, 1, -3, -14])
        writer.writerow(
            [rng.choice(valid_values * 12 + invalid_values) for _ in range(field_count)]
        )
        buffer.write(rng.choice(["", "", line_ending]))
    return buffer.getvalue().removesuffix(rng.choice(["", line_ending]))


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory):
    rng = random.Random(5)
    long_note = '"' + 'x"",\n' * 200_000 + '"'
    texts = [
        None,
        "",
        "\n\r\n",
        BOM,
        HEADER,
        HEADER.upper(),
        HEADER.replace(",", ";"),
        '""',
    ]
    texts += [f"note,{HEADER}\n{long_note},{ALL_ONES_ROW}\n \n,\n"]
    texts += [f'{HEADER}{",x" * 5000}\n"1"{"," * 5000}']
    texts += [random_csv(rng) for _ in range(150)]
    upload_rows = [
        (upload_id, "f.csv", START, None, text) for upload_id, text in enumerate(texts)
    ]
    return write_tables(tmp_path_factory.mktemp("uploads"), upload_files=upload_rows)


@pytest.fixture(params=["odd_tables", "sample_tables"])
def uploads(request):
    folder = request.getfixturevalue(request.param)
    return folder, collect_rows(
        run_sql("SELECT upload_id, csv_text FROM upload_files", folder)
    )


def test_header_checks_match_csv_reader(spark, uploads):
    folder, upload_rows = uploads
    assert_same_rows(
        check_upload_columns(spark, folder),
        [expected_header_check(*row) for row in upload_rows],
    )


def test_parsed_records_match_csv_reader(spark, uploads):
    folder, upload_rows = uploads
    expected = [record for row in upload_rows for record in expected_records(*row)]
    assert {record[-1] for record in expected} == {True, False}
    assert_same_rows(parse_feature_uploads(spark, folder), expected)


def test_malformed_quoting_does_not_affect_other_records(spark, tmp_path):
    text = f'{HEADER},note\n{ALL_ONES_ROW},5" nail\n{ALL_ONES_ROW},"never closed\n{ALL_ONES_ROW},fine\n'
    source = write_tables(tmp_path, upload_files=[(1, "f.csv", START, None, text)])
    assert parse_feature_uploads(spark, source).filter("amount = 1").count() == 3


def test_csv_folder_preserves_extra_columns_and_rejects_files_missing_features(
    spark, tmp_path
):
    (folder := tmp_path / "in" / "desk").mkdir(parents=True)
    (folder / "good.CSV").write_text(
        f'store,{HEADER},note\n007,{ALL_ONES_ROW},"a,""b"""\n'
    )
    (folder / "no amounts+1.csv").write_text(",".join(FEATURES[:3] + FEATURES[5:]))
    (folder / "readme.txt").write_text("not an upload")
    parse_feature_uploads(spark, None, tmp_path / "out", csv_folder=tmp_path / "in")
    store = Store(spark, tmp_path / "out")
    extras_df = store.read("upload_records", ["extra_names", "extra_values"])
    assert collect_rows(extras_df) == [(["store", "note"], ["007", 'a,"b"'])]
    rejected_df = store.read("rejected_uploads", ["file_name", "missing_features"])
    assert collect_rows(rejected_df) == [("no amounts+1.csv", "amt_ret,amount")]


def test_bulk_csv_resolves_columns_by_name(spark, tmp_path):
    values = ",".join(["", "NA", *map(str, range(10))])
    (tmp_path / "bulk.csv").write_text(
        f'id,{",".join(reversed(FEATURES))}\n"0\n7",{values}\n'
    )
    row = read_feature_csv(spark, tmp_path / "bulk.csv").rows.first()
    assert [row["id"], *[row[name] for name in FEATURES]] == [
        "0\n7",
        *range(9, -1, -1),
        None,
        None,
    ]


def test_bulk_csv_must_exist_and_have_all_features(spark, tmp_path):
    with pytest.raises(SourceError, match="not found"):
        read_feature_csv(spark, tmp_path / "bulk.csv")
    (tmp_path / "bulk.csv").write_text(",".join(FEATURES[2:]))
    with pytest.raises(MissingColumnsError, match="return_rate, num_pur$"):
        read_feature_csv(spark, tmp_path / "bulk.csv")


def test_bulk_csv_uses_per_file_headers_and_quarantines_bad_records(spark, tmp_path):
    valid_row = ",".join(map(str, range(12)))
    extra_fields_row = f"15,004.86,{valid_row}"
    currency_row = f"$41.20{valid_row[1:]},x"
    (tmp_path / "a.csv").write_text(
        f"{HEADER},desk\n{valid_row}, 7\n{extra_fields_row}\n{currency_row}\n"
    )
    (tmp_path / "b.csv").write_text(
        f'Amount,{",".join(reversed(FEATURES))},desk,desk\nx,{valid_row},,9'
    )
    table = read_feature_csv(spark, tmp_path)
    assert table.rows.columns == [*FEATURES, "Amount_", "desk", "desk_"]
    values = list(map(float, range(12)))
    assert_same_rows(
        table.rows, [(*values, None, " 7", None), (*values[::-1], "x", None, "9")]
    )
    assert_same_rows(
        table.bad_records, [("a.csv", 2, extra_fields_row), ("a.csv", 3, currency_row)]
    )


def test_multi_partition_read_matches_whole_file_parsing(
    spark, tmp_path, both_group_sizes
):
    rng = random.Random(8)
    # Generate random text covering both valid and malformed quoting.
    texts = [
        "".join(rng.choices(['"', '""', ",", "a", "\n", "\r\n"], k=60))
        for _ in range(25)
    ]
    texts += ["\n\r\n", BOM + 'h\n"a\n\nb",5" nail\n' * 300 + '"never closed\nx\n']
    for file_index, text in enumerate(texts):
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert spark.read.text(str(tmp_path / "26.csv")).rdd.getNumPartitions() > 5
        actual_df = read_csv_records(spark, str(tmp_path)).drop("file_id")
    whole_files_df = spark.createDataFrame(
        [(f"{n}.csv", text) for n, text in enumerate(texts)], ["a", "b"]
    )
    assert_same_rows(
        actual_df,
        whole_files_df.select(
            "a", F.posexplode_outer(records(whole_files_df.b))
        ).fillna(0),
    )
