import textwrap
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from returnrisk.llm import queries
from returnrisk.llm.known_licenses import (
    FULL_TEXT_DIGESTS,
    ALL_RIGHTS_RESERVED_ID,
    LICENSE_TEXTS,
)
from returnrisk.llm.licenses import scan_licenses
from returnrisk.session import create_local_df
from tests.llm.corpora import documents, random_text, with_edge_case_rows
from tests.support import assert_same_rows

# Location of the standard license texts on Debian-based systems.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def restyled(text: str) -> str:
    """Reformat a license as a source code comment with a fake copyright header."""
    text = text.replace("license", "licence").replace(" and ", " & ").replace('"', "”")
    paragraphs = (
        text.replace("\n1. ", "\n\n(a) ")
        .replace("\n2. ", "\n\n* ")
        .replace("\n3. ", "\n\niii) ")
    )
    lines = [
        line
        for paragraph in paragraphs.split("\n\n")
        for line in textwrap.wrap(paragraph.swapcase(), 43)
    ]
    return "\r\n".join(
        f" # {line}"
        for line in ["Copyright (c) 2031 Nobody", "All rights reserved.", *lines]
    )


def test_full_text_match_ignores_formatting_but_not_wording(spark):
    rows = [*enumerate(map(restyled, LICENSE_TEXTS.values()))]
    expected = [
        (doc_id, license_id, "document")
        for doc_id, license_id in enumerate(LICENSE_TEXTS)
    ]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    cases = {
        f"The MIT License (MIT)\n\n© 2031 Nobody\n\n{LICENSE_TEXTS['MIT']}": (
            "MIT",
            "document",
        ),
        LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"): (None, None),
        bsd.replace("of the copyright holder", "of Nobody,\nInc."): (
            "BSD-3-Clause",
            "document",
        ),
        bsd.replace("may be used", "must be used"): (None, None),
        f"{random_text(1)}\n\n{LICENSE_TEXTS['GPL-3.0']}\n\n{random_text(2)}\nLicense: ISC": (
            "GPL-3.0",
            "paragraph",
        ),
        f"// SPDX-License-Identifier: MPL-2.0\n{random_text(3)}": ("MPL-2.0", "line"),
        f"{random_text(4)}\nCopyright 2031 Nobody. All Rights Reserved.": (
            ALL_RIGHTS_RESERVED_ID,
            "line",
        ),
        f"Released under the MIT licence\n{random_text(5, 200_000)}\nLicense: 0BSD": (
            "0BSD",
            "line",
        ),
        "It is not released under the MIT License.": (None, None),
    }
    rows += enumerate(cases, start=100)
    expected += [
        (doc_id, *result) for doc_id, result in enumerate(cases.values(), start=100)
    ]
    assert_same_rows(scan_licenses(documents(spark, rows)).drop("licenses"), expected)


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="this system has no published licence texts",
)
def test_long_licenses_match_with_optional_appendix_but_not_extra_terms(spark):
    cases = {}
    for license_id in FULL_TEXT_DIGESTS:
        paths = (
            SYSTEM_LICENSES_DIR / stem
            for stem in (
                license_id,
                license_id.removesuffix(".0"),
                license_id.split("-")[0],
            )
        )
        text = next(filter(Path.exists, paths)).read_text()
        terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
        filled_text = text.replace(
            "[yyyy] [name of copyright owner]", "2031 Nobody"
        ).upper()
        cases |= dict.fromkeys(
            [text, terms, terms + end_marker, filled_text.replace("\n", "\r\n")],
            license_id,
        )
        cases[f"{terms}\nNot for commercial use."] = None
    result_df = scan_licenses(documents(spark, [*enumerate(cases)])).filter(
        "scope = 'document'"
    )
    expected = [
        (doc_id, license_id)
        for doc_id, license_id in enumerate(cases.values())
        if license_id
    ]
    assert_same_rows(result_df.select("doc_id", "license"), expected)


def test_handles_custom_catalog_and_edge_case_rows(spark):
    entries = [
        ("Own", "Use it, kindly."),
        ("Own", "USE IT KINDLY"),
        ("Blank", "?"),
        ("No", None),
        (None, "x"),
    ]
    catalog_df = create_local_df(
        spark, entries, {"license_id": "string", "text": "string"}
    )
    rows = with_edge_case_rows(["use it - kindly", random_text(1)])
    matched = ("Own", "document", ["Own"])
    unmatched = (None, None, [])
    expected = [
        (doc_id, *(matched if doc_id == 1 else unmatched)) for doc_id, _ in rows
    ]
    assert_same_rows(scan_licenses(documents(spark, rows), catalog_df), expected)
    assert scan_licenses(documents(spark, []), catalog_df).isEmpty()


def test_finds_all_license_notices_in_sample(spark, sample_tables):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED_ID,
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            row["doc_id"],
            [
                license_id
                for line, license_id in notices.items()
                if line in row["text"].split("\n")
            ],
        )
        for row in pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()
    ]
    assert_same_rows(
        queries.license_scan(spark, sample_tables).select("doc_id", "licenses"),
        expected,
    )
