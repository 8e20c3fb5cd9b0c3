"""Tests for license detection on reformatted and modified license texts, and on the sample documents' notices."""

import textwrap
from pathlib import Path

import pytest

from slopewise.llm.jobs import license_findings
from slopewise.llm.license_scan import known_licenses, scan_licenses
from slopewise.llm.license_texts import known_texts
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    sort_rows,
    create_numbered_documents,
    prose,
    read_document_rows,
)

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def get_license_text(license_id: str) -> str:
    return next(
        text for identifier, _, text in known_texts() if identifier == license_id
    )


def test_detects_all_sample_notices(spark, sample_dir):
    expected = [
        (
            doc_id,
            ",".join(
                sorted({NOTICES[line] for line in text.split("\n") if line in NOTICES})
            ),
        )
        for doc_id, text, _ in read_document_rows(sample_dir)
    ]
    assert sort_rows(
        license_findings(spark, sample_dir).select("doc_id", "licenses")
    ) == sort_rows(expected)


def test_each_known_text_matches_only_its_own_license(spark):
    entries = list(known_texts())
    result = (
        scan_licenses(
            create_numbered_documents(spark, (text for _, _, text in entries))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:] for row in result] == [
        ([identifier], category, True) for identifier, category, _ in entries
    ]


def test_ignores_formatting_but_rejects_modified_wording(spark, as_if_large):
    # The copyright holders are fictional.
    mit = get_license_text("MIT")
    bsd = get_license_text("BSD-3-Clause")
    mit_variant = (
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "”")
        .upper()
    )
    commented_bsd = textwrap.indent(
        f"© 2020 Jo Doe\nAll rights reserved.{bsd}".replace("HOLDER OR", "OWNER OR"),
        " * ",
    )
    cases = {
        "The MIT Licence\r\nCopyright (c) Jo Doe\r\n\r\n"
        + textwrap.fill(mit_variant): (["MIT"], "permissive", True),
        bsd.replace("\n1.", "\n(a)").replace("\n2.", "\n*"): (
            ["BSD-3-Clause"],
            "permissive",
            True,
        ),
        commented_bsd: (["BSD-3-Clause"], "permissive", True),
        f"{prose(1)}\n{mit}\n\n{prose(2)}\n# licenced under GPLv3": (
            ["GPL-3.0-only", "MIT"],
            "copyleft",
            False,
        ),
        mit.replace("free of charge", "for a fee"): ([], None, False),
        f"{mit} It shall be used for good.": ([], None, False),
        "Not released under the MIT License.": ([], None, False),
        "Copyright 2020 Jo Doe": ([], None, False),
    }
    result = (
        scan_licenses(create_numbered_documents(spark, cases))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:] for row in result] == list(cases.values())


def test_allows_copyright_holder_name_in_license_body(spark):
    # The copyright holder is fictional.
    bsd = get_license_text("BSD-3-Clause").replace(
        "the copyright holder nor", "Example\nWorks, Inc. nor"
    )
    bsd = bsd.replace("THE COPYRIGHT HOLDERS", "EXAMPLE WORKS").replace(
        "THE COPYRIGHT HOLDER", "EXAMPLE WORKS"
    )
    texts = [
        f"Copyright (c) 2020 Example Works\nAll rights reserved.{bsd}",
        bsd.replace("without specific", "with"),
    ]
    result = (
        scan_licenses(create_numbered_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:] for row in result] == [
        (["BSD-3-Clause"], "permissive", True),
        ([], None, False),
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(),
    reason="this system keeps no copies of the long licenses",
)
def test_matches_long_licenses_by_digest(spark):
    files = {
        "Apache-2.0": "Apache-2.0",
        "GPL-3": "GPL-3.0-only",
        "LGPL-3": "LGPL-3.0-only",
        "MPL-2.0": "MPL-2.0",
    }
    texts = [
        textwrap.indent((SYSTEM_LICENSES / name).read_text().upper(), "# ")
        for name in files
    ]
    result = (
        scan_licenses(create_numbered_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licenses, row.is_license) for row in result] == [
        ([identifier], True) for identifier in files.values()
    ]


def test_normalization_is_consistent_with_precomputed_digests(spark):
    bsd_digest = "d528bc8648c4460784413cea2504e9090c2d8f734c2cbd0c13a01b9f02437575"
    assert ("BSD-3-Clause", "permissive", bsd_digest) in known_licenses(spark).collect()


def test_handles_edge_cases_in_documents_and_catalog(spark, odd_documents):
    entries = [
        ("own", "new", prose(7)),
        ("twin", "permissive", prose(7)),
        ("blank", None, "..."),
        (None, None, "one"),
    ]
    catalog = spark.createDataFrame(
        [*entries, ("none", None, None)], "license string, category string, text string"
    )
    expected = [
        (7, ["own", "twin"], "new", True) if row[0] == 7 else (row[0], [], None, False)
        for row in EDGE_CASE_ROWS
    ]
    assert sort_rows(scan_licenses(odd_documents, catalog)) == sort_rows(expected)


def test_empty_input_returns_no_findings(no_documents):
    assert scan_licenses(no_documents).count() == 0
