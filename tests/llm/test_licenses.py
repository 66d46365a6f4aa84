import random
import textwrap
from pathlib import Path

import pytest

from tests.llm import corpora
from voltloom.llm import queries
from voltloom.llm.license_texts import FULL_TEXTS, HEADERS, LONG_TEXT_DIGESTS
from voltloom.llm.licenses import read_license_folder, scan_licenses

MIT = FULL_TEXTS["MIT"][1]
BSD = FULL_TEXTS["BSD-3-Clause"][1]
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
PROSE = corpora.generate_prose(random.Random(1), 60)

# The copyright holders are fictitious.
CASES = {
    "plain": (MIT, ["MIT"], True),
    "titled and signed": (
        f"MIT License\n\nCopyright (c) 2021 Ann Example\n{MIT}",
        ["MIT"],
        True,
    ),
    "upper case": (MIT.upper(), ["MIT"], True),
    "rewrapped in a comment": (
        textwrap.indent(textwrap.fill(MIT, 37), " * "),
        ["MIT"],
        True,
    ),
    "other quotes and line ends": (
        MIT.replace('"', "“").replace("\n", "\r\n"),
        ["MIT"],
        True,
    ),
    "other spellings": (
        MIT.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace("HOLDER", "OWNER"),
        ["MIT"],
        True,
    ),
    "a line that begins with the word copyright": (
        MIT.replace("above copyright", "above\ncopyright"),
        ["MIT"],
        True,
    ),
    "bullets and reserved rights": (
        "© 2019 Example Ltd. All rights reserved.\n"
        + BSD.replace("1.", "*").replace("2.", "(b)"),
        ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
        True,
    ),
    "a changed word": (MIT.replace("free of charge", "for a fee"), [], False),
    "an added clause": (MIT + "The Software shall not be sold.", [], False),
    "a header paragraph": (f"{HEADERS['MPL-2.0']}\n{PROSE}", ["MPL-2.0"], False),
    "two notices": (
        f"// SPDX-License-Identifier: Apache-2.0\n{PROSE}\nLicenced under CC BY-SA 4.0!",
        ["Apache-2.0", "CC-BY-SA-4.0"],
        False,
    ),
    "a notice after a copyright": (
        f"Copyright 2020 Ann Example. Released under the GNU GPL v2.\n{PROSE}",
        ["GPL-2.0-only"],
        False,
    ),
    "a notice after a very long text": (
        f"{PROSE * 5000}\nAll rights reserved.",
        [ALL_RIGHTS_RESERVED],
        False,
    ),
    "a denied notice": ("This work is not released under the MIT License.", [], False),
    "a copyright alone": ("Copyright (c) 2020 Ann Example", [], False),
    "empty": ("", [], False),
    "null": (None, [], False),
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(CASES.values())]
    rows += [(None, MIT), (None, BSD), (100, MIT), (100, MIT)]
    licenses_df = scan_licenses(
        corpora.with_clashing_columns(corpora.create_documents(spark, rows))
    )
    corpora.assert_no_python_udfs(licenses_df)
    return [tuple(row) for row in licenses_df.collect()]


@pytest.mark.parametrize("case", CASES)
def test_license_matching_ignores_formatting_but_not_wording(found, case):
    assert ([*CASES].index(case), *CASES[case][1:]) in found


def test_duplicate_and_null_ids_aggregate_to_one_row_each(found):
    assert len(found) == len(CASES) + 2
    assert (None, ["BSD-3-Clause", "MIT"], True) in found and (
        100,
        ["MIT"],
        True,
    ) in found


def test_loads_known_licenses_from_directory(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Share this with care.\n\nNever sell it.\n")
    (tmp_path / "Twin.txt").write_text("Share this with care; never sell it")
    docs = corpora.create_documents(
        spark, [(1, "SHARE this with care - never sell it."), (2, MIT)]
    )
    licenses_df = scan_licenses(docs, read_license_folder(spark, str(tmp_path)))
    assert sorted(licenses_df.collect()) == [
        (1, ["Own-1.0", "Twin"], True),
        (2, [], False),
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="this system ships no licence texts"
)
def test_matches_long_licenses_by_digest(spark):
    texts = [path.read_text().upper() for path in SYSTEM_LICENSES.iterdir()]
    licenses_df = scan_licenses(
        corpora.create_documents(spark, enumerate(texts))
    ).where("is_license_text")
    assert {name for row in licenses_df.collect() for name in row.licenses} >= {
        *LONG_TEXT_DIGESTS
    }


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(corpora.create_documents(spark, [])).collect() == []


def test_detects_license_notices_in_corpus(spark):
    notices = {
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    }
    expected = {
        row["doc_id"]: ",".join(
            sorted(map(notices.get, notices.keys() & row["text"].split("\n")))
        )
        for row in corpora.read_corpus_rows()
    }
    licenses_df = queries.document_licenses(spark, corpora.corpus_dir())
    assert any(expected.values())
    assert dict(licenses_df.select("doc_id", "licenses").collect()) == expected
