"""Test licence detection on licence notices and likely false positives."""

import random
import textwrap

import pytest

from terrasift.llm import jobs
from terrasift.llm.license_scan import LicenseMatcher, scan_licenses
from tests.llm.corpora import (
    assert_input_columns_preserved,
    documents,
    stored,
    with_clashing_columns,
)

MIT = """Copyright (c) 2020 Someone. Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal in the Software without restriction,
including the rights to sublicense, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
BSD_PREAMBLE = """All rights reserved. Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = "3. The name of the author may not be used to endorse or promote products derived from this software.\n"
GNU_NOTICE_TEMPLATE = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General
Public License as published by the Free Software Foundation; either version {} of the License, or (at your option)
any later version. See the GNU General Public License for more details."""
APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Software distributed under the License is distributed on an "AS IS" BASIS."""
SPDX_PREFIX = "SPDX-License-Identifier: "

# Each case is (text, expected licences, expected needs_review).
CASES = {
    "mit": (MIT, ["MIT"], False),
    "in a comment": (
        f"/*\n{textwrap.indent(MIT, ' * ', lambda _: True)}\n */\nint x;",
        ["MIT"],
        False,
    ),
    "two clauses": (
        BSD_PREAMBLE + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE,
        ["BSD-2-Clause"],
        False,
    ),
    "three clauses": (
        BSD_PREAMBLE + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        False,
    ),
    "wrong order": (
        BSD_PREAMBLE + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE,
        ["LicenseRef-All-Rights-Reserved"],
        True,
    ),
    "extra clause": (
        f"{BSD_PREAMBLE}{BSD_SOURCE_CLAUSE}It may not be sold.\n{BSD_BINARY_CLAUSE}",
        ["LicenseRef-All-Rights-Reserved"],
        True,
    ),
    "or later": (GNU_NOTICE_TEMPLATE.format("", "2"), ["GPL-2.0-or-later"], False),
    "lesser": (
        GNU_NOTICE_TEMPLATE.format("Lesser ", "2.1"),
        ["LGPL-2.1-or-later"],
        False,
    ),
    "one version": (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        False,
    ),
    "no version": ("Released under the GPL.", ["GPL"], False),
    "short form": ("Licence: GPLv3+", ["GPL-3.0-or-later"], False),
    "abbreviation": (
        "This Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        False,
    ),
    "tag": (
        "// SPDX-License-Identifier: Apache-2.0 OR MIT\nint x;",
        ["Apache-2.0", "MIT"],
        False,
    ),
    "later first": (
        SPDX_PREFIX + "GPL-2.0-or-later OR MIT",
        ["GPL-2.0-or-later", "MIT"],
        False,
    ),
    "later last": (
        SPDX_PREFIX + "(LGPL-2.1-only OR GPL-3.0-or-later) */",
        ["GPL-3.0-or-later", "LGPL-2.1-only"],
        False,
    ),
    "older tags": (
        f"<!-- {SPDX_PREFIX}GPL-2.0+-->\n{SPDX_PREFIX}LGPL-2.1",
        ["GPL-2.0-or-later", "LGPL-2.1-only"],
        False,
    ),
    "unknown tag": (SPDX_PREFIX + "MIT AND SSPL-1.0", ["MIT"], True),
    "exception": (
        SPDX_PREFIX + "GPL-2.0-only WITH Classpath-exception-2.0",
        ["GPL-2.0-only"],
        True,
    ),
    "longer tag": (SPDX_PREFIX + "MIT-0", ["MIT-0"], False),
    "unknown longer tag": (SPDX_PREFIX + "BSD-3-Clause-Clear", [], True),
    "two in prose": (
        "Licensed under the LGPL v2.1 or the GPL v3+.",
        ["GPL-3.0-or-later", "LGPL-2.1-only"],
        False,
    ),
    "second unknown": (
        "Released under the MIT License with the Commons Clause.",
        ["MIT"],
        True,
    ),
    "restricted": (f"{MIT} Commercial use is prohibited.", ["MIT"], True),
    "restricted at once": (
        "Licensed under the MIT License for research purposes only.",
        ["MIT"],
        True,
    ),
    "no licence to restrict": ("Smoking is prohibited under this roof.", [], False),
    "contraction": ("This code isn't licensed under the MIT License.", [], True),
    "one but not the other": (
        "Released under the MIT License, not the GPL.",
        ["MIT"],
        False,
    ),
    "padded": (MIT.replace(" ", " " * 2000), ["MIT"], False),
    "commons": (
        "menu | home\nLicensed under CC BY-NC-SA 4.0.\nmore",
        ["CC-BY-NC-SA-4.0"],
        False,
    ),
    "link": (
        "See https://creativecommons.org/licenses/by/4.0/ for reuse.",
        ["CC-BY-4.0"],
        False,
    ),
    "header": (APACHE_NOTICE, ["Apache-2.0"], False),
    "denied": ("This code is not licensed under the MIT License.", [], True),
    "unknown": ("Licensed under the Frobnicator Licence.", [], True),
    "mere words": ("She studied at MIT. The Apache fought under Geronimo.", [], False),
    "very long": (
        "word " * 200_000 + "\nReleased under the MIT License.",
        ["MIT"],
        False,
    ),
    "empty": ("", [], False),
    "null": (None, [], False),
}


@pytest.fixture(scope="module")
def scanned(spark):
    docs = with_clashing_columns(
        documents(spark, [(None, text) for text, _, _ in CASES.values()] * 2)
    )
    return scan_licenses(docs.selectExpr("*", "0 AS licenses")).collect()


@pytest.mark.parametrize("case", CASES)
def test_detects_licenses_and_sets_review_flag(scanned, case):
    text, licenses, needs_review = CASES[case]
    assert [
        (row.licenses, row.needs_review) for row in scanned if row.text == text
    ] == [(licenses, needs_review)] * 2


def test_reports_license_sentences_in_order(scanned):
    assert scanned[0].license_sentences == ["mit-permission", "mit-condition", "as-is"]
    assert_input_columns_preserved(scanned)


def test_keyword_prefilter_does_not_change_results(spark):
    rng = random.Random(0)
    lines = [
        line
        for text, _, _ in CASES.values()
        if text and len(text) < 1000
        for line in text.splitlines()
    ]
    texts = [
        *lines,
        *(
            rng.choice(" \n").join(rng.choices(lines, k=rng.randint(2, 5)))
            for _ in range(400)
        ),
    ]
    actual = (
        scan_licenses(documents(spark, enumerate(texts)))
        .drop("doc_id", "text")
        .collect()
    )
    assert list(map(tuple, actual)) == list(
        map(LicenseMatcher(keywords=[""]).findings, texts)
    )


def test_handles_empty_table(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_job_detects_all_licenses_in_sample_data(spark, learning_dir):
    license_by_phrase = {
        "Apache License": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "General Public License": "GPL-3.0-only",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
    }
    texts = stored(learning_dir, "documents", "doc_id", "text")
    expected = {
        doc_id: [name for phrase, name in license_by_phrase.items() if phrase in text]
        for doc_id, text in texts.items()
    }
    assert (
        dict(
            jobs.list_licenses(spark, learning_dir)
            .select("doc_id", "licenses")
            .collect()
        )
        == expected
    )
