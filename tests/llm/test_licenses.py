"""Test license detection rules on public license text. Copyright holders are fictitious."""

from tapeline.llm.license_rules import RULES, SENTENCE_PATTERNS
from tapeline.llm.licenses import scan_licenses
from tapeline.llm.queries import document_licenses, read_corpus_table
from tests.compare import physical_plan
from tests.llm.corpora import collect_by_id, documents

COPYRIGHT_NOTICE = "Copyright (c) 2021 Example Works. All rights reserved.\n\n"
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal in the Software
without restriction, subject to the following conditions:

"""
MIT_CONDITION = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software. """
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NAME = """ * 3. Neither the name of the holder nor the names of its contributors may be used to
 *    endorse or promote products derived from this software without permission.
"""
GNU_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
CASES = [
    (COPYRIGHT_NOTICE + MIT_GRANT + MIT_CONDITION + WARRANTY_DISCLAIMER, ["MIT"]),
    (MIT_GRANT + WARRANTY_DISCLAIMER, ["MIT-0"]),
    (MIT_GRANT + "Bring a cake on Fridays. " + MIT_CONDITION, []),
    (
        COPYRIGHT_NOTICE + BSD_GRANT + BSD_SOURCE + BSD_BINARY + WARRANTY_DISCLAIMER,
        ["BSD-2-Clause"],
    ),
    (
        COPYRIGHT_NOTICE + BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_NAME,
        ["BSD-3-Clause"],
    ),
    (BSD_GRANT + BSD_BINARY + BSD_SOURCE, []),
    (GNU_HEADER.format("", "3"), ["GPL-3.0-or-later"]),
    (GNU_HEADER.format("Lesser ", "2.1"), ["LGPL-2.1-or-later"]),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
    ),
    ("Released under GPLv2+", ["GPL-2.0-or-later"]),
    ("// SPDX-License-Identifier: LGPL-2.1-only", ["LGPL-2.1-only"]),
    ('Licensed under the Apache License, Version 2.0 (the "License");', ["Apache-2.0"]),
    (
        "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
    ),
    ("some words\nLicensed under CC BY-NC 4.0.\nmore words", ["CC-BY-NC-4.0"]),
    (
        "Licenced under a Creative Commons Attribution-ShareAlike 3.0 licence",
        ["CC-BY-SA-3.0"],
    ),
    ("RELEASED UNDER MIT\nLicensed under CC0\nReleased under MIT", ["CC0-1.0", "MIT"]),
    ("Licensed under the Teapot Licence.", ["LicenseRef-Unknown"]),
    (COPYRIGHT_NOTICE, ["LicenseRef-All-Rights-Reserved"]),
    ("This is not licensed under the MIT License.", []),
    ("She studied the MIT License and lost her driving licence.", []),
]


def test_detects_licenses_from_ordered_sentences(spark):
    scanned_df = scan_licenses(documents(spark, [text for text, _ in CASES]))
    results = collect_by_id(scanned_df, "licensing")
    assert [row.licenses for row in results] == [licenses for _, licenses in CASES]
    assert (
        results[0].sentences
        == "copyright rights_reserved mit_grant mit_condition as_is".split()
    )


def test_rules_reference_only_known_sentence_patterns():
    assert {
        name.rstrip("?") for _, rule in RULES for name in rule.split()
    } <= SENTENCE_PATTERNS.keys()


def test_license_scan_handles_edge_cases_without_python_udfs(spark, odd_corpus):
    result_df = document_licenses(spark, odd_corpus)
    rows = result_df.collect()
    assert len(rows) == read_corpus_table(spark, odd_corpus, "documents").count()
    assert [row for row in rows if row[1:] != ([], [])] == [
        (13, ["MIT"], ["under_MIT"])
    ]
    assert "Python" not in physical_plan(result_df)
