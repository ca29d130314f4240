"""Tests for complete, wrapped and partial license notices and plain mentions. All copyright holders are fictional."""

import textwrap

from tests.llm.corpus import create_documents_df, edge_case_documents
from tests.support import assert_rows_equal, executed_plan
from tillhouse.llm.license_catalogue import (
    COMMON_LICENSES,
    PERMISSIVE,
    RESTRICTED,
    Catalogue,
    LicenseRule,
)
from tillhouse.llm.licenses import scan_licenses

MIT = [
    "Copyright (c) 2020 Jo Q. Example.",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the Software.",
]
BSD = [
    "Copyright 2001-2020 Example, Inc. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "3. Neither the name of Example, Inc. nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.',
]
APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
)
LGPL = (
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
    "option) any later version."
)


def make_source_with_header(*sentences: str) -> str:
    return (
        textwrap.indent(textwrap.fill(" ".join(sentences), 50), " * ").replace(
            "\n", "\r\n"
        )
        + "\nint main() {}"
    )


CASES = [
    (
        "Some prose.\nReleased under the MIT License.\nMore prose.",
        ["MIT"],
        "permissive",
    ),
    ("home | about |\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "This work is licensed under the GNU General Public License, version\n3. More.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "Text is available under the Creative Commons Attribution-ShareAlike 3.0 License",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("// SPDX-License-Identifier: GPL-2.0-or-later\ncode", ["GPL-2.0"], "copyleft"),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "\N{COPYRIGHT SIGN} 2021 Example Ltd, all rights reserved",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("License: CC0\nLicense: MIT\nLicense: CC0", ["CC0-1.0", "MIT"], "permissive"),
    (
        "Released under the MIT License. Prose. All rights reserved.",
        ["MIT", "All-Rights-Reserved"],
        "proprietary",
    ),
    (
        "Prose. " * 50_000 + "Licensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    (make_source_with_header(*MIT), ["MIT"], "permissive"),
    (make_source_with_header(*BSD), ["BSD-3-Clause"], "permissive"),
    (make_source_with_header(*BSD[:4], BSD[5]), ["BSD-2-Clause"], "permissive"),
    (make_source_with_header(APACHE), ["Apache-2.0"], "permissive"),
    (make_source_with_header(LGPL), ["LGPL-2.1"], "copyleft"),
    (make_source_with_header(*MIT[:2]), [], "unclear"),
    (make_source_with_header(*reversed(MIT)), [], "unclear"),
    (
        make_source_with_header(*BSD[1:4], "3. You must pay the author.", BSD[5]),
        [],
        "unclear",
    ),
    ("This code is not released under the MIT License.", [], "none"),
    ("We compared the MIT License with the Apache License, Version 2.0.", [], "none"),
]


def test_detects_notices_only_when_complete_and_in_order(spark):
    result_df = scan_licenses(
        create_documents_df(
            spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(CASES)]
        )
    )
    assert_rows_equal(
        result_df.drop("sentences"),
        [(doc_id, *expected) for doc_id, (_, *expected) in enumerate(CASES)],
    )


def test_scan_lists_matched_sentences_without_python_udf_or_shuffle(spark, tmp_path):
    create_documents_df(spark, [(1, make_source_with_header(*MIT))]).write.parquet(
        f"{tmp_path}/documents"
    )
    result_df = scan_licenses(spark.read.parquet(f"{tmp_path}/documents"))
    assert result_df.first().sentences == [
        "COPYRIGHT",
        "MIT_PERMISSION",
        "MIT_CONDITION",
    ]
    assert not any(
        node in executed_plan(result_df) for node in ("Exchange", "Python", "Arrow")
    )


def test_first_matching_rule_takes_precedence(spark):
    rules = [
        LicenseRule("Paid", RESTRICTED, "USE OTHER FEE"),
        LicenseRule("Free", PERMISSIVE, "USE"),
    ]
    catalogue = Catalogue(
        {"USE": "you may use ... freely", "FEE": "you owe a fee"}, rules, cues=["you"]
    )
    texts = [
        "You may use it freely. Well. Almost. You owe a fee.",
        "You owe a fee. You may use it all freely.",
    ]
    result_df = scan_licenses(
        create_documents_df(spark, enumerate(texts, 1)), catalogue
    )
    assert_rows_equal(
        result_df.select("doc_id", "licenses"), [(1, ["Paid"]), (2, ["Free"])]
    )


def test_catalogue_is_consistent():
    referenced_names = {
        name.removesuffix("?")
        for rule in COMMON_LICENSES.rules
        for name in rule.sentences.split()
    }
    assert referenced_names == COMMON_LICENSES.sentences.keys() - {"COPYRIGHT"}
    assert all(
        any(cue in sentence for cue in COMMON_LICENSES.cues)
        for sentence in COMMON_LICENSES.sentences.values()
    )


def test_finds_no_licenses_in_edge_cases_or_empty_input(spark):
    result_df = scan_licenses(create_documents_df(spark, edge_case_documents()))
    assert_rows_equal(
        result_df, [(doc_id, [], "none", []) for doc_id, _ in edge_case_documents()]
    )
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
