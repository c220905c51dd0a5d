"""Licence notices as they stand in files: on one line, wrapped, and unknown ones."""

from __future__ import annotations

import textwrap

import pytest

from tripcast.llm.licences import find_licences

# The usual headers and first sentences of licence texts.
GNU = "{} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
NOTICES = {
    "GPL": GNU.format("This program", "General", 3),
    "LGPL": GNU.format("This library", "Lesser General", 3),
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at',
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file",
    "CC-BY": "This work is available under a Creative Commons Attribution 4.0 International",
}


def families(spark, texts) -> dict:
    docs = spark.createDataFrame([(n, t, "x", -1) for n, t in enumerate(texts)], "doc_id long, text string, family string, row long")
    found: dict = {}
    for row in find_licences(docs).collect():
        found.setdefault(row.doc_id, []).append((row.paragraph, row.line, row.family))
    return {n: sorted(rows, key=str) for n, rows in found.items()}


@pytest.mark.parametrize("width", [10_000, 70, 40])
def test_headers_are_named_however_they_are_wrapped(spark, width):
    texts = ["Some words of the author\n\n" + textwrap.indent(textwrap.fill(t, width), " * ") + "\n \nThe end of it" for t in NOTICES.values()]
    got = families(spark, texts)
    for n, family in enumerate(NOTICES):
        assert [row[2] for row in got[n]] == [family], family
        assert got[n][0][0] == 1


def test_spdx_names(spark):
    names = {"LGPL-2.1-only": "LGPL", "BSD-3-Clause": "BSD", "GPL-2.0-or-later": "GPL", "MIT": "MIT", "Apache-2.0": "Apache-2.0", "MPL-2.0": "MPL-2.0"}
    got = families(spark, [f"// SPDX-License-Identifier: {name}" for name in names])
    assert got == {n: [(0, 0, family)] for n, family in enumerate(names.values())}


def test_short_notices_unknown_ones_and_none(spark):
    texts = [
        "Hello\nReleased under the MIT License.\nAll rights reserved.\nbye",
        "Her driving license was lost on the way to work.",
        "This tool is licensed under the Foo Bar Licence of 1999",
        "all the rights of the river and use in the park",
        None,
        "",
        "\n\n \n",
        "word " * 50_000,
        "Licensed under the MIT license\nLicensed under the MIT license",
    ]
    got = families(spark, texts)
    assert got == {0: [(0, 1, "MIT"), (0, 2, "All-rights-reserved")], 2: [(0, 0, "unknown")], 8: [(0, 0, "MIT"), (0, 1, "MIT")]}
    assert families(spark, [None]) == {}
