"""License bodies, headers, short forms and choices of licenses, in sentences as the licenses have them."""

import pytest

from motionmetrics.llm.licenses import license_scan

CASES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.": "isc",
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted": "bsd",
    "Neither the name of the Example Works Company nor the names of its contributors may be used to endorse or promote products": "bsd",
    "you may not use this file except in compliance with the License.\nYou may obtain a copy of the License at\n"
    "http://www.apache.org/licenses/LICENSE-2.0": "apache",
    "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published": "gpl,lgpl",
    "See the GNU Affero General Public License for more details.": "agpl,gpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "Unauthorized copying of this file, via any medium, is strictly prohibited": "proprietary",
    "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
    "SPDX-License-Identifier: GPL-2.0-only": "gpl",
    "SPDX-License-Identifier: MIT OR Apache-2.0": "apache,mit",
    "a GPL-2.0-only license": "gpl",
    "released under LGPLv3": "lgpl",
    "Licensed under MIT or Apache-2.0": "apache,mit",
    "licensed under the Apache License, Version 2.0 or the MIT license, at your option": "apache,mit",
    "mit freundlichen Gruessen, under the bridge, permission was given": "",
    "": "",
}


@pytest.fixture(scope="module")
def found(spark):
    texts = [*CASES, "SPDX-License-Identifier: MIT " + "1 2 " * 10_000, "licensed under " + "or mit " * 20_000, "x" * 300_000 + " license"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {texts[r.doc_id]: r for r in license_scan(table).collect()}


def test_each_form_gives_its_label(found):
    assert {text: found[text].labels for text in CASES} == CASES


def test_unusual_texts_are_scanned_whole(found):
    numbers, choices, run = list(found.values())[-3:] if len(found) == len(CASES) + 3 else pytest.fail("a text is missing")
    assert {r.n_words for r in (numbers, choices, run)} == {20_004, 40_002, 2}


def test_a_longer_detection_suppresses_what_it_covers(found):
    # The sentence as a whole is certain; the plain phrase within it would be less so.
    sentence = "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published"
    assert (found[sentence].score, found[sentence].n_base, found[sentence].base_labels) == (1.0, 1, "gpl")
