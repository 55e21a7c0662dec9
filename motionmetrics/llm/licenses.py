"""License notices in text by ordered signature rules, in Spark's own functions only.

A text becomes its words in lower case, one space apart.  A keyword search
picks the texts and the families of rules worth trying; only their patterns
run.  Signatures are sentences of the licenses themselves and of the headers
that they ask for; notices are ways to name a license.  Where detections
overlap, one that lies within another that is longer, or as long and earlier
in the order of rules, is suppressed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

# Phrases that count wherever their words stand, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Sentences of licenses and their headers, by a phrase that a text must hold for them to be tried: label and pattern, with the
# words one space apart. W is any word.
SIGNATURES = {
    "permission is hereby granted": [
        ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying"),
        ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation"),
        ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
        ("ofl", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
        ("unicode", "permission is hereby granted free of charge to any person obtaining a copy of the unicode data files"),
    ],
    "permission notice": [
        ("mit", "the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions"),
        ("isc", "provided that the above copyright notice and this permission notice appear in all copies"),
    ],
    "permission to use": [
        ("isc", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
        ("0bsd", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software"),
        ("hpnd", "permission to use copy modify and distribute this software and its documentation for any purpose"),
    ],
    "redistribution": [
        ("bsd", "redistribution and use in source and binary forms with or without modification are permitted(?: provided that the following conditions are met)?"),
        ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions"),
        ("bsd", "redistributions in binary form must reproduce the above copyright notice this list of conditions"),
    ],
    "names of its contributors": [("bsd", "neither the names? of (?:W ){1,12}nor the names of its contributors may be used to endorse or promote products")],
    "all advertising materials": [("bsd", "all advertising materials mentioning features or use of this software must display")],
    "in compliance with the license": [
        ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
        ("apache", "you may not use this file except in compliance with the license"),
    ],
    "apache org licenses": [("apache", "(?:you may obtain a copy of the license at )?https? (?:www )?apache org licenses license [0-9] [0-9]")],
    "terms and conditions for use": [("apache", "terms and conditions for use reproduction and distribution 1 definitions")],
    "under the terms of the gnu": [
        ("agpl", "(?:redistribute it and or modify it )?under the terms of the gnu affero general public license(?: as published by the free software foundation)?"),
        ("lgpl", "(?:redistribute it and or modify it )?under the terms of the gnu (?:lesser|library) general public license(?: as published by the free software foundation)?"),
        ("gpl", "(?:redistribute it and or modify it )?under the terms of the gnu general public license(?: as published by the free software foundation)?"),
        ("gfdl", "copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ],
    "for more details": [
        ("agpl", "see the gnu affero general public license for more details"),
        ("lgpl", "see the gnu (?:lesser|library) general public license for more details"),
        ("gpl", "see the gnu general public license for more details"),
    ],
    "received a copy of the": [
        ("agpl", "you should have received a copy of the gnu affero general public license"),
        ("lgpl", "you should have received a copy of the gnu (?:lesser|library) general public license"),
        ("gpl", "you should have received a copy of the gnu general public license"),
    ],
    "verbatim copies of this license": [("gpl", "everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed")],
    "source code form": [
        ("mpl", "this source code form is subject to the terms of the mozilla public license v(?:ersion)? ?[0-9](?: [0-9])?"),
        ("mpl", "the contents of this file are subject to the mozilla public license"),
    ],
    "accompanying materials": [("epl", "the accompanying materials are made available under the terms of the eclipse (?:public|distribution) license")],
    "common development and distribution": [("cddl", "subject to the terms of the common development and distribution license")],
    "express or implied warranty": [("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable")],
    "misrepresented": [("zlib", "the origin of this software must not be misrepresented you must not claim that you wrote the original software")],
    "unencumbered": [("unlicense", "this is free and unencumbered software released into the public domain")],
    "neighboring rights": [("cc0", "(?:waived|waives) all copyright and related or neighboring rights")],
    "to the public domain": [("public-domain", "(?:dedicated|released|placed) (?:W ){0,3}to the public domain")],
    "into the public domain": [("public-domain", "(?:dedicated|released|placed) (?:W ){0,3}into the public domain")],
    "creative commons attribution": [
        ("cc-by-nc", "creative commons attribution non ?commercial(?: (?:share ?alike|no ?deriv(?:ative)?s?))?(?: [0-9] [0-9])?"),
        ("cc-by-sa", "creative commons attribution share ?alike(?: [0-9] [0-9])?"),
        ("cc-by-nd", "creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [0-9] [0-9])?"),
        ("cc-by", "creative commons attribution(?: [0-9] [0-9])?(?: international| unported| generic)?"),
    ],
    "creativecommons org": [
        ("cc-by-nc", "creativecommons org licenses by nc(?: sa| nd)?(?: [0-9] [0-9])?"),
        ("cc-by-sa", "creativecommons org licenses by sa(?: [0-9] [0-9])?"),
        ("cc-by-nd", "creativecommons org licenses by nd(?: [0-9] [0-9])?"),
        ("cc-by", "creativecommons org licenses by(?: [0-9] [0-9])?"),
        ("cc0", "creativecommons org publicdomain zero(?: [0-9] [0-9])?"),
    ],
    "sil open font": [("ofl", "this font software is licensed under the sil open font license version 1 1")],
    "standard version of the package": [("artistic", "copies of the source form of the standard version of (?:this|the) package")],
    "python software foundation": [("psf", "this license agreement is between the python software foundation psf and the individual or organization")],
    "what the fuck": [("wtfpl", "do what the fuck you want to(?: public license)?")],
    "strictly prohibited": [("proprietary", "unauthorized (?:copying|use|distribution|reproduction) (?:W ){0,12}is strictly prohibited")],
    "trade secret": [("proprietary", "(?:confidential|proprietary) (?:W ){0,6}trade secrets? of")],
}

# Licenses: label, the word that a text must hold for its rules to be tried, and the names it goes by.
FAMILIES = [
    ("mit", "mit", "mit|mit x11|x11 mit"),
    ("apache", "apache", "apache|apache software|asl"),
    ("gpl", "general public", "gnu general public|general public|gnu gpl"),
    ("gpl", "gpl", "gpl|gplv2|gplv3"),
    ("lgpl", "lesser general", "gnu lesser general public|lesser general public"),
    ("lgpl", "lgpl", "lgpl|gnu lgpl|lgplv2|lgplv3"),
    ("agpl", "affero", "gnu affero general public|affero general public|affero gpl"),
    ("agpl", "agpl", "agpl|gnu agpl|agplv3"),
    ("bsd", "bsd", "bsd|new bsd|simplified bsd|2 clause bsd|3 clause bsd|bsd 2 clause|bsd 3 clause"),
    ("mpl", "mozilla", "mozilla public"),
    ("epl", "eclipse", "eclipse public|eclipse distribution"),
    ("cddl", "common development", "common development and distribution"),
    ("cpl", "common public", "common public"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib|zlib libpng"),
    ("boost", "boost", "boost software|boost"),
    ("artistic", "artistic", "artistic|perl artistic"),
    ("unlicense", "unlicense", "the unlicense|unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("eupl", "european union public", "european union public"),
    ("ofl", "open font", "sil open font|open font"),
    ("psf", "python", "python software foundation|python"),
    ("php", "php", "php"),
    ("ruby", "ruby", "ruby"),
    ("odbl", "open database", "open database|open data commons open database"),
    ("cc0", "cc0", "cc0|cc0 1 0"),
    ("cc-by-nc", "cc by nc", "cc by nc|cc by nc sa|cc by nc nd"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
    ("cc-by-nd", "cc by nd", "cc by nd"),
    ("cc-by", "cc by", "cc by"),
    ("cc", "creative commons", "creative commons|creative commons attribution"),
    ("gfdl", "free documentation", "gnu free documentation|free documentation"),
    ("proprietary", "proprietary", "proprietary|proprietary and confidential"),
]
VERSION = r"(?: (?:version|v))?(?: [0-9]+(?: [0-9]+)?)"
# Ways to mention a license from certain to weak: certainty and pattern around its name.
NOTICES = [
    # No more than three numbers, as an open repeat can exhaust the stack.
    (1.0, r"spdx license identifier NAME(?: [0-9]+){0,3}(?: only| or later)?"),
    # The second license of two to choose from; the first is found by the notices below.
    (0.95, r"(?<= (?:licensed|released|distributed|available) under [a-z0-9 ]{1,60} or (?:the )?)NAME(?: license)?(?:VERSION)?"),
    (0.95, r"(?<= spdx license identifier [a-z0-9 ]{1,60} (?:or|and) )NAME(?: [0-9]+){0,3}(?: only| or later)?"),
    (1.0, r"(?:is |are )?licensed under (?:the )?(?:terms of (?:the )?)?NAME(?: license)?" + VERSION),
    (0.95, r"(?:is |are )?licensed under (?:the )?(?:terms of (?:the )?)?NAME(?: license)?"),
    (0.95, r"(?:released|distributed|published|available|provided) under (?:the )?(?:terms of (?:the )?)?NAME(?: license)?" + VERSION),
    (0.9, r"(?:released|distributed|published|available|provided) under (?:the )?(?:terms of (?:the )?)?NAME(?: license)?"),
    (0.85, r"subject to (?:the )?(?:terms of (?:the )?)?NAME license(?:" + VERSION + ")?"),
    (0.8, r"NAME(?: [0-9]+){1,3}(?: only| or later)? license"),
    (0.8, r"NAME license" + VERSION),
    (0.75, r"license (?:is )?NAME(?:" + VERSION + ")?"),
    (0.7, r"NAME licensed"),
    (0.6, r"NAME license"),
]
WORD = "[^ ]{1,40}"
# Every notice has one of these.
NOTICE_WORDS = (" licens", " under ")
NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def rules() -> tuple[dict[str, list[tuple]], dict[str, list[tuple]]]:
    """Signatures and notices by keyword, each with label, certainty, place in the order, pattern and whether it is a plain phrase."""
    signatures: dict[str, list] = {}
    for i, (keyword, label, pattern) in enumerate((k, *own) for k, owns in SIGNATURES.items() for own in owns):
        signatures.setdefault(keyword, []).append((label, 1.0, i, f"(?<= ){pattern.replace('W ', WORD + ' ')}(?= )", False))
    notices: dict[str, list] = {}
    for phrase, label in PHRASES.items():
        notices.setdefault(f" {phrase} ", []).append((label, 0.6, 1000, f"(?<= ){phrase}(?= )", True))
    for i, (certainty, notice) in enumerate(NOTICES, 1001):
        for label, keyword, names in FAMILIES:
            pattern = notice.replace("NAME", f"(?:{names})").replace("W ", WORD + " ").replace("VERSION", VERSION)
            notices.setdefault(f" {keyword}", []).append((label, certainty, i, f"(?<= ){pattern}(?= )", False))
    return signatures, notices


def spaced_words(text: Column) -> Column:
    """The words of a text in lower case, each between single spaces; null counts as empty.

    A word is a run of digits, letters and any characters outside ASCII.
    """
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")), NOT_WORDS, " ")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, rule: Column) -> Column:
    """Detections of one rule: the gaps and the matches alternate, so their spaces add up to word positions."""
    matches = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
    gaps = F.transform(F.split(words, rule["pattern"], -1), _spaces)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first: int, last: int>>").alias("found"))
    located = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), F.transform(matches, _spaces).alias("length")), start,
        lambda s, m: F.when(m["length"].isNull(), s).otherwise(F.struct(
            (s["at"] + m["gap"] + m["length"]).alias("at"),
            F.concat(s["found"], F.array(F.struct(
                (s["at"] + m["gap"] - 1).alias("first"), (s["at"] + m["gap"] + m["length"] - 1).alias("last")))).alias("found"))),
        lambda s: s["found"])
    return F.transform(located, lambda p: F.struct(
        p["first"].alias("first"), (-p["last"]).alias("minus_last"), rule["place"].alias("place"), rule["label"].alias("label"),
        rule["certainty"].alias("certainty"), rule["phrase"].alias("phrase")))


def _tried(words: Column, table: dict[str, list[tuple]]) -> Column:
    """The rules whose keyword the text holds."""
    literal = F.create_map(*[x for keyword, own in table.items() for x in (F.lit(keyword), F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(certainty).alias("certainty"), F.lit(place).alias("place"),
                 F.lit(pattern).alias("pattern"), F.lit(phrase).alias("phrase"))
        for label, certainty, place, pattern, phrase in own]))])
    present = F.filter(F.array(*map(F.lit, table)), lambda keyword: F.contains(words, keyword))
    return F.flatten(F.transform(present, lambda keyword: F.element_at(literal, keyword)))


def detections(words: Column) -> Column:
    """All detections in spaced words, by first word, then longest first, then by the order of rules."""
    signatures, notices = rules()
    noticed = F.contains(words, F.lit(NOTICE_WORDS[0])) | F.contains(words, F.lit(NOTICE_WORDS[1]))
    tried = _tried(words, signatures)
    tried = F.when(noticed, F.concat(tried, _tried(words, notices))).otherwise(tried)
    return F.array_sort(F.flatten(F.transform(tried, lambda rule: _places(words, rule))))


def kept(found: Column) -> Column:
    """Detections that no earlier one in the order covers."""
    none = F.struct(F.lit(-1).alias("until"), F.filter(found, lambda d: F.lit(False)).alias("kept"))
    return F.aggregate(found, none, lambda s, d: F.when(-d["minus_last"] <= s["until"], s).otherwise(
        F.struct((-d["minus_last"]).alias("until"), F.concat(s["kept"], F.array(d)).alias("kept"))), lambda s: s["kept"])


def license_scan(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (columns doc_id and text; others are ignored) its words and license detections.

    n_base, first_word, last_word and base_labels describe the plain phrases
    of ``PHRASES``, suppressed or not; labels adds those of all kept
    detections; score is the certainty of the best one, 0 without any.
    """
    words = docs.select("doc_id", spaced_words(F.col("text")).alias("words"))
    scanned = words.select("doc_id", F.greatest(_spaces(F.col("words")) - 1, F.lit(0)).cast("long").alias("n_words"),
                           F.coalesce(detections(F.col("words")), F.array()).alias("found"))
    split = scanned.select("doc_id", "n_words", F.filter("found", lambda d: d["phrase"]).alias("base"), kept(F.col("found")).alias("kept"))
    firsts = F.transform("base", lambda d: d["first"].cast("long"))
    labels = lambda *lists: F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.transform(x, lambda d: d["label"]) for x in lists]))), ",")
    return split.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(firsts).alias("first_word"),
        F.array_max(firsts).alias("last_word"), labels("base").alias("base_labels"), labels("base", "kept").alias("labels"),
        F.coalesce(F.array_max(F.transform("kept", lambda d: d["certainty"])), F.lit(0.0)).alias("score"))


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license notices in every document, to keep text whose terms don't allow training apart."""
    return license_scan(read_table(spark, data_dir, "documents"))
