"""Licence scans: ordered signature rules over the words of a text.

Each rule is a pattern of words with a label and a keyword, one or
more rare words that it cannot do without. A single search finds the keywords of a text, and only their rules run. Where
detections overlap, one inside another goes; of two that overlap in part, the one
whose rule has the lower priority goes. Rules come in this order of priority:

1. sentences of the licence texts themselves
2. SPDX tags ("SPDX-License-Identifier: ...")
3. grants ("licensed under the ...")
4. mere names

Texts stay in Spark SQL, and each document is scanned where it lies, without a shuffle.
"""

from __future__ import annotations

import re
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions.sql import raw_text, text
from shopledger.llm.tables import ID, TEXT, id_and_text, read_table

#: Everything between words. Words are runs of ASCII letters, digits and all characters beyond ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that always count, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

VERSION = "(?: version| v)? v?"
LATER = "(?: or (?:any )?later(?: version)?| or at your option any later version)"

#: Licences by name: label, keyword, pattern of its names in words.
NAMES = (
    ("agpl-3.0", "affero", f"gnu affero general public licen[sc]e{VERSION}3(?: 0)?"),
    ("agpl-3.0-or-later", "affero", f"gnu affero general public licen[sc]e{VERSION}3(?: 0)?{LATER}"),
    ("agpl", "affero", "(?:gnu )?affero general public licen[sc]e"),
    ("agpl-3.0", "agpl", "(?:gnu )?agpl(?: version)? v?3(?: 0)?"),
    ("gpl-1.0", "gnu", f"gnu general public licen[sc]e{VERSION}1(?: 0)?"),
    ("gpl-2.0", "gnu", f"gnu general public licen[sc]e{VERSION}2(?: 0)?"),
    ("gpl-2.0-or-later", "gnu", f"gnu general public licen[sc]e{VERSION}2(?: 0)?{LATER}"),
    ("gpl-3.0", "gnu", f"gnu general public licen[sc]e{VERSION}3(?: 0)?"),
    ("gpl-3.0-or-later", "gnu", f"gnu general public licen[sc]e{VERSION}3(?: 0)?{LATER}"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl(?: version)? v?2(?: 0)?"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl(?: version)? v?3(?: 0)?"),
    ("gpl-2.0", "gplv2", "(?:gnu )?gplv2"),
    ("gpl-3.0", "gplv3", "(?:gnu )?gplv3"),
    ("lgpl-2.0", "library general", f"gnu library general public licen[sc]e(?:{VERSION}2(?: 0)?)?"),
    ("lgpl-2.1", "lesser", f"gnu lesser general public licen[sc]e{VERSION}2 1"),
    ("lgpl-2.1-or-later", "lesser", f"gnu lesser general public licen[sc]e{VERSION}2 1{LATER}"),
    ("lgpl-3.0", "lesser", f"gnu lesser general public licen[sc]e{VERSION}3(?: 0)?"),
    ("lgpl-3.0-or-later", "lesser", f"gnu lesser general public licen[sc]e{VERSION}3(?: 0)?{LATER}"),
    ("lgpl", "lesser", "gnu lesser general public licen[sc]e"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl(?: version)? v?2 1"),
    ("lgpl-3.0", "lgpl", "(?:gnu )?lgpl(?: version)? v?3(?: 0)?"),
    ("gfdl", "free documentation", f"gnu free documentation licen[sc]e(?:{VERSION}1 [123])?"),
    ("apache-1.1", "apache", f"apache (?:software )?licen[sc]e{VERSION}1 1"),
    ("apache-2.0", "apache", f"apache (?:software )?licen[sc]e{VERSION}2(?: 0)?"),
    ("apache-2.0", "apache", "apache 2(?: 0)?(?: licen[sc]e)?"),
    ("mit-0", "no attribution", "mit no attribution(?: licen[sc]e)?"),
    ("x11", "x11", "(?:mit )?x11 licen[sc]e"),
    ("mit", "expat", "expat licen[sc]e"),
    ("bsd-0-clause", "0bsd", "0bsd(?: licen[sc]e)?"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd)(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|four clause bsd|original bsd)(?: licen[sc]e)?"),
    ("bsd", "bsd", "bsd(?: style)? licen[sc]e"),
    ("isc", "isc", "isc licen[sc]e"),
    ("mpl-1.1", "mozilla", f"mozilla public licen[sc]e{VERSION}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public licen[sc]e{VERSION}2(?: 0)?"),
    ("mpl", "mozilla", "mozilla public licen[sc]e"),
    ("mpl-2.0", "mpl", "mpl(?: version)? v?2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse public licen[sc]e{VERSION}1(?: 0)?"),
    ("epl-2.0", "eclipse", f"eclipse public licen[sc]e{VERSION}2(?: 0)?"),
    ("edl-1.0", "eclipse", f"eclipse distribution licen[sc]e(?:{VERSION}1(?: 0)?)?"),
    ("cddl-1.0", "cddl", "cddl(?: version)?(?: v?1(?: 0)?)?"),
    ("cddl-1.0", "common development", f"common development and distribution licen[sc]e(?:{VERSION}1(?: 0)?)?"),
    ("cpl-1.0", "common public", f"common public licen[sc]e(?:{VERSION}1(?: 0)?)?"),
    ("eupl-1.2", "eupl", "eupl(?: version)?(?: v?1 2)?"),
    ("eupl-1.2", "european union public", f"european union public licen[sc]e(?:{VERSION}1 2)?"),
    ("osl-3.0", "open software", f"open software licen[sc]e(?:{VERSION}3(?: 0)?)?"),
    ("afl-3.0", "academic free", f"academic free licen[sc]e(?:{VERSION}3(?: 0)?)?"),
    ("artistic-1.0", "artistic", f"(?:perl )?artistic licen[sc]e{VERSION}1(?: 0)?"),
    ("artistic-2.0", "artistic", f"artistic licen[sc]e{VERSION}2(?: 0)?"),
    ("bsl-1.0", "boost", f"boost software licen[sc]e(?:{VERSION}1(?: 0)?)?"),
    ("busl-1.1", "business source", f"business source licen[sc]e(?:{VERSION}1 1)?"),
    ("sspl-1.0", "server side public", f"server side public licen[sc]e(?:{VERSION}1)?"),
    ("elastic-2.0", "elastic", f"elastic licen[sc]e(?:{VERSION}2(?: 0)?)?"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[sc]e"),
    ("libpng", "libpng", "libpng licen[sc]e"),
    ("openssl", "openssl", "openssl licen[sc]e"),
    ("python-2.0", "python software foundation", f"python software foundation licen[sc]e(?:{VERSION}2(?: 0)?)?"),
    ("php-3.01", "php", f"php licen[sc]e(?:{VERSION}3 01)?"),
    ("ruby", "ruby", "ruby licen[sc]e"),
    ("postgresql", "postgresql", "postgresql licen[sc]e"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa open source licen[sc]e"),
    ("w3c", "w3c", "w3c software (?:notice and )?licen[sc]e"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl(?: version 2)?"),
    ("beerware", "beerware", "beerware licen[sc]e"),
    ("ofl-1.1", "sil", f"sil open font licen[sc]e(?:{VERSION}1 1)?"),
    ("odbl-1.0", "odbl", "odbl(?: v?1 0)?"),
    ("odbl-1.0", "open database", "open database licen[sc]e"),
    ("odc-by-1.0", "open data commons", "open data commons attribution licen[sc]e"),
    ("pddl-1.0", "domain dedication", "public domain dedication and licen[sc]e"),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[sc]e"),
    ("openrail", "openrail", "openrail(?: m| s)?(?: licen[sc]e)?"),
    ("llama", "llama", "llama (?:2 |3 )?community licen[sc]e(?: agreement)?"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("public-domain", "public domain", "(?:in|into|to) the public domain"),
    ("all-rights-reserved", "rights reserved", "all rights reserved"),
)

#: Creative Commons licences: what follows "by" in the tag, and the same in words.
COMMONS = {
    "": "attribution",
    "-sa": "attribution share ?alike",
    "-nd": "attribution no ?deriv(?:ative|ativ|s)(?:e works|es)?",
    "-nc": "attribution non ?commercial",
    "-nc-sa": "attribution non ?commercial share ?alike",
    "-nc-nd": "attribution non ?commercial no ?deriv(?:ative|ativ|s)(?:e works|es)?",
}
COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

#: Identifiers of the SPDX list that tags name.
TAGS = (
    "0BSD", "AFL-3.0", "AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-1.1", "Apache-2.0", "Artistic-1.0",
    "Artistic-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "BSL-1.0", "BUSL-1.1", "CC0-1.0", "CDDL-1.0",
    "CPL-1.0", "ECL-2.0", "EPL-1.0", "EPL-2.0", "EUPL-1.2", "GFDL-1.3", "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later",
    "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0",
    "LGPL-3.0-only", "LGPL-3.0-or-later", "LPPL-1.3c", "MIT", "MIT-0", "MPL-1.1", "MPL-2.0", "MS-PL", "MS-RL", "NCSA",
    "ODbL-1.0", "OFL-1.1", "OpenSSL", "OSL-3.0", "PostgreSQL", "Python-2.0", "QPL-1.0", "SSPL-1.0", "Unlicense", "W3C",
    "WTFPL", "X11", "Zlib",
)

#: Sentences of licence texts: label, keyword, pattern.
SENTENCES = (
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "sublicense", "to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("isc", "without fee", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "redistributions of source", "redistributions of source code must retain the above copyright notice"),
    ("bsd-3-clause", "endorse or promote", "may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising materials mentioning", "all advertising materials mentioning features or use of this software"),
    ("apache-2.0", "compliance with the license", "you may not use this file except in compliance with the license"),
    ("gpl-2.0-or-later", "at your option", "either version 2 of the license or at your option any later version"),
    ("gpl-3.0-or-later", "at your option", "either version 3 of the license or at your option any later version"),
    ("gpl", "redistribute it and", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute it and", "you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl", "redistribute it and", "you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license"),
    ("epl-2.0", "accompanying materials", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("bsl-1.0", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("zlib", "be misrepresented", "the origin of this software must not be misrepresented"),
    ("zlib", "altered source", "altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", "do what the fuck you want to public license"),
    ("cc0-1.0", "waived all copyright", "has waived all copyright and related (?:or|and) neighboring rights"),
    ("ofl-1.1", "font software", "this font software is licensed under the sil open font license"),
    ("artistic-2.0", "artistic", "you may distribute under the terms of either the gnu general public license or the artistic license"),
    ("python-2.0", "psf", "psf is making python available to licensee on an as is basis"),
    ("proprietary", "proprietary and confidential", "(?:this|the) (?:software|document|file|code) is proprietary and confidential"),
    ("proprietary", "confidential and proprietary", "(?:this|the) (?:software|document|file|code) is confidential and proprietary"),
    ("proprietary", "unauthorized", "unauthorized (?:copying|use|distribution) (?:of this (?:file|software)|is strictly prohibited)"),
    ("all-rights-reserved", "be reproduced", "no part of this (?:publication|book|work|document) may be reproduced"),
    ("non-commercial", "for noncommercial", "for noncommercial (?:use|purposes) only"),
    ("non-commercial", "for non commercial", "for non commercial (?:use|purposes) only"),
    ("non-commercial", "not for commercial", "not for commercial use"),
)

GRANT = "(?:licen[sc]ed|released|distributed|published|available|provided|shared|covered)" \
        "(?: to you)? (?:under|by)(?: the terms of| a| an)?(?: the)? "
#: How sure a detection of each priority is.
CONFIDENCE = (1.0, 0.98, 0.95, 0.6)
#: No rule matches more words than this.
MOST_WORDS = 32


def rules() -> list[tuple[str, str, str, int]]:
    """All rules as (keyword, pattern of words, label, priority), in order."""
    names = [*NAMES, *[(label, phrase.split()[0], phrase) for phrase, label in PHRASES.items()]]
    for terms, long_name in COMMONS.items():
        short, spaced = f"cc-by{terms}", f"cc by{terms.replace('-', ' ')}"
        names += [(short, "cc", spaced), (short, "creative commons", f"creative commons {long_name}")]
        for version in COMMONS_VERSIONS:
            number = version.replace(".", " ")
            names += [(f"{short}-{version}", "cc", f"{spaced} {number}"),
                      (f"{short}-{version}", "creative commons", f"creative commons {long_name} {number}")]
    tags = [(tag.lower(), "spdx", "spdx license identifier " + " ".join(re.split("[-.]", tag.lower()))) for tag in TAGS]
    return ([(k, p, label, 0) for label, k, p in SENTENCES] + [(k, p, label, 1) for label, k, p in tags]
            + [(k, GRANT + p, label, 2) for label, k, p in names] + [(k, p, label, 3) for label, k, p in names])


def _placed(pattern: str) -> str:
    """A pattern of words for text whose words carry their positions, as in ``mit#7 license#8``."""
    return "(?i)(?<= )" + re.sub(r" (\?)?", lambda m: r"(?:#[0-9]+ )?" if m[1] else r"#[0-9]+ ", pattern) + "#[0-9]+(?= )"


def _rule_array() -> str:
    return "array(" + ", ".join(
        f"named_struct('key', {text(k)}, 'pattern', {raw_text(_placed(p))}, 'label', {text(label)}, 'place', {i}, 'priority', {level})"
        for i, (k, p, label, level) in enumerate(rules())) + ")"


def with_licenses(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``phrases`` (matches of ``PHRASES`` with their first words) and ``found`` to rows (doc_id, text).

    ``found`` holds the surviving detections as structs (start, stop, label, priority,
    place), in words, the stop exclusive.
    """
    keywords = sorted({k for k, *_ in rules()})
    padded = f"concat(' ', trim(BOTH ' ' FROM regexp_replace({TEXT}, {raw_text(BETWEEN)}, ' ')), ' ')"
    letters = groupby(keywords, key=lambda k: k[0])  # a word start is compared with few alternatives
    keyword = raw_text("(?i)(?<= )(?=(" + "|".join(f"{a}(?:{'|'.join(k[1:] for k in ks)})" for a, ks in letters) + ") )")
    numbered = "concat(' ', array_join(transform(split(trim(words), ' '), (w, i) -> concat(w, '#', i)), ' '), ' ')"
    mark = r"regexp_extract({0}, '#([0-9]+){1}', 1)"
    one = (f"named_struct('start', int({mark.format('m', '')}), 'stop', int({mark.format('m', '$')}) + 1, "
           "'label', r.label, 'priority', r.priority, 'place', r.place)")
    none = "cast(array() AS array<struct<start: int, stop: int, label: string, priority: int, place: int>>)"
    matches = f"flatten(transform(active, r -> transform(regexp_extract_all(numbered, r.pattern, 0), m -> {one})))"
    order = ("(a, b) -> CASE WHEN a.start != b.start THEN a.start - b.start WHEN a.stop != b.stop THEN b.stop - a.stop "
             "ELSE a.place - b.place END")
    near = f"slice(longest, greatest(1, i + 1 - {MOST_WORDS}), {2 * MOST_WORDS} + 1)"
    covers = "e.start <= d.start AND e.stop >= d.stop"
    beats = f"(e.start != d.start AND e.start < d.stop AND d.start < e.stop AND ({covers} OR " \
            "(NOT (d.start <= e.start AND d.stop >= e.stop) AND e.priority < d.priority)))"
    steps = {
        "words": padded,
        "n_words": "if(words = '  ', 0, length(words) - length(replace(words, ' ', '')) - 1)",
        "keys": f"array_distinct(transform(regexp_extract_all(words, {keyword}, 1), k -> lower(k)))",
        "numbered": f"if(size(keys) > 0, {numbered}, NULL)",
        "active": f"if(size(keys) > 0, filter({_rule_array()}, r -> array_contains(keys, r.key)), NULL)",
        "detected": f"if(size(keys) > 0, array_sort({matches}, {order}), {none})",
        "longest": "filter(detected, (d, i) -> i = 0 OR detected[i - 1].start < d.start)",
        "found": f"filter(longest, (d, i) -> NOT exists({near}, e -> {beats}))",
        "phrases": f"if(size(keys) > 0, transform(regexp_extract_all(numbered, {raw_text(_placed('(?:' + '|'.join(PHRASES) + ')'))}, 0), "
                   f"m -> named_struct('start', int({mark.format('m', '')}), 'phrase', "
                   "lower(regexp_replace(m, '#[0-9]+', '')))), cast(array() AS array<struct<start: int, phrase: string>>))",
    }
    rows = id_and_text(docs)
    for name, sql in steps.items():
        rows = rows.withColumn(name, F.expr(sql))
    return rows.select(ID, "n_words", "phrases", "found")


def license_scan(docs: DataFrame) -> DataFrame:
    """One row per document: its words, the standing phrases, all labels, and how sure the best detection is.

    n_base counts the places of ``PHRASES``; first_word and last_word are their
    smallest and largest first words, counted from 0, NULL without any. base_labels
    come from them, labels from them and all rules; both are sorted and comma-joined.
    score is 0 for a text without a detection. NULL and empty texts have no words.
    """
    named = f"transform(phrases, p -> element_at(map({', '.join(text(x) for pair in PHRASES.items() for x in pair)}), p.phrase))"
    sure = f"element_at(array({', '.join(f'{c}D' for c in CONFIDENCE)}), d.priority + 1)"
    return with_licenses(docs).withColumn("base", F.expr(f"array_distinct({named})")).selectExpr(
        ID, "bigint(n_words) AS n_words", "bigint(size(phrases)) AS n_base",
        "bigint(try_element_at(phrases, 1).start) AS first_word", "bigint(try_element_at(phrases, -1).start) AS last_word",
        "array_join(array_sort(base), ',') AS base_labels",
        "array_join(array_sort(array_union(base, transform(found, d -> d.label))), ',') AS labels",
        f"coalesce(array_max(transform(found, d -> {sure})), 0D) AS score")


def license_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, start, stop, label, priority): the surviving detections, in words from 0, the stop exclusive."""
    return with_licenses(docs).selectExpr(ID, "inline(found)").drop("place")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names, grants or quotes."""
    return license_scan(read_table(spark, folder, "documents"))
