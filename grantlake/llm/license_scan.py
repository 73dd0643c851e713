"""License detection with ordered signature rules.

Texts are reduced to lower-case words of ASCII letters, digits and non-ASCII
characters, joined by one space.  Hundreds of regular expressions, written as
phrase forms times license names and as sentences of license texts, are tried
only where their keywords occur: one of the phrase form and one of the license.
Detections overlap, so a rule of higher priority suppresses those of lower
priority inside its span, and of equal ones the longer span wins.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.llm.common import small_batches

# Label: keywords of a license, and the names (a regular expression over words) it goes by.
LICENSES = {
    "mit": (" mit | expat ", "mit( x11)?|expat"),
    "apache-2": ("apache", "apache( software)?( license)?( version)?( v)? ?2( 0)?"),
    "apache-1-1": ("apache", "apache( software)?( license)?( version)? 1 1"),
    "gpl-2": (" gpl|general public license", "(gnu )?(gpl|general public license)( version| v)? ?2( 0)?|gplv2"),
    "gpl-3": (" gpl|general public license", "(gnu )?(gpl|general public license)( version| v)? ?3( 0)?|gplv3"),
    "lgpl-2-1": (" lgpl|general public license", "(gnu )?(lgpl|(lesser|library) general public license)( version| v)? ?2( 1)?|lgplv2( 1)?"),
    "lgpl-3": (" lgpl|lesser general", "(gnu )?(lgpl|lesser general public license)( version| v)? ?3( 0)?|lgplv3"),
    "agpl-3": (" agpl|affero", "(gnu )?(agpl|affero general public license)( version| v)? ?3( 0)?|agplv3"),
    "bsd-2-clause": ("bsd", "(bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    "bsd-3-clause": ("bsd", "(bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    "bsd-4-clause": ("bsd", "(bsd 4 clause|4 clause bsd|original bsd)"),
    "0bsd": ("bsd", "(0bsd|zero clause bsd|bsd zero clause)"),
    "mpl-1-1": (" mpl |mozilla", "(mpl|mozilla public license)( version| v)? 1 1"),
    "mpl-2": (" mpl |mozilla", "(mpl|mozilla public license)( version| v)? 2( 0)?"),
    "epl-1": (" epl |eclipse", "(epl|eclipse public license)( version| v)? 1( 0)?"),
    "epl-2": (" epl |eclipse", "(epl|eclipse public license)( version| v)? 2( 0)?"),
    "cddl-1": (" cddl |common development", "(cddl|common development and distribution license)( version| v)? 1( 0)?"),
    "eupl-1-2": (" eupl |european union", "(eupl|european union public licen[cs]e)( version| v)? 1 2"),
    "isc": (" isc |internet systems", "isc|internet systems consortium"),
    "zlib": (" zlib ", "zlib( libpng)?"),
    "bsl-1": ("boost", "boost( software)?( license)?( version)? 1( 0)?"),
    "artistic-2": ("artistic", "artistic( license)?( version)? 2( 0)?"),
    "artistic-1": ("artistic", "artistic( license)?( version)? 1( 0)?"),
    "unlicense": (" unlicense ", "unlicense"),
    "wtfpl": (" wtfpl ", "wtfpl"),
    "ofl-1-1": (" ofl |open font", "(sil )?(ofl|open font license)( version| v)? 1 1"),
    "psf-2": (" psf |python software", "(psf|python software foundation)( license)?( version)?( 2( 0)?)?"),
    "postgresql": ("postgresql", "postgresql"),
    "php-3": (" php ", "php( license)?( version)? 3( 0[01])?"),
    "ruby": (" ruby ", "ruby"),
    "vim": (" vim ", "vim"),
    "x11": (" x11 ", "x11"),
    "ms-pl": (" ms pl |microsoft", "(ms pl|microsoft public license)"),
    "ms-rl": (" ms rl |microsoft", "(ms rl|microsoft reciprocal license)"),
    "odbl-1": (" odbl |open database", "(odbl|open database license)( version| v)?( 1( 0)?)?"),
    "odc-by-1": (" odc by |open data commons", "(odc by|open data commons attribution license)( version| v)?( 1( 0)?)?"),
    "cc0-1": (" cc0 | cc zero |creative commons", "(cc0|cc zero|creative commons zero)( 1( 0)?)?"),
    "cc-by": (" cc by |creative commons", "(cc by|creative commons attribution)( [1-4] 0)?"),
    "cc-by-sa": (" cc by |creative commons", "(cc by sa|creative commons attribution share ?alike)( [1-4] 0)?"),
    "cc-by-nd": (" cc by |creative commons", "(cc by nd|creative commons attribution no ?deriv(ative)?s?)( [1-4] 0)?"),
    "cc-by-nc": (" cc by |creative commons", "(cc by nc|creative commons attribution non ?commercial)( [1-4] 0)?"),
    "cc-by-nc-sa": (" cc by |creative commons", "(cc by nc sa|creative commons attribution non ?commercial share ?alike)( [1-4] 0)?"),
    "cc-by-nc-nd": (" cc by |creative commons", "(cc by nc nd|creative commons attribution non ?commercial no ?deriv(ative)?s?)( [1-4] 0)?"),
    "proprietary": ("proprietary|commercial", "proprietary|commercial"),
    "public-domain": ("public domain", "public domain"),
}

# Phrase forms: (keyword, regular expression around the name, priority, score).
FORMS = [
    ("spdx", "spdx license identifier (?:{})", 5, 1.0),
    ("licen", "(?:licensed|released|distributed|available|published|provided|redistributed) under (?:the )?(?:terms of )?(?:the )?(?:{})", 4, 0.95),
    ("licen", "(?:under|see|subject to|terms of) (?:the )?(?:{})(?: public| software)? licen[cs]e", 3, 0.9),
    ("licen", "licen[cs]e (?:is )?(?:{})", 2, 0.8),
    ("licen", "(?:{}) licen[cs]ed?", 1, 0.7),
]

# Sentences of license texts: (label, keyword, regular expression, priority, score).
SENTENCES = [
    ("mit", "permission is hereby", "permission is hereby granted free of charge to any person obtaining a copy", 6, 1.0),
    ("isc", "permission to use", "permission to use copy modify and or distribute this software for any purpose with or without fee", 6, 1.0),
    ("bsd", "redistribution", "redistribution and use in source and binary forms", 6, 0.9),
    ("gpl", "free software", "free software you can redistribute it and or modify", 6, 0.9),
    ("apache-2", "apache org", "(?:www )?apache org licenses license 2 0", 6, 1.0),
    ("cc", "creativecommons", "creativecommons org (?:licenses|publicdomain)", 6, 0.9),
    ("unlicense", "public domain", "free and unencumbered software released into the public domain", 6, 1.0),
    ("mit", "substantial portions", "this permission notice shall be included in all copies or substantial portions of the software", 6, 0.9),
    ("bsl-1", "permission is hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy", 6, 1.0),
    ("postgresql", "written agreement", "for any purpose without fee and without a written agreement is hereby granted", 6, 1.0),
    ("bsd-3-clause", "neither the name", "neither the name of (?:[^ ]+ ){1,20}may be used to endorse or promote products", 6, 1.0),
    ("bsd-4-clause", "advertising materials", "all advertising materials mentioning features or use of this software must display", 6, 1.0),
    ("apache-2", "except in compliance", "you may not use this file except in compliance with the license", 6, 0.9),
    ("mpl-2", "source code form", "this source code form is subject to the terms of the mozilla public license v(?:ersion)? ?2 0", 6, 1.0),
    ("gpl-2", "as published by the free", "gnu general public license as published by the free software foundation (?:either )?version 2", 6, 1.0),
    ("gpl-3", "as published by the free", "gnu general public license as published by the free software foundation (?:either )?version 3", 6, 1.0),
    ("lgpl-2-1", "as published by the free", "gnu lesser general public license as published by the free software foundation (?:either )?version 2 1", 6, 1.0),
    ("lgpl-3", "as published by the free", "gnu lesser general public license as published by the free software foundation (?:either )?version 3", 6, 1.0),
    ("agpl-3", "as published by the free", "gnu affero general public license as published by the free software foundation (?:either )?version 3", 6, 1.0),
    ("zlib", "authors be held liable", "as is without any express or implied warranty in no event will the authors be held liable", 6, 1.0),
    ("artistic-1", "intent of this document", "the intent of this document is to state the conditions under which a package may be copied", 6, 1.0),
    ("ofl-1-1", "font software", "this font software is licensed under the sil open font license", 6, 1.0),
    ("cc0-1", "with this deed", "the person who associated a work with this deed has dedicated the work to the public domain", 6, 1.0),
    ("json", "not evil", "the software shall be used for good not evil", 6, 1.0),
    ("beerware", "buy me a beer", "you can buy me a beer in return", 6, 1.0),
    ("ms-pl", "accept this license", "if you use the software you accept this license if you do not accept the license do not use the software", 6, 0.9),
    ("cc-by", "creativecommons", "creativecommons org licenses by [1-4] [05]", 7, 1.0),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa [1-4] [05]", 7, 1.0),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd [1-4] [05]", 7, 1.0),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc [1-4] [05]", 7, 1.0),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa [1-4] [05]", 7, 1.0),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd [1-4] [05]", 7, 1.0),
    ("cc0-1", "creativecommons", "creativecommons org publicdomain zero 1 0", 7, 1.0),
    ("gpl-2", "gnu org", "gnu org licenses (?:old licenses )?gpl 2 0", 6, 1.0),
    ("gpl-3", "gnu org", "gnu org licenses gpl 3 0", 6, 1.0),
    ("lgpl-3", "gnu org", "gnu org licenses lgpl 3 0", 6, 1.0),
    ("agpl-3", "gnu org", "gnu org licenses agpl 3 0", 6, 1.0),
    ("mit", "opensource org", "opensource org licenses? mit", 6, 1.0),
    ("mpl-2", "mozilla org", "mozilla org (?:en us )?mpl 2 0", 6, 1.0),
    ("all-rights-reserved", "all rights", "all rights reserved", 1, 0.5),
]

# Phrases whose every place is counted.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
PHRASE_SCORE = 0.9

WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


class Rule(NamedTuple):
    label: str
    keyword: bytes
    names: tuple[bytes, ...]  # one of them must occur too, if there are any
    pattern: re.Pattern
    priority: int
    score: float


class Hit(NamedTuple):
    start: int
    end: int
    label: str
    priority: int
    score: float


@lru_cache(maxsize=1)
def signature_rules() -> list[Rule]:
    """All rules, the strongest first."""
    whole = lambda text: re.compile(b"(?<= )(?:" + text.encode() + b")(?= )")
    rules = [
        Rule(label, key.encode(), tuple(keys.encode().split(b"|")), whole(form.format(names)), priority, score)
        for key, form, priority, score in FORMS for label, (keys, names) in LICENSES.items()
    ]
    rules += [Rule(label, key.encode(), (), whole(text), priority, score) for label, key, text, priority, score in SENTENCES]
    return sorted(rules, key=lambda r: -r.priority)


def normalised(text: str | None) -> tuple[bytes, int]:
    """The words of a text with one space before, between and after; their number."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    return b" " + b" ".join(words) + b" ", len(words)


def detections(joined: bytes) -> list[Hit]:
    """What the signature rules find, without suppressed detections."""
    found: list[Hit] = []
    occurs = lru_cache(maxsize=None)(joined.__contains__)
    for rule in signature_rules():
        if occurs(rule.keyword) and (not rule.names or any(map(occurs, rule.names))):
            found += [Hit(m.start(), m.end(), rule.label, rule.priority, rule.score) for m in rule.pattern.finditer(joined)]
    found.sort(key=lambda h: (-h.priority, h.start, -h.end, h.label))
    kept: list[Hit] = []
    starts: list[int] = []  # of what outranks the present priority, with the furthest end so far
    furthest: list[int] = []
    for _, level in groupby(found, key=lambda h: h.priority):
        reach, here = 0, []
        for hit in level:
            i = bisect_right(starts, hit.start)
            if hit.end > reach and not (i and furthest[i - 1] >= hit.end):
                reach = hit.end
                here.append(hit)
        kept += here
        spans = sorted((h.start, h.end) for h in kept)
        starts = [s for s, _ in spans]
        furthest = list(accumulate((e for _, e in spans), max))
    return kept


def places(joined: bytes, phrases: Mapping[str, str]) -> list[tuple[int, str]]:
    """(byte offset, label) of every place where a phrase's words stand together."""
    out = []
    for phrase, label in phrases.items():
        needle = f" {phrase} ".encode()
        at = joined.find(needle)
        while at >= 0:
            out.append((at, label))
            at = joined.find(needle, at + 1)
    return sorted(out)


def scan(text: str | None, phrases: Mapping[str, str] = PHRASES) -> tuple:
    """(n_words, n_places, first_word, last_word, phrase labels, all labels, score) of a text."""
    joined, n = normalised(text)
    at = places(joined, phrases)
    base = sorted({label for _, label in at})
    hits = detections(joined)
    word_of = lambda offset: joined.count(b" ", 0, offset)
    return (
        n, len(at), word_of(at[0][0]) if at else None, word_of(at[-1][0]) if at else None,
        ",".join(base), ",".join(sorted({*base, *(h.label for h in hits)})),
        max([PHRASE_SCORE if at else 0.0, *(h.score for h in hits)]),
    )


SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
)


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the licenses it names.

    ``n_base``, ``first_word`` and ``last_word`` tell how often and where the
    ``phrases`` stand; ``labels`` adds what the signature rules find.  A
    missing text counts as empty: no words, no labels, score 0.  Repeated rows
    stay, an empty table gives an empty result, other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            columns = list(zip(*(scan(t, phrases) for t in batch.column("text").to_pylist())))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                [f.split()[0] for f in SCHEMA.split(", ")],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, SCHEMA)
