"""Scan texts for license notices with ordered signature rules, in Spark SQL expressions only.

A text is brought to plain words with single spaces. A rule's regular
expression runs only where its keyword occurs. Where detections overlap, one
that lies inside another of the same or a higher priority is suppressed:
"apache license version 2 0" hides the "apache license" within it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: License names: label, keyword, and the name as it reads in plain words.
NAMES = (
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[sc]e (?:version |v)?3(?: 0)?"),
    ("afl-3.0", "academic free", r"academic free licen[sc]e(?: (?:version |v)?3 0)?"),
    ("apache", "apache", r"apache(?: software)? licen[sc]e"),
    ("apache-1.1", "apache", r"apache(?: software)? licen[sc]e (?:version |v)?1 1"),
    ("apache-2.0", "apache", r"apache(?: software)?(?: licen[sc]e)? (?:version |v)?2(?: 0)?"),
    ("artistic", "artistic", r"artistic licen[sc]e"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e (?:version |v)?2(?: 0)?"),
    ("beerware", "beer", r"beerware(?: licen[sc]e)?|beer ware licen[sc]e"),
    ("bsd", "bsd", r"bsd licen[sc]e"),
    ("bsd-2-clause", "bsd", r"(?:simplified|freebsd|2 clause|two clause) bsd(?: licen[sc]e)?|bsd 2 clause(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", r"(?:new|modified|revised|3 clause|three clause) bsd(?: licen[sc]e)?|bsd 3 clause(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"(?:original|4 clause|four clause) bsd(?: licen[sc]e)?|bsd 4 clause(?: licen[sc]e)?"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e(?: (?:version |v)?1 0)?"),
    ("busl-1.1", "business source", r"business source licen[sc]e(?: (?:version |v)?1 1)?"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "creative commons", r"creative commons zero(?: (?:version |v)?1 0)?(?: universal)?"),
    ("cc-by", "creative commons", r"creative commons attribution(?: (?:[1-4] 0))?(?: international| unported| generic)?"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike(?: [1-4] 0)?(?: international| unported)?"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s?(?: [1-4] 0)?"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial(?: [1-4] 0)?"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike(?: [1-4] 0)?"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: [1-4] 0)?"),
    ("cc-by-sa", " cc by", r"cc by sa(?: [1-4] 0)?"),
    ("cc-by-nd", " cc by", r"cc by nd(?: [1-4] 0)?"),
    ("cc-by-nc", " cc by", r"cc by nc(?: [1-4] 0)?"),
    ("cc-by-nc-sa", " cc by", r"cc by nc sa(?: [1-4] 0)?"),
    ("cc-by-nc-nd", " cc by", r"cc by nc nd(?: [1-4] 0)?"),
    ("cddl", "common development", r"common development and distribution licen[sc]e(?: (?:version |v)?1 [01])?"),
    ("cecill", "cecill", r"cecill(?: (?:version |v)?[12](?: [01])?| b| c)?"),
    ("cpl-1.0", "common public", r"common public licen[sc]e(?: (?:version |v)?1 0)?"),
    ("ecl-2.0", "educational community", r"educational community licen[sc]e(?: (?:version |v)?2 0)?"),
    ("epl", "eclipse", r"eclipse public licen[sc]e"),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e (?:version |v)?1 0"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e (?:version |v)?2 0"),
    ("eupl", "european union public", r"european union public licen[sc]e(?: (?:version |v)?1 [012])?"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[sc]e(?: (?:version |v)?1 [123])?"),
    ("gpl", "general public", r"(?:gnu )?general public licen[sc]e"),
    ("gpl", "gpl", r"gnu gpl"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public licen[sc]e (?:version |v)?2(?: 0)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public licen[sc]e (?:version |v)?3(?: 0)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl ?(?:version |v)?2(?: 0)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl ?(?:version |v)?3(?: 0)?"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public licen[sc]e"),
    ("lgpl-2.1", "lesser general", r"(?:gnu )?lesser general public licen[sc]e (?:version |v)?2 1"),
    ("lgpl-3.0", "lesser general", r"(?:gnu )?lesser general public licen[sc]e (?:version |v)?3(?: 0)?"),
    ("lgpl-2.0", "library general", r"(?:gnu )?library general public licen[sc]e(?: (?:version |v)?2(?: 0)?)?"),
    ("lppl", "latex project", r"latex project public licen[sc]e(?: (?:version |v)?1 3c?)?"),
    ("mit", " mit ", r"mit(?: x11| expat)? licen[sc]e"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e (?:version |v)?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e (?:version |v)?2(?: 0)?"),
    ("ms-pl", "microsoft public", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[sc]e"),
    ("odbl", "open database", r"open database licen[sc]e(?: (?:version |v)?1 0)?"),
    ("ofl-1.1", "open font", r"(?:sil )?open font licen[sc]e(?: (?:version |v)?1 1)?"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("osl-3.0", "open software", r"open software licen[sc]e(?: (?:version |v)?3 0)?"),
    ("php-3.01", "php", r"php licen[sc]e(?: (?:version |v)?3 01?)?"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("psf-2.0", "python software", r"python software foundation licen[sc]e(?: (?:version |v)?2)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl(?: (?:version |v)?2)?"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("zpl-2.1", "zope", r"zope public licen[sc]e(?: (?:version |v)?2 1)?"),
)

#: SPDX short identifiers that don't read like a name above: label, and the identifier in plain words.
IDENTIFIERS = (
    ("afl-3.0", "afl 3 0"), ("agpl-3.0", "agpl 3 0"), ("apache-1.1", "apache 1 1"), ("artistic", "artistic 1 0"), ("artistic-2.0", "artistic 2 0"),
    ("bsl-1.0", "bsl 1 0"), ("busl-1.1", "busl 1 1"), ("cc-by", "cc by [1-4] [05]"), ("cddl", "cddl 1 [01]"), ("cpl-1.0", "cpl 1 0"), ("ecl-2.0", "ecl 2 0"),
    ("epl-1.0", "epl 1 0"), ("epl-2.0", "epl 2 0"), ("eupl", "eupl 1 [012]"), ("gfdl", "gfdl 1 [123]"), ("isc", "isc"), ("lgpl-2.0", "lgpl 2 0"),
    ("lgpl-2.1", "lgpl 2 1"), ("lgpl-3.0", "lgpl 3 0"), ("lppl", "lppl 1 (?:[012]|3a|3c)"), ("mit", "mit"), ("mit-0", "mit 0"), ("mpl-1.1", "mpl 1 1"),
    ("mpl-2.0", "mpl 2 0"), ("ms-pl", "ms pl"), ("ms-rl", "ms rl"), ("odbl", "odbl 1 0"), ("ofl-1.1", "ofl 1 1"), ("openssl", "openssl"),
    ("osl-3.0", "osl 3 0"), ("php-3.01", "php 3 01"), ("postgresql", "postgresql"), ("psf-2.0", "psf 2 0|python 2 0"), ("zlib", "zlib"), ("zpl-2.1", "zpl 2 1"),
)

#: How a name is used, the more telling the higher: priority, words before the name, words after it.
USES = (
    (1, "", ""),
    (2, r"(?:licen[sc]ed|released|distributed|available|published|redistribut\w+) (?:\w+ ){0,3}?under (?:the )?(?:terms of )?(?:the )?", ""),
    (2, r"(?:subject to|governed by|covered by|according to) (?:the )?(?:terms of )?(?:the )?", ""),
    (3, r"spdx licen[sc]e identifier ", r"(?: or later| only)?"),
)

#: Notices that are not the name of a license: label, priority, keyword, words.
NOTICES = (
    ("copyright", 1, "copyright", r"copyright (?:c )?(?:19|20)\d\d(?: (?:19|20)\d\d)?"),
    ("mit", 2, "permission is hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", 2, "permission to use", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", 2, "redistribution and use", r"redistribution and use in source and binary forms with or without modification"),
    ("proprietary", 2, "proprietary", r"(?:confidential and )?proprietary(?: and confidential)?(?: information| software)"),
    ("public-domain", 2, "public domain", r"(?:in|into|to) the public domain"),
    ("spdx", 1, "spdx", r"spdx licen[sc]e identifier \w+"),
)

#: Phrases that always give their label.
PHRASES = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))

#: Every rule's text holds one of these, in any case.
GATES = ("licen", "spdx", "reserved", "cc", "copyright", "commons", "gpl", "domain", "proprietary", "permission", "redistribution", "apache", "bsd", "beerware", "cecill", "wtfpl")

_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def rules() -> list[tuple[str, int, str, str]]:
    """All signature rules: label, priority, keyword, regular expression."""
    named = [
        (label, priority, keyword, f"{before}(?:{name}){after}")
        for priority, before, after in USES
        for label, keyword, name in NAMES
    ]
    priority, before, after = USES[-1]
    return named + [(label, priority, "spdx", f"{before}(?:{name}){after}") for label, name in IDENTIFIERS] + list(NOTICES)


def _whole(pattern: str) -> str:
    return f"(?<= )(?:{pattern})(?= )"


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _places(text: Column, pattern: Column, label: Column, priority: Column) -> Column:
    """Every match as a struct with its first word and the word after its last one."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    steps = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(found)).alias("gap"), found.alias("match"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + _spaces(part["gap"]) - 1
        end = start + _spaces(part["match"]) + 1
        place = F.struct(start.alias("start"), end.alias("end"), priority.alias("priority"), label.alias("label"))
        return F.struct(end.alias("at"), F.concat(done["places"], F.array(place)).alias("places"))

    nothing = F.expr("cast(array() as array<struct<start: bigint, end: bigint, priority: int, label: string>>)")
    start = F.struct(F.lit(0).cast("long").alias("at"), nothing.alias("places"))
    return F.aggregate(steps, start, step)["places"]


def _resolved(places: Column) -> Column:
    """Detections that don't lie inside another one of the same or a higher priority.

    In order of start, widest first, a detection is inside an earlier one if
    that one ends no sooner; so the largest end per priority decides.
    """
    keys = F.transform(
        places,
        lambda p: F.struct(p["start"].alias("start"), (-p["end"]).alias("end"), (-p["priority"]).alias("priority"), p["label"].alias("label")),
    )
    levels = max(priority for _, priority, _, _ in rules())

    def step(done: Column, key: Column) -> Column:
        end, priority = -key["end"], -key["priority"]
        inside = F.element_at(done["ends"], priority) >= end
        ends = F.transform(done["ends"], lambda e, i: F.when(i < priority, F.greatest(e, end)).otherwise(e))
        place = F.struct(key["start"].alias("start"), end.alias("end"), priority.alias("priority"), key["label"].alias("label"))
        return F.struct(ends.alias("ends"), F.when(inside, done["kept"]).otherwise(F.concat(done["kept"], F.array(place))).alias("kept"))

    nothing = F.expr("cast(array() as array<struct<start: bigint, end: bigint, priority: int, label: string>>)")
    ends = F.array_repeat(F.lit(-1).cast("long"), levels)
    return F.aggregate(F.array_sort(keys), F.struct(ends.alias("ends"), nothing.alias("kept")), step)["kept"]


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the number of words, all places of the fixed phrases, and the resolved detections.

    ``n_words`` counts words of ASCII letters, digits and all non-ASCII
    characters. ``phrases`` has every place of the fixed phrases, ``notices``
    the detections left after suppression; both are arrays of (start, end,
    priority, label) in word numbers from 0, empty where there is nothing or
    the text is null. Rows are independent, so repeated rows, null keys and
    empty tables need no special care; input columns with the added names are
    replaced.
    """
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lowered = F.lower(value)
    gated = F.lit(False)
    for gate in GATES:
        gated |= F.contains(lowered, F.lit(gate))
    plain = F.regexp_replace(F.translate(value, _CAPITALS, _CAPITALS.lower()), _NOT_WORD, " ")
    plain = F.concat(F.lit(" "), F.trim(plain), F.lit(" "))
    nothing = F.expr("cast(array() as array<struct<start: bigint, end: bigint, priority: int, label: string>>)")

    table = F.array(*(
        F.struct(F.lit(label).alias("label"), F.lit(priority).alias("priority"), F.lit(keyword).alias("keyword"), F.lit(_whole(pattern)).alias("pattern"))
        for label, priority, keyword, pattern in rules()
    ))
    line = F.col("__plain__")
    able = F.filter(table, lambda r: F.contains(line, r["keyword"]))
    found = F.flatten(F.transform(able, lambda r: _places(line, r["pattern"], r["label"], r["priority"])))
    phrases = F.concat(*(
        F.when(F.contains(line, F.lit(f" {phrase} ")), _places(line, F.lit(_whole(phrase)), F.lit(label), F.lit(1))).otherwise(nothing)
        for label, phrase in PHRASES
    ))
    # cutting at the gaps is several times faster than matching the words; only the outer parts can be empty
    parts = F.col("__parts__")
    empty = (parts[0] == "").cast("int") + ((F.size(parts) > 1) & (F.element_at(parts, -1) == "")).cast("int")
    words = F.size(parts) - empty
    return (
        docs.withColumn("__plain__", F.when(gated, plain))
        .withColumn("__parts__", F.split(value, _GAP))
        .withColumn("n_words", words.cast("long"))
        .withColumn("phrases", F.when(line.isNotNull(), phrases).otherwise(nothing))
        .withColumn("notices", F.when(line.isNotNull(), _resolved(found)).otherwise(nothing))
        .drop("__plain__", "__parts__")
    )
