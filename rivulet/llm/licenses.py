"""License statements in texts, found by ordered signature rules; Spark SQL throughout.

Texts are matched as words separated by single spaces, without regard to the case of A-Z. One pass collects the
keywords a text holds, and only rules whose keyword is among them run. Detections are intervals of the text.
One that lies within another is dropped; of equal ones the rule of higher priority stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: all of ASCII but digits and letters.
_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that always count, by label.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: label, keyword that a text must hold, and the license's names as a pattern over words.
LICENSES = [
    ("afl", "academic", "academic free"),
    ("agpl", "affero", "(?:gnu )?affero general public"),
    ("agpl", "agpl", "agpl"),
    ("apache", "apache", "apache(?: software)?"),
    ("apsl", "apple", "apple public source"),
    ("artistic", "artistic", "(?:perl )?artistic"),
    ("blue-oak", "oak", "blue oak model"),
    ("boost", "boost", "boost software"),
    ("bsd", "bsd", "(?:(?:new|modified|simplified|revised|original|[0-4] clause) )?bsd"),
    ("bsd", "berkeley", "berkeley software distribution"),
    ("bsl", "business", "business source"),
    ("cc-by-nc", "noncommercial", "(?:creative commons )?attribution noncommercial"),
    ("cc-by-nc", "nc", "(?:cc )?by nc"),
    ("cc-by-nd", "nd", "(?:cc )?by nd"),
    ("cc-by-nd", "noderivatives", "(?:creative commons )?attribution noderivatives"),
    ("cc-by-sa", "sa", "(?:cc )?by sa"),
    ("cc-by-sa", "sharealike", "(?:creative commons )?attribution sharealike"),
    ("cc-by", "attribution", "creative commons attribution"),
    ("cc0", "cc0", "cc0"),
    ("cddl", "cddl", "cddl"),
    ("cddl", "distribution", "common development and distribution"),
    ("cpl", "common", "common public"),
    ("ecl", "educational", "educational community"),
    ("epl", "eclipse", "eclipse public"),
    ("epl", "epl", "epl"),
    ("eupl", "eupl", "eupl"),
    ("eupl", "european", "european union public"),
    ("gfdl", "documentation", "(?:gnu )?free documentation"),
    ("gpl", "general", "(?:gnu )?general public"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("isc", "isc", "isc"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public"),
    ("lgpl", "lgpl", "lgpl"),
    ("lgpl", "library", "(?:gnu )?library general public"),
    ("llama", "llama", "llama(?: [0-9]+)* community"),
    ("lppl", "latex", "latex project public"),
    ("mit", "mit", "mit"),
    ("mit", "expat", "expat"),
    ("mpl", "mozilla", "mozilla public"),
    ("mpl", "mpl", "mpl"),
    ("ms-pl", "microsoft", "microsoft public"),
    ("mulan", "mulan", "mulan (?:permissive software|psl)"),
    ("odbl", "database", "open (?:data commons open )?database"),
    ("ofl", "font", "(?:sil )?open font"),
    ("openrail", "openrail", "(?:creativeml )?openrail(?: m)?"),
    ("osl", "open", "open software"),
    ("postgresql", "postgresql", "postgresql"),
    ("psf", "python", "python software foundation"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("zpl", "zope", "zope public"),
]

#: What may stand around a license's names, most certain first, with the certainty of such a statement.
FORMS = [
    ("spdx license identifier {name}(?: [0-9]+)*(?: only| or later)?", 1.0),
    ("(?:licen[cs]ed|released|distributed|published|available|covered)(?: to you)? (?:under|by)(?: the)?(?: terms of)?(?: the)?"
     " {name}(?: licen[cs]e)?", 0.95),
    ("{name}(?: licen[cs]e)? (?:version |v)[0-9]+(?: [0-9]+)*(?: or(?: any)? later)?", 0.9),
    ("subject to(?: the terms of)?(?: the)? {name} licen[cs]e", 0.9),
    ("licen[cs]e(?: type| name| is)?(?: the)? {name}(?: [0-9]+)*", 0.85),
    ("{name}(?: [0-9]+)*(?: international| unported| generic)?(?: public)? licen[cs]e", 0.8),
]

#: Short identifiers, as package files and badges write them: label, keyword, pattern. Each has certainty 0.85.
IDENTIFIERS = [
    ("afl", "afl", "afl [1-3] [0-9]"),
    ("agpl", "agpl", "agpl [13] 0(?: only| or later)?"),
    ("agpl", "agplv3", "agplv3"),
    ("apache", "apache", "apache [12] [01]"),
    ("apache", "apache2", "apache2"),
    ("apache", "asl", "asl 2 0"),
    ("apsl", "apsl", "apsl [12] [0-2]"),
    ("artistic", "artistic", "artistic [12] 0"),
    ("blue-oak", "blueoak", "blueoak 1 0 0"),
    ("boost", "bsl", "bsl 1 0"),
    ("bsd", "0bsd", "0bsd"),
    ("bsd", "bsd", "bsd [0-4] clause(?: clear| patent)?"),
    ("bsl", "bsl", "bsl 1 1"),
    ("bsl", "busl", "busl 1 1"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    ("cc-by-nc", "nc", "cc by nc [1-4] [05]"),
    ("cc-by-nc-nd", "nc", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "nc", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nd", "nd", "cc by nd [1-4] [05]"),
    ("cc-by-sa", "sa", "cc by sa [1-4] [05]"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cddl", "cddl", "cddl 1 [01]"),
    ("cecill", "cecill", "cecill(?: [abc12])?(?: [0-9])?"),
    ("cpl", "cpl", "cpl 1 0"),
    ("ecl", "ecl", "ecl [12] 0"),
    ("epl", "epl", "epl [12] 0"),
    ("eupl", "eupl", "eupl 1 [0-2]"),
    ("gfdl", "gfdl", "gfdl(?: 1 [1-3])?"),
    ("gpl", "gpl", "gpl [1-3](?: 0)?(?: only| or later)?"),
    ("gpl", "gpl2", "gpl2"),
    ("gpl", "gpl3", "gpl3"),
    ("gpl", "gplv2", "gplv2(?: only| or later)?"),
    ("gpl", "gplv3", "gplv3(?: only| or later)?"),
    ("hpnd", "hpnd", "hpnd"),
    ("lgpl", "lgpl", "lgpl [23](?: [01])?(?: only| or later)?"),
    ("lgpl", "lgplv2", "lgplv2(?: 1)?"),
    ("lgpl", "lgplv3", "lgplv3"),
    ("lppl", "lppl", "lppl(?: 1 [0-3])?"),
    ("mit", "mit", "mit 0"),
    ("mpl", "mpl", "mpl [12] [01]"),
    ("mpl", "mplv2", "mplv2(?: 0)?"),
    ("ms-pl", "pl", "ms pl"),
    ("ms-rl", "rl", "ms rl"),
    ("mulan", "mulanpsl", "mulanpsl 2 0"),
    ("ncsa", "ncsa", "(?:uiuc )?ncsa"),
    ("odbl", "odbl", "odbl(?: 1 0)?"),
    ("odc-by", "odc", "odc by(?: 1 0)?"),
    ("ofl", "ofl", "(?:sil )?ofl(?: 1 [01])?"),
    ("osl", "osl", "osl [1-3] [01]"),
    ("pddl", "pddl", "pddl(?: 1 0)?"),
    ("psf", "psf", "psf 2 0"),
    ("upl", "upl", "upl 1 0"),
    ("zpl", "zpl", "zpl [12] [01]"),
]

#: Statements of other shapes: label, keyword, pattern, certainty.
STATEMENTS = [
    ("all-permissive", "granted", "permission is hereby granted free of charge", 0.9),
    ("bsd", "redistribution", "redistribution and use in source and binary forms", 0.9),
    ("apache", "apache", "licen[cs]ed to the apache software foundation", 0.9),
    ("apache", "apache", "apache org licen[cs]es(?: licen[cs]e [12] [01])?", 0.9),
    ("apache", "asf", "licen[cs]ed to the asf(?: under one or more contributor licen[cs]e agreements)?", 0.9),
    ("apache", "compliance", "you may not use this (?:file|work|software) except in compliance with the licen[cs]e", 0.8),
    ("artistic", "opensource", "opensource org licen[cs]es artistic", 0.9),
    ("boost", "boost", "boost org licen[cs]e 1 0", 0.9),
    ("boost", "organization", "free of charge to any person or organization obtaining a copy", 0.9),
    ("bsd", "endorse", "names of(?: its| the)? contributors may be used to endorse or promote products", 0.9),
    ("bsd", "retain", "redistributions of source code must retain the(?: above)? copyright notice", 0.9),
    ("bsd", "opensource", "opensource org licen[cs]es bsd", 0.9),
    ("cc-by", "creativecommons", "creativecommons org licen[cs]es by(?: [1-4] [05])?", 0.95),
    ("cc-by-nc", "creativecommons", "creativecommons org licen[cs]es by nc(?: [1-4] [05])?", 0.95),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licen[cs]es by nc nd(?: [1-4] [05])?", 0.95),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licen[cs]es by nc sa(?: [1-4] [05])?", 0.95),
    ("cc-by-nd", "creativecommons", "creativecommons org licen[cs]es by nd(?: [1-4] [05])?", 0.95),
    ("cc-by-sa", "creativecommons", "creativecommons org licen[cs]es by sa(?: [1-4] [05])?", 0.95),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero", 0.95),
    ("cc0", "waived", "has waived all copyright and related(?: or neighboring)? rights", 0.9),
    ("cc-by-nc", "nc", "cc by nc", 0.8),
    ("cc-by-nd", "nd", "cc by nd", 0.8),
    ("cc-by-sa", "sa", "cc by sa", 0.8),
    ("copyright", "copyright", "copyright(?: c)? (?:19|20)[0-9]{2}", 0.7),
    ("epl", "eclipse", "eclipse org legal epl(?: v[12]0| 2 0)?", 0.9),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e", 0.95),
    ("gpl", "gnu", "gnu org licen[cs]es(?: old licen[cs]es)? gpl", 0.9),
    ("agpl", "gnu", "gnu org licen[cs]es agpl", 0.9),
    ("lgpl", "gnu", "gnu org licen[cs]es lgpl", 0.9),
    ("isc", "distribute", "permission to use copy modify and(?: or)? distribute this software for any purpose", 0.9),
    ("mit", "obtaining", "free of charge to any person obtaining a copy of this software", 0.9),
    ("mit", "opensource", "opensource org licen[cs]es mit", 0.9),
    ("mpl", "mozilla", "mozilla org mpl(?: 2 0)?", 0.9),
    ("no-commercial-use", "commercial", "(?:not for|no) commercial use", 0.7),
    ("no-reuse", "consent", "without the(?: prior)?(?: express)? written consent of the (?:author|publisher|copyright holder|owner)", 0.8),
    ("no-reuse", "reproduced", "may not be (?:reproduced|copied|redistributed) without(?: prior)?(?: written)? permission", 0.9),
    ("public-domain", "domain", "(?:released|dedicated|placed) (?:in|to|into) the public domain", 0.9),
    ("public-domain", "domain", "this (?:work|file|software|text|image) is in the public domain", 0.9),
    ("proprietary", "proprietary", "proprietary and confidential", 0.9),
    ("unlicense", "unencumbered", "free and unencumbered software(?: released into the public domain)?", 0.95),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented", 0.95),
]


def _whole_words(pattern: str) -> str:
    return f"(?i)(?<![^ ])(?:{pattern})(?![^ ])"


def _any_of(words: list[str]) -> str:
    """A pattern for one of many words that tries each letter once, however many words share it."""
    following: dict[str, list[str]] = {}
    for word in words:
        following.setdefault(word[:1], []).append(word[1:])
    ends = following.pop("", None)
    choices = [letter + _any_of(rest) for letter, rest in following.items()] + ([""] if ends else [])
    return choices[0] if len(choices) == 1 else f"(?:{'|'.join(choices)})"


def signature_rules() -> list[tuple[int, str, str, str, float]]:
    """All rules as (priority, keyword, label, pattern, certainty); 0 is the highest priority."""
    rules = [(k, label, form.format(name=f"(?:{name})"), sure) for form, sure in FORMS for label, k, name in LICENSES]
    rules += [(keyword, label, pattern, 0.85) for label, keyword, pattern in IDENTIFIERS]
    rules += [(keyword, label, pattern, sure) for label, keyword, pattern, sure in STATEMENTS]
    return [(i, keyword, label, _whole_words(p), sure) for i, (keyword, label, p, sure) in enumerate(rules)]


def _count_spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _hits(words: Column, rule: Column) -> Column:
    """Every match of one rule, as (start, -end, priority, label, certainty), so that sorting orders them."""
    found = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
    between = F.split(words, rule["pattern"], -1)
    steps = F.slice(F.arrays_zip(between.alias("gap"), found.alias("hit")), F.lit(1), F.size(found))
    hit = "struct<start:int,until:int,priority:int,label:string,certainty:double>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{hit}>").alias("hits"))

    def advance(state: Column, step: Column) -> Column:
        begin = state["at"] + F.length(step["gap"])
        end = begin + F.length(step["hit"])
        new = F.struct(
            begin.alias("start"), (-end).alias("until"), rule["priority"].alias("priority"),
            rule["label"].alias("label"), rule["certainty"].alias("certainty"),
        )
        return F.struct(end.alias("at"), F.concat(state["hits"], F.array(new)).alias("hits"))

    return F.aggregate(steps, start, advance, lambda state: state["hits"])


def _surviving(hits: Column) -> Column:
    """The labels and the greatest certainty of detections that lie within no other."""
    start = F.struct(
        F.lit(-1).alias("reach"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("certainty")
    )

    def keep(state: Column, hit: Column) -> Column:
        grown = F.struct(
            (-hit["until"]).alias("reach"),
            F.array_union(state["labels"], F.array(hit["label"])).alias("labels"),
            F.greatest(state["certainty"], hit["certainty"]).alias("certainty"),
        )
        return F.when(-hit["until"] <= state["reach"], state).otherwise(grown)

    return F.aggregate(F.array_sort(hits), start, keep)


def license_scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add what each text says about its license to the rows of ``docs``.

    n_words; n_base, first_word and last_word: how often the fixed phrases stand in the text and the first and
    last word where one begins (null without any); base_labels and labels: sorted and joined by commas, the
    fixed phrases' only, and with those of the rules; score: the certainty of the surest statement, 0 without
    any. Null texts count as empty. Columns of ``docs`` with these names are replaced.
    """
    rules = F.array(*[
        F.struct(*[F.lit(v).alias(n) for n, v in zip(("priority", "keyword", "label", "pattern", "certainty"), rule)])
        for rule in signature_rules()
    ])
    keywords = sorted({rule[1] for rule in signature_rules()})
    base = _whole_words("|".join(PHRASES.values()))
    words = F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), _GAPS, " "))
    scanned = docs.withColumn("_words", words)
    gate = F.regexp_extract_all("_words", F.lit(_whole_words(_any_of(keywords))), F.lit(0))
    scanned = scanned.withColumn("_keywords", F.array_distinct(F.transform(F.array_distinct(gate), F.lower)))
    scanned = scanned.withColumn("_n", F.regexp_count("_words", F.lit(base)).cast("long"))

    allowed = F.filter(rules, lambda rule: F.array_contains("_keywords", rule["keyword"]))
    hits = F.flatten(F.transform(allowed, lambda rule: _hits(F.col("_words"), rule)))
    nothing = _surviving(F.array().cast("array<struct<start:int,until:int,priority:int,label:string,certainty:double>>"))
    scanned = scanned.withColumn("_found", F.when(F.size("_keywords") > 0, _surviving(hits)).otherwise(nothing))
    phrases = F.array_compact(F.array(*[
        F.when((F.col("_n") > 0) & F.col("_words").rlike(_whole_words(phrase)), F.lit(label))
        for label, phrase in PHRASES.items()
    ]))
    scanned = scanned.withColumn("_base", phrases)
    before_first = F.element_at(F.split("_words", base, 2), 1)
    before_last = F.regexp_extract("_words", f"(?s)^(.*){base}", 1)
    some = F.col("_n") > 0
    return scanned.withColumns({
        "n_words": F.when(F.col("_words") == "", F.lit(0)).otherwise(_count_spaces(F.col("_words")) + 1).cast("long"),
        "n_base": F.col("_n"),
        "first_word": F.when(some, _count_spaces(before_first)),
        "last_word": F.when(some, _count_spaces(before_last)),
        "base_labels": F.array_join(F.array_sort("_base"), ","),
        "labels": F.array_join(F.array_sort(F.array_union("_base", "_found.labels")), ","),
        "score": F.greatest(F.col("_found.certainty"), F.when(some, F.lit(0.75)).otherwise(F.lit(0.0))),
    }).drop("_words", "_keywords", "_n", "_found", "_base")
