"""Licences of texts, recognised by their sentences.

Known licence sentences have identifiers. They are found in the normalised text where
they begin and end at the end of a sentence or line, however many colons and line
breaks stand inside them. Signs that begin comment lines in source code don't count as
text. The identifiers found, in text order, are matched against rules in
a fixed order: the longest sequences first, each using up what it matched. One
clause that several licences share thus counts for the licence whose whole
sequence stands there. Null and empty texts have no licence.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names of licences as short notices give them ("Licensed under the MIT License.").
NAMES = {
    "Apache License, Version 2.0": "Apache-2.0", "Apache License 2.0": "Apache-2.0", "Apache 2.0 License": "Apache-2.0",
    "MIT License": "MIT", "ISC License": "ISC", "BSD License": "BSD",
    "BSD 2-Clause License": "BSD-2-Clause", "BSD 3-Clause License": "BSD-3-Clause",
    "GNU General Public License, version 2": "GPL-2.0-only", "GNU General Public License v2.0": "GPL-2.0-only",
    "GNU General Public License, version 3": "GPL-3.0-only", "GNU General Public License v3.0": "GPL-3.0-only",
    "GNU Lesser General Public License, version 2.1": "LGPL-2.1-only",
    "GNU Lesser General Public License, version 3": "LGPL-3.0-only",
    "GNU Affero General Public License, version 3": "AGPL-3.0-only",
    "Mozilla Public License, version 2.0": "MPL-2.0", "Mozilla Public License 2.0": "MPL-2.0",
    "Boost Software License, Version 1.0": "BSL-1.0", "Eclipse Public License 2.0": "EPL-2.0", "Unlicense": "Unlicense",
}
NAMES |= {f"CC {terms} {version}": f"CC-{terms}-{version}" for version in ("3.0", "4.0")
          for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")}
_FREE = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} License as "
         "published by the Free Software Foundation, either version {2} of the License, or (at your option) any later "
         "version.")
#: Sentence identifiers and wording. Case, punctuation and spacing don't matter.
SENTENCES = {
    "apache-use": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
                  "in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 'associated documentation files (the "Software"), to deal in the Software without restriction, '
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions:",
    "notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
              "portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                 "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
                 "copies.",
    "gpl2-free": _FREE.format("program", "General Public", "2"),
    "gpl3-free": _FREE.format("program", "General Public", "3"),
    "lgpl2-free": _FREE.format("library", "Lesser General Public", "2.1"),
    "lgpl3-free": _FREE.format("library", "Lesser General Public", "3"),
    "agpl3-free": _FREE.format("program", "Affero General Public", "3"),
    "mpl-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense-free": "This is free and unencumbered software released into the public domain.",
    "bsd-terms": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                 "promote products derived from this software without specific prior written permission.",
}
SENTENCES |= {name.lower(): f"Licensed under the {name}." for name in NAMES}
#: Sequences of sentence identifiers and the licence each stands for; the longest are tried first.
RULES = [
    (["apache-use", "apache-copy"], "Apache-2.0"), (["apache-use"], "Apache-2.0"),
    (["mit-grant", "notice"], "MIT"), (["mit-grant"], "MIT"), (["isc-grant"], "ISC"),
    (["gpl2-free"], "GPL-2.0-or-later"), (["gpl3-free"], "GPL-3.0-or-later"),
    (["lgpl2-free"], "LGPL-2.1-or-later"), (["lgpl3-free"], "LGPL-3.0-or-later"), (["agpl3-free"], "AGPL-3.0-or-later"),
    (["mpl-form"], "MPL-2.0"), (["unlicense-free"], "Unlicense"),
    (["bsd-terms", "bsd-source", "bsd-binary", "bsd-names"], "BSD-3-Clause"),
    (["bsd-terms", "bsd-source", "bsd-binary"], "BSD-2-Clause"), (["bsd-terms"], "BSD"),
    *(([name.lower()], licence) for name, licence in NAMES.items()),
]

#: Every known sentence holds one of these, so other texts need not be searched for sentences.
MENTIONS = r"(?i)licen[sc]e|permission|redistribution|unencumbered"
_ENDS = r"(?<=[.!?:])\s+|\n(?=\s*\n|\s*[A-Z(])"
#: What begins a comment line in source code.
_LEADER = r"[\t ]*+(?:/?\*++/?|//++!?|#++|--++|;++|%++|<!--|\(\*)"
#: Stands for an end in normalised texts.
_END = "\x01"
_GAP = f"[ {_END}]+"
#: Ways to begin a short notice, which all count as "licensed under".
_OPENING = (f"{_END} ?(?:(?:this|the) [a-z]+ (?:is|are) )?(?:licensed|released|distributed|available){_GAP}under{_GAP}"
            f"(?:the{_GAP})?(?:terms{_GAP}of{_GAP}(?:the{_GAP})?)?")


def _normal(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def _known(wording: str) -> str:
    """A sentence as it stands in a normalised text."""
    line = _END + " ".join(re.findall("[a-z0-9]+", wording.lower()))
    return re.sub(_OPENING, "licensed under ", line).strip(_END)


def _any_of(sentences: list[str]) -> str:
    """A pattern for normalised sentences in a normalised text; the longest are tried first."""
    words = sorted((s.split() for s in sentences), key=len, reverse=True)
    return f"{_END} ?(?:{'|'.join(_GAP.join(w) for w in words)})(?= ?{_END})"


def _without_comment_signs(text: Column) -> Column:
    """The text without the signs that begin comment lines; where a comment stops, a sentence ends."""
    ended = F.regexp_replace(text, rf"(?m)^({_LEADER}.*+)\n(?!{_LEADER})", f"$1{_END}\n")
    return F.regexp_replace(ended, f"(?m)^{_LEADER}", "")


def find_licences(docs: DataFrame, text: str = "text", sentences: dict[str, str] | None = None,
                  rules: list[tuple[list[str], str]] | None = None, mentions: str = MENTIONS) -> DataFrame:
    """``docs`` plus ``sentence_ids`` in text order and the distinct ``licences`` that they make up."""
    sentences, rules = sentences or SENTENCES, rules or RULES
    wordings = {_known(wording): name for name, wording in sentences.items()}
    known = F.create_map(*[F.lit(x) for pair in wordings.items() for x in pair])
    ends = F.regexp_replace(_without_comment_signs(F.translate(text, _END, " ")), _ENDS, _END)
    line = F.concat(F.lit(_END), F.regexp_replace(F.lower(ends), f"[^a-z0-9{_END}]+", " "), F.lit(_END))
    line = F.regexp_replace(line, _OPENING, f"{_END}licensed under ")
    found = F.when(F.col(text).rlike(mentions), F.regexp_extract_all(line, F.lit(_any_of(list(wordings))), F.lit(0)))
    ids = F.filter(F.transform("__sentences", lambda s: F.try_element_at(known, _normal(s))), lambda i: i.isNotNull())
    ordered = sorted(rules, key=lambda rule: -len(rule[0]))
    table = F.array(*[F.struct(F.lit("".join(f"<{i}>" for i in ids_)).alias("ids"), F.lit(name).alias("licence"))
                      for ids_, name in ordered])

    def step(state: Column, rule: Column) -> Column:
        fits = F.contains(state["rest"], rule["ids"])
        return F.struct(F.replace(state["rest"], rule["ids"], F.lit("|")).alias("rest"),
                        F.when(fits, F.concat(state["found"], F.array(rule["licence"])))
                        .otherwise(state["found"]).alias("found"))

    line = F.array_join(F.transform("sentence_ids", lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "")
    start = F.struct(line.alias("rest"), F.array().cast("array<string>").alias("found"))
    none = F.array().cast("array<string>")
    return (docs.withColumn("__sentences", found).withColumn("sentence_ids", F.coalesce(ids, none)).drop("__sentences")
            .withColumn("licences", F.when(F.size("sentence_ids") > 0, F.array_sort(F.array_distinct(
                F.aggregate(table, start, step, lambda s: s["found"])))).otherwise(none)))
