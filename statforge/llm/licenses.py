"""Licences that a document states, recognised by their sentences."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences of licence texts and notices by identifier: lower case, single spaces, no quotes or final stop.
SENTENCES = {
    "mit-notice": "released under the mit license",
    "mit-notice-2": "licensed under the mit license",
    "mit-grant": (
        "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the software), to deal in the software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the software, "
        "and to permit persons to whom the software is furnished to do so, subject to the following conditions"
    ),
    "mit-condition": (
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the software"
    ),
    "as-is": (
        "the software is provided as is, without warranty of any kind, express or implied, including but not limited to "
        "the warranties of merchantability, fitness for a particular purpose and noninfringement"
    ),
    "apache-notice": "licensed under the apache license, version 2.0",
    "apache-grant": "licensed under the apache license, version 2.0 (the license)",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "gpl3-notice": "licensed under the gnu general public license, version 3",
    "bsd-grant": (
        "redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"
    ),
    "bsd-source": (
        "redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer"
    ),
    "bsd-binary": (
        "redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution"
    ),
    "bsd-names": (
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission"
    ),
    "isc-grant": (
        "permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license, v. 2.0",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "zlib-grant": (
        "permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions"
    ),
    "boost-grant": (
        "permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license (the software) to use, reproduce, display, distribute, "
        "execute, and transmit the software, and to prepare derivative works of the software, and to permit third-parties "
        "to whom the software is furnished to do so, all subject to the following"
    ),
    "cc-by-nc-notice": "licensed under cc by-nc 4.0",
    "cc-by-notice": "licensed under cc by 4.0",
    "cc-by-sa-notice": "licensed under cc by-sa 4.0",
}
#: The GNU licences share their notice: what may be done under which licence, then the version.
GNU = {
    "GPL": ("general public license", ("2", "3")),
    "LGPL": ("lesser general public license", ("2.1", "3")),
    "AGPL": ("affero general public license", ("3",)),
}
SENTENCES |= {
    f"{family.lower()}-free": (
        f"you can redistribute it and/or modify it under the terms of the gnu {title} as published by the free software "
        "foundation"
    )
    for family, (title, _) in GNU.items()
} | {
    f"version-{v}-or-later": f"either version {v} of the license, or (at your option) any later version"
    for v in ("2", "2.1", "3")
}

#: Licence and the sentences that state it, in this order with no other known sentence between.
RULES = (
    ("MIT", ("mit-grant", "mit-condition", "as-is")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-2",)),
    ("Apache-2.0", ("apache-grant", "apache-compliance")),
    ("Apache-2.0", ("apache-notice",)),
    *(
        (f"{family}-{v if '.' in v else v + '.0'}-or-later", (f"{family.lower()}-free", f"version-{v}-or-later"))
        for family, (_, versions) in GNU.items()
        for v in versions
    ),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant",)),
    ("MPL-2.0", ("mpl-notice",)),
    ("Unlicense", ("unlicense-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
)
#: Licences by the plain forms of their names, see :data:`PLAIN_NAME`.
NAMES = {
    "mit": "MIT",
    "expat": "MIT",
    "isc": "ISC",
    "apache 2": "Apache-2.0",
    "mpl 2": "MPL-2.0",
    "unlicense": "Unlicense",
    "zlib": "Zlib",
    "boost 1": "BSL-1.0",
    "bsl 1": "BSL-1.0",
    "epl 1": "EPL-1.0",
    "epl 2": "EPL-2.0",
    "artistic 2": "Artistic-2.0",
    "cc0": "CC0-1.0",
    "cc0 1": "CC0-1.0",
    "cc zero 1": "CC0-1.0",
} | {
    form.format(n): f"BSD-{n}-Clause" for n in (2, 3) for form in ("bsd {} clause", "{} clause bsd")
} | {
    "simplified bsd": "BSD-2-Clause", "new bsd": "BSD-3-Clause", "modified bsd": "BSD-3-Clause", "revised bsd": "BSD-3-Clause",
} | {
    f"{family} {v}{end}": f"{family.upper()}-{v if '.' in v else v + '.0'}-{'or-later' if 'later' in end else 'only'}"
    for family, versions in (("gpl", ("2", "3")), ("lgpl", ("2", "2.1", "3")), ("agpl", ("3",)))
    for v in versions
    for end in ("", " only", " or later")
} | {
    f"cc {terms} {v}": f"CC-{terms.upper().replace(' ', '-')}-{v if '.' in v else v + '.0'}"
    for terms in ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd")
    for v in ("1", "2", "2.5", "3", "4")
}
#: What turns a licence's name as written into its plain form, in this order.
PLAIN_NAME = (
    (r"^\((.*)\)$", "$1"),
    (r"^(?:either(?: of)?|any of|both) ", ""),
    (r"\s*(?:[-–—,(\[]\s*)*\b(?:see|as found|found in|which|that can|as published by|as described|included in)\b[^;]*$", ""),
    (r"\(at your option\)", ""),
    (r"\([^)]*\)", " "),
    (r"\b(?:licen[sc]es?|gnu|software|the|international|unported|generic|universal|public domain dedication)\b", " "),
    (r"\bcreative commons\b", "cc"),
    (r"\battribution\b", "by"),
    (r"\bnon-?commercial\b", "nc"),
    (r"\bshare-?alike\b", "sa"),
    (r"\bno-?deriv(?:ative)?s\b", "nd"),
    (r"\bmozilla public\b", "mpl"),
    (r"\beclipse public\b", "epl"),
    (r"\bgeneral public\b", "gpl"),
    (r"\b(?:lesser|library) l?gpl\b", "lgpl"),
    (r"\baffero a?gpl\b", "agpl"),
    (r"(?:\bversion|v\.?)\s*(?=\d)", " "),
    (r"(?<=\d)\.0\b", ""),
    (r"(?<=\d)\+|[\s,-]+or[\s-]+(?:any[\s-]+)?(?:later|newer)(?:\s+version)?", " or later"),
    (r"[\s,/-]+", " "),
    (r"^(?:cc by|by) (?=by)", "cc "),
    (r"^ | $", ""),
)
_GIVEN = (
    r"(?:(?:licen[sc]ed|released|distributed|published|provided|(?:made )?available)(?: to \w+)?|"
    r"you can redistribute it and/or modify it) under"
)
#: What may stand before a notice: a label, a copyright line, or its subject, unless that denies or questions it.
LEAD = (
    r"^(?:spdx-)?licen[sc]e(?:-identifier)?: |"
    r"^(?:(?!(?:not|never|no|if|whether|unless)\b)\S+ ){1,10}?(?:is|are|(?:may|can) be)(?: also| now| hereby| dual)? "
    rf"(?={_GIVEN})|^(?:copyright|\(c\)|©) (?:(?!not\b)\S+ ){{1,10}}?(?={_GIVEN})"
)
#: A notice up to the licence's name.
NOTICE = rf"^{_GIVEN} (?:(?:the )?(?:terms|conditions)(?: and conditions)? of )?(?:the |an? )?"
#: A line or sentence that is only a name counts if it reads as that of a licence.
TITLE = r"licen[sc]e|^creative commons|^cc[ -]by|^cc0|^gnu "
#: Comment marks at the start or end of a line.
COMMENT = r"(?m)^[ \t]*(?:<!--|[#*/;%!|>]+|--+|(?:rem|dnl)\b)[ \t]*|[ \t]*(?:\*+/?|-->|#+)[ \t]*$"
#: What may stand between two words in a wrapped comment.
_BETWEEN = r"(?:\W|\brem\b|\bdnl\b)+"
#: A text with none of these holds no known sentence, title or notice: it is passed over unread.
CUE = "(?i)" + "|".join((
    rf"licen[sc]e|creative{_BETWEEN}commons|\bcc{_BETWEEN}by|\bcc0|\bgnu\b", "permission|redistribut|warranty|unencumbered",
    _GIVEN.replace(" ", _BETWEEN),
))
#: Where a sentence ends: not after the "v." of a version, but before the version in a GNU notice, whatever its sign.
#: A label such as "License:" stays with what it names.
STOP = r"(?<=[.;:])(?<!\bv\.)(?<!\blicen[sc]e:)(?<!\blicen[sc]e-identifier:)\s+|,\s+(?=either\s+version\s)"


def _known(pieces: Column) -> Column:
    """Identifiers of the known sentences among ``pieces``, in order; a choice of licences gives each of them."""
    table = F.create_map(*[F.lit(x) for name, sentence in SENTENCES.items() for x in (sentence, name)])
    even = lambda s: F.regexp_replace(s, r"\s+", " ")
    # List numbers and comment signs may stand before a sentence, its stop or a colon after it.
    bare = lambda s: F.regexp_replace(even(s), r"^[\s\d.)*#/-]*(?=[a-z])|[\s.;:,]+$", "")
    # The third BSD condition names the holder.
    holder = r"^neither the names? of .+? nor the names of (?:its|their|any) contributors"
    plain = lambda s: F.regexp_replace(bare(s), holder, "neither the name of the copyright holder nor the names of its contributors")
    led = lambda s: F.regexp_replace(s, LEAD, "")
    names = F.create_map(*[F.lit(x) for form, name in NAMES.items() for x in (form, name)])

    def named(s: Column) -> Column:
        name = reduce(lambda c, form: F.regexp_replace(c, *form), PLAIN_NAME, F.regexp_replace(led(s), NOTICE, ""))
        states = led(s).rlike(NOTICE) | s.rlike(r"^(?:spdx-)?licen[sc]e(?:-identifier)?: ") | led(s).rlike(TITLE)
        choices = F.transform(F.split(name, " (?:or|and) (?!later)"), lambda choice: F.try_element_at(names, choice))
        # No notice is longer than this.
        return F.when((F.length(s) < 400) & states & ~F.exists(choices, lambda c: c.isNull()), choices)

    def known(s: Column) -> Column:
        sentence = F.coalesce(F.try_element_at(table, s), F.try_element_at(table, led(s)))
        return F.when(sentence.isNotNull(), F.array(sentence)).otherwise(named(s))

    return F.flatten(F.filter(F.transform(F.transform(pieces, plain), known), lambda found: found.isNotNull()))


def license_report(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id``, ``licenses`` and ``sentences``, both comma-joined strings.

    Texts are lower-cased, quotes dropped and white space evened out; each
    sentence is then looked up among the known ones, and the sequence of
    identifiers compared with the ordered rules. Sentences may run over line
    ends, and a title, a copyright line or a notice may stand in a paragraph or
    on a line of its own without a full stop, so the text is cut all three
    ways. ``sentences`` holds the longest sequence found, over line ends if
    there are several.
    Comment marks around lines and what leads up to a notice ("this project
    is") are passed over, and a notice or title may name any licence of
    :data:`NAMES` in its usual forms, or several of them to choose from. A
    family's name without a version, such as "the GPL", states no licence.

    A three-clause text also fits the two-clause rule; only the longer is
    reported. Documents that state no licence, null texts included, get two
    empty strings.

    Everything happens within the row, so nothing is shuffled.
    """
    plain = F.regexp_replace(F.regexp_replace(F.lower("text"), "[\"'“”‘’`]", ""), COMMENT, "")
    cuts = {"running": STOP, "by_paragraph": rf"\s*\n\s*\n\s*|{STOP}", "by_line": rf"\s*\n\s*|{STOP}"}
    has_cue = F.coalesce(F.col("text").rlike(CUE), F.lit(False))
    none = F.array().cast("array<string>")
    sequences = docs.select(
        "doc_id", *[F.when(has_cue, _known(F.split(plain, cut))).otherwise(none).alias(name) for name, cut in cuts.items()]
    )
    wrapped = [F.concat(F.lit(","), F.array_join(name, ","), F.lit(",")) for name in cuts]
    fits = lambda ids: reduce(Column.__or__, [F.contains(w, F.lit(f",{','.join(ids)},")) for w in wrapped])
    ruled = F.array_compact(F.array(*[F.when(fits(ids), F.lit(name)) for name, ids in RULES]))
    # A notice that names its licence is known by the licence's own identifier.
    named = F.filter(F.concat(*cuts), lambda s: s.isin(sorted(set(NAMES.values()))))
    stated = F.array_distinct(F.concat(ruled, named))
    listed = F.when(F.array_contains(stated, "BSD-3-Clause"), F.array_remove(stated, "BSD-2-Clause")).otherwise(stated)
    most = F.greatest(*[F.size(name) for name in cuts])
    longest = F.coalesce(*[F.when(F.size(name) == most, F.col(name)) for name in cuts])
    return sequences.select(
        "doc_id", F.array_join(listed, ",").alias("licenses"), F.array_join(longest, ",").alias("sentences")
    )
