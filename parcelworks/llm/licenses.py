"""Find licence notices in texts by their sentences.

Each sentence is normalised and looked up among known licence sentences. What
remains of a text is a short sequence of identifiers, which ordered rules turn
into licences: a longer notice comes before the shorter ones that it contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of public licences and of the usual notices, in lower case; runs of other characters than letters and digits are one space.
SENTENCES = {
    "mit_notice": "released under the mit license",
    "mit_licensed": "licensed under the mit license",
    "apache_notice": "licensed under the apache license version 2 0",
    "apache_comply": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at http www apache org licenses license 2 0",
    "gpl3_notice": "this work is licensed under the gnu general public license version 3",
    "gpl_redistribute": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "cc_by_notice": "licensed under cc by 4 0",
    "cc_by_sa_notice": "licensed under cc by sa 4 0",
    "cc_by_nc_notice": "licensed under cc by nc 4 0",
    "bsd_redistribution": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd_no_endorsement": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
}
# Standard headers and full texts, as they come out between the ends of sentences, lines or paragraphs.
SENTENCES |= {
    "apache_header": "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    "apache_header_line": "licensed under the apache license version 2 0 the license",
    "apache_foundation": "the asf licenses this file to you under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    "apache_title": "version 2 0 january 2004",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit0_permission": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so",
    "isc_permission": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc_permission_and": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "mpl_form": "this source code form is subject to the terms of the mozilla public license v",
    "mpl_copy": "if a copy of the mpl was not distributed with this file you can obtain one at https mozilla org mpl 2 0",
    "mpl_copy_http": "if a copy of the mpl was not distributed with this file you can obtain one at http mozilla org mpl 2 0",
    "mpl_title": "mozilla public license version 2 0",
    "cc0_title": "cc0 1 0 universal",
    "cc0_dedication": "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "cc0_waiver": "to the extent possible under law the person who associated cc0 with this work has waived all copyright and related or neighboring rights to this work",
}
# Licence, its name in headers, its version there, and the date in the title of its full text.
GNU = [
    ("GPL-2.0", "gnu general public license", "2", "june 1991"),
    ("GPL-3.0", "gnu general public license", "3", "29 june 2007"),
    ("LGPL-2.0", "gnu library general public license", "2", "june 1991"),
    ("LGPL-2.1", "gnu lesser general public license", "2 1", "february 1999"),
    ("LGPL-3.0", "gnu lesser general public license", "3", "29 june 2007"),
    ("AGPL-3.0", "gnu affero general public license", "3", "19 november 2007"),
]
GNU_RULES: list[tuple[str, list[str]]] = []
for licence, called, version, date in GNU:
    key = licence.lower()
    SENTENCES[f"{key}_title"] = f"{called} version {version} {date}"
    headers = []
    # A colon ends a sentence, a semicolon doesn't.
    for i, opening in enumerate(["", "this program is free software ", "this library is free software "]):
        terms = f"{opening}you can redistribute it and or modify it under the terms of the {called}"
        for kind, sentence in {"later": f"{terms} as published by the free software foundation either version {version} of the license or at your option any later version",
                               "only": f"{terms} as published by the free software foundation version {version} of the license",
                               "only_short": f"{terms} version {version} as published by the free software foundation"}.items():
            if sentence not in SENTENCES.values():
                SENTENCES[f"{key}_{kind}_{i}"] = sentence
                headers.append((f"{licence}-{'or-later' if kind == 'later' else 'only'}", [f"{key}_{kind}_{i}"]))
    # A full text ends with the header as an example, which isn't a notice of its own.
    GNU_RULES += [*((f"{licence}-only", [f"{key}_title", *ids]) for _, ids in headers), (f"{licence}-only", [f"{key}_title"]), *headers]

# Licence and the sentences that must follow one another; the first rules win.
RULES = [
    ("Apache-2.0", ["apache_title", "apache_header", "apache_copy"]),
    ("Apache-2.0", ["apache_header", "apache_copy"]),
    ("Apache-2.0", ["apache_header"]),
    ("Apache-2.0", ["apache_header_line"]),
    ("Apache-2.0", ["apache_foundation"]),
    ("Apache-2.0", ["apache_title"]),
    ("MIT", ["mit_permission"]),
    ("MIT-0", ["mit0_permission"]),
    ("ISC", ["isc_permission"]),
    ("ISC", ["isc_permission_and"]),
    ("MPL-2.0", ["mpl_form", "mpl_copy"]),
    ("MPL-2.0", ["mpl_form", "mpl_copy_http"]),
    ("MPL-2.0", ["mpl_title"]),
    ("CC0-1.0", ["cc0_title"]),
    ("CC0-1.0", ["cc0_dedication"]),
    ("CC0-1.0", ["cc0_waiver"]),
    *GNU_RULES,
    ("BSD-3-Clause", ["bsd_redistribution", "bsd_no_endorsement"]),
    ("Apache-2.0", ["apache_notice", "apache_comply", "apache_copy"]),
    ("Apache-2.0", ["apache_notice"]),
    ("MIT", ["mit_notice"]),
    ("MIT", ["mit_licensed"]),
    ("GPL-3.0-only", ["gpl3_notice"]),
    ("GPL-3.0-or-later", ["gpl_redistribute"]),
    ("CC-BY-4.0", ["cc_by_notice"]),
    ("CC-BY-SA-4.0", ["cc_by_sa_notice"]),
    ("CC-BY-NC-4.0", ["cc_by_nc_notice"]),
    ("BSD-2-Clause", ["bsd_redistribution"]),
]

# Sentences that name a holder or a work, and the known sentence that they stand for.
WITH_NAMES = {
    "^neither the name of .+ nor the names of its contributors may be used": "neither the name of the copyright holder nor the names of its contributors may be used",
    "^to the extent possible under law .+ has waived all copyright and related or neighboring rights to .+": SENTENCES["cc0_waiver"],
}


def sentence_ids(text: Column, end: str) -> Column:
    """The identifiers of the known sentences of ``text``, in order; ``end`` is the pattern between sentences."""
    known = F.create_map(*(F.lit(x) for name, sentence in SENTENCES.items() for x in (sentence, name)))

    def normalised(s: Column) -> Column:
        s = F.trim(F.regexp_replace(s, "[^a-z0-9]+", " "))
        for pattern, sentence in WITH_NAMES.items():
            s = F.regexp_replace(s, pattern, sentence)
        return s

    plain = F.transform(F.split(F.lower(text), end), normalised)
    return F.array_compact(F.transform(plain, lambda s: F.try_element_at(known, s)))


def matched_licenses(ids: Column) -> Column:
    """The licences whose rules match ``ids``; a matched sentence isn't used again."""
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{s}>" for s in sentences)).alias("pattern")) for name, sentences in RULES))
    start = F.struct(F.concat(F.lit(""), F.array_join(F.transform(ids, lambda s: F.concat(F.lit("<"), s, F.lit(">"))), "")).alias("rest"),
                     F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        hit = F.contains(state["rest"], rule["pattern"])
        return F.struct(F.when(hit, F.replace(state["rest"], rule["pattern"], F.lit("|"))).otherwise(state["rest"]).alias("rest"),
                        F.when(hit, F.array_append(state["found"], rule["name"])).otherwise(state["found"]).alias("found"))

    return F.aggregate(rules, start, apply, lambda state: F.array_sort(F.array_distinct(state["found"])))


def with_licenses(docs: DataFrame) -> DataFrame:
    """Add ``license_sentences`` and ``licenses`` to every row, from its whole ``text``.

    A sentence may be a line of its own or wrap over several lines; both
    readings are tried; a line of comment marks alone is blank. A null or empty text has no licence. Columns of these
    names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines, wrapped = sentence_ids(text, r"[.!?:;]\s+|\n"), sentence_ids(text, r"[.!?:]\s+|\n[\s#*/;-]*\n")
    return (docs.withColumn("license_sentences", F.struct(lines.alias("lines"), wrapped.alias("wrapped")))
            .withColumn("licenses", F.when((F.size("license_sentences.lines") == 0) & (F.size("license_sentences.wrapped") == 0), F.array().cast("array<string>"))
                        .otherwise(F.array_sort(F.array_union(matched_licenses(F.col("license_sentences.lines")), matched_licenses(F.col("license_sentences.wrapped"))))))
            .withColumn("license_sentences", F.array_union("license_sentences.lines", "license_sentences.wrapped")))
