"""Recognise licences from the order of their sentences.

Each sentence of a text is normalised and looked up in a table of known licence sentences,
which turns the text into a short sequence of sentence identifiers. A licence is found
where its rule, an ordered list of identifiers, stands in that sequence without a gap.

Where a sentence ends is not certain: a line may break before a capital letter within it,
and "v. 2.0" has a full stop. So a text is cut wherever a sentence could end, and a known
sentence may consist of several of these pieces.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentence identifier -> the wordings that have it.
SENTENCES = {
    "mit": ["Released under the MIT License", "Licensed under the MIT License",
            "This project is licensed under the terms of the MIT license"],
    "apache-2": ["Licensed under the Apache License, Version 2.0",
                 "Licensed under the Apache License, Version 2.0 (the \"License\")"],
    "apache-comply": ["you may not use this file except in compliance with the License"],
    "gpl-3": ["This work is licensed under the GNU General Public License, version 3",
              "Licensed under the GNU General Public License, version 3",
              "you can redistribute it and/or modify it under the terms of the GNU General Public "
              "License as published by the Free Software Foundation, version 3",
              "you can redistribute it and/or modify it under the terms of the GNU General Public "
              "License as published by the Free Software Foundation, version 3 of the License"],
    "gpl-2": ["This work is licensed under the GNU General Public License, version 2",
              "Licensed under the GNU General Public License, version 2",
              "you can redistribute it and/or modify it under the terms of the GNU General Public "
              "License as published by the Free Software Foundation; version 2",
              "you can redistribute it and/or modify it under the terms of the GNU General Public "
              "License as published by the Free Software Foundation; version 2 of the License",
              "you can redistribute it and/or modify it under the terms of the GNU General Public "
              "License version 2 as published by the Free Software Foundation"],
    "gpl-free": ["This program is free software"],
    "gpl-3-later": ["you can redistribute it and/or modify it under the terms of the GNU General "
                    "Public License as published by the Free Software Foundation, either version 3 "
                    "of the License, or (at your option) any later version"],
    "gpl-2-later": ["you can redistribute it and/or modify it under the terms of the GNU General "
                    "Public License as published by the Free Software Foundation; either version 2 "
                    "of the License, or (at your option) any later version"],
    "cc-by-nc-4": ["Licensed under CC BY-NC 4.0", "This work is licensed under CC BY-NC 4.0",
                   "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                   "International License",
                   "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 "
                   "International License"],
    "cc-by-4": ["Licensed under CC BY 4.0", "This work is licensed under CC BY 4.0",
                "This work is licensed under a Creative Commons Attribution 4.0 International License",
                "This work is licensed under the Creative Commons Attribution 4.0 International License"],
    "cc0": ["Released under CC0 1.0", "Dedicated to the public domain under CC0 1.0",
            "This work is marked with CC0 1.0", "This work is marked with CC0 1.0 Universal",
            "To the extent possible under law, the author(s) have dedicated all copyright and related "
            "and neighboring rights to this software to the public domain worldwide"],
    "mpl-2": ["This Source Code Form is subject to the terms of the Mozilla Public License, v2.0",
              "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "bsd-redistribute": ["Redistribution and use in source and binary forms, with or without "
                         "modification, are permitted provided that the following conditions are met"],
    "bsd-no-endorse": ["Neither the name of the copyright holder nor the names of its contributors "
                       "may be used to endorse or promote products derived from this software "
                       "without specific prior written permission"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of "
                  "this software and associated documentation files (the \"Software\"), to deal in "
                  "the Software without restriction, including without limitation the rights to use, "
                  "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
                  "Software, and to permit persons to whom the Software is furnished to do so, subject "
                  "to the following conditions",
                  "Permission is hereby granted, free of charge, to any person obtaining a copy of "
                  "this software and associated documentation files"],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose "
                  "with or without fee is hereby granted, provided that the above copyright notice "
                  "and this permission notice appear in all copies",
                  "Permission to use, copy, modify, and/or distribute this software for any purpose "
                  "with or without fee is hereby granted"],
}

#: Licence -> the sequences of identifiers that show it. Where one sequence contains
#: another at the same place, both licences are reported unless ``REPLACES`` says otherwise.
RULES = {
    "MIT": [["mit"], ["mit-grant"]],
    "Apache-2.0": [["apache-2"], ["apache-2", "apache-comply"]],
    "GPL-3.0-only": [["gpl-3"]],
    "GPL-3.0-or-later": [["gpl-free", "gpl-3-later"]],
    "GPL-2.0-only": [["gpl-2"]],
    "GPL-2.0-or-later": [["gpl-free", "gpl-2-later"]],
    "CC-BY-NC-4.0": [["cc-by-nc-4"]],
    "CC-BY-4.0": [["cc-by-4"]],
    "CC0-1.0": [["cc0"]],
    "MPL-2.0": [["mpl-2"]],
    "BSD-2-Clause": [["bsd-redistribute"]],
    "BSD-3-Clause": [["bsd-redistribute", "bsd-no-endorse"]],
    "ISC": [["isc-grant"]],
}

#: A longer reading that takes the place of a shorter one that is part of it.
REPLACES = {"BSD-3-Clause": "BSD-2-Clause"}

#: A sentence can end at a full stop, colon or semicolon before white space, at a blank line,
#: and at a line break before a capital letter, with or without comment signs between.
SENTENCE_END = r"[.:;]\s+|\n\s*\n\s*|\n[^\p{L}\p{N}\n]*+(?=\p{Lu})"


def normalised(sentence: Column) -> Column:
    """Lower case, with every run of other characters than letters and digits as one
    blank, and none at either end."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def license_scan(documents: DataFrame, sentences: dict[str, list[str]] | None = None,
                 rules: dict[str, list[list[str]]] | None = None) -> DataFrame:
    """``(doc_id, license, sentence_ids)`` for each licence found in a row of ``documents``
    (doc_id, text), with the identifiers of all its known sentences in text order.

    Rows without a licence, NULL and empty texts give no row; a repeated row gives its
    rows again. Further columns are ignored.
    """
    sentences, rules = sentences or SENTENCES, rules or RULES
    spark = documents.sparkSession
    known = spark.createDataFrame(
        [(name, wording) for name, wordings in sentences.items() for wording in wordings],
        "sentence_id string, wording string")
    known = {r.key: r.sentence_id for r in
             known.select("sentence_id", normalised(F.col("wording")).alias("key")).collect()}
    table = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])

    # Only pieces that start like a known sentence are normalised, alone and with those that
    # follow. A sentence can be cut before each of its capitals and after each stop.
    words = [key.split() for key in known]
    opening = "|".join(sorted({rf"{w[0]}([^\p{{L}}\p{{N}}]+({w[1]}\b|$)|$)" if w[1:] else rf"{w[0]}\b"
                               for w in words}))
    opens = lambda piece: F.lower(F.substring(piece, 1, 200)).rlike(rf"^[^\p{{L}}\p{{N}}]*({opening})")
    most = 1 + max(len(re.findall(r"[.:;]\s|\b[A-Z]", w)) for ways in sentences.values() for w in ways)
    sentence = lambda pieces, at: F.coalesce(*[
        F.try_element_at(table, normalised(F.array_join(F.slice(pieces, at + 1, n), " ")))
        for n in range(most, 0, -1)])
    # The array around the pieces makes them a variable, so that a text is cut only once.
    found = F.transform(F.array(F.split("text", SENTENCE_END)), lambda pieces: F.filter(
        F.transform(pieces, lambda piece, at: F.when(opens(piece), sentence(pieces, at))),
        lambda s: s.isNotNull()))[0]
    # Every identifier has commas of its own, so that neighbours do not share one.
    written = lambda ids: f",{',,'.join(ids)},"
    holds = lambda sequence, ways: F.greatest(*[F.instr(sequence, written(ids)) for ids in (*ways, ways[0])]) > 0
    sequence = F.concat(F.lit(","), F.array_join("sentence_ids", ",,"), F.lit(","))
    shows = {name: holds(sequence, ways) for name, ways in rules.items()}
    for longer, shorter in REPLACES.items():
        if longer in shows and shorter in shows:  # the shorter one counts only where it stands by itself
            rest = sequence
            for ids in rules[longer]:
                rest = F.replace(rest, F.lit(written(ids)), F.lit("|"))
            shows[shorter] = holds(rest, rules[shorter])
    licenses = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in shows.items()]))
    return (documents.select("doc_id", found.alias("sentence_ids"))
            .where(F.size("sentence_ids") > 0)
            .select("doc_id", F.explode(licenses).alias("license"), "sentence_ids"))
