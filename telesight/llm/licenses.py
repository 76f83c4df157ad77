"""Licences of web pages and files, from notices in the text and from their directories.

Around each word that notices turn on, such as "licensed" or "permission", the text is
compared with known notices by the cosine of their TF-IDF vectors.  The window of words is
as long as the notice and lies as the notice would, so line breaks, comment signs and the
text around it do not count.  A page without a notice of its own takes the licence of the
nearest directory above it whose licence file or index page has one.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telesight.session import cut_lineage

#: Names of licences in a sentence, by SPDX identifier.
NAMES = (
    ("MIT", "the MIT License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("GPL-2.0", "the GNU General Public License, version 2"),
    ("GPL-3.0", "the GNU General Public License, version 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("EPL-2.0", "the Eclipse Public License, version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("ISC", "the ISC License"),
    ("BSL-1.0", "the Boost Software License, version 1.0"),
    *((f"CC-{kind}-{version}", f"CC {kind} {version}")
      for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("2.0", "2.5", "3.0", "4.0")),
    *((f"CC-{kind}-{version}", f"a Creative Commons {name} {version} {scope} License")
      for kind, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                         ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                         ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
      for version, scope in (("3.0", "Unported"), ("4.0", "International"))),
)
_GNU = ("This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} "
        "as published by the Free Software Foundation, either version {3} of the License, or (at your option) any later version.")
_BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
              "following conditions are met:")
_BSD = (_BSD_START + " 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. ")
#: Standard file headers and the distinctive part of licence files, by SPDX identifier.
TEXTS = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    ("BSD", _BSD_START),
    ("BSD-2-Clause", _BSD + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR "
                            "IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY"),
    ("BSD-3-Clause", _BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                            "or promote products derived from this software without specific prior written permission."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    *((licence, _GNU.format(what, mark, name, version))
      for licence, name, version in (("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
                                     ("LGPL-2.1", "Lesser General Public License", "2.1"),
                                     ("LGPL-3.0", "Lesser General Public License", "3"),
                                     ("AGPL-3.0", "Affero General Public License", "3"))
      for what, mark in (("program", ":"), ("library", ";"))),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("EPL-2.0", "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003 Permission is hereby granted, free of charge, to any "
                "person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                  "publish, use, compile, sell, or distribute this software"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("Proprietary", "All rights reserved."),
)
NOTICES = (*((licence, f"{verb} under {name}.") for licence, name in NAMES for verb in ("Licensed", "Released")), *TEXTS)
#: What is only reported where nothing more definite is found, least definite first: the second
#: is the text that all BSD licences begin with.
INDEFINITE = ("Proprietary", "BSD")
#: Words that notices turn on.  Those that occur in a notice are its cues.
CUE = r"licens|copyright$|permission$|redistribution$|domain$|reserved$|cc0$"
#: Files that state the licence of their directory.
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice|index)(\.[a-z]+)?$|/$"
SIMILARITY = 0.7


def notice_vectors(notices=NOTICES) -> tuple[list[tuple], dict[str, float]]:
    """The notices as TF-IDF vectors, and the weight of each of their words.

    One row for each cue of each notice: ``cue, at`` (its place), ``length, licence, notice,
    vector`` (divided by its norm).
    """
    split = [re.findall(r"[^\W_]+(?:[.-][^\W_]+)*", text.lower()) for _, text in notices]
    df = Counter(word for words in split for word in set(words))
    weight = {word: math.log((len(notices) + 1) / n) for word, n in df.items()}
    rows = []
    for k, ((licence, _), words) in enumerate(zip(notices, split)):
        vector = {word: n * weight[word] for word, n in Counter(words).items()}
        norm = math.sqrt(sum(v * v for v in vector.values()))
        unit = {word: v / norm for word, v in vector.items()}
        rows += [(cue, words.index(cue), len(words), licence, k, unit) for cue in sorted(set(words)) if re.match(CUE, cue)]
    return rows, weight


def _words(text: Column) -> Column:
    plain = F.regexp_replace(F.regexp_replace(text, r"(?i)</?(b|i|a|em|strong|span|code)\b[^>]*>", ""), r"</?[A-Za-z!][^>]*>", " ")
    plain = F.regexp_replace(F.lower(plain), "licenc", "licens")
    return F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def score_notices(files: DataFrame, similarity: float = SIMILARITY, notices=NOTICES) -> DataFrame:
    """Notices in ``files`` (``path, text``): ``path, licence, score`` (cosine, 0 to 1),
    ``length`` and ``notice``, for each cue and notice that reach ``similarity``."""
    spark: SparkSession = files.sparkSession
    rows, weight = notice_vectors(notices)
    known = spark.createDataFrame(rows, "cue string, at int, length int, licence string, notice int, vector map<string,double>")
    cues, reach = sorted({row[0] for row in rows}), max(row[2] for row in rows)
    pattern = "(?i)" + "|".join(cue.replace("licens", "licen[cs]") for cue in cues if not any(c != cue and c in cue for c in cues))
    words = files.where(F.col("text").rlike(pattern)).select("path", _words(F.col("text")).alias("words"))
    places = F.filter(F.sequence(F.lit(1), F.size("words")), lambda k: F.get("words", k - 1).isin(cues))
    first = lambda k: F.greatest(F.lit(1), k - reach)
    around = F.transform(places, lambda k: F.struct(
        F.get("words", k - 1).alias("cue"), (k - first(k)).alias("place"), F.slice("words", first(k), F.lit(2 * reach + 1)).alias("words")
    ))
    found = words.where(F.size("words") > 0).select("path", F.explode(around).alias("c")).select("path", "c.*")
    # Words that no notice has weigh most.
    weights = F.create_map(*[F.lit(x) for pair in weight.items() for x in pair])
    unknown = F.lit(math.log(len(notices) + 1))
    found = found.withColumn("terms", F.transform("words", lambda w: F.struct(w.alias("w"), F.coalesce(F.try_element_at(weights, w), unknown).alias("g"))))
    # The notices are a fixed list.
    met = found.drop("words").join(F.broadcast(known), "cue")
    start = F.greatest(F.lit(0), F.col("place") - F.col("at"))
    window = F.slice("terms", start + 1, F.col("length") + F.col("place") - F.col("at") - start)
    total = lambda values, term: F.aggregate(values, F.lit(0.0), lambda s, t: s + term(t))
    met = met.select("path", "licence", "length", "notice", "vector", window.alias("window"))
    dot = total(F.col("window"), lambda t: t["g"] * F.coalesce(F.try_element_at("vector", t["w"]), F.lit(0.0)))
    # A repeated word only adds to the norm, so this leaves out no notice that is similar enough.
    met = met.withColumn("dot", dot).where(F.col("dot") >= similarity * F.sqrt(total(F.col("window"), lambda t: t["g"] * t["g"])) - 1e-9)
    times = lambda t: F.size(F.filter("window", lambda u: u["w"] == t["w"]))
    norm = F.sqrt(total(F.col("window"), lambda t: t["g"] * t["g"] * times(t)))
    score = F.round(F.least(F.lit(1.0), F.col("dot") / norm), 9)
    return met.select("path", "licence", score.alias("score"), "length", "notice").where(F.col("score") >= similarity)


def directories(path: Column) -> Column:
    """The directories above a path, nearest first; a path that ends in '/' is its own."""
    parts = F.split(F.regexp_replace(path, r"[^/]*$", ""), "/")
    depth = F.size(parts) - 1
    return F.transform(F.sequence(depth, F.lit(1), F.lit(-1)), lambda n: F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/")))


def url_path(url: Column) -> Column:
    """Host and path of a URL, without scheme, query and fragment."""
    return F.regexp_replace(F.regexp_replace(url, r"[?#].*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")


def find_licences(files: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per distinct path of ``files`` (``path, text``): ``path, licence, score,
    stated_by``.

    ``stated_by`` is the path itself, or the directory the licence is inherited from.
    Without either all three are null.  Several notices on one page: the best match, then
    the longest notice.  "All rights reserved" counts only without another notice, since it
    also stands above open licences; the beginning of a BSD licence is reported as ``BSD``
    unless the rest tells which one.  Null paths are left out, null texts state nothing.
    """
    found = score_notices(files.where("path is not null"), similarity)
    definite = F.when(F.col("licence") == INDEFINITE[0], 0).when(F.col("licence") == INDEFINITE[1], 1).otherwise(2)
    best = F.max(F.struct(definite, "score", "length", -F.col("notice"), "licence")).alias("own")
    own = cut_lineage(found.groupBy("path").agg(best).select("path", "own.licence", "own.score"), "own")
    paths = files.select("path").where("path is not null").distinct()
    stated = own.where(F.col("path").rlike(LICENCE_FILE)).withColumn("directory", directories(F.col("path"))[0])
    stated = stated.where("directory is not null").groupBy("directory").agg(F.max(F.struct("score", "licence")).alias("s"))
    without = paths.join(own, "path", "left_anti")
    above = without.select("path", F.posexplode(directories(F.col("path"))).alias("far", "directory")).join(stated, "directory")
    nearest = above.groupBy("path").agg(F.min_by(F.struct("s.licence", "s.score", "directory"), "far").alias("n"))
    inherited = nearest.select("path", "n.licence", "n.score", F.col("n.directory").alias("stated_by"))
    known = own.withColumn("stated_by", F.col("path")).unionByName(inherited)
    return paths.join(known, "path", "left")
