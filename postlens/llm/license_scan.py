"""Licence texts recognised by the digest of their canonical form.

Two copies of one licence differ in case, punctuation, line breaks, copyright
lines and spelling (``licence`` and ``license``).  The canonical form removes
these differences; entire canonical texts are then looked up by SHA-256 among
those of known licences.

Short licences carry their owner's copyright line, which is left out.  Long
ones have fixed copyright lines of their own, which may stand anywhere in a
line once the text is wrapped anew; so texts with such lines are looked up with
and without them.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.common import ID, TEXT, materialize, texts
from postlens.operators.partitioning import fits_broadcast

# Equivalent spellings as (pattern over lower-case words, replacement).
SPELLINGS = [
    (r"\b((?:sub)?licen|practi|offen|defen)ce(s|d|e|es)?\b", "$1se$2"),
    (r"\b(author|organ|recogn|util|minim|maxim|initial|custom)is(e|es|ed|ing|ation)\b", "$1iz$2"),
    (r"\b(fav|hon|behavi|lab|col)our", "$1or"),
    (r"\b(acknowledg|judg)ement", "$1ment"),
    (r"\b(fulfil|enrol)(s|ment)?\b", "$1l$2"),
    (r"\bnon commercial", "noncommercial"),
    (r"\bsub license", "sublicense"),
]

MIT_TERMS = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_TERMS = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT {} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""

# Licence texts and the one-line notices that stand for them.
KNOWN_LICENSES = [
    ("MIT", MIT_TERMS),
    ("MIT", "MIT License\n" + MIT_TERMS),
    ("MIT", "The MIT License (MIT)\n" + MIT_TERMS),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    *[(name, title + BSD_TERMS.format(names, holder)) for name, title, names in [
        ("BSD-2-Clause", "", ""), ("BSD-2-Clause", "BSD 2-Clause License\n", ""),
        ("BSD-3-Clause", "", BSD_NAMES), ("BSD-3-Clause", "BSD 3-Clause License\n", BSD_NAMES)] for holder in ("HOLDER", "OWNER", "HOLDERS")],
    ("ISC", ISC_TERMS),
    ("ISC", "ISC License\n" + ISC_TERMS),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
]


# Long licences as published, title to last line: SHA-256 and length of the canonical text.
KNOWN_DIGESTS = [
    ("Apache-2.0", "95f35d79ea3bab75c250549d6a03cef242e0547d78c99e26fcede49936fb0184", 9921),
    ("GPL-2.0", "e9f649b235be267a9b1cc48a2e22951657af9f8d7e3c508935d86274648b46a3", 17200),
    ("GPL-3.0", "2f85c8ae61c80fb6be2632959db6cebe0cbbc8b262352e4422f4fc84af0af198", 33501),
    ("LGPL-2.1", "6e2523ec67c543e29e6d01ececd1d9a2f6e04d145835047b48e07de21d266235", 25300),
    ("LGPL-3.0", "3ce770135de37fc153de7af30789ebf6cf1e9ad54eb9b487647ea8aa9ccae9c2", 7164),
    ("MPL-2.0", "f82071285728ca3ec7685ee9bc4acdae0b8267142a4d20b8f1805eabedb4a98a", 14341),
    ("CC0-1.0", "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f", 6692),
    ("GFDL-1.3", "06f2f604013cdf1f77b2c7422a98715eb317ca58e126d18e1620acca4e12ce1c", 22108),
]

# A line that is a copyright notice: it begins with a sign, or with the word and a sign, year or place for one; or the usual line below it.
NOTICE = (r"(?m)^[^\w\n©]*+(?:(?:copyright\W{0,3}(?:\(c\)|©|(?:19|20)\d\d|[<\[{]?(?:year|yyyy))|(?<=\()c\)|©).*"
          r"|all rights reserved\W*)$")
NOTICE_SIGNS = ("copyright", "(c)", "©")


def _words(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", " "))


def plain_words(text: Column) -> Column:
    """Lower case, no copyright lines or punctuation, single spaces."""
    return _words(F.regexp_replace(F.lower(text), NOTICE, " "))


def plain_forms(text: Column) -> Column:
    """``plain_words`` and, for texts with copyright signs, also all words, as an array."""
    low = F.lower(text)
    return F.when(reduce(or_, map(low.contains, NOTICE_SIGNS)), F.array_distinct(F.array(plain_words(text), _words(low)))).otherwise(F.array(_words(low)))


def one_spelling(words: Column) -> Column:
    """``plain_words`` with one spelling for each word."""
    for pattern, replacement in SPELLINGS:
        words = F.regexp_replace(words, pattern, replacement)
    return words


def canonical_license_text(text: Column) -> Column:
    """Lower case, no copyright lines or punctuation, single spaces, one spelling per word."""
    return one_spelling(plain_words(text))


def license_table(spark: SparkSession, licenses: list[tuple[str, str]] = KNOWN_LICENSES) -> DataFrame:
    """Known licence texts as ``license`` and ``text``."""
    return spark.createDataFrame(licenses, "license string, text string")


def match_licenses(units: DataFrame, known: DataFrame, text_col: str = "text",
                   digests: list[tuple[str, str, int]] = KNOWN_DIGESTS) -> DataFrame:
    """Return the rows of ``units`` whose entire text is a known licence, with ``license``.

    ``known`` has ``license`` and ``text``; ``digests`` adds canonical texts by name, SHA-256 and length.  Equal
    canonical texts under several names report the smallest name.  NULL and empty texts match nothing.  An input
    column named ``license`` is replaced.
    """
    listed = units.sparkSession.createDataFrame(digests, "license string, digest string, length int")
    table = (known.select("license", canonical_license_text(F.col("text")).alias("_canonical")).where(F.length("_canonical") > 0)
             .select("license", F.sha2("_canonical", 256).alias("digest"), F.length("_canonical").alias("length")).unionByName(listed)
             .groupBy(F.col("digest").alias("_license_digest")).agg(F.min("license").alias("license"), F.max("length").alias("_length")))
    if fits_broadcast(table, ["license"]):
        table = F.broadcast(table)
    # Spellings change a text's length by far less than a twentieth, so texts of other lengths cannot match.
    lengths = F.array(*[F.lit(r["_length"]) for r in table.select("_length").distinct().collect()]).cast("array<int>")
    # Exploding the forms keeps the optimizer from repeating the replacements in later filters.
    plain = units.drop("license").withColumn("_plain", F.explode(plain_forms(F.col(text_col))))
    fits = F.exists(lengths, lambda n: F.abs(F.length("_plain") - n) <= n / 20 + 4)
    canonical = plain.where(fits).withColumn("_license_digest", F.sha2(one_spelling(F.col("_plain")), 256))
    return canonical.join(table.drop("_length"), "_license_digest").drop("_license_digest", "_plain")


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``licenses`` and ``whole_text`` for every row of ``docs``.

    A document carries a licence when its whole text or one whole line of it is
    a known licence text.  ``licenses`` is the sorted array of distinct names,
    empty for none, NULL and empty texts; ``whole_text`` tells whether the
    document is nothing but a licence.  Rows that share an id share the result
    of all their texts.
    """
    rows = texts(docs)
    lines = F.split(TEXT, r"\r?\n")
    # Computed before the array is exploded: beside explode, they would read the whole text again for every line.
    units = rows.select(ID, F.when(F.size(lines) > 1, F.array_prepend(lines, F.col(TEXT))).otherwise(lines).alias("_units"),
                        (F.size(lines) == 1).alias("_single"), F.length(TEXT).alias("_chars"))
    units = units.select(ID, "_single", "_chars", F.explode("_units").alias("_unit"))
    found = match_licenses(units, known, "_unit")
    whole = F.max(F.col("_single") | (F.length("_unit") == F.col("_chars")))
    found = materialize(found.groupBy(ID).agg(F.sort_array(F.collect_set("license")).alias("_found"), whole.alias("_whole")),
                        "license-hits")
    out = rows.select(F.col(ID).alias("doc_id")).join(found, F.col("doc_id").eqNullSafe(F.col(ID)), "left")
    return out.select("doc_id", F.coalesce("_found", F.array().cast("array<string>")).alias("licenses"),
                      F.coalesce("_whole", F.lit(False)).alias("whole_text"))
