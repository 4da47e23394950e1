"""Recognise licence texts by a canonical digest.

A text is brought to a canonical form: small letters, no copyright lines, no
titles of short licences, no numbers of list items, one spelling of words that are spelt in several ways, no punctuation, single
spaces. Its digest is then joined with the digests of known licences. Whole
documents are looked up, and so is every line, which finds notices inside
other text.

Null and empty texts, and texts of punctuation only, match nothing. All work is
done by built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Notices and short licences by their usual identifiers.
KNOWN = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
    ),
)

# The common beginning and end of the BSD licences, whose number of conditions differs.
BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""
KNOWN += (
    ("BSD-2-Clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER),
)

# Digests of the canonical forms of longer licences: the whole file, and where it has an appendix also the terms alone.
DIGESTS = (
    ("Apache-2.0", "54349ddb7dc24c9340d02a939d27c1857602d03b5a3b8acc8d22c1c58b6c75a1"),
    ("Apache-2.0", "f610752a3dafda9c28e5a6b64f7c7a12600f0e8cdec11ddc03c102132021e6e6"),
    ("CC0-1.0", "2106cd4f7c9f6d4a9e5f54c911e4ff372736db5467794e4b89bcea996afde21c"),
    ("GPL-1.0", "8006d6938e45108c7c95d49b6d84aa0a345eedc8566395dd2bc121b8e6ba4ae9"),
    ("GPL-1.0", "9bc97f0fa50abf2fb84f03c71c4946f3d671c454d6515cbd61a4fc565c54a6bc"),
    ("GPL-2.0", "5ca608bb2eb79eb10b1a80b55bb0a99df497ce228143b9d233b5df274e85643a"),
    ("GPL-2.0", "f5fd437ddb5aa37b08e6703240178df2a26a44ed95a123f8fd06e6d74ab5ca1b"),
    ("GPL-3.0", "0cd7c72bd3da857628e6b9fe050858344ac5b486e91989c13472ba25605eb755"),
    ("GPL-3.0", "64532c029ba7063dcc4308d58acad893e9a02984ea2721e8ea29cfe7cb211ac6"),
    ("LGPL-2.0", "ec44c766883b869bef6a328cf51aafbe256ee10744ba67af3472eda9d0446def"),
    ("LGPL-2.0", "1e171ab9f596d207116d86bf27b99c05d8a6f40293600a2db16618fd81e3619d"),
    ("LGPL-2.1", "5ef8b7ba71d31fa31954beed6b9d500255758be9aaae1903502fe0f4c080e8d9"),
    ("LGPL-2.1", "dfb509c568fdca357b76a1c523438615ce8698edf63076cc8a224aac11a0199a"),
    ("LGPL-3.0", "828c3944cde1fc14c68737c9be14d8d0f4f13ab980f8a72364a0e64f72965525"),
    ("MPL-1.1", "e09e84eea52e06a13577eb407d67e813a91c8150c06fee0bf9e2aefd114ab68f"),
    ("MPL-1.1", "dd7370319f5f925cd4ae85d363253f9e862712bd0a3bcf3c9a7fd928d63b914a"),
    ("MPL-2.0", "c72d732662f1062b77b9075836226ca87c674ae131839c5a567b0749ff029ae3"),
    ("MPL-2.0", "8c52305240c57a913cf24e468aa82a48f4ae6223efe21b06bfe71d9530b6694a"),
    ("Artistic-1.0-Perl", "b4afa077d253371bcb30944c7a16b4385d4d6a3a4220363535165a4734387bae"),
)

# Spellings that licence comparison treats as equal, by the one that stays.
SPELLINGS = {
    "license": "licence",
    "sublicense": "sub-licence|sub licence|sublicence|sub-license",
    "noninfringement": "non-infringement",
    "merchantability": "merchantibility",
    "favor": "favour",
    "organization": "organisation",
    "https": "http",
    "copyright holder": "copyright owner",
}

# Lines that are not part of a licence's words: copyright lines and the titles that short licences may have or lack.
# Numbers of list items go too.
DROPPED = (
    r"(?m)^\W*(copyright|\(c\)|©)[^\n]*(\d{4}|\(c\)|©)[^\n]*$|^\W*all rights reserved\W*$"
    r"|^\W*(the )?((new|modified|revised|simplified|[23]-clause) )?(mit|isc|bsd)( [23]-clause)? licen[cs]e( \(\w+\))?[^\w\n]*$"
    r"|^\s*\(?\d{1,2}[.)](?=\s)"
)


def canonical(text: Column) -> Column:
    """The text in canonical form; lines stay apart."""
    text = F.regexp_replace(F.lower(text), DROPPED, "")
    for stays, others in SPELLINGS.items():
        text = F.regexp_replace(text, rf"\b({others})(?=[ds]?\b)", stays)
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def digest(canonical_text: Column) -> Column:
    """Digest of the words of a canonical text; null if it has none."""
    joined = F.trim(F.regexp_replace(canonical_text, r"\s+", " "))
    return F.when(joined != "", F.sha2(joined, 256))


def known_licenses(
    spark: SparkSession, texts: tuple[tuple[str, str], ...] = KNOWN, digests: tuple[tuple[str, str], ...] = DIGESTS
) -> DataFrame:
    """(license, digest) of the given licence texts, and of those known by their digest only."""
    table = spark.createDataFrame(list(texts), "license string, text string")
    listed = spark.createDataFrame(list(digests), "license string, digest string")
    return table.select("license", digest(canonical(F.col("text"))).alias("digest")).union(listed).distinct()


def find_licenses(docs: DataFrame, id_col: str, text_col: str, known: DataFrame) -> DataFrame:
    """(id, license, notices) for every row.

    ``license`` is the licence whose text the whole document is, if any (the
    first by name if several have that text); ``notices`` are the licences
    named by single lines.
    """
    table = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    text_key = F.xxhash64("text").alias("text_key")
    forms = table.select(text_key, canonical(F.col("text")).alias("form"))
    lines = F.transform(F.split("form", "\n"), lambda line: F.struct(F.lit(False).alias("whole"), digest(line).alias("digest")))
    whole = F.array(F.struct(F.lit(True).alias("whole"), digest(F.col("form")).alias("digest")))
    parts = forms.select("text_key", F.inline(F.concat(whole, lines)))
    found = parts.join(known, "digest").groupBy("text_key").agg(
        F.min(F.when(F.col("whole"), F.col("license"))).alias("license"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"),
    )
    out = table.select("id", text_key).join(found, "text_key", "left")
    none = F.array().cast("array<string>")
    return out.select(F.col("id").alias(id_col), "license", F.coalesce("notices", none).alias("notices"))
