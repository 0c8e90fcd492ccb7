"""Recognise licence texts by the digest of their canonical form.

The canonical form leaves out titles, copyright notices, case, punctuation, line breaks and
differences of spelling. A whole document and each of its lines is looked up by hash join, so both
a licence file and a notice within a page are found, and nothing is compared with every licence.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that licence texts use interchangeably, with the one that the digests use.
SPELLINGS = {
    "licence": "license",
    "licensor's": "licensors",
    "acknowledgement": "acknowledgment",
    "authorised": "authorized",
    "favour": "favor",
    "non-infringement": "noninfringement",
    "sub-license": "sublicense",
    "organisation": "organization",
    "http://": "https://",
}
# The same for phrases, which a line break may divide.
PHRASES = {"per cent": "percent", "copyright owner": "copyright holder"}
# Headings that stand before a licence text or are left out.
TITLES = [
    "MIT License",
    "MIT License (MIT)",
    "The MIT License",
    "The MIT License (MIT)",
    "ISC License",
    "The ISC License",
    "BSD Zero Clause License",
    "Zero-Clause BSD",
    "BSD 2-Clause License",
    'BSD 2-Clause "Simplified" License',
    "The BSD 2-Clause License",
    "BSD 3-Clause License",
    'BSD 3-Clause "New" or "Revised" License',
    "The BSD 3-Clause License",
    "Apache License",
    "Version 2.0, January 2004",
    "https://www.apache.org/licenses/",
    "GNU GENERAL PUBLIC LICENSE",
    "GNU LESSER GENERAL PUBLIC LICENSE",
    "Version 2, June 1991",
    "Version 2.1, February 1999",
    "Version 3, 29 June 2007",
    "Mozilla Public License Version 2.0",
    "Mozilla Public License, version 2.0",
]
# A copyright notice has a year (or the place for one) or a sign next to the word, unlike a
# sentence about copyright that happens to start a line.
_YEAR = r"\b(?:19|20)\d\d\b|[\[<{(](?:yyyy|year)"
COPYRIGHT = (
    r"^[^\p{L}\p{N}]*(?:copyright\b.{0,80}?(?:\(c\)|©|all rights reserved|" + _YEAR + ")"
    r"|\(c\)\s*(?:copyright|(?:19|20)\d\d)|©|all rights reserved[^\p{L}\p{N}]*$)"
)
PARAGRAPH_BREAK = r"\r?\n[ \t\f]*\r?\n"

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE
LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_2, _BSD_3 = _BSD_CONDITIONS + _BSD_WARRANTY, _BSD_CONDITIONS + _BSD_NAMES + _BSD_WARRANTY


def _with_bullets(text: str) -> str:
    """A list with numbers as one with bullets."""
    return re.sub(r"(?m)^\d\. ", "* ", text)


# Licence, then a text that grants it.
KNOWN = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    (
        "MIT",
        """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE.""",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted.\n\n" + _WARRANTY,
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all"
        " copies.\n\n" + _WARRANTY,
    ),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-2-Clause", _with_bullets(_BSD_2)),
    ("BSD-3-Clause", _BSD_3),
    ("BSD-3-Clause", _with_bullets(_BSD_3)),
]
# Licence, then the digest that ``digests_of`` gives for its text: as published, and for some also
# only up to the end of the terms, without the advice on how to apply them.
KNOWN_DIGESTS = [
    ("Apache-2.0", "1d0a3190e313c7276885cb69caa894144e6aa54cb9d65646350eceac54a7008a"),
    ("Apache-2.0", "fc9db7a0164e7200da89e02c3227560cc6bf5b50226261135c541f76ac8098f9"),
    ("GPL-2.0", "b6c0cac88d1c4ab1320f2eba6d8ca1b8701ea66d005555e1a7ecd05f28ddfd5b"),
    ("GPL-2.0", "98e760555ff723908d803b23140ebd264fee15e7615bf9486faa0f8f6596c34f"),
    ("GPL-3.0", "994b34ce1ab543553ca53f1d1fd5b506281e0b6935856075c411cbb6e3bace1f"),
    ("GPL-3.0", "fad6d14122ae5943ea05f9e4d48194524a0b701f034fd22c7dded3e6c296c742"),
    ("LGPL-2.1", "482f979099bf3ec56dd29f3fc67c705f21d132836063a2d2db55fd83c2057ca1"),
    ("LGPL-2.1", "8582c8c9916875b228bdd774fd968589c70e8c6acaff3326ce5e17d74d506e3d"),
    ("LGPL-3.0", "3c109b32fc12cedb18f514c338498353cbbafbc7ad3aa3aed8c864396943f25a"),
    ("MPL-2.0", "f29410a4b9cf7ada059b5029550f39fe3cbfc5504fdab2a0b727735754430394"),
]


def _spelled(text: Column) -> Column:
    spelled = F.lower(F.coalesce(text, F.lit("")))
    for other, usual in SPELLINGS.items():
        spelled = F.replace(spelled, F.lit(other), F.lit(usual))
    return spelled


def _plain(text: Column) -> Column:
    """The words of a text with one space between them."""
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def _canonical_lines(spelled: Column) -> Column:
    """The lines of a text in canonical form, without copyright lines and empty ones."""
    granted = F.filter(F.split(spelled, r"\r\n|\n|\r"), lambda line: ~line.rlike(COPYRIGHT))
    return F.array_remove(F.transform(granted, _plain), "")


def _body(plain: Column) -> Column:
    """A whole text without the titles at its start, with usual phrases."""
    titles = sorted((re.sub(r"[^a-z0-9]+", " ", title.lower()).strip() for title in TITLES), key=len, reverse=True)
    body = F.regexp_replace(plain, f"^(?:(?:{'|'.join(titles)})(?: |$))+", "")
    for other, usual in PHRASES.items():
        body = F.replace(body, F.lit(other), F.lit(usual))
    return body


def _digest(canonical: Column) -> Column:
    return F.sha2(canonical, 256)


def _whole_digests(spelled: Column, lines: Column) -> tuple[Column, Column]:
    """Digests of a whole text without its copyright lines, and without its copyright paragraphs.

    The first finds a licence that follows the notice without a blank line. The second doesn't
    depend on where the lines of a longer notice break.
    """
    by_line = _digest(_body(F.array_join(lines, " ")))
    granted = F.filter(F.split(spelled, PARAGRAPH_BREAK), lambda paragraph: ~paragraph.rlike(COPYRIGHT))
    by_paragraph = _digest(_body(_plain(F.array_join(granted, " "))))
    # Few texts have a notice; without one both are the same.
    return by_line, F.when(spelled.rlike(r"copyright|\(c\)|©|all rights reserved"), by_paragraph).otherwise(by_line)


def digests_of(texts: DataFrame) -> DataFrame:
    """``licence, digest`` of a table of ``licence`` and ``text``, to be looked up by ``licences``."""
    spelled = texts.select("licence", _spelled(F.col("text")).alias("spelled"))
    _, digest = _whole_digests(F.col("spelled"), _canonical_lines(F.col("spelled")))
    return spelled.select("licence", digest.alias("digest")).distinct()


def known_licences(spark, texts: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """Licence texts, and the longer ones known by digest, as a table of ``licence`` and ``digest``."""
    rows = spark.createDataFrame(texts, "licence string, text string")
    return digests_of(rows).union(spark.createDataFrame(KNOWN_DIGESTS, "licence string, digest string"))


def licences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Per distinct document id and text: ``doc_id, digest, whole_licence, licences, n_notices, text_hash``.

    ``digest`` is that of the canonical text, ``whole_licence`` the licence if the entire
    document is one of its texts, else NULL. ``licences`` lists, sorted, the licences that the
    whole document or any of its lines is a text of, and ``n_notices`` counts such different
    texts. NULL and empty texts, and texts of copyright lines or titles only, have none. Repeated
    rows give one.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), _spelled(F.col("text")).alias("spelled"))
    texts = texts.select("doc_id", "text_hash", "spelled", _canonical_lines(F.col("spelled")).alias("lines"))
    by_line, by_paragraph = _whole_digests(F.col("spelled"), F.col("lines"))

    def unit(digest: Column, part: str) -> Column:
        return F.struct(digest.alias("digest"), F.lit(part).alias("part"))

    each = F.transform(F.array_distinct("lines"), lambda line: unit(_digest(line), "line"))
    entire = F.array(unit(by_line, "text"), unit(by_paragraph, "paragraphs"))
    units = texts.select("doc_id", "text_hash", F.explode(F.concat(entire, each)).alias("unit"))
    listed = known.select("licence", F.col("digest").alias("known"))
    part, licence = F.col("unit.part"), F.col("licence")
    return (
        units.join(listed, F.col("unit.digest") == F.col("known"), "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max(F.when(part == "text", F.col("unit.digest"))).alias("digest"),
            F.min(F.when(part != "line", licence)).alias("whole_licence"),
            F.array_sort(F.collect_set("licence")).alias("licences"),
            F.size(F.collect_set("known")).cast("bigint").alias("n_notices"),
        )
        .select("doc_id", "digest", "whole_licence", "licences", "n_notices", "text_hash")
    )
