"""Licence notices in texts, by likeness to licence templates.

A unit of text (a line, a sentence, some neighbouring paragraphs, the whole
text) is normalised to lower-case words and compared with each template by the Dice coefficient of
their word pairs: twice the common pairs by the sum of both counts. Two sets
can only be alike enough if their sizes are, so most templates are ruled out
by size before any pairs are compared. All steps are column expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_DICE = 0.9

MOST_PARAGRAPHS = 6

_MIT = (
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including
    without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
    following conditions:""",
    """The above copyright notice and this permission notice shall be included in all copies or substantial
    portions of the Software.""",
    """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
    LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
    EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN
    AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE
    OR OTHER DEALINGS IN THE SOFTWARE.""",
)
_APACHE = (
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at""",
    "http://www.apache.org/licenses/LICENSE-2.0",
    """Unless required by applicable law or agreed to in writing, software distributed under the License is
    distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
    See the License for the specific language governing permissions and limitations under the License.""",
)
_ISC = (
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
    INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
    ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
    DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
    CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
)
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""
_BSD_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission."""
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
    DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
    PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
    CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
    DAMAGE."""


def _gnu(kind: str, version: str) -> list[str]:
    """A short notice, the paragraph that names the licence, and the full notice."""
    grant = f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        {kind} Public License as published by the Free Software Foundation, either version {version} of the License,
        or (at your option) any later version."""
    return [f"This work is licensed under the GNU {kind} Public License, version {version}.", grant,
            f"""{grant} This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}
        Public License for more details. You should have received a copy of the GNU {kind} Public License along with
        this program. If not, see <https://www.gnu.org/licenses/>."""]


# By SPDX identifier: short notices, paragraphs that occur in one licence only, and full notices or licence texts.
TEMPLATES: dict[str, list[str]] = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", _APACHE[0], _APACHE[2], " ".join(_APACHE)],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", *_MIT, " ".join(_MIT[:2]),
            " ".join(_MIT)],
    "ISC": [*_ISC, " ".join(_ISC)],
    "BSD-2-Clause": [_BSD_2, f"{_BSD_2} {_BSD_WARRANTY}"],
    "BSD-3-Clause": [_BSD_THIRD, f"{_BSD_2} {_BSD_THIRD}", f"{_BSD_2} {_BSD_THIRD} {_BSD_WARRANTY}"],
    "GPL-3.0": _gnu("General", "3"),
    "GPL-2.0": _gnu("General", "2"),
    "LGPL-3.0": _gnu("Lesser General", "3"),
    "LGPL-2.1": _gnu("Lesser General", "2.1"),
    "AGPL-3.0": _gnu("Affero General", "3"),
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                     "International License."],
}


def _pairs(text: str) -> list[str]:
    words = re.findall(r"[a-z0-9]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _telling_words(templates: list[list[str]], min_dice: float) -> set[str]:
    """Words of which any text alike enough to a template has at least one."""
    telling: set[str] = set()
    for pairs in templates:
        # Alike texts lack at most this many of the template's pairs.
        spare = len(pairs) * (1 - min_dice / (2 - min_dice))
        for word in sorted({w for pair in pairs for w in pair.split()}, key=lambda w: (-len(w), w)):
            if sum(not telling.isdisjoint(pair.split()) for pair in pairs) > spare:
                break
            telling.add(word)
    return telling


def _units(text: Column) -> Column:
    """Lines, sentences, runs of neighbouring paragraphs, and the whole text, each once."""
    def runs(paragraphs: Column) -> Column:
        return F.flatten(F.transform(paragraphs, lambda _, at: F.transform(
            F.sequence(F.lit(1), F.least(F.lit(MOST_PARAGRAPHS), F.size(paragraphs) - at)),
            lambda n: F.array_join(F.slice(paragraphs, at + 1, n), "\n\n"))))

    # Lines of comment signs alone part paragraphs too.
    paragraphs = F.split(text, r"\n[\s\p{Punct}]*\n")
    return F.array_distinct(F.concat(F.split(text, "\n"), F.split(text, r"(?<=[.!?;])\s+|\n[\s\p{Punct}]*\n"),
                                     F.flatten(F.transform(F.array(paragraphs), runs)), F.array(text)))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: dict[str, list[str]] = TEMPLATES, min_dice: float = MIN_DICE) -> DataFrame:
    """One row per document and licence found: ``doc_id``, ``licence``, ``dice``, ``notice``.

    Each unit of text counts for the template it is most like, unless it is
    part of a longer notice whose licence has the same words. ``dice`` is the
    highest likeness and ``notice`` the text that has it (the last in order
    among equals). Texts without a notice, null and empty texts
    give no row. Rows with one id count as one document.
    """
    known = [(name, pairs) for name, texts in templates.items() for pairs in map(_pairs, texts) if pairs]
    if not known:
        known = [("", [""])]
    most = max(len(pairs) for _, pairs in known)
    # Sets of a and b pairs reach at most 2 * min(a, b) / (a + b).
    bound = (2 - min_dice) / min_dice

    def wider(name: str, pairs: list[str]) -> Column:
        """Other licences with a longer template that has these pairs."""
        names = {other for other, more in known if other != name and len(more) > len(pairs)
                 and len(set(pairs) & set(more)) >= min_dice * len(pairs)}
        return F.array(*map(F.lit, sorted(names))).cast("array<string>")

    table = F.array(*(F.struct(F.lit(name).alias("licence"), F.array(*map(F.lit, pairs)).alias("pairs"),
                               wider(name, pairs).alias("wider")) for name, pairs in known))
    telling = "|".join(sorted(_telling_words([pairs for _, pairs in known], min_dice)))

    def words_of(notice: Column) -> Column:
        return F.filter(F.split(F.lower(notice), "[^a-z0-9]+"), lambda w: w != "")

    def pairs_of(words: Column) -> Column:
        return F.array_distinct(F.zip_with(
            F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)),
            lambda a, b: F.when(b.isNotNull(), F.concat_ws(" ", a, b))))

    def most_alike(pairs: Column) -> Column:
        alike = F.filter(table, lambda t: (F.size(t["pairs"]) <= bound * F.size(pairs))
                         & (F.size(pairs) <= bound * F.size(t["pairs"])))
        return F.array_max(F.transform(alike, lambda t: F.struct(
            (2 * F.size(F.array_intersect(pairs, t["pairs"])) / (F.size(pairs) + F.size(t["pairs"]))).alias("dice"),
            t["licence"].alias("licence"), t["wider"].alias("wider"))))

    def matches(notice: Column) -> Column:
        # Each step is a transform of at most one element, which computes its result once.
        step = F.filter(F.transform(F.array(notice), words_of), lambda w: F.size(w) >= 2)
        step = F.filter(F.transform(step, pairs_of), lambda pairs: F.size(pairs) <= bound * most)
        step = F.filter(F.transform(step, most_alike), lambda best: best["dice"] >= min_dice)
        return F.transform(step, lambda best: F.struct(
            best["dice"].alias("dice"), notice.alias("notice"), best["licence"].alias("licence"),
            best["wider"].alias("wider")))

    def outermost(found: Column) -> Column:
        return F.filter(found, lambda m: ~F.exists(found, lambda o: F.array_contains(m["wider"], o["licence"])
                                                   & F.contains(o["notice"], m["notice"])))

    text = F.col(text_col)
    units = F.filter(_units(text), lambda unit: F.lower(unit).rlike(telling))
    found = F.flatten(F.transform(F.array(F.flatten(F.transform(units, matches))), outermost))
    return (docs.where(F.lower(text).rlike(telling)).select(F.col(id_col).alias("doc_id"), F.explode(found).alias("m"))
            .groupBy("doc_id", F.col("m.licence").alias("licence"))
            .agg(F.max(F.struct("m.dice", "m.notice")).alias("match"))
            .select("doc_id", "licence", "match.dice", "match.notice"))
