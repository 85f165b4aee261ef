"""Which licence each file is under: from its own notice, or from the nearest directory's.

Texts are compared with known licences by the cosine of TF-IDF vectors, over the known
texts' terms only, at two scales:

* Whole notices: the paragraphs around licence words, and all of a licence file, meet the
  full licence texts and the standard file headers.  Pairs of words count too, so that
  versions are told apart.
* Lines: the stretch around each licence word meets short forms such as "released under
  the MIT license".  They count where no whole notice is recognised.

"All rights reserved" stands in many free licences, so it counts last, and not at all beside
a grant of permission.  A licence file (LICENSE, COPYING and the like) sets the licence of
its directory; a file without a notice inherits from the nearest directory above it that
has one.

Cases: a null or empty text has no notice.  A null path has no directory.  If a directory
has several licence files, the best match counts, then the first name of a licence.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from cardwatch.operators.joins import bounded_broadcast
from cardwatch.sources.tables import bound_batches

SIMILAR_FROM = 0.5
# The same for whole notices, which share common words with any long text.
WHOLE_FROM = 0.7
# Characters taken on each side of a licence word.
AROUND = 150
NOTICE = re.compile(r"licen[cs]|copyright|spdx|public domain|rights reserved", re.I)
# Lines without a word part paragraphs; so do empty lines of a comment.
BLANK = re.compile(r"\n(?:[^\w\n]*\n)+")
# A notice goes on over so many paragraphs without a licence word.
GAP = 2
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice|unlicense)([.-].*)?$"

TEXTS = Path(__file__).parent / "license_texts"
RESERVED = "Proprietary"
# Texts that say so are free in some way, even if the licence is unknown.
GRANTED = re.compile(r"permission\s+(is\s+hereby\s+granted|is\s+granted|to\s+use)|are\s+permitted\s+provided", re.I)

# Short forms of common notices, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "licensed under the apache license version 2.0",
    "MIT": "released under the mit license",
    "GPL-3.0": "licensed under the gnu general public license version 3 gpl",
    "GPL-2.0": "licensed under the gnu general public license version 2 gpl",
    "LGPL-3.0": "licensed under the gnu lesser general public license version 3 lgpl",
    "AGPL-3.0": "licensed under the gnu affero general public license version 3 agpl",
    "BSD-3-Clause": "licensed under the bsd license redistribution and use in source and binary forms",
    "MPL-2.0": "licensed under the mozilla public license version 2.0 mpl",
    "CC-BY-4.0": "licensed under cc by 4.0 creative commons attribution",
    "CC-BY-SA-4.0": "licensed under cc by-sa 4.0 creative commons attribution sharealike",
    "CC-BY-NC-4.0": "licensed under cc by-nc 4.0 creative commons attribution noncommercial",
    "CC0-1.0": "dedicated to the public domain cc0 1.0",
    RESERVED: "copyright all rights reserved proprietary and confidential",
}

# Standard file headers.  The GNU ones leave out the address at their end, which varies.
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} License "
    "as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later "
    "version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
    "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} License for more details.")
CC_HEADER = ("This work is licensed under the Creative Commons {} 4.0 International License. To view a copy of this "
             "license, visit http://creativecommons.org/licenses/{}/4.0/")
HEADERS = {
    "GPL-2.0": GNU_HEADER.format("General Public", "2"),
    "GPL-3.0": GNU_HEADER.format("General Public", "3"),
    "LGPL-2.1": GNU_HEADER.format("Lesser General Public", "2.1"),
    "LGPL-3.0": GNU_HEADER.format("Lesser General Public", "3"),
    "AGPL-3.0": GNU_HEADER.format("Affero General Public", "3"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
        "specific language governing permissions and limitations under the License."),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "CC-BY-4.0": CC_HEADER.format("Attribution", "by"),
    "CC-BY-SA-4.0": CC_HEADER.format("Attribution-ShareAlike", "by-sa"),
    "CC-BY-NC-4.0": CC_HEADER.format("Attribution-NonCommercial", "by-nc"),
}
REMOTE_USE = (
    "Remote Network Interaction. Notwithstanding any other provision of this License, if you modify the Program, your "
    "modified version must prominently offer all users interacting with it remotely through a computer network (if your "
    "version supports such interaction) an opportunity to receive the Corresponding Source of your version by providing "
    "access to the Corresponding Source from a network server at no charge, through some standard or customary means of "
    "facilitating copying of software.")
NONCOMMERCIAL = (
    "NonCommercial means not primarily intended for or directed towards commercial advantage or monetary compensation. "
    "For purposes of this Public License, the exchange of the Licensed Material for other material subject to Copyright "
    "and Similar Rights by digital file-sharing or similar means is NonCommercial provided there is no payment of "
    "monetary compensation in connection with the exchange. Reproduce and Share the Licensed Material, in whole or in "
    "part, for NonCommercial purposes only; and produce, reproduce, and Share Adapted Material for NonCommercial purposes only.")
MATCH = T.StructType([T.StructField("license", T.StringType()), T.StructField("similarity", T.DoubleType())])


def full_texts() -> dict[str, str]:
    """Full licence texts; close relatives of a stored text are made from it by what sets them apart."""
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(TEXTS.glob("*.txt"))}
    texts["BSD-2-Clause"] = re.sub(r"(?s)\n3\. Neither.*?\n\n", "\n\n", texts["BSD-3-Clause"])
    texts["AGPL-3.0"] = re.sub(r"(?i)GNU General", "GNU Affero General", texts["GPL-3.0"]) + REMOTE_USE
    shared = texts["CC-BY-SA-4.0"].replace("Attribution-ShareAlike", "Attribution")
    texts["CC-BY-4.0"] = "\n\n".join(p for p in re.split(r"\n\s*\n", shared) if not re.search("ShareAlike|BY-SA", p))
    texts["CC-BY-NC-4.0"] = texts["CC-BY-4.0"].replace("Attribution 4.0", "Attribution-NonCommercial 4.0") + NONCOMMERCIAL
    return texts


def _terms(text: str, pairs: bool = False) -> Counter:
    words = [w.strip(".-") for w in re.findall(r"[a-z0-9][a-z0-9.-]*", text.lower())]
    return Counter(words) + Counter(zip(words, words[1:], strict=False)) if pairs else Counter(words)


class Templates:
    """TF-IDF vectors of known texts, by term."""

    def __init__(self, templates: dict[str, str], pairs: bool = False):
        self.pairs = pairs
        terms = {name: _terms(text, pairs) for name, text in templates.items()}
        spread = Counter(w for t in terms.values() for w in t)
        self.rarity = {w: 1 + math.log((1 + len(terms)) / (1 + n)) for w, n in spread.items()}
        self.weights = defaultdict(list)
        for name, t in terms.items():
            for w, x in self.vector(t).items():
                self.weights[w].append((name, x))

    def vector(self, terms: Counter) -> dict:
        """Of length 1; terms that no template has are left out."""
        weights = {w: (1 + math.log(n)) * self.rarity[w] for w, n in terms.items() if w in self.rarity}
        length = math.sqrt(sum(x * x for x in weights.values())) or 1.0
        return {w: x / length for w, x in weights.items()}

    def similar(self, text: str) -> list[tuple[str, float]]:
        """The templates that share a term with the text, and their similarity."""
        found = defaultdict(float)
        for w, x in self.vector(_terms(text, self.pairs)).items():
            for name, y in self.weights[w]:
                found[name] += x * y
        return list(found.items())


def lines(text: str) -> Iterator[str]:
    """The stretch of a line around each licence word."""
    at = 0
    while match := NOTICE.search(text, at):
        low = max(text.rfind("\n", 0, match.start()) + 1, match.start() - AROUND)
        end = text.find("\n", match.end())
        at = min(end if end >= 0 else len(text), match.end() + AROUND)
        yield text[low:at]


def notices(text: str) -> Iterator[str]:
    """Paragraphs with licence words, joined where few others lie between them."""
    if not NOTICE.search(text):
        return
    low = high = None
    start, since = 0, 0
    for end, after in [*(m.span() for m in BLANK.finditer(text)), (len(text), len(text))]:
        since += 1
        if NOTICE.search(text, start, end):
            if low is not None and since > GAP + 1:
                yield text[low:high]
                low = None
            low, high, since = start if low is None else low, end, 0
        start = after
    if low is not None:
        yield text[low:high]


def best(found: list[tuple[str, float]], similar_from: float) -> tuple[str, float] | None:
    """The most similar licence, if any is similar enough; all rights reserved counts last."""
    return min((f for f in found if f[1] >= similar_from), key=lambda f: (f[0] == RESERVED, -f[1], f[0]), default=None)


def own_licenses(files: DataFrame, templates: dict[str, str] | None = None, similar_from: float = SIMILAR_FROM) -> DataFrame:
    """``files`` with ``notice`` (license, similarity), null where no known text is similar enough.

    ``templates`` are short forms to look for instead of all known texts.
    """
    short = Templates(templates or TEMPLATES)
    whole = [] if templates else [Templates(HEADERS, pairs=True), Templates(full_texts(), pairs=True)]
    bound_batches(files.sparkSession)

    def find(text: str, is_license: bool) -> tuple[str, float] | None:
        parts = [*notices(text), *[text] * is_license] if whole else []
        if found := best([f for part in parts for known in whole for f in known.similar(part)], WHOLE_FROM):
            return found
        found = best([f for line in lines(text) for f in short.similar(line)], similar_from)
        return None if found and found[0] == RESERVED and GRANTED.search(text) else found

    @F.arrow_udf(MATCH)
    def notice(texts: pa.Array, are_licenses: pa.Array) -> pa.Array:
        found = [find(t.as_py() or "", bool(x.as_py())) for t, x in zip(texts, are_licenses, strict=True)]
        return pa.array([{"license": f[0], "similarity": f[1]} if f else None for f in found],
                        pa.struct([("license", pa.string()), ("similarity", pa.float64())]))

    return files.withColumn("notice", notice("text", is_license_file() if "path" in files.columns else F.lit(False)))


def is_license_file() -> Column:
    return F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE)


def licenses(files: DataFrame) -> DataFrame:
    """Add license, similarity and licensed_by (own, directory or null) to files (path, text, ...)."""
    directory = F.regexp_extract("path", "^(.*)/[^/]*$", 1)
    files = own_licenses(files).drop("text").withColumn("directory", F.when(F.col("path").isNotNull(), directory))
    declared = (files.where(F.col("notice").isNotNull() & is_license_file())
                .groupBy(F.col("directory").alias("above"))
                .agg(F.min(F.struct((F.col("notice.license") == RESERVED).alias("r"), (-F.col("notice.similarity")).alias("s"),
                                    F.col("notice.license").alias("license"))).alias("d"))
                .select("above", F.col("d.license").alias("inherited")))
    # Each directory looks up its ancestors once, however many files it has.
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda k: F.array_join(F.slice(steps, 1, k), "/"))
    nearest = (files.select("directory").where("directory is not null").distinct()
               .withColumn("above", F.explode(F.array_distinct(above)))
               .join(bounded_broadcast(declared), "above")
               .groupBy("directory").agg(F.max_by("inherited", F.length("above")).alias("inherited")))
    return files.join(bounded_broadcast(nearest), "directory", "left").select(
        *[c for c in files.columns if c not in ("notice", "directory")],
        F.coalesce("notice.license", "inherited").alias("license"), F.col("notice.similarity").alias("similarity"),
        F.when(F.col("notice").isNotNull(), "own").when(F.col("inherited").isNotNull(), "directory").alias("licensed_by"))
