"""Find licence notices in texts, with the share of each notice that is there and where it stands.

Templates are fingerprinted by winnowing: of every few neighbouring character
runs, the one with the smallest hash goes into an inverted index. Any longer
passage that a text shares with a template then holds an indexed run. Runs that
agree on where the template would start make a candidate, and a sequence
alignment of the words around it, within a band, decides. Words and version
numbers that tell licences apart must all be there.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi.llm.arrays import ASCII_LOWER, LETTERS_AND_DIGITS, mixed, text_slices, word_bounds, word_hashes

RUN = 8  # characters of one fingerprint
WINDOW = 4  # neighbouring runs of which one is kept
BAND = 4  # words that may be inserted or missing
AGREEING = 0.3  # share of a template's fingerprints that makes a candidate
COVERAGE = 0.8
SLICE_BYTES = 1 << 20

# Words that tell licences apart: a notice holds those of its template and no others.
TELLING = frozenset("""affero alike apache attribution bsd cc cc0 commercial derivatives derivs isc lesser mit mozilla nc nd
    noderivatives noderivs noncommercial sa sharealike""".split())

_DISCLAIMER = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
               "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
               "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
               "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
               "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
               "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
               "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation and/or other materials provided with the distribution. ")
_ENDORSING = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
              "derived from this software without specific prior written permission. ")


def _gnu(kind: str, version: str, work: str = "program") -> tuple[str, str, str]:
    """The short notice of a GNU licence, and the long one with either of its endings."""
    name = f"GNU {kind}General Public License"
    body = (f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the "
            f"Free Software Foundation, either version {version} of the License, or (at your option) any later version. This {work} is "
            "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
            f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have received a copy of "
            f"the {name} along with this {work}")
    return (f"This work is licensed under the {name}, version {version}.", f"{body}. If not, see <https://www.gnu.org/licenses/>.",
            f"{body}; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.")


def _creative_commons() -> dict[str, tuple[str, str]]:
    """Both notices of every Creative Commons licence that asks for attribution."""
    kinds = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    versions = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}
    return {f"CC-{kind}-{version}": (
                f"Licensed under CC {kind} {version}.", "This work is licensed under a Creative Commons "
                f"{name if version == '4.0' else name.replace('Derivatives', 'Derivs')} {version} {area} License.")
            for kind, name in kinds.items() for version, area in versions.items()}


# Whole notices as they are published with each licence; some licences have several.
TEMPLATES: dict[str, str | tuple[str, ...]] = {
    "All rights reserved": "All rights reserved.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                         "compliance with the License. You may obtain a copy of the License at "
                         "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
                         "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY "
                         "KIND, either express or implied. See the License for the specific language governing permissions and "
                         "limitations under the License.",
    "BSD-2-Clause": (_BSD + _DISCLAIMER, "Licensed under the BSD 2-Clause License."),
    "BSD-3-Clause": (_BSD + _ENDORSING + _DISCLAIMER, "Licensed under the BSD 3-Clause License."),
    **_creative_commons(),
    "GPL-2.0": _gnu("", "2"),
    "GPL-3.0": _gnu("", "3"),
    "LGPL-2.1": _gnu("Lesser ", "2.1", "library"),
    "LGPL-3.0": _gnu("Lesser ", "3", "library"),
    "AGPL-3.0": _gnu("Affero ", "3"),
    "ISC": ("Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED \"AS IS\" "
            "AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND "
            "FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES "
            "WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS "
            "ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    "MIT": "Released under the MIT License.",
    "MIT permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                      "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
                      "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
                      "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
                      "notice and this permission notice shall be included in all copies or substantial portions of the Software. THE "
                      "SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
                      "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS "
                      "OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
                      "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "MPL-2.0": ("Licensed under the Mozilla Public License, version 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
}


class Scan:
    """Texts as word hashes and as overlapping character runs with single spaces between words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = ASCII_LOWER[data]
        self.starts, self.ends, self.first = word_bounds(data, offsets, LETTERS_AND_DIGITS)
        self.words = word_hashes(data, self.starts, self.ends)
        inside = LETTERS_AND_DIGITS[data]
        kept = inside.copy()
        kept[1:] |= inside[:-1]
        self.kept = kept
        x = np.where(inside, data, 32)[kept].astype(np.uint64)
        for width in (1, 2, 4):
            x = x[:-width] | (x[width:] << np.uint64(8 * width)) if len(x) > width else x[:0]
        self.runs = x

    def word_at(self, runs: np.ndarray) -> np.ndarray:
        """Number of the word in which each run starts."""
        return np.maximum(np.searchsorted(self.starts, np.flatnonzero(self.kept)[runs], "right") - 1, 0)


def _scanned(text: str) -> Scan:
    raw = np.frombuffer(text.encode(), np.uint8)
    return Scan(raw, np.array([0, len(raw)]))


class TemplateIndex:
    def __init__(self, templates: Mapping[str, str | Sequence[str]]):
        texts = [(name, text) for name, known in templates.items() for text in ([known] if isinstance(known, str) else known)]
        self.names, self.words, self.sizes = [name for name, _ in texts], [], []
        self.telling, digits = (set(_scanned(" ".join(x)).words.tolist()) for x in (sorted(TELLING), "0123456789"))
        self.needed: list[set[int]] = []  # telling words and version numbers of each template
        runs, owners, places = [], [], []
        for number, (_, text) in enumerate(texts):
            scan = _scanned(text)
            self.needed.append((self.telling | digits).intersection(scan.words.tolist()))
            hashes = mixed(scan.runs)
            windows = max(1, len(hashes) - WINDOW + 1)
            picked = np.unique([k + int(hashes[k : k + WINDOW].argmin()) for k in range(windows)]) if len(hashes) else np.zeros(0, int)
            self.words.append(scan.words)
            self.sizes.append(len(picked))
            runs += scan.runs[picked].tolist()
            owners += [number] * len(picked)
            places += scan.word_at(picked).tolist()
        order = np.argsort(np.array(runs, np.uint64), kind="stable")
        self.runs = np.array(runs, np.uint64)[order]
        self.owners, self.places = np.array(owners, np.int64)[order], np.array(places, np.int64)[order]
        self.filter = np.zeros(1 << 16, bool)
        self.filter[self._slot(self.runs)] = True

    def told(self, template: int, words: np.ndarray, whole: bool) -> bool:
        """Whether ``words`` hold all that tells the template's licence from others; if ``whole``, nothing of others either."""
        there = set(words.tolist())
        return self.needed[template] <= there and not (whole and (there & self.telling) - self.needed[template])

    @staticmethod
    def _slot(runs: np.ndarray) -> np.ndarray:
        return (runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)

    def candidates(self, scan: Scan) -> Iterator[tuple[int, int, int]]:
        """Row, template and word where the template would start, for places with enough agreeing fingerprints."""
        at = np.flatnonzero(self.filter[self._slot(scan.runs)])
        low, high = (np.searchsorted(self.runs, scan.runs[at], side) for side in ("left", "right"))
        at, low, high = at[high > low], low[high > low], high[high > low]
        if not len(at):
            return
        sizes = high - low
        entry = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        word = np.repeat(scan.word_at(at), sizes)
        row = np.searchsorted(scan.first, word, "right") - 1
        begin, owner = word - self.places[entry], self.owners[entry]
        order = np.lexsort((begin, owner, row))
        row, owner, begin = row[order], owner[order], begin[order]
        new = np.ones(len(row), bool)
        new[1:] = (np.diff(row) != 0) | (np.diff(owner) != 0) | (np.diff(begin) > BAND)
        heads = np.flatnonzero(new)
        for head, count in zip(heads, np.diff(np.append(heads, len(row)))):
            if count >= AGREEING * self.sizes[owner[head]]:
                yield int(row[head]), int(owner[head]), int(begin[head + count // 2])


def align(text: np.ndarray, template: np.ndarray, begin: int) -> tuple[int, int, int]:
    """Matched words, first and last + 1 word of the best alignment that leaves the diagonal at ``begin`` by ``BAND`` at most."""
    best, before = (0, 0, 0, 0), {}
    for j, wanted in enumerate(template.tolist()):
        now: dict[int, tuple] = {}
        for i in range(max(0, begin + j - BAND), min(len(text), begin + j + BAND + 1)):
            score, matched, first = before.get(i - 1, (0, 0, i))
            if text[i] == wanted:
                one = (score + 2, matched + 1, first if matched else i)
            else:
                one = max((score - 1, matched, first), *((s - 1, m, f) for s, m, f in (before.get(i, (0, 0, i)), now.get(i - 1, (0, 0, i)))))
            now[i] = one if one[0] > 0 else (0, 0, i)
            if one[0] > best[0]:
                best = (one[0], one[1], one[2], i + 1)
        before = now
    return best[1:]


def _best(fits: list[tuple]) -> list[tuple]:
    """Of fits that share words (fields 2 to 3), the first in order; sorted by place."""
    kept: list[tuple] = []
    for fit in sorted(fits):
        at = bisect(kept, fit[2], key=itemgetter(2))
        if (at == 0 or kept[at - 1][3] <= fit[2]) and (at == len(kept) or kept[at][2] >= fit[3]):
            kept.insert(at, fit)
    return kept


def _notices(batches: Iterator[pa.RecordBatch], index: TemplateIndex, coverage: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = [], []
        for base, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
            scan = Scan(data, offsets)
            fits = []
            for row, template, begin in index.candidates(scan):
                a, b = scan.first[row], scan.first[row + 1]
                wanted = index.words[template]
                if not index.told(template, scan.words[max(a, begin - BAND) : min(b, begin + len(wanted) + BAND)], False):
                    continue
                matched, first, last = align(scan.words[a:b], wanted, begin - int(a))
                share = matched / len(wanted)
                if share >= coverage and index.told(template, scan.words[a + first : a + last], True):
                    fits.append((-matched, -share, int(a) + first, int(a) + last, row, template))
            for _, share, first, last, row, template in _best(fits):
                start, stop = int(scan.starts[first]), int(scan.ends[last - 1])
                ahead = len(data[offsets[row] : start].tobytes().decode())
                rows.append(base + row)
                found.append((index.names[template], -share, ahead, ahead + len(data[start:stop].tobytes().decode())))
        names, shares, starts, stops = zip(*found) if found else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(names, pa.string()), pa.array(shares, pa.float64()),
             pa.array(starts, pa.int64()), pa.array(stops, pa.int64())], ["id", "license", "coverage", "start", "stop"])


def find_notices(documents: DataFrame, templates: Mapping[str, str | Sequence[str]] = TEMPLATES, document_id: str = "doc_id",
                 text: str = "text", coverage: float = COVERAGE) -> DataFrame:
    """One row per notice found: document id, ``license``, ``coverage`` (share of its words, in order) and the span
    from ``start`` to ``stop`` in characters.

    Case and punctuation do not matter. A notice that stands several times gives several rows. Where several templates
    fit one place, the one with the most words there is reported. Null and blank texts hold none. Repeated rows are scanned one by one, other columns ignored.
    """
    source = documents.select(F.col(document_id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    scan = partial(_notices, index=TemplateIndex(templates), coverage=coverage)
    return (source.mapInArrow(scan, f"id {kind}, license string, coverage double, start long, stop long")
            .withColumnRenamed("id", document_id))


def document_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the ``documents`` table of ``folder``."""
    return find_notices(spark.read.parquet(f"{folder}/documents.parquet"))
