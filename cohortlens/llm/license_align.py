"""Find licence texts in documents by patience alignment with templates.

Words that occur exactly once in a stretch of text and once in the template are
anchors.  The longest run of anchors that keeps both orders is fixed, and the
gaps between them are aligned the same way.  Coverage is the share of the
template's words that end up aligned.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.leak_search import Lookup
from cohortlens.llm.textblocks import Powers, blocks, words_of

def _gnu(name: str, version: str, work: str = "program") -> str:
    """The notice that the GNU licences ask for; its stops and last sentence changed with version 3."""
    new = version == "3"
    return (
        f"This {work} is free software{':' if new else ';'} you can redistribute it and/or modify it under the terms of the GNU "
        f"{name} as published by the Free Software Foundation{',' if new else ';'} either version {version} of the License, or "
        f"(at your option) any later version.\n\nThis {work} is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU "
        f"{name} for more details. You should have received a copy of the GNU {name} along with this {work}"
    ) + (
        ". If not, see <https://www.gnu.org/licenses/>."
        if new
        else "; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."
    )


_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
    "and the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. "
)
_BSD_END = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, '
    "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT "
    "SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
    "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
    "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE "
    "OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

#: Notices and licence texts as their publishers word them.  The part before an empty line grants the licence.
TEMPLATES = {
    "mit-notice": "Released under the MIT License.",
    "apache-2.0-notice": "Licensed under the Apache License, Version 2.0.",
    "cc-by-nc-4.0-notice": "Licensed under CC BY-NC 4.0.",
    "gpl-3.0-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-2.0-notice": "This work is licensed under the GNU General Public License, version 2.",
    "bsd-notice": "Released under the BSD License.",
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
        '\n\nTHE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
        "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
        "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
        '\n\nTHE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
        "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, "
        "OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF "
        "CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
    ),
    "apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
        "\n\nUnless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific '
        "language governing permissions and limitations under the License."
    ),
    "gpl-3.0": _gnu("General Public License", "3"),
    "gpl-2.0": _gnu("General Public License", "2"),
    "agpl-3.0": _gnu("Affero General Public License", "3"),
    "lgpl-3.0": _gnu("Lesser General Public License", "3"),
    "lgpl-2.1": _gnu("Lesser General Public License", "2.1", "library"),
    "bsd-2-clause": _BSD + _BSD_END,
    "bsd-3-clause": _BSD + _BSD_NAMES + _BSD_END,
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "cc-by-4.0-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-4.0-notice": "Licensed under CC BY-SA 4.0.",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."
    ),
}


#: The words that tell a licence and its version from others: without them the rest of a notice says nothing.
NAMES = {
    "mit-notice": ["MIT"],
    "bsd-notice": ["BSD"],
    "apache-2.0-notice": ["Apache", "2.0"],
    "apache-2.0": ["Apache", "2.0"],
    "cc-by-nc-4.0-notice": ["BY-NC", "4.0"],
    "cc-by-4.0-notice": ["BY", "4.0"],
    "cc-by-sa-4.0-notice": ["BY-SA", "4.0"],
    "cc-by-4.0": ["Attribution", "4.0"],
    "cc-by-sa-4.0": ["Attribution-ShareAlike", "4.0"],
    "gpl-3.0-notice": ["General", "3"],
    "gpl-2.0-notice": ["General", "2"],
    "gpl-3.0": ["General", "3"],
    "gpl-2.0": ["General", "2"],
    "agpl-3.0": ["Affero", "3"],
    "lgpl-3.0": ["Lesser", "3"],
    "lgpl-2.1": ["Lesser", "2.1"],
    "mpl-2.0": ["Mozilla", "2.0"],
}


def _bare(word: str) -> str:
    return word.lower().strip(".,;:!?()[]<>\"'")


def _is_named(pairs: list[tuple[int, int]], names: list[tuple[int, str]], text: Callable[[int, int], list[str]]) -> bool:
    """Whether each of a template's ``names`` (place, word) stands where its neighbours are aligned, whatever stops surround it.

    ``text`` gives the words of the text from one place to another.
    """
    aligned = {q: p for p, q in pairs}
    for place, name in names:
        if place in aligned:
            continue
        before = [(q, p) for q, p in aligned.items() if q < place]
        after = [(q, p) for q, p in aligned.items() if q > place]
        start = max(before)[1] + 1 if before else min(after)[1] - 2 * (min(after)[0] - place)
        end = min(after)[1] if after else start + 2 * (place - max(before)[0])
        if name not in map(_bare, text(start, end)):
            return False
    return True


def _once(words: list[int], start: int, end: int) -> dict[int, int]:
    """Place of every word that occurs exactly once in words[start:end]."""
    places: dict[int, int] = {}
    for i in range(start, end):
        places[words[i]] = -1 if words[i] in places else i
    return {w: i for w, i in places.items() if i >= 0 and w >= 0}


def _longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, sorted by the first value, whose second values increase."""
    tops: list[int] = []
    ends: list[int] = []
    back: list[int] = []
    for k, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        back.append(ends[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [b]
        ends[pile : pile + 1] = [k]
    chain, k = [], ends[-1] if ends else -1
    while k >= 0:
        chain.append(pairs[k])
        k = back[k]
    return chain[::-1]


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Aligned places (in ``text``, in ``template``), in order; negative words match nothing."""
    found: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c] >= 0:  # equal ends need no anchor
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1] >= 0:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        own, other = _once(text, a, b), _once(template, c, d)
        anchors = _longest_increasing(sorted((i, other[w]) for w, i in own.items() if w in other))
        found += anchors
        borders = [(a - 1, c - 1), *anchors, (b, d)]
        if anchors:
            gaps += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(borders, borders[1:]) if p + 1 < r and q + 1 < s]
    return sorted(found)


def _stretches(numbers: np.ndarray, size: int, distinct: int, least: float) -> list[tuple[int, int]]:
    """Stretches of a text in which enough different template words stand close together."""
    at = np.flatnonzero(numbers >= 0)
    reach = size + size // 2 + 4
    out: list[tuple[int, int]] = []
    upto = np.searchsorted(at, at + reach)
    for i in np.flatnonzero(upto - np.arange(len(at)) >= least * distinct).tolist():
        if len(set(numbers[at[i : upto[i]]].tolist())) >= least * distinct:
            start, end = int(at[i]), int(at[upto[i] - 1]) + 1
            if out and start < out[-1][1] and end - out[-1][0] <= 2 * reach:
                out[-1] = (out[-1][0], end)
            else:
                out.append((start, end))
    return out


def _best_fitting(rows: list[tuple]) -> list[tuple]:
    """Without templates most of whose words in a text belong to one that fits better, as with versions of one licence."""
    kept: dict[int, list[set[int]]] = {}
    out = []
    for *row, places in sorted(rows, key=lambda r: (r[0], -len(r[-1]), -r[2])):
        others = kept.setdefault(row[0], [])
        if all(2 * len(places & other) <= len(places) for other in others):
            others.append(places)
            out.append(tuple(row))
    return out


def find_licenses(
    docs: DataFrame,
    keys: list[str],
    templates: dict[str, str] | None = None,
    names: dict[str, list[str]] | None = None,
    cover: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """(keys, license, coverage, start_word, end_word): the best place of each template in each text.

    A template counts from ``cover`` of its grant on, so a text cut off after that
    is found, with the coverage it has; ties go to the first place.  The words that
    ``names`` lists for it must be there at any coverage.  Of templates
    that share most words of a place the best fitting counts.  Null and
    empty texts hold no licence, repeated rows give rows of their own, an empty
    table gives none.  Whole texts are searched.
    """
    templates, named = templates or TEMPLATES, NAMES if names is None else names
    names = list(templates)
    needed = []
    for name, template in templates.items():
        bare = [_bare(w) for w in template.split()]
        needed.append([(bare.index(_bare(w)), _bare(w)) for w in named.get(name, [])])
    block = words_of(pa.array(list(templates.values()), pa.string()), Powers())
    vocabulary, numbers = np.unique(block.hashes, return_inverse=True)
    wanted = [numbers[a:b].tolist() for a, b in zip(block.first[:-1], block.first[1:])]
    grants = [len(t.split("\n\n")[0].split()) for t in templates.values()]
    member = np.zeros((len(names) + 1, len(vocabulary) + 1), dtype=bool)  # the last column stands for other words
    for i, words in enumerate(wanted):
        member[i, words] = True
    texts = docs.select(F.col(text_col).cast("string").alias("text"), *keys)
    kinds = dict(texts.dtypes)
    schema = ", ".join([*(f"`{k}` {kinds[k]}" for k in keys), "license string, coverage double, start_word long, end_word long"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, lookup = Powers(), Lookup(vocabulary)
        for part in blocks(batches, 0):
            block = words_of(part.column(0), powers)
            found_words = lookup.numbers(block.hashes)
            at = np.flatnonzero(found_words >= 0)
            text = np.searchsorted(block.first, at, side="right") - 1
            pairs = np.unique(text * len(vocabulary) + found_words[at])
            owner, word = pairs // len(vocabulary), pairs % len(vocabulary)
            rows = []
            for i, words in enumerate(wanted):
                grant = np.unique(words[: grants[i]])
                present = np.bincount(owner[np.isin(word, grant)], minlength=part.num_rows)
                distinct = len(grant)
                for t in np.flatnonzero(present >= cover * distinct).tolist():
                    own = found_words[block.first[t] : block.first[t + 1]]
                    own = np.where(member[i, own], own, -1)
                    best = (0.0, 0, 0, set())

                    def words_at(start: int, end: int, first: int = int(block.first[t]), last: int = int(block.first[t + 1])) -> list[str]:
                        places = range(max(first + start, first), min(first + end, last))
                        return [block.data[block.starts[i] : block.ends[i]].tobytes().decode(errors="replace") for i in places]

                    for a, b in _stretches(own, len(words), distinct, cover * 0.8):
                        pairs_here = align(own[a:b].tolist(), words)
                        granted = sum(q < grants[i] for _, q in pairs_here) >= cover * grants[i]
                        pairs_here = [(a + p, q) for p, q in pairs_here]
                        if granted and len(pairs_here) / len(words) > best[0] and _is_named(pairs_here, needed[i], words_at):
                            places = {p for p, _ in pairs_here}
                            best = (len(pairs_here) / len(words), min(places), max(places) + 1, places)
                    if best[0] > 0:
                        rows.append((t, names[i], *best))
            t, *rest = [list(c) for c in zip(*_best_fitting(rows))] or [[] for _ in range(5)]
            columns = [part.column(k + 1).take(pa.array(t, pa.int64())) for k in range(len(keys))]
            types = [pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [*columns, *(pa.array(c, k) for c, k in zip(rest, types))],
                names=[*keys, "license", "coverage", "start_word", "end_word"],
            )

    return texts.mapInArrow(search, schema)
