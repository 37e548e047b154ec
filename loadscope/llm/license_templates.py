"""Find license notices by matching templates with optional and replaceable regions.

A template is a notice in lower-case words with markup: ``<<optional>> ...
<</optional>>`` may be missing, ``<<any N>>`` stands for up to N words of any
kind. It is compiled into a token automaton, which accepts a passage only if all
wording outside the regions is there, word for word. Every place where a
template matches counts, with the longest passage from that place.

Words are runs of characters that are not ASCII separators or punctuation, with
A-Z lower-cased. Null and empty texts have no words and no matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.llm.words import NOT_ALPHANUMERIC, hash_words, in_pieces, words_of

#: Phrases whose places are counted, with their labels.
BASE = {"cc-by": ["cc by"], "gpl": ["general public license"], "reserved": ["all rights reserved"]}
#: The whole text of the MIT license; the holders' names differ.
MIT_TEXT = (
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software"
    " without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"
    " and to permit persons to whom the software is furnished to do so subject to the following conditions"
    " the above copyright notice and this permission notice <<optional>> including the next paragraph <</optional>> shall be included in all copies or substantial portions of the software"
    " the software is provided <<any 2>> without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and"
    " <<any 2>> in no event shall <<any 15>> be liable for any claim damages or other liability whether in an action of contract tort or otherwise"
    " arising from out of or in connection with the software or the use or other dealings in the software"
)
#: The whole text of the BSD licenses with two, three or four conditions; numbers and names differ.
BSD_TEXT = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
    " <<any 1>> redistributions of source code must retain the above copyright notice <<any 1>> this list of conditions and the following disclaimer"
    " <<any 1>> redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"
    " <<optional>> <<any 1>> all advertising materials mentioning features or use of this software must display the following <<any 1>> this product includes software developed by <<any 20>> <</optional>>"
    " <<optional>> <<any 1>> neither the name of <<any 15>> nor the names of <<any 3>> contributors may be used to endorse or promote products derived from this software without specific prior written permission <</optional>>"
    " <<optional>> <<any 1>> the name <<any 1>> of <<any 15>> may not be used to endorse or promote products derived from this software without specific prior written permission <</optional>>"
    " this software is provided by <<any 15>> and any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed"
    " in no event shall <<any 15>> be liable for any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute goods or services"
    " loss of use data or profits or business interruption however caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise"
    " arising in any way out of the use of this software even if advised of the possibility of such damage"
)
_APACHE_REST = (
    "<<optional>> the license you may not use this file except in compliance with the license"
    " <<optional>> you may obtain a copy of the license at <<any 9>> unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"
    " without warranties or conditions of any kind either express or implied see the license for the specific language governing permissions and limitations under the license <</optional>> <</optional>>"
)
_GPL_REST = (
    "<<optional>> of the license <</optional>> <<optional>> or at your option any later version <</optional>>"
    " <<optional>> <<any 5>> is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose"
    " see the gnu general public license for more details <</optional>>"
)


def gpl_notices(version: int) -> list[str]:
    """Short notices and the file headers that name a version of the GNU General Public License."""
    return [
        f"licensed under the <<optional>> terms of the <</optional>> gnu general public license <<optional>> as published by the free software foundation <<optional>> either <</optional>> <</optional>> version {version}",
        f"redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation <<optional>> either <</optional>> version {version} {_GPL_REST}",
        f"redistribute it and or modify it under the terms of the gnu general public license version {version} <<optional>> only <</optional>> as published by the free software foundation",
        f"redistribute it and or modify it under the terms of version {version} of the gnu general public license as published by the free software foundation",
    ]


#: Notices, file headers and license texts by SPDX-like label.
NOTICES = {
    "apache-2.0": [f"licensed under the apache license version 2 0 {_APACHE_REST}", "licenses this file to you under the apache license version 2 0"],
    "mit": [*(f"{verb} under the <<optional>> terms of the <</optional>> mit license" for verb in ("released", "licensed", "distributed", "available")), MIT_TEXT],
    "lgpl-2.1": ["under the terms of the gnu lesser general public license as published by the free software foundation <<optional>> either <</optional>> version 2 1"],
    "lgpl-3.0": ["under the terms of the gnu lesser general public license as published by the free software foundation <<optional>> either <</optional>> version 3"],
    "mpl-2.0": ["subject to the terms of the mozilla public license v 2 0"],
    "isc": ["permission to use copy modify and <<optional>> or <</optional>> distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"],
    "cc-by-4.0": ["licensed under <<any 2>> creative commons attribution 4 0 international"],
    "gpl-3.0": gpl_notices(3),
    "gpl-2.0": gpl_notices(2),
    "cc-by-nc": ["licensed under <<optional>> a creative commons <</optional>> cc by nc <<any 2>>", *(f"licensed under <<any 2>> creative commons attribution noncommercial {v} 0" for v in (3, 4))],
    "cc-by-sa": ["licensed under <<optional>> a creative commons <</optional>> cc by sa <<any 2>>", *(f"licensed under <<any 2>> creative commons attribution sharealike {v} 0" for v in (3, 4))],
    "bsd": [BSD_TEXT],
    "copyright": ["copyright <<any 6>> all rights reserved"],
}


#: Labels that files also name in a line of their own, by the identifier written there.
IDENTIFIERS = {
    "apache-2.0": "apache 2 0", "mit": "mit", "gpl-3.0": "gpl 3 0", "gpl-2.0": "gpl 2 0", "lgpl-2.1": "lgpl 2 1", "lgpl-3.0": "lgpl 3 0",
    "mpl-2.0": "mpl 2 0", "isc": "isc", "cc-by-4.0": "cc by 4 0",
}
NOTICES |= {label: [*NOTICES[label], f"spdx license identifier {identifier}"] for label, identifier in IDENTIFIERS.items()}


class Automaton(NamedTuple):
    """``steps[state]`` maps a word's hash (None: any word) to the states behind it, jumps over optional regions included."""

    label: str
    steps: list[dict[int | None, set[int]]]
    start: set[int]
    end: int
    words: int


def compile_template(label: str, template: str) -> Automaton:
    """Turn a marked-up notice into an automaton over word hashes."""
    tokens = re.findall(r"<<.*?>>|\S+", template)
    moves: list[tuple[int | None, int]] = []
    jumps: dict[int, set[int]] = {}
    opened: list[int] = []
    for token in tokens:
        if token == "<<optional>>":
            opened.append(len(moves))
        elif token == "<</optional>>":
            jumps.setdefault(opened.pop(), set()).add(len(moves))
        elif token.startswith("<<any"):
            for _ in range(int(token.strip("<>").split()[1])):
                jumps.setdefault(len(moves), set()).add(len(moves) + 1)
                moves.append((None, len(moves) + 1))
        else:
            moves.append((int(hash_words([token])[0]), len(moves) + 1))

    def reach(state: int) -> set[int]:
        return {state}.union(*(reach(x) for x in jumps.get(state, ())))

    return Automaton(label, [{word: reach(then)} for word, then in moves] + [{}], reach(0), len(moves), sum(word is not None for word, _ in moves))


def longest_match(automaton: Automaton, words: np.ndarray, at: int, end: int) -> tuple[int, int] | None:
    """End of the longest passage from word ``at`` that the automaton accepts, and how many template words it holds."""
    states, best = dict.fromkeys(automaton.start, 0), None
    while states:
        if automaton.end in states:
            best = at, states[automaton.end]
        if at == end:
            break
        word, after = int(words[at]), {}
        for state, fixed in states.items():
            for key in (word, None):
                for then in automaton.steps[state].get(key, ()):
                    after[then] = max(after.get(then, 0), fixed + (key is not None))
        states, at = after, at + 1
    return best


def find_notices(docs: DataFrame, templates: dict[str, list[str]], id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: id, ``n_words`` and ``matches``, an array of (label, first, last, share).

    ``first`` and ``last`` count words from 0; ``share`` is the share of the
    template's own words, optional ones included, that the passage holds.
    """
    automata = [compile_template(label, template) for label, own in templates.items() for template in own]
    first_words = [np.array([w for s in a.start for w in a.steps[s] if w is not None], np.uint64) for a in automata]
    match = pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("share", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            found = words_of(batch.column(1), NOT_ALPHANUMERIC)
            matches: list[list[dict]] = [[] for _ in range(len(batch))]
            for automaton, firsts in zip(automata, first_words, strict=True):
                for at in np.flatnonzero(np.isin(found.hashes, firsts)):
                    row = int(np.searchsorted(found.first, at, "right")) - 1
                    begin = int(found.first[row])
                    if hit := longest_match(automaton, found.hashes, int(at), int(found.first[row + 1])):
                        matches[row].append({"label": automaton.label, "first": int(at) - begin, "last": hit[0] - 1 - begin, "share": hit[1] / automaton.words})
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(found.first)), pa.array(matches, pa.list_(match))], ["id", "n_words", "matches"])

    kind = dict(docs.dtypes)[id_col]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, f"id {kind}, n_words long, matches array<struct<label: string, first: long, last: long, share: double>>").withColumnRenamed("id", id_col)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the places of the base phrases and the labels of all license notices in its text."""
    found = find_notices(spark.read.parquet(f"{folder}/documents.parquet"), {f"base {k}": v for k, v in BASE.items()} | NOTICES)
    base = F.filter("matches", lambda x: x["label"].startswith("base "))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda x: F.regexp_replace(x["label"], "^base ", "")))), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda x: x["first"])).alias("first_word"), F.array_max(F.transform(base, lambda x: x["first"])).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )
