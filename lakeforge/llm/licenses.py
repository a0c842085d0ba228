"""License scan with a positional index of rare words.

License texts are indexed by their rarest words (by document frequency over the corpus) and the
positions of these. Of each file, the rarest index words are looked up. Every occurrence says where
the license text would start; where several words agree about that, names and line breaks aside, the
text's key phrases must be in the file word for word.

Short notices ("released under the MIT license") are found by the rarest word of their key phrase.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.batches import fresh_name

#: Runs of characters that separate words: ASCII other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A license notice; ``key`` is the part that must be there, word for word."""

    label: str
    text: str
    key: str


BASE_NOTICES = (
    Notice("mit", "released under the mit license", "under the mit license"),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
)
MORE_NOTICES = (
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl", "licensed under the gnu affero general public license", "gnu affero general public license"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2"),
    Notice("bsd", "licensed under the bsd 3 clause license", "bsd 3 clause"),
    Notice("bsd", "licensed under the bsd 2 clause license", "bsd 2 clause"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
)


@dataclass(frozen=True)
class Template:
    """The telling part of a license text or file header; each of ``keys`` must be in the file."""

    label: str
    text: str
    keys: tuple[str, ...]


TEMPLATES = (
    Template("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions""",
             ("permission is hereby granted free of charge to any person obtaining a copy", "the software is furnished to do so")),
    Template("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the documentation""",
             ("redistribution and use in source and binary forms with or without modification are permitted",
              "must retain the above copyright notice")),
    Template("apache-2", """you may not use this file except in compliance with the License. Unless required by applicable
        law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License""",
             ("required by applicable law or agreed to in writing software distributed under the license", "apache")),
    Template("apache-2", """each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge,
        royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, publicly
        perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form""",
             ("prepare derivative works of publicly display publicly perform sublicense and distribute the work", "apache")),
    Template("gpl-3", """you can redistribute it and/or modify it under the terms of the GNU General Public License as
        published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version""",
             ("gnu general public license as published by the free software foundation either version 3",)),
    Template("gpl-3", """The GNU General Public License is a free, copyleft license for software and other kinds of works.
        The licenses for most software and other practical works are designed to take away your freedom""",
             ("the gnu general public license is a free copyleft license for software and other kinds of works",)),
    Template("gpl-2", """you can redistribute it and/or modify it under the terms of the GNU General Public License as
        published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version""",
             ("gnu general public license as published by the free software foundation either version 2",)),
    Template("gpl-2", """The licenses for most software are designed to take away your freedom to share and change it. By
        contrast, the GNU General Public License is intended to guarantee your freedom to share and change free software""",
             ("is intended to guarantee your freedom to share and change free software",)),
    Template("lgpl", """you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as
        published by the Free Software Foundation""",
             ("gnu lesser general public license as published by the free software foundation",)),
    Template("agpl", """you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as
        published by the Free Software Foundation""",
             ("gnu affero general public license as published by the free software foundation",)),
    Template("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
             ("distribute this software for any purpose with or without fee is hereby granted",)),
    Template("mpl-2", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/""",
             ("subject to the terms of the mozilla public license",)),
)
#: Words of each license text in the index, and words of a file that are looked up there.
INDEXED, LOOKED_UP = 12, 12
#: So many occurrences must agree about where a text starts, within so many words.
AGREE, SLACK = 3, 16


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it in a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Lower-case words of a whole text; null gives none.

    Only ASCII letters decide what matches a notice. Lower-casing others moves no word border.
    """
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def plain_words(text: str) -> list[str]:
    """``words`` of a text that is known here."""
    return [w for w in re.split(SEPARATORS, text.lower()) if w]


def document_frequencies(docs: DataFrame, text_col: str, vocabulary: set[str]) -> dict[str, int]:
    """In how many documents each word of a (small) vocabulary stands, over the whole table."""
    known = F.array(*[F.lit(w) for w in sorted(vocabulary)])
    found = docs.select(F.explode(F.array_intersect(words(docs[text_col]), known)).alias("word"))
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def _starts(all_words: Column, hits: Column, notice: Notice, rare: str) -> Column:
    """Word positions where the key phrase stands: one lookup of its rare word, then a check."""
    key = notice.key.split()
    offset, phrase = key.index(rare), F.array(*[F.lit(w) for w in key])
    at = F.transform(F.filter(hits, lambda h: h["word"] == rare), lambda h: h["at"] - offset)
    return F.filter(at, lambda s: (s >= 0) & (F.slice(all_words, F.greatest(s, F.lit(0)) + 1, len(key)) == phrase))


def _likeness(all_words: Column, starts: Column, notice: Notice) -> Column:
    """Largest share of the notice's words that stand at their place around a key phrase."""
    text, key = notice.text.split(), notice.key.split()
    lead = next(i for i in range(len(text)) if text[i:i + len(key)] == key)

    def share(start: Column) -> Column:
        same = [F.when((start + i - lead >= 0) & (F.get(all_words, start + i - lead) == w), 1).otherwise(0)
                for i, w in enumerate(text)]
        return sum(same[1:], same[0]) / len(text)

    return F.coalesce(F.array_max(F.transform(starts, share)), F.lit(0.0))


def _places(all_words: Column, hits: Column, notice: Notice, rare: str) -> Column:
    return let(_starts(all_words, hits, notice, rare),
               lambda starts: F.struct(starts.alias("starts"), _likeness(all_words, starts, notice).alias("score")))


class TextIndex:
    """Rare words of all ``TEMPLATES``, rarest first, with the places where each stands."""

    def __init__(self, seen: dict[str, int]):
        texts = [plain_words(t.text) for t in TEMPLATES]
        rare = [sorted(set(t), key=lambda w: (seen.get(w, 0), w))[:INDEXED] for t in texts]
        self.words = sorted({w for r in rare for w in r}, key=lambda w: (seen.get(w, 0), w))
        self.places = [[(t, i) for t, text in enumerate(texts) if w in rare[t] for i, x in enumerate(text) if x == w] for w in self.words]

    def found(self, all_words: Column, hits: Column) -> Column:
        """Per template: null, or the share (0 to 1) of its index words that the file holds."""
        index = F.array(*map(F.lit, self.words))
        places = F.array(*[F.array(*[F.struct(F.lit(t).alias("t"), F.lit(i).alias("i")) for t, i in p]) for p in self.places])
        ranked = F.filter(F.transform(hits, lambda h: F.struct(F.array_position(index, h["word"]).cast("int").alias("rank"), h["at"].alias("at"))),
                          lambda h: h["rank"] > 0)

        def agreeing(own: Column) -> Column:
            """Templates about whose start several occurrences of the file's rarest words agree."""
            rarest = F.slice(F.array_sort(F.array_distinct(F.transform(own, lambda h: h["rank"]))), 1, LOOKED_UP)
            starts = let(F.array_max(rarest), lambda last: F.array_sort(F.flatten(F.transform(
                F.filter(own, lambda h: h["rank"] <= last),
                lambda h: F.transform(F.get(places, h["rank"] - 1), lambda p: F.struct(p["t"].alias("t"), (h["at"] - p["i"]).alias("start")))))))
            return let(starts, lambda s: F.array_distinct(F.transform(
                F.filter(F.transform(s, lambda x, i: F.struct(x.alias("x"), F.get(s, i + (AGREE - 1)).alias("y"))),
                         lambda p: (p["x"]["t"] == p["y"]["t"]) & (p["y"]["start"] - p["x"]["start"] <= SLACK)), lambda p: p["x"]["t"])))

        def verified(own: Column, likely: Column) -> Column:
            text = F.concat(F.lit(" "), F.array_join(all_words, " "), F.lit(" "))

            def share(t: int) -> Column:
                ranks = F.array(*[F.lit(i + 1) for i, p in enumerate(self.places) if any(x == t for x, _ in p)])
                return F.size(F.array_intersect(ranks, F.transform(own, lambda h: h["rank"]))) / F.size(ranks)

            return let(text, lambda x: F.array(*[
                F.when(reduce(and_, [F.contains(x, F.lit(f" {k} ")) for k in t.keys], F.array_contains(likely, i)), share(i))
                for i, t in enumerate(TEMPLATES)]))

        nothing = F.array().cast("array<double>")
        return let(ranked, lambda own: F.when(F.size(own) >= AGREE, let(
            agreeing(own), lambda likely: F.when(F.size(likely) > 0, verified(own, likely)).otherwise(nothing))).otherwise(nothing))


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add what license texts and notices each whole text holds.

    New columns: ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (number of places of the
    base notices' key phrases, smallest and largest word position, from 0, else null);
    ``base_labels`` and ``labels`` (distinct, sorted, joined by commas; empty if none) and
    ``score`` (0 to 1: how much of the best notice or license text stands there). Null and empty texts have no
    words. Columns of ``docs`` with these names are replaced. No shuffle of the texts.
    """
    notices = BASE_NOTICES + MORE_NOTICES
    seen = document_frequencies(docs, text_col, {w for n in notices for w in n.key.split()} | {w for t in TEMPLATES for w in plain_words(t.text)})
    index = TextIndex(seen)
    rare = {n: min(n.key.split(), key=lambda w: (seen.get(w, 0), w)) for n in notices}
    wanted = F.array(*[F.lit(w) for w in sorted({*rare.values(), *index.words})])

    def find(all_words: Column) -> Column:
        place = F.transform(all_words, lambda w, i: F.when(F.array_contains(wanted, w), F.struct(w.alias("word"), i.alias("at"))))
        some = F.filter(place, lambda h: h.isNotNull())
        hits = F.when(F.arrays_overlap(all_words, wanted), some).otherwise(F.slice(some, 1, 0))
        return let(hits, lambda h: F.struct(
            F.size(all_words).cast("long").alias("n_words"),
            F.when(F.size(h) > 0, F.array(*[_places(all_words, h, n, rare[n]) for n in notices])).alias("found"),
            F.when(F.size(h) >= AGREE, index.found(all_words, h)).alias("texts")))

    scan = fresh_name(docs.columns, "scan")
    result = F.col(scan)["found"]
    base = F.flatten(F.array(*[result[i]["starts"] for i in range(len(BASE_NOTICES))]))

    def labels(some: tuple[Notice, ...]) -> Column:
        each = [F.when(F.size(result[i]["starts"]) > 0, F.lit(n.label)) for i, n in enumerate(some)]
        if some is notices:
            each += [F.when(F.get(F.col(scan)["texts"], F.lit(i)).isNotNull(), F.lit(t.label)) for i, t in enumerate(TEMPLATES)]
        return F.coalesce(F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*each)))), ","), F.lit(""))

    return docs.withColumn(scan, let(words(docs[text_col]), find)).withColumns({
        "n_words": F.col(scan)["n_words"],
        "n_base": F.coalesce(F.size(base), F.lit(0)).cast("long"),
        "first_word": F.array_min(base).cast("long"),
        "last_word": F.array_max(base).cast("long"),
        "base_labels": labels(BASE_NOTICES),
        "labels": labels(notices),
        "score": F.coalesce(F.greatest(F.array_max(F.transform(result, lambda r: r["score"])), F.array_max(F.col(scan)["texts"])), F.lit(0.0)),
    }).drop(scan)
