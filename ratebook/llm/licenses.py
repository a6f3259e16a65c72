"""License notices in texts, found in spite of a few wrong letters.

A notice that may hold ``k`` errors is cut into ``k + 1`` pieces, of which one
must stand in the text unchanged. Those exact seeds are looked up in the whole
text; around each, the regex library's bounded-error matching decides whether
the notice is there and where.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.batches import text_slices


#: Words of so many letters may have wrong ones.
LONG_WORD = 5


class Notice(NamedTuple):
    """A phrase in lower-case words, the license it names, and how many letters may be wrong in its words of five letters or more."""

    phrase: str
    label: str
    errors: int


NOTICES = (
    Notice("cc by", "cc-by", 0),
    Notice("general public license", "gpl", 2),
    Notice("all rights reserved", "reserved", 2),
    Notice("lesser general public license", "lgpl", 2),
    Notice("affero general public license", "agpl", 2),
    Notice("mit license", "mit", 1),
    Notice("apache license", "apache", 1),
    Notice("mozilla public license", "mpl", 2),
    Notice("bsd license", "bsd", 1),
    Notice("cc by nc", "cc-by-nc", 0),
    Notice("cc by sa", "cc-by-sa", 0),
    Notice("cc by nd", "cc-by-nd", 0),
    Notice("creative commons attribution", "cc-by", 3),
)

#: ASCII letters, digits and every byte beyond ASCII belong to words; A-Z are lower-cased, the rest are gaps.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

FOUND = pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("first_word", pa.int64()), ("errors", pa.int32())]))


def _with_errors(notice: Notice) -> str:
    """A pattern for the phrase in which neighbouring long words share the errors, and short words, too easily other ones, have none."""
    runs = [(exact, " ".join(words)) for exact, words in groupby(notice.phrase.split(), lambda w: len(w) < LONG_WORD)]
    return " ".join(run if exact else f"(?:{run}){{e<={notice.errors}}}" for exact, run in runs)


class NoticeFinder:
    """Seeds and error-bounded patterns of a list of notices."""

    def __init__(self, notices: Iterable[Notice]):
        self.seeds: dict[bytes, list[tuple[Notice, regex.Pattern, int]]] = defaultdict(list)
        for notice in notices:
            phrase = f" {notice.phrase} ".encode()
            pattern = regex.compile(rb"(?b)(?<= )%s(?= )" % _with_errors(notice).encode())
            pieces = notice.errors + 1
            cuts = [len(phrase) * i // pieces for i in range(pieces + 1)]
            if not notice.errors:
                self.seeds[phrase].append((notice, pattern, 0))
            else:
                cuts[0], cuts[-1] = 1, len(phrase) - 1
                for a, b in zip(cuts, cuts[1:], strict=False):
                    self.seeds[phrase[a:b]].append((notice, pattern, a))

    def find(self, text: str) -> tuple[int, list[dict]]:
        """The number of words of a text, and every notice in it by place."""
        words = text.encode().translate(WORD_BYTES).split()
        joined = b" %s " % b" ".join(words)
        found = {}
        for seed, uses in self.seeds.items():
            at = joined.find(seed)
            while at >= 0:
                for notice, pattern, offset in uses:
                    start = at - offset
                    # One more byte on either side shows that the match ends with a word.
                    region = max(0, start - notice.errors), start + len(notice.phrase) + 2 + notice.errors
                    if (m := pattern.search(joined, *region)) and sum(m.fuzzy_counts) <= notice.errors:
                        key = notice, m.start()
                        found[key] = min(sum(m.fuzzy_counts), found.get(key, notice.errors))
                at = joined.find(seed, at + 1)
        places, word, before = [], 0, 1
        for (notice, start), errors in sorted(found.items(), key=lambda x: (x[0][1], x[0][0])):
            word += joined.count(b" ", before, start)
            before = start
            places.append({"phrase": notice.phrase, "label": notice.label, "first_word": word, "errors": errors})
        return len(words), places


def find_notices(texts: DataFrame, notices: Iterable[Notice] = NOTICES, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``notices``: each notice's phrase, label, first word (from 0) and wrong letters.

    Null and empty texts have no words and no notices. Other columns stay; those with these two names are replaced.
    """
    notices = tuple(notices)

    @F.arrow_udf("struct<n_words: long, notices: array<struct<phrase: string, label: string, first_word: long, errors: int>>>")
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = NoticeFinder(notices)
        for batch in batches:
            for part in text_slices(batch):
                rows = [finder.find(t) for t in part]
                counts = pa.array([n for n, _ in rows], pa.int64())
                yield pa.StructArray.from_arrays([counts, pa.array([p for _, p in rows], FOUND)], ["n_words", "notices"])

    scan = scanned(F.col(text))
    return texts.withColumns({"n_words": scan["n_words"], "notices": scan["notices"]})
