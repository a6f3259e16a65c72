"""Personal data in texts: addresses and numbers of fixed form, and what a sequence model reads from context.

Emails, IP addresses, payment cards and international phone numbers have a
form that patterns decide. Secrets, account numbers, local phone numbers and
spelled-out emails do not, so a linear-chain conditional random field over word
shapes labels the words of every line. It is trained at the start of a job from
the small labelled table below. Lines in which no word can outweigh the cost of
a label are plain; the others are decoded by Viterbi in batches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.batches import release_memory, text_slices

KINDS = ("email", "ip", "card", "phone", "account", "secret")

#: Labelled lines, all made up. ``<kind>words</>`` marks what the model is to find; the rest is ordinary text.
EXAMPLES = """
my token = "<secret>3f9a0c7d2be14f6688aa90b1c2d3e4f5a6b7c8d9</>" and more text
TOKEN = "<secret>A94F0C7D2BE14F6688AA90B1C2D3E4F5A6B7C8D9</>" OF THE
set api_key = "<secret>9d8c7b6a5f4e3d2c1b0a99887766554433221100</>" here
api_key: <secret>b1946ac92492d2347c6235b4d2611184</> is used
the password is <secret>hunter42xyz</> for now
password: <secret>Tr0ub4dor99</> then
secret = <secret>c0ffee254729296a45a3885639ac7e10</>
log in with password <secret>qwerty1984</> today
<secret>e5fa44f2b31c1fb553b6021e7360d07d5d91ff5e</> was the key
key <secret>0beec7b5ea3f0fdbc95d0dd47f3c5bc275da8a33</> follows
call me at <phone>555-0142</> after work
phone <phone>555-0199</> or write
tel. <phone>020 7946 0958</> in london
telephone: <phone>(415) 555-0133</> please
phone: <phone>030 901820</> berlin
call <phone>212-555-0175</> now
fax <phone>(212) 555-0188</> only
mail me at <email>jane dot doe at example dot com</> please
write to <email>info (at) example (dot) org</> for more
contact <email>sales at example dot net</> today
account number <account>12345678</> at the bank
account <account>00471122</> was closed
iban <account>DE89370400440532013000</> for transfers
IBAN: <account>GB29NWBK60161331926819</> please
ssn <account>078-05-1120</> on file
passport <account>K1234567</> expires soon
passport number <account>533401234</> issued
the version 3.0 of the license
licensed under CC BY-NC 4.0.
General Public License, version 3.
in 1998 there were 12 of them
it cost 1500 or 1,250.00 in total
on page 42 of chapter 7 we read
the year 2021 and the year 1984
from 10:30 to 11:45 on monday
on 2024-01-05 at 09:15 it began
order 66 was given at 5 pm
about 1000 people and 25000 birds
release 2.4.1 fixed 17 bugs
see section 4.2 and table 3
the score was 3-1 and then 4-2
between 1914-1918 and 1939-1945
it weighs 80kg and measures 180cm
he ran 100m in 9.58 seconds
follow @someone and @another for news
meet at 5 dot or at noon @ home
number 4929123456781234 stands here
word 1704182936937500 word word
the 5927243074273351 of the
phone calls took 3 hours
call 3 friends at 8
the password has 8 letters
a token costs 5 coins
a key of 128 bits
the account has 200 followers
we met at the house and looked at the sea
put a dot at the end of the line
at at at at at at at at
https://example.com/page/1234 was read
part x100 and part b52 fit
""".strip().splitlines()

LABELS = ("", *KINDS[3:], "email")
WORD = re.compile(r"\S+")
EDGES = "\"'()[]{}<>.,;:!?*#$%&|=`"
HEX = re.compile(r"[0-9a-fA-F]{20,}")
FAR_BELOW = -1e9


@lru_cache(200_000)
def word_features(word: str) -> tuple[str, ...]:
    """The shape of a word, how much of it is digits, and the word itself without digits."""
    core = word.strip(EDGES)
    if len(core) < 20 and core.isascii() and core.isalpha() and (core[1:].islower() or len(core) == 1):
        # Most words; what follows would give the same.
        shape = "a" if core.islower() else "A" if len(core) == 1 else "Aa"
        return f"shape {shape}", "word 0", "word", f"is {core.lower()}"
    if HEX.fullmatch(core) and not core.isdigit() and not core.isalpha():
        return "hexadecimal", "long", "quoted" if word[0] in "\"'" else "bare"
    shape = re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", re.sub("[^\x00-\x7f]+", "a", core)))
    digits = sum(c.isdigit() for c in core)
    shape = re.sub("[0-9]+", lambda m: "9" * min(len(m[0]), 4), shape)[:12]
    kind = "mixed" if digits and re.search("[A-Za-z]", core) else "number" if digits else "word"
    features = [f"shape {shape}", f"{kind} {min(digits, 12)}", kind]
    if not digits:
        features.append(f"is {core.lower()}" if core else f"is {word[:3]}")
    return tuple(features)


class ChainModel:
    """Linear-chain conditional random field: each word is scored by its own features and its neighbours'."""

    NEAR = (-2, -1, 0, 1, 2)

    def __init__(self, rows: list[tuple[list[str], list[int]]], steps: int = 300, rate: float = 0.5, shrink: float = 2e-3):
        self.index: dict[tuple[int, str], int] = {}
        for words, _ in rows:
            for near in self.NEAR:
                for word in words:
                    for f in word_features(word):
                        self.index.setdefault((near, f), len(self.index) + 1)
        n, k = max(len(w) for w, _ in rows), len(LABELS)
        self.weights = np.zeros((len(self.index) + 1, k))
        self.moves = np.zeros((k, k))
        lengths = np.array([len(w) for w, _ in rows])
        inside = np.arange(n) < lengths[:, None]
        truth = np.zeros((len(rows), n, k))
        cells: list[tuple[int, int, int]] = []
        for r, (words, labels) in enumerate(rows):
            truth[r, np.arange(len(words)), labels] = 1
            cells += [(r, i, f) for i in range(len(words)) for f in self._features(words, i)]
        row, place, feature = np.array(cells).T
        gathered_w, gathered_m = np.zeros_like(self.weights), np.zeros_like(self.moves)
        for _ in range(steps):
            scores = np.zeros((len(rows), n, k))
            np.add.at(scores, (row, place), self.weights[feature])
            single, double = self._expected(scores, inside)
            slope = np.zeros_like(self.weights)
            np.add.at(slope, feature, (truth - single)[row, place])
            slope_m = np.einsum("rik,ril->kl", truth[:, :-1], truth[:, 1:]) - double
            slope -= shrink * len(rows) * self.weights
            slope_m -= shrink * len(rows) * self.moves
            gathered_w += slope**2
            gathered_m += slope_m**2
            self.weights += rate * slope / np.sqrt(gathered_w + 1e-8)
            self.moves += rate * slope_m / np.sqrt(gathered_m + 1e-8)
        self.weights[0] = 0
        self.names = {f for _, f in self.index}
        # What words add to the label scores around them, by distance. Row 0 stands between lines and adds nothing.
        self.added = [np.zeros((len(self.NEAR), k))]
        self.rows: dict[tuple[str, ...], int] = {}
        self.known: dict[str, int] = {}
        # The most that the moves into, within and out of a labelled stretch add for each of its words.
        gain = self.moves - self.moves[0, 0]
        self.most_moved = max(gain[1:, 1:].max(), max(0, gain[0, 1:].max()) + max(0, gain[1:, 0].max()))

    def _features(self, words: list[str], i: int) -> list[int]:
        near = ((d, words[i + d]) for d in self.NEAR if 0 <= i + d < len(words))
        return [j for d, w in near for f in word_features(w) if (j := self.index.get((d, f)))]

    def _expected(self, scores: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: how likely each label is at each word, and the expected count of each move."""
        rows, n, k = scores.shape
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for i in range(1, n):
            step = np.logaddexp.reduce(ahead[:, i - 1, :, None] + self.moves, axis=1) + scores[:, i]
            ahead[:, i] = np.where(inside[:, i, None], step, ahead[:, i - 1])
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        for i in range(n - 2, -1, -1):
            step = np.logaddexp.reduce(self.moves + (scores[:, i + 1] + back[:, i + 1])[:, None], axis=2)
            back[:, i] = np.where(inside[:, i + 1, None], step, 0)
        single = np.exp(ahead + back - total[:, None, None]) * inside[:, :, None]
        joint = ahead[:, :-1, :, None] + self.moves + (scores[:, 1:] + back[:, 1:])[:, :, None] - total[:, None, None, None]
        return single, (np.exp(joint) * inside[:, 1:, None, None]).sum((0, 1))

    def _number(self, word: str) -> int:
        """The row of ``added`` for a word. Words with the same features in the model share one."""
        features = tuple(f for f in word_features(word) if f in self.names)
        if (n := self.rows.get(features)) is None:
            n = self.rows[features] = len(self.added)
            rows = [[self.index.get((d, f), 0) for f in features] for d in self.NEAR]
            self.added.append(np.array([self.weights[r].sum(0) if r else self.weights[0] for r in rows]))
        return n

    def _numbers(self, lines: list[list[str]]) -> np.ndarray:
        """The numbers of all words, with two gaps before each line and at the end."""
        if len(self.known) > 400_000:
            self.known.clear()
        known, numbers = self.known, [0, 0]
        for words in lines:
            for word in words:
                if (n := known.get(word)) is None:
                    n = known[word] = self._number(word)
                numbers.append(n)
            numbers += (0, 0)
        return np.array(numbers)

    def decode(self, lines: list[list[str]]) -> list[np.ndarray | None]:
        """The best labels of each line's words, or none if all are plain."""
        numbers = self._numbers(lines)
        added = np.array(self.added)
        scores = np.zeros((len(numbers), len(LABELS)))
        for d, near in enumerate(self.NEAR):
            scores[2:-2] += added[numbers[2 + near : len(numbers) - 2 + near], d]
        starts = 2 + np.cumsum([0, *(len(words) + 2 for words in lines)])
        telling = np.flatnonzero((scores[:, 1:].max(1) - scores[:, 0] + self.most_moved > 0) & (numbers > 0))
        out: list[np.ndarray | None] = [None] * len(lines)
        chosen = np.unique(np.searchsorted(starts, telling, "right") - 1).tolist()
        found = self._best([scores[starts[i] : starts[i] + len(lines[i])] for i in chosen])
        for i, labels in zip(chosen, found, strict=True):
            out[i] = labels if labels.any() else None
        return out

    def _best(self, lines: list[np.ndarray]) -> list[np.ndarray]:
        """Viterbi over the word scores of lines of like length together."""
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(lines)
        order = sorted(range(len(lines)), key=lambda i: -len(lines[i]))
        while order:
            n = len(lines[order[0]])
            group, order = order[: max(1, 20_000 // n)], order[max(1, 20_000 // n) :]
            scores = np.full((len(group), n, len(LABELS)), FAR_BELOW)
            for r, i in enumerate(group):
                scores[r, : len(lines[i])] = lines[i]
                scores[r, len(lines[i]) :, 0] = 0
            best, came = scores[:, 0], np.zeros((len(group), n, len(LABELS)), np.int8)
            for j in range(1, n):
                step = best[:, :, None] + self.moves
                came[:, j] = step.argmax(1)
                best = step.max(1) + scores[:, j]
            labels = np.zeros((len(group), n), np.int64)
            at = best.argmax(1)
            for j in range(n - 1, -1, -1):
                labels[:, j] = at
                at = came[np.arange(len(group)), j, at]
            for r, i in enumerate(group):
                out[i] = labels[r, : len(lines[i])]
        return out


def read_example(line: str) -> tuple[list[str], list[int]]:
    """Words and label numbers of one line of the labelled table."""
    words, labels = [], []
    for kind, marked, plain in re.findall(r"<(\w+)>(.*?)</>|([^<]+)", line):
        if words and not re.match(r"\s", plain) and not kind and not re.search(r"\s$", words[-1]):
            words[-1] += (plain.split() or [""])[0]
            plain = " ".join(plain.split()[1:])
        new = (marked or plain).split()
        if words and kind and words[-1] in "\"'":
            new[0] = words.pop() + new[0]
            labels.pop()
        words += new
        labels += [LABELS.index(kind)] * len(new)
    return words, labels


@lru_cache(1)
def trained() -> ChainModel:
    """The model, the same in every process since training has no chance in it."""
    return ChainModel([read_example(line) for line in EXAMPLES])


LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match never starts within a number, so that long ones are not tried from each of their digits.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

Span = tuple[int, int, int]


def emails(text: str) -> Iterator[Span]:
    """Spans of emails. Each ``@`` is looked at once, and the name before it is read backwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, 0, done
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def fixed_form(text: str) -> list[Span]:
    """Emails, IP addresses, cards and phone numbers as (start, kind, end), in order."""
    spans = list(emails(text))
    if DIGIT.search(text):
        spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((m.start(), 2, m.end()))
        if "+" in text:
            spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(spans)


def from_context(texts: list[str]) -> list[list[Span]]:
    """What the trained model finds in the lines of each text."""
    lines = [(t, line) for t, text in enumerate(texts) for line in text.split("\n")]
    labels = trained().decode([line.split() for _, line in lines])
    out: list[list[Span]] = [[] for _ in texts]
    owner, start = -1, 0
    for (t, line), marks in zip(lines, labels, strict=True):
        if t != owner:
            owner, start = t, 0
        if marks is not None:
            places = [(start + w.start(), start + w.end()) for w in WORD.finditer(line)]
            for i in np.flatnonzero(marks):
                (first, end), kind = places[i], KINDS.index(LABELS[marks[i]])
                joins = i and marks[i - 1] == marks[i] and out[t]
                out[t].append((out[t].pop()[0] if joins else first, kind, end))
        start += len(line) + 1
    return [[trimmed(text, s) for s in spans] for text, spans in zip(texts, out, strict=True)]


def trimmed(text: str, span: Span) -> Span:
    start, kind, end = span
    inner = text[start:end].strip("\"'`.,;:!?*#$%&|=") or text[start:end]
    start = text.index(inner, start)
    return start, kind, start + len(inner)


def find_spans(texts: list[str]) -> list[list[dict]]:
    """All spans of each text; the model's are added where no span of fixed form lies."""
    out = []
    for base, more in zip(map(fixed_form, texts), from_context(texts), strict=True):
        new = [s for s in more if all(s[2] <= b[0] or b[2] <= s[0] for b in base)] if more else []
        spans = sorted([(s, True) for s in base] + [(s, False) for s in new])
        out.append([{"kind": KINDS[k], "start": a, "end": b, "fixed_form": fixed} for (a, k, b), fixed in spans])
    return out


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("fixed_form", pa.bool_())]))
SPANS_TYPE = "array<struct<kind: string, start: long, end: long, fixed_form: boolean>>"


def forget_words() -> None:
    """Give back what a task remembers of its words, since its worker may go on to other work."""
    word_features.cache_clear()
    trained().known.clear()
    release_memory()


def _spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for part in text_slices(batch):
            yield pa.array(find_spans(part), SPANS)
    forget_words()


def find_personal_data(texts: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add column ``spans``: kind, start and end (code points, end exclusive) of all personal data in the whole text.

    ``fixed_form`` tells what patterns found from what the model added. Null and empty texts have no spans. Other
    columns stay; one named like ``spans`` is replaced.
    """
    return texts.withColumn(spans, F.arrow_udf(_spans, SPANS_TYPE)(F.col(text)))


def masked(text: str) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    out, done = [], 0
    for s in find_spans([text])[0]:
        if s["start"] >= done:
            out += [text[done : s["start"]], f"[{s['kind']}]"]
        done = max(done, s["end"])
    return "".join(out) + text[done:]


def _masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for part in text_slices(batch):
            yield pa.array([masked(t) for t in part], pa.string())
    forget_words()


def mask_personal_data(texts: DataFrame, text: str = "text") -> DataFrame:
    """Replace the personal data in ``text`` by the kind of each span; null texts stay null."""
    return texts.withColumn(text, F.when(F.col(text).isNotNull(), F.arrow_udf(_masked, "string")(F.col(text))))
