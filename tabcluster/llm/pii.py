"""Personal data in texts: exact patterns, and a linear-chain conditional random field for what they miss.

The patterns find e-mail addresses, IPv4 addresses, card numbers and international phone numbers. The random
field tags the words around digits and ``@`` signs by their shapes, so it also finds written forms that no
pattern lists, such as phone numbers without a country code or ``name @ host``. Its spans are added where no
pattern matched; they never replace one.

The field works on stretches: words with a digit or ``@``, up to REACH plain words between them, and as many on
either side. Plain words outside a stretch are never part of personal data of these kinds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
REACH = 3
FIT_ROWS = 5000
"""The labelled table may have at most this many rows."""

Span = tuple[str, int, int]

_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind and the possessive runs skip starts inside a run of digits, which cannot match either.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """True when the check digit of a card number fits."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free = 0  # characters before this belong to an earlier match
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            yield "email", start, host.end()
            free = host.end()
        else:
            free = max(free, at)
        at = text.find("@", max(at + 1, free))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Matches of the four patterns, leftmost and non-overlapping for each kind, in code points."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(int(p[-20:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


_WORD = re.compile(r"\S+")
_MARK = re.compile(r"[0-9@]+")
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\S")


def stretches(text: str) -> list[tuple[int, int]]:
    """Character ranges the field looks at."""
    out: list[tuple[int, int]] = []
    at = 0
    while mark := _MARK.search(text, at):
        start, end = mark.span()
        for _ in range(REACH + 1):
            while start > 0 and text[start - 1].isspace():
                start -= 1
            while start > 0 and not text[start - 1].isspace():
                start -= 1
        ahead = end
        while ahead < len(text) and not text[ahead].isspace():
            ahead += 1
        at = ahead
        for _ in range(REACH):
            word = _WORD.search(text, ahead)
            if not word:
                break
            ahead = word.end()
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], ahead))
        else:
            out.append((start, ahead))
    return out


FEATURES = 1 << 12
TAGS = ("O", *(f"{p}-{k}" for k in KINDS for p in "BI"))


def _shape(token: str) -> int:
    """A small number for a token's shape: digits by count, signs and short words as themselves, other words by case."""
    if token[0] in "0123456789":
        return min(len(token), 20)
    if len(token) == 1 and not token.isalnum():
        return 32 + ord(token) % 900
    if token.lower() in ("at", "dot", "tel", "call", "phone", "card", "mail", "email", "com", "org", "net", "fax", "mobile", "version", "page"):
        return 1000 + sum(map(ord, token.lower())) % 3000
    return 25 + token[0].isupper() + 2 * token.isupper()


def features(tokens: list[str]) -> np.ndarray:
    """Feature numbers of every token: shapes of the tokens around it, alone and in pairs."""
    shape = np.array([0, 0, 0, *map(_shape, tokens), 0, 0, 0], np.int64)
    n = len(tokens)
    near = [shape[3 + o : 3 + o + n] for o in range(-3, 4)]
    columns = [s * 7 + o for o, s in enumerate(near)]
    columns += [(near[i] * 4099 + near[i + 1]) * 6 + i + 50_000_000 for i in range(6)]
    columns += [((near[i] * 4099 + near[i + 1]) * 4099 + near[i + 2]) * 3 + i + 900_000_000 for i in range(1, 4)]
    return np.stack(columns, axis=1) * 2_654_435_761 % 4_294_967_291 % FEATURES


@dataclass
class Field:
    """Weights of features by tag, and of each tag following another."""

    emit: np.ndarray
    step: np.ndarray

    def decode(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The best tags of each sequence by Viterbi, sequences of like length side by side."""
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(sequences)
        order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
        at = 0
        while at < len(order):
            to = at + 1
            while to < len(order) and (to + 1 - at) * len(sequences[order[to]]) <= 200_000:
                to += 1
            self._viterbi([sequences[i] for i in order[at:to]], order[at:to], out)
            at = to
        return out

    def _viterbi(self, sequences: list[np.ndarray], places: list[int], out: list[np.ndarray]) -> None:
        lengths = np.array([len(s) for s in sequences])
        longest, rows = int(lengths.max()), np.arange(len(sequences))
        best = np.zeros((len(sequences), len(TAGS)))
        came = np.zeros((longest, len(sequences), len(TAGS)), np.int8)
        scores = np.zeros((longest, len(sequences), len(TAGS)))
        for j, s in enumerate(sequences):
            scores[: len(s), j] = self.emit[s].sum(axis=1)
        for i in range(longest):
            through = best[:, :, None] + (self.step if i else START)[None]
            came[i] = through.argmax(axis=1)
            best = np.where((i < lengths)[:, None], through.max(axis=1) + scores[i], best)
        tags = np.zeros((longest, len(sequences)), np.int64)
        tag = best.argmax(axis=1)
        for i in range(longest - 1, -1, -1):
            live = i < lengths
            tags[i] = tag
            tag = np.where(live & (i > 0), came[i, rows, tag], tag)
        for j, place in enumerate(places):
            out[place] = tags[: lengths[j], j]


def _allowed() -> tuple[np.ndarray, np.ndarray]:
    """-1e4 where a tag may not follow another (or begin): a kind's inside tag follows only its own tags."""
    step = np.zeros((len(TAGS), len(TAGS)))
    for b, tag in enumerate(TAGS):
        if tag[0] == "I":
            step[:, b] = -1e4
            step[b - 1 : b + 1, b] = 0
    start = np.zeros_like(step)
    start[:, [i for i, t in enumerate(TAGS) if t[0] == "I"]] = -1e4
    return step, start


STEP, START = _allowed()


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train(examples: list[tuple[np.ndarray, np.ndarray]], rounds: int = 120, rate: float = 0.15, decay: float = 1e-3) -> Field:
    """Fits the weights to (features, tags) examples by gradient ascent on their conditional likelihood."""
    emit, step = np.zeros((FEATURES, len(TAGS))), np.zeros_like(STEP)
    if not examples:
        return Field(emit, STEP)
    longest = max(len(t) for _, t in examples)
    count, width = len(examples), examples[0][0].shape[1]
    given, gold, live = np.zeros((longest, count, width), np.int64), np.zeros((longest, count), np.int64), np.zeros((longest, count), bool)
    for j, (f, t) in enumerate(examples):
        given[: len(t), j], gold[: len(t), j], live[: len(t), j] = f, t, True
    seen = [np.zeros_like(emit), np.zeros_like(step)]
    for _ in range(rounds):
        scores, move = emit[given].sum(axis=2), STEP + step
        ahead = [scores[0] + START[0]]
        for i in range(1, longest):
            new = _log_sum(ahead[-1][:, :, None] + move, 1) + scores[i]
            ahead.append(np.where(live[i][:, None], new, ahead[-1]))
        total = _log_sum(ahead[-1], 1)
        back = np.zeros((count, len(TAGS)))
        up, over = np.zeros_like(emit), np.zeros_like(step)
        for i in range(longest - 1, -1, -1):
            rows = np.flatnonzero(live[i])
            share = np.exp(ahead[i][rows] + back[rows] - total[rows, None])
            error = -share
            error[np.arange(len(rows)), gold[i, rows]] += 1
            np.add.at(up, given[i, rows], error[:, None, :])
            if i:
                onward = move + (scores[i] + back)[:, None, :]
                pair = np.exp(ahead[i - 1][rows][:, :, None] + onward[rows] - total[rows, None, None])
                over -= pair.sum(axis=0)
                np.add.at(over, (gold[i - 1, rows], gold[i, rows]), 1)
                back = np.where(live[i][:, None], _log_sum(onward, 2), back)
        for weight, slope, size in ((emit, up, seen[0]), (step, over, seen[1])):
            slope = slope - decay * count * weight
            size += slope**2
            weight += rate * slope / np.sqrt(size + 1e-8)
    return Field(emit, STEP + step)


def tagged(text: str, spans: list[Span]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Training examples of a text whose personal data is marked by ``spans``."""
    for a, b in stretches(text):
        tokens = list(_TOKEN.finditer(text, a, b))
        tags = np.zeros(len(tokens), np.int64)
        for kind, start, end in spans:
            inside = [i for i, t in enumerate(tokens) if start <= t.start() < end]
            tags[inside] = TAGS.index(f"I-{kind}")
            tags[inside[:1]] = TAGS.index(f"B-{kind}")
        yield features([t[0] for t in tokens]), tags


def fit(labelled: DataFrame) -> Field:
    """Learns from a small table with ``text`` and ``spans`` (array of kind, start, end in code points)."""
    rows = labelled.select("text", "spans").limit(FIT_ROWS + 1).collect()
    if len(rows) > FIT_ROWS:
        raise ValueError(f"the labelled table has more than {FIT_ROWS} rows")
    return train([x for r in rows if r.text for x in tagged(r.text, [tuple(s) for s in r.spans or []])])


def labelled_examples(spark: SparkSession) -> DataFrame:
    """A small labelled table, made up for training: written forms of personal data, and look-alikes."""
    # All persons, hosts and numbers are invented.
    forms = {
        "phone": ["(706) 555-3138", "706-555-3138", "555-0142", "0171 555 0199", "706.555.3138", "+1 (415) 555-0100", "+49 30 5550123"],
        "email": ["mia.berg@mail.example.com", "jo @ example.org", "k.lind @ example.net", "ana@example.com"],
        "ip": ["192.0.2.17", "198.51.100.23", "203.0.113.250"],
        "card": ["4111 1111 1111 1111", "5500-0000-0000-0004", "4111111111111111"],
    }
    plain = ["2.0", "10", "2024-05-17", "17.05.2024", "12:30", "1,250.00", "3 4", "4f9c2e71ab", "9785380592391140", "1.2.3", "100%", "$19.99", "§ 12", "2019 to 2021", "1 000 000", "page 3", "4.0", "@home", "a1b2c3", "12345", "48213377"]
    frames = [("", ""), ("the word ", " is here"), ("and then ", ", or so it was"), ("Ask for ", ". The next one"), ("of it was\n", "\nThen the"), ("call ", " today please"), ("aa bb | ", " | cc dd")]
    rows = [(f"{a}{x}{b}", [(kind, len(a), len(a) + len(x))]) for kind, all_forms in forms.items() for x in all_forms for a, b in frames]
    rows += [(f"{a}{x}{b}", []) for x in plain for a, b in frames]
    return spark.createDataFrame(rows, "text string, spans array<struct<kind:string,start:int,end:int>>")


def _valid(kind: str, text: str) -> bool:
    digits = _digits(text)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 7 <= len(digits) <= 15 and not digits == text
    return kind == "email" and len(text) > 5


def field_spans(texts: list[str], known: list[list[Span]], field: Field) -> list[list[Span]]:
    """Spans that the field finds beside the ``known`` ones of each text."""
    places, tokens = [], []
    for i, text in enumerate(texts):
        for a, b in stretches(text):
            places.append(i)
            tokens.append(list(_TOKEN.finditer(text, a, b)))
    tags = field.decode([features([t[0] for t in ts]) for ts in tokens])
    out: list[list[Span]] = [[] for _ in texts]
    for i, ts, best in zip(places, tokens, tags, strict=True):
        first = np.flatnonzero(best % 2 == 1)
        for j in first.tolist():
            end = j + 1
            while end < len(ts) and best[end] == best[j] + 1:
                end += 1
            kind, a, b = KINDS[(best[j] - 1) // 2], ts[j].start(), ts[end - 1].end()
            if _valid(kind, texts[i][a:b]) and not any(s < b and a < e for _, s, e in known[i]):
                out[i].append((kind, a, b))
    return out


SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
)
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find(df: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """Adds ``base_spans`` (pattern matches) and ``spans`` (those and the field's), each ordered by kind, then start.

    Positions are code points of the whole text, the end exclusive. NULL texts have no spans. Existing columns of
    these names are replaced.
    """
    df = df.drop("base_spans", "spans")
    shared = df.sparkSession.sparkContext.broadcast(field)

    def listed(spans: list[Span]) -> list[dict]:
        return [{"kind": k, "start": a, "end": b} for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x or "" for x in batch.column(text).to_pylist()]
            base = [pattern_spans(t) for t in texts]
            more = field_spans(texts, base, shared.value)
            columns = [
                pa.array([listed(b) for b in base], _ARROW_SPANS),
                pa.array([listed(b + m) for b, m in zip(base, more, strict=True)], _ARROW_SPANS),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "base_spans", "spans"])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField("base_spans", SPANS), T.StructField("spans", SPANS)]))


def as_text(spans: str) -> F.Column:
    """``kind:start:end`` of every span in a column, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
