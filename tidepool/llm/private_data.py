"""Find personal data with patterns and a semi-Markov conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers of the usual forms. The field then looks
at the places where digits or an @ gather. It scores whole candidate spans (their digits, groups, checksum),
not single characters, and dynamic programming picks spans and kinds together, none longer than a bound. It is
fitted to what the patterns find in the same corpus, and adds spans of like make that no pattern covers.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.arrays import stretches, text_bytes
from tidepool.llm.columns import add_text_columns
from tidepool.llm.statistics import CONTINUES, DIGITS, LETTERS, among

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {"email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
            "card": re.compile(r"[0-9]([\x20-]?[0-9])+"), "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")}
#: A first run and what must follow it. Where that fails, it fails from any later character of the run as well.
STEPS = {"email": (re.compile(r"[A-Za-z0-9._%+-]+"), re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")), "ip": (re.compile(r"[0-9]+"), re.compile(r"(\.[0-9]+){3}"))}
#: The bytes that each pattern can match, one that it needs, and how many digits.
RUNS = {"email": (LETTERS | DIGITS | among("._%+-@"), "@", 0), "ip": (DIGITS | among("."), ".", 4), "card": (DIGITS | among(" -"), "", 14), "phone": (DIGITS | among("+ ().-"), "+", 10)}
#: Places that the field looks at: around an @, and runs of digits with what may part them.
PLACES = (RUNS["email"], (DIGITS | among("+ ().-"), "", 7))
PARTS = re.compile(r"[A-Za-z]+|[0-9]+|.", re.S)
#: A span has at most so many parts: runs of letters, runs of digits, other characters.
MOST_PARTS = 16
#: Distinct places that the weights are fitted on, and the most parts of one.
FIT_PLACES, FIT_PARTS = 4000, 40
#: A span is added if it makes its place likelier by this factor's logarithm.
MARGIN = 2.0


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def accepts(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in (part.lstrip("0") for part in text.split(".")))
    digits = re.sub("[^0-9]", "", text)
    return {"email": True, "card": 14 <= len(digits) <= 19 and passes_luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def matches(kind: str, text: str) -> list[tuple[int, int]]:
    """Leftmost matches that don't overlap; one that fails its check is not tried again elsewhere."""
    if kind not in STEPS:
        return [m.span() for m in PATTERNS[kind].finditer(text) if accepts(kind, m[0])]
    (run, rest), found, at = STEPS[kind], [], 0
    while first := run.search(text, at):
        last = rest.match(text, first.end())
        at = (last or first).end()
        if last and accepts(kind, text[first.start() : at]):
            found.append((first.start(), at))
    return found


def runs(data: np.ndarray, bounds: np.ndarray, allowed: np.ndarray, needed: str, digits: int) -> tuple[np.ndarray, np.ndarray]:
    """Longest runs of allowed bytes that have the needed one and so many digits. A match lies within one."""
    start, end = stretches(allowed[data], bounds)
    keep = end - start >= max(digits, 1)
    if digits:
        start, end = start[keep], end[keep]
        total = np.concatenate([[0], np.cumsum(DIGITS[data], dtype=np.int64)])
        keep = total[end] - total[start] >= digits
    if needed:
        found = np.flatnonzero(data == ord(needed))
        keep &= np.searchsorted(found, end) > np.searchsorted(found, start)
    return start[keep], end[keep]


def span_features(text: str) -> list[float]:
    digits = re.sub("[^0-9]", "", text)
    groups, n = re.findall("[0-9]+", text), len(digits)
    quad = re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", text) is not None
    plain = re.fullmatch(r"[0-9]+([ -][0-9]+)*", text) is not None
    dial = re.fullmatch(r"\+?[0-9(][0-9 ().-]*[0-9]", text) is not None
    name, _, host = text.partition("@")
    return [1, bool(name and re.fullmatch(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", host)), "@" in text, quad, quad and accepts("ip", text),
            plain and 14 <= n <= 19, plain and 14 <= n <= 19 and passes_luhn(digits), dial and 10 <= n <= 15, text[0] == "+", dial and len(groups) > 2 and not quad,
            n < 7, text[0] in " .-)" or text[-1] in " .-(+@"]


FEATURES = 12


class Place:
    """A text's parts, and the features of each span of up to MOST_PARTS of them that may be personal data."""

    def __init__(self, text: str):
        self.cuts = [0, *(m.end() for m in PARTS.finditer(text))]
        n = len(self.cuts) - 1
        self.spans = [(i, j) for i in range(n) for j in range(i + 1, min(n, i + MOST_PARTS) + 1)
                      if text[self.cuts[i]] not in " .-)" and (text[self.cuts[j] - 1].isalnum()) and (self.cuts[j] - self.cuts[i] >= 6)]
        self.features = np.array([span_features(text[self.cuts[i] : self.cuts[j]]) for i, j in self.spans], float).reshape(-1, FEATURES)
        self.parts = n


class SpanField:
    """Weights of a span's features for each kind. Parts outside spans score 0."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def expected(self, place: Place) -> np.ndarray:
        """The probability of each span and kind, summed over all ways to cut the place."""
        score = place.features @ self.weights.T
        either = np.logaddexp.reduce(score, axis=1)
        ahead, back = np.full(place.parts + 1, -np.inf), np.full(place.parts + 1, -np.inf)
        ahead[0] = back[-1] = 0
        by_end: list[list[int]] = [[] for _ in range(place.parts + 1)]
        by_start: list[list[int]] = [[] for _ in range(place.parts + 1)]
        for k, (i, j) in enumerate(place.spans):
            by_end[j].append(k)
            by_start[i].append(k)
        for j in range(1, place.parts + 1):
            ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[place.spans[k][0]] + either[k] for k in by_end[j])])
        for i in range(place.parts - 1, -1, -1):
            back[i] = np.logaddexp.reduce([back[i + 1], *(back[place.spans[k][1]] + either[k] for k in by_start[i])])
        start, end = np.array(place.spans, int).reshape(-1, 2).T
        return np.exp(score + (ahead[start] + back[end] - ahead[-1])[:, None])

    @classmethod
    def fit(cls, places: Counter[str], steps: int = 60, rate: float = 0.3) -> SpanField:
        """Maximum likelihood of what the patterns find in these places, by gradient ascent (Adam)."""
        seen: Counter[tuple] = Counter()
        known = {}
        for text, times in places.items():
            place = Place(text)
            gold = {(a, b): k for k, kind in reversed(list(enumerate(KINDS))) for a, b in matches(kind, text)}
            labels = tuple(gold.get((place.cuts[i], place.cuts[j]), -1) for i, j in place.spans)
            if place.parts <= FIT_PARTS and place.spans and sum(k >= 0 for k in labels) == len(gold):
                alike = (place.parts, tuple(place.spans), place.features.tobytes(), labels)
                seen[alike] += times
                known[alike] = place
        field, state = cls(np.zeros((len(KINDS), FEATURES)) - np.eye(1, FEATURES) * 3), np.zeros((2, len(KINDS), FEATURES))
        total = max(1, sum(np.sqrt(n) for n in seen.values()))
        for step in range(1, steps + 1):
            gradient = -1e-3 * field.weights
            for alike, n in seen.items():
                labels = np.array(alike[-1])
                gradient = gradient + np.sqrt(n) / total * ((labels[:, None] == np.arange(len(KINDS))) - field.expected(known[alike])).T @ known[alike].features
            state[0] = 0.9 * state[0] + 0.1 * gradient
            state[1] = 0.99 * state[1] + 0.01 * gradient**2
            field = cls(field.weights + rate * state[0] / (1 - 0.9**step) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-6))
        return field

    def best(self, text: str) -> list[tuple[str, int, int]]:
        """The best choice of spans that don't overlap, with their kinds."""
        place = Place(text)
        score = place.features @ self.weights.T - MARGIN
        best, came = np.zeros(place.parts + 1), [None] * (place.parts + 1)
        by_end: dict[int, list[int]] = {}
        for k, (_, j) in enumerate(place.spans):
            by_end.setdefault(j, []).append(k)
        for j in range(1, place.parts + 1):
            best[j] = best[j - 1]
            for k in by_end.get(j, ()):
                value = best[place.spans[k][0]] + score[k].max()
                if value > best[j]:
                    best[j], came[j] = value, k
        found, j = [], place.parts
        while j:
            if came[j] is None:
                j -= 1
            else:
                i = place.spans[came[j]][0]
                found.append((KINDS[score[came[j]].argmax()], place.cuts[i], place.cuts[j]))
                j = i
        return found


def find_places(text: pa.Array) -> dict[str, list]:
    data, bounds = text_bytes(text)
    found: list[list[str]] = [[] for _ in range(len(text))]
    for rule in PLACES:
        for a, b in zip(*runs(data, bounds, *rule)):
            found[np.searchsorted(bounds, a, "right") - 1].append(data[a:b].tobytes().decode())
    return {"places": found}


def fit_span_field(docs: DataFrame, text_col: str = "text", places: int = FIT_PLACES) -> SpanField:
    """Fit on a bounded number of places in the corpus, chosen by a hash."""
    found = add_text_columns(docs, text_col, find_places, {"places": "array<string>"}, keep=[]).select(F.explode("places").alias("place"))
    rows = found.where(F.length("place") < 200).groupBy("place").count().orderBy(F.xxhash64("place")).limit(places).collect()
    return SpanField.fit(Counter({r.place.strip(): r["count"] for r in rows}))


def find_spans(text: pa.Array, field: SpanField) -> tuple[list[list[tuple[int, int, int]]], list[list[tuple[int, int, int]]]]:
    """(start, kind, end) of each text in code points: what the patterns find, and that with what the field adds."""
    data, bounds = text_bytes(text)
    base: list[list[tuple[int, int, int]]] = [[] for _ in range(len(text))]
    more: list[list[tuple[int, int, int]]] = [[] for _ in range(len(text))]
    for number, kind in enumerate(KINDS):
        start, end = runs(data, bounds, *RUNS[kind])
        for a, b, i in zip(start.tolist(), end.tolist(), (np.searchsorted(bounds, start, "right") - 1).tolist()):
            base[i] += [(a + x, number, a + y) for x, y in matches(kind, data[a:b].tobytes().decode())]
    for rule in PLACES:
        start, end = runs(data, bounds, *rule)
        for a, b, i in zip(start.tolist(), end.tolist(), (np.searchsorted(bounds, start, "right") - 1).tolist()):
            for kind, x, y in field.best(data[a:b].tobytes().decode()):
                if all(a + y <= s or e <= a + x for s, _, e in base[i] + more[i]):
                    more[i].append((a + x, KINDS.index(kind), a + y))
    points = np.concatenate([[0], np.cumsum(~CONTINUES[data], dtype=np.int64)])
    def in_points(spans, i):
        return sorted((int(points[a] - points[bounds[i]]), k, int(points[b] - points[bounds[i]])) for a, k, b in spans)
    return [in_points(x, i) for i, x in enumerate(base)], [in_points(x + y, i) for i, (x, y) in enumerate(zip(base, more))]


def as_text(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def find_private_data(docs: DataFrame, field: SpanField, text_col: str = "text", keep=None) -> DataFrame:
    """Append counts and places of personal data, as `kind:start:end` in code points, by start and then kind.

    Counts and `base` are of what the patterns find; `spans` has what the field adds too, which never overlaps it.
    A null text is empty. New columns replace input columns with their names.
    """
    def find(text):
        base, spans = find_spans(text, field)
        return {f"n_{kind}": [sum(x[1] == k for x in found) for found in base] for k, kind in enumerate(KINDS)} | {
            "base": [as_text(x) for x in base], "spans": [as_text(x) for x in spans]}

    return add_text_columns(docs, text_col, find, {**{f"n_{kind}": "long" for kind in KINDS}, "base": "string", "spans": "string"}, keep)


def mask_private_data(docs: DataFrame, field: SpanField, text_col: str = "text") -> DataFrame:
    """The documents with each found span replaced by its kind in brackets. A null text stays null."""
    def mask(text):
        made = []
        for whole, spans in zip(text.to_pylist(), find_spans(text, field)[1]):
            end, parts = 0, []
            for a, k, b in spans:
                if b > end:
                    parts += [whole[end : max(a, end)], f"[{KINDS[k]}]"]
                    end = b
            made.append(None if whole is None else "".join([*parts, whole[end:]]))
        return {text_col: made}

    return add_text_columns(docs, text_col, mask, {text_col: "string"}).select(*docs.columns)


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much personal data it has, and where."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_private_data(docs, fit_span_field(docs), keep=["doc_id"])
    return found.select("doc_id", *(f"n_{kind}" for kind in KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")
