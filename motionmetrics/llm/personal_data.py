"""Personal data in text: generous candidate patterns, judged by boosted trees.

Strict formats (e-mail and IP addresses, card and phone numbers that pass
their checks) are always found.  Looser patterns propose further, overlapping
spans.  Boosted trees score those from their format and context.  They learn
from all documents, where each strict match is also written in loose
forms, and as look-alikes such as dates, in its own context.  Spark counts how
often each different example occurs, and only these counts reach the driver,
since formats repeat however many documents there are.  A span is added
if its score reaches the threshold that gave the wanted precision on held-out
examples of its kind and no better span covers it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import small_batches
from ..sources.tables import read_table
from .boosting import BoostedTrees, precise_threshold

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.999
# One in so many examples is held out to find the thresholds.
HELD_OUT = 3
# Lengths and counts from this one on are alike, so that long unbroken texts add no further kinds of examples.
LARGE = 64
# Share of the examples of a kind that may score below a candidate of unknown truth before it is no counterexample.
DOUBT = 0.05
# Text around a match in which its other forms are looked for.
CONTEXT = 60
# Made-up matches and contexts, so that every kind has examples whatever the documents hold.
TYPICAL = ("jane.doe@mail.example.com", "sales@example.org", "info-desk@shop.example.net", "192.0.2.44", "198.51.100.7", "10.0.0.12",
           "4111 1111 1111 1111", "4012888888881881", "5555-5555-5555-4444", "+1 (202) 555-0143", "+44 20 7946 0958", "+1 303 555 0178")
CONTEXTS = ("{}", "Please write to {}.", "call {} today", "(host {}), port", "paid by card: {}, thanks", "it was {} again\nand")

SPANS = "array<struct<kind: string, start: int, end: int, strict: boolean, score: double>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                             ("strict", pa.bool_()), ("score", pa.float64())]))

STRICT = {
    # A number that fails from its first digit fails from its others too, so only first digits are tried.
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
LOOSE = {
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}(?: ?\. ?[0-9]{1,3}){3}(?![0-9.])"),
    "card": re.compile(r"(?<![0-9])[0-9](?:[\x20./-]?[0-9]){12,18}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9])(?:\+|00)?\(?[0-9](?:[\x20()./-]{0,2}[0-9]){7,14}(?![0-9])"),
}
HINTS = {
    "email": re.compile(r"mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|host|server|address", re.I),
    "card": re.compile(r"card|visa|credit|pay", re.I),
    "phone": re.compile(r"phone|call|tel|fax|mobile", re.I),
}
DIGIT = re.compile("[0-9]")
# E-mail addresses are looked for around their "@", as trying every letter before it takes too long in unbroken text:
# the sign, what follows it, and which characters besides letters and digits a name may hold.
STRICT_MAIL = (re.compile("@"), re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[A-Za-z0-9._%+-]"))
LOOSE_MAIL = (re.compile(r" ?(?:@|[(\[] ?at ?[)\]])", re.I),
              re.compile(r" ?[\w-]+(?: ?(?:\.(?! (?-i:[^a-z0-9]))|[(\[] ?dot ?[)\]]) ?[\w-]+)+", re.I), re.compile(r"[\w.%+-]"))


def luhn_valid(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def are_octets(parts: list[str]) -> bool:
    """Whether every number is at most 255."""
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in parts)


def passes(kind: str, found: str) -> bool:
    """The check that a strict match must pass."""
    if kind == "ip":
        return are_octets(found.split("."))
    digits = "".join(DIGIT.findall(found)) if kind in ("card", "phone") else ""
    return kind == "email" or (kind == "card" and 13 <= len(digits) <= 19 and luhn_valid(digits)) \
        or (kind == "phone" and 9 <= len(digits) <= 15)


def mail_spans(text: str, sign: re.Pattern, host: re.Pattern, in_name: re.Pattern) -> list[tuple[int, int]]:
    """Leftmost, non-overlapping addresses: from each sign to the left as far as the name goes, and the host to the right."""
    out, last = [], 0
    for at in sign.finditer(text):
        start = at.start()
        while start > last and in_name.match(text, start - 1):
            start -= 1
        if last <= start < at.start() and (end := host.match(text, at.end())):
            out.append((start, last := end.end()))
    return out


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Valid matches of each kind in order: leftmost, non-overlapping, without a second try after a failed one."""
    mails = [("email", *s) for s in mail_spans(text, *STRICT_MAIL)] if "@" in text else []
    return mails + [(k, m.start(), m.end()) for k in STRICT for m in STRICT[k].finditer(text) if passes(k, m[0])] if DIGIT.search(text) else mails


def loose_spans(text: str) -> list[tuple[str, int, int]]:
    """Candidates of each kind; those of different kinds may overlap."""
    mails = [("email", *s) for s in mail_spans(text, *LOOSE_MAIL)]
    return mails + [(k, m.start(), m.end()) for k in LOOSE for m in LOOSE[k].finditer(text)] if DIGIT.search(text) else mails


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of a candidate."""
    span, before, after = text[start:end], text[max(0, start - 30) : start], text[end : end + 10]
    digits = "".join(DIGIT.findall(span))
    groups = re.findall("[0-9]+", span)
    values = [
        KINDS.index(kind), len(span), len(digits), len(groups), len(groups[0]) if groups else 0,
        len(groups[-1]) if groups else 0, max(map(len, groups), default=0), len(set(digits)),
        luhn_valid(digits) if digits else 0, are_octets(groups), span.startswith("+"), span.count("("), span.count("."), span.count("-"),
        span.count(" "), span.count("@"), bool(HINTS[kind].search(before)), before[-1:].isalnum(), after[:1].isalnum(),
        before[-1:] in "\"'=:#", after[:1] in "\"'%",
    ]
    return [min(value, LARGE) for value in values]


class Places:
    """Stretches of a text that can be asked quickly whether a span overlaps any of them."""

    def __init__(self, spans: list[tuple[str, int, int]] = ()):
        ordered = sorted((s, e) for _, s, e in spans)
        self.starts = [s for s, _ in ordered]
        self.ends = list(accumulate((e for _, e in ordered), max))  # the furthest end so far

    def overlap(self, span: tuple[str, int, int]) -> bool:
        before = bisect_left(self.starts, span[2])
        return before > 0 and self.ends[before - 1] > span[1]

    def add(self, span: tuple[str, int, int]) -> None:
        """Add a span that overlaps none."""
        at = bisect_left(self.starts, span[1])
        self.starts.insert(at, span[1])
        self.ends.insert(at, span[2])


def loose_forms(kind: str, found: str) -> list[tuple[str, str]]:
    """Other ways to write a strict match, each with words that lead to it."""
    groups = re.findall("[0-9]+", found)
    digits = "".join(groups)
    if kind == "email":
        name, host = found.split("@")
        forms = [f"{name} (at) {host.replace('.', ' (dot) ')}", f"{name}[at]{host.replace('.', '[dot]')}", f"{name} (at) {host}", f"{name}(at){host}",
                 f"{name} @ {host}"]
    elif kind == "ip":
        forms = [" . ".join(groups), ". ".join(groups)]
    elif kind == "card":
        parts = re.findall("[0-9]{1,4}", digits)
        # The strict format takes a number right before a card for a part of it, and so finds neither.
        return [*(("", mark.join(parts)) for mark in "./"), *(("5550143 ", mark.join(parts)) for mark in ("", " ", "-"))]
    else:
        own = groups[1:] if len("".join(groups[1:])) >= 8 else groups
        forms = ["00" + found[1:]]
        if len(own) > 1:
            forms += [found[1:], *(mark.join(own) for mark in "-. "), "0" + " ".join(own)]
        if len(own) > 2:
            forms.append(f"({own[0]}) {'-'.join(own[1:])}")
        # Digits alone are a phone number only where words say so.
        return [*(("", f) for f in forms), ("phone ", "".join(own)), ("call ", "".join(own))]
    return [("", f) for f in forms]


def look_alikes(kind: str, found: str, before: str) -> list[str]:
    """Texts that are no personal data but fit a loose pattern, made from a strict match and the text before it."""
    groups = re.findall("[0-9]+", found)
    digits = "".join(groups)
    n = int(digits[-6:] or 0)
    if kind == "email":
        return [f"{found.split('@')[0]} @ {n % 90}.{n % 89 + 10}", f"{n % 50} @ {n % 9}.50"]
    if kind == "ip":
        more = [str(int(g[-3:]) + 256) for g in groups]
        return [".".join(more), " . ".join(more), ". ".join(map(str, range(n % 5 + 1, n % 5 + 5)))]
    if kind == "card":
        wrong = digits[:-1] + str((int(digits[-1]) + 1 + n % 9) % 10)
        return [wrong, f"c{n % 9}e{digits}b", *(mark.join(re.findall("[0-9]{1,4}", wrong)) for mark in "./ ")]
    year, month, day = 1950 + n % 90, n % 12 + 1, n % 28 + 1
    return [f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{month:02}/{day:02}/{year} {n % 24:02}", f"{year}-{month:02}-{day:02} {n % 24:02}",
            f"{year}-{year + n % 9}", f"{n % 90 + 10}.{n % 900 + 100}.{n % 800 + 100}", f"{n % 9}.{digits}",
            f"a{n % 9}f{digits}d{n % 7}", *([] if HINTS[kind].search(before) else [digits[-10:]])]


def examples(text: str) -> list[list[float]]:
    """Features of a text's candidates and of its strict matches in other forms.

    The last value is 1 for personal data of the candidate's kind, 0 for
    none, and -1 where no strict match tells.
    """
    strict = strict_spans(text)
    out, found = [], Places(strict)
    by_kind = {k: Places([s for s in strict if s[0] == k]) for k in KINDS}
    for c in loose_spans(text):
        out.append([*map(float, features(text, *c)), 1.0 if by_kind[c[0]].overlap(c) else 0.0 if found.overlap(c) else -1.0])
    for kind, start, end in strict:
        before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
        forms = [(*form, True) for form in loose_forms(kind, text[start:end])]
        for lead, form, real in forms + [("", form, False) for form in look_alikes(kind, text[start:end], before)]:
            written, first = before + lead + form + after, len(before + lead)
            place, clear = (kind, first, first + len(form)), Places(strict_spans(written))
            for c in loose_spans(written):
                if Places([place]).overlap(c) and not clear.overlap(c):
                    whole = c[0] == kind and c[1] <= place[1] and place[2] <= c[2]
                    out.append([*map(float, features(written, *c)), float(real and whole)])
    return out


def typical_examples() -> list[list[float]]:
    """What the made-up matches give in each context."""
    return [row for context in CONTEXTS for match in TYPICAL for row in examples(context.format(match))]


def training_rows(docs: DataFrame) -> Column:
    """Per text the examples that it gives."""

    @F.arrow_udf("array<array<double>>")
    def rows(texts: pa.Array) -> pa.Array:
        return pa.array([examples(value.as_py() or "") for value in texts], pa.list_(pa.list_(pa.float64())))

    return rows(docs["text"])


def counted_examples(docs: DataFrame) -> DataFrame:
    """Every different example in ``docs`` (columns doc_id and text), whether it is held out, and how often it occurs."""
    found = docs.select("doc_id", F.posexplode(training_rows(docs)).alias("i", "example"))
    held = F.pmod(F.xxhash64("doc_id", "i"), F.lit(HELD_OUT)) == 0
    return found.groupBy("example", held.alias("held")).agg(F.count("*").alias("times"))


def counterexamples(x: np.ndarray, y: np.ndarray, held: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Which candidates of unknown truth (-1) are surely no personal data, as they score below nearly all examples of their kind.

    The others may be personal data that no strict format covers, and would
    teach the trees to pass it over.
    """
    score = np.empty(len(y))
    for part in (held, ~held):
        score[part] = BoostedTrees().fit(x[~part], (y[~part] == 1).astype(float), times[~part]).predict(x[part])
    sure = np.zeros(len(y), bool)
    for kind in range(len(KINDS)):
        own = x[:, 0] == kind
        real = own & (y == 1)
        sure |= own & (y == -1) & (score < np.quantile(score[real], DOUBT, weights=times[real], method="inverted_cdf"))
    return sure


def fit_judge(docs: DataFrame, precision: float = PRECISION) -> tuple[BoostedTrees, dict[str, float]]:
    """Trees and each kind's threshold from all documents, the same at every call."""
    made_up = [(row, i % HELD_OUT == 0, 1) for i, row in enumerate(typical_examples())]
    with small_batches(docs.sparkSession):
        counted = counted_examples(docs).collect()
    return fit_examples(made_up + sorted(map(tuple, counted)), precision)


def fit_examples(rows: list[tuple[list[float], bool, int]], precision: float = PRECISION) -> tuple[BoostedTrees, dict[str, float]]:
    """Trees and each kind's threshold from examples, whether each is held out to find the thresholds, and how often it occurs."""
    table, held, times = (np.array(column, kind) for column, kind in zip(zip(*rows), (float, bool, float)))
    x, y = table[:, :-1], table[:, -1]
    known = (y >= 0) | counterexamples(x, y, held, times)
    x, y, held, times = x[known], (y[known] == 1).astype(float), held[known], times[known]
    trial = BoostedTrees().fit(x[~held], y[~held], times[~held])
    score, truth, kind, seen = trial.predict(x[held]), y[held], x[held, 0], times[held]
    return BoostedTrees().fit(x, y, times), {
        k: precise_threshold(score[kind == i], truth[kind == i], precision, seen[kind == i]) for i, k in enumerate(KINDS)}


def judged_spans(text: str, judge: BoostedTrees, thresholds: dict[str, float]) -> list[tuple[str, int, int, bool, float]]:
    """Strict spans and the accepted others, by kind and start."""
    strict = strict_spans(text)
    taken = Places(strict)
    extra = [c for c in loose_spans(text) if thresholds[c[0]] <= 1 and not taken.overlap(c)]
    out = [(*s, True, 1.0) for s in strict]
    if extra:
        scores = judge.predict(np.array([features(text, *c) for c in extra], float))
        taken = Places()
        for score, c in sorted(zip(scores.tolist(), extra), key=lambda x: (-x[0], x[1][1], -x[1][2], x[1][0])):
            if score >= thresholds[c[0]] and not taken.overlap(c):
                taken.add(c)
                out.append((*c, False, score))
    return sorted(out, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data(text: Column, judge: BoostedTrees, thresholds: dict[str, float]) -> Column:
    """Spans of personal data in a text column, in code points, end exclusive; null and empty texts have none."""

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        found = partial(judged_spans, judge=judge, thresholds=thresholds)
        names = ("kind", "start", "end", "strict", "score")
        return pa.array([[dict(zip(names, s)) for s in found(value.as_py() or "")] for value in texts], _SPANS)

    return spans(text)


def redacted(text: Column, judge: BoostedTrees, thresholds: dict[str, float]) -> Column:
    """The text with every span of personal data replaced by its kind in brackets; null stays null."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            text = value.as_py()
            parts, end = [], len(text or "")
            for kind, start, stop, *_ in sorted(judged_spans(text or "", judge, thresholds), key=lambda s: (-s[1], -s[2])):
                if start < end:  # spans of different kinds may overlap; their union is replaced
                    parts += [text[min(stop, end) : end], f"[{kind}]"]
                    end = start
            out.append(text and text[:end] + "".join(reversed(parts)))
        return pa.array(out, pa.string())

    return clean(text)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (columns doc_id and text) the number of strict spans by kind, their digest, and all spans."""
    found = docs.select("doc_id", personal_data(F.col("text"), *fit_judge(docs)).alias("found"))
    strict = F.filter("found", lambda s: s["strict"])
    number = [F.size(F.filter(strict, _of_kind(k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *number, F.sha2(_written(strict), 256).alias("base_sha256"), _written(F.col("found")).alias("spans"))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the personal data in every document, to redact it before training."""
    return personal_data_report(read_table(spark, data_dir, "documents"))
