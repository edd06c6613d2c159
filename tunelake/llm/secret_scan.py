"""Secrets in texts: known forms, and strings that pass a battery of randomness tests.

Every long enough string gets an encoding (hex, base 32, letters and digits of one
case, base 62 or base 64) from its characters.  Three tests ask whether its symbols look
drawn at random: chi-squared for an even use of the alphabet, runs above and below
the middle, and correlation of neighbours.  Their combined p-value is even for random
strings and near 0 for words.  Every string that the tests do not reject is reported,
whatever else the corpus holds.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import accumulate
from math import erfc, exp, floor, lgamma, log, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.scratch import stored
from tunelake.llm.text_spans import SPANS, count_kind, of_kinds, span_text

KINDS = ["assign", "access", "hex"]
RANDOM = "random"
ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
LOWER_HEX = re.compile(r"[0-9a-f]{24,}")
# Below these lengths the tests cannot tell random strings from names and words.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}")
LETTERS_ONLY = re.compile(r"[a-z]{1,23}|[A-Z]{1,23}")
# Letters stand from common to rare, so that words crowd at one end of the alphabet
# and the tests see it; random strings are even in any order.
LOWER = "etaoinsrhldcumfpgwybvkxjqz"
UPPER = LOWER.upper()
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": UPPER + "234567",
    "lower_base32": LOWER + "234567",
    "upper": UPPER + string.digits,
    "lower": LOWER + string.digits,
    "letters": LOWER + UPPER[::-1],
    "base62": LOWER + string.digits + UPPER[::-1],
    "base64": LOWER + string.digits + "+/" + UPPER[::-1],
    "url_base64": LOWER + string.digits + "-_" + UPPER[::-1],
    "any": LOWER + string.digits + "+/-_" + UPPER[::-1],
}
REJECTED = 0.01  # the share of random strings that the tests may take for others
FALSE_DISCOVERIES = 0.01  # the expected share of ordinary strings among those reported as random

# Ordinary strings: which letters follow each other in words of names and paths, and how often
# letters of either case, digits and signs follow each other.
WORDS = """
the and for with from this that not are was have has will can all any new old first last next best time date year month
day week hour name names number count total index value values list table file files folder path data text word words
line lines page pages user users group groups order orders item items type types key keys test tests error errors
message request response server client service session account address string object method function class module
package library version update create delete remove insert select read write open close start stop begin end find
search match filter sort split join merge load save store cache buffer stream queue stack tree node graph edge point
image video audio music song artist album title report summary detail chapter section article book paper letter image
country city street house garden summer winter spring autumn people person family children school language science
history culture market product price company business project process system network internet computer software
memory thread handler manager factory builder provider context config configuration option parameter argument result
output input default internal external public private protected static final abstract interface implementation
connection transaction exception warning information application development environment management
archive download upload content source target include kernel driver device event action state status window button
und der die das nicht mit von ist auf eine werden schicht versicherung gesellschaft recht schutz wirtschaft zeitung
les des est une pour dans que qui avec sur nous vous plus tout leur cette monde entre encore toujours jour
los las una por con para como pero este esta todo mundo ciudad tiempo siempre donde cuando entonces
""".split()
CLASSES = {  # from the row's class to lower case, upper case, digit and sign; ^ is the start
    "^": (0.55, 0.30, 0.05, 0.10),
    "a": (0.89, 0.05, 0.01, 0.05),
    "A": (0.50, 0.42, 0.02, 0.06),
    "0": (0.06, 0.06, 0.58, 0.30),
    "-": (0.60, 0.20, 0.15, 0.05),
}


def infer_encoding(text: str) -> str | None:
    """The first alphabet that covers the string; None for numbers and for short strings of letters of one case."""
    if text.isdigit() or LETTERS_ONLY.fullmatch(text):
        return None
    return next((name for name, alphabet in ALPHABETS.items() if not text.strip(alphabet)
                 and all(c in alphabet for c in text)), None)


def chi_squared_tail(value: float, freedom: int) -> float:
    """Upper tail of the chi-squared distribution, by the series of the incomplete gamma function."""
    if value <= 0:
        return 1.0
    half, shape = value / 2, freedom / 2
    term = total = 1 / shape
    step = shape
    while term > total * 1e-12:
        step += 1
        term *= half / step
        total += term
    return min(1.0, max(0.0, 1 - total * exp(shape * log(half) - half - lgamma(shape))))


def randomness(text: str, encoding: str) -> float:
    """Combined p-value of the three tests, from near 0 (not random) to 1."""
    alphabet = ALPHABETS[encoding]
    symbols = np.array([alphabet.index(c) for c in text])
    n = len(symbols)
    groups = max(2, min(len(alphabet), n // 5))
    counts = np.bincount(symbols * groups // len(alphabet), minlength=groups)
    widths = np.bincount(np.arange(len(alphabet)) * groups // len(alphabet), minlength=groups)
    expected = n * widths / len(alphabet)
    even = chi_squared_tail(float(((counts - expected) ** 2 / expected).sum()), groups - 1)

    high = symbols >= len(alphabet) // 2
    above = int(high.sum())
    below = n - above
    runs = 1 + int((high[1:] != high[:-1]).sum())
    mean = 2 * above * below / n + 1
    spread = (mean - 1) * (mean - 2) / (n - 1)
    order = erfc(abs(runs - mean) / sqrt(2 * spread)) if spread > 0 else 0.0

    centred = symbols - symbols.mean()
    power = float(centred @ centred)
    serial = erfc(abs(float(centred[1:] @ centred[:-1]) / power + 1 / n) * sqrt(n / 2)) if power else 0.0
    # Fisher's method: minus twice the sum of logarithms is chi-squared with two degrees a test
    return chi_squared_tail(-2 * sum(log(max(p, 1e-300)) for p in (even, order, serial)), 6)


def _character_class(character: str) -> str:
    return "a" if character.islower() else "A" if character.isupper() else "0" if character.isdigit() else "-"


@lru_cache(maxsize=1)
def _ordinary_bits() -> dict[tuple[str, str], float]:
    """Bits that an ordinary string spends on a character after another; the start is ^."""
    pairs = Counter(pair for word in WORDS for pair in zip(f"^{word}", word))
    before = Counter(pair[0] for pair in pairs.elements())
    bits = {}
    for last in ["^", *ALPHABETS["any"]]:
        kind = "^" if last == "^" else _character_class(last)
        for character in ALPHABETS["any"]:
            following = _character_class(character)
            share = CLASSES[kind]["aA0-".index(following)]
            if following in "aA":
                # a capital after a small letter begins a word
                begins = not last.isalpha() or (kind, following) == ("a", "A")
                letter = "^" if begins else last.lower()
                share *= (pairs[letter, character.lower()] + 0.5) / (before[letter] + 13)
            else:
                share /= 10 if following == "0" else 4
            bits[last, character] = -log2(share)
    return bits


def evidence(text: str, encoding: str) -> int:
    """How many times likelier the string is as a random one than as an ordinary one, as a power of 2 rounded down.

    The random string may have any of the encodings, so that choosing one by the string adds no evidence.
    """
    bits = _ordinary_bits()
    ordinary = sum(bits[pair] for pair in zip(f"^{text}", text))
    return floor(ordinary - len(text) * log2(len(ALPHABETS[encoding])) - log2(len(ALPHABETS)))


def needed_evidence(tested: int, found: dict[int, int]) -> int | None:
    """The least evidence to report a string, given how many were tested and how many have each evidence.

    Among the strings reported, ordinary ones are expected to make up at most FALSE_DISCOVERIES.
    """
    needed, held = None, 0
    for power in sorted(found, reverse=True):
        held += found[power]
        if power >= log2(tested / (FALSE_DISCOVERIES * held)):
            needed = power
    return needed


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Assignments of six characters or more, access keys of 20 or more and lower-case hex of 24 or more."""
    found = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", *m.span()) for m in LOWER_HEX.finditer(text)]


def _free_strings(text: str, found: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, str, str | None]]:
    """(start, end, string, encoding) of the long strings that overlap no known span."""
    known = sorted((start, end) for _, start, end in found)
    furthest = list(accumulate((end for _, end in known), max))
    for match in CANDIDATE.finditer(text):
        # of the known spans that start before the candidate ends, one must reach into it
        before = bisect_left(known, (match.end(),))
        if not before or furthest[before - 1] <= match.start():
            yield *match.span(), match[0], infer_encoding(match[0])


def _examine(text: str) -> tuple[list[tuple[str, int, int, int | None]], list[tuple[int, int | None]]]:
    """Known spans and strings that pass the tests, by start, with the latter's evidence; and all strings tested.

    A tested string is given by its hash, with its evidence if it passed.
    """
    known = known_spans(text)
    found, tested = [(*span, None) for span in known], []
    for start, end, value, encoding in _free_strings(text, known):
        if encoding:
            power = evidence(value, encoding) if randomness(value, encoding) >= REJECTED else None
            tested.append((int.from_bytes(blake2b(value.encode(), digest_size=8).digest(), "big", signed=True), power))
            if power is not None:
                found.append((RANDOM, start, end, power))
    return sorted(found, key=lambda span: (span[1], [*KINDS, RANDOM].index(span[0]))), tested


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Known spans and strings that pass the tests and overlap none of them, by start.

    `find_secrets` reports those of them that stand the control of false discoveries.
    """
    return [span[:3] for span in _examine(text)[0]]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.int32())])
    test = pa.struct([("string", pa.int64()), ("evidence", pa.int32())])
    for batch in batches:
        examined = [_examine(text or "") for text in batch.column(1).to_pylist()]
        spans = [[dict(zip(("kind", "start", "end", "evidence"), s)) for s in found] for found, _ in examined]
        tested = [[dict(zip(("string", "evidence"), t)) for t in tests] for _, tests in examined]
        columns = [batch.column(0), pa.array(spans, pa.list_(span)), pa.array(tested, pa.list_(test))]
        yield pa.record_batch(columns, names=["doc_id", "spans", "tested"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in every whole text.

    Returns (doc_id, spans), one row per input row.  Spans are ordered by start and
    are of kind assign, access, hex or, for strings that only the tests found,
    random.  A null or empty text has none; repeated or null ids are kept as they are.

    The texts are scanned once; what was found is stored, since the evidence that a
    random string needs depends on all strings tested.
    """
    scanned = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _scan,
            "doc_id long, spans array<struct<kind:string, start:int, end:int, evidence:int>>, "
            "tested array<struct<string:long, evidence:int>>",
        ),
        "scanned-secrets",
    )
    tested = scanned.select(F.inline("tested")).distinct()
    # one row per power of 2: bounded by the length of the longest string
    counts = {r["evidence"]: r["n"] for r in tested.groupBy("evidence").agg(F.count(F.lit(1)).alias("n")).collect()}
    needed = needed_evidence(sum(counts.values()), {power: n for power, n in counts.items() if power is not None})
    reported = F.filter("spans", lambda s: s.evidence.isNull() | F.coalesce(s.evidence >= F.lit(needed), F.lit(False)))
    return scanned.select("doc_id", F.transform(reported, lambda s: F.struct(s.kind, s.start, s.end)).cast(SPANS).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document, by kind and place."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        *[count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(span_text(of_kinds(F.col("spans"), KINDS)).cast("binary"), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )
