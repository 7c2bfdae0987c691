"""Personal data in texts: patterns propose spans, checksums confirm them and the
words just before a span raise the score of the doubtful ones.

Four kinds are found by pattern and check alone: e-mail addresses, IPv4 addresses,
payment cards of 16 to 19 digits, and phone numbers with a leading ``+``. Three more
need stronger evidence: IBANs (mod-97), cards of 13 to 15 digits and phone numbers
without a country prefix (both only beside a word that announces them).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("iban", "short_card", "local_phone")

#: Characters of the part of an address before the at sign.
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: Characters of an IBAN by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

CARD_WORDS = re.compile(r"card|visa|amex|credit|karte|carte|tarjeta", re.I)
PHONE_WORDS = re.compile(r"phone|\btel\b|\bcall\b|mobile|\bfax\b|telefon|téléphone|teléfono", re.I)

#: How far before a span announcing words count, in characters.
CONTEXT = 40
#: A doubtful span is reported from this score on.
REPORTED = 0.7

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                            ("score", pa.float64())]))
SPANS_DDL = "array<struct<kind: string, start: int, end: int, score: double>>"


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def mod97(iban: str) -> bool:
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Walks from one at sign to the next and looks back from it, so a long run
    # of address characters without an at sign is passed over once.
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        free = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    # The pattern also takes in short words that follow, so the country's length says at
    # which word border to stop. A country not listed may have any length.
    at = 0
    while m := IBAN.search(text, at):
        at = m.start() + 1
        for end in (m.end(), *(m.start() + i for i, c in enumerate(m[0]) if c == " ")):
            code = text[m.start():end].replace(" ", "")
            if (len(code) == IBAN_LENGTHS[code[:2]] if code[:2] in IBAN_LENGTHS else end == m.end()) and mod97(code):
                yield m.start(), end
                at = end
                break


def _only_digits(s: str) -> str:
    return "".join(c for c in s if "0" <= c <= "9")


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of every span, by kind and then by start.

    Positions count code points, ends are exclusive. Spans of one kind never
    overlap; the three added kinds also stay clear of the four base kinds.
    """
    def announced(words: re.Pattern, start: int) -> float:
        return 0.4 if words.search(text[max(0, start - CONTEXT):start]) else 0.0

    base = [("email", a, b, 0.9) for a, b in _emails(text)]
    runs = [(m.start(), m.end(), _only_digits(m[0])) for m in DIGITS.finditer(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            base.append(("ip", m.start(), m.end(), 0.8))
    base += [("card", a, b, min(1.0, 0.8 + announced(CARD_WORDS, a)))
             for a, b, digits in runs if 16 <= len(digits) <= 19 and luhn(digits)]
    base += [("phone", m.start(), m.end(), min(1.0, 0.7 + announced(PHONE_WORDS, m.start())))
             for m in PHONE.finditer(text) if 8 <= len(_only_digits(m[0])) <= 15]
    added = []
    if runs:
        added += [("iban", a, b, 0.9) for a, b in _ibans(text)]
        added += [("short_card", a, b, 0.4 + announced(CARD_WORDS, a))
                  for a, b, digits in runs if 13 <= len(digits) <= 15 and luhn(digits)]
        added += [("local_phone", a, b, 0.3 + announced(PHONE_WORDS, a))
                  for a, b, digits in runs if 8 <= len(digits) <= 12]
        added = [x for x in added if x[3] >= REPORTED and all(x[2] <= b[1] or b[2] <= x[1] for b in base)]
    return base + added


def _find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("kind", "start", "end", "score")
    for batch in batches:
        spans = [[dict(zip(names, s, strict=True)) for s in find_spans(t)] if t else []
                 for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, SPANS)], ["doc_id", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in every whole text, one row per input row.

    Takes ``doc_id`` and ``text`` and returns ``doc_id`` and ``spans``. Null and
    empty texts have no spans; repeated rows are each answered; a null
    ``doc_id`` is returned as it is; other columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return docs.mapInArrow(_find, f"doc_id bigint, spans {SPANS_DDL}")


def count_of(kind: str) -> Column:
    """How many spans of one kind a row of ``find_personal_data`` has."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")


def listing(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each base kind, a digest of the base
    spans and the listing of all spans (see ``find_personal_data``)."""
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return find_personal_data(docs).select(
        "doc_id", *(count_of(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listing(base), 256).alias("base_sha256"), listing(F.col("spans")).alias("spans"))
