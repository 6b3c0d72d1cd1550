"""Personal data in text, found by expanding anchors.

An Aho-Corasick automaton runs once over a text and stops at anchors: at-signs,
plus signs, digits, URL schemes, and words that announce an account or a street.
At each anchor a small parser looks at the characters next to it, finds where
the item begins and ends, and checks it.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from feedwright.session import read_table

#: Found in every text by their shape alone.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Found next to a scheme or a word that announces them: user:password in a URL, account numbers, street addresses.
CUED_KINDS = ("login", "iban", "account", "street")
KINDS = BASE_KINDS + CUED_KINDS

_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/@:]{1,100}:[^\s/@]{1,100}(?=@)")
_IBAN = re.compile(r"[\s:]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_ACCOUNT = re.compile(r"(?: (?:number|no\.?|nr\.?))?[\s:#]{1,3}([0-9](?:[ -]?[0-9]){5,17})(?![0-9])")
_STREET = re.compile(r"[0-9]{1,5}[A-Za-z]? (?:[A-Z][a-z]+ ){1,3}$")
_LONGEST_STREET = 80

_ACCOUNT_WORDS = ("account", "Account", "acct", "Konto", "konto", "compte", "Compte", "cuenta", "Cuenta")
_STREET_WORDS = ("Street", "Road", "Avenue", "Lane", "Boulevard")

Span = tuple[int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _digits_of(text: str) -> str:
    return "".join(_DIGITS.findall(text))


# Each parser gets a text, the start and end of an anchor, and the position up to which its kind is done.
# It returns the span it found, if any, and the position from which its kind goes on.


def _email(text: str, at: int, end: int, done: int) -> tuple[Span | None, int]:
    start = done + len(text[done:at].rstrip(_LOCAL_CHARACTERS))
    domain = _DOMAIN.match(text, end)
    if start == at or not domain:
        return None, end
    return (start, domain.end()), domain.end()


def _ip(text: str, at: int, end: int, done: int) -> tuple[Span | None, int]:
    found = _IP.match(text, at)
    if not found:  # nor does one begin at a later digit of this number
        return None, _DIGITS.match(text, at).end()
    parts = [part.lstrip("0") for part in found[0].split(".")]
    valid = all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)
    return (found.span() if valid else None), found.end()


def _card(text: str, at: int, end: int, done: int) -> tuple[Span | None, int]:
    found = _CARD.match(text, at)
    if not found:
        return None, end
    digits = _digits_of(found[0]) if len(found[0]) < 40 else ""
    return (found.span() if 16 <= len(digits) <= 19 and passes_luhn(digits) else None), found.end()


def _phone(text: str, at: int, end: int, done: int) -> tuple[Span | None, int]:
    found = _PHONE.match(text, at)
    if not found:
        return None, end
    return (found.span() if 8 <= len(_digits_of(found[0])) <= 15 else None), found.end()


def _login(text: str, at: int, end: int, done: int) -> tuple[Span | None, int]:
    found = _LOGIN.match(text, end)
    return (found.span(), found.end()) if found else (None, end)


def _iban(text: str, at: int, end: int, done: int) -> tuple[Span | None, int]:
    found = _IBAN.match(text, end)
    if not found:
        return None, end
    for stop in range(found.end(1), found.start(1) + 14, -1):
        number = text[found.start(1):stop].replace(" ", "")
        if text[stop - 1] != " " and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1:
            return (found.start(1), stop), stop
    return None, end


def _account(text: str, at: int, end: int, done: int) -> tuple[Span | None, int]:
    found = _ACCOUNT.match(text, end)
    return (found.span(1), found.end()) if found else (None, end)


def _street(text: str, at: int, end: int, done: int) -> tuple[Span | None, int]:
    low = max(done, at - _LONGEST_STREET)
    found = _STREET.search(text[low:at])
    return ((low + found.start(), end) if found else None), end


_ANCHORS: dict[tuple[str, ...], tuple[tuple[str, Callable], ...]] = {
    ("@",): (("email", _email),),
    tuple(string.digits): (("ip", _ip), ("card", _card)),
    ("+",): (("phone", _phone),),
    ("://",): (("login", _login),),
    ("IBAN", "Iban"): (("iban", _iban),),
    _ACCOUNT_WORDS: (("account", _account),),
    _STREET_WORDS: (("street", _street),),
}


def anchor_automaton() -> ahocorasick.Automaton:
    """Finds every anchor, with its length and the parsers to try there."""
    automaton = ahocorasick.Automaton()
    for words, parsers in _ANCHORS.items():
        for word in words:
            automaton.add_word(word, (len(word), parsers))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """Kind, start and end of all personal data, by kind in the order of ``KINDS``, then by start."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)
    for last, (size, parsers) in automaton.iter(text):
        at = last + 1 - size
        for kind, parse in parsers:
            if at >= done[kind]:
                span, done[kind] = parse(text, at, last + 1, done[kind])
                if span:
                    found[kind].append(span)
    return [(kind, *span) for kind, spans in found.items() for span in spans]


@F.arrow_udf(ArrayType(StructType().add("kind", "string").add("start", "long").add("end", "long")))
def personal_data(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Spans of personal data in a whole text, in code points with an exclusive end; a null or empty text has none.

    Spans of one kind never overlap; those of different kinds may, such as the
    e-mail address after a user name in a URL.
    """
    automaton = anchor_automaton()
    row = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in texts:
        yield pa.array([[dict(zip(("kind", "start", "end"), span, strict=True))
                         for span in find_spans(text.as_py() or "", automaton)] for text in batch], row)


def _of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the spans found by shape, and all spans."""
    found = F.col("found")
    return (read_table(spark, tables_dir, "documents").select("doc_id", personal_data("text").alias("found"))
            .select("doc_id", *[F.size(_of_kinds(found, k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
                    F.sha2(_listed(_of_kinds(found, *BASE_KINDS)), 256).alias("base_sha256"),
                    _listed(found).alias("spans")))
