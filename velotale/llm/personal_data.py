"""Personal identifiers in texts, plain or disguised, with their exact place in the source.

Plain identifiers are e-mail addresses, IPv4 addresses, card numbers and
international phone numbers.  Disguised ones are found by rewriting the text
the way a reader would: look-alike letters and digits of other scripts,
invisible characters, spelled digits ("four one five") and "at"/"dot" written
out.  Each rewriting step notes which source characters a piece of output
stands for, so what is detected in the rewritten text is reported with its
span in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int, int]  # start, number of the kind, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Matches begin at the start of a run of digits or white space, so that long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like ASCII ones.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p", "с": "c", "ѕ": "s",
    "т": "t", "у": "y", "х": "x", "ԁ": "d", "һ": "h", "ԛ": "q", "ԝ": "w", "ӏ": "l",
    "А": "A", "В": "B", "Е": "E", "І": "I", "Ј": "J", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C",
    "Ѕ": "S", "Т": "T", "У": "Y", "Х": "X",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P",
    "Τ": "T", "Υ": "Y", "Χ": "X",
    "ı": "i", "ɡ": "g", "ⅼ": "l", "‐": "-", "‑": "-", "‒": "-", "–": "-", "−": "-", "․": ".", "。": ".", "﹒": ".", "﹫": "@",
}

# Characters without a width of their own: soft hyphen, zero-width space and joiners, word joiner, byte order mark.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
    "eight": "8", "nine": "9",
}

# Compatibility forms: odd spaces, digits of other scripts, raised, lowered, circled, full-width and mathematical characters.
_FOREIGN = re.compile(
    "[" + "".join(LOOKALIKES) + INVISIBLE + "\u00a0\u2000-\u200a\u202f\u3000\u0660-\u0669\u06f0-\u06f9\u0966-\u096f"
    "\u00b2\u00b3\u00b9\u2070-\u2079\u2080-\u2089\u2460-\u2468\uff01-\uff5e\U0001d400-\U0001d7ff]"
)

_WORD = "|".join(DIGIT_WORDS)
_GAP = r"(?: (?:dot|point) |[ ,.-]{1,2})"
_TWO_DIGIT_WORDS = re.compile(rf"(?:{_WORD}){_GAP}(?:{_WORD}|[0-9])")
_SPELLED = re.compile(rf"(?i:(?<![^\W\d_])(?:plus[ -]+)?(?:{_WORD})(?:{_GAP}(?:{_WORD}|[0-9]+))+(?![^\W\d_]))")
_SPELLED_UNIT = re.compile(rf"(?i:(plus)[ -]+|({_WORD})|( (?:dot|point) )|[ ,.-]+)")
# Letters written for 0 and 1: between digits, or at the end of a number.  After a space only a doubled letter ends a
# number, so that the "I" or "Il" of the next sentence does not.
_LETTERS_IN_NUMBER = re.compile(
    r"(?:(?<=[0-9])|(?<=[0-9][ ().-])|(?<=[0-9] \()|(?<=[0-9]\) ))[OoIl](?:[ ().-]{0,4}[OoIl])*(?=[ ().-]{0,4}[0-9])"
    r"|(?:(?:(?<=[0-9])|(?<=[0-9][.-]))[OoIl]+|(?<=[0-9] )(?:[Oo]{2,}|l{2,}))(?![^\W_])"
)
_LETTER_DIGIT = re.compile(r"[OoIl]")

# "name [at] host [dot] org", "name at host dot org" and "name @ host . org".  A bare "at" needs a spelled "dot",
# so that "look at example.org" is no address.
_AT = r"\s?[\[({<]\s?(?:at|@)\s?[\])}>]\s?"
_DOT = r"(?:\s?[\[({<]\s?(?:dot|\.)\s?[\])}>]\s?|(?<!\s)\s++dot\s++)"
# The name of an address has 64 characters at most, so 32 parts.
_NAME = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9_%+-]++(?:(?:\.|" + _DOT + r")[A-Za-z0-9_%+-]++){0,31}+"
_HOST_WORD = r"[A-Za-z0-9-]++"
# Whatever _AT, _DOT or an "@" between spaces matches has one of these.
_MAY_SPELL = re.compile(r"(?i:[\[({<]\s?(?:at|dot|[@.])\s?[\])}>]|\sdot\s|\s@|@\s)")
_SPELLED_EMAIL = re.compile(
    rf"(?i:{_NAME}(?:(?:{_AT}|\s?@\s?){_HOST_WORD}(?:(?:{_DOT}|\.){_HOST_WORD})+|(?<!\s)\s++at\s++{_HOST_WORD}(?:{_DOT}{_HOST_WORD})+))"
)
_SPELLED_IP = re.compile(rf"(?i:(?<![0-9])[0-9]++(?:(?:{_DOT}|\.)[0-9]+){{3}})")
_EMAIL_UNIT = re.compile(rf"(?i:({_AT}|\s?@\s?|(?<!\s)\s++at\s++)|{_DOT})")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum((2 * v) // 10 + (2 * v) % 10 for v in values[1::2])) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly: per kind the leftmost matches that do not overlap, less those that fail their test."""
    found: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            found.append((start, 0, done))
        at = text.find("@", max(at + 1, done))
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= sum(c in "0123456789" for c in match[0]) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


class Rewriting:
    """A text and, for each piece of it, the source characters it stands for."""

    def __init__(self, text: str):
        self.text = text
        # Piece i starts at out[i] and stands for the source from source[i]; if rewritten, for replaced[i] characters of it, else -1.
        self.out, self.source, self.replaced = [0], [0], [-1]

    def apply(self, pattern: re.Pattern, replacement) -> "Rewriting":
        """Replace every match by ``replacement(match)``, where that differs."""
        parts, out, source, replaced = [], [], [], []
        done = size = 0

        def copy(end: int) -> None:
            nonlocal done, size
            while done < end:
                i = bisect_right(self.out, done) - 1
                stop = min(end, self.out[i + 1]) if i + 1 < len(self.out) else end
                out.append(size)
                if self.replaced[i] < 0:
                    source.append(self.source[i] + done - self.out[i])
                    replaced.append(-1)
                else:
                    source.append(self.source[i])
                    replaced.append(self.replaced[i])
                parts.append(self.text[done:stop])
                size += stop - done
                done = stop

        for match in pattern.finditer(self.text):
            new = replacement(match)
            if new == match[0] or match.start() == match.end():
                continue
            copy(match.start())
            start, end = self.span(match.start(), match.end())
            if new:
                out.append(size)
                source.append(start)
                replaced.append(end - start)
                parts.append(new)
                size += len(new)
            done = match.end()
        if not parts and not done:
            return self
        copy(len(self.text))
        result = Rewriting("".join(parts))
        result.out, result.source, result.replaced = out or [0], source or [0], replaced or [-1]
        return result

    def span(self, start: int, end: int) -> tuple[int, int]:
        """The source characters that the text from ``start`` to ``end`` (exclusive) stands for."""
        i, j = bisect_right(self.out, start) - 1, bisect_right(self.out, end - 1) - 1
        first = self.source[i] + (start - self.out[i] if self.replaced[i] < 0 else 0)
        last = self.source[j] + (end - self.out[j] if self.replaced[j] < 0 else self.replaced[j])
        return first, last


def _ascii(match: re.Match) -> str:
    char = match[0]
    if char in INVISIBLE:
        return ""
    if char in LOOKALIKES:
        return LOOKALIKES[char]
    digit = unicodedata.digit(char, None)
    if digit is not None:
        return str(digit)
    plain = unicodedata.normalize("NFKC", char)
    return plain if len(plain) == 1 and plain.isascii() else char


def _digits(match: re.Match) -> str:
    """The digit, sign or nothing that one unit of a spelled number stands for."""
    return "+" if match[1] else DIGIT_WORDS[match[2].lower()] if match[2] else "." if match[3] else ""


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that only show once the text is rewritten, with their spans in the source."""
    steps = Rewriting(text)
    if not text.isascii():
        steps = steps.apply(_FOREIGN, _ascii)
    # Spelled numbers and addresses are rewritten unit by unit, so that spans end where the identifier does.
    if _TWO_DIGIT_WORDS.search(steps.text.lower()):
        steps = steps.apply(_SPELLED_UNIT, _only_inside(_SPELLED, steps.text, _digits))
    if _MAY_SPELL.search(steps.text):
        for whole in (_SPELLED_EMAIL, _SPELLED_IP):
            steps = steps.apply(_EMAIL_UNIT, _only_inside(whole, steps.text, lambda m: "@" if m[1] else "."))
    if _LETTERS_IN_NUMBER.search(steps.text):
        steps = steps.apply(_LETTER_DIGIT, _only_inside(_LETTERS_IN_NUMBER, steps.text, lambda m: "0" if m[0] in "Oo" else "1"))
    if steps.text == text:
        return []
    found = []
    for start, kind, end in plain_spans(steps.text):
        first, last = steps.span(start, end)
        found.append((first, kind, last))
    return found


def _only_inside(whole: re.Pattern, text: str, meaning):
    """``meaning`` for units inside a match of ``whole``; other units stay."""
    stretches = [match.span() for match in whole.finditer(text)]
    starts = [start for start, _ in stretches]

    def replace(match: re.Match) -> str:
        i = bisect_right(starts, match.start()) - 1
        return meaning(match) if i >= 0 and match.end() <= stretches[i][1] else match[0]

    return replace


def find_identifiers(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain identifiers of a text, and all of them: disguised ones are added unless they lie inside a plain one of their kind."""
    if not text:
        return [], []
    plain = plain_spans(text)
    added = []
    for start, kind, end in disguised_spans(text):
        if not any(k == kind and s <= start and end <= e for s, k, e in plain):
            added.append((start, kind, end))
    return plain, sorted({*plain, *added})


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal identifiers of every ``text`` of ``documents`` (doc_id, text).

    Returns ``doc_id``, ``plain`` and ``found``: arrays of ``kind``, ``start``
    and ``end`` (characters, end exclusive) sorted by start and then kind;
    ``found`` also has the disguised ones.  Null and empty texts have none.
    Other columns are ignored.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def rows_of(spans: list[Span]) -> list[dict]:
        return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            both = [find_identifiers(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([rows_of(pair[i]) for pair in both], span) for i in (0, 1))], ["doc_id", "plain", "found"]
            )

    kind = "array<struct<kind:string,start:int,end:int>>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        batches, f"doc_id long, plain {kind}, found {kind}"
    )
