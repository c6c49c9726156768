"""Find and mask personal data, also where it is disguised.

Plain e-mail addresses, IP addresses, card and phone numbers are found first.
Then small transducers rewrite look-alike characters, spelled digits and
"at"/"dot" disguises while keeping, for each character they write, the span of
source characters it came from.  What the same detectors find in the rewritten
text is mapped back to the source and added.

Offsets count code points; ends are exclusive.  A null or empty text has no
spans.  Repeated rows are treated alike.  An existing column with the name of a
result column is replaced.
"""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.columns import texts

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Starting only where no digit stands before keeps long digit runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(zip(
    "АВЕКМНОРСТУХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧαονρ",
    "ABEKMHOPCTYXaeopcyxijsdqwABEZHIKMNOPTYXaovp"))
NOT_LATIN = re.compile("[^\0-ɏ]")
DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + "|oh)"
_DOT = r"(?:\s{0,3}[\[({<]\s{0,3}(?:dot|\.)\s{0,3}[\])}>]\s{0,3}| dot )"
#: What each disguise stands for: bracketed or spoken "at" and "dot", and numbers with spelled digits.
#: A spoken "at" counts only before a domain with a disguised dot: "look at example.com" is no address.
DISGUISES = re.compile(
    r"(?P<at>\s{0,3}[\[({<]\s{0,3}(?:at|@)\s{0,3}[\])}>]\s{0,3}"
    rf"| at (?=[\w-]+(?:\.[\w-]+)*{_DOT}[\w-]))"
    rf"|(?P<dot>{_DOT})"
    rf"|(?P<digits>(?:[0-9]|\b{_DIGIT}\b)(?:[ ,().-]{{1,3}}(?:{_DIGIT}\b|[0-9]+))+)", re.IGNORECASE)
SPELLED = re.compile(rf"\b{_DIGIT}\b", re.IGNORECASE)
# Quick signs of a disguise; texts without one are not searched further.
BRACKETED = re.compile(r"[\[({<]\s{0,3}(?:at|dot|@|\.)\s{0,3}[\])}>]")
SPOKEN_DIGIT = re.compile(rf"[ ,().-]{_DIGIT}\b")


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def found(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the plain identifiers, by kind and start."""
    spans, free = [], 0
    if "@" in text:
        for domain in DOMAIN.finditer(text):
            start = domain.start()
            while start > free and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < domain.start():
                free = domain.end()
                spans.append((0, start, free))
    for match in IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in match[0].split(".")):
            spans.append((1, *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() > 12:
            digits = match[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                spans.append((2, *match.span()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
                spans.append((3, *match.span()))
    return spans


def plain_character(c: str) -> str:
    """The ASCII character that ``c`` looks like, or ``c``."""
    if c in LOOKALIKES:
        return LOOKALIKES[c]
    digit = unicodedata.digit(c, None)
    if digit is not None:
        return str(digit)
    folded = unicodedata.normalize("NFKC", c)
    return folded if len(folded) == 1 and folded.isascii() else c


class Rewritten:
    """A text under rewriting, with the source span of every character."""

    def __init__(self):
        self.parts: list[str] = []
        self.spans: list[tuple[int, int, bool]] = []

    def copy(self, text: str, source: str, at: int) -> None:
        self.parts.append(text)
        self.spans += ((at + i, at + i + 1, c != s) for i, (c, s) in enumerate(zip(text, source)))

    def write(self, text: str, start: int, end: int) -> None:
        self.parts.append(text)
        self.spans += [(start, end, True)] * len(text)


def rewrite(text: str) -> Rewritten | None:
    """The text without disguises; None if there is nothing to rewrite."""
    plain = text
    if NOT_LATIN.search(text):
        plain = NOT_LATIN.sub(lambda m: plain_character(m[0]), text)
    lower = plain.lower()
    signs = " dot " in lower or BRACKETED.search(lower) or SPOKEN_DIGIT.search(lower)
    disguises = [m for m in DISGUISES.finditer(plain) if not m["digits"] or SPELLED.search(m[0])] if signs else []
    if plain == text and not disguises:
        return None
    out, done = Rewritten(), 0
    for match in disguises:
        start, end = match.span()
        out.copy(plain[done:start], text[done:start], done)
        done = end
        if match["at"]:
            out.write("@", start, end)
        elif match["dot"]:
            out.write(".", start, end)
        else:
            done = start
            for word in SPELLED.finditer(plain, start, end):
                digit = DIGIT_WORDS.index(word[0].lower()) if word[0].lower() != "oh" else 0
                # Separators around a spelled digit go.
                between = plain[done:word.start()].rstrip(" ,-")
                out.copy(between, text[done:word.start()], done)
                out.write(str(digit), *word.span())
                done = end - len(plain[word.end():end].lstrip(" ,-"))
    out.copy(plain[done:], text[done:], done)
    return out


def disguised(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that only show once disguises are rewritten, as source spans."""
    out = rewrite(text)
    if out is None:
        return []
    added = []
    for kind, start, end in found("".join(out.parts)):
        source = (kind, out.spans[start][0], out.spans[end - 1][1])
        changed = any(s[2] for s in out.spans[start:end])
        if changed and not any(k == kind and s < source[2] and source[1] < e for k, s, e in base):
            added.append(source)
    return added


SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("disguised", T.BooleanType())]))


@F.arrow_udf(SPANS)
def personal_spans(column: pa.Array) -> pa.Array:
    """All identifiers of each text, by kind and start."""
    rows = []
    for text in texts(column):
        base = found(text)
        spans = sorted([(*s, False) for s in base] + [(*s, True) for s in disguised(text, base)])
        rows.append([{"kind": KINDS[k], "start": s, "end": e, "disguised": d} for k, s, e, d in spans])
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())])
    return pa.array(rows, pa.list_(kind))


@F.arrow_udf(T.StringType())
def masked(text: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text with every span replaced by the name of its kind; overlapping spans are masked as one."""
    rows = []
    for value, marks in zip(text, spans):
        source, parts, done = value.as_py(), [], 0
        for span in sorted(marks.as_py() or (), key=lambda s: (s["start"], -s["end"])):
            if span["start"] >= done:
                parts += [source[done:span["start"]], f"<{span['kind'].upper()}>"]
            done = max(done, span["end"])
        rows.append(source if not done else "".join([*parts, source[done:]]))
    return pa.array(rows, pa.string())


def find(df: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add the identifiers of every whole text."""
    return df.withColumn(spans, personal_spans(F.col(text)))


def redact(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace every identifier in the text by a tag; a null text stays null."""
    return df.withColumn(text, masked(F.col(text), personal_spans(F.col(text))))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def span_digests(documents: DataFrame) -> DataFrame:
    """Per document: plain identifiers by kind, a digest of them, and all spans as text."""
    plain = F.filter("found", lambda s: ~s.disguised)

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return find(documents.select("doc_id", "text"), spans="found").select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
