"""Finding personal data from its tell-tale characters.

One Aho-Corasick automaton runs over a text and stops at anchors: at-signs, plus signs, digits,
schemes and words that announce an identifier.  From an anchor, a parser of that kind finds the
exact boundaries and checks them, so the rest of the text is never searched by patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo.llm.hashing import text_chunks

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_URL = re.compile(r"://[^\s<>\"']+")
_ACCOUNT = re.compile(r"(?:[ _-]?(?:number|no|id|key)\b)?\.?\s{0,3}[:=#]?\s{0,3}[\"']?(?=[A-Za-z0-9](?:[ -]?[A-Za-z0-9]){5})")
_RUN = re.compile(r"[A-Za-z0-9]+")
_DIGIT = re.compile(r"[0-9]")
_GROUP = re.compile(r"[ -]([0-9A-Z]{2,})")
_CODE = re.compile(r"[A-Z]*[0-9]|[A-F]+$")
GROUPED = 64                 # characters after which a group must look like part of a code, not a word in capitals

# Words that announce an account, a document number or a secret.
CUES = ("account", "api_key", "iban", "konto", "compte", "cuenta", "passport", "password", "secret", "ssn",
        "tax id", "token")


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor, kind in [("@", "email"), ("+", "phone"), ("://", "url"), *((d, "digit") for d in "0123456789")]:
        found.add_word(anchor, (kind, len(anchor)))
    for cue in CUES:
        for form in {cue, cue.capitalize(), cue.upper()}:
            found.add_word(form, ("account", len(form)))
    found.make_automaton()
    return found


_ANCHORS = _automaton()


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in found.split("."))
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        return 13 <= len(digits) <= 19 and _luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def find_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans (start, end) by kind, in order; those of one kind don't overlap."""
    spans = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)

    def take(kind: str, pattern: re.Pattern, start: int) -> None:
        if start >= done[kind] and (match := pattern.match(text, start)):
            done[kind] = match.end()
            if _valid(kind, match[0]):
                spans[kind].append(match.span())

    digits_end, run_end, last_digits = -1, 0, []
    for last, (kind, length) in _ANCHORS.iter(text):
        if kind == "digit":
            if last != digits_end:      # within a run of digits, only the first can start a number
                take("ip", _IP, last)
                take("card", _CARD, last)
            digits_end = last + 1
        elif kind == "phone":
            take("phone", _PHONE, last)
        elif kind == "email":
            start = last
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < last:
                take("email", _EMAIL, start)
        elif kind == "url":
            start = at = last - length + 1
            while start > done["url"] and at - start < 12 and text[start - 1].isalnum():
                start -= 1
            if start < at and (match := _URL.match(text, at)):
                spans["url"].append((start, match.end()))
                done["url"] = match.end()
        elif last >= done["account"] and (match := _ACCOUNT.match(text, last + 1)):
            start = match.end()
            if start >= run_end:        # a long run with many cues in it is read once
                run_end = _RUN.match(text, start).end()
                last_digits = [digit.start() for digit in _DIGIT.finditer(text, start, run_end)][-4:]
            end, size, digits = run_end, run_end - start, sum(at >= start for at in last_digits)
            while (group := _GROUP.match(text, end)) and (size < GROUPED or _CODE.match(group[1])):
                end, size = group.end(), size + len(group[1])
                digits += sum(c.isdigit() for c in group[1])
            if digits >= 4:
                done["account"] = end
                spans["account"].append((start, end))
    return spans


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in whole texts: doc_id and spans, an array of (kind, start, end).

    Offsets count code points, with the end outside.  Spans are ordered by kind as in KINDS, then by start.
    Each row of `docs` (doc_id, text) gives one row, repeated ones too; null and empty texts have
    no spans, and other columns are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            found = [[{"kind": kind, "start": start, "end": end}
                      for kind, spans in find_spans(text or "").items() for start, end in spans]
                     for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def masked(text: str) -> str:
    """The text with every span replaced by its kind in square brackets."""
    out, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, spans in find_spans(text).items() for s, e in spans):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]
