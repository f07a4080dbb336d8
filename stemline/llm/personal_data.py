"""Find and mask personal data in texts by expanding anchors.

One Aho-Corasick pass over a text finds the anchors: at-signs, ``://``, plus
signs, digits and identifier cues such as ``IBAN`` or ``token``. A small parser
per anchor then finds the boundaries around it and validates the value, so the
cost of a text depends on its length and its anchors, not on the number of
patterns.

Kinds, in the order in which spans are listed:

* ``email``, ``ip`` (IPv4, parts up to 255), ``card`` (16 to 19 digits that pass
  the Luhn check), ``phone`` (``+`` and 8 to 15 digits);
* ``login``: ``user:password@`` in a web address;
* ``account``: the identifier after a cue word and ``:``, ``=`` or ``#``, or after
  a cue and a word such as ``number`` or ``no.``, where the sign may be missing.
  It has 8 characters or more and at least one digit; after ``IBAN`` it must pass
  the IBAN check instead. Passwords, secrets, tokens and keys hold any signs: they
  end at white space or at the closing quote. Cues are found in any case.

Matches of one kind never overlap; spans of different kinds may.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "login", "account")
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

# Words that announce an account number or another identifier.
CUES = ("account", "acct", "customer no", "iban", "passport", "password", "secret", "ssn", "tax id", "token", "api_key")
SECRETS = ("password", "secret", "token", "api_key")

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS_AND_DOTS = re.compile(r"[0-9.]+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/?#:@]++:[^\s/?#@]++(?=@)")
# Stands between a cue and its sign, or ends the cue.
NUMBER = r"(?:[ \t_-]*(?i:numbers?|num|no|nr|id|code|key)|(?<=(?i: no| id)))(?![A-Za-z0-9_])\.?"
ACCOUNT = re.compile(rf"(?:{NUMBER}[ \t]*[:=#]?|[ \t]*[:=#])[ \t]*[\"']?([A-Za-z0-9_-]{{8,}})")
SECRET = re.compile(
    rf"(?:{NUMBER})?[\"']?[ \t]*[:=][ \t]*"
    r"""(?:"(?P<double>[^"\n]*)"|'(?P<single>[^'\n]*)'|(?P<bare>[^\s"']*[^\s"'.,;]))""")
IBAN = re.compile(rf"(?:{NUMBER})?" r"[ \t]*[:=#]?[ \t]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{2,4}){3,8})")


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in ("@", "://", "+", *"0123456789"):
        found.add_word(sign, "digit" if sign.isdigit() else sign)
    for cue in CUES:
        found.add_word(cue, "iban" if cue == "iban" else "secret" if cue in SECRETS else "cue")
    found.make_automaton()
    return found


def _lower(text: str) -> str:
    """The text in lower case, with every character in its place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _iban_ok(value: str) -> bool:
    turned = value[4:] + value[:4]
    return 15 <= len(value) <= 34 and int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def spans_of(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the personal data in one text, by kind and start; offsets in code points."""
    if not text:
        return []
    spans: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    email_end = ip_end = card_end = account_end = 0
    for last, anchor in _anchors().iter(_lower(text)):
        if anchor == "digit":
            if last >= ip_end:
                ip_end = DIGITS_AND_DOTS.match(text, last).end()
                for m in IP.finditer(text, last, ip_end):
                    if all(int(part.lstrip("0")[:4] or 0) <= 255 for part in m[0].split(".")):
                        spans["ip"].append(("ip", m.start(), m.end()))
            if last >= card_end:
                card_end = last + 1
                if m := CARD.match(text, last):
                    card_end = m.end()
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 16 <= len(digits) <= 19 and _luhn(digits):
                        spans["card"].append(("card", last, card_end))
        elif anchor == "@":
            start = last
            while start > email_end and text[start - 1] in LOCAL_CHARS:
                start -= 1
            if start < last and (m := DOMAIN.match(text, last + 1)):
                email_end = m.end()
                spans["email"].append(("email", start, email_end))
        elif anchor == "+":
            if (m := PHONE.match(text, last)) and 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans["phone"].append(("phone", last, m.end()))
        elif anchor == "://":
            if m := LOGIN.match(text, last + 1):
                spans["login"].append(("login", m.start(), m.end()))
        elif last < account_end:
            continue
        elif anchor == "secret" and (m := SECRET.match(text, last + 1)):
            account_end = m.end()
            if len(m[m.lastgroup]) >= 8 and any(c.isdigit() for c in m[m.lastgroup]):
                spans["account"].append(("account", *m.span(m.lastgroup)))
        elif anchor == "iban":
            if (m := IBAN.match(text, last + 1)) and _iban_ok(m[1].replace(" ", "")):
                spans["account"].append(("account", m.start(1), m.end(1)))
        elif (m := ACCOUNT.match(text, last + 1)) and any(c.isdigit() for c in m[1]):
            spans["account"].append(("account", m.start(1), m.end(1)))
    return [span for kind in KINDS for span in spans[kind]]


def masked(text: str | None) -> str | None:
    """The text with each stretch of personal data replaced by its kind, as in ``[EMAIL]``."""
    if not text:
        return text
    out, at = [], 0
    for kind, start, end in sorted(spans_of(text), key=lambda span: (span[1], -span[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_personal_data(text: Column) -> Column:
    """All personal-data spans of a text column, as an array of (kind, start, end); empty for null or empty texts."""

    @F.arrow_udf(SPANS_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        found = [[dict(zip(("kind", "start", "end"), span)) for span in spans_of(t.as_py())] for t in texts]
        return pa.array(found, ARROW_SPANS)

    return spans(text)


def mask_personal_data(text: Column) -> Column:
    """A text column with its personal data masked; null and empty texts stay as they are."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([masked(t.as_py()) for t in texts], pa.string())

    return mask(text)
