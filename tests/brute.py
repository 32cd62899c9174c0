"""Plain-Python versions of the jobs, for small inputs built or read by the tests."""

from __future__ import annotations

import re
import xml.parsers.expat

ASCII_SPLIT = re.compile(r"[ *$&#/\t\n\r\f\"'\\,.:;?!\[\](){}<>~\-_]+")
UNICODE_SPLIT = re.compile(r"[ \t\n\x0B\f\r*$&#/\"',.:;?!\[\](){}<>~\-_]+")
ATTRS = ["Id", "PostId", "Score", "Text", "CreationDate", "UserId"]


def ascii_words(text):
    """(letter, length) of every a-z word of ``text``."""
    for tok in ASCII_SPLIT.split(text.lower()):
        if tok and "a" <= tok[0] <= "z":
            yield tok[0], len(tok)


def unicode_words(text):
    """(letter, length) of every word starting with a BMP letter."""
    for tok in UNICODE_SPLIT.split(text):
        if tok and tok[0].isalpha() and ord(tok[0]) <= 0xFFFF:
            yield tok[0].lower()[0], len(tok)


def classify_comment_line(line):
    """(reason, attributes) of one export line; reason None when valid."""
    t = line.strip(" \t")
    if t == "":
        return "blank", None
    root = {}

    def start(name, attrs):
        if not root:
            root["name"], root["attrs"] = name, attrs

    p = xml.parsers.expat.ParserCreate()
    p.StartElementHandler = start
    try:
        p.Parse(t, True)
    except xml.parsers.expat.ExpatError:
        return "malformed", None
    if t.startswith("<?") or t.startswith("<!"):
        return "malformed", None
    if root.get("name") != "row":
        return "not_row", None
    attrs = root["attrs"]
    if not attrs.get("Id"):
        return "missing_id", None
    return None, {a: attrs.get(a, "") for a in ATTRS}
