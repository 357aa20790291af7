"""Plain-Python, sequential statements of the text rules, for checking the
Spark expressions row by row.  The negation rules edit the token list in
place while scanning, which is the behaviour the folds must reproduce."""

from __future__ import annotations

import re

WS = "[ \t\n\x0b\f\r]"
FILLERS = {"so", "very", "as", "such", "that", "much", "the", "a", "an"}


def collapse(s: str) -> str:
    return re.sub(WS + "+", " ", s).strip(" ")


def java_trim(s: str) -> str:
    return s.strip("".join(chr(c) for c in range(0, 33)))


def is_negator(t: str) -> bool:
    return t.endswith("n't") or t.endswith("not") or t in ("nor", "neither")


def expand_slang(s: str, slang: dict, collapse_ws: bool = True) -> str:
    out = " ".join(slang.get(t, t) for t in s.split(" "))
    return collapse(out) if collapse_ws else out


def clean_social_text(s: str) -> str:
    s = re.sub(r"(?:https?|htt)://[^ \t\n\x0b\f\r]*" + WS + "?", "", s)
    s = s.replace("#", "")
    s = re.sub(r"[.!?_]", " ", s)
    s = java_trim(s)
    if "@" in s or "＠" in s:
        s = " ".join(t for t in s.split(" ") if "@" not in t and "＠" not in t)
    s = re.sub(r"([auijy])\1+", r"\1", s)
    s = re.sub(r"([oe])\1{2,}", r"\1", s)
    s = re.sub(r"([bcdfghklmnpqrstvwz])\1{2,}", r"\1\1", s)
    return collapse(s)


def tag_negated_verbs(s: str, verbs) -> str:
    toks = s.split(" ")
    i = 0
    while i < len(toks):
        t = toks[i]
        if is_negator(t) and i < len(toks) - 1:
            if toks[i + 1] in verbs:
                toks[i] = "NOT_" + toks[i + 1]
                toks[i + 1] = ""
            else:
                toks[i] = t.replace("n't", "not")
        i += 1
    return collapse(" ".join(toks))


def resolve_negated_adjectives(s: str, antonyms: dict) -> str:
    toks = s.split(" ")
    i = 0
    while i < len(toks):
        if is_negator(toks[i]):
            if i + 2 < len(toks) and toks[i + 1] in FILLERS:
                del toks[i + 1]
                if toks[i + 1] in antonyms:
                    toks[i] = antonyms[toks[i + 1]]
                    del toks[i + 1]
            elif i + 1 < len(toks) and toks[i + 1] in antonyms:
                toks[i] = antonyms[toks[i + 1]]
                del toks[i + 1]
        i += 1
    return collapse(" ".join(toks))


def keep_content_words(s: str, stopwords) -> str:
    s = "".join(c for c in s if ord(c) <= 127)
    s = re.sub(r"[^A-Za-z _]", " ", s)
    s = re.sub(r"(?<![A-Za-z_])[A-Za-z_]{1,2}(?![A-Za-z_])", "", s)
    s = " ".join(t for t in s.split(" ") if t not in stopwords)
    return collapse(s)


def normalize(s: str, lex: dict) -> list[str]:
    s = expand_slang(s.lower(), lex["slang"], collapse_ws=False)
    s = clean_social_text(s)
    s = expand_slang(s, lex["slang"])
    s = tag_negated_verbs(s, lex["verbs"])
    s = resolve_negated_adjectives(s, lex["antonyms"])
    s = keep_content_words(s, lex["stopwords"])
    return s.split(" ") if s else []


def load_lexicons(rows) -> dict:
    """``rows``: (lexicon, line_no, line) tuples, loaded by the documented rules."""
    lex = {"stopwords": set(), "verbs": set(), "antonyms": {}, "slang": {}}
    seen = set()
    for name, no, line in sorted(rows, key=lambda r: (r[0], r[1])):
        if (name, no) in seen:
            continue
        seen.add((name, no))
        if name in ("stopwords", "verbs"):
            lex[name].add(line)
        elif name == "opposites":
            parts = line.split(",")
            if len(parts) >= 2:
                lex["antonyms"][parts[0]] = parts[1]
                lex["antonyms"][parts[1]] = parts[0]
        elif name == "slang":
            parts = line.split("-")
            if len(parts) >= 2:
                lex["slang"][parts[0]] = parts[1].replace("  ", "")
    return lex
