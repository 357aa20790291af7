"""Text-normalisation expressions for social-media texts.

Every rule is a built-in expression (``regexp_replace`` chains, and indexed
``transform`` lambdas over a token array for the rules that look at
neighbouring tokens), so the chain runs inside the JVM with no Python UDF.

Tokens are the text split on single spaces; empty tokens (from double
spaces) are kept until the final white-space collapse.  The negation rules
are a left-to-right scan that edits the token list in place; they are
written as folds (``aggregate``) over the tokens, so each rule reads every
token once and every stage reads its input exactly once.  That keeps the
cost linear even when the optimizer inlines one stage into the next (as it
does when pushing a filter down through the chain).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that may stand between a negator and the word it negates.
FILLERS = ["so", "very", "as", "such", "that", "much", "the", "a", "an"]
# A negator ends in one of these suffixes or is one of these words.
NEGATOR_SUFFIXES = ["n't", "not"]
NEGATOR_WORDS = ["nor", "neither"]

# Links: the scheme, the non-blank run after it and one following blank.
URL_PATTERN = r"(?:https?|htt)://\S*\s?"
# Letters whose runs of two or more shrink to one letter.
RUN_TO_ONE_SHORT = "auijy"
# Letters whose runs of three or more shrink to one letter.
RUN_TO_ONE_LONG = "oe"
# Runs of three or more of any other lower-case letter but x shrink to two.
RUN_TO_TWO = "".join(c for c in "abcdefghijklmnopqrstuvwxyz"
                     if c not in RUN_TO_ONE_SHORT + RUN_TO_ONE_LONG + "x")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def collapse_whitespace(text) -> Column:
    """White-space runs become one space; the ends are trimmed."""
    return F.trim(F.regexp_replace(_c(text), r"\s+", " "))


def java_trim(text) -> Column:
    """Trim every character up to U+0020 from both ends."""
    return F.regexp_replace(_c(text), r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def tokens_of(text) -> Column:
    """The text split on single spaces, empty tokens kept."""
    return F.split(_c(text), " ", -1)


def literal_map(entries: dict[str, str]) -> Column | None:
    """A map literal of a (size-checked) lexicon; None when it is empty."""
    if not entries:
        return None
    keys = sorted(entries)
    return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]),
                             F.array(*[F.lit(entries[k]) for k in keys]))


def looked_up(entries: dict[str, str], token: Column) -> Column:
    """The value of a token in a literal lexicon, else NULL.

    A map is searched key by key and a set by hash, so the set comes first:
    most tokens are in no lexicon.
    """
    if not entries:
        return F.lit(None).cast("string")
    return F.when(token.isin(*sorted(entries)), F.try_element_at(literal_map(entries), token))


def rewrite_negated(text, rewrite) -> Column:
    """``rewrite(tokens)`` joined again for texts that may hold a negator; others stay as they are.

    The text is bound to a lambda's variable, so it is computed once even when
    the optimizer inlines the stage before.
    """
    def one(t: Column) -> Column:
        maybe = F.lit(False)
        for part in [*NEGATOR_SUFFIXES, *NEGATOR_WORDS]:
            maybe = maybe | t.contains(part)
        return F.when(maybe, F.array_join(rewrite(tokens_of(t)), " ")).otherwise(t)
    return F.get(F.transform(F.array(_c(text)), one), F.lit(0))


def is_negator(token: Column) -> Column:
    ends = None
    for suffix in NEGATOR_SUFFIXES:
        cond = token.endswith(F.lit(suffix))
        ends = cond if ends is None else ends | cond
    return ends | token.isin(*NEGATOR_WORDS)


def expand_slang_tokens(text, slang: dict[str, str], collapse: bool = True) -> Column:
    """Replace each space-separated token found in ``slang`` (case-sensitive),
    in one pass: an expansion is not expanded again."""
    if not slang:
        joined = _c(text)
    else:
        joined = F.array_join(F.transform(tokens_of(text),
                                          lambda t: F.coalesce(looked_up(slang, t), t)), " ")
    return collapse_whitespace(joined) if collapse else joined


def strip_links_and_marks(text) -> Column:
    """First part of the social-text cleaning: delete links and ``#``, turn
    ``. ! ? _`` into spaces, trim."""
    s = F.regexp_replace(_c(text), URL_PATTERN, "")
    s = F.regexp_replace(s, "#", "")
    s = F.regexp_replace(s, r"[.!?_]", " ")
    return java_trim(s)


def _holds_handle(t: Column) -> Column:
    return t.contains("@") | t.contains("\uff20")


def drop_handles(text) -> Column:
    """Drop the space-separated tokens holding ``@`` or full-width ``＠``.

    Splitting on single spaces and joining again restores a text without
    handles unchanged, so no separate test for a handle is needed.
    """
    return F.array_join(F.filter(tokens_of(text), lambda t: ~_holds_handle(t)), " ")


def shorten_runs(text) -> Column:
    """Shorten elongated letter runs, then collapse white space.

    Runs of 2+ of a u i j y and of 3+ of o e become one letter; runs of 3+ of
    any other lower-case ASCII letter but x become two.  Upper case is
    untouched.
    """
    s = F.regexp_replace(_c(text), f"([{RUN_TO_ONE_SHORT}])\\1+", "$1")
    s = F.regexp_replace(s, f"([{RUN_TO_ONE_LONG}])\\1{{2,}}", "$1")
    s = F.regexp_replace(s, f"([{RUN_TO_TWO}])\\1{{2,}}", "$1$1")
    return collapse_whitespace(s)


def _append(arr: Column, *items: Column) -> Column:
    return F.concat(arr, F.array(*items))


def tag_negated_verbs_fold(items: Column, item_type: str, token, is_verb) -> Column:
    """Tag negated verbs in an array, as one left-to-right pass.

    ``items`` are tokens or annotated tokens of type ``item_type``;
    ``token(x)`` gives an item's text and ``is_verb(x)`` whether it is a
    listed verb.  A negator is held back until the next token is seen: before
    a verb it becomes ``NOT_verb`` and the verb becomes an empty token;
    otherwise its ``n't`` is spelled ``not``.  A negator that is the last
    token is kept as it is.  The fold reads each token once, so the array is
    never re-read from inside the lambda.
    """
    none = F.lit(None).cast(item_type)

    def spelled(x: Column) -> Column:
        return F.replace(token(x), F.lit("n't"), F.lit("not"))

    init = F.struct(F.array().cast("array<string>").alias("out"), none.alias("held"))

    def merge(acc: Column, x: Column) -> Column:
        out, held = acc.getField("out"), acc.getField("held")
        has = held.isNotNull()
        t = token(x)
        neg, verb = is_negator(t), F.coalesce(is_verb(x), F.lit(False))
        new_out = (F.when(has & verb, _append(out, F.concat(F.lit("NOT_"), t), F.lit("")))
                    .when(has & neg, _append(out, spelled(held)))
                    .when(has, _append(out, spelled(held), t))
                    .when(neg, out)
                    .otherwise(_append(out, t)))
        new_held = F.when(has & verb, none).when(neg, x).otherwise(none)
        return F.struct(new_out.alias("out"), new_held.alias("held"))

    def finish(acc: Column) -> Column:
        out, held = acc.getField("out"), acc.getField("held")
        return F.when(held.isNotNull(), _append(out, token(held))).otherwise(out)

    return F.aggregate(items, init, merge, finish)


def tag_negated_verbs_tokens(tokens: Column, verbs: list[str]) -> Column:
    """:func:`tag_negated_verbs_fold` over plain tokens with a literal verb set."""
    verb_set = sorted(set(verbs))
    return tag_negated_verbs_fold(
        tokens, "string", lambda t: t,
        lambda t: t.isin(*verb_set) if verb_set else F.lit(False))


def resolve_negated_adjectives_fold(items: Column, item_type: str, token, antonym) -> Column:
    """Resolve negated words in an array, as one left-to-right pass.

    ``token(x)`` gives an item's text and ``antonym(x)`` its antonym (NULL if
    none).  A negator is held back with at most one following filler.  Then:
    a word with an antonym after ``negator filler`` or directly after the
    negator replaces the negator by the antonym and is itself deleted; a
    filler that has a next token is deleted in any case; a last-token filler
    with an antonym resolves like a direct word.  Deleted tokens leave no gap,
    and the scan goes on with the token after the edit.
    """
    none = F.lit(None).cast(item_type)
    init = F.struct(F.array().cast("array<string>").alias("out"),
                    none.alias("neg"), none.alias("fill"))

    def state(out, neg, fill) -> Column:
        return F.struct(out.alias("out"), neg.alias("neg"), fill.alias("fill"))

    def fresh(out: Column, x: Column) -> Column:
        """Scan ``x`` with nothing held."""
        return F.when(is_negator(token(x)), state(out, x, none)) \
            .otherwise(state(_append(out, token(x)), none, none))

    def merge(acc: Column, x: Column) -> Column:
        out, neg, fill = acc.getField("out"), acc.getField("neg"), acc.getField("fill")
        has_neg, has_fill = neg.isNotNull(), fill.isNotNull()
        a = antonym(x)
        return (F.when(~has_neg, fresh(out, x))
                 .when(~has_fill & token(x).isin(*FILLERS), state(out, neg, x))
                 .when(a.isNotNull(), state(_append(out, a), none, none))
                 .otherwise(fresh(_append(out, token(neg)), x)))

    def finish(acc: Column) -> Column:
        out, neg, fill = acc.getField("out"), acc.getField("neg"), acc.getField("fill")
        fill_ant = antonym(fill)
        return (F.when(neg.isNull(), out)
                 .when(fill.isNull(), _append(out, token(neg)))
                 .when(fill_ant.isNotNull(), _append(out, fill_ant))
                 .otherwise(_append(out, token(neg), token(fill))))

    return F.aggregate(items, init, merge, finish)


def resolve_negated_adjectives_tokens(tokens: Column, antonyms: dict[str, str]) -> Column:
    """:func:`resolve_negated_adjectives_fold` over plain tokens with a literal map."""
    return resolve_negated_adjectives_fold(tokens, "string", lambda t: t, lambda t: looked_up(antonyms, t))


def ascii_words(text) -> Column:
    """Delete characters above U+007F, turn other non-letters except ``_`` and
    space into spaces, and delete letter/``_`` runs of length 1-2."""
    s = F.regexp_replace(_c(text), r"[^\x00-\x7F]", "")
    s = F.regexp_replace(s, r"[^A-Za-z _]", " ")
    return F.regexp_replace(s, r"(?<![A-Za-z_])[A-Za-z_]{1,2}(?![A-Za-z_])", "")


def keep_content_words(text, stopwords: list[str]) -> Column:
    """ASCII content words only: :func:`ascii_words`, then drop stop words
    (case-sensitive) and collapse white space.

    Stop words are filtered per token, so repeated words survive.
    """
    s = ascii_words(text)
    words = sorted(set(stopwords))
    if words:
        s = F.array_join(F.filter(tokens_of(s), lambda t: ~t.isin(*words)), " ")
    return collapse_whitespace(s)


def split_tokens(text) -> Column:
    """Split a normalised text on single spaces; an empty text gives no tokens."""
    return F.array_remove(tokens_of(text), F.lit(""))
