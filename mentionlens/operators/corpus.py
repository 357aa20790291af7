"""Corpus cleaning jobs over a table of texts.

Each job takes a DataFrame with a text column and returns it with that
column rewritten.  Every stage is computed into its own column before the
next stage reads it, and the token-level rules read a token array that is
itself a column, so no expression re-splits a text per token.

A lexicon is either a Python collection, applied as a literal, or a
``(term, value)`` DataFrame (see :class:`mentionlens.sources.lexicons.Lexicons`).
A DataFrame lexicon is applied by :func:`annotate`: every distinct text is
split once, its tokens are left-joined to the lexicon, and the annotated
tokens are regrouped in order and joined back by text, so neither the
lexicon nor the texts have to fit in one task's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionlens.functions import text as T
from mentionlens.sources.lexicons import Lexicons

ANNOTATED = "_annotated"
ANNOTATED_TYPE = "struct<pos:int,tok:string,val:string>"


def _stage(df: DataFrame, col: str, expr) -> DataFrame:
    return df.withColumn(col, expr)


def annotate(texts: DataFrame, col: str, lexicon: DataFrame) -> DataFrame:
    """Add ``_annotated``: the tokens of ``col`` in order as ``(pos, tok, val)``,
    ``val`` the lexicon value of the token or NULL.  NULL for a NULL text.

    A common word is in most texts, so its tokens are dealt over slots by their
    text, and the lexicon is repeated for each slot.
    """
    slots = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = texts.select(F.col(col).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    tokens = distinct.select("_text", F.pmod(F.hash("_text"), F.lit(slots)).alias("slot"),
                             F.posexplode(T.tokens_of(F.col("_text"))).alias("pos", "tok"))
    terms = lexicon.select(F.col("term").alias("tok"), F.col("value").alias("val"),
                           F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
    joined = tokens.join(terms, ["tok", "slot"], "left")
    grouped = joined.groupBy("_text").agg(F.array_sort(F.collect_list(
        F.struct(F.col("pos").cast("int").alias("pos"), "tok", "val"))).alias(ANNOTATED))
    return texts.join(grouped, texts[col] == grouped["_text"], "left").drop("_text")


def _from_annotated(df: DataFrame, col: str, expr: Column) -> DataFrame:
    """Replace ``col`` by ``expr`` (over ``_annotated``), keeping NULL texts."""
    out = F.when(F.col(ANNOTATED).isNull(), F.col(col)).otherwise(expr)
    return df.withColumn(col, out).drop(ANNOTATED)


def expand_slang(texts: DataFrame, slang, col: str = "text",
                 collapse: bool = True) -> DataFrame:
    """Replace each space-separated token found in the slang table, in one pass."""
    if isinstance(slang, DataFrame):
        joined = F.array_join(F.transform(ANNOTATED, lambda x: F.coalesce(x["val"], x["tok"])),
                              " ")
        expr = T.collapse_whitespace(joined) if collapse else joined
        return _from_annotated(annotate(texts, col, slang), col, expr)
    return _stage(texts, col, T.expand_slang_tokens(F.col(col), slang, collapse))


def clean_social_text(texts: DataFrame, col: str = "text") -> DataFrame:
    """Drop links, ``#``, punctuation and @-handles; shorten elongated runs."""
    df = _stage(texts, col, T.strip_links_and_marks(F.col(col)))
    df = _stage(df, col, T.drop_handles(F.col(col)))
    return _stage(df, col, T.shorten_runs(F.col(col)))


def tag_negated_verbs(texts: DataFrame, verbs, col: str = "text") -> DataFrame:
    """Negator + listed verb becomes ``NOT_verb``; other negators spell ``n't`` as ``not``."""
    if isinstance(verbs, DataFrame):
        folded = T.tag_negated_verbs_fold(F.col(ANNOTATED), ANNOTATED_TYPE, lambda x: x["tok"],
                                          lambda x: x["val"].isNotNull())
        return _from_annotated(annotate(texts, col, verbs), col,
                               T.collapse_whitespace(F.array_join(folded, " ")))
    tagged = T.rewrite_negated(F.col(col), lambda tokens: T.tag_negated_verbs_tokens(tokens, verbs))
    return _stage(texts, col, T.collapse_whitespace(tagged))


def resolve_negated_adjectives(texts: DataFrame, antonyms, col: str = "text") -> DataFrame:
    """Negator (+ optional filler) + word with an antonym becomes the antonym."""
    if isinstance(antonyms, DataFrame):
        folded = T.resolve_negated_adjectives_fold(F.col(ANNOTATED), ANNOTATED_TYPE,
                                                   lambda x: x["tok"], lambda x: x["val"])
        return _from_annotated(annotate(texts, col, antonyms), col,
                               T.collapse_whitespace(F.array_join(folded, " ")))
    resolved = T.rewrite_negated(F.col(col), lambda tokens: T.resolve_negated_adjectives_tokens(tokens, antonyms))
    return _stage(texts, col, T.collapse_whitespace(resolved))


def keep_content_words(texts: DataFrame, stopwords, col: str = "text") -> DataFrame:
    """Reduce each text to ASCII content words without stop words."""
    if isinstance(stopwords, DataFrame):
        df = annotate(_stage(texts, col, T.ascii_words(F.col(col))), col, stopwords)
        kept = F.filter(ANNOTATED, lambda x: x["val"].isNull())
        expr = T.collapse_whitespace(F.array_join(F.transform(kept, lambda x: x["tok"]), " "))
        return _from_annotated(df, col, expr)
    return _stage(texts, col, T.keep_content_words(F.col(col), stopwords))


def normalize_corpus(texts: DataFrame, lexicons: Lexicons, col: str = "text",
                     tokens_col: str = "tokens", keep_text: bool = True) -> DataFrame:
    """The normalisation chain used for spam training and scoring.

    Lower-case, slang (without the final white-space collapse), social-text
    cleaning, slang again, negated verbs, negated adjectives, content words,
    then split into ``tokens_col``; an empty result (or a NULL text) gives an
    empty array.
    The input ``col`` is left unchanged; the chain works on a copy.
    """
    work = "_norm"
    df = texts.withColumn(work, F.lower(F.coalesce(F.col(col), F.lit(""))))
    df = expand_slang(df, lexicons.slang, work, collapse=False)
    df = clean_social_text(df, work)
    df = expand_slang(df, lexicons.slang, work)
    df = tag_negated_verbs(df, lexicons.verbs, work)
    df = resolve_negated_adjectives(df, lexicons.antonyms, work)
    df = keep_content_words(df, lexicons.stopwords, work)
    df = df.withColumn(tokens_col, T.split_tokens(F.col(work))).drop(work)
    return df if keep_text else df.drop(col)
