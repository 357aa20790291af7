"""The text rules: documented examples, every stored training text against the
sequential Python statement of each rule, and random token sequences."""

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import text_reference as R
from compare import tables_dir
from mentionlens.operators import corpus
from mentionlens.sources.lexicons import Lexicons

VERBS = ["like", "go"]
ANTONYMS = {"good": "bad", "bad": "good", "happy": "sad", "sad": "happy",
            "much": "little", "little": "much"}


def run(spark, fn, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    return [r.text for r in fn(df).orderBy("id").collect()]


def test_clean_social_text_examples(spark):
    got = run(spark, corpus.clean_social_text, [
        "see https://x.example/a #deal now!! @john_doe",
        "sooo goood good baaad hmmmm xxxx skiing",
        "a htt://broken.example b  ＠fan c"])
    assert got == ["see deal now doe", "so god good bad hmm xxxx sking", "a b c"]


def test_tag_negated_verbs_example(spark):
    got = run(spark, lambda df: corpus.tag_negated_verbs(df, VERBS),
              ["like i don't like it isn't good not not go can't"])
    assert got == ["like i NOT_like it isnot good not NOT_go can't"]


@pytest.mark.parametrize("text, expected", [
    ("not very good", "bad"), ("isnot happy", "sad"), ("not very purple", "not purple"),
    ("not much", "little"), ("knot good", "bad"), ("not very", "not very"),
    ("nor the bad day", "good day"),
])
def test_resolve_negated_adjectives_examples(spark, text, expected):
    assert run(spark, lambda df: corpus.resolve_negated_adjectives(df, ANTONYMS), [text]) == [expected]


def test_keep_content_words_example(spark):
    got = run(spark, lambda df: corpus.keep_content_words(df, []),
              ["café NOT_go it's 42 ok abc1def"])
    assert got == ["caf NOT_go abc def"]


def test_keep_content_words_keeps_repeats(spark):
    got = run(spark, lambda df: corpus.keep_content_words(df, ["the"]), ["cat the cat dog the"])
    assert got == ["cat cat dog"]


def test_expand_slang_single_pass(spark):
    slang = {"u": "you", "you": "u u"}
    got = run(spark, lambda df: corpus.expand_slang(df, slang), ["u  and you"])
    assert got == ["you and u u"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rules_match_sequential_statement_on_stored_texts(spark, scale):
    folder = tables_dir(scale)
    con = duckdb.connect()
    lines = con.sql(f"SELECT lexicon, line_no, line FROM '{folder}/lexicon_lines.parquet'").fetchall()
    texts = con.sql(f"SELECT sample_id, text FROM '{folder}/labeled_texts.parquet'").fetchall()
    lex_py = R.load_lexicons(lines)
    lex = Lexicons.from_lines(spark.read.parquet(f"{folder}/lexicon_lines.parquet"))
    assert set(lex.stopwords) == lex_py["stopwords"]
    assert lex.antonyms == lex_py["antonyms"] and lex.slang == lex_py["slang"]
    df = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "id int, text string")
    checks = [
        (lambda d: corpus.expand_slang(d, lex.slang), lambda s: R.expand_slang(s, lex_py["slang"])),
        (corpus.clean_social_text, R.clean_social_text),
        (lambda d: corpus.tag_negated_verbs(d, lex.verbs),
         lambda s: R.tag_negated_verbs(s, lex_py["verbs"])),
        (lambda d: corpus.resolve_negated_adjectives(d, lex.antonyms),
         lambda s: R.resolve_negated_adjectives(s, lex_py["antonyms"])),
        (lambda d: corpus.keep_content_words(d, lex.stopwords),
         lambda s: R.keep_content_words(s, lex_py["stopwords"])),
    ]
    for fn, ref in checks:
        got = [r.text for r in fn(df).orderBy("id").collect()]
        assert got == [ref(t) for _, t in texts]
    toks = [list(r.tokens) for r in corpus.normalize_corpus(df, lex).orderBy("id").collect()]
    assert toks == [R.normalize(t, lex_py) for _, t in texts]


WORDS = ["not", "don't", "nor", "knot", "very", "much", "the", "good", "bad", "like", "go",
         "x", ""]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS), max_size=7), min_size=1, max_size=25))
def test_negation_rules_match_sequential_scan(spark, seqs):
    texts = [" ".join(s) for s in seqs]
    got_v = run(spark, lambda df: corpus.tag_negated_verbs(df, VERBS), texts)
    got_a = run(spark, lambda df: corpus.resolve_negated_adjectives(df, ANTONYMS), texts)
    assert got_v == [R.tag_negated_verbs(t, set(VERBS)) for t in texts]
    assert got_a == [R.resolve_negated_adjectives(t, ANTONYMS) for t in texts]


def test_no_python_udf_in_text_plan(spark):
    df = spark.createDataFrame([("x",)], "text string")
    lex = Lexicons(stopwords=["a"], verbs=VERBS, antonyms=ANTONYMS, slang={"u": "you"})
    plan = corpus.normalize_corpus(df, lex)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_joined_lexicons_match_inline_lexicons(spark, scale):
    folder = tables_dir(scale)
    lines = spark.read.parquet(f"{folder}/lexicon_lines.parquet")
    inline = Lexicons.from_lines(lines)
    joined = Lexicons.from_lines(lines, joined=True)
    assert all(not isinstance(getattr(inline, f), type(joined.slang)) for f in
               ("stopwords", "verbs", "antonyms", "slang"))
    texts = spark.read.parquet(f"{folder}/labeled_texts.parquet").select("sample_id", "text")

    def rows(df, col="text"):
        return sorted((r.sample_id, tuple(r[col]) if col == "tokens" else r[col])
                      for r in df.collect())

    for fn, attr in [(corpus.expand_slang, "slang"), (corpus.tag_negated_verbs, "verbs"),
                     (corpus.resolve_negated_adjectives, "antonyms"),
                     (corpus.keep_content_words, "stopwords")]:
        assert rows(fn(texts, getattr(joined, attr))) == rows(fn(texts, getattr(inline, attr))), attr
    assert rows(corpus.normalize_corpus(texts, joined), "tokens") == \
        rows(corpus.normalize_corpus(texts, inline), "tokens")
