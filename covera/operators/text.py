"""Text operators on string columns.

Per-document work (cleaning, tokenising, lexicon scoring with negation and
boosters, polar words) is written with Spark's array and regex functions, so
it runs inside whole-stage code generation with no shuffle and no Python.
Corpus-level work (vocabularies, document frequencies, class likelihoods)
uses long ``(doc, term, count)`` tables and aggregations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Strip a leading RT, @handles, links and non-letters; lower-case; keep
    words of 3+ letters joined by single spaces."""
    t = F.regexp_replace(_c(c), r"(?i)^\s*RT\b", " ")
    t = F.regexp_replace(t, r"@[A-Za-z0-9_]+", "")
    t = F.regexp_replace(t, r"https?://\S*", " ")
    t = F.lower(F.regexp_replace(t, r"[^A-Za-z]", " "))
    words = F.filter(F.split(F.trim(t), r"\s+"), lambda w: F.length(w) >= 3)
    return F.array_join(words, " ")


def words(c) -> Column:
    """Space-separated words of a cleaned text (empty text gives [])."""
    return F.filter(F.split(_c(c), " "), lambda w: w != "")


def word_tokens(c) -> Column:
    """Lower-cased maximal runs of 2+ Unicode letters or digits."""
    return F.regexp_extract_all(F.lower(_c(c)), F.lit(r"[\p{L}\p{Nd}]{2,}"), 0)


def normalize_tokens(tokens, stop_words: Sequence[str], lemmas: Mapping[str, str]) -> Column:
    """Drop stop words, then replace words by their lemma."""
    stop = F.array(*[F.lit(s) for s in stop_words])
    lem = F.create_map(*[x for kv in lemmas.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    kept = F.filter(_c(tokens), lambda w: ~F.array_contains(stop, w))
    return F.transform(kept, lambda w: F.coalesce(F.element_at(lem, w), w))


def lexicon_map(lexicon: Mapping[str, float]) -> Column:
    return F.create_map(*[x for kv in lexicon.items() for x in (F.lit(kv[0]), F.lit(float(kv[1])))])


def lexicon_sum(tokens, lexicon: Mapping[str, float]) -> Column:
    """Sum of word valences; 0 when no word is in the lexicon."""
    lex = lexicon_map(lexicon)
    vals = F.transform(_c(tokens), lambda w: F.coalesce(F.element_at(lex, w), F.lit(0.0)))
    return F.aggregate(vals, F.lit(0.0), lambda acc, v: acc + v)


def with_polarity(df: DataFrame, tokens: str, lexicon: Mapping[str, float],
                  negators: Sequence[str], boosters: Sequence[str], negation: float = -0.74,
                  boost: float = 0.293, but_before: float = 0.5, but_after: float = 1.5
                  ) -> DataFrame:
    """Add ``compound, neg, neu, pos`` rule-based polarity columns.

    A lexicon word's valence is multiplied by ``negation`` when a negator is
    among the three previous words, then moved by ``boost`` in its direction
    when the previous word is a booster; with a 'but' in the text, words
    before the first 'but' count ``but_before`` and words after it
    ``but_after``.  ``compound = s / sqrt(s^2 + 15)``.  The work is staged in
    array columns so that each expression is evaluated once per row.
    """
    lex = lexicon_map(lexicon)
    neg = F.array(*[F.lit(w) for w in negators])
    boo = F.array(*[F.lit(w) for w in boosters])
    toks = F.col(tokens)

    def prev(i, back):
        return F.coalesce(F.when(i - back >= 0, F.element_at(toks, i - back + 1)), F.lit(""))

    tagged = F.transform(toks, lambda w, i: F.struct(
        F.element_at(lex, w).alias("b"),
        (F.array_contains(neg, prev(i, 1)) | F.array_contains(neg, prev(i, 2))
         | F.array_contains(neg, prev(i, 3))).alias("n"),
        F.array_contains(boo, prev(i, 1)).alias("x"),
        (i + 1).alias("p")))
    x = df.withColumn("_tag", tagged).withColumn("_but", F.array_position(toks, "but"))
    negated = F.transform("_tag", lambda t: F.struct(
        F.when(t["n"], t["b"] * negation).otherwise(t["b"]).alias("v"), t["x"].alias("x"),
        t["p"].alias("p")))
    x = x.withColumn("_neg", negated)
    but = F.col("_but")
    final = F.transform("_neg", lambda t: F.struct(
        (F.when(t["x"], t["v"] + F.signum(t["v"]) * boost).otherwise(t["v"])).alias("v"),
        t["p"].alias("p")))
    x = x.withColumn("_boost", final)
    scaled = F.transform("_boost", lambda t: (
        F.when(but == 0, t["v"]).when(t["p"] < but, t["v"] * but_before)
         .when(t["p"] > but, t["v"] * but_after).otherwise(t["v"])))
    x = x.withColumn("_vals", F.filter(scaled, lambda v: v.isNotNull()))
    x = x.withColumn("_s", F.aggregate("_vals", F.lit(0.0), lambda a, v: a + v))
    x = x.withColumn("_pos", F.aggregate("_vals", F.lit(0.0), lambda a, v: a + F.greatest(v, F.lit(0.0))))
    x = x.withColumn("_negs", F.aggregate("_vals", F.lit(0.0), lambda a, v: a + F.greatest(-v, F.lit(0.0))))
    x = x.withColumn("_neu", (F.size(toks) - F.size("_vals")).cast("double"))
    x = x.withColumn("_tot", F.col("_pos") + F.col("_negs") + F.col("_neu"))

    def share(c):
        return F.when(F.col("_tot") > 0, F.col(c) / F.col("_tot")).otherwise(F.lit(0.0))

    x = x.withColumn("compound", F.when(F.size("_vals") > 0,
                                        F.col("_s") / F.sqrt(F.col("_s") * F.col("_s") + 15.0))
                     .otherwise(F.lit(0.0)))
    x = (x.withColumn("neg", share("_negs")).withColumn("neu", share("_neu"))
         .withColumn("pos", share("_pos")))
    return x.drop("_tag", "_but", "_neg", "_boost", "_vals", "_s", "_pos", "_negs", "_neu", "_tot")


def sentiment_class(compound) -> Column:
    """1 below 0, 2 from 0 to 0.4, otherwise 3."""
    c = _c(compound)
    return F.when(c < 0, 1).when(c <= 0.4, 2).otherwise(3).cast("int")


def polar_words(tokens, lexicon: Mapping[str, float]) -> Column:
    """Struct of the most negative, first neutral and most positive word."""
    lex = lexicon_map(lexicon)
    toks = _c(tokens)
    tagged = F.transform(toks, lambda w, i: F.struct(F.element_at(lex, w).alias("v"),
                                                     i.alias("i"), w.alias("w")))
    negs = F.transform(F.filter(tagged, lambda t: t["v"] < 0),
                       lambda t: F.struct(t["v"].alias("k"), t["i"].alias("i"), t["w"].alias("w")))
    poss = F.transform(F.filter(tagged, lambda t: t["v"] > 0),
                       lambda t: F.struct((-t["v"]).alias("k"), t["i"].alias("i"), t["w"].alias("w")))
    neutral = F.filter(tagged, lambda t: t["v"].isNull())
    return F.struct(F.array_min(negs)["w"].alias("most_negative"),
                    F.get(neutral, 0)["w"].alias("neutral"),
                    F.array_min(poss)["w"].alias("most_positive"))


def term_counts(df: DataFrame, id_col: str, tokens: str) -> DataFrame:
    """Long bag of words ``(id, term, count)``."""
    return (df.select(id_col, F.explode(tokens).alias("term"))
            .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("count")))


def tfidf_long(counts: DataFrame, id_col: str, n_docs: Column, min_df: int) -> DataFrame:
    """Smoothed TF-IDF ``tf (ln((1+n)/(1+df)) + 1)``, unit L2 per document.

    ``counts`` is ``(id, term, count)``; ``n_docs`` a column holding the
    number of documents.  Only terms in at least ``min_df`` documents count.
    """
    df_t = counts.groupBy("term").agg(F.count(F.lit(1)).alias("_df")).where(F.col("_df") >= min_df)
    x = counts.join(df_t, "term")
    x = x.withColumn("_w", F.col("count") * (F.ln((1 + n_docs) / (1 + F.col("_df"))) + 1))
    norms = x.groupBy(id_col).agg(F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_norm"))
    return (x.join(norms, id_col).select(id_col, "term", (F.col("_w") / F.col("_norm")).alias("weight"))
            .where(F.col("weight") > 0))


def top_terms(counts: DataFrame, by: str, k: int) -> DataFrame:
    """``k`` most frequent terms per group, ties by term."""
    agg = counts.groupBy(by, "term").agg(F.sum("count").alias("count"))
    w = Window.partitionBy(by).orderBy(F.desc("count"), F.asc("term"))
    return (agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(by, F.col("rank").cast("int"), "term", "count"))


# --------------------------------------------------------------------------
# stored HTML
# --------------------------------------------------------------------------

def strip_noise(html) -> Column:
    """Drop scripts, styles and comments, whose text may look like markup."""
    h = F.regexp_replace(_c(html), r"(?is)<script\b.*?</script\s*>", " ")
    h = F.regexp_replace(h, r"(?is)<style\b.*?</style\s*>", " ")
    return F.regexp_replace(h, r"(?s)<!--.*?-->", " ")


def tag_text(fragment) -> Column:
    """Text of an HTML fragment: tags removed, white space collapsed."""
    return F.trim(F.regexp_replace(F.regexp_replace(_c(fragment), r"<[^>]*>", " "), r"\s+", " "))


def nav_links(html) -> Column:
    """Array of ``struct(href, text)`` of anchors with an href inside <nav>."""
    body = strip_noise(html)
    navs = F.array_join(F.regexp_extract_all(body, F.lit(r"(?is)<nav\b[^>]*>(.*?)</nav\s*>"), 1), " ")
    pattern = F.lit(r"(?is)<a\b([^>]*)>(.*?)</a\s*>")
    attrs = F.regexp_extract_all(navs, pattern, 1)
    inner = F.regexp_extract_all(navs, pattern, 2)
    pairs = F.arrays_zip(attrs.alias("a"), inner.alias("t"))
    href_re = r"""(?is)\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))"""
    links = F.transform(pairs, lambda p: F.struct(
        F.when(F.regexp_like(p["a"], F.lit(r"(?is)\bhref\s*=")),
               F.coalesce(F.nullif(F.regexp_extract(p["a"], href_re, 1), F.lit("")),
                          F.nullif(F.regexp_extract(p["a"], href_re, 2), F.lit("")),
                          F.regexp_extract(p["a"], href_re, 3))).alias("href"),
        tag_text(p["t"]).alias("text")))
    return F.filter(links, lambda s: s["href"].isNotNull())
