"""Customer feedback jobs: cleaning, token tables, lexicon sentiment,
polar words, frequent terms, vectors, stored web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.operators import text
from covera.plans.marts import Book

# Word valences used by the lexicon scores (a small hand-made lexicon).
LEXICON = {
    "good": 1.9, "great": 3.1, "helpful": 1.8, "quick": 1.0, "happy": 2.7, "excellent": 3.2,
    "easy": 1.9, "fair": 1.3, "bad": -2.5, "slow": -1.2, "rude": -2.0, "poor": -2.1,
    "delay": -1.5, "unfair": -2.1, "terrible": -2.5, "worst": -3.1,
}
# Words that flip a following valence, and words that strengthen the next one.
NEGATORS = ["not", "never", "no"]
BOOSTERS = ["very", "extremely", "really"]
# Stop words removed and plural forms mapped to their lemma by normalisation.
STOP_WORDS = ["the", "was", "and", "for", "with", "about", "they", "this", "after"]
LEMMAS = {"payments": "payment", "claims": "claim", "delays": "delay", "agents": "agent",
          "letters": "letter"}


def unique_feedback(book: Book) -> DataFrame:
    """Feedback with reposts (same feedback_id) counted once."""
    return book.raw("feedback").dropDuplicates(["feedback_id"])


def cleaned(book: Book) -> DataFrame:
    fb = unique_feedback(book).where(F.col("text").isNotNull())
    return fb.select("feedback_id", text.clean_text("text").alias("clean_text"))


def stats(book: Book, min_words: int = 4) -> DataFrame:
    c = cleaned(book)
    return (c.select("feedback_id", "clean_text",
                     F.length("clean_text").alias("n_chars"),
                     F.size(text.words("clean_text")).alias("n_words"))
            .where(F.col("n_words") >= min_words))


def normalised(book: Book) -> DataFrame:
    return stats(book).select("feedback_id", text.normalize_tokens(
        text.words("clean_text"), STOP_WORDS, LEMMAS).alias("tokens"))


def polarity_rows(book: Book) -> DataFrame:
    c = cleaned(book).select("feedback_id", text.words("clean_text").alias("_w"))
    return score_polarity(c, "_w").select("feedback_id", "compound", "neg", "neu", "pos",
                                          "sentiment_class")


def score_polarity(df: DataFrame, tokens: str) -> DataFrame:
    """Polarity columns and the three-way class for a token column."""
    p = text.with_polarity(df, tokens, LEXICON, NEGATORS, BOOSTERS)
    return p.withColumn("sentiment_class", text.sentiment_class("compound"))


def lexicon_scores(book: Book) -> DataFrame:
    c = cleaned(book)
    return c.select("feedback_id", text.lexicon_sum(text.words("clean_text"), LEXICON).alias("score"))


def clean_feedback_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaned(Book(spark, base_dir))


def text_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats(Book(spark, base_dir)).select("feedback_id", "n_chars", "n_words")


def normalize_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalised(Book(spark, base_dir))


def bag_of_words_job(spark: SparkSession, base_dir: str) -> DataFrame:
    fb = unique_feedback(Book(spark, base_dir)).where(F.col("text").isNotNull())
    toks = fb.select("feedback_id", text.word_tokens("text").alias("tokens"))
    return text.term_counts(toks, "feedback_id", "tokens")


def tfidf_vectors_job(spark: SparkSession, base_dir: str, min_df: int = 10) -> DataFrame:
    norm = normalised(Book(spark, base_dir))
    counts = text.term_counts(norm, "feedback_id", "tokens")
    n = norm.agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.crossJoin(F.broadcast(n))
    return text.tfidf_long(counts, "feedback_id", F.col("_n"), min_df)


def lexicon_score_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return lexicon_scores(Book(spark, base_dir))


def feedback_polarity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return polarity_rows(Book(spark, base_dir))


def polar_words_job(spark: SparkSession, base_dir: str) -> DataFrame:
    c = cleaned(Book(spark, base_dir))
    return c.select("feedback_id", text.polar_words(text.words("clean_text"), LEXICON).alias("p")
                    ).select("feedback_id", "p.most_negative", "p.neutral", "p.most_positive")


def top_terms_job(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    book = Book(spark, base_dir)
    norm = normalised(book)
    cls = polarity_rows(book).select("feedback_id", "sentiment_class")
    counts = text.term_counts(norm, "feedback_id", "tokens").join(cls, "feedback_id")
    return text.top_terms(counts, "sentiment_class", k)


def page_links_job(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = Book(spark, base_dir).raw("pages")
    links = pages.select("page_id", F.posexplode(text.nav_links("html")).alias("pos", "l"))
    return links.select("page_id", (F.col("pos") + 1).cast("int").alias("position"),
                        "l.href", "l.text")


def extract_review_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heading and paragraphs of each stored page's article, with any rater
    location and date found in elements marked as such."""
    pages = Book(spark, base_dir).raw("pages")
    body = text.strip_noise(F.col("html"))
    article = F.coalesce(F.nullif(F.regexp_extract(body, r"(?is)<article\b[^>]*>(.*?)</article\s*>", 1),
                                  F.lit("")), body)
    heading = text.tag_text(F.regexp_extract(article, r"(?is)<h1\b[^>]*>(.*?)</h1\s*>", 1))
    # What precedes the first <p> is no paragraph.
    parts = F.filter(F.split(article, r"(?i)<p\b[^>]*>"), lambda s, i: i > 0)
    paras = F.filter(F.transform(parts, lambda s: text.tag_text(
        F.regexp_replace(s, r"(?is)<h1\b.*?</h1\s*>", " "))), lambda s: s != "")
    location = F.regexp_extract(body, r"""(?is)class\s*=\s*["'][^"']*location[^"']*["'][^>]*>(.*?)<""", 1)
    date = F.regexp_extract(body, r"""(?is)<time\b[^>]*>(.*?)</time""", 1)
    out = pages.select("page_id", "url", F.nullif(heading, F.lit("")).alias("heading"),
                       paras.alias("paragraphs"),
                       F.nullif(F.trim(location), F.lit("")).alias("rater_location"),
                       F.nullif(F.trim(date), F.lit("")).alias("review_date"))
    return out


def unify_feedback_job(spark: SparkSession, base_dir: str) -> DataFrame:
    fb = unique_feedback(Book(spark, base_dir)).where(F.col("source").isin("review", "post"))
    loc = F.trim("location")
    return fb.select("feedback_id", "source", "company",
                     F.when(F.length(loc) > 0, loc).alias("location"),
                     F.trim("text").alias("text"), "date")
