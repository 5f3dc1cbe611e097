"""Comment labelling jobs: rule votes, their summaries, a label model,
slices, lexicon and name rules, text features, and the whole weak-labelling
job that trains a spam classifier without gold labels."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.operators.aggregates import word_count
from featureline.operators.augment import augment, replace_names, replace_synonym, swap_adjectives
from featureline.operators.labeling import (accuracy_label_model, apply_lfs, keyword_rule, label_model, lexicon_scores, lf_summary,
                                            majority_vote, slice_scores, vote_counts, vote_histogram)
from featureline.operators.splits import split_by_group
from featureline.operators.text import (LETTER_RUN, WORD_TOKEN, bag_counts, md5_token_ids, ngrams, pad_truncate,
                                        regex_tokens, restrict_to, tfidf, token_count, whitespace_tokens)
from featureline.session import shared_path
from featureline.sources.files import read_tagged_files, read_text_csv
from featureline.sources.tables import load_table, read_table

RULE_NAMES = ["keyword_my", "keyword_subscribe", "keyword_link", "keyword_please", "keyword_song",
              "regex_check_out", "short_comment"]

EXPORT_COLUMNS = ["COMMENT_ID", "AUTHOR", "DATE", "CONTENT", "CLASS"]

# Sentiment lexicon used by the two sentiment rules.
POSITIVE_WORDS = ["amazing", "beautiful", "best", "great", "love", "incredible", "smooth", "favourite",
                  "masterpiece", "deep"]
NEGATIVE_WORDS = ["short", "fake", "bad", "boring", "worst"]


def comments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "comments")


def load_comment_exports(spark: SparkSession, path: str) -> DataFrame:
    """Comments of all CSV exports below ``path``, one folder per video. Headers are lower-cased,
    content becomes text and class label; video is the export's position in name order."""
    rows = read_tagged_files(spark, path, lambda p: read_text_csv(spark, p, EXPORT_COLUMNS), folders=True)
    named = rows.select(*[F.col(c).alias(c.lower()) for c in EXPORT_COLUMNS], "file_number")
    return named.select("comment_id", "author", "date", F.col("content").alias("text"), F.col("class").cast("long").alias("label"),
                        F.col("file_number").cast("long").alias("video"))


def lower_text(col: str = "text") -> Column:
    return F.lower(F.col(col))


def check_then_out(text: Column) -> Column:
    """'check' followed anywhere later (line breaks included) by 'out'."""
    return text.rlike(r"(?s)check.*out")


def spam_rules() -> dict[str, Column]:
    t = lower_text()
    return {
        "keyword_my": keyword_rule(t, ["my"], 1),
        "keyword_subscribe": keyword_rule(t, ["subscribe"], 1),
        "keyword_link": keyword_rule(t, ["http"], 1),
        "keyword_please": keyword_rule(t, ["please", "plz"], 1),
        "keyword_song": keyword_rule(t, ["song"], 0),
        "regex_check_out": F.when(check_then_out(t), 1).otherwise(-1),
        "short_comment": F.when(token_count("text") < 5, 0).otherwise(-1),
    }


def votes_of(df: DataFrame, keep=("comment_id",)) -> DataFrame:
    return apply_lfs(df, spam_rules(), list(keep))


VOTES_CTE = """v AS (SELECT comment_id, label, video, text, lower(text) AS t,
  len(list_filter(regexp_split_to_array(text, '\\s+'), lambda s: s <> '')) AS n_tok FROM comments),
m AS (SELECT comment_id, label, video, text, t, n_tok, [
  CASE WHEN contains(t, 'my') THEN 1 ELSE -1 END,
  CASE WHEN contains(t, 'subscribe') THEN 1 ELSE -1 END,
  CASE WHEN contains(t, 'http') THEN 1 ELSE -1 END,
  CASE WHEN contains(t, 'please') OR contains(t, 'plz') THEN 1 ELSE -1 END,
  CASE WHEN contains(t, 'song') THEN 0 ELSE -1 END,
  CASE WHEN instr(t, 'check') > 0 AND instr(substr(t, instr(t, 'check') + 5), 'out') > 0 THEN 1 ELSE -1 END,
  CASE WHEN n_tok < 5 THEN 0 ELSE -1 END] AS votes FROM v),
mv AS (SELECT *, len(list_filter(votes, lambda x: x = 1)) AS n_spam, len(list_filter(votes, lambda x: x = 0)) AS n_ham,
       CASE WHEN len(list_filter(votes, lambda x: x = 1)) > len(list_filter(votes, lambda x: x = 0)) THEN 1
            WHEN len(list_filter(votes, lambda x: x = 1)) < len(list_filter(votes, lambda x: x = 0)) THEN 0
            ELSE -1 END AS pred FROM m)"""


# ---------------------------------------------------------------- rule votes and summaries
def comment_lf_votes(spark: SparkSession, root: str) -> DataFrame:
    """Label matrix of the seven keyword, pattern and length rules."""
    return votes_of(comments(spark, root))


COMMENT_LF_VOTES_SQL = f"WITH {VOTES_CTE} SELECT comment_id, votes FROM m"


def comment_majority_vote(spark: SparkSession, root: str) -> DataFrame:
    """Spam and ham vote counts and the strict-majority class per comment."""
    v = votes_of(comments(spark, root))
    n_spam, n_ham = vote_counts()
    return v.select("comment_id", n_spam.alias("n_spam"), n_ham.alias("n_ham"), majority_vote().alias("pred"))


COMMENT_MAJORITY_VOTE_SQL = (f"WITH {VOTES_CTE} SELECT comment_id, CAST(n_spam AS INTEGER) AS n_spam, "
                             f"CAST(n_ham AS INTEGER) AS n_ham, CAST(pred AS INTEGER) AS pred FROM mv")


def comment_vote_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Comments per number of non-abstaining votes."""
    return vote_histogram(votes_of(comments(spark, root)))


COMMENT_VOTE_HISTOGRAM_SQL = f"""WITH {VOTES_CTE}
SELECT CAST(len(list_filter(votes, lambda x: x <> -1)) AS INTEGER) AS n_votes, CAST(count(*) AS BIGINT) AS n_rows,
       count(*) / (SELECT count(*) FROM m) AS share FROM m GROUP BY 1"""


def comment_label_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Labelled comments grouped by (gold label, majority prediction)."""
    v = votes_of(comments(spark, root), ["comment_id", "label"]).where(F.col("label").isNotNull())
    return v.groupBy(F.col("label").cast("int").alias("label"), majority_vote().alias("pred")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("comment_id").alias("example_id"))


COMMENT_LABEL_BUCKETS_SQL = f"""WITH {VOTES_CTE}
SELECT CAST(label AS INTEGER) AS label, CAST(pred AS INTEGER) AS pred, CAST(count(*) AS BIGINT) AS n_rows,
       min(comment_id) AS example_id FROM mv WHERE label IS NOT NULL GROUP BY 1, 2"""


def comment_lf_summary(spark: SparkSession, root: str) -> DataFrame:
    """Polarity, coverage, overlaps, conflicts and accuracy of each rule."""
    v = votes_of(comments(spark, root), ["comment_id", "label"])
    return lf_summary(v, RULE_NAMES, "label")


def _summary_sql() -> str:
    parts = []
    for j, name in enumerate(RULE_NAMES, start=1):
        v = f"votes[{j}]"
        conflict = f"(({v} = 1 AND n_ham > 0) OR ({v} = 0 AND n_spam > 0))"
        parts.append(
            f"SELECT '{name}' AS rule, coalesce(list_sort(list(DISTINCT {v}) FILTER (WHERE {v} <> -1)), []) AS polarity, "
            f"count(*) FILTER (WHERE {v} <> -1) / count(*) AS coverage, "
            f"count(*) FILTER (WHERE {v} <> -1 AND n_spam + n_ham > 1) / count(*) AS overlaps, "
            f"count(*) FILTER (WHERE {v} <> -1 AND {conflict}) / count(*) AS conflicts, "
            f"CAST(count(*) FILTER (WHERE {v} <> -1 AND label = {v}) AS BIGINT) AS correct, "
            f"CAST(count(*) FILTER (WHERE {v} <> -1 AND label <> {v}) AS BIGINT) AS incorrect, "
            f"count(*) FILTER (WHERE {v} <> -1 AND label = {v}) / nullif(count(*) FILTER (WHERE {v} <> -1 "
            f"AND label IS NOT NULL), 0) AS accuracy FROM mv")
    return f"WITH {VOTES_CTE}\n" + "\nUNION ALL\n".join(parts)


COMMENT_LF_SUMMARY_SQL = _summary_sql()


def comment_label_model(spark: SparkSession, root: str) -> DataFrame:
    """Spam posterior and hard training label of every voted comment from a
    Dawid-Skene model fitted on the votes alone."""
    v = votes_of(comments(spark, root))
    scored = label_model(v)
    voted = scored.where(F.exists("votes", lambda x: x != -1))
    return voted.select("comment_id", F.col("prob_1").alias("prob_spam"),
                        F.when(F.col("prob_1") >= 0.5, 1).otherwise(0).cast("int").alias("train_label"))


def slice_membership(df: DataFrame) -> DataFrame:
    """One boolean column per slice for every comment."""
    return df.select("*", (token_count("text") < 5).alias("short_comment"),
                     lower_text().contains("http").alias("has_link"),
                     F.col("text").rlike("[^\\x00-\\x7F]").alias("non_ascii"), F.lit(True).alias("overall"))


def comment_slice_scores(spark: SparkSession, root: str) -> DataFrame:
    """F1 of the majority-vote predictions overall and per slice."""
    v = votes_of(comments(spark, root), ["comment_id", "label", "text"])
    pred = F.when(majority_vote() == 1, 1).otherwise(0)
    members = slice_membership(v.withColumn("pred", pred))
    names = ["short_comment", "has_link", "non_ascii", "overall"]
    return slice_scores(members, {n: F.col(n) for n in names}, "label", "pred")


def _slice_sql() -> str:
    conds = {"short_comment": "n_tok < 5", "has_link": "contains(t, 'http')",
             "non_ascii": "regexp_matches(text, '[^\\x00-\\x7F]')", "overall": "true"}
    parts = []
    for name, cond in conds.items():
        p = "(CASE WHEN pred = 1 THEN 1 ELSE 0 END)"
        parts.append(
            f"SELECT '{name}' AS slice, CAST(count(*) AS BIGINT) AS n_rows, "
            f"coalesce(2 * count(*) FILTER (WHERE label = 1 AND {p} = 1) / nullif(2 * count(*) FILTER (WHERE label = 1 "
            f"AND {p} = 1) + count(*) FILTER (WHERE label <> 1 AND {p} = 1) + count(*) FILTER (WHERE label = 1 "
            f"AND {p} <> 1), 0), 0.0) AS f1 FROM mv WHERE label IS NOT NULL AND {cond}")
    return f"WITH {VOTES_CTE}\n" + "\nUNION ALL\n".join(parts)


COMMENT_SLICE_SCORES_SQL = _slice_sql()


# ---------------------------------------------------------------- lexicon and name rules
def comment_lexicon_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon polarity and subjectivity and the two sentiment rules."""
    df = comments(spark, root)
    polarity, subjectivity = lexicon_scores(regex_tokens("text", LETTER_RUN), POSITIVE_WORDS, NEGATIVE_WORDS)
    out = df.select("comment_id", polarity.alias("polarity"), subjectivity.alias("subjectivity"))
    return out.select("*", F.when(F.col("polarity") > 0.9, 0).otherwise(-1).cast("int").alias("rule_polarity"),
                      F.when(F.col("subjectivity") >= 0.5, 0).otherwise(-1).cast("int").alias("rule_subjectivity"))


def _sentiment_sql() -> str:
    pos = ", ".join(f"'{w}'" for w in POSITIVE_WORDS)
    neg = ", ".join(f"'{w}'" for w in NEGATIVE_WORDS)
    return f"""
WITH t AS (SELECT comment_id, regexp_extract_all(lower(text), '\\p{{L}}+') AS toks FROM comments),
c AS (SELECT comment_id, len(list_filter(toks, lambda x: list_contains([{pos}], x))) AS p,
             len(list_filter(toks, lambda x: list_contains([{neg}], x))) AS q, len(toks) AS n FROM t),
s AS (SELECT comment_id, CASE WHEN p + q > 0 THEN (p - q) / (p + q) ELSE 0.0 END AS polarity,
             CASE WHEN n > 0 THEN (p + q) / n ELSE 0.0 END AS subjectivity FROM c)
SELECT comment_id, polarity, subjectivity, CAST(CASE WHEN polarity > 0.9 THEN 0 ELSE -1 END AS INTEGER) AS rule_polarity,
       CAST(CASE WHEN subjectivity >= 0.5 THEN 0 ELSE -1 END AS INTEGER) AS rule_subjectivity FROM s"""


COMMENT_LEXICON_SENTIMENT_SQL = _sentiment_sql()


def name_lexicon(df: DataFrame) -> DataFrame:
    """Lower-cased first words of author names that contain a space."""
    return (df.where(F.col("author").contains(" "))
            .select(F.lower(F.split(F.col("author"), " ").getItem(0)).alias("token")).distinct()
            .where(F.col("token") != ""))


def comment_person_tags(spark: SparkSession, root: str) -> DataFrame:
    """Person names found in each comment from the author-name lexicon, and
    a ham vote for short comments that mention one."""
    df = comments(spark, root)
    words = df.select("comment_id", F.transform(whitespace_tokens("text", lower=True),
                                                lambda t: F.regexp_replace(t, r"^[^\p{L}]+|[^\p{L}]+$", ""))
                      .alias("toks"))
    lexicon = name_lexicon(df)
    found = (words.select("comment_id", F.posexplode("toks").alias("pos", "token")).join(lexicon, "token")
             .groupBy("comment_id").agg(F.sort_array(F.collect_list(F.struct("pos", "token"))).alias("_p")))
    out = words.join(found, "comment_id", "left").select(
        "comment_id", F.size("toks").cast("int").alias("n_tokens"),
        F.coalesce(F.transform("_p", lambda x: x["token"]), F.array().cast("array<string>")).alias("persons"))
    vote = F.when((F.col("n_tokens") < 20) & (F.size("persons") > 0), 0).otherwise(-1).cast("int")
    return out.withColumn("has_person_vote", vote)


COMMENT_PERSON_TAGS_SQL = """
WITH lex AS (SELECT DISTINCT lower(split_part(author, ' ', 1)) AS token FROM comments
             WHERE contains(author, ' ') AND lower(split_part(author, ' ', 1)) <> ''),
w AS (SELECT comment_id, list_transform(list_filter(regexp_split_to_array(lower(text), '\\s+'), lambda s: s <> ''),
             lambda t: regexp_replace(t, '^[^\\p{L}]+|[^\\p{L}]+$', '', 'g')) AS toks FROM comments),
e AS (SELECT comment_id, unnest(toks) AS token, generate_subscripts(toks, 1) AS pos FROM w),
f AS (SELECT comment_id, list(e.token ORDER BY pos) AS persons FROM e JOIN lex ON e.token = lex.token GROUP BY 1)
SELECT w.comment_id, CAST(len(toks) AS INTEGER) AS n_tokens, coalesce(persons, []) AS persons,
       CAST(CASE WHEN len(toks) < 20 AND len(coalesce(persons, [])) > 0 THEN 0 ELSE -1 END AS INTEGER)
         AS has_person_vote
FROM w LEFT JOIN f ON w.comment_id = f.comment_id
"""


# ---------------------------------------------------------------- augmentation
# Adjectives that may be swapped with each other: the sentiment lexicon plus
# common descriptive words of short comments.
AUGMENT_ADJECTIVES = POSITIVE_WORDS + NEGATIVE_WORDS + [
    "good", "nice", "awesome", "cool", "funny", "new", "old", "big", "little", "real", "true", "happy", "sad",
    "perfect", "wonderful", "cute", "sweet", "hot", "crazy", "epic"]

# One synonym per word, used by the synonym replacement transform.
AUGMENT_SYNONYMS = {
    "great": ["outstanding"], "good": ["fine"], "nice": ["pleasant"], "awesome": ["terrific"], "best": ["finest"],
    "love": ["adore"], "like": ["enjoy"], "song": ["tune"], "music": ["melody"], "video": ["clip"],
    "watch": ["view"], "check": ["examine"], "funny": ["amusing"], "beautiful": ["lovely"], "amazing": ["astonishing"],
    "bad": ["poor"], "boring": ["dull"], "happy": ["glad"], "sad": ["unhappy"], "big": ["large"],
    "little": ["small"], "help": ["assist"], "world": ["globe"], "people": ["folks"], "channel": ["station"]}

AUGMENT_POOL_SIZE = 50


def replacement_names(df: DataFrame, size: int = AUGMENT_POOL_SIZE) -> list[str]:
    """A pool of full author names (first and last), the ``size`` first by a
    seeded hash order; the pool size bounds what reaches the driver."""
    authors = (df.where(F.col("author").rlike(r"^\p{L}+ \p{L}+$")).select("author").distinct()
               .orderBy(F.md5(F.concat(F.lit("pool:"), F.col("author")))).limit(size))
    return [r["author"] for r in authors.collect()]


def names_by_text(df: DataFrame) -> DataFrame:
    """Distinct texts that mention a person name from the author-name
    lexicon, with the lower-case names found."""
    texts = df.select("text").distinct()
    toks = texts.select("text", F.explode(F.transform(whitespace_tokens("text", lower=True), lambda t: F.regexp_replace(
        t, r"^[^\p{L}]+|[^\p{L}]+$", ""))).alias("token"))
    lexicon = name_lexicon(df)
    return toks.join(lexicon, "token").groupBy("text").agg(F.array_sort(F.collect_set("token")).alias("_names"))


def comment_augment(spark: SparkSession, root: str) -> DataFrame:
    """Each comment plus two augmented copies (``copy`` 1 and 2), each made
    by two transforms drawn uniformly from name replacement, adjective swap
    and synonym replacement. A copy where every drawn transform found
    nothing to change is dropped; labels carry over unchanged."""
    df = comments(spark, root)
    found = names_by_text(df)
    tagged = df.join(found, "text", "left")
    transforms = [replace_names("_names", replacement_names(df)), swap_adjectives(AUGMENT_ADJECTIVES),
                  replace_synonym(AUGMENT_SYNONYMS)]
    out = augment(tagged, "comment_id", "text", transforms, n=2, length=2)
    return out.select("comment_id", "author", "date", "video", "label", "text", "copy")


# ---------------------------------------------------------------- text features
def comment_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Case-sensitive counts of [a-zA-Z']+ words over all comments."""
    return word_count(comments(spark, root), "text")


COMMENT_WORD_COUNT_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS count FROM (SELECT unnest(regexp_extract_all(text, '[a-zA-Z'']+')) AS word
FROM comments) GROUP BY word
"""


def comment_split_by_video(spark: SparkSession, root: str) -> DataFrame:
    """Videos 1-4 train, video 5 test, others 'other'."""
    df = comments(spark, root)
    split = F.when(F.col("video").between(1, 4), "train").when(F.col("video") == 5, "test").otherwise("other")
    return df.select("comment_id", "video", split.alias("split"))


COMMENT_SPLIT_BY_VIDEO_SQL = """
SELECT comment_id, video, CASE WHEN video BETWEEN 1 AND 4 THEN 'train' WHEN video = 5 THEN 'test' ELSE 'other' END
  AS split FROM comments
"""


def comment_ngram_counts(spark: SparkSession, root: str) -> DataFrame:
    """1- to 5-gram counts of every comment over the training vocabulary."""
    df = comments(spark, root)
    bag = bag_counts(df.select("comment_id", "video", regex_tokens("text", WORD_TOKEN).alias("toks")),
                     "comment_id", ngrams(F.col("toks"), 1, 5), "ngram")
    train_ids = df.where(F.col("video").between(1, 4)).select("comment_id")
    vocab = bag.join(train_ids, "comment_id", "left_semi").select("ngram").distinct()
    return restrict_to(bag, vocab, "ngram")


def _ngram_sql() -> str:
    parts = [f"SELECT comment_id, video, list_transform(range(1, len(toks) - {n - 1} + 1), "
             f"lambda i: array_to_string(toks[i:i + {n - 1}], ' ')) AS g FROM t" for n in range(1, 6)]
    return f"""
WITH t AS (SELECT comment_id, video, regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}') AS toks FROM comments),
g AS (SELECT comment_id, video, unnest(g) AS ngram FROM ({' UNION ALL '.join(parts)})),
b AS (SELECT comment_id, ngram, count(*) AS count FROM g GROUP BY 1, 2),
v AS (SELECT DISTINCT ngram FROM g WHERE video BETWEEN 1 AND 4)
SELECT comment_id, ngram, CAST(count AS BIGINT) AS count FROM b WHERE ngram IN (SELECT ngram FROM v)"""


COMMENT_NGRAM_COUNTS_SQL = _ngram_sql()


def comment_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """L2-normalized TF-IDF over the 5000 most frequent training words."""
    df = comments(spark, root)
    bag = bag_counts(df, "comment_id", regex_tokens("text", WORD_TOKEN), "term")
    train_ids = df.where(F.col("video").between(1, 4)).select("comment_id")
    return tfidf(bag, "comment_id", "term", train_ids, 5000)


COMMENT_TFIDF_SQL = """
WITH b AS (SELECT comment_id, term, count(*) AS c FROM (SELECT comment_id,
             unnest(regexp_extract_all(lower(text), '[\\p{L}\\p{N}_]{2,}')) AS term FROM comments) GROUP BY 1, 2),
tr AS (SELECT comment_id FROM comments WHERE video BETWEEN 1 AND 4),
s AS (SELECT term, sum(c) AS tot, count(*) AS df FROM b WHERE comment_id IN (SELECT comment_id FROM tr) GROUP BY term),
top AS (SELECT term, ln((1 + (SELECT count(*) FROM tr)) / (1 + df)) + 1 AS idf FROM s ORDER BY tot DESC, term LIMIT 5000),
w AS (SELECT comment_id, b.term, c * idf AS w FROM b JOIN top ON b.term = top.term)
SELECT comment_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY comment_id)) AS weight FROM w
"""


def comment_hash_tokens(spark: SparkSession, root: str) -> DataFrame:
    """30 hashed token ids with a mask and the label, for a text classifier."""
    df = comments(spark, root)
    toks = whitespace_tokens(F.regexp_replace(F.lower(F.col("text")), r"\p{P}", ""))
    ids, mask = pad_truncate(md5_token_ids(toks, 29999, 1), 30, 0)
    return df.select("comment_id", ids.alias("ids"), mask.alias("mask"), F.col("label").cast("int").alias("label"))


COMMENT_HASH_TOKENS_SQL = """
WITH t AS (SELECT comment_id, label, list_filter(regexp_split_to_array(regexp_replace(lower(text), '\\p{P}', '', 'g'),
             '\\s+'), lambda s: s <> '') AS toks FROM comments),
i AS (SELECT comment_id, label, list_transform(toks[1:30], lambda x: CAST((('0x' || substr(md5(x), 1, 8))::BIGINT % 29999)
             + 1 AS INTEGER)) AS ids FROM t)
SELECT comment_id, list_concat(ids, list_transform(range(30 - len(ids)), lambda x: 0)) AS ids,
       list_concat(list_transform(ids, lambda x: 1), list_transform(range(30 - len(ids)), lambda x: 0)) AS mask,
       CAST(label AS INTEGER) AS label FROM i
"""


# ---------------------------------------------------------------- the whole job
def labelling_matrix(spark: SparkSession, root: str) -> DataFrame:
    """comment_id, text, video and the votes of all ten rules: keywords, patterns and length,
    a mentioned person, and the two sentiment rules."""
    df = comments(spark, root)
    others = comment_person_tags(spark, root).select("comment_id", "has_person_vote").join(
        comment_lexicon_sentiment(spark, root).select("comment_id", "rule_polarity", "rule_subjectivity"), "comment_id")
    rules = spam_rules() | {c: F.col(c) for c in others.columns[1:]}
    return apply_lfs(df.join(others, "comment_id"), rules, ["comment_id", "text", "video"])


def spam_weak_labeling_job(spark: SparkSession, root: str) -> DataFrame:
    """Rules → label model → training labels → word-feature classifier;
    scores the test video. Gold labels are never read."""
    base = shared_path(spark, "spam_job")
    matrix = load_table(split_by_group(labelling_matrix(spark, root), F.col("video").between(1, 4)), f"{base}/label_matrix")
    # Rows where every rule abstained carry no evidence and are left out of the fit.
    voted = matrix.where((F.col("split") == "train") & F.exists("votes", lambda x: x != -1))
    labelled = accuracy_label_model(voted).select(
        "comment_id", "text", F.when(F.col("prob_1") >= 0.5, 1.0).otherwise(0.0).alias("train_label"))
    labelled.write.mode("overwrite").parquet(f"{base}/training_labels")
    stored = spark.read.parquet(f"{base}/training_labels")
    # Balanced class weights: the rules cover spam far more often than ham,
    # and an unweighted fit would mostly learn that imbalance.
    shares = {r["train_label"]: r["n"] for r in stored.groupBy("train_label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(shares.values())
    weight = F.create_map(*[x for k, v in shares.items() for x in (F.lit(k), F.lit(total / (len(shares) * v)))])
    stored = stored.withColumn("weight", weight[F.col("train_label")])
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\p{L}\p{N}_]{2,}", gaps=False,
                       toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="train_label", weightCol="weight", regParam=0.01,
                           maxIter=100),
    ])
    model = pipeline.fit(stored)
    model.write().overwrite().save(f"{base}/classifier")
    reloaded = PipelineModel.load(f"{base}/classifier")
    test = matrix.where(F.col("split") == "test").select("comment_id", "text")
    scored = reloaded.transform(test)
    return scored.select("comment_id", F.col("prediction").cast("int").alias("pred"),
                         vector_to_array("probability").getItem(1).alias("prob_spam"))

