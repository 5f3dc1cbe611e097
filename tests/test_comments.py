"""Comment labelling and text queries against SQL, the label model against
a row-level EM, and the weak-labelling job against gold labels."""

import os

import numpy as np
import pytest

from featureline.plans import comments as q
from featureline.sources.tables import read_table

CASES = [
    (q.comment_lf_votes, q.COMMENT_LF_VOTES_SQL),
    (q.comment_majority_vote, q.COMMENT_MAJORITY_VOTE_SQL),
    (q.comment_vote_histogram, q.COMMENT_VOTE_HISTOGRAM_SQL),
    (q.comment_label_buckets, q.COMMENT_LABEL_BUCKETS_SQL),
    (q.comment_lf_summary, q.COMMENT_LF_SUMMARY_SQL),
    (q.comment_slice_scores, q.COMMENT_SLICE_SCORES_SQL),
    (q.comment_lexicon_sentiment, q.COMMENT_LEXICON_SENTIMENT_SQL),
    (q.comment_person_tags, q.COMMENT_PERSON_TAGS_SQL),
    (q.comment_word_count, q.COMMENT_WORD_COUNT_SQL),
    (q.comment_split_by_video, q.COMMENT_SPLIT_BY_VIDEO_SQL),
    (q.comment_ngram_counts, q.COMMENT_NGRAM_COUNTS_SQL),
    (q.comment_tfidf, q.COMMENT_TFIDF_SQL),
    (q.comment_hash_tokens, q.COMMENT_HASH_TOKENS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_comment_query_matches_sql(spark, root, duck, matches, fn, sql):
    matches(fn(spark, root), duck, sql)


def _row_level_em(votes: np.ndarray, rounds: int = 500, tol: float = 1e-9) -> np.ndarray:
    n, m = votes.shape
    spam, ham = (votes == 1).sum(1), (votes == 0).sum(1)
    post = np.where(spam > ham, 1.0, np.where(ham > spam, 0.0, 0.5))
    for _ in range(rounds):
        w = np.stack([1 - post, post], 1)
        prior = w.mean(0)
        lik = np.tile(prior, (n, 1))
        for j in range(m):
            for o in (-1, 0, 1):
                hit = votes[:, j] == o
                theta = w[hit].sum(0) / w.sum(0)
                lik[hit] *= theta
        new = lik[:, 1] / lik.sum(1)
        moved = np.abs(new - post).max()
        post = new
        if moved <= tol:
            break
    return post


def test_label_model_matches_row_level_em(spark, root, duck):
    got = {r["comment_id"]: r for r in q.comment_label_model(spark, root).collect()}
    rows = duck.execute(f"WITH {q.VOTES_CTE} SELECT comment_id, votes FROM m ORDER BY comment_id").fetchall()
    votes = np.array([r[1] for r in rows])
    post = _row_level_em(votes)
    voted = (votes != -1).any(1)
    assert len(got) == voted.sum()
    for (cid, _), p, v in zip(rows, post, voted):
        if v:
            assert got[cid]["prob_spam"] == pytest.approx(p, abs=1e-6)
            assert got[cid]["train_label"] == (1 if p >= 0.5 else 0)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_weak_labeling_job_beats_majority(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    preds = {r["comment_id"]: r["pred"] for r in q.spam_weak_labeling_job(spark, root).collect()}
    gold = read_table(spark, root, "comments").where("video = 5 AND label IS NOT NULL").select("comment_id", "label").collect()
    acc = np.mean([preds[c] == y for c, y in gold])
    majority = max(np.mean([y == 1 for _, y in gold]), np.mean([y == 0 for _, y in gold]))
    assert acc > 0.8 and acc > majority
