"""Thresholds, explanations and rising terms against plain-Python statements of them."""

import datetime
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from newsweave.functions.text import document_terms_of
from newsweave.operators.messages import clean_records, decode_records, dedupe_records
from newsweave.operators.normalize import WordLists, add_normalized
from newsweave.operators.thresholds import threshold_report
from newsweave.plans import feed_jobs, insight_jobs


def _f1(rows, t):
    tp = sum(y for y, s in rows if s > t)
    wrong = sum((s > t) != y for y, s in rows)
    return 2 * tp / (2 * tp + wrong) if tp else 0.0


@pytest.mark.parametrize("model,labels", [("both", (0, 1)), ("only real", (0,)), ("only fake", (1,))])
def test_thresholds_match_all_pairs(spark, model, labels):
    dice = random.Random(3)
    rows = [(y, round(dice.gauss(y - 0.5, 1), dice.choice((1, 9)))) for y in dice.choices(labels, k=300)]
    got = threshold_report(spark.createDataFrame([(model, *r) for r in rows], "model string, label int, score double")).first()
    fake, real = [s for y, s in rows if y], [s for y, s in rows if not y]
    assert got.n_rows == 300 and got.current_f1 == pytest.approx(_f1(rows, 0))
    assert got.best_f1 == pytest.approx(max(_f1(rows, t) for t in [-99, *[s for _, s in rows]]))
    assert _f1(rows, got.threshold) == pytest.approx(got.best_f1)
    if fake and real:
        assert got.auc == pytest.approx(sum((a > b) + (a == b) / 2 for a in fake for b in real) / len(fake) / len(real))
    else:
        assert got.auc is None


def test_contributions_sum_to_the_score(spark, small_dir):
    per_model = {r.model: r.b for r in spark.read.parquet(f"{small_dir}/classifier_weights.parquet")
                 .groupBy("model").agg({"intercept": "max"}).toDF("model", "b").collect()}
    terms = defaultdict(list)
    for r in insight_jobs.explain_feed_predictions(spark, small_dir, top=1_000_000).collect():
        terms[r.row_no, r.model].append(r)
    for r in feed_jobs.score_feed_rows(spark, small_dir).collect():
        assert r.score == pytest.approx(per_model[r.model] + sum(t.contribution for t in terms.get((r.row_no, r.model), [])), abs=1e-9)
    top = defaultdict(list)
    for r in insight_jobs.explain_feed_predictions(spark, small_dir).collect():
        top[r.row_no, r.model].append((r["rank"], r.term))
    want = {k: [(n, r.term) for n, r in enumerate(sorted(v, key=lambda r: (-abs(r.contribution), r.term))[:5], 1)] for k, v in terms.items()}
    assert {k: sorted(v) for k, v in top.items()} == want


def test_rising_terms_match_exact_fractions(spark, mid_dir):
    records = clean_records(decode_records(dedupe_records(spark.read.parquet(f"{mid_dir}/news_messages.parquet")))).where("valid")
    rows = add_normalized(records.select("kafka_ts", "clean_text"), {"norm": "clean_text"}, WordLists.load(spark, mid_dir)) \
        .selectExpr("cast(kafka_ts as date) as day", "norm").withColumn("terms", document_terms_of("norm")).collect()
    total, held = Counter(r.day for r in rows), defaultdict(Counter)
    for r in rows:
        held[r.day].update(set(r.terms))
    want = []
    for day in total:
        week = [day - datetime.timedelta(k) for k in range(1, 8)]
        if before := sum(total[d] for d in week if d in total):
            rises = {t: Fraction(n, total[day]) - Fraction(sum(held[d][t] for d in week if d in total), before) for t, n in held[day].items()}
            best = sorted((t for t in rises if rises[t] > 0), key=lambda t: (-rises[t], t))[:20]
            want += [(day, k, t, held[day][t]) for k, t in enumerate(best, 1)]
    got = [(r.day, r["rank"], r.term, r.n_records) for r in insight_jobs.trending_stream_terms(spark, mid_dir).collect()]
    assert sorted(got) == sorted(want)
