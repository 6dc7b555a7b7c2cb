"""The normaliser and lemmas against a plain-Python statement of the same rules."""

import re
import string

import pyarrow.parquet as pq

from newsweave.plans import feed_jobs

RULES = [("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"), ("ches", "ch"), ("shes", "sh"),
         ("men", "man"), ("ies", "y"), ("s", "")]
SPACE = re.compile(r"[ \t\n\x0b\x0c\r\x1c-\x1f]+")


def _rewrites(w):
    return [w[: len(w) - len(old)] + new for old, new in RULES if w.endswith(old)]


def _lemma(t, lexicon, exceptions):
    def pick(cands):
        hits = [c for c in cands if c in lexicon]
        return min(hits, key=len) if hits else None

    if t in exceptions:
        return pick([t] + exceptions[t]) or t
    first = _rewrites(t)
    found = pick([t] + first)
    if found is None:
        found = pick([r2 for r in first for r2 in _rewrites(r)])
    return found or t


def _normalise(x, stops, lexicon, exceptions):
    if x is None:
        return ""
    x = x.lower().encode("ascii", "ignore").decode()
    x = re.sub(r"[0-9]", "", x).translate(str.maketrans("", "", string.punctuation))
    toks = [t for t in SPACE.split(x) if t and t not in stops]
    return " ".join(_lemma(t, lexicon, exceptions) for t in toks)


def test_feed_normalisation_matches_python(spark, mid_dir):
    stops = set(pq.read_table(f"{mid_dir}/stop_words.parquet").column("word").to_pylist())
    lexicon = set(pq.read_table(f"{mid_dir}/noun_lexicon.parquet").column("word").to_pylist())
    exc = pq.read_table(f"{mid_dir}/noun_exceptions.parquet").to_pylist()
    exceptions = {}
    for r in exc:
        exceptions.setdefault(r["form"], [])
        if r["lemma"] not in exceptions[r["form"]]:
            exceptions[r["form"]].append(r["lemma"])
    feed = pq.read_table(f"{mid_dir}/news_feed.parquet").to_pylist()
    got = {r.row_no: (r.title_norm, r.text_norm) for r in feed_jobs.normalize_feed_text(spark, mid_dir).collect()}
    assert len(got) == len(feed)
    for row in feed:
        want = (_normalise(row["title"], stops, lexicon, exceptions), _normalise(row["text"], stops, lexicon, exceptions))
        assert got[row["row_no"]] == want, row["row_no"]
