"""Round trips through the file formats the jobs write."""

import os
import tempfile

from newsweave.plans import corpus_jobs
from newsweave.sources.tables import read_articles_csv, unnamed_columns


def test_clean_corpus_csv_round_trip(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="corpus-"), "csv")
    written = corpus_jobs.clean_corpus_export(spark, small_dir, out_dir=out)
    back = read_articles_csv(spark, out, encoding="UTF-8").selectExpr("CAST(label AS INT) AS label", "content")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, written.collect()))


def test_unnamed_columns(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "title int, `Unnamed: 4` int, unnamed_5 int, _c7 int")
    assert unnamed_columns(df) == ["Unnamed: 4", "unnamed_5", "_c7"]
