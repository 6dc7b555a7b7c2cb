"""Training, saving, loading and applying all classifiers, and reading raw files."""

import os
import tempfile
from newsweave.plans.corpus_jobs import load_raw_files


def test_raw_files_keep_every_value(spark):
    # Rows made up for the test.
    folder = tempfile.mkdtemp(prefix="raw-test-")
    files = {"fake.csv": 'title,text,subject,date,\n"A ""b"" c","two\r\nlines, caf\xe9",,x,\n', "true.csv": "title,text,subject,date,\n NA ,back\\slash,s,,9\n",
             "feed.tsv": 'title\ttext\tsubject\tdate\t\tlabel\nt\t"a\tb"\ts\td\t\t 1\n'}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="latin-1", newline="") as out:
            out.write(text)
    got = {tuple(r) for r in load_raw_files(spark, *[os.path.join(folder, name) for name in files]).collect()}
    assert got == {("fake", 'A "b" c', "two\r\nlines, caf\xe9", None, "x", "1"), ("true", " NA ", "back\\slash", "s", None, "0"),
                   ("feed", "t", "a\tb", "s", "d", " 1")}
