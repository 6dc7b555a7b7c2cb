"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant runs over views named after the stored tables and returns the same
columns as the job of the same name; tests compare the two.
"""

DASHBOARD_OVERVIEW_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE label = prediction) AS BIGINT) AS correct,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE round_even(100.0 * count(*) FILTER (WHERE label = prediction) / count(*), 2) END AS accuracy_pct,
       CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS real_count,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS fake_count
FROM prediction_store
"""

PREDICTION_MODEL_STATS_SQL = """
SELECT model, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE label = prediction) AS BIGINT) AS correct,
       round_even(100.0 * count(*) FILTER (WHERE label = prediction) / count(*), 2) AS accuracy_pct
FROM prediction_store GROUP BY model
"""

PREDICTION_VERDICTS_SQL = """
SELECT id, model,
       CASE WHEN label = 1 THEN 'Fake' ELSE 'Real' END AS true_class,
       CASE WHEN prediction = 1.0 THEN 'Fake' ELSE 'Real' END AS predicted_class,
       CASE WHEN prediction = label THEN 'CORRECT' ELSE 'WRONG' END AS verdict
FROM prediction_store
"""

PARTITION_OFFSET_COVERAGE_SQL = """
SELECT topic, kafka_partition, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT kafka_offset) AS BIGINT) AS n_records,
       min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       CAST(max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS BIGINT) AS n_missing,
       CAST(count(*) - count(DISTINCT kafka_offset) AS BIGINT) AS n_repeated,
       max(kafka_offset) + 1 AS next_offset
FROM news_messages GROUP BY topic, kafka_partition
"""

OVERWRITTEN_EVALUATIONS_SQL = """
WITH w AS (SELECT DISTINCT * FROM evaluation_writes),
     k AS (SELECT batch_id, model, count(*) AS writes FROM w GROUP BY batch_id, model)
SELECT model, CAST(sum(writes) AS BIGINT) AS n_writes, CAST(count(*) AS BIGINT) AS n_current,
       CAST(sum(writes) - count(*) AS BIGINT) AS n_overwritten,
       CAST(count(*) FILTER (WHERE writes >= 2) AS BIGINT) AS n_reused_keys
FROM k GROUP BY model
"""

DUPLICATE_ARTICLE_TEXTS_SQL = """
WITH a AS (SELECT text FROM fake_articles UNION ALL SELECT text FROM true_articles)
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) - (count(DISTINCT text) + max(CASE WHEN text IS NULL THEN 1 ELSE 0 END)) AS BIGINT)
           AS n_duplicates
FROM a
"""

ARTICLE_TABLE_SHAPES_SQL = """
SELECT 'fake' AS dataset, CAST(count(*) AS BIGINT) AS n_rows, 5 AS n_columns FROM fake_articles
UNION ALL SELECT 'true', CAST(count(*) AS BIGINT), 5 FROM true_articles
UNION ALL SELECT 'all', CAST((SELECT count(*) FROM fake_articles) + (SELECT count(*) FROM true_articles) AS BIGINT), 5
"""

QUARANTINE_BAD_FEED_ROWS_SQL = """
WITH f AS (SELECT row_no, text, trim(label, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS l
           FROM news_feed),
     r AS (SELECT row_no, l,
                  CASE WHEN text IS NULL OR text = '' THEN 'no_text'
                       WHEN l IS NULL OR l = '' THEN 'no_label'
                       WHEN l NOT IN ('0', '1', '0.0', '1.0') THEN 'bad_label' END AS reason FROM f)
SELECT row_no, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN CASE WHEN l IN ('1', '1.0') THEN 1 ELSE 0 END END AS label_value
FROM r
"""

CONFLICTING_FEED_LABELS_SQL = """
WITH f AS (SELECT text, trim(label, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS l
           FROM news_feed WHERE text IS NOT NULL AND text <> ''),
     a AS (SELECT text, CASE WHEN l IN ('1', '1.0') THEN 1 ELSE 0 END AS v FROM f
           WHERE l IN ('0', '1', '0.0', '1.0'))
SELECT md5(text) AS text_md5, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE v = 1) AS BIGINT) AS n_fake,
       CAST(count(*) FILTER (WHERE v = 0) AS BIGINT) AS n_real,
       count(*) FILTER (WHERE v = 1) > 0 AND count(*) FILTER (WHERE v = 0) > 0 AS conflicting
FROM a GROUP BY text HAVING count(*) >= 2
"""
