"""Reference SQL (DuckDB dialect) for the registry and manifest checks."""

REGISTRY_ENTRIES = """
entries AS (
  SELECT r.env, e.key AS silver_job,
         CASE WHEN regexp_full_match(json_extract_string(e.value, '$'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(e.value, '$') AS BIGINT) END AS job_id
  FROM job_registry r, json_each(r.silver_job_ids) e
)"""

REGISTRY_MERGE_SQL = "WITH" + REGISTRY_ENTRIES + """
SELECT env, silver_job,
       CASE WHEN count(*) = count(job_id) AND min(job_id) = max(job_id) THEN min(job_id) END AS job_id,
       CAST(count(*) AS INTEGER) AS n_entries,
       NOT (count(*) = count(job_id) AND min(job_id) = max(job_id)) AS conflicting
FROM entries GROUP BY env, silver_job
"""

REGISTRY_CHECK_SQL = "WITH" + REGISTRY_ENTRIES + """,
merged AS (
  SELECT silver_job, count(*) AS n, count(job_id) AS n_int, min(job_id) AS lo, max(job_id) AS hi
  FROM entries WHERE env = 'prod' GROUP BY silver_job
),
checked AS (
  SELECT m.silver_job,
         CASE WHEN g.n IS NULL THEN 'missing' WHEN g.n_int < g.n THEN 'invalid'
              WHEN g.lo <> g.hi THEN 'conflict' ELSE 'ok' END AS status, g.lo
  FROM dependency_manifest m LEFT JOIN merged g ON g.silver_job = m.silver_job
)
SELECT silver_job, CASE WHEN status = 'ok' THEN lo END AS job_id, status FROM checked
"""

MANIFEST_VALIDATION_SQL = """
WITH names AS (SELECT silver_job, unnest(requires) AS detail FROM dependency_manifest)
SELECT silver_job, 'empty_requires' AS problem, CAST(NULL AS VARCHAR) AS detail
FROM dependency_manifest WHERE len(requires) = 0
UNION ALL
SELECT silver_job, 'repeated_requirement', detail FROM names GROUP BY silver_job, detail HAVING count(*) > 1
UNION ALL
SELECT DISTINCT silver_job, 'never_reported', detail FROM names
WHERE detail IS NOT NULL AND detail NOT IN (SELECT job_name FROM load_outcomes WHERE job_name IS NOT NULL)
UNION ALL
SELECT silver_job, 'bad_sla', NULL FROM dependency_manifest
WHERE sla_hour_jst NOT BETWEEN 0 AND 23 OR sla_minute_jst NOT BETWEEN 0 AND 59
"""
