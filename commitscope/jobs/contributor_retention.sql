WITH active AS (
    SELECT DISTINCT "commit".committer.name AS name, CAST(date_trunc('month', "commit".committer.date) AS DATE) AS month
    FROM repo_commits WHERE "commit".committer.name IS NOT NULL AND "commit".committer.date IS NOT NULL
), cohorts AS (
    SELECT name, min(month) AS cohort FROM active GROUP BY name
), sizes AS (
    SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort
)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS active,
       any_value(cohort_size) AS cohort_size
FROM active JOIN cohorts USING (name) JOIN sizes USING (cohort) GROUP BY cohort, month
