-- Each customer's recency, frequency and monetary value with their scores.
WITH profiles AS (SELECT *, 'today' AS as_of FROM {{customer_snapshot}})
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score, rfm_score FROM {{scored_profiles}}
