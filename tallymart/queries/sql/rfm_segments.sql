-- Each customer's scores and segment.
WITH profiles AS (SELECT *, 'today' AS as_of FROM {{customer_snapshot}})
SELECT customer_id, r_score, f_score, m_score, rfm_score, segment FROM {{scored_profiles}}
