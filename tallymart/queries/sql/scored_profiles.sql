-- RFM scores and segments for a table named profiles, whose customers compete within each as_of.
WITH filled AS (
    SELECT *, coalesce(recency_days, max(recency_days) OVER (PARTITION BY as_of)) AS absence FROM profiles
), scored AS (
    SELECT
        *,
        greatest(count(*) OVER (PARTITION BY as_of) - 1, 1) AS rivals,
        greatest(1, ceil(5 * (rank() OVER (PARTITION BY as_of ORDER BY absence DESC) - 1) / rivals))::BIGINT AS r_score,
        greatest(1, ceil(5 * (rank() OVER (PARTITION BY as_of ORDER BY frequency) - 1) / rivals))::BIGINT AS f_score,
        greatest(1, ceil(5 * (rank() OVER (PARTITION BY as_of ORDER BY monetary) - 1) / rivals))::BIGINT AS m_score
    FROM filled
)
SELECT
    *,
    100 * r_score + 10 * f_score + m_score AS rfm_score,
    CASE
        WHEN least(r_score, f_score, m_score) >= 4 THEN 'Champions'
        WHEN r_score >= 4 AND f_score >= 3 THEN 'Loyal'
        WHEN r_score >= 3 AND m_score >= 4 THEN 'Big Spenders'
        WHEN r_score <= 2 AND f_score <= 2 THEN 'At Risk'
        WHEN r_score >= 4 AND f_score <= 2 THEN 'Potential Loyalist'
        ELSE 'Regular'
    END AS segment
FROM scored
