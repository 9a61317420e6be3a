WITH RECURSIVE
appearances AS (
    SELECT DISTINCT session_id, user_id FROM bronze_clickstream WHERE user_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM appearances AS a JOIN appearances AS b USING (session_id)
),
chains AS (
    SELECT DISTINCT user_id, user_id AS other FROM appearances
    UNION
    SELECT chains.user_id, links.other FROM chains JOIN links ON links.user_id = chains.other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM chains GROUP BY user_id
