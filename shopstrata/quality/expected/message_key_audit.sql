SELECT
    topic,
    count(id) AS messages,
    count(id) FILTER (key IS NULL) AS without_key,
    count(*) FILTER (key <> encode(id)) AS wrong_key,
    count(DISTINCT id) AS ids,
    count(DISTINCT id) FILTER (partitions > 1) AS split_ids,
    max(of_id) / count(*) AS largest_id_share
FROM (VALUES ('click_topic'), ('order_topic')) AS topics(topic)
LEFT JOIN (
    SELECT *,
        count(*) OVER same_id AS of_id,
        count(DISTINCT partition_id) OVER same_id AS partitions
    FROM (SELECT *, if(topic = 'click_topic', user_id, order_id) AS id FROM decoded_messages)
    WHERE id IS NOT NULL
    WINDOW same_id AS (PARTITION BY topic, id)
) USING (topic)
GROUP BY topic
