-- Both topics' messages; doc is the value if that is one complete JSON object.
SELECT *, CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text, NULL) END AS doc
FROM (
    SELECT 'click_topic' AS topic, *, try(decode(value)) AS text FROM click_topic
    UNION ALL
    SELECT 'order_topic', *, try(decode(value)) FROM order_topic
)
