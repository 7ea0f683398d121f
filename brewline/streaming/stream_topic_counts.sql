-- The number of records in each result topic.
SELECT topic, count(*) AS records FROM downstream_topics GROUP BY topic
