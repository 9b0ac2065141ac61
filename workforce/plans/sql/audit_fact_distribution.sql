-- Fact rows per stored outcome value.
SELECT Attrition, CAST(COUNT(*) AS BIGINT) AS employees FROM wh_fact_snapshot GROUP BY ALL
ORDER BY employees DESC
