-- Rule mix per model.
SELECT model, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE cost_rule = 1) AS BIGINT) AS rule1,
       CAST(count(*) FILTER (WHERE cost_rule = 2) AS BIGINT) AS rule2,
       CAST(count(*) FILTER (WHERE cost_rule = 3) AS BIGINT) AS rule3,
       CAST(count(*) FILTER (WHERE cost_rule = 4) AS BIGINT) AS rule4,
       (count(*) FILTER (WHERE cost_rule IN (3, 4)))::DOUBLE / count(*) AS estimated_share
FROM costed GROUP BY model
