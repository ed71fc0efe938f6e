-- Models repeated by repeated vehicle line codes.
, r AS (SELECT nameplate_code AS model, count(*) AS matches FROM vehicle_lines
        WHERE nameplate_code IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)
SELECT c.model, CAST(r.matches AS BIGINT) AS matches, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) * (r.matches - 1) AS BIGINT) AS extra_rows,
       CAST(sum(c.net_sales_price) * (r.matches - 1) AS DECIMAL(38,9)) AS extra_revenue
FROM costed c JOIN r ON c.model = r.model GROUP BY c.model, r.matches
