-- Industry mix per state and its lift over the overall mix.
WITH r AS (SELECT DISTINCT * FROM market_records),
x AS (SELECT * FROM r WHERE industry IS NOT NULL),
c AS (SELECT state, industry, count(*) AS records FROM x GROUP BY ALL),
s AS (SELECT state, count(*) AS n FROM x GROUP BY ALL),
i AS (SELECT industry, count(*) AS n FROM x GROUP BY ALL),
t AS (SELECT count(*) AS n FROM x)
SELECT c.state, c.industry, c.records,
       CAST(c.records AS DOUBLE) / s.n AS share_in_group,
       CAST(i.n AS DOUBLE) / t.n AS overall_share,
       (CAST(c.records AS DOUBLE) / s.n) / (CAST(i.n AS DOUBLE) / t.n) AS lift
FROM c JOIN s USING (state) JOIN i USING (industry), t
