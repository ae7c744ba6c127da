SELECT CASE WHEN grouping(pipeline) = 1 THEN 'total'
            WHEN grouping(dealstage) = 1 THEN 'subtotal' ELSE 'stage' END AS level,
       pipeline, dealstage, count(*) AS deals, count(amount) AS priced_deals,
       sum(amount) AS total_amount, CAST(avg(amount) AS DOUBLE) AS mean_amount
FROM current_deals
GROUP BY ROLLUP (pipeline, dealstage)
