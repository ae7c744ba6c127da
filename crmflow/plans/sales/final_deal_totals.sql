SELECT pipeline, count(*) AS deals, count(amount) AS priced_deals, sum(amount) AS total_amount
FROM deals_final
GROUP BY pipeline
