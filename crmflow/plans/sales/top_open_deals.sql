SELECT pipeline,
       CAST(row_number() OVER (PARTITION BY pipeline ORDER BY amount DESC, id) AS INTEGER) AS place,
       id, dealname, dealstage, amount,
       sum(amount) OVER (PARTITION BY pipeline) AS open_amount
FROM current_deals
WHERE is_open AND amount IS NOT NULL
QUALIFY place <= 10
