SELECT * FROM monthly_batches
