SELECT label AS payment_type, total AS total_payment
FROM core_marts
WHERE mart = 'payment_method_type'
