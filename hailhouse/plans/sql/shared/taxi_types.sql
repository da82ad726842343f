SELECT unnest(['Green', 'Yellow']) AS taxi_type
