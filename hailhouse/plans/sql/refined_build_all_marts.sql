SELECT * FROM core_marts
