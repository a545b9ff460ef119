"""The jobs, one module per domain. Each public job takes (spark, folder) and
returns a DataFrame; helpers take DataFrames so jobs compose."""
