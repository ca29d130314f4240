SELECT *, ingestion_timestamp AS dbt_valid_from, NULL::TIMESTAMP AS dbt_valid_to FROM silver_customers
