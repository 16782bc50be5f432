-- The first day of the UTC quarter in which a snapshot was loaded.
date_trunc('quarter', timezone('UTC', ingestion_timestamp))::DATE
