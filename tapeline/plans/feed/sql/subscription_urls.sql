SELECT
    config_id,
    concat(base_url, '?streams=', array_to_string(names, '/')) AS url,
    len(names)::INT AS streams
FROM (
    SELECT *, [lower(symbol) || '@aggTrade' FOR symbol IN symbols IF symbol IS NOT NULL] AS names
    FROM producer_configs
)
