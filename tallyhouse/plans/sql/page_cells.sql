-- Reads `records`, each a JSON object with its section and position. One row per field.
WITH fields AS (
    SELECT section, position::INTEGER AS position, unnest(json_keys(record)) AS field, record FROM records
)
SELECT
    section, position, field,
    CASE WHEN json_type(record, field) = 'VARCHAR' THEN record ->> field END AS text_value,
    CASE WHEN text_value IS NULL THEN (record ->> field)::DECIMAL(38, 2)::DOUBLE END AS number_value
FROM fields
