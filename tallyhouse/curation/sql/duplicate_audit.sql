WITH judged AS (
    SELECT transaction_id AS id, delivered, place = 1 AND reason IS NULL AS kept FROM $assessed_sales
), repeated AS (
    SELECT id, count(*) AS raw_rows, count(DISTINCT delivered) AS distinct_rows, count(*) FILTER (kept) AS kept_rows
    FROM judged
    GROUP BY id
    HAVING count(*) > 1
), cells AS (
    SELECT id, unnest(range(21)) AS position, unnest(json_keys(to_json(delivered))) AS name, to_json(delivered) AS line
    FROM judged SEMI JOIN repeated USING (id)
), variety AS (
    SELECT id, position, name, count(DISTINCT [line ->> name]) AS different FROM cells GROUP BY ALL
)
SELECT
    id AS transaction_id, raw_rows, distinct_rows,
    coalesce(string_agg(name, ',' ORDER BY position) FILTER (different > 1), '') AS differing_columns, kept_rows
FROM repeated JOIN variety USING (id)
GROUP BY ALL
