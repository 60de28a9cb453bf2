-- Reads `folds`, with `held_out` for each doc_id. What the empty context of the suffix tree makes of each document.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(list_transform(
        words, lambda word: translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ), '')) AS token
    FROM $document_words JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT
    doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
