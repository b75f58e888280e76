-- Valid activity events, one per topic position.
WITH decoded AS (
    WITH m AS (
        SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM activity_messages
    ), t AS (
        SELECT *, try(decode(value)) AS txt FROM m
    ), j AS (
        SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj FROM t
    ), k AS (
        SELECT *,
               json_type(obj, '$.id') AS k_id, json_type(obj, '$.userId') AS k_user, json_type(obj, '$.repoId') AS k_repo,
               json_type(obj, '$.createdAt') AS k_created, json_type(obj, '$.eventType') AS k_type,
               json_type(obj, '$.login') AS k_login, json_type(obj, '$.avatar') AS k_avatar,
               json_type(obj, '$.repoName') AS k_name, json_type(obj, '$.commentBody') AS k_comment,
               json_type(obj, '$.prBody') AS k_pr, json_type(obj, '$.language') AS k_lang,
               json_type(obj, '$.commitMessages') AS k_commits
        FROM j
    ), r AS (
        SELECT *,
            CASE
                WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
                WHEN obj IS NULL THEN 'malformed'
                WHEN coalesce(k_id, 'NULL') = 'NULL' OR coalesce(k_user, 'NULL') = 'NULL' OR coalesce(k_repo, 'NULL') = 'NULL'
                  OR coalesce(k_created, 'NULL') = 'NULL' OR coalesce(k_type, 'NULL') = 'NULL' OR coalesce(k_login, 'NULL') = 'NULL'
                  OR coalesce(k_avatar, 'NULL') = 'NULL' OR coalesce(k_name, 'NULL') = 'NULL' OR coalesce(k_comment, 'NULL') = 'NULL'
                  OR coalesce(k_pr, 'NULL') = 'NULL' OR coalesce(k_lang, 'NULL') = 'NULL' OR coalesce(k_commits, 'NULL') = 'NULL'
                  THEN 'missing'
                WHEN k_id NOT IN ('BIGINT', 'UBIGINT') OR k_user NOT IN ('BIGINT', 'UBIGINT') OR k_repo NOT IN ('BIGINT', 'UBIGINT')
                  OR k_created <> 'VARCHAR' OR k_type <> 'VARCHAR' OR k_login <> 'VARCHAR' OR k_avatar <> 'VARCHAR'
                  OR k_name <> 'VARCHAR' OR k_comment <> 'VARCHAR' OR k_pr <> 'VARCHAR' OR k_lang <> 'VARCHAR'
                  OR k_commits <> 'ARRAY'
                  OR NOT coalesce(list_bool_and(list_transform(CAST(json_extract(obj, '$.commitMessages') AS JSON[]), lambda x: json_type(x) = 'VARCHAR')), true)
                  THEN 'type'
            END AS reason
        FROM k
    )
    SELECT "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp", reason,
           CASE WHEN reason IS NULL THEN CAST(json_extract(obj, '$.id') AS BIGINT) END AS id,
           CASE WHEN reason IS NULL THEN json_extract_string(obj, '$.createdAt') END AS created_at,
           CASE WHEN reason IS NULL THEN json_extract_string(obj, '$.eventType') END AS event_type,
           CASE WHEN reason IS NULL THEN json_extract_string(obj, '$.login') END AS login,
           CASE WHEN reason IS NULL THEN CAST(json_extract(obj, '$.userId') AS BIGINT) END AS user_id,
           CASE WHEN reason IS NULL THEN json_extract_string(obj, '$.avatar') END AS avatar,
           CASE WHEN reason IS NULL THEN CAST(json_extract(obj, '$.repoId') AS BIGINT) END AS repo_id,
           CASE WHEN reason IS NULL THEN json_extract_string(obj, '$.repoName') END AS repo_name,
           CASE WHEN reason IS NULL THEN CAST(json_extract(obj, '$.commitMessages') AS VARCHAR[]) END AS commit_messages,
           CASE WHEN reason IS NULL THEN json_extract_string(obj, '$.commentBody') END AS comment_body,
           CASE WHEN reason IS NULL THEN json_extract_string(obj, '$.prBody') END AS pr_body,
           CASE WHEN reason IS NULL THEN json_extract_string(obj, '$.language') END AS language
    FROM r
), events AS (
    SELECT * FROM decoded WHERE reason IS NULL
)
SELECT "partition", "offset", "timestamp", id, created_at, event_type, login, user_id, avatar, repo_id, repo_name,
       commit_messages, comment_body, pr_body, language FROM events
