-- The user dimension: each user's latest version (ties go to the greater canonical text) when both
-- login and name are present, under the user's staging id (id order over every user).
WITH versions AS (
    SELECT _id, update_ts, struct_pack(login := login, name := name) AS u,
           '{"_id": ' || coalesce(to_json(_id)::VARCHAR, 'null')
           || ', "login": ' || coalesce(to_json(login)::VARCHAR, 'null')
           || ', "name": ' || coalesce(to_json(name)::VARCHAR, 'null')
           || ', "registration_ts": ' || coalesce('"' || strftime(registration_ts, '%Y-%m-%d %H:%M:%S') || '"', 'null')
           || ', "update_ts": ' || coalesce('"' || strftime(update_ts, '%Y-%m-%d %H:%M:%S') || '"', 'null') || '}' AS object_value
    FROM user_docs
),
latest AS (
    SELECT _id, arg_max(u, (update_ts, object_value)) AS u FROM versions GROUP BY _id
),
keyed AS (
    SELECT _id, u, row_number() OVER (ORDER BY _id) AS id FROM latest
)
SELECT CAST(id AS BIGINT) AS id, _id AS user_id, u.login AS user_login, u.name AS user_name
FROM keyed WHERE u.login IS NOT NULL AND u.name IS NOT NULL
