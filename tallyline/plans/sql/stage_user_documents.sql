-- Staged users: the latest version per id as canonical text (ties go to the greater text), ids in id order.
WITH versions AS (
    SELECT _id AS object_id, update_ts,
           '{"_id": ' || coalesce(to_json(_id)::VARCHAR, 'null')
           || ', "login": ' || coalesce(to_json(login)::VARCHAR, 'null')
           || ', "name": ' || coalesce(to_json(name)::VARCHAR, 'null')
           || ', "registration_ts": ' || coalesce('"' || strftime(registration_ts, '%Y-%m-%d %H:%M:%S') || '"', 'null')
           || ', "update_ts": ' || coalesce('"' || strftime(update_ts, '%Y-%m-%d %H:%M:%S') || '"', 'null') || '}' AS object_value
    FROM user_docs
),
latest AS (
    SELECT object_id, arg_max(struct_pack(v := object_value, t := update_ts), (update_ts, object_value)) AS w
    FROM versions GROUP BY object_id
)
SELECT CAST(row_number() OVER (ORDER BY object_id) AS BIGINT) AS id, object_id, w.v AS object_value, w.t AS update_ts
FROM latest
