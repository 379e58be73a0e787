-- Staged restaurants: the latest version per id as canonical text (ties go to the greater text), ids in id order.
WITH versions AS (
    SELECT _id AS object_id, update_ts,
           '{"_id": ' || coalesce(to_json(_id)::VARCHAR, 'null')
           || ', "menu": ' || coalesce('[' || array_to_string(list_transform(menu, lambda m:
                  CASE WHEN m IS NULL THEN 'null' ELSE '{"_id": ' || coalesce(to_json(m._id)::VARCHAR, 'null') || ', "category": ' || coalesce(to_json(m.category)::VARCHAR, 'null')
                  || ', "name": ' || coalesce(to_json(m.name)::VARCHAR, 'null') || ', "price": ' || coalesce(regexp_replace(regexp_replace(CAST(m.price AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), 'null') || '}' END), ', ') || ']', 'null')
           || ', "name": ' || coalesce(to_json(name)::VARCHAR, 'null')
           || ', "update_ts": ' || coalesce('"' || strftime(update_ts, '%Y-%m-%d %H:%M:%S') || '"', 'null') || '}' AS object_value
    FROM restaurant_docs
),
latest AS (
    SELECT object_id, arg_max(struct_pack(v := object_value, t := update_ts), (update_ts, object_value)) AS w
    FROM versions GROUP BY object_id
)
SELECT CAST(row_number() OVER (ORDER BY object_id) AS BIGINT) AS id, object_id, w.v AS object_value, w.t AS update_ts
FROM latest
