-- The restaurant dimension: each restaurant's latest version (ties go to the greater canonical text)
-- under its staging id, open-ended validity.
WITH versions AS (
    SELECT _id, update_ts, name,
           '{"_id": ' || coalesce(to_json(_id)::VARCHAR, 'null')
           || ', "menu": ' || coalesce('[' || array_to_string(list_transform(menu, lambda m:
                  CASE WHEN m IS NULL THEN 'null' ELSE '{"_id": ' || coalesce(to_json(m._id)::VARCHAR, 'null') || ', "category": ' || coalesce(to_json(m.category)::VARCHAR, 'null')
                  || ', "name": ' || coalesce(to_json(m.name)::VARCHAR, 'null') || ', "price": ' || coalesce(regexp_replace(regexp_replace(CAST(m.price AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), 'null') || '}' END), ', ') || ']', 'null')
           || ', "name": ' || coalesce(to_json(name)::VARCHAR, 'null')
           || ', "update_ts": ' || coalesce('"' || strftime(update_ts, '%Y-%m-%d %H:%M:%S') || '"', 'null') || '}' AS object_value
    FROM restaurant_docs
),
latest AS (
    SELECT _id, arg_max(struct_pack(n := name, t := update_ts), (update_ts, object_value)) AS w
    FROM versions GROUP BY _id
)
SELECT CAST(row_number() OVER (ORDER BY _id) AS BIGINT) AS id, _id AS restaurant_id, w.n AS restaurant_name,
       w.t AS active_from, TIMESTAMP '2099-12-31 00:00:00' AS active_to
FROM latest
