-- Canonical JSON text of every order-document row: keys in code-point order, ', ' and ': '
-- separators, decimals without trailing zeros, times to whole seconds, nulls written out.
SELECT _id AS object_id,
       '{"_id": ' || coalesce(to_json(_id)::VARCHAR, 'null')
       || ', "bonus_grant": ' || coalesce(regexp_replace(regexp_replace(CAST(bonus_grant AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), 'null')
       || ', "bonus_payment": ' || coalesce(regexp_replace(regexp_replace(CAST(bonus_payment AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), 'null')
       || ', "cost": ' || coalesce(regexp_replace(regexp_replace(CAST(cost AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), 'null')
       || ', "date": ' || coalesce('"' || strftime(date, '%Y-%m-%d %H:%M:%S') || '"', 'null')
       || ', "final_status": ' || coalesce(to_json(final_status)::VARCHAR, 'null')
       || ', "order_items": ' || coalesce('[' || array_to_string(list_transform(order_items, lambda x:
              CASE WHEN x IS NULL THEN 'null' ELSE
              '{"id": ' || coalesce(to_json(x.id)::VARCHAR, 'null')
              || ', "name": ' || coalesce(to_json(x.name)::VARCHAR, 'null')
              || ', "price": ' || coalesce(regexp_replace(regexp_replace(CAST(x.price AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), 'null')
              || ', "quantity": ' || coalesce(CAST(x.quantity AS VARCHAR), 'null') || '}' END), ', ') || ']', 'null')
       || ', "payment": ' || coalesce(regexp_replace(regexp_replace(CAST(payment AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), 'null')
       || ', "restaurant": ' || CASE WHEN restaurant IS NULL THEN 'null'
              ELSE '{"id": ' || coalesce(to_json(restaurant.id)::VARCHAR, 'null') || '}' END
       || ', "statuses": ' || coalesce('[' || array_to_string(list_transform(statuses, lambda s:
              CASE WHEN s IS NULL THEN 'null' ELSE
              '{"dttm": ' || coalesce('"' || strftime(s.dttm, '%Y-%m-%d %H:%M:%S') || '"', 'null')
              || ', "status": ' || coalesce(to_json(s.status)::VARCHAR, 'null') || '}' END), ', ') || ']', 'null')
       || ', "update_ts": ' || coalesce('"' || strftime(update_ts, '%Y-%m-%d %H:%M:%S') || '"', 'null')
       || ', "user": ' || CASE WHEN "user" IS NULL THEN 'null'
              ELSE '{"id": ' || coalesce(to_json("user".id)::VARCHAR, 'null') || '}' END
       || '}' AS object_value,
       update_ts
FROM order_docs
