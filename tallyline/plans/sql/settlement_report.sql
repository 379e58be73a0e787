-- Daily restaurant settlement computed straight from the order, restaurant, user and delivery
-- sources and the bonus outbox. Surrogate restaurant ids number restaurants in id order.
WITH order_versions AS (
    SELECT _id, update_ts, order_docs AS o,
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
           || '}' AS object_value
    FROM order_docs
),
orders AS (
    -- The latest snapshot; on a tie the greater canonical text wins.
    SELECT _id, arg_max(o, (update_ts, object_value)) AS o FROM order_versions GROUP BY _id
),
user_versions AS (
    SELECT _id, update_ts, struct_pack(login := login, name := name) AS u,
           '{"_id": ' || coalesce(to_json(_id)::VARCHAR, 'null')
           || ', "login": ' || coalesce(to_json(login)::VARCHAR, 'null')
           || ', "name": ' || coalesce(to_json(name)::VARCHAR, 'null')
           || ', "registration_ts": ' || coalesce('"' || strftime(registration_ts, '%Y-%m-%d %H:%M:%S') || '"', 'null')
           || ', "update_ts": ' || coalesce('"' || strftime(update_ts, '%Y-%m-%d %H:%M:%S') || '"', 'null') || '}'
           AS object_value
    FROM user_docs
),
users AS (
    -- The latest version as a whole (its login or name may be null); ties go to the greater text.
    SELECT _id, arg_max(u, (update_ts, object_value)) AS u FROM user_versions GROUP BY _id
),
known_users AS (SELECT _id FROM users WHERE u.login IS NOT NULL AND u.name IS NOT NULL),
restaurants AS (
    SELECT _id, arg_max(name, update_ts) AS restaurant_name, row_number() OVER (ORDER BY _id) AS restaurant_sk
    FROM restaurant_docs GROUP BY _id
),
order_seconds AS (
    SELECT _id AS order_key, o.date AS ts,
           date_trunc('second', o.date + INTERVAL 500 MILLISECOND) AS sec
    FROM orders WHERE o.date IS NOT NULL
),
second_owner AS (
    SELECT sec, min(order_key) AS owner FROM order_seconds GROUP BY sec
),
second_time AS (
    SELECT s.sec, t.ts AS order_ts FROM second_owner s JOIN order_seconds t ON t.order_key = s.owner
),
last_status AS (
    SELECT _id AS order_key, o.user.id AS user_key, o.restaurant.id AS restaurant_key,
           arg_max(st.status, (st.dttm, st.pos)) AS order_status,
           date_trunc('second', arg_max(st.dttm, (st.dttm, st.pos)) + INTERVAL 500 MILLISECOND) AS sec
    FROM (SELECT _id, o, unnest(o.statuses) AS st_raw, generate_subscripts(o.statuses, 1) AS pos FROM orders) x,
         LATERAL (SELECT x.st_raw.status AS status, x.st_raw.dttm AS dttm, x.pos AS pos) st
    GROUP BY _id, o.user.id, o.restaurant.id
),
dm_orders AS (
    SELECT l.order_key, l.order_status, t.order_ts
    FROM last_status l
    JOIN second_time t ON t.sec = l.sec
    JOIN known_users u ON u._id = l.user_key
    JOIN restaurants r ON r._id = l.restaurant_key
),
menu_items AS (
    SELECT _id AS restaurant_key, update_ts, unnest(menu) AS item FROM restaurant_docs
),
products AS (
    SELECT restaurant_key, item._id AS product_key
    FROM menu_items WHERE item._id IS NOT NULL
    GROUP BY restaurant_key, item._id
    HAVING arg_max(item.price, update_ts) >= 0
),
events AS (
    SELECT id AS event_id, event_ts, try_cast(event_value AS JSON) AS j
    FROM bonus_outbox WHERE event_type = 'bonus_transaction'
),
payments AS (
    SELECT event_id, event_ts, j ->> 'order_id' AS order_key,
           CASE WHEN json_type(j -> 'product_payments') = 'ARRAY' THEN j -> 'product_payments'
                WHEN json_type(j -> 'product_payments') = 'VARCHAR'
                     THEN try_cast(j ->> 'product_payments' AS JSON) END AS pp
    FROM events WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
),
lines AS (
    SELECT event_id, event_ts, order_key, pos, line ->> 'product_id' AS product_key,
           try_cast(line ->> 'price' AS DECIMAL(24, 8)) AS price,
           try_cast(line ->> 'quantity' AS DECIMAL(24, 8)) AS quantity,
           try_cast(line ->> 'bonus_payment' AS DECIMAL(24, 8)) AS bonus_payment,
           try_cast(line ->> 'bonus_grant' AS DECIMAL(24, 8)) AS bonus_grant
    FROM (SELECT event_id, event_ts, order_key, unnest(CAST(pp AS JSON[])) AS line,
                 generate_subscripts(CAST(pp AS JSON[]), 1) AS pos
          FROM payments WHERE json_type(pp) = 'ARRAY')
),
latest_lines AS (
    SELECT order_key, product_key,
           arg_max(price, (event_ts, pos, event_id)) AS price,
           arg_max(quantity, (event_ts, pos, event_id)) AS quantity,
           arg_max(bonus_payment, (event_ts, pos, event_id)) AS bonus_payment,
           arg_max(bonus_grant, (event_ts, pos, event_id)) AS bonus_grant
    FROM lines GROUP BY order_key, product_key
),
sales AS (
    SELECT p.restaurant_key, l.order_key,
           round(l.price * CAST(l.quantity AS INTEGER), 2) AS total_sum,
           round(l.bonus_payment, 2) AS bonus_payment,
           round(l.bonus_grant, 2) AS bonus_grant
    FROM latest_lines l
    JOIN dm_orders o ON o.order_key = l.order_key
    JOIN products p ON p.product_key = l.product_key
    WHERE round(l.price, 2) >= 0 AND l.quantity >= 0 AND round(l.bonus_payment, 2) >= 0
      AND round(l.bonus_grant, 2) >= 0 AND round(l.price * CAST(l.quantity AS INTEGER), 2) >= 0
),
closed AS (
    SELECT s.*, CAST(o.order_ts AS DATE) AS settlement_date
    FROM sales s JOIN dm_orders o ON o.order_key = s.order_key
    WHERE o.order_status = 'CLOSED'
),
groups AS (
    SELECT restaurant_key, settlement_date, count(DISTINCT order_key) AS orders_count,
           sum(total_sum) AS total, sum(bonus_payment) AS paid, sum(bonus_grant) AS granted
    FROM closed GROUP BY restaurant_key, settlement_date
)
SELECT g.restaurant_key,
       CAST(r.restaurant_sk AS VARCHAR) AS restaurant_id,
       r.restaurant_name,
       g.settlement_date,
       CAST(g.orders_count AS INTEGER) AS orders_count,
       CAST(g.total AS DECIMAL(14, 2)) AS orders_total_sum,
       CAST(g.paid AS DECIMAL(14, 2)) AS orders_bonus_payment_sum,
       CAST(g.granted AS DECIMAL(14, 2)) AS orders_bonus_granted_sum,
       CAST(round(0.25 * g.total, 2) AS DECIMAL(14, 2)) AS order_processing_fee,
       CAST(round(g.total - g.paid - 0.25 * g.total, 2) AS DECIMAL(14, 2)) AS restaurant_reward_sum
FROM groups g JOIN restaurants r ON r._id = g.restaurant_key
WHERE g.total - g.paid - 0.25 * g.total >= 0
