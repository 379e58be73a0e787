-- Bonus users appended under new staging ids in source-id order.
SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS id, id AS source_id, order_user_id
FROM bonus_users
