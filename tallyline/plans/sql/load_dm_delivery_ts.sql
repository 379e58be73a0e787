-- Every distinct delivery time of any decodable delivery record, ids in time order.
WITH records AS (
    SELECT try_cast(body AS JSON) AS j FROM delivery_feed
),
times AS (
    SELECT DISTINCT try_cast(j ->> 'delivery_ts' AS TIMESTAMP) AS delivery_ts
    FROM records
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
)
SELECT CAST(row_number() OVER (ORDER BY delivery_ts) AS BIGINT) AS id, delivery_ts FROM times
WHERE delivery_ts IS NOT NULL
