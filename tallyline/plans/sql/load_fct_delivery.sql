-- Amount, rating and tip of each delivery's latest record, rounded half away from zero to integers;
-- deliveries missing one of them are left out. Ids follow delivery-id order.
WITH records AS (
    SELECT fetch_ts, try_cast(body AS JSON) AS j FROM delivery_feed
),
latest AS (
    SELECT j ->> 'delivery_id' AS delivery_key,
           arg_max(struct_pack(r := try_cast(j ->> 'rate' AS DECIMAL(24, 8)),
                               s := try_cast(j ->> 'sum' AS DECIMAL(24, 8)),
                               t := try_cast(j ->> 'tip_sum' AS DECIMAL(24, 8))), fetch_ts) AS v
    FROM records
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND j ->> 'delivery_id' IS NOT NULL
    GROUP BY 1
),
keyed AS (
    SELECT delivery_key, v, row_number() OVER (ORDER BY delivery_key) AS delivery_id FROM latest
),
facts AS (
    SELECT * FROM keyed WHERE v.r IS NOT NULL AND v.s IS NOT NULL AND v.t IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY delivery_key) AS BIGINT) AS id,
       CAST(delivery_id AS BIGINT) AS delivery_id, delivery_key,
       CAST(round(v.s, 0) AS INTEGER) AS "sum", CAST(round(v.r, 0) AS INTEGER) AS rate,
       CAST(round(v.t, 0) AS INTEGER) AS tip_sum
FROM facts
