-- Each delivery's latest record resolved to courier, time and address ids, all numbered in key order.
WITH records AS (
    SELECT fetch_ts, try_cast(body AS JSON) AS j FROM delivery_feed
),
valid AS (
    SELECT fetch_ts, j FROM records WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
),
latest AS (
    SELECT j ->> 'delivery_id' AS delivery_key,
           arg_max(struct_pack(c := j ->> 'courier_id', t := try_cast(j ->> 'delivery_ts' AS TIMESTAMP),
                               a := j ->> 'address'), fetch_ts) AS v
    FROM valid WHERE j ->> 'delivery_id' IS NOT NULL GROUP BY 1
),
courier_records AS (
    SELECT try_cast(body AS JSON) AS j FROM courier_feed
),
couriers AS (
    SELECT id_courier, row_number() OVER (ORDER BY id_courier) AS id
    FROM (SELECT DISTINCT j ->> '_id' AS id_courier FROM courier_records
          WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND j ->> '_id' IS NOT NULL)
),
times AS (
    SELECT delivery_ts, row_number() OVER (ORDER BY delivery_ts) AS id
    FROM (SELECT DISTINCT try_cast(j ->> 'delivery_ts' AS TIMESTAMP) AS delivery_ts FROM valid)
    WHERE delivery_ts IS NOT NULL
),
addresses AS (
    SELECT address, row_number() OVER (ORDER BY address) AS id
    FROM (SELECT DISTINCT j ->> 'address' AS address FROM valid WHERE j ->> 'address' IS NOT NULL)
)
SELECT CAST(row_number() OVER (ORDER BY l.delivery_key) AS BIGINT) AS id,
       l.delivery_key, l.v.c AS courier_key, l.v.t AS delivery_ts, l.v.a AS address,
       CAST(c.id AS BIGINT) AS courier_id, CAST(t.id AS BIGINT) AS delivery_ts_id, CAST(a.id AS BIGINT) AS address_id
FROM latest l
LEFT JOIN couriers c ON c.id_courier = l.v.c
LEFT JOIN times t ON t.delivery_ts = l.v.t
LEFT JOIN addresses a ON a.address = l.v.a
