-- The courier dimension from the courier feed: the name of each courier's last-fetched record,
-- the first time any record of it was fetched, and ids in courier-id order.
WITH records AS (
    SELECT fetch_ts, try_cast(body AS JSON) AS j FROM courier_feed
),
couriers AS (
    SELECT j ->> '_id' AS id_courier,
           arg_max(struct_pack(n := j ->> 'name'), fetch_ts).n AS name,
           min(fetch_ts) AS update_ts
    FROM records
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND j ->> '_id' IS NOT NULL
    GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY id_courier) AS BIGINT) AS id, id_courier, name, update_ts
FROM couriers
