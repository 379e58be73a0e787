-- Statement lines behind the monthly courier payout: every delivery it counts, with its stored
-- amounts, tiered fee and reward (fee plus 95% of the tip).
WITH delivery_rows AS (
    SELECT fetch_ts, try_cast(body AS JSON) AS j FROM delivery_feed
),
delivery_values AS (
    SELECT fetch_ts,
           j ->> 'delivery_id' AS delivery_id,
           j ->> 'courier_id' AS courier_id,
           try_cast(j ->> 'delivery_ts' AS TIMESTAMP) AS delivery_ts,
           try_cast(j ->> 'rate' AS DECIMAL(24, 8)) AS rate,
           try_cast(j ->> 'sum' AS DECIMAL(24, 8)) AS amount,
           try_cast(j ->> 'tip_sum' AS DECIMAL(24, 8)) AS tip_sum
    FROM delivery_rows
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
),
latest_delivery AS (
    -- The latest fetched value as a whole, so a null field is not replaced by an older one.
    SELECT delivery_id, v.courier_id, v.delivery_ts, v.rate, v.amount, v.tip_sum
    FROM (SELECT delivery_id,
                 arg_max(struct_pack(courier_id := courier_id, delivery_ts := delivery_ts, rate := rate,
                                     amount := amount, tip_sum := tip_sum), fetch_ts) AS v
          FROM delivery_values
          WHERE delivery_id IS NOT NULL
          GROUP BY delivery_id)
),
courier_values AS (
    SELECT fetch_ts, try_cast(body AS JSON) AS j FROM courier_feed
),
couriers AS (
    SELECT j ->> '_id' AS id_courier, arg_max(struct_pack(n := j ->> 'name'), fetch_ts).n AS courier_name
    FROM courier_values
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND j ->> '_id' IS NOT NULL
    GROUP BY 1
),
courier_keys AS (
    SELECT id_courier, courier_name, row_number() OVER (ORDER BY id_courier) AS courier_id FROM couriers
),
facts AS (
    SELECT d.delivery_id, d.courier_id AS id_courier, d.delivery_ts,
           CAST(round(d.rate, 0) AS INTEGER) AS rate,
           CAST(round(d.amount, 0) AS INTEGER) AS amount,
           CAST(round(d.tip_sum, 0) AS INTEGER) AS tip_sum
    FROM latest_delivery d
    WHERE d.rate IS NOT NULL AND d.amount IS NOT NULL AND d.tip_sum IS NOT NULL
),
fees AS (
    SELECT f.*,
           round(CASE
               WHEN rate < 4 THEN greatest(0.05 * amount, 100)
               WHEN rate < 4.5 THEN greatest(0.07 * amount, 150)
               WHEN rate < 4.9 THEN greatest(0.08 * amount, 175)
               ELSE greatest(0.10 * amount, 200) END, 2) AS fee
    FROM facts f
    WHERE delivery_ts IS NOT NULL
)
SELECT f.delivery_id AS delivery_key, c.id_courier,
       CAST(year(f.delivery_ts) AS INTEGER) AS settlement_year,
       CAST(month(f.delivery_ts) AS INTEGER) AS settlement_month,
       f.delivery_ts, f.amount AS "sum", f.rate, f.tip_sum,
       CAST(f.fee AS DECIMAL(10, 2)) AS fee,
       CAST(round(f.fee + 0.95 * f.tip_sum, 2) AS DECIMAL(10, 2)) AS reward
FROM fees f
JOIN courier_keys c ON c.id_courier = f.id_courier
