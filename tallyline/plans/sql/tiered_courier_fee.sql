-- The tiered fee of every delivery with all three measures, from each delivery's latest fetched value.
WITH delivery_rows AS (
    SELECT fetch_ts, try_cast(body AS JSON) AS j FROM delivery_feed
),
delivery_values AS (
    SELECT fetch_ts, j ->> 'delivery_id' AS delivery_id,
           try_cast(j ->> 'rate' AS DECIMAL(24, 8)) AS rate,
           try_cast(j ->> 'sum' AS DECIMAL(24, 8)) AS amount,
           try_cast(j ->> 'tip_sum' AS DECIMAL(24, 8)) AS tip_sum
    FROM delivery_rows
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
),
latest AS (
    SELECT delivery_id, arg_max(struct_pack(rate := rate, amount := amount, tip_sum := tip_sum), fetch_ts) AS v
    FROM delivery_values WHERE delivery_id IS NOT NULL GROUP BY delivery_id
),
facts AS (
    SELECT delivery_id AS delivery_key, CAST(round(v.rate, 0) AS INTEGER) AS rate,
           CAST(round(v.amount, 0) AS INTEGER) AS "sum"
    FROM latest
    WHERE v.rate IS NOT NULL AND v.amount IS NOT NULL AND v.tip_sum IS NOT NULL
)
SELECT delivery_key, rate, "sum",
       CAST(round(CASE
           WHEN rate < 4 THEN greatest(0.05 * "sum", 100)
           WHEN rate < 4.5 THEN greatest(0.07 * "sum", 150)
           WHEN rate < 4.9 THEN greatest(0.08 * "sum", 175)
           ELSE greatest(0.10 * "sum", 200) END, 2) AS DECIMAL(10, 2)) AS fee
FROM facts
