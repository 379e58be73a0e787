-- Every distinct address text of any decodable delivery record, ids in text order.
WITH records AS (
    SELECT try_cast(body AS JSON) AS j FROM delivery_feed
),
addresses AS (
    SELECT DISTINCT j ->> 'address' AS address
    FROM records
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND j ->> 'address' IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY address) AS BIGINT) AS id, address FROM addresses
