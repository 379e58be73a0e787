-- Ranks that meet the staging rules (non-negative percent, name of at most 2048 characters).
SELECT id, name, bonus_percent, min_payment_threshold
FROM bonus_ranks
WHERE coalesce(bonus_percent >= 0, true) AND coalesce(length(name) <= 2048, true)
