-- The staged outbox after a load from empty: every event, byte for byte.
SELECT id, event_ts, event_type, event_value FROM bonus_outbox
