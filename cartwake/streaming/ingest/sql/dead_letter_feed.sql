SELECT
    'dlq' AS msg_key, raw_json, event_id, event_type, user_id,
    'schema_or_null_violation' AS reject_reason
FROM decoded_payloads
WHERE topic = 'raw' AND violations <> ''
